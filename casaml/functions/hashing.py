"""Portable key hashing for splits, folds and seeded draws.

``h(salt, key)`` is the first eight hex digits of the MD5 of ``"<salt>:<key>"`` read as an unsigned
32-bit integer. It depends only on the key, so assignments do not change with partitioning, row
order or repeated rows, and any engine with MD5 can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2 ** 32)


def key_hash(salt, key: Column) -> Column:
    """``h(salt, key)`` as a bigint in ``[0, 2^32)``."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def key_unit(salt, key: Column) -> Column:
    """``h(salt, key) / 2^32``: a uniform double in ``[0, 1)``."""
    return key_hash(salt, key) / F.lit(TWO_POW_32)


def split_label(key: Column, salt=42, holdout_share: float = 0.2,
                train: str = "train", holdout: str = "holdout") -> Column:
    """``holdout`` when ``h(salt, key) / 2^32 >= 1 - holdout_share``, else ``train``."""
    return F.when(key_unit(salt, key) >= F.lit(1.0 - holdout_share), F.lit(holdout)).otherwise(F.lit(train))


def fold_number(key: Column, folds: int = 5, salt=7) -> Column:
    """``floor(folds * h(salt, key) / 2^32)``: an int in ``0 .. folds - 1``."""
    return F.floor(F.lit(float(folds)) * key_unit(salt, key)).cast("int")
