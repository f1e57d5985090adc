"""Column expressions used by feature derivation and recoding.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and
NULL propagates exactly as in SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Sum of ``weight * column`` as a double; NULL when any operand is NULL."""
    terms = [F.col(c).cast("double") * F.lit(float(w)) for c, w in weights.items()]
    return reduce(add, terms)


def column_total(cols: Sequence[str]) -> Column:
    """Plain sum of columns, keeping their integer type; NULL when any operand is NULL."""
    return reduce(add, [F.col(c) for c in cols])


def year_difference(later, earlier) -> Column:
    """``later - earlier``; either side may be a column name or a constant year. Not clamped."""
    left = F.lit(later) if isinstance(later, int) else F.col(later)
    right = F.lit(earlier) if isinstance(earlier, int) else F.col(earlier)
    return left - right


def indicator(predicate: Column, yes: str = "1", no: str = "0") -> Column:
    """String flag from a predicate; a NULL predicate gives ``no``."""
    return F.when(predicate, F.lit(yes)).otherwise(F.lit(no))


def normalize_case(c: Column) -> Column:
    """Upper-cased text of a column; integers become their decimal text."""
    return F.upper(c.cast("string"))


def ordinal_code(c: Column, mapping: Mapping[str, int]) -> Column:
    """Whole-value recode of upper-cased text to an integer code.

    Values found in ``mapping`` take its code; any other value becomes the integer it spells, or
    NULL when it spells none; spaces around a numeral make it none (``try_cast`` never raises, even under ANSI mode).
    """
    text = normalize_case(c)
    lookup = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    return F.coalesce(F.try_element_at(lookup, text).cast("int"), F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int")))


def log10_label(c: Column) -> Column:
    """Base-10 logarithm; NULL for NULL or non-positive values."""
    return F.when(c > 0, F.log10(c.cast("double")))


def log1p_label(c: Column) -> Column:
    """Natural logarithm of ``1 + value``; NULL for NULL or values at most -1."""
    return F.when(c > -1, F.log1p(c.cast("double")))


def inverse_log(c: Column, kind: str) -> Column:
    """The true inverse of a log transform: ``log10`` -> ``10^x``, ``log1p`` -> ``exp(x) - 1``,
    ``ln`` -> ``exp(x)``."""
    if kind == "log10":
        return F.pow(F.lit(10.0), c)
    if kind == "log1p":
        return F.expm1(c)
    if kind == "ln":
        return F.exp(c)
    raise ValueError(f"unknown log kind {kind!r}")
