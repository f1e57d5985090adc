"""Relational building blocks: de-duplication, projection, union, unpivot, ordering, shapes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows with more columns than this are cheaper to read twice than to shuffle.
WIDE_ROW = 20
#: Keys that occur more than once are known by the last bits of their hash. 64 such slots share a word, so there are never more than 2^22 words.
REPEAT_SLOTS = 1 << 28


def distinct_by_key(df: DataFrame, key: str, copies_are_verbatim: bool = True) -> DataFrame:
    """One row per key.

    When rows sharing a key are verbatim copies, whole-row ``distinct`` gives exactly one row per
    key and plans as a key-only hash aggregate (no per-column buffers, so it stays in generated
    code) with a map-side partial step: a row repeated many times collapses before the shuffle
    and never lands whole in one task. Otherwise an arbitrary row per key is kept.
    """
    if not copies_are_verbatim:
        return df.dropDuplicates([key])
    return distinct_wide_rows(df, key) if len(df.columns) > WIDE_ROW else df.distinct()


def distinct_wide_rows(df: DataFrame, key: str) -> DataFrame:
    """The same rows as ``df.distinct()``, for wide rows of which few share a key.

    Only the keys of all rows are shuffled. Rows whose key occurs once can't have a copy and stay where they are; the
    others, and the few whose keys hash alike, are compared whole.
    """
    slot = F.xxhash64(key).bitwiseAND(F.lit(REPEAT_SLOTS - 1))
    # The number of partitions is fixed, as adaptive execution would merge them until one task has to hold very many keys.
    keys = df.select(key).repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
    repeated = keys.groupBy(key).agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").select(slot.alias("__slot"))
    words = F.broadcast(repeated.groupBy(F.expr("__slot div 64").alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(__slot % 64 as int))")).alias("__bits")))
    found = F.expr("__slot div 64 = __word and getbit(__bits, cast(__slot % 64 as int)) = 1")
    once, compared = (df.withColumn("__slot", slot).join(words, found, how).drop("__slot") for how in ("left_anti", "left_semi"))
    return once.union(compared.distinct())


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the named columns, renamed as ``{old: new}``, in mapping order."""
    return df.select([F.col(old).alias(new) for old, new in mapping.items()])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def filter_rows(df: DataFrame, column: str, equals=None, is_null: bool = False) -> DataFrame:
    """The two predicates the workload uses: a column is NULL, or equals a level."""
    if is_null:
        return df.where(F.col(column).isNull())
    return df.where(F.col(column) == F.lit(equals))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """N-way union by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def unpivot_columns(df: DataFrame, ids: Sequence[str], cols: Sequence[str], as_type: str = "string",
                    variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long ``(ids..., variable, value)``; values are cast to one type first."""
    typed = df.select(*ids, *[F.col(c).cast(as_type).alias(c) for c in cols])
    return typed.unpivot(list(ids), list(cols), variable, value)


def sort_rows(df: DataFrame, key: str, descending: bool = False, tie_breaker: str | None = None) -> DataFrame:
    """Single-key sort with NULLs last and an explicit tie-breaker for a stable order."""
    order = [F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_last()]
    if tie_breaker:
        order.append(F.col(tie_breaker).asc_nulls_last())
    return df.orderBy(*order)


def preview(df: DataFrame, n: int = 5, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows, in key order when one is given (a top-n report, not a sample)."""
    return (df.orderBy(order_by) if order_by else df).limit(n)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def integer_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
            and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def table_shape(df: DataFrame, table: str) -> DataFrame:
    """``(table, rows, columns)``: stored rows (repeats counted) and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table"), F.col("rows"), F.lit(len(df.columns)).cast("int").alias("columns"))
