"""Feature roles derived from a schema: which columns are categorical and which continuous."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnRoles:
    categorical: tuple[str, ...]
    continuous: tuple[str, ...]


def column_roles(schema: T.StructType, exclude: Sequence[str] = (),
                 also_categorical: Sequence[str] = ()) -> ColumnRoles:
    """Strings and the listed integer ordinals are categorical; every non-string column is
    continuous. Exclusions apply to both lists. Both lists keep the table's column order, so an
    ordinal that is also categorical keeps its place among the categoricals."""
    extra = set(also_categorical)
    categorical, continuous = [], []
    for f in schema.fields:
        if f.name in exclude:
            continue
        is_string = isinstance(f.dataType, T.StringType)
        if is_string or f.name in extra:
            categorical.append(f.name)
        if not is_string:
            continuous.append(f.name)
    return ColumnRoles(tuple(categorical), tuple(continuous))


def roles_frame(spark: SparkSession, roles: ColumnRoles) -> DataFrame:
    """``(column, role)`` rows; dual-role columns appear once per role."""
    rows = [(c, "categorical") for c in roles.categorical] + [(c, "continuous") for c in roles.continuous]
    return spark.createDataFrame(rows, "column string, role string")


def roles_of(df: DataFrame, exclude: Sequence[str], also_categorical: Sequence[str]) -> ColumnRoles:
    return column_roles(df.schema, exclude, also_categorical)
