"""Missing-value handling: counting, guarding, filling and imputing NULLs.

Counting is one aggregate over all columns (a single scan) unpivoted to long form, rather than a
filter-and-count action per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaml.operators.relational import integer_columns


class NullGuardError(ValueError):
    """Raised when columns still hold NULLs where a model needs complete rows."""

    def __init__(self, columns: dict[str, int]):
        self.columns = columns
        listed = ", ".join(f"{c} ({n})" for c, n in columns.items())
        super().__init__(f"NULLs remain in columns: {listed}")


def null_counts(df: DataFrame, cols: Sequence[str] | None = None, omit_zero: bool = True) -> DataFrame:
    """``(column, nulls)``: real NULLs per column, in one pass. NaN and text such as ``NA`` are not
    NULL. Columns without NULLs are omitted unless ``omit_zero`` is false."""
    cols = list(cols) if cols is not None else list(df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column", "nulls")
    return long.where(F.col("nulls") > 0) if omit_zero else long


def null_guard(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Raise :class:`NullGuardError` naming every column that holds a NULL; otherwise return the
    (empty) report. Only the per-column counts reach the driver."""
    report = null_counts(df, cols)
    found = {r["column"]: r["nulls"] for r in report.collect()}
    if found:
        raise NullGuardError(found)
    return report


def columns_with_nulls(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Names of the listed columns holding at least one NULL (a small parameter list)."""
    return [r["column"] for r in null_counts(df, cols).collect()]


def fill_discovered(df: DataFrame, probe_df: DataFrame, value=0, exclude: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Find the integer columns of ``probe_df`` holding NULLs and fill exactly those in ``df``."""
    found = columns_with_nulls(probe_df, integer_columns(probe_df, exclude))
    present = [c for c in found if c in df.columns]
    return (df.na.fill(value, subset=present) if present else df), found


def impute_mean(df: DataFrame, cols: Sequence[str], suffix: str = "_imputed",
                names: dict[str, str] | None = None) -> DataFrame:
    """Add ``<col>_imputed``: the value as double, or the column mean when NULL.

    The means are fitted parameters: one aggregate computes them (NULL for a column without
    values) and they enter the projection as literals, so the job is two narrow passes.
    """
    names = names or {c: f"{c}{suffix}" for c in cols}
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return df.withColumns({
        names[c]: F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double")) for c in cols})
