"""Profiling operators: the numbers behind exploration charts, computed on executors.

Every operator returns a small long-form DataFrame (one row per column, level, bin or pair), so
no chart needs the rows themselves on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaml.operators.relational import unpivot_columns


def table_info(df: DataFrame) -> DataFrame:
    """``(column, position, data_type, non_null)`` for every column, from one aggregate."""
    fields = df.schema.fields
    wide = df.agg(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                             F.count(F.col(f.name)).alias("non_null")).alias(f.name)
                    for i, f in enumerate(fields)])
    long = wide.unpivot([], [f.name for f in fields], "column", "info")
    return long.select("column", F.col("info.position").cast("int").alias("position"),
                       F.col("info.data_type").alias("data_type"), F.col("info.non_null").alias("non_null"))


def distinct_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, level)``: distinct non-NULL stored values, compared verbatim."""
    long = unpivot_columns(df, [], cols, variable="column", value="level")
    return long.where(F.col("level").isNotNull()).distinct()


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, level, n)``: frequency of every stored value, NULL included as a value."""
    long = unpivot_columns(df, [], cols, variable="column", value="level")
    return long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"))


def near_constant(counts: DataFrame, min_share: float = 0.95) -> DataFrame:
    """Columns whose most frequent value covers at least ``min_share`` of rows.

    ``counts`` is :func:`level_counts` output; ties go to the smallest level, NULL first. The
    window runs over one column's levels, which are already aggregated.
    """
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("level").asc_nulls_first())
    ranked = counts.withColumns({"__rank": F.row_number().over(w),
                                 "__total": F.sum("n").over(Window.partitionBy("column"))})
    top = ranked.where(F.col("__rank") == 1).select(
        "column", F.col("level").alias("top_level"), (F.col("n") / F.col("__total")).alias("share"))
    return top.where(F.col("share") >= F.lit(min_share))


def group_mean(df: DataFrame, by: str, value: str) -> DataFrame:
    """``(by, n, mean_<value>, rank)``: rows and mean per group (NULL a group), ranked from the
    lowest mean, ties by group ascending with NULL last. The rank window runs over the
    aggregated groups only."""
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(value).cast("double")).alias(f"mean_{value}"))
    w = Window.orderBy(F.col(f"mean_{value}").asc_nulls_last(), F.col(by).asc_nulls_last())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def sturges_bins(n: int) -> int:
    """Sturges' rule: ``ceil(log2(n)) + 1`` bins."""
    return int(math.ceil(math.log2(n))) + 1 if n > 0 else 0


def histogram(spark: SparkSession, values: DataFrame, col: str, bins: int | None = None) -> DataFrame:
    """Equal-width histogram ``(bin, lower, upper, n)`` over the non-NULL values of ``col``.

    Bin k spans ``[lo + (k-1)w, lo + kw)`` and the maximum falls in the last bin; a constant
    column has one bin. Empty bins are kept. Only ``n``, ``min`` and ``max`` reach the driver.
    """
    x = F.col(col).cast("double")
    present = values.select(x.alias("x")).where(F.col("x").isNotNull())
    stats = present.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    schema = "bin int, lower double, upper double, n bigint"
    if not n:
        return spark.createDataFrame([], schema)
    if lo == hi:
        return present.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(1).alias("bin"), F.lit(lo).alias("lower"), F.lit(hi).alias("upper"), "n")
    k = bins or sturges_bins(n)
    width = (hi - lo) / k
    idx = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(k))
    counts = present.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                      (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def box_stats(long: DataFrame, value: str = "value") -> DataFrame:
    """Box-plot statistics per ``(column, level)`` of a long table with a numeric ``value``.

    Rows are first counted per distinct value, so a level that holds most rows is added up before it is
    shuffled. Quartiles are exact and interpolated: a running count over a level's sorted values finds those at
    the ranks around each quartile.
    """
    values = long.select("column", "level", F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = values.groupBy("column", "level", "v").agg(F.count(F.lit(1)).alias("c"))
    level = Window.partitionBy("column", "level")
    so_far = level.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"seen": F.sum("c").over(so_far), "n": F.sum("c").over(level)})

    def quantile(share: float):
        rank = F.lit(share) * (F.col("n") - 1)
        below, above = (F.min(F.when(F.col("seen") > at(rank), F.col("v"))).over(level) for at in (F.floor, F.ceil))
        return below + (rank - F.floor(rank)) * (above - below)

    ranked = ranked.withColumns({"q1": quantile(0.25), "median": quantile(0.5), "q3": quantile(0.75)})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    low, high = F.col("v") < F.col("q1") - reach, F.col("v") > F.col("q3") + reach
    return ranked.groupBy("column", "level", "n", "q1", "median", "q3").agg(
        F.min(F.when(~low, F.col("v"))).alias("lower_whisker"), F.max(F.when(~high, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(low | high, F.col("c")).otherwise(0)).alias("outliers"))


def pairwise_sums(df: DataFrame, cols: Sequence[str]) -> dict[str, np.ndarray]:
    """Pairwise-deleted sums for every ordered pair of columns ``(a, b)``, over the rows where
    both are non-NULL: ``n``, ``sa`` (sum of a), ``saa`` (sum of a^2) and ``sab`` (sum of a*b).
    Values are centred on each column's mean first, which keeps the sums well conditioned.

    One distributed pass builds the second-moment matrix of ``[x, x^2, present]`` per column
    (centred values, zeroed where NULL); its entries are exactly these pairwise sums. Spark
    computes it with BLAS on executors (``Summarizer`` and ``Correlation``); the driver only
    holds the small ``3p x 3p`` matrix.
    """
    p = len(cols)
    # The columns are read once: the means pass and the moment passes share a cached projection.
    values = df.select([F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        first = values.agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(p)]).first()
        means = {c: first[f"c{i}"] for i, c in enumerate(cols)}
        centred = [F.coalesce(F.col(f"c{i}") - F.lit(means[c] if means[c] is not None else 0.0), F.lit(0.0))
                   for i, c in enumerate(cols)]
        parts = ([x.alias(f"x{i}") for i, x in enumerate(centred)]
                 + [(x * x).alias(f"s{i}") for i, x in enumerate(centred)]
                 + [F.col(f"c{i}").isNotNull().cast("double").alias(f"m{i}") for i in range(p)])
        names = [f"x{i}" for i in range(p)] + [f"s{i}" for i in range(p)] + [f"m{i}" for i in range(p)]
        vec = VectorAssembler(inputCols=names, outputCol="v").transform(values.select(parts)).select("v")
        gram = second_moments(vec, "v")
        present = _pair_counts(values)
    finally:
        values.unpersist()
    if gram.size == 0:
        gram = np.zeros((3 * p, 3 * p))
    x, sq, m = slice(0, p), slice(p, 2 * p), slice(2 * p, 3 * p)
    centre = np.array([means[c] if means[c] is not None else 0.0 for c in cols])
    return {"n": present, "sa": gram[x, m], "saa": gram[sq, m], "sab": gram[x, x], "centre": centre}


def _pair_counts(values: DataFrame) -> np.ndarray:
    """For every pair of columns, the rows where neither is NULL. Rows are counted by their set of NULL columns."""
    p = len(values.columns)
    absent = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(i)) for i, c in enumerate(values.columns)]))
    sets = values.groupBy(absent.alias("absent")).agg(F.count(F.lit(1)).alias("n"))
    both = np.zeros((p, p), dtype=np.int64)
    pairs = sets.select("n", "absent", F.explode("absent").alias("a")).select("n", "a", F.explode("absent").alias("b"))
    for r in pairs.groupBy("a", "b").agg(F.sum("n").alias("n")).collect():
        both[r["a"], r["b"]] = r["n"]
    alone = np.diag(both)
    return values.count() - alone[:, None] - alone[None, :] + both


def _pearson(n, sa, sb, saa, sbb, sab):
    if n < 2:
        return None
    vxx = saa - sa * sa / n
    vyy = sbb - sb * sb / n
    if vxx <= 1e-12 * max(saa, 1e-300) or vyy <= 1e-12 * max(sbb, 1e-300):
        return None
    r = (sab - sa * sb / n) / math.sqrt(vxx * vyy)
    return float(max(-1.0, min(1.0, r)))


def pairwise_pearson(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, str, int, float | None]]:
    """Pearson correlation of every ordered pair of columns with pairwise deletion of NULLs;
    NULL when fewer than two rows remain or either side is constant over them."""
    s = pairwise_sums(df, cols)
    out = []
    for a in range(len(cols)):
        for b in range(len(cols)):
            n = int(s["n"][a, b])
            r = _pearson(n, float(s["sa"][a, b]), float(s["sa"][b, a]), float(s["saa"][a, b]),
                         float(s["saa"][b, a]), float(s["sab"][a, b]))
            out.append((cols[a], cols[b], n, 1.0 if a == b and r is not None else r))
    return out


def target_moments(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Per column x against ``target`` y, over rows where both are non-NULL: ``(feature, n, slope,
    intercept, r2, corr)`` of the least-squares line ``y = intercept + slope x``; NULL when x is
    constant or fewer than two rows remain. One keyed aggregate, added up before it is shuffled."""
    pairs = unpivot_columns(df.withColumn("__target", F.col(target).cast("double")), ["__target"], cols,
                            as_type="double", variable="feature", value="x")
    sums = pairs.groupBy("feature").agg(*[
        getattr(F, f"regr_{part}")("__target", "x").alias(part) for part in ("count", "avgx", "avgy", "sxx", "syy", "sxy")])
    # A table without rows still has one line per column.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    corr = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / (F.sqrt("sxx") * F.sqrt("syy")))
    corr = F.when(corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
    return names.join(sums, "feature", "left").select(
        "feature", F.coalesce("count", F.lit(0)).cast("bigint").alias("n"), slope.alias("slope"),
        (F.col("avgy") - slope * F.col("avgx")).alias("intercept"), (corr * corr).alias("r2"), corr.alias("corr"))


def moments(vectors: DataFrame, col: str) -> tuple[float, np.ndarray, np.ndarray]:
    """``(n, mean, population covariance)`` of a vector column, from one-pass JVM aggregates
    (``Summarizer`` and ``Correlation``); constant slots get zero covariance."""
    vectors = vectors.select(col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = vectors.select(Summarizer.metrics("mean", "variance", "count").summary(F.col(col)).alias("s")).first()["s"]
        n = float(summary["count"])
        if n == 0:
            return 0.0, np.zeros(0), np.zeros((0, 0))
        mean = summary["mean"].toArray()
        std = np.sqrt(np.maximum(summary["variance"].toArray(), 0.0))
        if n > 1:
            corr = np.nan_to_num(Correlation.corr(vectors, col, "pearson").first()[0].toArray(), nan=0.0)
            cov = corr * np.outer(std, std) * ((n - 1) / n)
        else:
            cov = np.zeros((len(mean), len(mean)))
        return n, mean, cov
    finally:
        vectors.unpersist()


def second_moments(vectors: DataFrame, col: str) -> np.ndarray:
    """``sum(v v^T)`` over all rows of a vector column, computed on executors."""
    n, mean, cov = moments(vectors, col)
    return n * (cov + np.outer(mean, mean))


def density_grid(long: DataFrame, bins: int = 20) -> DataFrame:
    """Two-dimensional equal-width bin counts ``(feature, x_bin, y_bin, n)`` of a long table
    ``(feature, x, y)``; each feature's axes span its own min and max, the max falls in the last
    bin and a constant axis has one bin. Bounds are one row per feature, broadcast back."""
    pairs = long.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    bounds = pairs.groupBy("feature").agg(F.min("x").alias("xlo"), F.max("x").alias("xhi"),
                                          F.min("y").alias("ylo"), F.max("y").alias("yhi"))

    def bin_of(v, lo, hi):
        width = (F.col(hi) - F.col(lo)) / F.lit(float(bins))
        raw = F.floor((F.col(v) - F.col(lo)) / width).cast("int") + 1
        return F.when(F.col(hi) == F.col(lo), F.lit(1)).otherwise(F.least(raw, F.lit(bins)))

    joined = pairs.join(F.broadcast(bounds), "feature")
    return (joined.groupBy("feature", bin_of("x", "xlo", "xhi").alias("x_bin"), bin_of("y", "ylo", "yhi").alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("n")))
