"""Feature encoding pipelines and the fitted parameters behind them.

Two MLlib pipelines turn prepared rows into model input:

* linear: level indices (most frequent first, NULL and unseen levels one extra index), one-hot
  slots without that extra bucket, continuous columns first, every slot divided by its
  interquartile range;
* tree: the same indices used directly as slots, small-cardinality slots re-indexed as
  categories, then the same range scaling.

Each encoder is a single multi-column stage, so fitting costs one pass per stage rather than one
per column. Models read the linear encoding as plain
columns (``linear_slots``), which leave out the slots that the scaling zeroes. For the linear encoding the interquartile ranges come from aggregates instead of a
per-slot sketch over the assembled vectors: continuous slots use counts of their values (relative
rank error 5e-4 at most) and a one-hot slot, being the indicator of one level, has its quartiles fixed
exactly by that level's count. The division is then an ``ElementwiseProduct`` stage, so the fitted
pipeline saves and loads like any other. The helpers below read fitted parameters (level lists,
category maps, ranges) back as small DataFrames.
"""

from __future__ import annotations

import math

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (ElementwiseProduct, OneHotEncoder, RobustScaler, StringIndexer, StringIndexerModel,
                                VectorAssembler, VectorIndexer, VectorIndexerModel)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casaml.operators.relational import unpivot_columns
from casaml.operators.roles import ColumnRoles

FEATURES = "features"
INDEXED = "indexed_features"
SCALED = "scaled_features"


def index_col(c: str) -> str:
    return f"{c}__index"


def onehot_col(c: str) -> str:
    return f"{c}__onehot"


def string_indexer(categorical: Sequence[str]) -> StringIndexer:
    return StringIndexer(inputCols=list(categorical), outputCols=[index_col(c) for c in categorical],
                         handleInvalid="keep", stringOrderType="frequencyDesc")


def level_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, int]]:
    """How often each column has each of its levels (not NULL), from one pass: tasks count their own rows first."""

    def count(batches):
        found = {c: Counter() for c in columns}
        for batch in batches:
            for c in columns:
                for item in pc.value_counts(batch.column(c)).to_pylist():
                    found[c][item["values"]] += item["counts"]
        rows = [(c, level, n) for c in columns for level, n in found[c].items() if level is not None]
        for at in range(0, len(rows), 10_000):
            names, levels, times = zip(*rows[at: at + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(levels), pa.array(times, pa.int64())], names=["column", "level", "n"])

    texts = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    out: dict[str, dict[str, int]] = {c: {} for c in columns}
    for r in texts.mapInArrow(count, "column string, level string, n long").groupBy("column", "level").agg(F.sum("n").alias("n")).collect():
        out[r["column"]][r["level"]] = r["n"]
    return out


def range_scaler(input_col: str) -> RobustScaler:
    """Divide each slot by its interquartile range, without centring; a zero range zeroes the slot."""
    return RobustScaler(inputCol=input_col, outputCol=SCALED, withCentering=False, withScaling=True,
                        lower=0.25, upper=0.75, relativeError=0.001)


def indicator_quartile_range(count: int, rows: int) -> float:
    """Interquartile range of a 0/1 column with ``count`` ones among ``rows`` (quartile q is the
    value at rank ``ceil(q * rows)`` of the sorted column, zeros first)."""
    zeros = rows - count

    def quantile(q):
        return 0.0 if max(1, math.ceil(q * rows)) <= zeros else 1.0

    return quantile(0.75) - quantile(0.25)


def quartile_ranges(df: DataFrame, columns: Sequence[str], accuracy: int = 2000, chunk_rows: int = 200_000) -> dict[str, float]:
    """Interquartile range of each numeric column, from one pass; 0 for a column without values.

    Tasks count the values of some rows at a time. Where these have more than ``accuracy`` different values, evenly
    spaced ones stand for all, so quartiles are within ``rows / accuracy`` ranks of exact. Otherwise they are exact.
    """

    def points(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = []
        for at, c in enumerate(columns):
            rows = pa.chunked_array([p.column(c) for p in parts]).drop_null().to_numpy()
            values, n = np.unique(rows, return_counts=True)
            if len(values) > accuracy:
                edges = np.linspace(0, len(rows), accuracy + 1).astype(np.int64)
                values, n = np.repeat(values, n)[(edges[:-1] + edges[1:]) // 2], np.diff(edges)
            found.append((np.full(len(values), at, np.int32), values, n.astype(np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["at", "value", "n"])

    def count(batches):
        parts, rows = [], 0
        for batch in batches:
            parts, rows = [*parts, batch], rows + batch.num_rows
            if rows >= chunk_rows:
                yield points(parts)
                parts, rows = [], 0
        if rows:
            yield points(parts)

    def middle(table: pa.Table) -> pa.Table:
        table = table.sort_by("value")
        ends = np.cumsum(table["n"].to_numpy())
        low, high = table["value"].to_numpy()[np.searchsorted(ends, [math.ceil(ends[-1] / 4), math.ceil(ends[-1] * 3 / 4)])]
        return pa.table({"at": table["at"][:1], "range": [high - low]})

    if not columns:
        return {}
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).mapInArrow(count, "at int, value double, n long")
    found = values.groupBy("at", "value").agg(F.sum("n").alias("n")).groupBy("at").applyInArrow(middle, "at int, range double")
    return dict.fromkeys(columns, 0.0) | {columns[r["at"]]: r["range"] for r in found.collect()}


def linear_slot_ranges(train: DataFrame, roles: ColumnRoles, labels: dict[str, list[str]],
                       accuracy: int = 2000) -> list[float]:
    """Interquartile range of every linear slot over ``train`` (continuous columns, then each
    categorical's one-hot slots), from counts of values and of levels. Continuous quartiles are within
    ``rows / accuracy`` ranks of exact (half the 0.001 relative error of a robust scaler's
    default sketch); one-hot quartiles are exact."""
    rows = train.count()
    ranges = quartile_ranges(train, list(roles.continuous), accuracy)
    out = [float(ranges[c]) for c in roles.continuous]
    counts = level_counts(train, roles.categorical)
    for c in roles.categorical:
        out.extend(indicator_quartile_range(counts[c].get(lv, 0), rows) for lv in labels[c])
    return out


def fit_linear_encoders(train: DataFrame, roles: ColumnRoles, zero_iqr: str = "zero") -> PipelineModel:
    """Fit the linear encoding on ``train``: level indexer, one-hot slots, assembly, and division of
    every slot by its interquartile range.

    ``zero_iqr`` decides slots whose range is 0: ``"zero"`` sets them to 0 (the usual robust
    scaling, which also erases any one-hot level rarer than about a quarter of rows), ``"keep"``
    divides them by 1 so rare levels still reach the model.
    """
    if zero_iqr not in ("zero", "keep"):
        raise ValueError("zero_iqr must be 'zero' or 'keep'")
    cats = list(roles.categorical)
    indexer = string_indexer(cats).fit(train)
    onehot = OneHotEncoder(inputCols=[index_col(c) for c in cats], outputCols=[onehot_col(c) for c in cats],
                           dropLast=True).fit(indexer.transform(train))
    assembler = VectorAssembler(inputCols=list(roles.continuous) + [onehot_col(c) for c in cats], outputCol=FEATURES)
    ranges = linear_slot_ranges(train, roles, level_labels(indexer))
    fallback = 0.0 if zero_iqr == "zero" else 1.0
    scaler = ElementwiseProduct(scalingVec=Vectors.dense([1.0 / r if r > 0 else fallback for r in ranges]),
                                inputCol=FEATURES, outputCol=SCALED)
    return PipelineModel(stages=[indexer, onehot, assembler, scaler])


def linear_slots(encoders: PipelineModel) -> tuple[dict[int, Column], int]:
    """The slots of a fitted linear encoding as columns of prepared rows, by position, and the number of all slots.

    They hold what ``encoders.transform`` puts into the scaled vector. Slots that the scaling zeroes are left out. As
    there, a continuous column without a value is an error.
    """
    labels, continuous = level_labels(encoders), stage_of(encoders, VectorAssembler).getInputCols()
    continuous = continuous[: len(continuous) - len(labels)]
    scales = stage_of(encoders, ElementwiseProduct).getScalingVec().toArray()
    slots = [(c, None) for c in continuous] + [(c, lv) for c, levels in labels.items() for lv in levels]
    found = {}
    for at in scales.nonzero()[0]:
        c, level = slots[at]
        if level is None:
            value = F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.raise_error(F.lit(f"{c} has no value")).cast("double"))
        else:
            value = F.when(F.col(c).cast("string") == F.lit(level), 1.0).otherwise(0.0)
        found[int(at)] = value * F.lit(float(scales[at]))
    return found, len(slots)


def tree_pipeline(roles: ColumnRoles, max_categories: int = 20, scale: bool = True) -> Pipeline:
    cats = list(roles.categorical)
    stages = [
        string_indexer(cats),
        VectorAssembler(inputCols=list(roles.continuous) + [index_col(c) for c in cats], outputCol=FEATURES),
        VectorIndexer(inputCol=FEATURES, outputCol=INDEXED, maxCategories=max_categories, handleInvalid="keep"),
    ]
    return Pipeline(stages=stages + [range_scaler(INDEXED)] if scale else stages)


def stage_of(model: PipelineModel, kind):
    return next(s for s in model.stages if isinstance(s, kind))


@dataclass(frozen=True)
class SlotLayout:
    """Names of the slots of an encoded vector: ``feature`` is the display name and ``column`` /
    ``level`` say where a one-hot slot comes from (``level`` is None for a continuous slot)."""
    feature: tuple[str, ...]
    column: tuple[str, ...]
    level: tuple[str | None, ...]


def level_labels(model) -> dict[str, list[str]]:
    """Fitted levels per categorical column, index order (from a pipeline or an indexer)."""
    indexer: StringIndexerModel = model if isinstance(model, StringIndexerModel) else stage_of(model, StringIndexerModel)
    return dict(zip(indexer.getInputCols(), indexer.labelsArray))


def linear_layout(roles: ColumnRoles, labels: dict[str, list[str]]) -> SlotLayout:
    feature, column, level = list(roles.continuous), list(roles.continuous), [None] * len(roles.continuous)
    for c in roles.categorical:
        for lv in labels[c]:
            feature.append(f"{c}={lv}")
            column.append(c)
            level.append(lv)
    return SlotLayout(tuple(feature), tuple(column), tuple(level))


def tree_layout(roles: ColumnRoles) -> SlotLayout:
    names = list(roles.continuous) + list(roles.categorical)
    return SlotLayout(tuple(names), tuple(names), tuple([None] * len(names)))


def level_index_frame(spark: SparkSession, model) -> DataFrame:
    """``(column, level, index)`` of a fitted indexer, plus ``(column, NULL, k)`` for the bucket
    that takes NULL and unseen levels."""
    rows = []
    for c, labels in level_labels(model).items():
        rows.extend((c, lv, i) for i, lv in enumerate(labels))
        rows.append((c, None, len(labels)))
    return spark.createDataFrame(rows, "column string, level string, index int")


def one_hot_frame(encoded: DataFrame, key: str, model) -> DataFrame:
    """``(key, column, width, slot)`` per row and categorical: the one-hot width and the hot slot,
    NULL when the value is NULL or unseen (an all-zero vector)."""
    labels = level_labels(model)
    cats = list(labels)
    widths = F.create_map(*[x for c in cats for x in (F.lit(c), F.lit(len(labels[c])))])
    long = unpivot_columns(encoded, [key], [index_col(c) for c in cats], as_type="int",
                           variable="__idx", value="__slot")
    column = F.regexp_replace(F.col("__idx"), "__index$", "")
    width = F.element_at(widths, column)
    return long.select(key, column.alias("column"), width.alias("width"),
                       F.when(F.col("__slot") < width, F.col("__slot")).alias("slot"))


def vector_index_frame(spark: SparkSession, model: PipelineModel, layout: SlotLayout) -> DataFrame:
    """``(slot, feature, value, code)`` for every slot the tree encoding treats as categorical."""
    indexer: VectorIndexerModel = stage_of(model, VectorIndexerModel)
    rows = [(int(slot), layout.feature[int(slot)], float(value), int(code))
            for slot, mapping in indexer.categoryMaps.items() for value, code in mapping.items()]
    return spark.createDataFrame(rows, "slot int, feature string, value double, code int")


def scale_factor_frame(spark: SparkSession, ranges: Sequence[float], layout: SlotLayout) -> DataFrame:
    """``(slot, feature, iqr, zeroed)``: the interquartile range of every slot."""
    rows = [(i, layout.feature[i], float(r), bool(r == 0.0)) for i, r in enumerate(ranges)]
    return spark.createDataFrame(rows, "slot int, feature string, iqr double, zeroed boolean")


def slot_moments(train: DataFrame, label: str, roles: ColumnRoles, layout: SlotLayout) -> DataFrame:
    """Exact unscaled moments of every linear slot over ``train``: ``(slot, feature, n, variance,
    r2)`` where ``variance`` is the sample variance and ``r2`` the squared Pearson correlation of
    the slot with ``label`` (NULL for a constant slot).

    Continuous slots come from one wide aggregate; a one-hot slot is the indicator of a level, so
    its moments follow from the level's row count and label sum, which one group-by over the
    unpivoted categoricals yields. No encoded vectors are materialized.
    """
    spark = train.sparkSession
    y = F.col(label).cast("double")
    base = train.agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.var_pop(y).alias("vy")).first()
    n, sy, vy = base["n"], base["sy"], base["vy"]
    cont = train.agg(*[F.struct(F.var_samp(F.col(c).cast("double")).alias("v"),
                                F.covar_pop(F.col(c).cast("double"), y).alias("c"),
                                F.var_pop(F.col(c).cast("double")).alias("vp")).alias(c)
                       for c in roles.continuous]).first()
    levels = unpivot_columns(train.withColumn("__y", y), ["__y"], list(roles.categorical), variable="column",
                             value="level")
    per_level = {(r["column"], r["level"]): (r["k"], r["s"]) for r in
                 levels.groupBy("column", "level").agg(F.count(F.lit(1)).alias("k"), F.sum("__y").alias("s")).collect()}
    rows = []
    for slot, (feat, col, lv) in enumerate(zip(layout.feature, layout.column, layout.level)):
        if lv is None:
            m = cont[col]
            var, cov, vx = m["v"], m["c"], m["vp"]
        else:
            k, s = per_level.get((col, lv), (0, 0.0))
            p = k / n if n else 0.0
            var = (k - k * p) / (n - 1) if n > 1 else None
            vx = p * (1 - p)
            cov = (s / n - p * (sy / n)) if n else None
        r2 = None
        if vx and vy and cov is not None and vx > 0 and vy > 0:
            r2 = float(min(1.0, cov * cov / (vx * vy)))
        rows.append((slot, feat, n, None if var is None else float(var), r2))
    return spark.createDataFrame(rows, "slot int, feature string, n bigint, variance double, r2 double")
