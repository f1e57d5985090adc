"""Regressors, evaluation and tuning on encoded DataFrames.

Linear models depend on the data only through the sums of products of their columns. One distributed pass adds these
up, and MLlib then fits the model to a few rows that have the same means and covariances. Boosted trees use MLlib's GBT.
Metrics are computed in one aggregate per table, grouped by split when there are several.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor, LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casaml.operators.encoding import SCALED

PREDICTION = "prediction"
#: Regularization, L1 ratio and iterations of the pure-L1 model.
LASSO = (0.05, 1.0, 250)


def elastic_net(label: str, reg: float = 0.3, l1_ratio: float = 0.8, max_iter: int = 10,
                features: str = SCALED) -> LinearRegression:
    return LinearRegression(featuresCol=features, labelCol=label, predictionCol=PREDICTION, regParam=reg,
                            elasticNetParam=l1_ratio, maxIter=max_iter)


def fit_elastic_net(df: DataFrame, label: str, reg: float = 0.3, l1_ratio: float = 0.8, max_iter: int = 10,
                    features: str = SCALED) -> LinearRegressionModel:
    """The deployed regressor: elastic net on the raw label."""
    return elastic_net(label, reg, l1_ratio, max_iter, features).fit(df)


def fit_lasso(df: DataFrame, label: str, reg: float = LASSO[0], max_iter: int = LASSO[2], features: str = SCALED):
    """Pure-L1 linear regression."""
    return elastic_net(label, reg, LASSO[1], max_iter, features).fit(df)


def fit_to_moments(spark: SparkSession, moments: np.ndarray, label: str, reg: float = 0.3, l1_ratio: float = 0.8, max_iter: int = 10,
                   features: str = SCALED) -> LinearRegressionModel:
    """The linear model that fits the rows from which :func:`fold_moments` took these sums of products."""
    return elastic_net(label, reg, l1_ratio, max_iter, features).fit(condensed(spark, moments, label, features, centred=False))


def predicted(slots: dict[int, Column], model: LinearRegressionModel) -> Column:
    """What a linear model predicts from the slots of an encoded vector, given as columns by position."""
    weights = model.coefficients.toArray()
    terms = [value * F.lit(float(weights[at])) for at, value in slots.items() if weights[at]]
    while len(terms) > 1:  # by pairs, so that the expression stays shallow
        terms = [sum(terms[i + 1: i + 2], terms[i]) for i in range(0, len(terms), 2)]
    return sum(terms, F.lit(float(model.intercept)))


def fit_gbt(df: DataFrame, label: str, max_iter: int = 10, max_depth: int = 5, step: float = 0.1,
            max_bins: int = 32, seed: int = 42, features: str = SCALED):
    """Boosted regression trees with squared loss and a fixed seed."""
    return GBTRegressor(featuresCol=features, labelCol=label, predictionCol=PREDICTION, maxIter=max_iter,
                        maxDepth=max_depth, stepSize=step, maxBins=max_bins, lossType="squared",
                        seed=seed).fit(df)


def training_summary(model: LinearRegressionModel) -> tuple[float, float]:
    """In-sample ``(rmse, r2)`` a fitted linear model reports for its training rows."""
    summary = model.summary
    return float(summary.rootMeanSquaredError), float(summary.r2)


def regression_metrics(predictions: DataFrame, label: str, prediction: str = PREDICTION,
                       by: Sequence[str] = ()) -> DataFrame:
    """``(by..., rows, rmse, r2)`` over rows with a non-NULL label; R² is measured against each
    group's own label mean. One aggregate (partial sums per partition, merged after the shuffle)."""
    y = F.col(label).cast("double")
    err = y - F.col(prediction)
    rows = predictions.where(y.isNotNull())
    agg = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("__sse"),
                                F.var_pop(y).alias("__var"))
    return agg.select(*by, "rows", F.sqrt(F.col("__sse") / F.col("rows")).alias("rmse"),
                      (F.lit(1.0) - F.try_divide(F.col("__sse"), F.col("__var") * F.col("rows"))).alias("r2"))


def residuals(predictions: DataFrame, key: str, label: str, prediction: str = PREDICTION) -> DataFrame:
    """``(key, label, prediction, residual)`` with residual = label - prediction."""
    return predictions.select(key, label, F.col(prediction).alias("prediction"),
                              (F.col(label) - F.col(prediction)).alias("residual"))


def tuning_grid(regs=(0.05, 0.09, 0.5, 2.0), l1_ratios=(0.0, 0.5, 1.0), max_iters=(100, 250)):
    return [(float(r), float(a), int(m)) for r in regs for a in l1_ratios for m in max_iters]


def _sums(matrices: pa.ChunkedArray) -> bytes:
    """The sum of matrices that have been stored as bytes."""
    total = None
    for stored in matrices:
        one = np.frombuffer(stored.as_buffer())
        total = one.copy() if total is None else np.add(total, one, out=total)
    return total.tobytes()


def fold_moments(df: DataFrame, label: str, fold_col: str, features: str = SCALED, parts: int = 64) -> dict[int, np.ndarray]:
    """For each fold, the sums of products of all pairs among 1, the features and the label, from one pass.

    Each task adds up its rows' matrices; those of a fold are then added in two steps, ``parts`` at a time, so that no task
    gets the matrices of all others. Rows without a label are left out.
    """

    def of_rows(batches):
        own: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            y, fold = (batch.column(c).to_numpy() for c in ("y", "fold"))
            x = batch.column("x").flatten().to_numpy().reshape(len(y), -1)
            rows = np.column_stack([np.ones(len(y)), x, y])
            for k in np.unique(fold):
                part = rows[fold == k]
                own[int(k)] = own.get(int(k), 0) + part.T @ part
        if own:
            part = TaskContext.get().partitionId() % parts
            yield pa.RecordBatch.from_pydict({"fold": pa.array(own, pa.int32()), "part": pa.array([part] * len(own), pa.int32()),
                                              "sums": pa.array([m.tobytes() for m in own.values()], pa.binary())})

    def of_group(table: pa.Table) -> pa.Table:
        return pa.table({"fold": table["fold"][:1], "part": pa.array([0], pa.int32()), "sums": pa.array([_sums(table["sums"])], pa.binary())})

    x = F.col(features) if isinstance(df.schema[features].dataType, T.ArrayType) else vector_to_array(F.col(features))
    rows = df.select(F.col(fold_col).cast("int").alias("fold"), F.col(label).cast("double").alias("y"), x.alias("x")).where("y is not null")
    kind = "fold int, part int, sums binary"
    sums = rows.mapInArrow(of_rows, kind).groupBy("fold", "part").applyInArrow(of_group, kind).groupBy("fold").applyInArrow(of_group, kind)
    found = {r["fold"]: np.frombuffer(r["sums"]) for r in sums.collect()}
    return {fold: flat.reshape(math.isqrt(len(flat)), -1) for fold, flat in found.items()}


def slot_moments_by_fold(df: DataFrame, label: str, fold_col: str, slots: dict[int, Column], size: int) -> dict[int, np.ndarray]:
    """:func:`fold_moments` of encoded vectors with ``size`` slots, of which only the given ones can differ from 0."""
    narrow = df.select(fold_col, label, F.array(*slots.values()).cast("array<double>").alias(SCALED))
    at, out = np.ix_(*[[0, *(k + 1 for k in slots), size + 1]] * 2), {}
    for fold, sums in fold_moments(narrow, label, fold_col).items():
        out[fold] = np.zeros((size + 2, size + 2))
        out[fold][at] = sums
    return out


def condensed(spark: SparkSession, moments: np.ndarray, label: str, features: str = SCALED, centred: bool = True) -> DataFrame:
    """A few rows with the same variances and covariances as those that the moments were taken from, and means of 0
    or, unless ``centred``, the same means.

    The coefficients of a linear model that is fitted by least squares depend on these alone, so they come out the
    same. There is one row more than there are columns that vary.
    """
    mean = moments[0] / moments[0, 0]
    covariance = moments / moments[0, 0] - np.outer(mean, mean)
    varies = np.flatnonzero(np.diag(covariance) > 1e-14 * np.diag(moments) / moments[0, 0])
    size = len(varies) + 1
    # Orthonormal columns, each with a mean of 0: cosines of rising frequency.
    waves = np.sqrt(2 / size) * np.cos(np.pi / size * np.outer(np.arange(size) + 0.5, np.arange(1, size)))
    spread = np.sqrt(np.diag(covariance)[varies])
    values, vectors = np.linalg.eigh(covariance[np.ix_(varies, varies)] / np.outer(spread, spread))
    rows = np.zeros((size, len(mean)))
    rows[:, varies] = np.sqrt(size) * waves @ (np.sqrt(np.maximum(values, 0))[:, None] * vectors.T) * spread
    if not centred:
        rows += mean
    return spark.createDataFrame([(Vectors.dense(r[1:-1]), float(r[-1])) for r in rows], [features, label]).coalesce(1)


def cross_validate(df: DataFrame, label: str, fold_col: str, settings, parallelism: int = 8, features: str = SCALED) -> list[tuple[float, float, int, float]]:
    """Mean held-out RMSE of every ``(reg, l1_ratio, max_iter)`` setting over the folds.

    ``fold_col`` assigns rows to folds (a hash of the key, so folds do not change with
    partitioning). The data is read once, for each fold's sums of products. The models of all settings are fitted to a
    few rows that stand for the other folds, and a fold's own sums give the error, so neither takes longer with more data.
    """
    return cross_validate_moments(df.sparkSession, fold_moments(df, label, fold_col, features), label, settings, parallelism, features)


def cross_validate_moments(spark: SparkSession, folds: dict[int, np.ndarray], label: str, settings, parallelism: int = 8,
                           features: str = SCALED) -> list[tuple[float, float, int, float]]:
    """:func:`cross_validate` from the folds' sums of products."""
    total = sum(folds.values())
    rows = {k: condensed(spark, total - own, label, features).persist() for k, own in folds.items()}

    def held_out_rmse(task) -> float:
        setting, k = task
        model = elastic_net(label, *setting, features).fit(rows[k])
        own, mean = folds[k], (total - folds[k])[0] / (total - folds[k])[0, 0]
        slopes = np.append(-model.coefficients.toArray(), 1.0)
        weights = np.concatenate([[-(mean[1:] @ slopes)], slopes])
        return float(np.sqrt(max(weights @ own @ weights, 0) / own[0, 0]))

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            errors = list(pool.map(held_out_rmse, [(s, k) for s in settings for k in folds]))
    finally:
        for few in rows.values():
            few.unpersist()
    return [(*s, sum(errors[i * len(folds):(i + 1) * len(folds)]) / len(folds)) for i, s in enumerate(settings)]


def choose_setting(results: Sequence[tuple[float, float, int, float]]) -> tuple[float, float, int, float]:
    """Lowest mean RMSE; ties by smaller regularization, L1 ratio, then iterations."""
    return min(results, key=lambda t: (t[3], t[0], t[1], t[2]))
