"""Sale-price modelling jobs: encode, train, tune, compare, save, load and score.

The deployed model is an elastic net on the raw sale price over the linear encoding, fitted on
the train side of a keyed 80/20 split. Every job prepares rows with the housing spec, refuses to
fit while NULLs remain, and fits encoders on the train split only.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casaml.functions.hashing import fold_number, split_label
from casaml.operators import cleaning, encoding, models
from casaml.operators.prepare import derive, fill_constant
from casaml.operators.relational import preview, table_shape, union_all, unpivot_columns
from casaml.operators.roles import ColumnRoles, column_roles
from casaml.plans import housing
from casaml.session import fresh_dir
from casaml.sources.tables import read_table

SPLIT = "split"
FOLD = "fold"


@dataclass
class PriceModel:
    """A fitted encoder pipeline and regressor, with the roles they were fitted for."""
    roles: ColumnRoles
    encoders: PipelineModel
    regressor: object

    def predict(self, prepared: DataFrame) -> DataFrame:
        return predict(self.encoders, self.regressor, prepared)


def predict(encoders: PipelineModel, regressor, prepared: DataFrame) -> DataFrame:
    """Prepared rows with the prediction of a fitted regressor. Linear models are evaluated as one expression."""
    if isinstance(regressor, LinearRegressionModel):
        return prepared.withColumn(models.PREDICTION, models.predicted(encoding.linear_slots(encoders)[0], regressor))
    return regressor.transform(encoders.transform(prepared))


def fit_linear_model(train: DataFrame, encoders: PipelineModel, reg: float = 0.3, l1_ratio: float = 0.8, max_iter: int = 10) -> LinearRegressionModel:
    """The elastic net on the linear encoding of ``train``, from one pass over it."""
    sums = models.slot_moments_by_fold(train.withColumn(FOLD, F.lit(0)), housing.LABEL, FOLD, *encoding.linear_slots(encoders))
    return models.fit_to_moments(train.sparkSession, sums[0], housing.LABEL, reg, l1_ratio, max_iter)


def roles_for(prepared: DataFrame) -> ColumnRoles:
    return column_roles(prepared.schema, housing.NEVER_FEATURES, housing.ALSO_CATEGORICAL)


def with_split(prepared: DataFrame) -> DataFrame:
    return prepared.withColumn(SPLIT, split_label(F.col(housing.KEY)))


def split_prepared_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared sales (one row per id) with their keyed split."""
    return with_split(housing.prepared_sales(spark, base_dir))


def guard(prepared: DataFrame, cols=None) -> None:
    """Fail before fitting when NULLs remain, naming the columns."""
    cleaning.null_guard(prepared, cols)


def fit_encoders(train: DataFrame, roles: ColumnRoles, kind: str = "linear") -> PipelineModel:
    if kind == "linear":
        return encoding.fit_linear_encoders(train, roles)
    return encoding.tree_pipeline(roles).fit(train)


def fit_price_model(split_df: DataFrame, reg: float = 0.3, l1_ratio: float = 0.8, max_iter: int = 10) -> PriceModel:
    """Guard, fit the linear encoders on the train split and the elastic net on its encoding."""
    guard(split_df.drop(SPLIT))
    roles = roles_for(split_df.drop(SPLIT))
    train = split_df.where(F.col(SPLIT) == "train")
    encoders = fit_encoders(train, roles)
    regressor = fit_linear_model(train, encoders, reg, l1_ratio, max_iter)
    return PriceModel(roles, encoders, regressor)


def split_metrics(model, split_df: DataFrame, encoders: PipelineModel | None = None) -> DataFrame:
    """``(split, rows, rmse, r2)`` of a model over both splits, in one pass."""
    predicted = predict(encoders or model.encoders, model.regressor if isinstance(model, PriceModel) else model, split_df)
    return models.regression_metrics(predicted, housing.LABEL, by=[SPLIT])


def _eager(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize a small report (a handful of rows) so cached inputs can be released."""
    return spark.createDataFrame(df.collect(), df.schema)


def save_price_model(model: PriceModel, folder: str) -> dict[str, str]:
    """Save encoders and regressor to sub-folders of ``folder`` (overwriting), plus the feature
    spec and roles they were fitted for."""
    paths = {"encoders": f"{folder}/encoders", "regressor": f"{folder}/regressor", "spec": f"{folder}/spec"}
    model.encoders.write().overwrite().save(paths["encoders"])
    model.regressor.write().overwrite().save(paths["regressor"])
    spark = SparkSession.getActiveSession()
    meta = json.dumps({"spec": json.loads(housing.HOUSING_SPEC.to_json()),
                       "categorical": list(model.roles.categorical), "continuous": list(model.roles.continuous)})
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(paths["spec"])
    return paths


def load_price_model(folder: str, spark: SparkSession | None = None) -> PriceModel:
    """Load a model saved by :func:`save_price_model`, reading through ``spark`` when given."""
    spark = spark or SparkSession.getActiveSession()
    meta = json.loads(spark.read.text(f"{folder}/spec").first()["value"])
    roles = ColumnRoles(tuple(meta["categorical"]), tuple(meta["continuous"]))
    return PriceModel(roles, PipelineModel.read().session(spark).load(f"{folder}/encoders"),
                      LinearRegressionModel.read().session(spark).load(f"{folder}/regressor"))


def train_job(spark: SparkSession, sales: DataFrame, model_dir: str | None,
              synthetic: DataFrame | None = None) -> tuple[DataFrame, PriceModel]:
    """Optional union with generated rows, prepare, guard, split, fit, report, save.

    Returns the per-split metrics and the fitted model. The prepared rows are cached for the
    passes of the fit (indexer, scaler, regressor, metrics) and released afterwards.
    """
    rows = sales
    if synthetic is not None:
        for name, df in (("real", sales), ("synthetic", synthetic)):
            shape = table_shape(df, name).first()
            print(f"before appending: {name} has {shape['rows']} rows and {shape['columns']} columns")
        rows = union_all([sales, synthetic.select(*sales.columns)])
        shape = table_shape(rows, "combined").first()
        print(f"after appending: {shape['rows']} rows and {shape['columns']} columns")
    split_df = with_split(housing.prepare_houses(rows)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_price_model(split_df)
        metrics = _eager(spark, split_metrics(model, split_df))
    finally:
        split_df.unpersist()
    if model_dir:
        save_price_model(model, model_dir)
    return metrics, model


def train_price_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the deployed model on sales and report fit per split; models are saved under the
    session's shared folder."""
    metrics, _ = train_job(spark, housing.load_sales(spark, base_dir), fresh_dir(spark, "price-model"))
    return metrics


def train_price_model_augmented(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on real sales plus every generated sale, appended before the split."""
    metrics, _ = train_job(spark, housing.load_sales(spark, base_dir), fresh_dir(spark, "price-model-augmented"),
                           synthetic=housing.load_synthetic(spark, base_dir))
    return metrics


def score_job(spark: SparkSession, listings: DataFrame, model_dir: str, out_dir: str) -> DataFrame:
    """Price unlabelled listings with saved models, write ``Id,SalePrice`` as headered CSV and show five of them.

    Fails, naming the columns, when a continuous feature is still NULL after preparation.
    Scoring is a narrow projection: no shuffle, one pass over the listings.
    """
    model = load_price_model(model_dir)
    prepared = housing.prepare_houses(listings)
    guard(prepared, list(model.roles.continuous))
    predictions = write_predictions(model, prepared, out_dir)
    preview(predictions, 5, housing.KEY).show()
    return predictions


def write_predictions(model: PriceModel, prepared: DataFrame, out_dir: str) -> DataFrame:
    """Write the prices of prepared listings as ``Id,SalePrice``, overwriting, and read them back."""
    scored = model.predict(prepared).select(F.col(housing.KEY).alias("Id"),
                                             F.col(models.PREDICTION).cast("double").alias("SalePrice"))
    scored.write.mode("overwrite").option("header", True).csv(out_dir)
    return read_predictions(prepared.sparkSession, out_dir)


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.option("header", True).schema("Id bigint, SalePrice double").csv(out_dir)
            .select(F.col("Id").alias(housing.KEY), F.col("SalePrice").alias(housing.LABEL)))


def score_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save the deployed model, then price every listing from the saved folders."""
    model_dir = fresh_dir(spark, "price-model")
    train_job(spark, housing.load_sales(spark, base_dir), model_dir)
    return score_job(spark, housing.load_listings(spark, base_dir), model_dir, fresh_dir(spark, "listing-prices"))


def null_features(names) -> Column:
    """The names of those columns that are NULL in a row, in order and joined by commas; NULL when there are none."""
    return F.nullif(F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in sorted(names)]), F.lit(""))


def score_complete_listings(spark: SparkSession, listings: DataFrame, model_dir: str, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Price the listings that have all continuous features; write the others, with what they lack, to a quarantine table."""
    model = load_price_model(model_dir)
    prepared = housing.prepare_houses(listings).withColumn("null_features", null_features(model.roles.continuous))
    held = prepared.where("null_features is not null").select(housing.KEY, "null_features")
    held.write.mode("overwrite").parquet(quarantine_dir)
    priced = write_predictions(model, prepared.where("null_features is null"), out_dir)
    return priced.withColumn("null_features", F.lit(None).cast("string")).unionByName(
        spark.read.schema(held.schema).parquet(quarantine_dir).withColumn(housing.LABEL, F.lit(None).cast("double")))


def score_listings_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save the deployed model, then price every listing draft that is complete enough."""
    model_dir = fresh_dir(spark, "price-model")
    train_job(spark, housing.load_sales(spark, base_dir), model_dir)
    return score_complete_listings(spark, read_table(spark, base_dir, "listing_drafts"), model_dir,
                                   fresh_dir(spark, "draft-prices"), fresh_dir(spark, "draft-quarantine"))


def holdout_error_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean error and RMSE of the deployed model on the holdout, per level of each categorical feature."""
    _, model = train_job(spark, housing.load_sales(spark, base_dir), None)
    holdout = split_prepared_sales(spark, base_dir).where(F.col(SPLIT) == "holdout")
    errors = model.predict(holdout).withColumn("error", F.col(models.PREDICTION) - F.col(housing.LABEL))
    levels = unpivot_columns(errors, ["error"], model.roles.categorical, variable="column", value="level")
    return levels.groupBy("column", "level").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("error").alias("mean_error"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"))


def backtest_price_model(spark: SparkSession, base_dir: str, years=(2007, 2008, 2009, 2010)) -> DataFrame:
    """For each year, the fit on its sales of the deployed model trained on all earlier sales."""
    prepared = housing.prepared_sales(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        guard(prepared)
        roles = roles_for(prepared)
        sold = [r["yr_sold"] for r in prepared.select("yr_sold").distinct().collect()]
        results = []
        for year in years:
            if year not in sold or min(sold) >= year:
                continue
            train = prepared.where(F.col("yr_sold") < year)
            encoders = fit_encoders(train, roles)
            regressor = fit_linear_model(train, encoders)
            test = predict(encoders, regressor, prepared.where(F.col("yr_sold") == year))
            fit = models.regression_metrics(test, housing.LABEL).first()
            results.append((year, train.count(), fit["rows"], fit["rmse"], fit["r2"]))
    finally:
        prepared.unpersist()
    return spark.createDataFrame(results, "test_year int, train_rows bigint, test_rows bigint, rmse double, r2 double")


def training_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residuals of the deployed model on its training rows."""
    split_df = split_prepared_sales(spark, base_dir)
    _, model = train_job(spark, housing.load_sales(spark, base_dir), None)
    train = split_df.where(F.col(SPLIT) == "train")
    return models.residuals(model.predict(train), housing.KEY, housing.LABEL)


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions on the holdout before and after saving and loading both models."""
    model_dir = fresh_dir(spark, "price-model-roundtrip")
    _, model = train_job(spark, housing.load_sales(spark, base_dir), model_dir)
    # Read back through a new session (own SQL conf and temporary views, shared context).
    loaded = load_price_model(model_dir, spark.newSession())
    holdout = split_prepared_sales(spark, base_dir).where(F.col(SPLIT) == "holdout")
    before = model.predict(holdout)
    keep = [c for c in holdout.columns]
    before = before.select(*keep, F.col(models.PREDICTION).alias("before"))
    after = loaded.predict(before)
    return after.select(housing.KEY, "before", F.col(models.PREDICTION).alias("after"))


def _fitted_split(spark, base_dir, kind="linear"):
    split_df = split_prepared_sales(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    guard(split_df.drop(SPLIT))
    roles = roles_for(split_df.drop(SPLIT))
    train = split_df.where(F.col(SPLIT) == "train")
    return split_df, roles, train, fit_encoders(train, roles, kind)


def _lasso_metrics(split_df: DataFrame, train: DataFrame, encoders: PipelineModel) -> DataFrame:
    lasso = fit_linear_model(train, encoders, *models.LASSO)
    return _eager(split_df.sparkSession, split_metrics(lasso, split_df, encoders))


def _gbt_metrics(split_df: DataFrame, train: DataFrame, encoders: PipelineModel) -> DataFrame:
    gbt = models.fit_gbt(encoders.transform(train), housing.LABEL)
    return _eager(split_df.sparkSession, split_metrics(gbt, split_df, encoders))


def fit_lasso_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pure-L1 linear model on the linear encoding, fit per split."""
    split_df, _, train, encoders = _fitted_split(spark, base_dir)
    try:
        return _lasso_metrics(split_df, train, encoders)
    finally:
        split_df.unpersist()


def fit_gbt_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted regression trees on the tree encoding, fit per split."""
    split_df, _, train, encoders = _fitted_split(spark, base_dir, "tree")
    try:
        return _gbt_metrics(split_df, train, encoders)
    finally:
        split_df.unpersist()


def tune_results(roles: ColumnRoles, train: DataFrame, encoders: PipelineModel):
    """Five-fold grid search on the train split; returns every setting's mean error, the best one and its refit model."""
    spark = train.sparkSession
    folded = train.withColumn(FOLD, fold_number(F.col(housing.KEY), 5, 7))
    folds = models.slot_moments_by_fold(folded, housing.LABEL, FOLD, *encoding.linear_slots(encoders))
    results = models.cross_validate_moments(spark, folds, housing.LABEL, models.tuning_grid())
    best = models.choose_setting(results)
    refit = models.fit_to_moments(spark, sum(folds.values()), housing.LABEL, best[0], best[1], best[2])
    return results, best, PriceModel(roles, encoders, refit)


def tune_price_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid-search the elastic net by five-fold cross-validation and refit the best setting."""
    split_df, roles, train, encoders = _fitted_split(spark, base_dir)
    try:
        results, best, tuned = tune_results(roles, train, encoders)
    finally:
        split_df.unpersist()
    save_price_model(tuned, fresh_dir(spark, "price-model-tuned"))
    rows = [(*found, found == best) for found in results]
    return spark.createDataFrame(rows, "reg_param double, l1_ratio double, max_iter int, mean_rmse double, chosen boolean")


def compare_price_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasso, tuned elastic net and boosted trees on both splits, in one metrics table.

    All models share the prepared sales, and the linear ones their encoders.
    """
    split_df, roles, train, encoders = _fitted_split(spark, base_dir)
    try:
        _, _, tuned = tune_results(roles, train, encoders)
        reports = {"lasso": _lasso_metrics(split_df, train, encoders), "tuned": _eager(spark, split_metrics(tuned, split_df)),
                   "gbt": _gbt_metrics(split_df, train, fit_encoders(train, roles, "tree"))}
    finally:
        split_df.unpersist()
    return union_all([report.withColumn("model", F.lit(name)) for name, report in reports.items()]).select("model", SPLIT, "rows", "rmse", "r2")


def elastic_net_one_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deployed elastic-net setting fitted on total area alone (train split).

    With one feature the penalized optimum has a closed form, so this fit doubles as a check of
    the solver. The solver runs to convergence (tight tolerance) so that the line is the optimum.
    """
    inputs = sorted(set(housing.ZERO_FILL) | set(housing.DROPPED) | {"lot_shape", "yr_sold", housing.LABEL})
    sales = derive(fill_constant(housing.load_sales(spark, base_dir, inputs), housing.ZERO_FILL, 0),
                   housing.HOUSING_SPEC)
    rows = (sales.where(split_label(F.col(housing.KEY)) == "train")
            .select(F.col("TotalArea").cast("double").alias("x"), F.col(housing.LABEL).cast("double").alias("y"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    vec = VectorAssembler(inputCols=["x"], outputCol="v").transform(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = LinearRegression(featuresCol="v", labelCol="y", regParam=0.3, elasticNetParam=0.8, maxIter=100,
                               tol=1e-12).fit(vec)
        slope, intercept = float(fit.coefficients[0]), float(fit.intercept)
        pred = vec.withColumn(models.PREDICTION, F.lit(intercept) + F.lit(slope) * F.col("x"))
        m = models.regression_metrics(pred, "y").first()
    finally:
        vec.unpersist()
    return spark.createDataFrame([(m["rows"], slope, intercept, m["rmse"], m["r2"])],
                                 "n bigint, slope double, intercept double, rmse double, r2 double")


_TRAIN = "(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.8"

ELASTIC_NET_ONE_FEATURE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM house_sales),
t AS (SELECT CAST(gr_liv_area + coalesce(total_bsmt_sf, 0) AS DOUBLE) AS x, CAST(sale_price AS DOUBLE) AS y
      FROM s WHERE {_TRAIN}),
m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
             covar_pop(x, y) AS c FROM t WHERE x IS NOT NULL AND y IS NOT NULL),
f AS (SELECT n, mx, my, sign(c / sx) * greatest(abs(c / sx) - 0.3 * 0.8, 0) / (1 + 0.3 * 0.2 / sy) / sx AS slope FROM m)
SELECT f.n, f.slope, f.my - f.slope * f.mx AS intercept,
       sqrt(avg(power(t.y - (f.my - f.slope * f.mx + f.slope * t.x), 2))) AS rmse,
       1 - sum(power(t.y - (f.my - f.slope * f.mx + f.slope * t.x), 2)) / (count(*) * var_pop(t.y)) AS r2
FROM t, f WHERE t.x IS NOT NULL AND t.y IS NOT NULL GROUP BY f.n, f.slope, f.my, f.mx
"""


def evaluate_neighbourhood_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE and R² on the holdout of predicting each sale by its neighbourhood's mean train price
    (the overall train mean for a neighbourhood without train prices)."""
    sales = housing.load_sales(spark, base_dir, ["neighborhood", housing.LABEL]).select(
        housing.KEY, "neighborhood", F.col(housing.LABEL).cast("double").alias("y"))
    sales = sales.withColumn(SPLIT, split_label(F.col(housing.KEY)))
    train = sales.where(F.col(SPLIT) == "train")
    overall = train.agg(F.avg("y")).first()[0]
    means = train.groupBy("neighborhood").agg(F.avg("y").alias("__mean"))
    holdout = sales.where((F.col(SPLIT) == "holdout") & F.col("y").isNotNull())
    joined = holdout.join(means.withColumnRenamed("neighborhood", "__n"),
                          holdout["neighborhood"].eqNullSafe(F.col("__n")), "left")
    pred = joined.withColumn(models.PREDICTION, F.coalesce(F.col("__mean"), F.lit(overall)))
    return models.regression_metrics(pred, "y")


NEIGHBOURHOOD_BASELINE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM house_sales),
t AS (SELECT * FROM s WHERE {_TRAIN}), h AS (SELECT * FROM s WHERE NOT ({_TRAIN})),
m AS (SELECT neighborhood, avg(CAST(sale_price AS DOUBLE)) AS mp FROM t GROUP BY neighborhood),
p AS (SELECT CAST(h.sale_price AS DOUBLE) AS y, coalesce(m.mp, (SELECT avg(CAST(sale_price AS DOUBLE)) FROM t)) AS yhat
      FROM h LEFT JOIN m ON h.neighborhood IS NOT DISTINCT FROM m.neighborhood WHERE h.sale_price IS NOT NULL)
SELECT count(*) AS rows, sqrt(avg(power(y - yhat, 2))) AS rmse,
       1 - sum(power(y - yhat, 2)) / (count(*) * var_pop(y)) AS r2 FROM p
"""


# Fitted encoder parameters, read back as tables.

def _indexed_split(spark, base_dir, cache_train: bool = False):
    """Prepared sales with their split, the roles, and the level indexer fitted on the train
    split (the only encoder stage these reports need). With ``cache_train`` the train split is
    cached before the fit, for callers that read it again (they release it)."""
    split_df = split_prepared_sales(spark, base_dir)
    roles = roles_for(split_df.drop(SPLIT))
    train = split_df.where(F.col(SPLIT) == "train")
    if cache_train:
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
    return split_df, roles, train, encoding.string_indexer(list(roles.categorical)).fit(train)


def string_index_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level-to-index maps of every categorical feature, fitted on the train split."""
    _, _, _, indexer = _indexed_split(spark, base_dir)
    return encoding.level_index_frame(spark, indexer)


def one_hot_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hot slot (or none) of every sale's categorical values under the fitted encoding."""
    split_df, _, _, indexer = _indexed_split(spark, base_dir)
    return encoding.one_hot_frame(indexer.transform(split_df), housing.KEY, indexer)


def vector_index_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tree encoding's category maps: categorical slots and the codes of their values."""
    split_df = split_prepared_sales(spark, base_dir)
    roles = roles_for(split_df.drop(SPLIT))
    encoders = encoding.tree_pipeline(roles, scale=False).fit(split_df.where(F.col(SPLIT) == "train"))
    return encoding.vector_index_frame(spark, encoders, encoding.tree_layout(roles))


def robust_scale_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The interquartile range of every linear slot on the train split, and which slots the
    scaling zeroes. The slots of integers that are also categorical come after those of all texts."""
    _, roles, train, indexer = _indexed_split(spark, base_dir, cache_train=True)
    roles = ColumnRoles(tuple(sorted(roles.categorical, key=housing.ALSO_CATEGORICAL.__contains__)), roles.continuous)
    try:
        labels = encoding.level_labels(indexer)
        ranges = encoding.linear_slot_ranges(train, roles, labels)
    finally:
        train.unpersist()
    return encoding.scale_factor_frame(spark, ranges, encoding.linear_layout(roles, labels))


def _slot_moments(spark, base_dir):
    split_df, roles, train, indexer = _indexed_split(spark, base_dir, cache_train=True)
    try:
        layout = encoding.linear_layout(roles, encoding.level_labels(indexer))
        return _eager(spark, encoding.slot_moments(train, housing.LABEL, roles, layout))
    finally:
        train.unpersist()


def univariate_select_slots(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` linear slots most correlated with price (F-regression order), ranked."""
    moments = _slot_moments(spark, base_dir).where(F.col("r2").isNotNull())
    from pyspark.sql import Window
    ranked = moments.withColumn("rank", F.row_number().over(Window.orderBy(F.col("r2").desc(), F.col("slot"))))
    return ranked.where(F.col("rank") <= k).select("slot", "feature", "r2", F.col("rank").cast("int"))


def variance_select_slots(spark: SparkSession, base_dir: str, threshold: float = 0.0) -> DataFrame:
    """Linear slots whose train-split sample variance exceeds ``threshold``."""
    return _slot_moments(spark, base_dir).where(F.col("variance") > F.lit(threshold)).select(
        "slot", "feature", "variance")


def _encoded_vectors(spark, base_dir, kind):
    split_df, _, _, encoders = _fitted_split(spark, base_dir, kind)
    split_df.unpersist()
    encoded = encoders.transform(split_df)
    return encoded.select(housing.KEY, SPLIT, vector_to_array(F.col(encoding.SCALED)).alias("features"))


def linear_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale under the fitted linear encoding: ``(id, split, features)``."""
    return _encoded_vectors(spark, base_dir, "linear")


def tree_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale under the fitted tree encoding: ``(id, split, features)``."""
    return _encoded_vectors(spark, base_dir, "tree")
