"""Encoding, training, saving, scoring and ranking: laws, closed forms and SQL cross-checks."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType
from casaml.functions.scalar import ordinal_code
from casaml.operators import models
from casaml.operators.cleaning import NullGuardError
from casaml.plans import housing, modelling
from compare import duck

SPLIT_SQL = ("(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)")
TRAIN_SALES = f"WITH sales AS (SELECT DISTINCT * FROM house_sales WHERE {SPLIT_SQL} < 0.8)\n"
HOLDOUT_SALES = f"WITH sales AS (SELECT DISTINCT * FROM house_sales WHERE {SPLIT_SQL} >= 0.8)\n"


@pytest.fixture(scope="module")
def trained(spark, mid_dir):
    folder = os.path.join(spark.sparkContext.getCheckpointDir(), "test-price-model")
    metrics, model = modelling.train_job(spark, housing.load_sales(spark, mid_dir), folder)
    return {r["split"]: r for r in metrics.collect()}, model, folder


def test_train_metrics_meet_bar_and_row_counts(trained, mid_dir):
    metrics, _, _ = trained
    con = duck(mid_dir)
    n_train = con.execute(TRAIN_SALES + "SELECT count(*) FROM sales").fetchone()[0]
    n_hold, sd = con.execute(HOLDOUT_SALES + "SELECT count(*), stddev_pop(sale_price) FROM sales").fetchone()
    assert metrics["train"]["rows"] == n_train and metrics["holdout"]["rows"] == n_hold
    assert metrics["holdout"]["r2"] > 0.5 and metrics["holdout"]["rmse"] < sd


def test_null_guard_stops_training_on_odd_rows(spark, odd_dir):
    with pytest.raises(NullGuardError) as err:
        modelling.train_job(spark, housing.load_sales(spark, odd_dir), None)
    assert "lot_area" in str(err.value)


def test_saved_models_predict_identically(spark, trained, mid_dir):
    _, model, folder = trained
    loaded = modelling.load_price_model(folder)
    holdout = modelling.split_prepared_sales(spark, mid_dir).where("split = 'holdout'")
    a = {r[0]: r[1] for r in model.predict(holdout).select("id", "prediction").collect()}
    b = {r[0]: r[1] for r in loaded.predict(holdout).select("id", "prediction").collect()}
    assert a == b and len(a) == holdout.count()


def test_model_roundtrip_query(spark, small_dir):
    out = modelling.model_roundtrip(spark, small_dir).collect()
    con = duck(small_dir)
    ids = {r[0] for r in con.execute(HOLDOUT_SALES + "SELECT id FROM sales").fetchall()}
    assert {r["id"] for r in out} == ids
    assert all(r["before"] == r["after"] for r in out)


def test_score_listings_covers_every_listing(spark, small_dir):
    scored = modelling.score_listings(spark, small_dir)
    con = duck(small_dir)
    ids = {r[0] for r in con.execute("SELECT id FROM house_listings").fetchall()}
    rows = scored.collect()
    assert {r["id"] for r in rows} == ids and len(rows) == len(ids)
    assert all(isinstance(r["sale_price"], float) for r in rows)


def test_training_residuals_match_train_rmse(spark, small_dir):
    res = modelling.training_residuals(spark, small_dir)
    metrics = {r["split"]: r for r in modelling.train_price_model(spark, small_dir).collect()}
    agg = res.agg(F.sqrt(F.avg(F.col("residual") ** 2)).alias("rms"), F.count("*").alias("n"),
                  F.max(F.abs(F.col("residual") - (F.col("sale_price") - F.col("prediction")))).alias("gap")).first()
    assert agg["n"] == metrics["train"]["rows"]
    assert agg["rms"] == pytest.approx(metrics["train"]["rmse"], rel=1e-9)
    assert agg["gap"] == 0


def test_elastic_net_one_feature_matches_closed_form(spark, mid_dir):
    got = modelling.elastic_net_one_feature(spark, mid_dir).first()
    con = duck(mid_dir)
    n, mx, my, sx, sy, cov = con.execute(TRAIN_SALES + """
        , t AS (SELECT CAST(coalesce(gr_liv_area, NULL) + coalesce(total_bsmt_sf, 0) AS DOUBLE) AS x,
                       CAST(sale_price AS DOUBLE) AS y FROM sales)
        SELECT count(*), avg(x), avg(y), stddev_pop(x), stddev_pop(y), covar_pop(x, y)
        FROM t WHERE x IS NOT NULL AND y IS NOT NULL""").fetchone()
    lam, alpha = 0.3, 0.8
    z = cov / sx
    soft = math.copysign(max(abs(z) - lam * alpha, 0.0), z)
    slope = soft / (1 + lam * (1 - alpha) / sy) / sx
    assert got["n"] == n
    assert got["slope"] == pytest.approx(slope, rel=1e-6)
    assert got["intercept"] == pytest.approx(my - slope * mx, rel=1e-6)


def test_gbt_beats_the_bar(spark, mid_dir):
    rows = {r["split"]: r for r in modelling.fit_gbt_model(spark, mid_dir).collect()}
    sd = duck(mid_dir).execute(HOLDOUT_SALES + "SELECT stddev_pop(sale_price) FROM sales").fetchone()[0]
    assert rows["holdout"]["rmse"] <= 0.8 * sd


def test_neighbourhood_baseline_matches_sql(spark, mid_dir):
    got = modelling.evaluate_neighbourhood_baseline(spark, mid_dir).first()
    con = duck(mid_dir)
    want = con.execute(f"""
        WITH s AS (SELECT DISTINCT * FROM house_sales),
        t AS (SELECT * FROM s WHERE {SPLIT_SQL} < 0.8), h AS (SELECT * FROM s WHERE {SPLIT_SQL} >= 0.8),
        m AS (SELECT neighborhood, avg(sale_price) AS mp FROM t GROUP BY neighborhood),
        p AS (SELECT h.sale_price AS y, coalesce(m.mp, (SELECT avg(sale_price) FROM t)) AS yhat
              FROM h LEFT JOIN m ON h.neighborhood IS NOT DISTINCT FROM m.neighborhood WHERE h.sale_price IS NOT NULL)
        SELECT count(*), sqrt(avg((y - yhat) ^ 2)), 1 - sum((y - yhat) ^ 2) / (count(*) * var_pop(y)) FROM p""").fetchone()
    assert got["rows"] == want[0]
    assert got["rmse"] == pytest.approx(want[1], rel=1e-9) and got["r2"] == pytest.approx(want[2], rel=1e-9)


def test_string_index_levels_order(spark, small_dir):
    got = modelling.string_index_levels(spark, small_dir)
    con = duck(small_dir)
    for c in ("neighborhood", "ms_zoning"):
        want = [r[0] for r in con.execute(TRAIN_SALES + f"SELECT {c}, count(*) AS n FROM sales WHERE {c} IS NOT NULL "
                                          f"GROUP BY 1 ORDER BY n DESC, {c} ASC").fetchall()]
        rows = sorted(got.where(F.col("column") == c).collect(), key=lambda r: r["index"])
        assert [r["level"] for r in rows] == want + [None]
    years = got.where(F.col("column") == "garage_yr_blt").where(F.col("level") == "0").count()
    assert years == 1


def test_one_hot_slots_use_fitted_indices(spark, small_dir):
    slots = modelling.one_hot_slots(spark, small_dir)
    levels = modelling.string_index_levels(spark, small_dir)
    widths = {r["column"]: r["index"] for r in levels.where(F.col("level").isNull()).collect()}
    rows = slots.collect()
    assert all(r["width"] == widths[r["column"]] for r in rows)
    assert all(r["slot"] is None or 0 <= r["slot"] < r["width"] for r in rows)
    per_id = slots.groupBy("id").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(per_id) == (33, 33)


def test_slot_statistics_match_sql(spark, small_dir):
    var = {r["feature"]: r["variance"] for r in modelling.variance_select_slots(spark, small_dir).collect()}
    top = {r["feature"]: r["r2"] for r in modelling.univariate_select_slots(spark, small_dir).collect()}
    con = duck(small_dir)
    v, r2 = con.execute(TRAIN_SALES + "SELECT var_samp(lot_area), corr(lot_area, sale_price) ^ 2 FROM sales").fetchone()
    assert var["lot_area"] == pytest.approx(v, rel=1e-9)
    if "lot_area" in top:
        assert top["lot_area"] == pytest.approx(r2, rel=1e-9)
    ranks = sorted(modelling.univariate_select_slots(spark, small_dir).collect(), key=lambda r: r["rank"])
    assert len(ranks) == 50 and all(a["r2"] >= b["r2"] for a, b in zip(ranks, ranks[1:]))


def test_robust_scale_factor_within_rank_error(spark, small_dir):
    rows = {r["feature"]: r for r in modelling.robust_scale_factors(spark, small_dir).collect()}
    con = duck(small_dir)
    values = sorted(r[0] for r in con.execute(TRAIN_SALES + "SELECT lot_area FROM sales").fetchall())
    n = len(values)
    tol = 0.001 * n + 1
    candidates = set()
    for lo in range(len(values)):
        if abs(lo - 0.25 * n) <= tol:
            for hi in range(len(values)):
                if abs(hi - 0.75 * n) <= tol:
                    candidates.add(values[hi] - values[lo])
    assert rows["lot_area"]["iqr"] in candidates
    assert all(r["zeroed"] == (r["iqr"] == 0) for r in rows.values())


def test_vector_index_maps_codes(spark, small_dir):
    maps = modelling.vector_index_maps(spark, small_dir).collect()
    by_slot = {}
    for r in maps:
        by_slot.setdefault(r["slot"], []).append(r)
    for rows in by_slot.values():
        rows.sort(key=lambda r: r["code"])
        assert [r["code"] for r in rows] == list(range(len(rows))) and len(rows) <= 20
        values = [r["value"] for r in rows]
        if 0.0 in values:
            assert values[0] == 0.0
        rest = [v for v in values if v != 0.0]
        assert rest == sorted(rest)


def test_tuning_table(spark, small_dir):
    table = modelling.tune_price_model(spark, small_dir).collect()
    assert len(table) == 24 and sum(r["chosen"] for r in table) == 1
    best = min(table, key=lambda r: (r["mean_rmse"], r["reg_param"], r["l1_ratio"], r["max_iter"]))
    assert best["chosen"]
    # The same folds through MLlib's own cross-validator give the same mean RMSE.
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.tuning import CrossValidator

    from casaml.functions.hashing import fold_number
    split_df, _, train, encoders = modelling._fitted_split(spark, small_dir)
    encoded = encoders.transform(train).withColumn("fold", fold_number(F.col("id"), 5, 7))
    lr = models.elastic_net("sale_price")
    grid = [{lr.regParam: best["reg_param"], lr.elasticNetParam: best["l1_ratio"], lr.maxIter: best["max_iter"]}]
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, numFolds=5, foldCol="fold",
                        evaluator=RegressionEvaluator(labelCol="sale_price", metricName="rmse")).fit(encoded)
    split_df.unpersist()
    assert cv.avgMetrics[0] == pytest.approx(best["mean_rmse"], rel=1e-9)


def test_moments_of_folds_in_one_pass(spark):
    values = np.random.default_rng(1).normal(size=(500, 4)) * [1.0, 100.0, 0.01, 5.0] + 7
    rows = [(i % 3, Vectors.dense(v[:3]), float(v[3])) for i, v in enumerate(values)] + [(0, Vectors.dense([1, 2, 3]), None)]
    df = spark.createDataFrame(rows, StructType().add("fold", IntegerType()).add("x", VectorUDT()).add("y", DoubleType())).repartition(6)
    found = models.fold_moments(df, "y", "fold", "x", parts=2)
    for k in range(3):
        own = np.column_stack([np.ones(len(values[k::3])), values[k::3]])
        assert found[k] == pytest.approx(own.T @ own, rel=1e-12)
    few = np.array([[*r["x"], r["y"]] for r in models.condensed(spark, found[0], "y", "x").collect()])
    assert len(few) == 5 and few.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert few.T @ few / 5 == pytest.approx(np.cov(values[::3].T, bias=True), rel=1e-7, abs=1e-12)


def test_metrics_small_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "y double, prediction double")
    r = models.regression_metrics(df, "y").first()
    assert r["rows"] == 3 and r["rmse"] == pytest.approx(math.sqrt(1 / 3)) and r["r2"] == pytest.approx(0.5)


def test_rare_indicator_zeroed_or_kept(spark):
    from casaml.operators.encoding import fit_linear_encoders
    from casaml.operators.roles import ColumnRoles
    from pyspark.ml.functions import vector_to_array
    rows = [(i, float(i % 7), "rare" if i % 10 == 0 else "common") for i in range(100)]
    df = spark.createDataFrame(rows, "id bigint, x double, c string")
    roles = ColumnRoles(("c",), ("x",))
    for mode in ("zero", "keep"):
        enc = fit_linear_encoders(df, roles, zero_iqr=mode)
        out = enc.transform(df).select("c", vector_to_array("scaled_features").alias("v")).collect()
        # Slots: x, then "common" (index 0) and "rare" (index 1); both indicators have a zero range.
        rare = {r["c"]: r["v"][2] for r in out}
        assert rare == ({"rare": 0.0, "common": 0.0} if mode == "zero" else {"rare": 1.0, "common": 0.0})


def test_training_summary_matches_metrics(spark, trained):
    metrics, model, _ = trained
    rmse, r2 = models.training_summary(model.regressor)
    assert rmse == pytest.approx(metrics["train"]["rmse"], rel=1e-9)
    assert r2 == pytest.approx(metrics["train"]["r2"], rel=1e-9)


def test_gbt_beats_mean_on_planted_step(spark):
    from pyspark.ml.feature import VectorAssembler
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 10, 400)
    y = np.where(x > 5, 100.0, 0.0) + rng.normal(0, 1, 400)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    vec = VectorAssembler(inputCols=["x"], outputCol="scaled_features").transform(df)
    pred = models.fit_gbt(vec, "y").transform(vec)
    rmse = models.regression_metrics(pred, "y").first()["rmse"]
    assert rmse < 0.2 * float(np.std(y))


def test_unpenalized_fit_matches_least_squares(spark):
    from pyspark.ml.feature import VectorAssembler
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 3))
    y = x @ np.array([2.0, -1.0, 0.5]) + 3.0 + rng.normal(0, 0.1, 300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, y double")
    vec = VectorAssembler(inputCols=["a", "b", "c"], outputCol="scaled_features").transform(df)
    fit = models.fit_elastic_net(vec, "y", reg=0.0, l1_ratio=0.0, max_iter=100)
    design = np.column_stack([x, np.ones(len(x))])
    want, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert list(fit.coefficients) + [fit.intercept] == pytest.approx(list(want), rel=1e-8)


def test_scoring_refuses_null_continuous_features(spark, trained, odd_dir):
    _, _, folder = trained
    with pytest.raises(NullGuardError):
        modelling.score_job(spark, housing.load_listings(spark, odd_dir), folder,
                            os.path.join(spark.sparkContext.getCheckpointDir(), "refused-scores"))


def test_augmented_training_rows_and_bar(spark, mid_dir):
    rows = {r["split"]: r for r in modelling.train_price_model_augmented(spark, mid_dir).collect()}
    con = duck(mid_dir)
    want = dict(con.execute(f"""
        WITH s AS (SELECT id FROM (SELECT DISTINCT * FROM house_sales) UNION ALL SELECT id FROM synthetic_sales)
        SELECT CASE WHEN {SPLIT_SQL} >= 0.8 THEN 'holdout' ELSE 'train' END, count(*) FROM s GROUP BY 1""").fetchall())
    assert {k: v["rows"] for k, v in rows.items()} == want
    assert rows["holdout"]["r2"] > 0.4


def test_lasso_meets_bar(spark, mid_dir):
    rows = {r["split"]: r for r in modelling.fit_lasso_model(spark, mid_dir).collect()}
    assert rows["holdout"]["r2"] > 0.5 and rows["train"]["rows"] + rows["holdout"]["rows"] > 0


def test_linear_vectors_are_slots_over_ranges(spark, small_dir):
    vectors = {r["id"]: r for r in modelling.linear_feature_vectors(spark, small_dir).collect()}
    factors = {r["feature"]: r for r in modelling.robust_scale_factors(spark, small_dir).collect()}
    raw = {r["id"]: r for r in housing.prepared_sales(spark, small_dir).select("id", "lot_area", "neighborhood").collect()}
    slot = factors["lot_area"]["slot"]
    iqr = factors["lot_area"]["iqr"]
    for key, row in list(vectors.items())[:50]:
        assert row["features"][slot] == pytest.approx(raw[key]["lot_area"] / iqr if iqr else 0.0, rel=1e-12)
        name = f"neighborhood={raw[key]['neighborhood']}"
        if name in factors and not factors[name]["zeroed"]:
            assert row["features"][factors[name]["slot"]] == pytest.approx(1.0 / factors[name]["iqr"])
    assert len(vectors) == len(raw)


def test_scale_factors_list_text_slots_before_integer_ones(spark, small_dir):
    features = [r["feature"] for r in modelling.robust_scale_factors(spark, small_dir).orderBy("slot").collect()]
    columns = list(dict.fromkeys(f.split("=")[0] for f in features if "=" in f))
    assert columns[-3:] == ["garage_yr_blt", "mo_sold", "yr_sold"] and len(columns) == 33
    assert not any("=" in f for f in features[:44])


def test_numerals_with_a_line_break_are_no_codes(spark):
    rows = spark.createDataFrame([("5",), ("5\n",), (" 5",), ("ex",)], "q string")
    assert [r[0] for r in rows.select(ordinal_code(F.col("q"), {"EX": 6})).collect()] == [5, None, None, 6]


def test_quartiles_come_from_counts_of_values(spark):
    from casaml.operators.encoding import quartile_ranges
    rows = [(float(i * i % 10_007), i % 4, None) for i in range(20_000)] + [(None, None, None)] * 50
    df = spark.createDataFrame(rows, "wide double, few int, none double").repartition(3)
    ordered = sorted(r[0] for r in rows if r[0] is not None)
    exact = ordered[14_999] - ordered[4_999]
    assert quartile_ranges(df, ["wide", "few", "none"], accuracy=100_000, chunk_rows=3_000) == {"wide": exact, "few": 2.0, "none": 0.0}
    # With fewer points, each quartile may be off by so many ranks.
    near = quartile_ranges(df, ["wide"], accuracy=200, chunk_rows=3_000)["wide"]
    assert ordered[14_899] - ordered[5_099] <= near <= ordered[15_099] - ordered[4_899]


def test_linear_models_see_what_the_encoders_make(spark, mid_dir):
    """One pass over plain columns gives the model and the predictions that MLlib gets from encoded vectors."""
    prepared = modelling.split_prepared_sales(spark, mid_dir)
    train = prepared.where("split = 'train'")
    encoders = modelling.fit_encoders(train, modelling.roles_for(prepared.drop("split")))
    own = modelling.fit_linear_model(train, encoders)
    usual = models.fit_elastic_net(encoders.transform(train), "sale_price")
    assert own.coefficients.toArray() == pytest.approx(usual.coefficients.toArray(), rel=1e-6, abs=1e-6)
    got = {r["id"]: r["prediction"] for r in modelling.predict(encoders, own, prepared).collect()}
    want = {r["id"]: r["prediction"] for r in usual.transform(encoders.transform(prepared)).select("id", "prediction").collect()}
    assert got == pytest.approx(want, rel=1e-7)
    with pytest.raises(Exception, match="lot_area has no value"):
        modelling.predict(encoders, own, prepared.withColumn("lot_area", F.lit(None).cast("int"))).select("prediction").collect()


def test_compared_models_share_the_prepared_sales(spark, small_dir, monkeypatch):
    prepared, calls = housing.prepared_sales, []
    monkeypatch.setattr(housing, "prepared_sales", lambda *args: calls.append(args) or prepared(*args))
    rows = modelling.compare_price_models(spark, small_dir).collect()
    assert sorted((r["model"], r["split"]) for r in rows) == [(m, s) for m in ("gbt", "lasso", "tuned") for s in ("holdout", "train")]
    assert len(calls) == 1
