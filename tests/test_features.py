"""Feature preparation jobs against SQL over the raw tables, plus small hand-built cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casaml.functions import scalar
from casaml.functions.hashing import key_unit
from casaml.operators import relational
from casaml.operators.prepare import FeatureSpec
from casaml.plans import features, housing
from compare import assert_same_rows, duck

CASES = [
    ("fill_missing_zero", features.ZERO_FILLED_COLUMNS_SQL),
    ("derive_house_features", features.DERIVED_FEATURES_SQL),
    ("recode_ordinals", features.RECODED_ORDINALS_SQL),
    ("price_log_transforms", features.PRICE_LOG_TRANSFORMS_SQL),
    ("keyed_split", features.KEYED_SPLIT_SQL),
    ("kfold_assignment", features.KFOLD_ASSIGNMENT_SQL),
    ("impute_mean_columns", features.IMPUTED_MEANS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, name, sql, which):
    base = small_dir if which == "small" else odd_dir
    assert_same_rows(getattr(features, name)(spark, base), duck(base), sql)


def test_hash_matches_fixture_value(spark):
    # h(42, k) computed independently: md5("42:1") starts with these eight hex digits.
    import hashlib
    want = int(hashlib.md5(b"42:1").hexdigest()[:8], 16) / 2 ** 32
    got = spark.range(1, 2).select(key_unit(42, F.col("id")).alias("u")).first()["u"]
    assert got == pytest.approx(want, abs=0)


def test_split_does_not_depend_on_partitioning(spark, small_dir):
    a = features.keyed_split(spark, small_dir)
    b = features.keyed_split(spark, small_dir).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("split = 'holdout'").count() / a.count()
    assert 0.15 < share < 0.25


def test_small_recode_cases(spark):
    df = spark.createDataFrame([("Gd", 60), ("NA", 999), ("no pool", None), ("??", 60), (None, 30)],
                               "q string, sub int")
    out = df.select(scalar.ordinal_code(F.col("q"), housing.QUALITY_CODES).alias("q"),
                    scalar.ordinal_code(F.col("sub"), housing.SUBCLASS_GROUPS).alias("sub")).collect()
    assert [tuple(r) for r in out] == [(5, 5), (1, 999), (1, None), (None, 5), (None, 1)]


def test_baths_and_years(spark):
    df = spark.createDataFrame([(2, 1, 1, None, 1990, 2004, 2008, "Reg")],
                               "full_bath int, half_bath int, bsmt_full_bath int, bsmt_half_bath int, "
                               "year_built int, year_remod_add int, yr_sold int, lot_shape string")
    spec = FeatureSpec(key="id", label=None, zero_fill=("bsmt_half_bath",), derivations=housing.DERIVATIONS[:1]
                       + housing.DERIVATIONS[3:8])
    from casaml.operators.prepare import derive, fill_constant
    raw = derive(df, spec).first()
    assert raw["TotalBath"] is None
    filled = derive(fill_constant(df, spec.zero_fill), spec).first()
    assert filled["TotalBath"] == 3.5
    assert (filled["Age"], filled["RemodelledAge"], filled["IsRemodeled"], filled["VeryNewHouse"]) == (20, 14, "1", "0")
    assert filled["IsRegularLotShape"] == "1"


def test_spec_round_trips_as_json():
    assert FeatureSpec.from_json(housing.HOUSING_SPEC.to_json()) == housing.HOUSING_SPEC


def test_prepared_shape(spark, small_dir):
    prepared = housing.prepared_sales(spark, small_dir)
    strings = [f for f in prepared.schema.fields if f.dataType.simpleString() == "string"]
    assert len(prepared.columns) == 76 and len(strings) == 30


def test_column_roles_counts(spark, small_dir):
    roles = features.column_roles(spark, small_dir)
    counts = {r["role"]: r["n"] for r in roles.groupBy("role").agg(F.count("*").alias("n")).collect()}
    assert counts == {"categorical": 33, "continuous": 44}


def test_null_guard_report_empty_on_clean_sales(spark, small_dir):
    assert features.null_guard_report(spark, small_dir).count() == 0


def test_null_guard_report_lists_odd_columns(spark, odd_dir):
    found = {r["column"] for r in features.null_guard_report(spark, odd_dir).collect()}
    assert "lot_area" in found and "lot_frontage" not in found


def test_fill_discovered_columns_matches_sql(spark, small_dir):
    got = features.fill_discovered_columns(spark, small_dir)
    con = duck(small_dir)
    ints = [c for c in housing.INTEGER_ATTRIBUTES]
    found = [c for c in ints if con.execute(f"SELECT count(*) FROM house_listings WHERE {c} IS NULL").fetchone()[0]]
    want = {c: con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM house_sales) WHERE {c} IS NULL").fetchone()[0]
            for c in found}
    assert {r["column"]: r["sales_nulls_filled"] for r in got.collect()} == want


def test_unpivot_has_43_rows_per_id(spark, odd_dir):
    long = features.unpivot_categoricals(spark, odd_dir)
    per_id = long.groupBy("id").count().select(F.min("count"), F.max("count")).first()
    assert tuple(per_id) == (43, 43)


def _wide(df):
    return df.withColumns({f"c{i}": F.col("id") * i for i in range(relational.WIDE_ROW)})


def test_wide_rows_without_copies_are_not_shuffled(spark):
    rows = _wide(spark.range(0, 400, 1, 4)).withColumn("read_by", F.spark_partition_id())
    found = relational.distinct_by_key(rows, "id").withColumn("now_in", F.spark_partition_id())
    assert found.count() == 400
    assert found.where("read_by <> now_in").count() == 0


def test_many_copies_leave_other_wide_rows_unshuffled(spark):
    copied = F.when(F.col("id") < 40_000, F.array("id", "id")).otherwise(F.array("id"))
    rows = _wide(spark.range(0, 240_000, 1, 4).select(F.explode(copied).alias("id"))).withColumn("read_by", F.spark_partition_id())
    found = relational.distinct_by_key(rows, "id").withColumn("now_in", F.spark_partition_id())
    total, moved = found.agg(F.count("id"), F.count_if((F.col("id") >= 40_000) & (F.col("read_by") != F.col("now_in")))).first()
    assert total == 240_000
    assert moved < 200


def test_keys_of_wide_rows_are_counted_in_as_many_tasks_as_configured(spark):
    found = relational.distinct_by_key(_wide(spark.range(1000)), "id")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    assert "hashpartitioning(id#" in (plan := found._jdf.queryExecution().toString())
    assert f", {parts}), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("slots", [1, 4, relational.REPEAT_SLOTS])
def test_wide_distinct_compares_whole_rows(spark, monkeypatch, slots):
    monkeypatch.setattr(relational, "REPEAT_SLOTS", slots)
    made = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, None), (3, None), (None, "a"), (None, "a"), (None, "b"), (4, "d")]
    rows = _wide(spark.createDataFrame(made, "id long, text string").repartition(3))
    found = relational.distinct_by_key(rows, "id").select("id", "text").collect()
    assert sorted(map(tuple, found), key=str) == sorted(set(made), key=str)
