"""Exploration jobs against SQL over the raw tables, plus hand-built edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from casaml.operators import profile
from casaml.plans import housing, profiling
from compare import assert_same_rows, duck

_SALES = "WITH sales AS (SELECT DISTINCT * FROM house_sales)\n"

CASES = [
    ("neighbourhood_mean_price", profiling.NEIGHBOURHOOD_MEAN_PRICE_SQL),
    ("price_histogram", profiling.PRICE_HISTOGRAM_SQL),
    ("log_price_histogram", profiling.LOG_PRICE_HISTOGRAM_SQL),
    ("box_stats_by_level", profiling.BOX_STATS_SQL),
    ("correlation_matrix", profiling.CORRELATION_MATRIX_SQL),
    ("trend_lines", profiling.TREND_LINES_SQL),
    ("monthly_sales_summary", profiling.MONTHLY_SALES_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, name, sql, which):
    base = small_dir if which == "small" else odd_dir
    assert_same_rows(getattr(profiling, name)(spark, base), duck(base), sql, digits=6, rel=1e-7)


def test_null_counts_and_table_info(spark, odd_dir):
    con = duck(odd_dir)
    cols = ["id"] + list(housing.ATTRIBUTES) + ["sale_price"]
    want = {c: con.execute(f"{_SALES} SELECT count(*) FROM sales WHERE {c} IS NULL").fetchone()[0] for c in cols}
    got = {r["column"]: r["nulls"] for r in profiling.null_counts(spark, odd_dir).collect()}
    assert got == {c: n for c, n in want.items() if n}
    info = {r["column"]: r for r in profiling.table_info(spark, odd_dir).collect()}
    total = con.execute(f"{_SALES} SELECT count(*) FROM sales").fetchone()[0]
    assert [info[c]["position"] for c in cols] == list(range(1, 82))
    assert all(info[c]["non_null"] == total - want[c] for c in cols)
    assert info["id"]["data_type"] == "bigint" and info["street"]["data_type"] == "string"


def test_level_counts_and_distinct_levels(spark, odd_dir):
    con = duck(odd_dir)
    counts = profiling.level_counts(spark, odd_dir)
    for c in ("neighborhood", "exter_qual"):
        want = dict(con.execute(f"{_SALES} SELECT {c}, count(*) FROM sales GROUP BY 1").fetchall())
        got = {r["level"]: r["n"] for r in counts.where(F.col("column") == c).collect()}
        assert got == want
    levels = profiling.distinct_levels(spark, odd_dir)
    want = {r[0] for r in con.execute(f"{_SALES} SELECT DISTINCT exter_qual FROM sales WHERE exter_qual IS NOT NULL").fetchall()}
    assert {r["level"] for r in levels.where(F.col("column") == "exter_qual").collect()} == want


def test_near_constant_columns(spark, small_dir):
    got = {r["column"]: r for r in profiling.near_constant_columns(spark, small_dir).collect()}
    con = duck(small_dir)
    total = con.execute(f"{_SALES} SELECT count(*) FROM sales").fetchone()[0]
    for c in housing.STRING_ATTRIBUTES:
        top = con.execute(f"{_SALES} SELECT {c}, count(*) AS n FROM sales GROUP BY 1 "
                          f"ORDER BY n DESC, {c} ASC NULLS FIRST LIMIT 1").fetchone()
        if top[1] / total >= 0.95:
            assert got[c]["top_level"] == top[0] and got[c]["share"] == pytest.approx(top[1] / total)
        else:
            assert c not in got


def test_quantiles_approx_within_rank_error(spark, small_dir):
    con = duck(small_dir)
    for r in profiling.neighbourhood_price_quantiles_approx(spark, small_dir).collect():
        cond = "neighborhood IS NULL" if r["neighborhood"] is None else f"neighborhood = '{r['neighborhood']}'"
        prices = sorted(p for (p,) in con.execute(f"{_SALES} SELECT sale_price FROM sales WHERE {cond} "
                                                   "AND sale_price IS NOT NULL").fetchall())
        n = len(prices)
        assert r["n"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)


def test_cardinality_approx_within_five_percent(spark, small_dir):
    con = duck(small_dir)
    for r in profiling.level_cardinality_approx(spark, small_dir).collect():
        exact = con.execute(f"SELECT count(DISTINCT {r['column']}) FROM {r['table']}").fetchone()[0]
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact


def test_density_counts_sum_to_rows(spark, small_dir):
    grid = profiling.price_area_density(spark, small_dir)
    sums = {r["feature"]: r["s"] for r in grid.groupBy("feature").agg(F.sum("n").alias("s")).collect()}
    con = duck(small_dir)
    total = con.execute(f"{_SALES} SELECT count(*) FROM sales WHERE lot_area IS NOT NULL").fetchone()[0]
    assert sums["lot_area"] == total
    assert grid.agg(F.max("x_bin"), F.max("y_bin")).first() == (20, 20)


def test_table_shapes(spark, odd_dir):
    con = duck(odd_dir)
    for r in profiling.table_shapes(spark, odd_dir).collect():
        assert r["rows"] == con.execute(f"SELECT count(*) FROM {r['table']}").fetchone()[0]


def test_histogram_edge_cases(spark):
    const = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    rows = profile.histogram(spark, const, "x").collect()
    assert [tuple(r) for r in rows] == [(1, 5.0, 5.0, 2)]
    spread = spark.createDataFrame([(float(v),) for v in range(1, 9)], "x double")
    rows = profile.histogram(spark, spread, "x").orderBy("bin").collect()
    assert len(rows) == 4 and sum(r["n"] for r in rows) == 8 and rows[-1]["n"] == 2


def test_quartiles_interpolate(spark):
    long = spark.createDataFrame([("c", "a", float(v)) for v in (1, 2, 3, 4)], "column string, level string, value double")
    r = profile.box_stats(long).first()
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 3.25)


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1, 3, 1.0), (2, 3, 2.0), (3, 3, None)], "a int, b int, y double")
    rows = {(a, b): (n, r) for a, b, n, r in profile.pairwise_pearson(df, ["a", "b", "y"])}
    assert rows[("a", "b")] == (3, None)
    assert rows[("a", "y")][0] == 2 and rows[("a", "y")][1] == pytest.approx(1.0)


def test_pair_counts_are_exact_with_nulls_everywhere(spark):
    rows = [(None if i % 2 else 1.0 * i, None if i % 3 else 2.0 * i, float(i), None) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    counts = {(a, b): n for a, b, n, _ in profile.pairwise_pearson(df, df.columns)}
    for i, a in enumerate(df.columns):
        for j, b in enumerate(df.columns):
            assert counts[(a, b)] == sum(r[i] is not None and r[j] is not None for r in rows)


def test_lines_of_a_table_without_rows(spark):
    empty = spark.createDataFrame([], "a int, y double")
    assert [tuple(r) for r in profile.target_moments(empty, ["a"], "y").collect()] == [("a", 0, None, None, None, None)]
