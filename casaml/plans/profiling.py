"""Exploration jobs over house sales: shapes, NULLs, levels, distributions and relations.

These are the numbers behind the exploration charts (counts, histograms, box plots, correlation
heat map, trend lines, scatter densities), computed as Spark aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaml.functions import scalar
from casaml.operators import cleaning, profile
from casaml.operators.prepare import derive, fill_constant
from casaml.operators.relational import string_columns, table_shape, unpivot_columns
from casaml.plans import housing
from casaml.sources.tables import HOUSE_TABLES, read_table

_SALES = "WITH sales AS (SELECT DISTINCT * FROM house_sales)\n"


def _sales(spark, base_dir, columns=None):
    return housing.load_sales(spark, base_dir, columns)


def table_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows (repeats counted) and columns of every house table."""
    shapes = [table_shape(read_table(spark, base_dir, t), t) for t in HOUSE_TABLES]
    return reduce(DataFrame.unionByName, shapes)


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS columns" for t in HOUSE_TABLES)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real NULLs per sales column, omitting columns without any."""
    return cleaning.null_counts(_sales(spark, base_dir))


def _all_columns():
    return [housing.KEY, *housing.ATTRIBUTES, housing.LABEL]


NULL_COUNTS_SQL = _SALES + "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS nulls FROM sales" for c in _all_columns()
) + ") WHERE nulls > 0"


def table_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, stored type and non-NULL count of every sales column."""
    return profile.table_info(_sales(spark, base_dir))


def _column_types():
    ints = set(housing.INTEGER_ATTRIBUTES)
    return ([(housing.KEY, "bigint")] + [(c, "int" if c in ints else "string") for c in housing.ATTRIBUTES]
            + [(housing.LABEL, "int")])


TABLE_INFO_SQL = _SALES + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, '{t}' AS data_type, count({c}) AS non_null FROM sales"
    for i, (c, t) in enumerate(_column_types()))


def _levels_sql(cols) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS level FROM sales" for c in cols)


def distinct_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stored values of every string column of sales."""
    return profile.distinct_levels(read_table(spark, base_dir, "house_sales"), list(housing.STRING_ATTRIBUTES))


def level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every value (NULL included) of every string column of sales."""
    return profile.level_counts(_sales(spark, base_dir, list(housing.STRING_ATTRIBUTES)), list(housing.STRING_ATTRIBUTES))


DISTINCT_LEVELS_SQL = (_SALES + "SELECT DISTINCT col AS \"column\", level FROM ("
                       + _levels_sql(housing.STRING_ATTRIBUTES) + ") WHERE level IS NOT NULL")
LEVEL_COUNTS_SQL = (_SALES + "SELECT col AS \"column\", level, count(*) AS n FROM ("
                    + _levels_sql(housing.STRING_ATTRIBUTES) + ") GROUP BY col, level")


def near_constant_columns(spark: SparkSession, base_dir: str, min_share: float = 0.95) -> DataFrame:
    """String columns of sales dominated by one value, candidates for dropping."""
    return profile.near_constant(level_counts(spark, base_dir), min_share)


NEAR_CONSTANT_COLUMNS_SQL = _SALES + """, c AS (SELECT col, level, count(*) AS n FROM (""" + _levels_sql(
    housing.STRING_ATTRIBUTES) + """) GROUP BY col, level),
r AS (SELECT col, level, n, sum(n) OVER (PARTITION BY col) AS total,
             row_number() OVER (PARTITION BY col ORDER BY n DESC, level ASC NULLS FIRST) AS k FROM c)
SELECT col AS "column", level AS top_level, n / total AS share FROM r WHERE k = 1 AND n / total >= 0.95
"""


def neighbourhood_mean_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sale price per neighbourhood, ranked from cheapest."""
    means = profile.group_mean(_sales(spark, base_dir, ["neighborhood", housing.LABEL]), "neighborhood", housing.LABEL)
    return means.withColumnRenamed(f"mean_{housing.LABEL}", "mean_price")


NEIGHBOURHOOD_MEAN_PRICE_SQL = _SALES + """
SELECT neighborhood, n, mean_price,
  CAST(row_number() OVER (ORDER BY mean_price ASC NULLS LAST, neighborhood ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT neighborhood, count(*) AS n, avg(CAST(sale_price AS DOUBLE)) AS mean_price
      FROM sales GROUP BY neighborhood)
"""


def price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histogram of sale price with Sturges' bin count."""
    return profile.histogram(spark, _sales(spark, base_dir, [housing.LABEL]), housing.LABEL)


def _histogram_sql(values_sql: str) -> str:
    return f"""
WITH sales AS (SELECT DISTINCT * FROM house_sales),
v AS ({values_sql}),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi FROM v),
k AS (SELECT n, lo, hi, CASE WHEN lo = hi THEN 1 ELSE CAST(ceil(log2(n)) AS INTEGER) + 1 END AS bins,
             (hi - lo) / (CASE WHEN lo = hi THEN 1 ELSE CAST(ceil(log2(n)) AS INTEGER) + 1 END) AS w
      FROM s WHERE n > 0),
b AS (SELECT CASE WHEN k.lo = k.hi THEN 1 ELSE least(CAST(floor((x - k.lo) / k.w) AS INTEGER) + 1, k.bins) END AS bin
      FROM v, k)
SELECT g.bin, CASE WHEN k.lo = k.hi THEN k.lo ELSE k.lo + (g.bin - 1) * k.w END AS lower,
       CASE WHEN k.lo = k.hi THEN k.hi ELSE k.lo + g.bin * k.w END AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS n
FROM k, (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 100000)) g WHERE g.bin <= k.bins
"""


PRICE_HISTOGRAM_SQL = _histogram_sql("SELECT CAST(sale_price AS DOUBLE) AS x FROM sales WHERE sale_price IS NOT NULL")


def log_price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of sale price with bins equal in log10 space (positive prices only)."""
    logged = _sales(spark, base_dir, [housing.LABEL]).select(scalar.log10_label(F.col(housing.LABEL)).alias("log_price"))
    return profile.histogram(spark, logged, "log_price")


LOG_PRICE_HISTOGRAM_SQL = _histogram_sql("SELECT log10(sale_price) AS x FROM sales WHERE sale_price > 0")


def box_stats_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of sale price per level of every string column and of garage cars."""
    sales = _sales(spark, base_dir, list(housing.STRING_ATTRIBUTES) + ["garage_cars", housing.LABEL])
    cols = string_columns(sales) + ["garage_cars"]
    long = unpivot_columns(sales, [housing.LABEL], cols, variable="column", value="level")
    return profile.box_stats(long, housing.LABEL)


def box_stats_sql(string_cols) -> str:
    longs = " UNION ALL ".join(
        f"SELECT '{c}' AS col, CAST({c} AS VARCHAR) AS level, CAST(sale_price AS DOUBLE) AS v FROM sales"
        for c in list(string_cols) + ["garage_cars"])
    return _SALES + f""", l AS (SELECT * FROM ({longs}) WHERE v IS NOT NULL),
q AS (SELECT col, level, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY col, level),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.col AS "column", f.level, f.n, f.q1, f.median, f.q3,
       min(CASE WHEN l.v >= f.lo THEN l.v END) AS lower_whisker,
       max(CASE WHEN l.v <= f.hi THEN l.v END) AS upper_whisker,
       count(*) FILTER (WHERE l.v < f.lo OR l.v > f.hi) AS outliers
FROM f JOIN l ON f.col = l.col AND f.level IS NOT DISTINCT FROM l.level
GROUP BY f.col, f.level, f.n, f.q1, f.median, f.q3
"""


def correlation_matrix_sql(cols) -> str:
    parts = []
    for a in cols:
        for b in cols:
            ok = (f"regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n, "
                         f"CASE WHEN {ok} THEN corr({a}, {b}) END AS corr FROM sales")
    return _SALES + "\nUNION ALL\n".join(parts)


BOX_STATS_SQL = box_stats_sql(housing.STRING_ATTRIBUTES)
CORRELATION_MATRIX_SQL = correlation_matrix_sql(list(housing.INTEGER_ATTRIBUTES) + [housing.LABEL])


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of integer sales columns and the price, on
    unfilled data with pairwise deletion."""
    cols = [*housing.INTEGER_ATTRIBUTES, housing.LABEL]
    sales = _sales(spark, base_dir, cols)
    rows = profile.pairwise_pearson(sales, cols)
    rows = [(a, b, n, 1.0 if a == b and r is not None else r) for a, b, n, r in rows]
    return spark.createDataFrame(rows, "col_a string, col_b string, n bigint, corr double")


def trend_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of log(1 + price) on every integer attribute."""
    cols = list(housing.INTEGER_ATTRIBUTES)
    sales = _sales(spark, base_dir, [*cols, housing.LABEL])
    target = sales.withColumn("__y", scalar.log1p_label(F.col(housing.LABEL)))
    return profile.target_moments(target, cols, "__y").select("feature", "n", "slope", "intercept", "r2")


def trend_lines_sql(cols) -> str:
    parts = [f"""SELECT '{c}' AS feature, regr_count(y, {c}) AS n,
  CASE WHEN regr_count(y, {c}) >= 2 AND regr_sxx(y, {c}) > 0 THEN regr_sxy(y, {c}) / regr_sxx(y, {c}) END AS slope,
  CASE WHEN regr_count(y, {c}) >= 2 AND regr_sxx(y, {c}) > 0
       THEN regr_avgy(y, {c}) - regr_sxy(y, {c}) / regr_sxx(y, {c}) * regr_avgx(y, {c}) END AS intercept,
  CASE WHEN regr_count(y, {c}) >= 2 AND regr_sxx(y, {c}) > 0 AND regr_syy(y, {c}) > 0
       THEN regr_sxy(y, {c}) * regr_sxy(y, {c}) / (regr_sxx(y, {c}) * regr_syy(y, {c})) END AS r2
FROM t""" for c in cols]
    return (_SALES + ", t AS (SELECT *, CASE WHEN sale_price > -1 THEN ln(1 + sale_price) END AS y FROM sales)\n"
            + "\nUNION ALL\n".join(parts))


TREND_LINES_SQL = trend_lines_sql(housing.INTEGER_ATTRIBUTES)


def price_area_density(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Bin counts of price against lot area, year built, total area and total baths."""
    inputs = sorted(set(housing.ZERO_FILL) | set(housing.DROPPED) | {"lot_shape", "yr_sold", "lot_area", housing.LABEL})
    sales = fill_constant(_sales(spark, base_dir, inputs), housing.ZERO_FILL, 0)
    sales = derive(sales, housing.HOUSING_SPEC)
    feats = ["lot_area", "year_built", "TotalArea", "TotalBath"]
    long = unpivot_columns(sales.withColumn("y", F.col(housing.LABEL).cast("double")), ["y"], feats,
                           as_type="double", variable="feature", value="x")
    return profile.density_grid(long, bins)


def monthly_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, mean and median price per month of sale."""
    price = F.col(housing.LABEL).cast("double")
    return _sales(spark, base_dir, ["yr_sold", "mo_sold", housing.LABEL]).groupBy("yr_sold", "mo_sold").agg(
        F.count(F.lit(1)).alias("n"), F.avg(price).alias("mean_price"), F.percentile(price, 0.5).alias("median_price"))


MONTHLY_SALES_SUMMARY_SQL = _SALES + """
SELECT yr_sold, mo_sold, count(*) AS n, avg(CAST(sale_price AS DOUBLE)) AS mean_price,
       quantile_cont(CAST(sale_price AS DOUBLE), 0.5) AS median_price
FROM sales GROUP BY yr_sold, mo_sold
"""


def neighbourhood_price_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per neighbourhood in one pass.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges sketches map-side,
    so a neighbourhood holding a large share of sales costs no more memory than a small one.
    """
    price = F.col(housing.LABEL)
    sales = _sales(spark, base_dir, ["neighborhood", housing.LABEL])
    q = F.percentile_approx(price, [0.1, 0.5, 0.9], 10000)
    out = sales.where(price.isNotNull()).groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("neighborhood", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def level_cardinality_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct levels (HyperLogLog++, 2% relative standard error) per string column of sales
    and listings. The values are unpivoted so each column keeps one sketch in a keyed
    aggregate (merged map-side), instead of one very wide aggregation buffer."""
    frames = []
    for table in ("house_sales", "house_listings"):
        df = read_table(spark, base_dir, table)
        long = unpivot_columns(df, [], string_columns(df), variable="column", value="level")
        frames.append(long.groupBy("column").agg(F.approx_count_distinct("level", 0.02).alias("approx_distinct"))
                      .select(F.lit(table).alias("table"), "column", "approx_distinct"))
    return reduce(DataFrame.unionByName, frames)
