"""Level checks: stored values against the data dictionary, and listing values never seen in
training sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaml.operators.relational import string_columns, unpivot_columns
from casaml.plans import housing
from casaml.session import fresh_dir
from casaml.sources.tables import read_table


def _normalized(c):
    return F.upper(F.trim(c))


def validate_levels_report(values: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(column, level, n, near_match)`` for every stored value not documented verbatim.

    ``values`` is a long ``(column, level)`` table, one row per stored value; ``dictionary``
    holds ``(column_name, level)``. ``near_match`` is true when the value equals a documented
    level after trimming spaces and upper-casing both. The dictionary is a fixed-size table, but
    the joins are left to Spark, which broadcasts it after checking its size.
    """
    documented = dictionary.select(F.col("column_name").alias("column"), "level").distinct()
    normal = documented.select("column", _normalized(F.col("level")).alias("__norm")).distinct()
    counts = values.where(F.col("level").isNotNull()).groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"))
    undocumented = counts.join(documented, ["column", "level"], "left_anti")
    flagged = undocumented.join(normal.withColumn("__hit", F.lit(True)),
                                (undocumented["column"] == normal["column"])
                                & (_normalized(undocumented["level"]) == normal["__norm"]), "left")
    return flagged.select(undocumented["column"], "level", "n",
                          F.coalesce(F.col("__hit"), F.lit(False)).alias("near_match"))


def validate_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undocumented stored levels of sales with their counts; the report is also written as a
    Parquet table under the session's shared folder."""
    sales = housing.load_sales(spark, base_dir)
    dictionary = read_table(spark, base_dir, "feature_levels")
    named = [r["column_name"] for r in dictionary.select("column_name").distinct().collect()]
    cols = [c for c in sales.columns if c in set(named)]
    values = unpivot_columns(sales, [], cols, variable="column", value="level")
    report = validate_levels_report(values, dictionary)
    out = fresh_dir(spark, "level-validation")
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _values_sql(table: str, cols) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS col, CAST({c} AS VARCHAR) AS level FROM {table}" for c in cols)


VALIDATE_LEVELS_SQL = """
WITH sales AS (SELECT DISTINCT * FROM house_sales),
v AS (SELECT * FROM (""" + _values_sql("sales", housing.ATTRIBUTES) + """)
      WHERE col IN (SELECT column_name FROM feature_levels)),
c AS (SELECT col, level, count(*) AS n FROM v WHERE level IS NOT NULL GROUP BY col, level),
d AS (SELECT DISTINCT column_name AS col, level FROM feature_levels)
SELECT c.col AS "column", c.level, c.n,
       EXISTS (SELECT 1 FROM d WHERE d.col = c.col AND upper(trim(d.level)) = upper(trim(c.level))) AS near_match
FROM c WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.col = c.col AND d.level = c.level)
"""


def unseen_listing_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing values of the categorical columns (strings and the dwelling class) that no sale
    has, with the number of listings holding each."""
    sales = read_table(spark, base_dir, "house_sales")
    listings = housing.load_listings(spark, base_dir)
    cols = string_columns(listings) + ["ms_sub_class"]
    listed = unpivot_columns(listings, [], cols, variable="column", value="level").where(F.col("level").isNotNull())
    seen = unpivot_columns(sales, [], cols, variable="column", value="level").where(F.col("level").isNotNull()).distinct()
    unseen = listed.join(seen, ["column", "level"], "left_anti")
    return unseen.groupBy("column", "level").agg(F.count(F.lit(1)).alias("listings"))


UNSEEN_LISTING_LEVELS_SQL = f"""
WITH l AS ({_values_sql('house_listings', list(housing.STRING_ATTRIBUTES) + ['ms_sub_class'])}),
s AS ({_values_sql('house_sales', list(housing.STRING_ATTRIBUTES) + ['ms_sub_class'])})
SELECT col AS "column", level, count(*) AS listings FROM l
WHERE level IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s WHERE s.col = l.col AND s.level = l.level)
GROUP BY col, level
"""
