"""Sales in order of price, and the sold houses that are most like a listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaml.operators.relational import preview, sort_rows
from casaml.plans import housing
from casaml.session import fresh_dir

AREA, PLACE = "gr_liv_area", "neighborhood"


def sales_by_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale with its position in order of price, cheapest first, ties by id; shows the first five.

    The sorted rows are written with the number of their part and their place in it. The rows of the parts before
    give the position, so no task sees more than one part.
    """
    sales = housing.load_sales(spark, base_dir, [housing.LABEL])
    path = fresh_dir(spark, "sales-by-price")
    sort_rows(sales, housing.LABEL, tie_breaker=housing.KEY).withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).select("*", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("row"))
    sizes = placed.groupBy("part").agg((F.max("row") + 1).alias("n"))  # one row for each task of the sort
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    ranked = placed.join(before, "part").select(housing.KEY, housing.LABEL, (F.col("before") + F.col("row") + 1).alias("position"))
    preview(ranked, 5, "position").show()
    return ranked


SALES_BY_PRICE_SQL = """
SELECT id, sale_price, row_number() OVER (ORDER BY sale_price, id) AS position
FROM (SELECT DISTINCT id, sale_price FROM house_sales)
"""


def comparable_sales(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For each listing, the ``k`` sales of its neighbourhood closest in living area, ties by smaller sale id.

    Sales and listings meet by living area: the areas sold in a neighbourhood are numbered in order, and the ``k``
    at or below a listing's area and the ``k`` above it hold its closest sales. Of each area the ``k`` smallest ids
    are enough. So a neighbourhood with many sales is never paired with all its listings.
    """
    def first(df: DataFrame, keys: list[str], *order: str) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)

    known = F.col(PLACE).isNotNull() & F.col(AREA).isNotNull()
    sales = housing.load_sales(spark, base_dir, [PLACE, AREA, housing.LABEL]).where(known)
    sales = first(sales.withColumnRenamed(housing.KEY, "sale_id"), [PLACE, AREA], "sale_id").drop("rank")
    listings = housing.load_listings(spark, base_dir).select(housing.KEY, PLACE, AREA).where(known)

    areas = sales.select(PLACE, AREA, F.lit(1).alias("sold"), F.lit(0).alias("listed")).union(
        listings.select(PLACE, AREA, F.lit(0), F.lit(1))).groupBy(PLACE, AREA).agg(F.max("sold").alias("sold"), F.max("listed").alias("listed"))
    areas = areas.withColumn("number", F.sum("sold").over(Window.partitionBy(PLACE).orderBy(AREA)))
    near = areas.where("listed = 1").select(PLACE, F.col(AREA).alias("asked"), F.explode(F.sequence(F.col("number") - (k - 1), F.col("number") + k)).alias("number"))
    near = near.join(areas.where("sold = 1").select(PLACE, "number", AREA), [PLACE, "number"]).join(sales, [PLACE, AREA])
    near = near.withColumn("area_gap", F.abs(F.col("asked").cast("long") - F.col(AREA).cast("long")))
    closest = first(near, [PLACE, "asked"], "area_gap", "sale_id").drop(AREA).withColumnRenamed("asked", AREA)
    return listings.join(closest, [PLACE, AREA]).select(housing.KEY, "rank", "sale_id", "area_gap", housing.LABEL)


COMPARABLE_SALES_SQL = """
SELECT l.id, CAST(row_number() OVER near AS INT) AS rank, s.id AS sale_id,
       abs(CAST(l.gr_liv_area AS BIGINT) - s.gr_liv_area) AS area_gap, s.sale_price
FROM house_listings l
JOIN (SELECT DISTINCT id, neighborhood, gr_liv_area, sale_price FROM house_sales) s
  ON s.neighborhood = l.neighborhood AND s.gr_liv_area IS NOT NULL AND l.gr_liv_area IS NOT NULL
WINDOW near AS (PARTITION BY l.id ORDER BY abs(CAST(l.gr_liv_area AS BIGINT) - s.gr_liv_area), s.id)
QUALIFY row_number() OVER near <= 5
"""
