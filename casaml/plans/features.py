"""Feature preparation jobs over house sales: fill, derive, recode, log labels, splits, roles.

Each job takes a Spark session and the folder holding the tables and returns a DataFrame. The
SQL constants beside them state the same results over the raw tables (registered under their
table names) and are what the tests compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaml.functions import scalar
from casaml.functions.hashing import fold_number, split_label
from casaml.operators import cleaning
from casaml.operators.prepare import derive, fill_constant
from casaml.operators.relational import string_columns, unpivot_columns
from casaml.operators.roles import column_roles as infer_roles
from casaml.operators.roles import roles_frame
from casaml.plans import housing
from casaml.session import fresh_dir

DERIVED = [d[1] for d in housing.DERIVATIONS]

# One row per id: repeated sales rows are verbatim copies.
_SALES = "WITH sales AS (SELECT DISTINCT * FROM house_sales)\n"
_FILLED = ("WITH sales AS (SELECT * REPLACE ("
           + ", ".join(f"coalesce({c}, 0) AS {c}" for c in housing.ZERO_FILL)
           + ") FROM (SELECT DISTINCT * FROM house_sales))\n")


def fill_missing_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven 'missing means none' integer columns with NULL replaced by 0."""
    sales = housing.load_sales(spark, base_dir, housing.ZERO_FILL)
    return fill_constant(sales, housing.ZERO_FILL, 0).select(housing.KEY, *housing.ZERO_FILL)


ZERO_FILLED_COLUMNS_SQL = (_FILLED + "SELECT id, " + ", ".join(housing.ZERO_FILL) + " FROM sales")


def derive_house_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine derived features of every sale, computed after zero-filling."""
    inputs = sorted(set(housing.ZERO_FILL) | set(housing.DROPPED) | {"lot_shape", "yr_sold"})
    sales = fill_constant(housing.load_sales(spark, base_dir, inputs), housing.ZERO_FILL, 0)
    return derive(sales, housing.HOUSING_SPEC).select(housing.KEY, *DERIVED)


DERIVED_FEATURES_SQL = _FILLED + """
SELECT id,
  full_bath + 0.5::DOUBLE * half_bath + bsmt_full_bath + 0.5::DOUBLE * bsmt_half_bath AS TotalBath,
  gr_liv_area + total_bsmt_sf AS TotalArea,
  first_flr_sf + second_flr_sf AS TotalFloorSF,
  year_remod_add - year_built AS RemodelledAge,
  2010 - year_built AS Age,
  CASE WHEN lot_shape = 'Reg' THEN '1' ELSE '0' END AS IsRegularLotShape,
  CASE WHEN year_built <> year_remod_add THEN '1' ELSE '0' END AS IsRemodeled,
  CASE WHEN year_built = yr_sold THEN '1' ELSE '0' END AS VeryNewHouse,
  open_porch_sf + enclosed_porch + three_ssn_porch + screen_porch AS TotalPorchSF
FROM sales
"""


def recode_ordinals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 17 rating scales and grouped classes as integer codes."""
    sales = housing.load_sales(spark, base_dir, list(housing.RECODES))
    return sales.select(housing.KEY, *[
        scalar.ordinal_code(F.col(c), m).alias(c) for c, m in housing.RECODES.items()])


def _recode_sql_expr(column: str, mapping: dict[str, int]) -> str:
    cases = " ".join(f"WHEN '{k}' THEN {v}" for k, v in mapping.items())
    text = f"upper(CAST({column} AS VARCHAR))"
    return f"coalesce(CASE {text} {cases} END, TRY_CAST({text} AS INTEGER)) AS {column}"


RECODED_ORDINALS_SQL = (_SALES + "SELECT id, "
                        + ", ".join(_recode_sql_expr(c, m) for c, m in housing.RECODES.items())
                        + " FROM sales")


def price_log_transforms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base-10 log label and log1p trend label, each with its true inverse."""
    sales = housing.load_sales(spark, base_dir, [housing.LABEL])
    price = F.col(housing.LABEL)
    logged = sales.withColumns({housing.LOG_LABEL: scalar.log10_label(price),
                                "log1p_price": scalar.log1p_label(price)})
    return logged.withColumns({"back10": scalar.inverse_log(F.col(housing.LOG_LABEL), "log10"),
                               "back1p": scalar.inverse_log(F.col("log1p_price"), "log1p")})


PRICE_LOG_TRANSFORMS_SQL = _SALES + """
SELECT id, sale_price,
  CASE WHEN sale_price > 0 THEN log10(sale_price) END AS LogSalePrice,
  CASE WHEN sale_price > -1 THEN ln(1 + sale_price) END AS log1p_price,
  pow(10, CASE WHEN sale_price > 0 THEN log10(sale_price) END) AS back10,
  exp(CASE WHEN sale_price > -1 THEN ln(1 + sale_price) END) - 1 AS back1p
FROM sales
"""


def keyed_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train or holdout for every sale, from a hash of its id (80/20)."""
    sales = housing.load_sales(spark, base_dir, [])
    return sales.select(housing.KEY, split_label(F.col(housing.KEY)).alias("split"))


def _unit_sql(salt: int) -> str:
    return f"(('0x' || substr(md5('{salt}:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


KEYED_SPLIT_SQL = (_SALES + f"SELECT id, CASE WHEN {_unit_sql(42)} >= 0.8 THEN 'holdout' ELSE 'train' END"
                   " AS split FROM (SELECT DISTINCT id FROM sales)")


def kfold_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validation fold 0-4 of every train-split sale, from a second hash of its id."""
    split = keyed_split(spark, base_dir).where(F.col("split") == "train")
    return split.select(housing.KEY, fold_number(F.col(housing.KEY), 5, 7).alias("fold"))


KFOLD_ASSIGNMENT_SQL = (_SALES + f"SELECT id, CAST(floor(5 * {_unit_sql(7)}) AS INTEGER) AS fold "
                        f"FROM (SELECT DISTINCT id FROM sales) WHERE {_unit_sql(42)} < 0.8")


def fill_discovered_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-fill in sales exactly the integer columns that have NULLs in the listings to score.

    Writes the filled sales table (Parquet, under the session's shared folder) and reports, per
    discovered column, how many sales had NULL there and were filled.
    """
    sales = housing.load_sales(spark, base_dir)
    listings = housing.load_listings(spark, base_dir)
    filled, found = cleaning.fill_discovered(sales, listings, 0, exclude=(housing.KEY,))
    filled.write.mode("overwrite").parquet(fresh_dir(spark, "sales-filled"))
    if not found:
        return spark.createDataFrame([], "column string, sales_nulls_filled bigint")
    counts = cleaning.null_counts(sales, found, omit_zero=False)
    return counts.select("column", F.col("nulls").cast("bigint").alias("sales_nulls_filled"))


def impute_mean_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean-imputed copies of lot frontage, veneer area and garage year."""
    names = {"lot_frontage": "LotFrontage_imputed", "mas_vnr_area": "MasVnrArea_imputed",
             "garage_yr_blt": "GarageYrBlt_imputed"}
    sales = housing.load_sales(spark, base_dir, list(names))
    out = cleaning.impute_mean(sales, list(names), names=names)
    return out.select(housing.KEY, *names.values())


IMPUTED_MEANS_SQL = _SALES + """
SELECT id,
  coalesce(CAST(lot_frontage AS DOUBLE), avg(lot_frontage) OVER ()) AS LotFrontage_imputed,
  coalesce(CAST(mas_vnr_area AS DOUBLE), avg(mas_vnr_area) OVER ()) AS MasVnrArea_imputed,
  coalesce(CAST(garage_yr_blt AS DOUBLE), avg(garage_yr_blt) OVER ()) AS GarageYrBlt_imputed
FROM sales
"""


def null_guard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the prepared sales that still hold NULLs; empty means training may proceed."""
    return cleaning.null_counts(housing.prepared_sales(spark, base_dir))


def unpivot_categoricals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every string column of every sale as ``(id, variable, value)``."""
    sales = housing.load_sales(spark, base_dir, list(housing.STRING_ATTRIBUTES))
    return unpivot_columns(sales, [housing.KEY], string_columns(sales))


UNPIVOT_CATEGORICALS_SQL = _SALES + " UNION ALL ".join(
    f"SELECT id, '{c}' AS variable, {c} AS value FROM sales" for c in housing.STRING_ATTRIBUTES)

FILL_DISCOVERED_COLUMNS_SQL = _SALES + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", (SELECT count(*) FROM sales WHERE {c} IS NULL) AS sales_nulls_filled "
    f"WHERE EXISTS (SELECT 1 FROM house_listings WHERE {c} IS NULL)" for c in housing.INTEGER_ATTRIBUTES)


def column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical and continuous roles over the prepared sales schema."""
    prepared = housing.prepared_sales(spark, base_dir)
    roles = infer_roles(prepared.schema, housing.NEVER_FEATURES, housing.ALSO_CATEGORICAL)
    return roles_frame(spark, roles)
