"""CSV round trips of the sales table in the house files' CSV dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casaml.plans import housing
from casaml.session import fresh_dir
from casaml.sources import csv


def write_sales_csv(spark: SparkSession, base_dir: str) -> str:
    """Export sales (one row per id) as headered CSV with integer NULLs written ``NA``; returns
    the folder."""
    out = fresh_dir(spark, "sales-csv")
    csv.csv_sink(housing.load_sales(spark, base_dir), out)
    return out


def load_sales_csv_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the exported sales CSV back with the declared sales schema (``NA`` becomes NULL)."""
    schema = housing.load_sales(spark, base_dir).schema
    return csv.csv_scan_typed(spark, write_sales_csv(spark, base_dir), schema)


def load_sales_csv_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the exported sales CSV with type inference and report the type of every column."""
    return csv.inferred_types(csv.csv_scan_inferred(spark, write_sales_csv(spark, base_dir)))
