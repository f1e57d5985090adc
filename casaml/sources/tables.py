"""Parquet tables: one file or folder per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casaml.session import keep_methods_small

HOUSE_TABLES = ("house_sales", "house_listings", "synthetic_sales", "listing_feed", "feature_levels")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan through Catalyst."""
    keep_methods_small(spark)
    return spark.read.parquet(table_path(base_dir, name))
