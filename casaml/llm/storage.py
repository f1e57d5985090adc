"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casaml.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back, so that a lost executor costs no
    recomputation and later steps don't repeat the work."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
