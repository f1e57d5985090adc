"""Synthetic rows, fidelity, range checks, feed parsing, feed reports and the streaming jobs."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from casaml.plans import csvio, housing, levels
from compare import assert_same_rows, duck

_SALES = "WITH sales AS (SELECT DISTINCT * FROM house_sales)\n"


def _scratch(spark, name):
    return os.path.join(spark.sparkContext.getCheckpointDir(), f"{name}-{uuid.uuid4().hex[:8]}")


# Feed parsing and reports.

def _payload(fields):
    return ",".join(fields)


# Level checks and CSV round trips.

def test_level_checks_match_sql(spark, small_dir):
    con = duck(small_dir)
    assert_same_rows(levels.validate_levels(spark, small_dir), con, levels.VALIDATE_LEVELS_SQL)
    assert_same_rows(levels.unseen_listing_levels(spark, small_dir), con, levels.UNSEEN_LISTING_LEVELS_SQL)


def test_inferred_csv_types(spark, odd_dir):
    types = {r["column"]: r["inferred_type"] for r in csvio.load_sales_csv_inferred(spark, odd_dir).collect()}
    con = duck(odd_dir)
    for c in housing.INTEGER_ATTRIBUTES:
        has_null = con.execute(f"SELECT count(*) FROM house_sales WHERE {c} IS NULL").fetchone()[0] > 0
        assert types[c] == ("string" if has_null else "int"), c
    assert all(types[c] == "string" for c in housing.STRING_ATTRIBUTES)


def test_typed_csv_round_trip(spark, odd_dir):
    back = csvio.load_sales_csv_typed(spark, odd_dir)
    sales = housing.load_sales(spark, odd_dir)
    assert back.exceptAll(sales).count() == 0 and sales.exceptAll(back).count() == 0


def test_integer_codes_are_not_trimmed(spark):
    from pyspark.sql import functions as F

    from casaml.functions.scalar import ordinal_code

    df = spark.createDataFrame([("5",), ("5 ",), (" 7",), ("gd",), ("-3",), ("x",)], "v string")
    assert [r[0] for r in df.select(ordinal_code(F.col("v"), {"GD": 4})).collect()] == [5, None, None, 4, -3, None]
