"""Jobs that price, check and compare listings, and the backtest: laws that their results must keep."""

from __future__ import annotations

import math
import os
import uuid

import pytest

from casaml.plans import modelling, profiling


def test_incomplete_drafts_are_set_aside(spark, mid_dir):
    rows = modelling.score_listings_quarantine(spark, mid_dir).collect()
    drafts = spark.read.parquet(f"{mid_dir}/listing_drafts.parquet")
    assert sorted(r["id"] for r in rows) == sorted(r["id"] for r in drafts.select("id").collect())
    assert all((r["sale_price"] is None) != (r["null_features"] is None) for r in rows)
    lacking = {r["id"] for r in drafts.where("lot_area is null").select("id").collect()}
    assert lacking == {r["id"] for r in rows if "lot_area" in (r["null_features"] or "").split(",")}


def test_backtest_trains_on_earlier_years_only(spark, mid_dir):
    rows = sorted(modelling.backtest_price_model(spark, mid_dir).collect())
    assert [r["test_year"] for r in rows] == [2007, 2008, 2009, 2010]
    assert all(b["train_rows"] == a["train_rows"] + a["test_rows"] for a, b in zip(rows, rows[1:]))
    assert all(r["r2"] > 0.5 for r in rows)


def test_errors_by_level_add_up(spark, mid_dir):
    rows = modelling.holdout_error_by_level(spark, mid_dir).collect()
    holdout = modelling.train_price_model(spark, mid_dir).where("split = 'holdout'").first()
    columns = {r["column"] for r in rows}
    assert len(columns) == 33
    for column in columns:
        own = [r for r in rows if r["column"] == column]
        assert sum(r["rows"] for r in own) == holdout["rows"]
        assert math.isclose(sum(r["rows"] * r["rmse"] ** 2 for r in own), holdout["rows"] * holdout["rmse"] ** 2, rel_tol=1e-6)


def test_level_counts_read_text_columns_only(spark, small_dir, capsys):
    profiling.level_counts(spark, small_dir).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line]
    assert scans and not any("lot_area" in line for line in scans)
