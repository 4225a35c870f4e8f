"""Jobs that write: staged copies, warehouse tables, versions and the nightly run's gate."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from erpfabric import jobs
from erpfabric.operators.quality import ValidationError
from erpfabric.session import shared_dir
from erpfabric.sinks.files import replace_table, stage_parquet


def test_stage_parquet_keeps_earlier_copies(spark, scratch_dir):
    df = spark.range(3)
    stage_parquet(df, scratch_dir, "k", dt.datetime(2025, 1, 1, 1, 2, 3))
    stage_parquet(df, scratch_dir, "k", dt.datetime(2025, 1, 2, 1, 2, 3))
    assert sorted(os.listdir(f"{scratch_dir}/processed")) == ["k_20250101_010203", "k_20250102_010203"]


def test_text_load_formats_and_reload(spark, small, scratch_dir):
    mart = jobs.procurement_mart_sap_by_schedule(spark, small)
    loc = f"{scratch_dir}/wh"
    replace_table(mart, "T_TEXT", loc, all_strings=True)
    back = replace_table(mart, "T_TEXT", loc, all_strings=True)
    assert back.count() == mart.count()
    assert all(t == "string" for _, t in back.dtypes)
    row = back.where(F.col("DeliveryDate").isNotNull()).first()
    assert len(row.DeliveryDate) == 10 and row.Quantity.split(".")[1].__len__() == 4
    src = {(r.PurchaseOrder, r.Item): r.TotalCost for r in mart.collect()}
    for r in back.collect():
        v = src[(r.PurchaseOrder, r.Item)]
        assert (r.TotalCost is None and v is None) or float(r.TotalCost) == v


def test_stage_partitioned_reads_back_this_run(spark, small):
    out = jobs.stage_partitioned_procurement(spark, small)
    first = out.first()
    assert first.Region == "LATAM" and first.DataOwner == "procurement" and first.ProcessedDate == dt.date(2025, 2, 20)
    assert out.count() == jobs.procurement_mart_sap_by_schedule(spark, small).count()


def test_nightly_run_counts_match_marts(spark, small):
    got = {r.Mart: r.Rows for r in jobs.erp_nightly_run(spark, small).collect()}
    assert got["ERP_PROCUREMENT"] == jobs.procurement_mart_sap(spark, small).count()
    assert got["ERP_PNL"] == jobs.pnl_mart_load(spark, small).count()
    assert got["ERP_PRODUCT_MARGIN"] == jobs.product_margin_mart_load(spark, small).count()


def test_nightly_run_fails_without_writing(spark, odd):
    before = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/erp_nightly_run/*"))
    with pytest.raises(ValidationError):
        jobs.erp_nightly_run(spark, odd)
    after = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/erp_nightly_run/*"))
    assert after == before


def test_apply_line_changes_equals_current_state(spark, small):
    got = sorted(map(tuple, jobs.apply_line_changes(spark, small).collect()))
    cur = jobs.po_feed_current_lines_batch(spark, small).select("source", "PurchaseOrder", "LineNo", "Payload")
    assert got == sorted(map(tuple, cur.collect()))


def test_pnl_mart_forecast_is_finite_and_per_period(spark, small):
    out = jobs.pnl_mart_load(spark, small)
    assert out.where(F.col("ForecastedAmount").isNull() | F.isnan("ForecastedAmount")).count() == 0
    assert out.groupBy("Period").agg(F.countDistinct("ForecastedAmount").alias("k")).where("k > 1").count() == 0
    assert out.count() == out.select("AccountCode", "Period", "Entity").distinct().count()


@pytest.mark.parametrize("name", ["procurement_mart_sap", "procurement_mart_all_sources"])
def test_a_failed_rule_leaves_no_file(spark, odd, name):
    files = lambda: set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/**", recursive=True))
    before = files()
    with pytest.raises(ValidationError):
        getattr(jobs, name)(spark, odd)
    assert files() == before


def test_a_failed_reload_keeps_the_old_table(spark, scratch_dir):
    replace_table(spark.range(3), "T_KEPT", scratch_dir)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(5).selectExpr("if(id = 4, raise_error('made to fail'), id) as id"), "T_KEPT", scratch_dir)
    assert spark.table("T_KEPT").count() == 3
