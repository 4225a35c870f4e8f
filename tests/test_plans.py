"""Physical-plan checks: filters reach the scan, no row-at-a-time Python, no global window."""

from __future__ import annotations

from erpfabric import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sap_filters_reach_parquet_scan(spark, small):
    plan = _plan(jobs.extract_sap(spark, small))
    assert "PushedFilters: [IsNotNull(BSART), IsNotNull(AEDAT), In(BSART, [NB,ZNB])" in plan or "In(BSART" in plan
    assert "GreaterThanOrEqual(AEDAT,20240101)" in plan
    assert "EqualTo(LOEKZ,)" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(jobs.extract_sap(spark, small))
    assert "TXZ01" not in plan and "MEINS" not in plan


def test_no_row_at_a_time_python(spark, small):
    for name in ("standardize_purchase_lines", "supplier_risk_score", "fx_convert", "series_forecast"):
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "BatchEvalPython" not in plan, name


def test_no_unpartitioned_window_over_fact_rows(spark, small):
    for name in ("procurement_mart_all_sources", "abc_classification", "gross_margin_trend", "period_variance"):
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "SinglePartition" not in plan, name
