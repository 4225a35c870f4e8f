"""Jobs over a landing folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder (any Hadoop path) holding one Parquet dataset per raw table. Jobs that
write put their output under a fresh folder inside the session's shared folder (see
:mod:`erpfabric.session`) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpfabric.operators.changes import apply_changes
from erpfabric.operators.quality import (
    PROCUREMENT_RULES,
    integrity_checks,
    require_valid,
    validate,
)
from erpfabric.operators.quality import column_null_counts as quality_column_null_counts
from erpfabric.plans import finance as fin
from erpfabric.plans import forecast as fc
from erpfabric.plans import late_delivery
from erpfabric.plans import lookalikes, matching, sales_kpis
from erpfabric.plans import margin as mg
from erpfabric.plans import procurement as proc
from erpfabric.plans import purchasing
from erpfabric.plans import supplier as sup
from erpfabric.plans import trend_breaks
from erpfabric.session import materialize, run_dir
from erpfabric.sinks.files import read_partitioned, register_table, replace_table, stage_parquet, stage_partitioned, write_version
from erpfabric.sources import feed
from erpfabric.streaming import feed_stream as stream
from erpfabric.streaming import order_book
from erpfabric.sources.hyperion import extract_hyperion as _extract_hyperion
from erpfabric.sources.jde import extract_jde as _extract_jde
from erpfabric.sources.landing import Landing
from erpfabric.sources.sap import extract_sap as _extract_sap


# Reference instant of the nightly run: days to delivery count from here.
AS_OF = dt.datetime(2025, 2, 20, 12, 0, 0)

# Columns of the standardized purchase-line events of the ingest stream.
INGEST_SCHEMA = (
    "EventId bigint, Source string, Op string, EventTime timestamp, PurchaseOrder string, "
    "LineNo bigint, Item string, Quantity decimal(18,4), UnitPrice decimal(18,4), OrderDate date, "
    "DeliveryDate date, Status string"
)


# ---------------------------------------------------------------- extracts


def extract_sap(spark: SparkSession, root: str) -> DataFrame:
    """SAP order items with schedule lines for live standard orders changed since 2024."""
    t = Landing(spark, root)
    return _extract_sap(t.ekko, t.ekpo, t.eket)


def extract_hyperion(spark: SparkSession, root: str) -> DataFrame:
    """2024 actual revenue and expense balances with account description and type."""
    t = Landing(spark, root)
    return _extract_hyperion(t.balances, t.accounts)


def extract_jde(spark: SparkSession, root: str) -> DataFrame:
    """JD Edwards sales lines invoiced since 2024 with positive quantity, priced and costed."""
    t = Landing(spark, root)
    return _extract_jde(t.f4105, t.f4211)


def po_feed_current_lines_batch(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every feed purchase line, computed in one batch over the feed."""
    return feed.current_lines(Landing(spark, root).po_feed)


def extract_totvs(spark: SparkSession, root: str) -> DataFrame:
    """TOTVS purchase lines of approved orders issued since 2024, from the current feed state."""
    return feed.extract_totvs(po_feed_current_lines_batch(spark, root))


def extract_datasul(spark: SparkSession, root: str) -> DataFrame:
    """Datasul confirmed purchase lines of approved orders issued since 2024."""
    return feed.extract_datasul(po_feed_current_lines_batch(spark, root))


def extract_senior(spark: SparkSession, root: str) -> DataFrame:
    """Senior purchase lines of approved orders issued since 2024."""
    return feed.extract_senior(po_feed_current_lines_batch(spark, root))


def extract_teamsystem(spark: SparkSession, root: str) -> DataFrame:
    """Teamsystem purchase lines of approved orders dated since 2024."""
    return feed.extract_teamsystem(po_feed_current_lines_batch(spark, root))


def standardize_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """All five purchasing ERPs as canonical purchase lines, labelled by source."""
    t = Landing(spark, root)
    sap = proc.standardize(_extract_sap(t.ekko, t.ekpo, t.eket), "SAP")
    return sap.unionByName(feed.feed_lines(feed.current_lines(t.po_feed)))


def _written_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """The canonical purchase lines, written once to the shared folder and read back.

    For jobs that use the lines several times (orders, deliveries, payments, discounts):
    the SAP joins and the feed's parse and current-state reduction then run once per job
    instead of once per use.
    """
    return materialize(standardize_purchase_lines(spark, root))


# ---------------------------------------------------------------- procurement mart


def sap_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """The load's validation rules over the SAP extract, one row per rule."""
    return validate(extract_sap(spark, root), PROCUREMENT_RULES)


def _stage_and_load(df: DataFrame, base: str, key: str, table: str, run_ts: dt.datetime) -> DataFrame:
    """Stages a Parquet copy and makes the warehouse table read it.

    The mart is computed and written once; the table and everything after it read the staged
    files, which also cuts the lineage back to the raw tables.
    """
    return register_table(df.sparkSession, table, stage_parquet(df, base, key, run_ts))


def _load_mart(df: DataFrame, key: str, table: str, label: str, run_ts: dt.datetime) -> DataFrame:
    return _stage_and_load(df, run_dir(df.sparkSession, label), key, table, run_ts)


def _gated_load(gate: DataFrame, build: Callable[[], DataFrame], key: str, table: str, label: str) -> DataFrame:
    """Builds and loads a mart once every rule of the validation report ``gate`` has passed.

    Building a mart may already write, so a violation raises before ``build`` is called.
    """
    require_valid(gate)
    return _load_mart(build(), key, table, label, AS_OF)


def procurement_mart_sap(spark: SparkSession, root: str) -> DataFrame:
    """Procurement job on SAP: extract, validate, aggregate, stage and load ERP_PROCUREMENT.

    The validation rules run over the extract before any write; when one fails the job
    raises and nothing is written.
    """
    sap = extract_sap(spark, root)
    return _gated_load(validate(sap, PROCUREMENT_RULES), lambda: proc.procurement_mart(sap, AS_OF), "procurement",
                       "ERP_PROCUREMENT", "procurement_mart_sap")


def procurement_mart_sap_by_schedule(spark: SparkSession, root: str) -> DataFrame:
    """SAP procurement mart on schedule-line quantities, so split items count once."""
    t = Landing(spark, root)
    sap = _extract_sap(t.ekko, t.ekpo, t.eket, quantity="schedule")
    return proc.procurement_mart(sap, AS_OF)


def procurement_mart_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Procurement mart over all five purchasing ERPs, staged and loaded as ERP_PROCUREMENT.

    Gated like :func:`procurement_mart_sap` by the rules over the SAP extract.
    """
    gate = validate(extract_sap(spark, root), PROCUREMENT_RULES)
    return _gated_load(gate, lambda: proc.procurement_mart(standardize_purchase_lines(spark, root), AS_OF), "procurement",
                       "ERP_PROCUREMENT", "procurement_mart_all_sources")


def stage_partitioned_procurement(spark: SparkSession, root: str) -> DataFrame:
    """SAP procurement mart staged as Parquet partitioned by Region and ProcessedDate, under
    a run-stamped folder with owner metadata, and read back from this run's folder."""
    mart = proc.procurement_mart(extract_sap(spark, root), AS_OF)
    base = run_dir(spark, "stage_partitioned_procurement")
    path = stage_partitioned(mart, base, "procurement", AS_OF, {"Region": "LATAM", "DataOwner": "procurement"})
    return read_partitioned(spark, path, [*proc.MART_COLUMNS, "ProcessedDate", "Region", "DataOwner"])


def warehouse_load_as_strings(spark: SparkSession, root: str) -> DataFrame:
    """SAP procurement mart loaded into a warehouse table whose columns are all text."""
    mart = proc.procurement_mart(extract_sap(spark, root), AS_OF)
    base = run_dir(spark, "warehouse_load_as_strings")
    return replace_table(mart, "ERP_PROCUREMENT_TEXT", f"{base}/warehouse/ERP_PROCUREMENT_TEXT", all_strings=True)


# ---------------------------------------------------------------- ledger


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    return fin.monthly_balances(Landing(spark, root).balances)


def period_variance(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each account's actual amount, in percent."""
    return fin.period_variance(_monthly(spark, root)).drop("Currency")


def rolling_avg_amount(spark: SparkSession, root: str) -> DataFrame:
    """Three-row rolling mean of each account's monthly actual amount."""
    return fin.rolling_avg_amount(_monthly(spark, root))


def operating_margin(spark: SparkSession, root: str) -> DataFrame:
    """Operating margin per entity and month, without cost of goods sold."""
    return fin.operating_margin(_monthly(spark, root))


def net_income(spark: SparkSession, root: str) -> DataFrame:
    """Revenue minus operating expense and cost of goods sold per entity and month."""
    return fin.net_income(_monthly(spark, root))


def ebitda(spark: SparkSession, root: str) -> DataFrame:
    """Revenue minus expenses plus other income per entity and month."""
    return fin.ebitda(_monthly(spark, root))


def cash_flow_ops(spark: SparkSession, root: str) -> DataFrame:
    """Operating cash flow from changes in receivable, inventory and payable balances."""
    return fin.cash_flow_ops(_monthly(spark, root))


def fx_convert(spark: SparkSession, root: str) -> DataFrame:
    """Monthly actuals in USD at the rate in force, with the revaluation of the prior balance."""
    t = Landing(spark, root)
    return fin.fx_convert(fin.monthly_balances(t.balances), t.fx_rates)


def consolidated_pnl_usd(spark: SparkSession, root: str) -> DataFrame:
    """Group P&L in USD per entity and month with net income, EBITDA and operating margin."""
    t = Landing(spark, root)
    return fin.consolidated_pnl_usd(fin.monthly_balances(t.balances), t.fx_rates)


def scenario_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Actual, budget and forecast side by side per account, entity and month."""
    return fin.scenario_comparison(Landing(spark, root).balances)


def budget_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Gap between actual and budget per account, entity and month."""
    return fin.budget_vs_actual(fin.scenario_comparison(Landing(spark, root).balances))


def gaap_ifrs_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Local GAAP and IFRS views of each P&L line, with the adjustments between them."""
    t = Landing(spark, root)
    return fin.gaap_ifrs_bridge(t.balances, t.adjustments)


def credit_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Open receivables per customer and currency by age on 2025-06-30, the day of the extract."""
    return fin.credit_exposure(Landing(spark, root).receivables, dt.date(2025, 6, 30))


def cash_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected customer receipts and supplier payments per month and currency."""
    t = Landing(spark, root)
    return fin.cash_forecast(t.receivables, t.po_history, t.ekko, dt.date(2025, 6, 30))


def liquidity_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Current assets over current liabilities per entity and month."""
    t = Landing(spark, root)
    return fin.liquidity_ratio(fin.monthly_balances(t.balances), t.accounts)


def revenue_var(spark: SparkSession, root: str) -> DataFrame:
    """Parametric and historical 95% value at risk of monthly revenue per entity."""
    return fin.revenue_var(_monthly(spark, root))


def cash_conversion_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Days inventory plus days sales outstanding minus days payables per entity and month."""
    return fin.cash_conversion_cycle(_monthly(spark, root))


def workforce_cost_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of payroll booked to procurement per entity and month."""
    t = Landing(spark, root)
    return fin.workforce_cost_ratio(t.balances, t.accounts)


def pnl_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Accounts without a type and negative revenue rows in the extracted balances."""
    return integrity_checks(fin.integrity_columns(), extract_hyperion(spark, root))


def series_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Trend + yearly seasonality forecast per account and entity, history plus 90 days."""
    return fc.series_forecast(_monthly(spark, root))


def forecast_interval(spark: SparkSession, root: str) -> DataFrame:
    """80% prediction intervals around the per-series forecasts."""
    return fc.forecast_interval(_monthly(spark, root))


def forecast_arima(spark: SparkSession, root: str) -> DataFrame:
    """ARIMA(1,1,0) with drift per account and entity, six months ahead."""
    return fc.forecast_arima(_monthly(spark, root))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well the forecasts would have met each account's last six months."""
    return fc.forecast_backtest(_monthly(spark, root))


def full_year_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Actuals of 2025, forecasts to December and the budget, per P&L account and entity."""
    balances = Landing(spark, root).balances
    actual = fin.monthly_balances(balances)
    close = actual.agg(F.max("Period")).first()[0]
    pnl = fin.category(F.col("AccountCode")).isNotNull()
    return fc.full_year_outlook(actual.where(pnl), fin.monthly_balances(balances, "BUDGET").where(pnl), close, 2025)


def account_trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The month in which each account's trend changed most, with its slopes before and after."""
    return trend_breaks.trend_breaks(_monthly(spark, root))


def pnl_mart(spark: SparkSession, root: str) -> DataFrame:
    """P&L mart rows: 2024 actual revenue and expense per account, period and entity, in USD,
    with the pooled in-sample forecast attached."""
    base = fin.pnl_base(extract_hyperion(spark, root))
    out = fc.pooled_forecast(base, "Period", "AmountUSD", "ForecastedAmount")
    return out.select("AccountCode", "Period", "Entity", "Amount", "Category", "AmountUSD", "ForecastedAmount")


def pnl_mart_load(spark: SparkSession, root: str) -> DataFrame:
    """P&L job: build the mart, stage a Parquet copy and load ERP_PNL."""
    return _load_mart(pnl_mart(spark, root), "pnl", "ERP_PNL", "pnl_mart_load", AS_OF)


# ---------------------------------------------------------------- product margin


def product_margin_mart(spark: SparkSession, root: str) -> DataFrame:
    """Per-item margin mart from JD Edwards sales lines."""
    return mg.product_margin_mart(extract_jde(spark, root))


def product_margin_mart_load(spark: SparkSession, root: str) -> DataFrame:
    """Product margin job: build the mart, stage a Parquet copy and load ERP_PRODUCT_MARGIN."""
    return _load_mart(product_margin_mart(spark, root), "product_margin", "ERP_PRODUCT_MARGIN",
                      "product_margin_mart_load", AS_OF)


def cost_to_price_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Mean unit cost over mean unit price per sold item."""
    return mg.cost_to_price_ratio(product_margin_mart(spark, root))


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Quantity sold since 2024 over mean month-end stock since 2024, per sold item."""
    return mg.inventory_turnover(product_margin_mart(spark, root), Landing(spark, root).stock_levels)


def abc_classification(spark: SparkSession, root: str) -> DataFrame:
    """ABC classes of sold items by margin."""
    return mg.abc_classification(product_margin_mart(spark, root))


def gross_margin_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rolling three-month mean of monthly margin per item."""
    return mg.gross_margin_trend(extract_jde(spark, root))


def break_even_point(spark: SparkSession, root: str) -> DataFrame:
    """Yearly fixed costs over unit margin per sold item."""
    return mg.break_even_point(product_margin_mart(spark, root), Landing(spark, root).f4105)


def cost_variance(spark: SparkSession, root: str) -> DataFrame:
    """Actual against standard cost per sold item."""
    return mg.cost_variance(product_margin_mart(spark, root), Landing(spark, root).f4105)


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    """Margin effect of promotional pricing per item."""
    return mg.discount_impact(extract_jde(spark, root))


def labor_cost_percentage(spark: SparkSession, root: str) -> DataFrame:
    """Labor share of unit cost per costed item."""
    return mg.labor_cost_percentage(Landing(spark, root).f4105)


def overhead_absorption(spark: SparkSession, root: str) -> DataFrame:
    """Overhead absorbed by the quantity sold per item."""
    return mg.overhead_absorption(product_margin_mart(spark, root), Landing(spark, root).f4105)


def safety_stock(spark: SparkSession, root: str) -> DataFrame:
    """1.5 x mean quantity sold over the margin mart's item rows."""
    return mg.safety_stock(product_margin_mart(spark, root))


def fill_missing_measures(spark: SparkSession, root: str) -> DataFrame:
    """Cost and sales sheet for every costed item, missing measures as zero."""
    return mg.fill_missing_measures(Landing(spark, root).f4105, product_margin_mart(spark, root))


def sales_kpi_tables(spark: SparkSession, root: str) -> DataFrame:
    """Sales KPIs per day, month, quarter and year, all from a stored table of daily summaries."""
    table = f"{run_dir(spark, 'sales_kpi_tables')}/days"
    sales_kpis.add_days(Landing(spark, root).f4211, table)
    return sales_kpis.kpis(spark.read.parquet(table))


def reorder_point(spark: SparkSession, root: str) -> DataFrame:
    """Reorder point per sold item from demand, SAP lead time and safety stock."""
    return mg.reorder_point(extract_jde(spark, root), extract_sap(spark, root))


def inventory_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Days of stock on hand per item, and whether it is below its reorder point."""
    return mg.inventory_coverage(Landing(spark, root).stock_levels, reorder_point(spark, root))


def stock_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each item's stock to the end of 2025, from stock on hand, open orders and mean demand."""
    t = Landing(spark, root)
    sap = _extract_sap(t.ekko, t.ekpo, t.eket, quantity="schedule").dropDuplicates()
    fed = feed.feed_lines(feed.current_lines(t.po_feed)).dropDuplicates()
    items = proc.aggregate_purchase_lines(sap).unionByName(proc.aggregate_purchase_lines(fed))
    return mg.stock_projection(inventory_coverage(spark, root), items, t.po_history, dt.date(2025, 6, 30), 6)


def margin_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Why each item's margin changed between the first halves of 2024 and 2025."""
    halves = [(dt.date(year, 1, 1), dt.date(year, 6, 30)) for year in (2024, 2025)]
    return mg.margin_bridge(extract_jde(spark, root), *halves)


def product_lifecycle_stage(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle stage per sold item from the last three full months against the three before."""
    return mg.product_lifecycle_stage(extract_jde(spark, root))


# ---------------------------------------------------------------- procurement KPIs


def supplier_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean days from order date to scheduled delivery per source and vendor."""
    return sup.supplier_lead_time(standardize_purchase_lines(spark, root))


def po_to_gr_time(spark: SparkSession, root: str) -> DataFrame:
    """Days from order creation to first goods receipt per order item."""
    return sup.po_to_gr_time(standardize_purchase_lines(spark, root), Landing(spark, root).po_history)


def ap_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    """Days from supplier invoice to payment for every invoice receipt."""
    return sup.ap_cycle_time(Landing(spark, root).po_history)


def fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """Delivered against ordered quantity per source and vendor (TOTVS and Datasul)."""
    current = po_feed_current_lines_batch(spark, root)
    lines = proc.union_sources({"TOTVS": feed.extract_totvs(current), "Datasul": feed.extract_datasul(current)})
    return sup.fill_rate(lines)


def delivery_fulfillment(spark: SparkSession, root: str) -> DataFrame:
    """Received against ordered quantity for Teamsystem order items, from goods receipts."""
    return sup.delivery_fulfillment(extract_teamsystem(spark, root), Landing(spark, root).po_history)


def on_time_delivery_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders delivered before their due date, per source."""
    return sup.on_time_delivery_rate(standardize_purchase_lines(spark, root), Landing(spark, root).po_history)


def enrich_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Vendor master attributes on every purchase line."""
    return sup.enrich_vendor(standardize_purchase_lines(spark, root), Landing(spark, root).vendor_master)


def gr_ir_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Received against invoiced amounts per order item, with accrual status."""
    return sup.gr_ir_reconciliation(Landing(spark, root).po_history)


def invoice_receipt_matching(spark: SparkSession, root: str) -> DataFrame:
    """Which invoices cover which receipts, first in, first out, and what is left of both."""
    return matching.invoice_receipt_matching(Landing(spark, root).po_history)


def positive_quantity_lines(spark: SparkSession, root: str) -> DataFrame:
    """Canonical purchase lines with a quantity above zero."""
    return sup.positive_quantity_lines(standardize_purchase_lines(spark, root))


def price_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines flagged when priced above their item's three-sigma range."""
    return sup.price_outlier_flags(standardize_purchase_lines(spark, root))


def discount_adjusted_price(spark: SparkSession, root: str) -> DataFrame:
    """Net unit price of each purchase line after its source's discount."""
    return sup.discount_adjusted_price(standardize_purchase_lines(spark, root))


def purchase_process_paths(spark: SparkSession, root: str) -> DataFrame:
    """The paths that order items take from order to payment, how often and how long."""
    return purchasing.purchase_process_paths(standardize_purchase_lines(spark, root), Landing(spark, root).po_history)


def purchase_price_savings(spark: SparkSession, root: str) -> DataFrame:
    """What each item would have cost at its cheapest vendor's price."""
    return purchasing.purchase_price_savings(standardize_purchase_lines(spark, root), Landing(spark, root).ekko)


def payable_days(spark: SparkSession, root: str) -> DataFrame:
    """Mean days to pay per TOTVS vendor from the payment-terms text."""
    return sup.payable_days(extract_totvs(spark, root))


def vat_amount(spark: SparkSession, root: str) -> DataFrame:
    """VAT on Teamsystem purchase lines at the item's rate."""
    return sup.vat_amount(extract_teamsystem(spark, root), Landing(spark, root).f4105)


def lead_time_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Population stddev of days to delivery over the SAP procurement mart."""
    items = proc.aggregate_purchase_lines(extract_sap(spark, root).dropDuplicates())
    return sup.lead_time_deviation(proc.price_and_schedule(items, AS_OF))


def service_level(spark: SparkSession, root: str) -> DataFrame:
    """One minus the share of goods receipts posted after the due date, per source."""
    return sup.service_level(standardize_purchase_lines(spark, root), Landing(spark, root).po_history)


def procurement_kpi_cube(spark: SparkSession, root: str) -> DataFrame:
    """Service level and lead-time deviation under every filter of the procurement report."""
    t = Landing(spark, root)
    return sup.procurement_kpi_cube(_written_purchase_lines(spark, root), t.po_history, t.vendor_master, AS_OF)


def supplier_risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted supplier risk per source and vendor."""
    return sup.supplier_risk_score(_written_purchase_lines(spark, root), Landing(spark, root).po_history)


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One scorecard row per vendor-master entry."""
    t = Landing(spark, root)
    return sup.supplier_scorecard(_written_purchase_lines(spark, root), t.po_history, t.vendor_master)


def late_delivery_prediction(spark: SparkSession, root: str) -> DataFrame:
    """How likely every order item due in 2025 arrives late, learned from deliveries before."""
    t = Landing(spark, root)
    lines = standardize_purchase_lines(spark, root)
    return late_delivery.late_delivery_prediction(lines, t.po_history, t.vendor_master, dt.date(2025, 1, 1))


def group_supplier_spend(spark: SparkSession, root: str) -> DataFrame:
    """Group-wide spend per supplier, vendors of all purchasing systems taken together."""
    return sup.group_supplier_spend(standardize_purchase_lines(spark, root), Landing(spark, root).vendor_master)


def vendor_lookalikes(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of vendors with nearly the same name, with their spend and blocks."""
    return lookalikes.vendor_lookalikes(Landing(spark, root).vendor_master, supplier_scorecard(spark, root))


def spend_pivot_report(spark: SparkSession, root: str) -> DataFrame:
    """Purchase spend per source and order quarter, 2024 Q1 to 2025 Q2."""
    return sup.spend_pivot_report(standardize_purchase_lines(spark, root))


def spend_kpi_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Purchase KPIs with subtotals per source and month, per source and overall."""
    return sup.spend_kpi_rollup(standardize_purchase_lines(spark, root))


def allocate_labor_cost(spark: SparkSession, root: str) -> DataFrame:
    """Procurement payroll in USD spread over items by their share of monthly spend."""
    t = Landing(spark, root)
    payroll = fin.procurement_payroll_usd(t.balances, t.accounts, t.fx_rates)
    return sup.allocate_labor_cost(standardize_purchase_lines(spark, root), payroll)


# ---------------------------------------------------------------- data quality


#: Raw tables of the data-quality profile.
PROFILED_TABLES = (
    "ekko", "ekpo", "eket", "po_feed", "po_history", "vendor_master", "f4105", "f4211", "stock_levels", "balances", "accounts", "fx_rates",
)


def column_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and missing values of every column of the profiled raw tables."""
    t = Landing(spark, root)
    return quality_column_null_counts({name: getattr(t, name) for name in PROFILED_TABLES})


def po_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Feed events whose payload cannot be read or lacks the line key, with the reason."""
    return feed.quarantine(Landing(spark, root).po_feed)


# ---------------------------------------------------------------- change feed and streams


def po_feed_current_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current purchase lines kept by a checkpointed stream over the change feed."""
    base = run_dir(spark, "po_feed_current_lines")
    table = f"{base}/current_lines"
    stream.run_current_lines(spark, Landing(spark, root).path("po_feed"), table, f"{base}/checkpoint",
                             f"{base}/quarantine")
    return stream.read_current_lines(spark, table)


def open_order_stream(spark: SparkSession, root: str) -> DataFrame:
    """What is still to be delivered of every feed order item, from lines and receipts as they arrive."""
    base, t = run_dir(spark, "open_order_stream"), Landing(spark, root)
    order_book.run_order_book(spark, t.path("po_feed"), t.path("po_history"), base)
    return order_book.read_order_book(spark, base)


def purchase_line_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state that each feed purchase line has had, with the time it was in force."""
    return feed.line_history(Landing(spark, root).po_feed)


def po_feed_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Standardized purchase-line events appended by a checkpointed stream."""
    base = run_dir(spark, "po_feed_stream_ingest")
    stream.run_ingest(spark, Landing(spark, root).path("po_feed"), f"{base}/events", f"{base}/checkpoint",
                      f"{base}/quarantine")
    return spark.read.schema(INGEST_SCHEMA).parquet(f"{base}/events")


def feed_daily_order_value_stream(spark: SparkSession, root: str) -> DataFrame:
    """New purchase lines and their value per source and UTC day, kept by a stream."""
    base = run_dir(spark, "feed_daily_order_value_stream")
    table = f"{base}/daily"
    stream.run_daily_order_value(spark, Landing(spark, root).path("po_feed"), table, f"{base}/checkpoint",
                                 f"{base}/quarantine")
    return stream.read_daily_order_value(spark, table)


# Events before this instant make up the feed state known before 2025.
CHANGE_LOG_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def feed_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Lines inserted, updated and deleted between the state before 2025 and the latest."""
    return feed.line_changes(Landing(spark, root).po_feed, CHANGE_LOG_CUTOFF)


def apply_line_changes(spark: SparkSession, root: str) -> DataFrame:
    """Applies the change log to the stored old version, writing a new table version."""
    events = Landing(spark, root).po_feed
    keys = list(feed.LINE_KEY)
    old = feed.current_lines(events.where(F.col("ingest_time") < F.lit(CHANGE_LOG_CUTOFF)))
    base = run_dir(spark, "apply_line_changes")
    stored = spark.read.parquet(write_version(old.select(*keys, "Payload"), base, 1))
    changes = materialize(feed.line_changes(events, CHANGE_LOG_CUTOFF))
    return spark.read.parquet(write_version(apply_changes(stored, changes, keys), base, 2))


# ---------------------------------------------------------------- nightly run


def erp_nightly_run(spark: SparkSession, root: str) -> DataFrame:
    """Extract, validate, transform and load the three marts; rows written per mart.

    Validation runs before the first write and a failed rule raises, so nothing is written.
    """
    sap = extract_sap(spark, root)
    require_valid(validate(sap, PROCUREMENT_RULES))
    marts = {
        "ERP_PROCUREMENT": ("procurement", proc.procurement_mart(sap, AS_OF)),
        "ERP_PNL": ("pnl", pnl_mart(spark, root)),
        "ERP_PRODUCT_MARGIN": ("product_margin", product_margin_mart(spark, root)),
    }
    base = run_dir(spark, "erp_nightly_run")
    counts = []
    for table, (key, df) in marts.items():
        counts.append((table, _stage_and_load(df, base, key, table, AS_OF).count()))
    return spark.createDataFrame(counts, "Mart string, Rows bigint")


def supplier_features(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor and month, delivery, delay, payment and discount features from earlier
    months only, with the vendor's category: inputs for supplier-reliability models."""
    t = Landing(spark, root)
    return sup.supplier_features(_written_purchase_lines(spark, root), t.po_history, t.vendor_master)
