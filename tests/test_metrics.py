"""Worked examples of the metric definitions, on rows built here (odd ones included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from erpfabric.plans import finance as fin
from erpfabric.plans import margin as mg
from erpfabric.plans import supplier as sup
from erpfabric.sources.jde import extract_jde
from erpfabric.sources.schemas import F4105, F4211

D = Decimal
MONTHLY = "AccountCode string, Entity string, Period date, Amount decimal(28,4), Currency string"


def _m(spark, rows):
    return spark.createDataFrame(rows, MONTHLY)


def test_period_variance_uses_signed_previous_and_skips_zero(spark):
    rows = [("REV1", "E", dt.date(2024, m, 1), D(v), "BRL") for m, v in [(1, 100), (2, 150), (4, 0), (5, 50)]]
    got = [r.VariancePct for r in fin.period_variance(_m(spark, rows)).orderBy("Period").collect()]
    assert got[0] is None and got[1] == pytest.approx(50) and got[2] == pytest.approx(-100) and got[3] is None


def test_category_metrics_example(spark):
    p = dt.date(2024, 1, 1)
    rows = [("REV1000", "E", p, D(1000), "BRL"), ("EXP6000", "E", p, D(300), "BRL"),
            ("COGS3000", "E", p, D(200), "BRL"), ("OTH8100", "E", p, D(50), "BRL"),
            ("Rev1900", "E", p, D(999), "BRL")]
    m = _m(spark, rows)
    assert fin.operating_margin(m).first().OperatingMargin == pytest.approx(70)
    assert fin.net_income(m).first().NetIncome == D(500)
    assert fin.ebitda(m).first().EBITDA == D(750)


def test_revenue_var_needs_two_changes(spark):
    rows = [("REV1", "E", dt.date(2024, m, 1), D(v), "BRL") for m, v in [(1, 100), (2, 130)]]
    r = fin.revenue_var(_m(spark, rows)).first()
    assert r.Changes == 1 and r.VaR is None and r.HistoricalVaR is None


def test_jde_descaling_and_margin_are_exact(spark):
    costs = spark.createDataFrame([("I1", "x", 100000, None, None, None, None, None)], F4105)
    sales = spark.createDataFrame(
        [(1, 1000, "SO", "I1", 125000, D(4), "20240105", "PROMO"),
         (1, 1000, "SO", "I1", 125000, D(4), "20240105", "PROMO"),  # exact copy counts once
         (2, 1000, "SO", "I1", 125000, D(0), "20240105", None),      # zero quantity is dropped
         (3, 1000, "SO", "I9", 125000, D(1), "20240105", None)],     # no cost row
        F4211,
    )
    rows = extract_jde(costs, sales).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.UnitPrice, r.UnitCost, r.Margin, r.Promotion) == (D("12.5000"), D("10.0000"), D("10.00000000"), True)


def test_product_margin_example_and_bands(spark):
    sales = spark.createDataFrame(
        [("A", D(10), D(6), D(1), D(4)), ("A", D(20), D(6), D(9), D(126)), ("B", D(1), D(1), D(1), D(0)),
         ("C", D(1), D(1), D(1), D(1000)), ("E", D(1), D(1), D(1), D("1000.01"))],
        "ItemNumber string, UnitPrice decimal(24,4), UnitCost decimal(24,4), QuantitySold decimal(18,4), Margin decimal(38,8)",
    )
    got = {r.ItemNumber: r for r in mg.product_margin_mart(sales).collect()}
    assert got["A"].Margin == D(130) and got["A"].MarginPct == pytest.approx(86.6667, rel=1e-4)
    assert [got[k].Profitability for k in "ABCE"] == ["Low", "Loss", "Low", "High"]


def test_abc_example(spark):
    items = spark.createDataFrame(
        [("i1", D(80)), ("i2", D(15)), ("i3", D(5)), ("i4", D(-3)), ("i5", None)], "ItemNumber string, Margin decimal(38,8)"
    )
    got = {r.ItemNumber: r.ABCClassification for r in mg.abc_classification(items).collect()}
    assert got == {"i1": "A", "i2": "B", "i3": "C", "i4": "C", "i5": "C"}


def test_lead_time_deviation_example(spark):
    mart = spark.createDataFrame([(v,) for v in [2, 4, 4, 4, 5, 5, 7, 9, None]], "DaysToDelivery bigint")
    r = sup.lead_time_deviation(mart).first()
    assert r.Rows == 8 and r.LeadTimeDeviation == pytest.approx(2.0)


def test_measures_follow_the_grouping_of_a_report(spark):
    mart = spark.createDataFrame([("a", 1), ("a", 3), ("b", 5), (None, None)], "Region string, DaysToDelivery bigint")
    got = {r.Region: (r.Rows, r.LeadTimeDeviation) for r in sup.lead_time_deviation(mart, ["Region"]).collect()}
    assert got == {"a": (2, 1.0), "b": (1, 0.0), None: (0, None)}

    items = spark.createDataFrame([("Low", D(2)), ("Low", D(4)), ("High", D(10)), ("High", None)], "Band string, QuantitySold decimal(28,4)")
    assert {r.Band: (r.Items, r.SafetyStock) for r in mg.safety_stock(items, by=["Band"]).collect()} == {"Low": (2, 4.5), "High": (2, 15.0)}

    lines = spark.createDataFrame(
        [(s, "1", i, dt.date(2024, 3, 10)) for s in ("SAP", "TOTVS") for i in ("x", "y")], "Source string, PurchaseOrder string, Item string, DeliveryDate date"
    )
    history = spark.createDataFrame(
        [(f"{s}{i}{d}", "GR", s, "1", i, dt.date(2024, 3, d)) for s, i, d in [("SAP", "x", 10), ("SAP", "y", 11), ("TOTVS", "x", 12), ("TOTVS", "x", 9)]],
        "DocId string, DocType string, Source string, PurchaseOrder string, Item string, PostingDate date",
    )
    assert {r.Item: r.ServiceLevel for r in sup.service_level(lines, history, ["Item"]).collect()} == {"x": pytest.approx(2 / 3), "y": 0.0}
    total = sup.service_level(lines, history, []).first()
    assert (total.Deliveries, total.LateDeliveries, total.ServiceLevel) == (4, 2, 0.5)


def test_rate_in_force_takes_the_latest_start(spark):
    """Rates start on the 1st and the 10th; one of them is repeated and one has no value."""
    rates = [("BRL", 1, D("0.2")), ("BRL", 10, D("0.3")), ("BRL", 10, D("0.3")), ("BRL", 20, None), ("EUR", 5, D("1.1")), (None, 1, D(9))]
    rates = spark.createDataFrame([(c, dt.date(2024, 1, d), v) for c, d, v in rates], "Currency string, ValidFrom date, RateToUSD decimal(18,6)")
    asked = [("BRL", 1), ("BRL", 9), ("BRL", 10), ("BRL", 31), ("BRL", 31), ("EUR", 4), ("EUR", 5), ("XXX", 5), (None, 5)]
    rows = spark.createDataFrame([(i, c, dt.date(2024, 1, d)) for i, (c, d) in enumerate(asked)] + [(9, "EUR", None)], "id int, cur string, day date")
    found = fin.rate_in_force(rows, rates, "cur", "day").orderBy("id")
    assert found.columns == ["id", "cur", "day", "Rate"]
    assert [r.Rate for r in found.collect()] == [D("0.2"), D("0.2"), D("0.3"), D("0.3"), D("0.3"), None, D("1.1"), None, None, None]


LINES = ("Source string, PurchaseOrder string, LineNo bigint, Item string, Quantity decimal(18,4), "
         "UnitPrice decimal(18,4), OrderDate date, DeliveryDate date, Vendor string, DeliveredQty decimal(18,4), "
         "Discount decimal(18,4), DiscountPct decimal(18,4), PaymentTerms string")


def test_discount_adjusted_price_example(spark):
    rows = [("TOTVS", "1", 1, "x", D(1), D(200), None, None, None, None, D(10), None, None),
            ("Datasul", "1", 1, "x", D(1), D(200), None, None, None, None, None, D(10), None),
            ("Senior", "1", 1, "x", D(1), D(200), None, None, None, None, None, None, None),
            ("TOTVS", "2", 1, "x", D(1), D(200), None, None, None, None, None, None, None),
            ("TOTVS", "3", 1, "x", D(1), None, None, None, None, None, D(5), None, None)]
    got = [r.AdjustedPrice for r in sup.discount_adjusted_price(spark.createDataFrame(rows, LINES)).collect()]
    assert got == [D(190), D(180), D(200), D(200), None]


def test_fill_rate_and_term_days(spark):
    rows = [("Datasul", "1", 1, "x", D(10), D(1), None, None, "V", D(8), None, None, None)]
    r = sup.fill_rate(spark.createDataFrame(rows, LINES)).first()
    assert r.FillRate == pytest.approx(80.0)
    from pyspark.sql import functions as F

    terms = spark.createDataFrame([(" a vista ",), ("NET 30",), ("30/60/90",), ("28 DDL",), ("OUTRO",), (None,)], "t string")
    got = [r.d for r in terms.select(sup.term_days(F.col("t")).alias("d")).collect()]
    assert got == [0.0, 30.0, 60.0, 28.0, None, None]


def test_gaap_ifrs_bridge_sums_adjustments(spark):
    # Balances and adjustments are made up for the test.
    balances = spark.createDataFrame(
        [("REV1", "2024", "01", "E", "ACTUAL", D(600)), ("REV1", "2024", "01", "E", "ACTUAL", D(400)), ("REV1", "2024", "01", "E", "BUDGET", D(7)),
         ("EXP1", "2024", "01", "E", "ACTUAL", None), ("CASH1", "2024", "01", "E", "ACTUAL", D(9))],
        "ACCOUNT string, YEAR string, PERIOD string, ENTITY string, SCENARIO string, VALUE decimal(18,4)",
    )
    p = dt.date(2024, 1, 1)
    adjustments = spark.createDataFrame(
        [(1, "REV1", "E", p, "IFRS", D(-800)), (1, "REV1", "E", p, "IFRS", D(-800)), (2, "REV1", "E", p, "LOCAL_GAAP", D(50)),
         (3, "OTH1", "E", p, "IFRS", D(5)), (4, "OTH2", "E", p, "ifrs", D(5))],
        "AdjustmentId bigint, Account string, Entity string, Period date, Standard string, Amount decimal(18,4)",
    )
    got = {r.AccountCode: tuple(r)[3:] for r in fin.gaap_ifrs_bridge(balances, adjustments).collect()}
    assert got == {"REV1": (1000, 50, -800, 1050, 200, -850), "EXP1": (0,) * 6, "OTH1": (0, 0, 5, 0, 5, 5)}


def test_credit_exposure_buckets(spark):
    # Receivables are made up for the test.
    day = dt.date
    rows = [(1, "C1", day(2025, 6, 30), D(10), "EUR"), (2, "C1", day(2025, 5, 31), D(20), "EUR"), (2, "C1", day(2025, 5, 31), D(20), "EUR"),
            (3, "C1", day(2025, 5, 30), D(-5), "EUR"), (4, "C1", day(2025, 4, 1), D(30), "EUR"), (5, "C1", day(2025, 3, 31), D(40), "EUR"),
            (6, "C1", None, D(1), "EUR"), (7, "C1", None, D(2), "USD"), (8, "C2", None, D(0), "EUR"), (9, "C2", None, None, "EUR")]
    rec = spark.createDataFrame(rows, "InvoiceId bigint, Customer string, DueDate date, OpenAmount decimal(18,4), Currency string")
    got = {(r.Customer, r.Currency): tuple(r)[2:] for r in fin.credit_exposure(rec, day(2025, 6, 30)).collect()}
    assert got == {("C1", "EUR"): (10, 20, -5, 30, 40, 1, 85, 96), ("C1", "USD"): (0, 0, 0, 0, 0, 2, 0, 2)}


def test_documented_profitability_bands(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(v,) for v in [-1, 0, 4000, 5000, 6000, 20000, 20001, None]], "m bigint")
    got = [r.p for r in df.select(mg.profitability(F.col("m"), mg.DOCUMENTED_BANDS, "High").alias("p")).collect()]
    assert got == ["Loss", "Loss", "Low", "Low", "Medium", "Medium", "High", None]
