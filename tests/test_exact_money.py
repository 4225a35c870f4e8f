"""Amounts too wide for one decimal product, and totals that keep every decimal."""

from __future__ import annotations

from decimal import Decimal, localcontext

from pyspark.sql import functions as F

from erpfabric.plans.finance import at_rate
from erpfabric.plans.supplier import spend_pivot_report


def test_at_rate_is_exact_for_wide_amounts(spark):
    amounts = ["0.0001", "-12.3456", "1000000000.0001", "123456789012345.6789", "-99999999999999999.9999"]
    rates = ["0.198765", "1.000000", "17.123456"]
    rows = [(Decimal(a), Decimal(r)) for a in amounts for r in rates] + [(None, Decimal(1))]
    frame = spark.createDataFrame(rows, "a decimal(28,4), r decimal(18,6)")
    with localcontext(prec=60):
        for row in frame.withColumn("usd", at_rate(F.col("a"), F.col("r"))).collect():
            assert row.usd == (None if row.a is None else row.a * row.r)


def test_pivot_total_keeps_all_decimals(spark):
    rows = [("SAP", i, f"2024-0{i}-15", Decimal("1.0001"), Decimal("0.50793330")) for i in (1, 4, 7)]
    lines = spark.createDataFrame(rows, "Source string, Item int, d string, Quantity decimal(18,4), UnitPrice decimal(18,8)")
    row = spend_pivot_report(lines.withColumn("OrderDate", F.to_date("d"))).first()
    assert row.Total == row.Spend2024Q1 + row.Spend2024Q2 + row.Spend2024Q3 == 3 * Decimal("0.50798409")
