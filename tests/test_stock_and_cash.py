"""Worked examples of stock coverage, the cash forecast, group-wide spend and the KPI cube."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from erpfabric.plans import finance as fin
from erpfabric.plans import margin as mg
from erpfabric.plans import supplier as sup
from erpfabric.plans.procurement import CANONICAL_LINE
from erpfabric.sources.schemas import EKKO, PO_HISTORY, RECEIVABLES, STOCK_LEVELS, VENDOR_MASTER

D = Decimal
AS_OF = dt.date(2025, 6, 30)


def _rows(spark, schema, rows):
    """Rows given as dictionaries; columns not named are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_coverage_keeps_items_without_stock_or_sales(spark):
    may, june = dt.date(2025, 5, 1), dt.date(2025, 6, 1)
    stock = spark.createDataFrame(
        [("A", may, D(60)), ("A", june, None), ("A", dt.date(2025, 4, 1), D(99)),
         ("unsold", june, D(5)), ("unknown", june, None), ("equal", june, D(75))], STOCK_LEVELS)
    reorder = spark.createDataFrame(
        [("A", 2.0, 75.0), ("unstocked", 1.0, 10.0), ("equal", 1.0, 75.0)],
        "ItemNumber string, DailyDemand double, ReorderPoint double")
    got = {r.Item: tuple(r)[1:] for r in mg.inventory_coverage(stock, reorder).collect()}
    assert got == {
        "A": (may, D(60), 2.0, 30.0, 75.0, True),
        "unsold": (june, D(5), 0.0, None, None, None),
        "unknown": (None, None, 0.0, None, None, None),
        "unstocked": (None, None, 1.0, None, 10.0, None),
        "equal": (june, D(75), 1.0, 75.0, 75.0, False),
    }


def test_cash_forecast_dates_and_currencies(spark):
    day = dt.date
    owed = [{"InvoiceId": 1, "DueDate": day(2025, 8, 5), "OpenAmount": D(100), "Currency": "EUR"}] * 2 + [
        {"InvoiceId": 2, "DueDate": day(2025, 1, 1), "OpenAmount": D(-30), "Currency": "EUR"},
        {"InvoiceId": 3, "OpenAmount": D(7), "Currency": "EUR"},
        {"InvoiceId": 4, "DueDate": day(2025, 9, 1), "Currency": "EUR"}]
    sap = {"Source": "SAP", "PurchaseOrder": "1", "DocType": "IR"}
    history = [
        sap | {"DocId": 1, "PostingDate": day(2025, 1, 1), "PaymentDate": day(2025, 2, 10), "Amount": D(1)},
        sap | {"DocId": 2, "PostingDate": day(2025, 1, 1), "PaymentDate": day(2025, 2, 11), "Amount": D(1)},
        # 40.5 days on average, rounded down: July 31
        sap | {"DocId": 3, "PostingDate": day(2025, 6, 21), "Amount": D(50)},
        sap | {"DocId": 4, "DocType": "GR", "PostingDate": day(2025, 6, 21), "Amount": D(999)},
        {"DocId": 5, "Source": "TOTVS", "PurchaseOrder": "1", "DocType": "IR", "PostingDate": day(2025, 6, 1), "Amount": D(9)}]
    headers = _rows(spark, EKKO, [{"EBELN": "1", "WAERS": "EUR"}] * 2)
    out = fin.cash_forecast(_rows(spark, RECEIVABLES, owed), _rows(spark, PO_HISTORY, history), headers, AS_OF)
    assert {tuple(r) for r in out.collect()} == {
        (day(2025, 6, 1), "EUR", D(-23), D(0), D(-23)),
        (day(2025, 7, 1), "EUR", D(0), D(50), D(-50)),
        (day(2025, 8, 1), "EUR", D(100), D(0), D(100)),
        (day(2025, 6, 1), None, D(0), D(9), D(-9)),
    }


@pytest.mark.parametrize("text, key", [("R\u00c9-GA ", "rega"), ("Rega", "rega"), ("A 1_b", "a1b"), ("--", "")])
def test_supplier_keys(text, key):
    import pandas as pd

    assert sup.supplier_key.func(pd.Series([text, None])).tolist() == [key, None]


def test_group_spend_joins_vendors_of_all_systems(spark):
    master = [{"Source": "SAP", "VendorId": "1", "VendorName": "R\u00e9ga", "SortKey": "R\u00c9-GA ", "Blocked": True},
              {"Source": "TOTVS", "VendorId": "1", "VendorName": "Rega", "SortKey": "Rega", "Blocked": False}]
    lines = [("SAP", "P1", "1", 2), ("TOTVS", "P1", "1", 3), ("TOTVS", "P2", None, 4), ("SAP", "P3", "9", 5)]
    frame = spark.createDataFrame(
        [tuple({"Source": s, "PurchaseOrder": p, "Vendor": v, "Quantity": D(q), "UnitPrice": D(10)}.get(c) for c, _ in CANONICAL_LINE)
         for s, p, v, q in lines], ", ".join(f"{c} {t}" for c, t in CANONICAL_LINE))
    out = sup.group_supplier_spend(frame, _rows(spark, VENDOR_MASTER, master))
    assert {tuple(r) for r in out.collect()} == {
        ("rega", "Rega", 2, 2, 1, 2, D(50), D(30)), (None, None, 0, 0, 0, 2, D(90), D(90))}


def test_kpi_cube_tells_null_groups_from_subtotals(spark):
    day, given = dt.date, dt.datetime(2025, 2, 20, 12)
    schema = ", ".join(f"{c} {t}" for c, t in CANONICAL_LINE)
    rows = [("P1", "a", "1", day(2025, 3, 1)), ("P1", "a", "2", day(2025, 3, 5)), ("P2", "b", None, None)]
    lines = spark.createDataFrame(
        [tuple({"Source": "SAP", "PurchaseOrder": p, "Item": i, "Vendor": v, "DeliveryDate": d}.get(c) for c, _ in CANONICAL_LINE)
         for p, i, v, d in rows], schema)
    receipt = {"Source": "SAP", "PurchaseOrder": "P1", "Item": "a", "DocType": "GR"}
    history = [receipt | {"DocId": 1, "PostingDate": day(2025, 3, 5)}, receipt | {"DocId": 2, "PostingDate": day(2025, 3, 6)},
               receipt | {"DocId": 2, "PostingDate": day(2025, 3, 6)}, receipt | {"DocId": 3}]
    master = [{"Source": "SAP", "VendorId": "1", "Category": "Steel"}, {"Source": "SAP", "VendorId": "2", "Category": "Paper"}]
    out = sup.procurement_kpi_cube(lines, _rows(spark, PO_HISTORY, history), _rows(spark, VENDOR_MASTER, master), given)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in out.collect()}
    assert len(got) == 14 and got["", None, None, None] == (2, 2, 1, 0.5, 0.0)
    assert got["VendorCategory", None, "Paper", None] == (1, 2, 1, 0.5, 0.0)
    assert got["VendorCategory", None, None, None] == (1, 0, 0, None, None)
