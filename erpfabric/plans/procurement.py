"""Procurement: canonical purchase lines and the procurement mart.

The mart aggregates lines per order and item, prices them, counts days to delivery and
adds a cost trend over the mart's global (order, item) order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpfabric.functions.columns import days_until, safe_ratio
from erpfabric.operators.ordered import global_rolling_mean

# Column order and types of the canonical purchase line shared by every ERP.
CANONICAL_LINE = (
    ("Source", "string"),
    ("PurchaseOrder", "string"),
    ("LineNo", "bigint"),
    ("Item", "string"),
    ("Quantity", "decimal(18,4)"),
    ("UnitPrice", "decimal(18,4)"),
    ("OrderDate", "date"),
    ("DeliveryDate", "date"),
    ("Vendor", "string"),
    ("DeliveredQty", "decimal(18,4)"),
    ("Discount", "decimal(18,4)"),
    ("DiscountPct", "decimal(18,4)"),
    ("PaymentTerms", "string"),
)

MART_COLUMNS = (
    "Source", "PurchaseOrder", "Item", "Quantity", "UnitPrice", "DeliveryDate",
    "TotalCost", "DaysToDelivery", "CostTrend",
)

# Rows in the cost-trend frame: this row and the 29 before it.
COST_TREND_ROWS = 30


def standardize(df: DataFrame, erp: str) -> DataFrame:
    """One ERP extract in the canonical line schema; columns it lacks are typed nulls."""
    present = set(df.columns)
    cols = []
    for name, dtype in CANONICAL_LINE:
        if name == "Source":
            cols.append(F.lit(erp).alias("Source"))
        elif name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def union_sources(frames: dict[str, DataFrame]) -> DataFrame:
    """Bag union of standardized extracts by column name, keyed by ERP label."""
    parts = [standardize(df, erp) for erp, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def aggregate_purchase_lines(lines: DataFrame, keys=("Source", "PurchaseOrder", "Item")) -> DataFrame:
    """Per key with a non-null Item: summed Quantity (0 if all null), plain mean UnitPrice
    as a double, latest DeliveryDate."""
    keys = list(keys)
    return (
        lines.where(F.col("Item").isNotNull())
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("Quantity"), F.lit(0)).cast("decimal(28,4)").alias("Quantity"),
            safe_ratio(F.sum("UnitPrice"), F.count("UnitPrice")).alias("UnitPrice"),
            F.max("DeliveryDate").alias("DeliveryDate"),
        )
    )


def price_and_schedule(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """TotalCost = summed quantity x mean price; DaysToDelivery from ``as_of``, rounded down."""
    return df.withColumns(
        {
            "TotalCost": F.col("Quantity").cast("double") * F.col("UnitPrice"),
            "DaysToDelivery": days_until("DeliveryDate", as_of),
        }
    )


def procurement_mart(
    lines: DataFrame,
    as_of: dt.datetime,
    order=("PurchaseOrder", "Item", "Source"),
    trend_rows: int = COST_TREND_ROWS,
) -> DataFrame:
    """The procurement mart from canonical (or SAP extract) lines.

    Drops rows equal in every column, aggregates per (Source, PurchaseOrder, Item), prices,
    dates and adds CostTrend: the mean TotalCost of this row and the ``trend_rows - 1``
    before it, all rows in ``order`` (binary text order).
    """
    agg = price_and_schedule(aggregate_purchase_lines(lines.dropDuplicates()), as_of)
    trended = global_rolling_mean(
        agg, [F.col(c).asc() for c in order], "TotalCost", "CostTrend", trend_rows
    )
    return trended.select(*MART_COLUMNS)
