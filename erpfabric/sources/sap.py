"""SAP purchasing extract: order header (EKKO), item (EKPO) and schedule line (EKET)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpfabric.functions.columns import text_date

# Order types of standard purchase orders, compared exactly (no trimming).
STANDARD_ORDER_TYPES = ("NB", "ZNB")


def extract_sap(
    ekko: DataFrame,
    ekpo: DataFrame,
    eket: DataFrame,
    since: str = "20240101",
    quantity: str = "item",
) -> DataFrame:
    """Order items of live standard orders changed since ``since``, one row per schedule line.

    Headers repeated as exact copies count once. Items join schedule lines with a left join,
    so an item without schedule lines gives one row with a null DeliveryDate. The change
    date is compared as 'yyyyMMdd' text, as the source stores it, so the filter reaches the
    Parquet scan. ``quantity="item"`` repeats the item quantity on every schedule row, as
    the source query does; ``quantity="schedule"`` takes the schedule line's own quantity
    (the item quantity when there is none) and carries the item number EBELP, so distinct
    item lines never collapse as duplicates later.
    """
    if quantity not in ("item", "schedule"):
        raise ValueError(f"quantity must be 'item' or 'schedule', not {quantity!r}")
    headers = (
        ekko.where(F.col("BSART").isin(*STANDARD_ORDER_TYPES) & (F.col("AEDAT") >= F.lit(since)))
        .select("EBELN", "LIFNR", "BEDAT")
        .dropDuplicates()
    )
    items = ekpo.where(F.col("LOEKZ") == F.lit("")).select("EBELN", "EBELP", "MATNR", "MENGE", "NETPR")
    schedules = eket.select("EBELN", "EBELP", "EINDT", "MENGE_ET")
    joined = headers.join(items, "EBELN", "inner").join(schedules, ["EBELN", "EBELP"], "left")
    qty = F.col("MENGE") if quantity == "item" else F.coalesce(F.col("MENGE_ET"), F.col("MENGE"))
    cols = [
        F.lit("SAP").alias("Source"),
        F.col("EBELN").alias("PurchaseOrder"),
        F.col("LIFNR").alias("Vendor"),
        F.col("MATNR").alias("Item"),
        qty.cast("decimal(18,4)").alias("Quantity"),
        F.col("NETPR").cast("decimal(18,4)").alias("UnitPrice"),
        text_date("BEDAT", "yyyyMMdd").alias("OrderDate"),
        text_date("EINDT", "yyyyMMdd").alias("DeliveryDate"),
    ]
    if quantity == "schedule":
        cols.insert(2, F.col("EBELP").cast("bigint").alias("EBELP"))
    return joined.select(*cols)
