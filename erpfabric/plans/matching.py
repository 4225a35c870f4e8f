"""Matches supplier invoices to goods receipts, first in, first out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpfabric.plans.supplier import ITEM_KEY, documents


def invoice_receipt_matching(history: DataFrame) -> DataFrame:
    """Which invoice covers which units of which receipt, and what is left of both.

    The documents of each side of an order item, in order of posting, lay their quantities end to
    end. Between two neighbouring ends, of whichever side, lie units of one receipt and one
    invoice: those that end next. Two windows over the order item's documents thus match them
    without joining any. Units beyond the other side's total have null there; documents without a
    positive quantity take no part. The quantities of each document add up to its own.
    """
    docs = documents(history).where((F.col("Qty") > 0) & F.col("DocType").isin("GR", "IR"))
    in_order = Window.partitionBy(*ITEM_KEY, "DocType").orderBy(F.asc_nulls_last("PostingDate"), "DocId")
    ends = docs.withColumn("_end", F.sum("Qty").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    latest_end_first = Window.partitionBy(*ITEM_KEY).orderBy(F.desc("_end"), "DocType")
    document = F.struct("DocId", "Qty", "Amount")

    def ends_next(kind: str) -> Column:
        so_far = latest_end_first.rowsBetween(Window.unboundedPreceding, 0)
        return F.last(F.when(F.col("DocType") == kind, document), ignorenulls=True).over(so_far)

    quantity = F.col("_end") - F.coalesce(F.lead("_end").over(latest_end_first), F.lit(0))
    matched = ends.select(*ITEM_KEY, quantity.cast("decimal(28,4)").alias("Quantity"), ends_next("GR").alias("_gr"), ends_next("IR").alias("_ir"))

    def amount(side: str) -> Column:
        return F.col(f"{side}.Amount").cast("double") * F.col("Quantity").cast("double") / F.col(f"{side}.Qty").cast("double")

    return matched.where(F.col("Quantity") > 0).select(
        *ITEM_KEY, F.col("_gr.DocId").alias("ReceiptId"), F.col("_ir.DocId").alias("InvoiceId"), "Quantity",
        amount("_gr").alias("ReceivedAmount"), amount("_ir").alias("InvoicedAmount"),
    )
