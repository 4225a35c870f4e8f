"""The live order book: purchase lines joined with goods receipts as both arrive.

Both streams keep their own log of parts (see :mod:`erpfabric.streaming.part_log`): the newest
state of each purchase line, and each receipt once. Neither forgets, so a receipt may come long
before or after its line, and changes, deletions and replays of both are taken in at any time.
A join with a watermark would have to drop what comes later than promised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpfabric.sources import feed
from erpfabric.sources.schemas import PO_HISTORY
from erpfabric.streaming.feed_stream import read_current_lines, read_stream, run_current_lines
from erpfabric.streaming.part_log import PartLog

RECEIPT_SCHEMA = "DocId long, Source string, PurchaseOrder string, Item string, Qty decimal(18,4), PostingDate date"
KEY = ["Source", "PurchaseOrder", "Item"]


def _receipts(spark: SparkSession, table: str) -> PartLog:
    return PartLog(spark, table, RECEIPT_SCHEMA, lambda rows: rows.dropDuplicates(["DocId"]))


def run_receipts(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Takes in every receipt document that is available, then stops."""
    log = _receipts(spark, table)
    columns = [c.split()[0] for c in RECEIPT_SCHEMA.split(", ")]
    documents = read_stream(spark, source, PO_HISTORY, max_files_per_trigger).where(F.col("DocType") == "GR").select(*columns)
    documents.writeStream.foreachBatch(lambda rows, batch: log.append(log.merge(rows), batch)).option(
        "checkpointLocation", checkpoint
    ).trigger(availableNow=True).start().awaitTermination()


def run_order_book(spark: SparkSession, events: str, documents: str, base: str, max_files_per_trigger: int | None = None) -> None:
    """Takes in all purchase-line events and receipts that have arrived under ``events`` and
    ``documents``. Run again on the same ``base``, it goes on where it stopped."""
    run_current_lines(spark, events, f"{base}/lines", f"{base}/checkpoint/lines", f"{base}/quarantine", max_files_per_trigger)
    run_receipts(spark, documents, f"{base}/receipts", f"{base}/checkpoint/receipts", max_files_per_trigger)


def open_orders(lines: DataFrame, received: DataFrame) -> DataFrame:
    """What is still to be delivered of every order item: OrderedQty, ReceivedQty, OpenQty, LastReceipt.

    ``lines`` are canonical purchase lines and ``received`` receipts, each once. Trailing spaces of
    item codes don't count. Receipts without a line give no row.
    """
    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,4)")

    item = F.rtrim("Item").alias("Item")
    ordered = lines.where(F.col("Item").isNotNull()).groupBy("Source", "PurchaseOrder", item).agg(total("Quantity").alias("OrderedQty"))
    got = received.groupBy("Source", "PurchaseOrder", item).agg(total("Qty").alias("_got"), F.max("PostingDate").alias("LastReceipt"))
    joined = ordered.join(got, KEY, "left").withColumn("ReceivedQty", F.coalesce("_got", F.lit(0).cast("decimal(28,4)")))
    left = F.greatest(F.col("OrderedQty") - F.col("ReceivedQty"), F.lit(0)).cast("decimal(28,4)")
    return joined.select(*KEY, "OrderedQty", "ReceivedQty", left.alias("OpenQty"), "LastReceipt")


def read_order_book(spark: SparkSession, base: str) -> DataFrame:
    """The order book as of the last run on ``base``."""
    lines = feed.feed_lines(read_current_lines(spark, f"{base}/lines"))
    return open_orders(lines, _receipts(spark, f"{base}/receipts").read())
