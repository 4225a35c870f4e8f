"""Structured Streaming jobs over the purchasing change feed.

Three streams read the feed with its declared schema and a checkpoint:

* :func:`run_current_lines` keeps the current state of every purchase line. Each
  micro-batch reduces its events to one winner per line and adds only these to a log of parts
  (:mod:`erpfabric.streaming.part_log`). The table itself is the state; deletes stay as
  tombstones so an older event arriving late cannot resurrect a deleted line. A replayed batch
  writes the same part again: restarts neither lose nor double-apply events.
* :func:`run_ingest` appends standardized line events to a Parquet table, dropping replays
  with ``dropDuplicatesWithinWatermark`` on a 12-day event-time watermark (the feed
  promises arrival within 11 days) and routing malformed payloads to a quarantine table.
* :func:`run_daily_order_value` adds up new lines and their value per source and UTC day
  in windowed streaming state bounded by the same watermark; replays are dropped first,
  and each batch upserts the days it changed into a versioned result table, so late events
  update their day.

Malformed events go to a quarantine Parquet table with the raw row in every stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erpfabric.sources import feed
from erpfabric.sources.schemas import PO_FEED
from erpfabric.streaming.part_log import PartLog, hadoop_path

# The feed promises arrival at most eleven days after the event; one day of margin.
FEED_WATERMARK = "12 days"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream. ``path`` is a folder of Parquet files, or one Parquet file."""
    p, fs = hadoop_path(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, PO_FEED, max_files_per_trigger)


def complete_versions(spark: SparkSession, base: str) -> list[int]:
    """Numbers of the fully written versions ``v<n>`` under ``base``, ascending."""
    p, fs = hadoop_path(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def version_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/v{version:012d}"


def latest_version(spark: SparkSession, base: str, before: int | None = None) -> str | None:
    versions = [v for v in complete_versions(spark, base) if before is None or v < before]
    return version_path(base, versions[-1]) if versions else None


STATE_SCHEMA = "source string, PurchaseOrder string, LineNo bigint, op string, EventId bigint, EventTime timestamp, Payload string"


def latest_winners(winners: DataFrame) -> DataFrame:
    """Per line key the latest of several winning events, deletes included."""
    w = F.max_by(
        F.struct("op", "EventId", "EventTime", "Payload"), F.struct("EventTime", "EventId")
    )
    return winners.groupBy(*feed.LINE_KEY).agg(w.alias("w")).select(
        *feed.LINE_KEY, "w.op", "w.EventId", "w.EventTime", "w.Payload"
    )


def _lines_log(spark: SparkSession, table: str) -> PartLog:
    return PartLog(spark, table, STATE_SCHEMA, latest_winners)


def _write_quarantine(parsed: DataFrame, path: str, checkpoint: str):
    bad = parsed.where(~F.col("well_formed")).select(
        *[F.col(c) for c in PO_FEED.fieldNames()], F.col("Reason")
    )
    return (
        bad.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def run_current_lines(spark: SparkSession, source: str, table: str, checkpoint: str, quarantine: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Runs the current-state stream over everything available, then stops.

    ``table`` receives each micro-batch's winners; ``quarantine`` receives malformed events
    with their reason.
    """
    parsed = feed.parse_feed(read_feed_stream(spark, source, max_files_per_trigger))

    log = _lines_log(spark, table)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.append(feed.line_winners(batch), batch_id)

    q1 = (
        parsed.where(F.col("well_formed"))
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", f"{checkpoint}/state")
        .trigger(availableNow=True)
        .start()
    )
    q2 = _write_quarantine(parsed, quarantine, f"{checkpoint}/quarantine")
    q1.awaitTermination()
    q2.awaitTermination()


def read_current_lines(spark: SparkSession, table: str) -> DataFrame:
    """The current lines: one row per live line key."""
    winners = _lines_log(spark, table).read()
    return winners.where(F.col("op") != F.lit("D")).select(*feed.LINE_KEY, "EventId", "EventTime", "Payload")


def run_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str, quarantine: str,
               max_files_per_trigger: int | None = None) -> None:
    """Appends standardized purchase-line events (no deletes, no replays, quantity > 0)."""
    parsed = feed.parse_feed(read_feed_stream(spark, source, max_files_per_trigger), full=True)
    events = (
        parsed.where(F.col("well_formed") & (F.col("op") != F.lit("D")))
        .withWatermark("event_time", FEED_WATERMARK)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    rows = feed.standardized_events(events.withColumn("well_formed", F.lit(True))).where(F.col("Quantity") > 0)
    q1 = (
        rows.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", f"{checkpoint}/ingest")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q2 = _write_quarantine(parsed, quarantine, f"{checkpoint}/quarantine")
    q1.awaitTermination()
    q2.awaitTermination()


DAILY_SCHEMA = "source string, Day date, NewLines bigint, NewValue decimal(38,8)"
DAILY_KEY = ["source", "Day"]


def daily_order_value(events: DataFrame) -> DataFrame:
    """New lines (insert events) and their value per source and UTC day of event_time.

    Grouped on a one-day event-time window, so on a stream with a watermark the state of a
    day is dropped once the watermark passes it.
    """
    value = (
        feed.payload_field(lambda s: s.quantity, "decimal(18,4)")
        * feed.payload_field(lambda s: s.unit_price, "decimal(18,4)")
    )
    return events.groupBy("source", F.window("event_time", "1 day").alias("_w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("NewLines"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,8)").alias("NewValue"),
    ).select("source", F.date_from_unix_date((F.unix_seconds("_w.start") / 86400).cast("int")).alias("Day"), "NewLines", "NewValue")


def upsert_rows(previous: DataFrame | None, updated: DataFrame, keys: list[str]) -> DataFrame:
    """``previous`` with the rows of ``updated`` replacing those with the same key."""
    if previous is None:
        return updated
    return previous.join(updated.select(*keys), keys, "left_anti").unionByName(updated)


def run_daily_order_value(spark: SparkSession, source: str, table: str, checkpoint: str, quarantine: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Runs the daily new-line value stream over everything available, then stops.

    Replays are dropped and days are summed in streaming state bounded by the 12-day
    watermark; each micro-batch emits the days it changed, with their full totals, and
    upserts them into a new version of the result table.
    """
    parsed = feed.parse_feed(read_feed_stream(spark, source, max_files_per_trigger), full=True)
    inserts = (
        parsed.where(F.col("well_formed") & (F.col("op") == F.lit("I")))
        .withWatermark("event_time", FEED_WATERMARK)
        .dropDuplicatesWithinWatermark(["event_id"])
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        prev_path = latest_version(spark, table, before=batch_id)
        prev = spark.read.schema(DAILY_SCHEMA).parquet(prev_path) if prev_path else None
        upsert_rows(prev, batch, DAILY_KEY).write.mode("overwrite").parquet(version_path(table, batch_id))

    q1 = (
        daily_order_value(inserts)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{checkpoint}/daily")
        .trigger(availableNow=True)
        .start()
    )
    q2 = _write_quarantine(parsed, quarantine, f"{checkpoint}/quarantine")
    q1.awaitTermination()
    q2.awaitTermination()


def read_daily_order_value(spark: SparkSession, table: str) -> DataFrame:
    path = latest_version(spark, table)
    if path is None:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.schema(DAILY_SCHEMA).parquet(path)
