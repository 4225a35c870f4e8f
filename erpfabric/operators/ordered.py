"""Scans over one global row order without moving all rows to a single task.

A plain ``Window.orderBy(...)`` with no partition clause sends every row to one task. These
operators instead range-partition the rows on the order keys, sort within partitions and
checkpoint the result, which fixes partition membership for the later passes (a range
shuffle samples its bounds and could differ between two evaluations). A first pass emits a
few values per partition - its row count and the last values a frame needs - and a second,
narrow pass scans every partition in order, seeded with what the partitions before it
carried over. Only per-partition summaries reach the driver; rows never do.

The order keys must give a total order (no two rows equal in all keys), as every caller's
keys do, so the result does not depend on how ties are broken.
"""

from __future__ import annotations

import decimal
from collections import deque

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from erpfabric.session import shared_dir


def _range_sorted(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, checkpointed to the shared folder.

    The input is persisted while the range bounds are sampled and the checkpoint is
    written, so it is computed once rather than once per job; the checkpoint then cuts the
    lineage, so a lost executor recomputes nothing before it.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    src = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return src.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    finally:
        src.unpersist()


def global_rolling_mean(
    df: DataFrame, order: list[Column], value: str, out: str, rows: int
) -> DataFrame:
    """Adds ``out``: mean of the non-null ``value`` over this row and the ``rows - 1`` rows
    before it in the global ``order``; fewer rows at the start; null when all are null.

    Batches move through Python as Arrow record batches: only the value column is read
    into NumPy and the other columns pass through untouched.
    """
    if rows < 1:
        raise ValueError("rows must be at least 1")
    keep = rows - 1
    ranged = _range_sorted(df, order)

    # Functions that run in Python workers are nested so that they ship by value and the
    # workers need nothing of this package installed.
    def _values(batch: pa.RecordBatch, value: str) -> np.ndarray:
        col = batch.column(batch.schema.get_field_index(value))
        return pc.fill_null(col.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)

    def tails(batches):
        pid = TaskContext.get().partitionId()
        buf: deque = deque(maxlen=keep)
        count = 0
        for batch in batches:
            count += batch.num_rows
            if keep and batch.num_rows:
                buf.extend(_values(batch, value)[-keep:].tolist())
        yield pa.RecordBatch.from_pydict(
            {"pid": [pid], "n": [count], "tail": [list(buf)]},
            schema=pa.schema([("pid", pa.int32()), ("n", pa.int64()), ("tail", pa.list_(pa.float64()))]),
        )

    meta = ranged.select(value).mapInArrow(tails, "pid int, n long, tail array<double>").collect()
    carried: dict[int, list] = {}
    window: deque = deque(maxlen=keep)
    for row in sorted(meta, key=lambda r: r["pid"]):
        carried[row["pid"]] = list(window)
        if keep:
            window.extend(row["tail"] or [])

    def roll(batches):
        pid = TaskContext.get().partitionId()
        carry = np.array(carried.get(pid, []), dtype="float64")
        for batch in batches:
            vals = _values(batch, value)
            pad = np.full(keep - len(carry), np.nan) if keep > len(carry) else np.empty(0)
            seq = np.concatenate([pad, carry, vals])
            if len(vals):
                win = np.lib.stride_tricks.sliding_window_view(seq, rows)[-len(vals):]
            else:
                win = np.empty((0, rows))
            ok = ~np.isnan(win)
            cnt = ok.sum(axis=1)
            tot = np.where(ok, win, 0.0).sum(axis=1)
            mean = tot / np.maximum(cnt, 1)
            col = pa.array(mean, type=pa.float64(), mask=cnt == 0)
            carry = seq[len(seq) - keep:] if keep else np.empty(0)
            yield pa.RecordBatch.from_arrays(batch.columns + [col], names=batch.schema.names + [out])

    schema = StructType(ranged.schema.fields + [StructField(out, DoubleType(), True)])
    return ranged.mapInArrow(roll, schema)


def global_running_sum(df: DataFrame, order: list[Column], value: str, out: str) -> tuple[DataFrame, decimal.Decimal]:
    """Adds ``out``: exact sum of the non-null decimal ``value`` over all rows strictly before this
    one in the global ``order``. Also returns the grand total of ``value``.

    Rows are summed within their range of the order; the ranges' totals, one number each, tell
    where every range begins.
    """
    spark, kind = df.sparkSession, "decimal(38,8)"
    ranged = _range_sorted(df, order).withColumn("_range", F.spark_partition_id())
    totals = dict(ranged.groupBy("_range").agg(F.coalesce(F.sum(value), F.lit(0)).cast(kind)).collect())
    begins = [decimal.Decimal(0)]
    with decimal.localcontext(prec=38):
        for i in sorted(totals):
            begins.append(begins[-1] + totals[i])
    starts = spark.createDataFrame(list(zip(sorted(totals), begins[:-1], strict=True)), f"_range int, _begin {kind}")
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_before", F.coalesce(F.sum(value).over(before), F.lit(0)).cast(kind))
    joined = summed.join(F.broadcast(starts), "_range")  # one row per partition
    return joined.select(*df.columns, (F.col("_begin") + F.col("_before")).cast(kind).alias(out)), begins[-1]
