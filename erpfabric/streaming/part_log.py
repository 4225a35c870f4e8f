"""A keyed table kept as a log of parts, so that a micro-batch writes only what it brings.

Each batch writes one part with one row per key. Parts are merged as a counter carries: after
every fourth batch the last four parts become one, after every sixteenth the last sixteen, and
so on. A row is thus written again once per power of four, not once per batch, and a reader
merges a few parts however many batches there were.

A part's folder, ``part-<first>-<last>``, names the batches in it, and counts once Spark has
marked it complete. The parts to read are those that lie in no wider one, so a merge takes effect
at once. A batch that runs again after a crash writes the same part again and finds merged
parts done.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FAN_IN = 4


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def outermost(parts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts (first and last batch) that lie in no wider one, in order."""
    kept: list[tuple[int, int]] = []
    for first, last in sorted(parts, key=lambda p: (p[0], -p[1])):
        if not kept or first > kept[-1][1]:
            kept.append((first, last))
    return kept


class PartLog:
    """The table under ``base``. ``merge`` reduces rows to one per key; merging twice, or in
    another order, must give the same."""

    def __init__(self, spark: SparkSession, base: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.base, self.schema, self.merge = spark, base.rstrip("/"), schema, merge
        self.written: set[tuple[int, int]] = set()
        self.spent: set[tuple[int, int]] = set()

    def path(self, part: tuple[int, int]) -> str:
        return f"{self.base}/part-{part[0]:012d}-{part[1]:012d}"

    def parts(self) -> list[tuple[int, int]]:
        """All complete parts, merged ones included."""
        p, fs = hadoop_path(self.spark, self.base)
        found = []
        for status in fs.listStatus(p) if fs.exists(p) else []:
            name = re.fullmatch(r"part-(\d+)-(\d+)", status.getPath().getName())
            if name and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append((int(name[1]), int(name[2])))
        return found

    def _read(self, parts: list[tuple[int, int]]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[self.path(p) for p in parts])

    def read(self) -> DataFrame:
        """The table's rows, one per key."""
        parts = outermost(self.parts())
        return self.merge(self._read(parts)) if parts else self.spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame, batch: int) -> None:
        """Adds a batch's rows (one per key), then merges parts where the batch number carries.

        Parts that a merge has made needless go one batch later, so that readers can finish; only
        those that this object wrote, never older ones.
        """
        self._remove(self.spent)
        self._write(rows, (batch, batch))
        width = FAN_IN
        while (batch + 1) % width == 0:
            whole = (batch + 1 - width, batch)
            complete = self.parts()
            if whole not in complete:
                inside = outermost([p for p in complete if whole[0] <= p[0] and p[1] <= whole[1]])
                self._write(self.merge(self._read(inside)), whole)
                self.spent |= self.written & set(inside)
            width *= FAN_IN

    def _write(self, rows: DataFrame, part: tuple[int, int]) -> None:
        rows.write.mode("overwrite").parquet(self.path(part))
        self.written.add(part)

    def _remove(self, parts: set[tuple[int, int]]) -> None:
        for part in parts:
            p, fs = hadoop_path(self.spark, self.path(part))
            fs.delete(p, True)
        self.written -= parts
        parts.clear()
