"""Puts documents into shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, then by id. Keys drawn with a chance in
proportion to a document's size give splitters at even quantiles, which cut the order into
ranges. A range that turns out overfull is cut again by keys drawn from it alone, down to
the middle of a group of equal texts if need be. Exact sums over ranges and a running sum
within each then place every document on one line of bytes, which is cut into shards.

Equal texts are neighbours on that line. A cut that would part them moves to the nearer end
of their group, unless the group takes up more than ``GROUP_SHARE`` of a shard.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpfabric.llm.batches import add_columns, broadcast_if_small
from erpfabric.session import materialize

RANGE_ROWS = 200_000
DRAWS = 30
GROUP_SHARE = 0.01
FIRST = -(1 << 63)


def _draw(rows: DataFrame, size: int, ranges: int) -> list[tuple[int, int]]:
    """Keys at the quantiles of ``rows``, whose sizes sum to ``size``, for that many ranges.

    A document of more than a draw's share is always drawn and counts by its size.
    """
    step = max(1.0, size / (ranges * DRAWS))
    drawn = rows.where(F.rand(42) * step < F.col("size"))
    keys = sorted((r.text_key, r.id_key, max(r.size, step)) for r in drawn.select("text_key", "id_key", "size").toLocalIterator())
    total, done, out = sum(k[2] for k in keys), 0.0, []
    for text_key, id_key, weight in keys:
        done += weight
        if done >= total * (len(out) + 1) / ranges and len(out) < ranges - 1:
            out.append((text_key, id_key))
    return out


def _with_ranges(rows: DataFrame, splitters: list[tuple[int, int]]) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(splitters)

    def start():
        def step(text_keys, id_keys):
            keys = zip(text_keys.to_pylist(), id_keys.to_pylist(), strict=True)
            return [[bisect_right(shared.value, key) for key in keys]]

        return step

    return add_columns(rows, ["text_key", "id_key"], "part int", start)


def assign_shards(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard`` and ``slot``.

    Shards run from 0 and differ in size by about a document or ``GROUP_SHARE``; slots are
    gapless from 0 within a shard. Null texts are empty. Repeated rows take a slot each.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = materialize(
        docs.select(
            F.col(doc_id),
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.xxhash64(body).alias("text_key"),
            F.coalesce(F.col(doc_id).cast("long"), F.lit(FIRST)).alias("id_key"),
        )
    )
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    full = max(1, -(-count // max(RANGE_ROWS // 4, 1)))
    splitters = _draw(rows, total, max(full, 8 * shards))
    limit = max(4 * count // max(full, 8 * shards), 1000)
    while True:
        ranged = materialize(_with_ranges(rows, splitters))
        sums = materialize(ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")))
        more = set(splitters)
        for part, size, n in sums.where(F.col("rows") > limit).toLocalIterator():
            more.update(_draw(ranged.where(F.col("part") == part), size, -(-2 * n // limit)))
        if len(more) == len(splitters):  # what is still overfull is one key's repeated rows
            break
        splitters = sorted(more)

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = materialize(
        sums.select("part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")])
    )
    within = Window.partitionBy("part").orderBy("text_key", "id_key", "size")
    line = materialize(
        ranged.withColumn("end", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("row", F.row_number().over(within))
        .join(broadcast_if_small(offsets), "part")
        .withColumn("begin", F.col("bytes_before") + F.col("end") - F.col("size"))
        .withColumn("row", F.col("rows_before") + F.col("row") - 1)
        .drop("end", "bytes_before", "rows_before", "part", "id_key")
    )
    cuts = _cuts(line, total, shards)
    middle = F.col("begin") + F.col("size") / 2
    shard = F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda c: c <= middle)) if cuts else F.lit(0)
    placed = line.withColumn("shard", shard)
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        doc_id, "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def _cuts(line: DataFrame, total: int, shards: int) -> list[float]:
    """Where the line of bytes is cut, with small groups of equal texts left whole."""
    cuts = [total * i / shards for i in range(1, shards)]
    if not cuts or not total:
        return cuts
    end = F.col("begin") + F.col("size")
    at = [(F.col("begin") < c) & (end > c) for c in cuts]
    here = at[0]
    for x in at[1:]:
        here = here | x
    parted = line.where(here).select("text_key").distinct()  # a text for each cut at most
    groups = line.join(F.broadcast(parted), "text_key").groupBy("text_key").agg(F.min("begin"), F.max(end), F.count(F.lit(1)))
    for _, low, high, copies in groups.collect():
        for i, c in enumerate(cuts):
            if low < c < high and copies > 1 and high - low <= GROUP_SHARE * total / shards:
                cuts[i] = low if c - low < high - c else high
    return cuts
