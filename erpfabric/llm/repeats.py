"""Cuts out strings that occurred before, found by sorting suffixes one bucket at a time.

A string of ``WINDOW`` bytes is removed wherever it isn't the first of its kind in the order of
documents. In a suffix array such strings are neighbours that agree in their first ``WINDOW``
bytes. A whole array would take many times the corpus, so it is built blockwise and only where
suffixes can tie for that long:

1. Texts are packed into blocks in the order of documents.
2. The positions of a difference cover, eight of every ``PERIOD``, are sampled. For any two
   places in the corpus some offset below ``PERIOD`` leads from both to sampled positions. So two
   suffixes can only tie for ``WINDOW`` bytes if one of the sampled strings in their first bytes
   occurs twice. Sampled strings are ranked, and suffixes near no shared rank are dropped.
3. The remaining suffixes are dealt to buckets by their first bytes and sorted a share of the
   buckets at a time. Each bucket says which of its strings an earlier block has.

Blocks send sorted hashes of distinct strings and get one bit back for each, so a passage that
fills a third of the corpus takes one entry per block. Strings are compared by 64-bit hashes
within a bucket that another hash of their first bytes has chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from erpfabric.llm.batches import quoted, slices, texts
from erpfabric.session import materialize

WINDOW = 100
#: A perfect difference set: every number below PERIOD is the difference of two of these.
COVER, PERIOD = (0, 1, 3, 13, 32, 36, 43, 52), 57
SAMPLED = WINDOW - PERIOD + 1
BLOCK_BYTES = 2 << 20
#: Bytes of text whose suffixes share a bucket.
BUCKET_BYTES = 8 << 20
SHARES = 4
AT_ONCE = 1 << 18


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of pairs of hashes."""
    out = a * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(29)
    out += b
    out *= np.uint64(0xC2B2AE3D27D4EB4F)
    out ^= out >> np.uint64(32)
    return out


def string_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each of the ascending ``sizes`` the hashes of all strings of that many bytes.

    Hashes of neighbours make the hash of a string twice as long; two that overlap fill the rest.
    """
    found, length, out = _mix(data.astype(np.uint64), np.uint64(1)), 1, []
    for size in sizes:
        while 2 * length <= size:
            found, length = _mix(found[:-length], found[length:]), 2 * length
        rest = size - length
        out.append(_mix(found[: len(found) - rest], found[rest:]) if rest else found)
    return out


def spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, as many as its count says, one run after the other."""
    return np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values begin and end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


class Strings:
    """The strings of a block that a step compares: sorted by bucket and hash, equal ones once.

    A block is several texts, none of which a string leaves. With ``sampled`` these are the short
    strings at the cover's positions, else all strings of ``WINDOW`` bytes. ``share`` leaves only
    the buckets of one share.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray, buckets: int, sampled: bool, share: int | None = None):
        size = SAMPLED if sampled else WINDOW
        wanted = np.resize(np.isin(np.arange(PERIOD), COVER), len(data)) if sampled else np.ones(len(data), dtype=bool)
        short = np.minimum(sizes, size - 1)
        wanted[spread(np.cumsum(sizes) - short, short)] = False
        places, chosen, hashes = [], [], []
        for begin in range(0, len(data) - size + 1, AT_ONCE):
            place = np.flatnonzero(wanted[begin : begin + AT_ONCE])
            first, whole = string_hashes(data[begin : begin + AT_ONCE + size - 1], (SAMPLED, size))
            bucket = ((first[place] >> np.uint64(32)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
            if share is not None:
                mine = bucket % SHARES == share
                place, bucket = place[mine], bucket[mine]
            places.append(place + begin)
            chosen.append(bucket)
            hashes.append(whole[place].astype(np.uint32 if sampled else np.uint64))
        if not places:
            places, chosen, hashes = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint8)], [np.empty(0, dtype=np.uint64)]
        place, bucket, value = map(np.concatenate, (places, chosen, hashes))
        order = np.lexsort((value, bucket))
        bucket, value = bucket[order], value[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (value[1:] != value[:-1])
        #: Places in the block, and for each whether an equal string stands before it.
        self.places, self.again = place[order], ~new
        self.distinct = np.cumsum(new) - 1
        self.buckets, self.hashes = bucket[new], value[new]

    def by_bucket(self) -> Iterator[tuple[int, bytes]]:
        begins = np.flatnonzero(np.diff(self.buckets.astype(np.int64), prepend=-1))
        for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(self.buckets)], strict=False):
            yield int(self.buckets[begin]), self.hashes[begin:end].tobytes()

    def answered(self, answers: list[dict]) -> np.ndarray:
        """For each of ``places`` what the buckets have answered."""
        counts = np.bincount(self.buckets) if len(self.buckets) else []
        bits = [np.unpackbits(np.frombuffer(x["bits"], dtype=np.uint8), count=int(counts[x["bucket"]])) for x in answers]
        return np.concatenate([np.empty(0, dtype=np.uint8), *bits]).astype(bool)[self.distinct]


def pack(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Texts in the order of documents as rows of about ``BLOCK_BYTES``; ``block`` ascends with it."""
    frame = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    out = StructType.fromDDL("block long, n_bytes long, sizes array<long>, data binary").add("ids", ArrayType(frame.schema["doc_id"].dataType))
    schema = to_arrow_schema(out)

    def run(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, BLOCK_BYTES):
                lines = texts(part.column(1))
                data = b"".join(lines)
                columns = [[block], [len(data)], [list(map(len, lines))], [data], [part.column(0).to_pylist()]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
                block += 1

    return frame.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, out)


def _arrays(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and text sizes of a row whose first columns are ``data`` and ``sizes``."""
    return np.frombuffer(batch.column(0)[row].as_buffer(), dtype=np.uint8), np.array(batch.column(1)[row].as_py(), dtype=np.int64)


def ask_buckets(blocks: DataFrame, buckets: int, sampled: bool, share: int | None = None) -> DataFrame:
    """Per ``block`` and ``bucket`` one bit for each of the block's distinct strings there.

    It is set where an earlier block has the string, or with ``sampled`` any other block. Only the
    strings' hashes are shuffled; a bucket holds each string once per block.
    """

    def send(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                strings = Strings(*_arrays(batch, row), buckets, sampled, share)
                found = list(strings.by_bucket())
                if found:
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([batch.column(2)[row].as_py()] * len(found), pa.int64()),
                        "bucket": pa.array([b for b, _ in found], pa.int32()), "hashes": pa.array([h for _, h in found], pa.binary()),
                    })

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        lists = [np.frombuffer(x.as_buffer(), dtype=np.uint32 if sampled else np.uint64) for x in table["hashes"]]
        hashes = np.concatenate(lists)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        same, seen = hashes[1:] == hashes[:-1], np.zeros(len(hashes), dtype=bool)
        seen[order[1:]] = same
        if sampled:
            seen[order[:-1]] |= same
        bits = [np.packbits(x).tobytes() for x in np.split(seen, np.cumsum([len(x) for x in lists])[:-1])]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "bits": pa.array(bits, pa.binary())})

    sent = blocks.select("data", "sizes", "block").mapInArrow(send, "block long, bucket int, hashes binary")
    return sent.groupBy("bucket").applyInArrow(answer, "block long, bucket int, bits binary")


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """``blocks`` with the answers of all buckets in order."""
    found = answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "bits"))).alias("answers"))
    return blocks.join(found, "block", "left")


def suspects(blocks: DataFrame, answers: DataFrame, buckets: int) -> DataFrame:
    """The parts of each block whose suffixes can tie: strings near a sampled one that is shared."""

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                data, sizes = _arrays(batch, row)
                strings = Strings(data, sizes, buckets, sampled=True)
                repeated = np.bincount(strings.distinct)[strings.distinct] > 1 if len(strings.distinct) else strings.again
                shared = np.zeros(len(data) + PERIOD + 1, dtype=np.int32)
                shared[strings.places[repeated | strings.answered(batch.column(3)[row].as_py() or [])] + 1] = 1
                shared = np.cumsum(shared, dtype=np.int32)
                near = shared[PERIOD : PERIOD + len(data)] > shared[: len(data)]
                short = np.minimum(sizes, WINDOW - 1)
                near[spread(np.cumsum(sizes) - short, short)] = False
                begins, ends = runs(near)
                if len(begins):
                    ends += WINDOW - 1
                    text, lengths = data.tobytes(), ends - begins
                    parts = b"".join([text[a:b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)])
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([batch.column(2)[row].as_py()], pa.int64()), "n_bytes": pa.array([len(parts)], pa.int64()),
                        "begins": pa.array([begins], pa.list_(pa.int64())), "sizes": pa.array([lengths], pa.list_(pa.int64())),
                        "data": pa.array([parts], pa.binary()),
                    })

    joined = with_answers(blocks, answers).select("data", "sizes", "block", "answers")
    return joined.mapInArrow(run, "block long, n_bytes long, begins array<long>, sizes array<long>, data binary")


def repeated_strings(parts: DataFrame, answers: DataFrame, buckets: int) -> DataFrame:
    """Per ``block`` the runs of bytes (``begins``, ``ends``) that strings with an earlier copy cover."""

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                data, sizes = _arrays(batch, row)
                strings = Strings(data, sizes, buckets, sampled=False)
                again = np.zeros(len(data), dtype=bool)
                again[strings.places[strings.again | strings.answered(batch.column(3)[row].as_py() or [])]] = True
                begins, ends = runs(again)
                part = np.searchsorted(np.cumsum(sizes), begins, side="right")
                moved = (np.array(batch.column(4)[row].as_py(), dtype=np.int64) - np.cumsum(sizes) + sizes)[part]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([batch.column(2)[row].as_py()], pa.int64()),
                    "begins": pa.array([begins + moved], pa.list_(pa.int64())),
                    "ends": pa.array([ends + moved + WINDOW - 1], pa.list_(pa.int64())),
                })

    joined = with_answers(parts, answers).select("data", "sizes", "block", "answers", "begins")
    return joined.mapInArrow(run, "block long, begins array<long>, ends array<long>")


def cut(blocks: DataFrame, found: DataFrame) -> DataFrame:
    """One row per text again: its size, the removed runs of bytes and the bytes that are left."""
    kind = blocks.schema["ids"].dataType.elementType
    out = StructType([StructField("doc_id", kind)]).add("n_bytes", "long")
    out = out.add("removed", ArrayType(StructType.fromDDL("begin long, end long"))).add("kept", "binary")
    schema = to_arrow_schema(out)
    span = schema.field("removed").type.value_type

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                data, sizes = _arrays(batch, row)
                ends = np.cumsum(sizes)
                # A free place after each text keeps the runs of neighbours apart.
                first, gaps = ends - sizes + np.arange(len(sizes)), ends + np.arange(len(sizes))
                covered = np.zeros(len(data) + len(sizes) + 1, dtype=np.int32)
                for column, step in ((3, 1), (4, -1)):
                    places = np.array(batch.column(column)[row].as_py() or [], dtype=np.int64)
                    text = np.searchsorted(ends, places - (step < 0), side="right")
                    np.add.at(covered, places + text, step)
                covered = np.cumsum(covered)[:-1] > 0
                begins, stops = runs(covered)
                text = np.searchsorted(first, begins, side="right") - 1
                counts = np.bincount(text, minlength=len(sizes))
                spans = pa.StructArray.from_arrays([pa.array(begins - first[text]), pa.array(stops - first[text])], fields=list(span))
                left = ~np.delete(covered, gaps)
                kept = data[left].tobytes()
                bounds = np.concatenate([[0], np.cumsum(left)])[np.concatenate([[0], ends])].tolist()
                columns = [
                    batch.column(2)[row].values, pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), spans),
                    pa.array([kept[a:b] for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return blocks.join(found, "block", "left").select("data", "sizes", "ids", "begins", "ends").mapInArrow(run, out)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, the files of a shuffle go as soon as its query has ended."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _buckets(blocks: DataFrame) -> int:
    return 1 + (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Removes every byte that lies in a string of ``WINDOW`` bytes with an earlier copy.

    Earlier means in a document with a smaller id, or before it in the same document; copies may
    overlap. One row per row of ``docs``: ``doc_id``, ``n_bytes`` of its text in UTF-8, the
    ``removed`` spans of bytes and the ``kept`` rest, which may begin or end within a character.

    Null texts count as empty, and rows without an id as the first. Of rows with equal ids and
    texts one keeps its text. Texts shorter than ``WINDOW`` stay whole.
    """
    with shuffles_removed(docs.sparkSession):
        blocks = materialize(pack(docs, doc_id, text))
        buckets = _buckets(blocks)
        ranks = materialize(ask_buckets(blocks, buckets, sampled=True))
        parts = materialize(suspects(blocks, ranks, buckets))
        buckets = _buckets(parts)
        answers = [materialize(ask_buckets(parts, buckets, sampled=False, share=i)) for i in range(min(SHARES, buckets))]
        for more in answers[1:]:
            answers[0] = answers[0].union(more)
        found = materialize(repeated_strings(parts, answers[0], buckets))
    return cut(blocks, found)
