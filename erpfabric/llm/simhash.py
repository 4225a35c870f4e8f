"""SimHash near-duplicate groups.

A document's fingerprint is one 64-bit word: a bit is set when it is set in more than half of
the hashes of the document's word shingles. Documents whose fingerprints differ in at most
two bits are linked, and every document gets the group it can be reached from.

Linking reads an inverted index over the positions of a fingerprint's bytes. Two bits spoil
two of the eight positional bytes at most, so linked fingerprints share at least six. Cut
into four fields of two bytes, they share two whole fields: a posting list is therefore kept
for every pair of fields, whose four bytes name few fingerprints even in a large corpus.
Pairs that meet in a list are tallied for shared positional bytes, those below the
guaranteed minimum go, and the rest are verified bit by bit.

Many near copies of one text fill a posting list with thousands of fingerprints. Lists over
``LIST_LIMIT`` are not paired. Their fingerprints are linked through the values one bit away
instead: two fingerprints are within two bits exactly when they share such a value (or one is
the other's), which takes 65 rows for each fingerprint however many there are.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpfabric.llm.batches import add_columns, quoted, texts
from erpfabric.llm.components import connected_components
from erpfabric.session import materialize

MAX_BITS = 2
LIST_LIMIT = 32
FIELDS = [0xFFFF << (16 * i) for i in range(4)]
HASHES_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of the lower-cased (A-Z) words between ASCII white space; 0 without words.

    A text with fewer words than a shingle has one shingle: all of its words.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    begins = [0, *ends[:-1]]
    last = min(shingle, len(words)) - 1
    digest, counts, n = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64), len(words) - last
    for k in range(0, n, HASHES_AT_ONCE):
        spans = zip(begins[k : min(n, k + HASHES_AT_ONCE)], ends[k + last :], strict=False)
        hashes = np.array([digest(line[a : b - 1], seed) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def with_fingerprints(df: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Adds ``simhash`` (long, the fingerprint's 64 bits); a null text counts as empty."""

    def start():
        return lambda column: [
            np.array([fingerprint(x, shingle) for x in texts(column)], dtype=np.uint64).astype(np.int64)
        ]

    return add_columns(df, [text], "simhash long", start)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _shared_bytes(difference: Column) -> Column:
    """How many of the eight positional bytes are equal."""
    same = [F.when(difference.bitwiseAND(F.lit(_signed(0xFF << (8 * i)))) == 0, 1).otherwise(0) for i in range(8)]
    return reduce(lambda a, b: a + b, same)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``simhash`` values within two bits.

    Values of long posting lists get links to a common neighbour instead of to each other,
    which leaves the groups that links form unchanged.
    """
    masks = [_signed(a | b) for a, b in combinations(FIELDS, 2)]
    keys = F.array(*[F.struct(F.lit(i).alias("fields"), F.col("simhash").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(masks)])
    postings = prints.select("simhash", F.inline(keys))
    length = F.count(F.lit(1)).over(Window.partitionBy("fields", "bytes"))
    postings = materialize(postings.withColumn("length", length).where("length > 1"))

    short = postings.where(F.col("length") <= LIST_LIMIT).drop("length")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (
        short.withColumnRenamed("simhash", "a")
        .join(short.withColumnRenamed("simhash", "b"), ["fields", "bytes"])
        .where(F.col("a") < F.col("b"))
        .where(_shared_bytes(difference) >= 8 - MAX_BITS)
        .where(F.bit_count(difference) <= MAX_BITS)
        .select("a", "b")
    )
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)).cast("long") for i in range(64)])
    near = (
        postings.where(F.col("length") > LIST_LIMIT)
        .select("simhash")
        .distinct()
        .select("simhash", F.explode(flips).alias("flip"))
        .groupBy(F.col("simhash").bitwiseXOR(F.col("flip")).alias("middle"))
        .agg(F.collect_set("simhash").alias("members"))
        .where(F.size("members") > 1)
        .select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
        .where("a < b")
    )
    return pairs.union(near).distinct()


def near_duplicate_groups(prints: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Per distinct ``simhash`` its group: ``component`` (the group's smallest fingerprint) and
    ``component_id`` (the smallest ``doc_id`` that links reach).

    ``prints`` has ``doc_id`` and ``simhash``. Repeated ids and texts are allowed; a null id
    never names a group, and a group of such rows alone gets null.
    """
    values = materialize(prints.groupBy("simhash").agg(F.min(doc_id).alias("least")))
    groups = connected_components(fingerprint_links(values.select("simhash")))
    joined = values.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "least", F.coalesce("component", "simhash").alias("component")
    )
    named = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    return joined.join(named, "component").select("simhash", "component", "component_id")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Per document ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    One row per row of ``docs``. An empty table gives an empty result; texts without words
    have fingerprint zero and are linked like any other.
    """
    prints = materialize(with_fingerprints(docs.select(doc_id, text), text, shingle).select(doc_id, "simhash"))
    return prints.join(near_duplicate_groups(prints, doc_id), "simhash").select(
        doc_id, F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The rows of ``docs`` with one document left of each near-duplicate group.

    The one with the smallest id stays; rows without an id come last. Of repeated rows with
    that id and fingerprint one stays.
    """
    key = F.concat_ws(":", F.col(doc_id).cast("string"), F.col("simhash").cast("string"))
    marked = with_fingerprints(docs, text, shingle).withColumn("simhash_row", key)
    prints = materialize(marked.select(doc_id, "simhash", "simhash_row"))
    first = F.min(F.struct(F.col(doc_id).isNull(), doc_id, "simhash_row")).getField("simhash_row")
    stay = prints.join(near_duplicate_groups(prints, doc_id), "simhash").groupBy("component").agg(first.alias("simhash_row"))
    kept = marked.join(stay, "simhash_row", "left_semi").dropDuplicates(["simhash_row"])
    return kept.select(*[F.col(quoted(c)) for c in docs.columns])
