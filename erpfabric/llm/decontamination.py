"""Finds and removes passages of benchmark items in training documents.

A benchmark text is cut into phrases of ``window`` consecutive words; a shorter text is one
phrase. Each shard of documents (a slice of one task's rows) gets an FM-index over its
words. Phrases are searched backwards through the ranks of a wavelet tree, their occurrences
located by sampled suffix positions, and overlapping occurrences merged into spans of words.

Words that no phrase has can't be part of an occurrence. They split the documents, and what
lies between two of them is indexed if it is as long as the shortest phrase or longer.

Phrases reach the tasks in blocks of bounded size. A larger benchmark takes more blocks, each
a further pass over the documents within the same Spark stage; no block is left out.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpfabric.llm.batches import add_columns, texts
from erpfabric.llm.fm_index import FMIndex

BLOCK_WORDS = 5_000_000
CUT = " … ".encode()
_UPPER = range(ord("A"), ord("Z") + 1)
_WORD = [*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]
#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
PLAIN = bytes(b + 32 if b in _UPPER else b if b in _WORD else 32 for b in range(256))


class Phrases:
    """Distinct phrases as rows of word numbers, filled up with zeros on the left."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            codes = [self.words.setdefault(w, len(self.words) + 1) for w in words]
            for i in range(max(1, len(codes) - window + 1)):
                owners.setdefault(tuple(codes[i : i + window]), set()).update([] if item is None else [item])
        self.rows = np.array([(0,) * (window - len(p)) + p for p in owners], dtype=np.int64).reshape(-1, window)
        self.lengths = (self.rows > 0).sum(axis=1)
        self.items = [sorted(x) for x in owners.values()]


def _blocks(benchmark: DataFrame, window: int):
    """Phrases of the benchmark, at most ``BLOCK_WORDS`` words of it at a time; one block at least."""
    items, held, given = [], 0, False
    for item, text in benchmark.toLocalIterator():
        if words := (text or "").encode().translate(PLAIN).split():
            items.append((item, words))
            held += len(words)
        if held >= BLOCK_WORDS:
            yield Phrases(items, window)
            items, held, given = [], 0, True
    if items or not given:
        yield Phrases(items, window)


def _search(phrases: Phrases, documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begins of the documents in one row of words; then phrase, begin and end of each occurrence."""
    begins = np.cumsum([0, *(len(words) + 1 for words in documents)])
    get = phrases.words.get
    codes = np.zeros(begins[-1] + 1, dtype=np.int64)
    for begin, words in zip(begins.tolist(), documents, strict=False):
        codes[begin + 1 : begin + 1 + len(words)] = [get(w, 0) for w in words]
    edges = np.flatnonzero(np.diff((codes > 0).astype(np.int8), append=0))
    runs = edges[: len(edges) // 2 * 2].reshape(-1, 2) + 1
    runs = runs[runs[:, 1] - runs[:, 0] >= phrases.lengths.min(initial=len(codes))]
    nothing = np.empty(0, dtype=np.int64)
    if not len(runs):
        return begins, nothing, nothing, nothing
    # Each run with the zero behind it, and where in ``codes`` its words come from.
    sizes = runs[:, 1] - runs[:, 0] + 1
    places = np.arange(sizes.sum()) + np.repeat(runs[:, 0] - np.cumsum(sizes) + sizes, sizes)
    index = FMIndex(codes[places], len(phrases.words) + 1)
    low, high = index.search(phrases.rows)
    counts = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
    start = places[index.locate(rows)] - 1
    return begins, phrase, start, start + phrases.lengths[phrase]


def _merge(phrases: Phrases, documents: list[list[bytes]], spans: list, items: list) -> tuple[list, list]:
    """The spans and items of each document, joined with those it had before."""
    begins, phrase, start, end = _search(phrases, documents)
    cover = np.zeros(begins[-1] + 1, dtype=np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, end, -1)
    for begin, old in zip(begins.tolist(), spans, strict=False):
        for span in old or ():
            cover[begin + span["begin"]] += 1
            cover[begin + span["end"]] -= 1
    edges = np.flatnonzero(np.diff((np.cumsum(cover) > 0).astype(np.int8), prepend=0)).reshape(-1, 2)
    document = np.searchsorted(begins, edges[:, 0], side="right") - 1
    new_spans: list[list] = [[] for _ in documents]
    for d, (a, b) in zip(document.tolist(), (edges - begins[document, None]).tolist(), strict=True):
        new_spans[d].append({"begin": a, "end": b})
    found = [set(x or ()) for x in items]
    hits = np.unique((np.searchsorted(begins, start, side="right") - 1) * len(phrases.items) + phrase)
    for d, p in zip(*(x.tolist() for x in divmod(hits, len(phrases.items))), strict=True):
        found[d].update(phrases.items[p])
    return new_spans, [sorted(x) for x in found]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Adds to each document ``n_words``, ``passages`` (merged spans of word numbers, the end
    excluded) and ``items`` (ids of benchmark items with a phrase in it, sorted as text).

    Words are lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters. Null
    and empty texts have none, on either side. The phrases of an item without an id are
    searched too but name no item. Repeated items and documents are allowed.
    """
    spark = docs.sparkSession
    out = docs.withColumn("passages", F.array().cast("array<struct<begin:int,end:int>>"))
    out = out.withColumn("items", F.array().cast("array<string>"))
    for phrases in _blocks(benchmark.selectExpr(f"cast(`{item_id}` as string)", f"`{item_text}`"), window):
        shared = spark.sparkContext.broadcast(phrases)

        def start(shared=shared):
            def step(column, spans, items):
                words = [x.translate(PLAIN).split() for x in texts(column)]
                return [list(map(len, words)), *_merge(shared.value, words, spans.to_pylist(), items.to_pylist())]

            return step

        fields = "n_words long, passages array<struct<begin:int,end:int>>, items array<string>"
        out = add_columns(out, [text, "passages", "items"], fields, start)
    return out


def cut_passages(docs: DataFrame, text: str = "text", passages: str = "passages") -> DataFrame:
    """``docs`` with the passages that ``find_passages`` found cut out of the text.

    An ellipsis stands where a passage was. It counts as a word, so that the words around it
    don't form a new phrase. Texts without passages stay as they are, null included.
    """

    def start():
        word = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

        def cut(line: bytes, spans: list) -> str:
            places = [m.span() for m in word.finditer(line)]
            out, at = [], 0
            for span in spans:
                out += [line[at : places[span["begin"]][0]].rstrip(b" "), CUT]
                at = places[span["end"] - 1][1]
            return b"".join([*out, line[at:].lstrip(b" ")]).decode()

        def step(column, spans):
            lines = column.to_pylist()
            found = spans.to_pylist()
            return [pa.array([cut(x.encode(), s) if s else x for x, s in zip(lines, found, strict=True)], pa.string())]

        return step

    columns = docs.columns
    return add_columns(docs, [text, passages], f"`{text}` string", start).select(*[f"`{c}`" for c in columns])
