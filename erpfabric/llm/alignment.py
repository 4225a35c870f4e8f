"""Aligns the tokens that two tokenizers make of the same text.

Both tokenizers encode whole texts: a byte-level BPE, which gets a space before the text, and a
SentencePiece vocabulary, which adds that space itself. Both then cover the same bytes. Where
tokens of both end together and the next token of each begins with a space, the text is cut.
Such windows are short and recur all the time, so each distinct pair of token-id tuples is
aligned once per Python worker.

Within a window, shared token ends make groups, and tokens whose bytes overlap are linked. How
many documents hold a linked pair of ids is counted over the whole corpus: first per block of
texts, then over all blocks. The counts return to the blocks, never to single documents.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from erpfabric.llm.batches import quoted, slices, texts
from erpfabric.session import materialize

#: Splits a text into the words that the byte-level vocabulary encodes one by one.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 2 << 20
WINDOWS_KEPT = 1_000_000
SPACE = "▁"
#: Added to the second vocabulary's ids where both stand in one tuple.
SECOND = 1 << 31


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is
    visible, else the next free one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level BPE vocabulary file; strings of special tokens are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["id"] for t in spec.get("added_tokens", [])}
        byte_of = byte_characters()
        vocabulary = {i: bytes(byte_of[c] for c in t) for t, i in spec["model"]["vocab"].items() if i not in special}
        self.bytes_of = [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]
        self.encoding = tiktoken.Encoding(
            "byte-level", pat_str=WORDS, mergeable_ranks={b: i for i, b in vocabulary.items()}, special_tokens={}
        )

    def encode(self, lines: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + line, disallowed_special=()) for line in lines]


class Pieces:
    """A SentencePiece model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        self.bytes_of = [self._bytes(i) for i in range(self.library.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.library.id_to_piece(i)
        if self.library.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return b"" if self.library.is_control(i) else piece.replace(SPACE, " ").encode()

    def encode(self, lines: list[str]) -> list[np.ndarray]:
        return [np.array(ids, dtype=np.uint32) for ids in self.library.encode(lines, num_threads=1)]


def spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, as many as its count says, one run after the other."""
    return np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _flat(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All lists as one, and how long each is."""
    return np.concatenate([np.empty(0, dtype=np.uint32), *lists]).astype(np.uint32), np.array([len(x) for x in lists], dtype=np.int64)


class Aligner:
    """Aligns blocks of texts and keeps the windows met so far."""

    def __init__(self, byte_level: ByteLevel, pieces: Pieces):
        self.a, self.b = byte_level, pieces
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in v.bytes_of]) for v in (byte_level, pieces))
        self.marked_a, self.marked_b = (np.array([x[:1] == b" " for x in v.bytes_of]) for v in (byte_level, pieces))
        # Each id as text, followed by the mark between tokens, sides, groups or windows.
        self.texts_a, self.texts_b = (
            np.array([[f"{i}{mark}" for i in range(len(v.bytes_of))] for mark in marks], dtype=object)
            for v, marks in ((byte_level, ",|"), (pieces, ",;\n"))
        )
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.groups: list[bytes] = []
        self.n_groups, self.first_link, self.n_links, self.links = (np.empty(0, dtype=np.int64) for _ in range(4))

    def _learn(self, keys: list[bytes]) -> None:
        """Aligns distinct windows, all at a time as if they were one text."""
        ids = np.frombuffer(b"".join(keys), dtype=np.uint32)
        a, b = ids[ids < SECOND], ids[ids >= SECOND] - np.uint32(SECOND)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        windows = ends_b[np.cumsum(ids >= SECOND)[np.cumsum([len(k) // 4 for k in keys]) - 1] - 1]
        # Between two neighbouring ends, of whichever side, lies one pair of overlapping tokens.
        ends = np.union1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, ends)].astype(np.int64) << 32 | b[np.searchsorted(ends_b, ends)]
        n_links = np.diff(np.searchsorted(ends, windows, side="right"), prepend=0)
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.isin(ends_a, shared), np.isin(ends_b, shared).astype(np.int64)
        last_b[np.searchsorted(ends_b, windows)] = 2
        told = np.concatenate([self.texts_a[last_a.astype(np.int64), a], self.texts_b[last_b, b]])
        order = np.argsort(np.concatenate([2 * np.searchsorted(shared, ends_a), 2 * np.searchsorted(shared, ends_b) + 1]), kind="stable")
        self.known.update(zip(keys, range(len(self.groups), len(self.groups) + len(keys)), strict=True))
        self.groups += "".join(told[order].tolist()).encode().split(b"\n")[:-1]
        self.n_groups = np.append(self.n_groups, np.diff(np.searchsorted(shared, windows, side="right"), prepend=0))
        self.first_link = np.append(self.first_link, len(self.links) + np.cumsum(n_links) - n_links)
        self.n_links, self.links = np.append(self.n_links, n_links), np.append(self.links, links)

    def encode(self, lines: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of both tokenizers; none where their bytes aren't those of the text."""
        told = [line.decode() for line in lines]
        a, b, none = self.a.encode(told), self.b.encode(told), np.empty(0, dtype=np.uint32)
        for i, line in enumerate(lines):
            spelled = b"".join(map(self.b.bytes_of.__getitem__, b[i].tolist()))
            if not line or spelled != b" " + line or self.sizes_a[a[i]].sum() != len(spelled):
                a[i] = b[i] = none
        return a, b

    def align(self, lines: list[bytes]) -> dict[str, np.ndarray | list]:
        """Columns with a value per text, and the links of all texts one after the other."""
        if len(self.known) > WINDOWS_KEPT:
            self._forget()
        lists_a, lists_b = self.encode(lines)
        (a, n_a), (b, n_b) = _flat(lists_a), _flat(lists_b)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        at = np.searchsorted(ends_b, ends_a)
        shared = np.flatnonzero(ends_b[np.minimum(at, len(ends_b) - 1)] == ends_a) if len(a) else at
        next_a, next_b = shared + 1, at[shared] + 1
        # A text's first token begins with the space before it, so texts are cut apart too.
        cut = self.marked_a[a[next_a % max(len(a), 1)]] & self.marked_b[b[next_b % max(len(b), 1)]] | (next_a == len(a))
        cuts_a, cuts_b = next_a[cut], next_b[cut]
        # Each window's ids of both tokenizers, side by side, are its key.
        order = np.argsort(np.concatenate([np.searchsorted(cuts, np.arange(n), side="right") for cuts, n in ((cuts_a, len(a)), (cuts_b, len(b)))]), kind="stable")
        joined = np.concatenate([a, b + np.uint32(SECOND)])[order].tobytes()
        ends = (4 * (cuts_a + cuts_b)).tolist()
        keys = [joined[i:k] for i, k in zip([0, *ends], ends, strict=False)]
        windows = list(map(self.known.get, keys))
        if None in windows:
            self._learn([*{key for key, found in zip(keys, windows, strict=True) if found is None}])
            windows = list(map(self.known.__getitem__, keys))
        last = np.searchsorted(cuts_a, np.cumsum(n_a), side="right")  # windows up to each text's end
        counts = np.diff(last, prepend=0)
        groups, digests, bounds = self.groups, [], [0, *last.tolist()]
        for i, k in zip(bounds, bounds[1:], strict=False):
            digests.append(hashlib.sha256(b";".join([groups[w] for w in windows[i:k]])).hexdigest() if k > i else "")
        chosen = np.array(windows, dtype=np.int64)
        window_of = np.repeat(np.arange(len(lines)), counts)
        text_of = np.repeat(window_of, self.n_links[chosen])
        links = self.links[spread(self.first_link[chosen], self.n_links[chosen])]
        n_groups = np.bincount(window_of, self.n_groups[chosen], len(lines)).astype(np.int64)
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.bincount(text_of, minlength=len(lines)),
            "groups_sha256": digests, "text_of": text_of, "links": links,
        }


@lru_cache(maxsize=2)
def _aligner(byte_level: str | None, pieces: str | None) -> Aligner:
    """One for all tasks of a Python worker, which thus share the windows met so far."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return Aligner(
        ByteLevel(byte_level or os.path.join(folder, "byte_bpe_50k.json")), Pieces(pieces or os.path.join(folder, "piece_bpe_32k.model"))
    )


MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def align_blocks(docs: DataFrame, doc_id: str, text: str, byte_level: str | None, pieces: str | None) -> DataFrame:
    """One row per block of texts: its distinct linked ``pairs`` of ids with the number of texts
    that hold each (``holders``), and for every text its measures and its links, as places in
    ``pairs`` (``link``) and how often each occurs (``times``)."""
    frame = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"))
    ids = StructType([StructField("doc_id", frame.schema["doc_id"].dataType)])
    kept = StructType(ids.fields + StructType.fromDDL(f"{MEASURES}, n_pairs int").fields)
    out = StructType.fromDDL("block long, pairs array<long>, holders array<int>, link array<int>, times array<int>")
    out = out.add("documents", ArrayType(kept))
    schema = to_arrow_schema(out)
    inner = schema.field("documents").type.value_type

    def run(batches):
        aligner, block = _aligner(byte_level, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, BLOCK_BYTES):
                found = aligner.align(texts(part.column(1)))
                pairs, place = np.unique(found["links"], return_inverse=True)
                held, times = np.unique(found["text_of"] * max(len(pairs), 1) + place, return_counts=True)
                text_of, link = np.divmod(held, max(len(pairs), 1))
                columns = {"doc_id": part.column(0), **found, "n_pairs": np.bincount(text_of, minlength=part.num_rows)}
                arrays = [pa.array(columns[f.name], f.type) if f.name != "doc_id" else columns["doc_id"].cast(f.type) for f in inner]
                made = {
                    "block": pa.array([block]), "documents": pa.StructArray.from_arrays(arrays, fields=list(inner)),
                    "pairs": pairs, "holders": np.bincount(link, minlength=len(pairs)), "link": link, "times": times,
                }
                lists = [
                    made[f.name] if f.name == "block"
                    else pa.ListArray.from_arrays(pa.array([0, len(made[f.name])], pa.int32()), _as(made[f.name], f.type.value_type))
                    for f in schema
                ]
                yield pa.RecordBatch.from_arrays([x.cast(f.type) for x, f in zip(lists, schema, strict=True)], schema=schema)
                block += 1

    return frame.mapInArrow(run, out)


def _as(values, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, kind)


def count_pairs(blocks: DataFrame) -> DataFrame:
    """Per ``block`` its pairs' counts over the corpus, in the order of its ``pairs``: ``counts``,
    and ``best`` where a pair has its first id's highest count."""
    zipped = F.arrays_zip("pairs", "holders")
    pairs = materialize(blocks.select("block", F.posexplode(zipped).alias("at", "p")).select("block", "at", "p.pairs", "p.holders"))
    totals = materialize(pairs.groupBy("pairs").agg(F.sum("holders").alias("n")).withColumn("a", F.shiftright("pairs", 32)))
    best = totals.groupBy("a").agg(F.max("n").alias("most"))
    judged = totals.join(best, "a").select("pairs", "n", (F.col("n") == F.col("most")).alias("top"))
    rows = F.array_sort(F.collect_list(F.struct("at", "n", "top")))
    return (
        pairs.join(judged, "pairs")
        .groupBy("block")
        .agg(rows.alias("rows"))
        .select("block", F.col("rows.n").alias("counts"), F.col("rows.top").alias("best"))
    )


def align(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", byte_level: str | None = None,
          pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every text, one row per row of ``docs``.

    Columns: ``doc_id``; ``n_a`` and ``n_b``, tokens of the byte-level and the SentencePiece
    vocabulary; ``n_groups`` between shared token ends; ``n_links``, pairs of overlapping tokens;
    ``groups_sha256``, a digest of all groups; ``n_best``, links whose pair of ids occurs in as many
    documents as any pair of its first id; ``count_sum``, those numbers of documents added up over
    all links. A repeated row counts as a document of its own.

    Null and empty texts have no tokens, zeros and an empty digest, and so have texts whose tokens
    don't spell them (a SentencePiece space mark in a text reads as a space). Both vocabularies
    are files on every executor and default to those in ``TOKENIZER_DIR``.
    """
    blocks = materialize(align_blocks(docs, doc_id, text, byte_level, pieces))
    joined = blocks.drop("pairs", "holders").join(count_pairs(blocks), "block", "left").select(
        "documents", "link", "times", "counts", "best"
    )
    row = blocks.schema["documents"].dataType.elementType
    out = StructType(row.fields[:-1] + StructType.fromDDL("n_best long, count_sum long").fields)
    types = list(to_arrow_schema(out))

    def finish(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                documents, link, times, counts, best = (batch.column(k).slice(i, 1).flatten() for k in range(5))
                fields = documents.flatten()
                n_pairs = fields[-1].to_numpy()
                text_of, link, times = np.repeat(np.arange(len(n_pairs)), n_pairs), link.to_numpy(), times.to_numpy().astype(np.int64)
                counts, best = counts.to_numpy(), best.to_numpy(zero_copy_only=False).astype(bool)
                sums = [np.zeros(len(n_pairs), dtype=np.int64) for _ in range(2)]
                if len(link):
                    np.add.at(sums[0], text_of, times * best[link])
                    np.add.at(sums[1], text_of, times * counts[link])
                arrays = [*fields[:-1], *map(pa.array, sums)]
                yield pa.RecordBatch.from_arrays([x.cast(f.type) for x, f in zip(arrays, types, strict=True)], names=out.names)

    return joined.mapInArrow(finish, out)
