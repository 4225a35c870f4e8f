"""Stores token ids of documents in compressed files and reads them back in parallel.

Ids are coded by a range asymmetric numeral system (rANS) with one frequency table, counted
over the whole corpus and shared by all files. A block holds whole documents and is coded on
its own by ``LANES`` interleaved coders, id ``i`` by coder ``i % LANES``, which NumPy runs
side by side. A file ends with its checkpoints: where each block begins, how many documents
and ids it holds and its checksum. A reader can start at any of them, so blocks are decoded
in parallel however long a file is.
"""

from __future__ import annotations

import io
import os
import re
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpfabric.llm import files
from erpfabric.llm.batches import add_columns, quoted, slices, texts
from erpfabric.session import materialize, run_dir

LANES = 4096
BLOCK_IDS = 1 << 21
FILE_BLOCKS = 32
TABLE_BITS = 20
LOW = 1 << 31
COUNTING_TASKS = 4096
WORDS_KEPT = 2_000_000
MAGIC = b"TOKRANS1"


class Words:
    """Ids of texts by the tokenizers library, which is asked once for every distinct word.

    The vocabulary ignores case, drops white space and has no token that reaches over it, so
    a text's ids are those of its words in lower case. New words go to the library many at a
    time. Words of letters alone are parted where a token ends a word, others by a special token.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.found = re.compile(b"|".join(re.escape(t.encode()) for t in special.values())).search
        self.between, self.text_between = next(iter(special.items()))
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.last = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if not (suffix := self.tokenizer.model.end_of_word_suffix):
            raise ValueError("only vocabularies whose tokens say where a word ends are supported")
        for token, i in self.tokenizer.get_vocab().items():
            self.last[i] = token.endswith(suffix)
        self.known: dict[bytes, bytes] = {}
        self._require_words_apart()

    def _require_words_apart(self) -> None:
        """Refuses vocabularies in which a word's ids depend on case, white space or a mark behind it."""
        if self._ids("The end,  is: Near;\nBy.").tolist() != self._ids("the end , is : near ; by .").tolist():
            raise ValueError("only vocabularies that ignore case and white space and keep marks apart are supported")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=self.kind)

    def _keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        begin = 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self.known[word.encode()] = ids[begin:end].tobytes()
            begin = end + gap

    def _ask(self, words: list[bytes]) -> None:
        marked = [w for w in words if self.found(w)]
        self.known.update((w, self._ids(w.decode()).tobytes()) for w in marked)
        letters, others = [], []
        for word in words:
            if word not in self.known:
                text = word.decode()
                (letters if text.lower().isalpha() else others).append(text)
        for k in range(0, len(letters), 50_000):
            ids = self._ids(" ".join(letters[k : k + 50_000]))
            self._keep(letters[k : k + 50_000], ids, np.flatnonzero(self.last[ids]) + 1, 0)
        for k in range(0, len(others), 50_000):
            ids = self._ids(self.text_between.join(others[k : k + 50_000]))
            self._keep(others[k : k + 50_000], ids, np.append(np.flatnonzero(ids == self.between), len(ids)), 1)

    def _learn(self, words: set[bytes]) -> None:
        """A mark behind a letter is a token of its own, so such a word is asked without it."""
        marked = {w for w in words if w[-1:] in b".,:;" and w[-2:-1].isalpha()}
        parts = (words - marked).union(*({w[:-1], w[-1:]} for w in marked))
        self._ask([w for w in parts if w not in self.known])
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in marked)

    def encode(self, lines: list[bytes], end: bytes) -> list[bytes]:
        if len(self.known) > WORDS_KEPT:
            self.known = {}
        get = self.known.get
        cut = [(line if b"<|" in line else line.lower()).split() for line in lines]
        found = [list(map(get, words)) for words in cut]
        gaps = [i for i, ids in enumerate(found) if None in ids]
        self._learn({w for i in gaps for w, ids in zip(cut[i], found[i], strict=True) if ids is None})
        for i in gaps:
            found[i] = [get(w) if ids is None else ids for w, ids in zip(cut[i], found[i], strict=True)]
        return [b"".join(ids) + end for ids in found]


@lru_cache(maxsize=2)
def _words(path: str | None) -> Words:
    """One for all tasks of a Python worker, which thus share the words met so far."""
    return Words(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def tokenize(docs: DataFrame, text: str = "text", end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Adds ``tokens``: the text's ids and ``end_id``, as little-endian numbers of ``id_bytes`` each.

    Null and empty texts have the end id alone.
    """

    def start():
        words = _words(tokenizer)
        end, width = np.array([end_id], dtype=words.kind).tobytes(), words.kind().nbytes
        return lambda column: [made := words.encode(texts(column), end), [width] * len(made)]

    return add_columns(docs, [text], "tokens binary, id_bytes int", start)


def _numbers(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, dtype=f"<u{width}").astype(np.int64)


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in ``tokens``; only sums per id leave the executors."""

    def count(batches):
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                for width in set(part.column(1).to_pylist()):
                    joined = b"".join(x for x, w in zip(*(c.to_pylist() for c in part.columns), strict=True) if w == width)
                    own = np.bincount(_numbers(joined, width), minlength=len(total))
                    own[: len(total)] += total
                    total = own
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": ids, "n": total[ids]})

    few = tokens.select("tokens", "id_bytes").coalesce(COUNTING_TASKS)
    rows = few.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(max(rows["id"].to_pylist(), default=0) + 1, dtype=np.int64)
    out[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return out


class Table:
    """Frequencies scaled to a sum of 2^TABLE_BITS; every id that occurs keeps one at least."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.begins = np.concatenate([[0], np.cumsum(self.frequencies)[:-1]]).astype(np.uint64)
        self.ids = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Table:
        size = 1 << TABLE_BITS
        used = np.flatnonzero(counts)
        if len(used) > size // 2:
            raise ValueError(f"{len(used)} distinct ids are too many for a table of {size}")
        out = np.zeros(len(counts), dtype=np.int64)
        if len(used):
            spare = size - len(used)
            exact = counts[used] / counts.sum() * spare
            out[used] = 1 + np.floor(exact).astype(np.int64)
            rest = np.argsort(np.floor(exact) - exact, kind="stable")[: size - out.sum()]
            out[used[rest]] += 1
        return cls(out)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The coders' last states and the words they put out, in the order of reading."""
        steps = -(-len(ids) // LANES)
        states, words = np.full(LANES, LOW, dtype=np.uint64), []
        bits, half = np.uint64(TABLE_BITS), np.uint64(32)
        for step in range(steps - 1, -1, -1):
            own = ids[step * LANES : (step + 1) * LANES]
            state, often = states[: len(own)], self.frequencies[own]
            full = state >= often << np.uint64(63 - TABLE_BITS)
            words.append(state[full].astype(np.uint32))
            state = np.where(full, state >> half, state)
            times, rest = np.divmod(state, often)
            states[: len(own)] = (times << bits) + rest + self.begins[own]
        return states, np.concatenate([*words[::-1], np.empty(0, dtype=np.uint32)])

    def decode(self, states: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        out, at = np.empty(n, dtype=np.uint32), 0
        states = states.copy()
        bits, mask, half = np.uint64(TABLE_BITS), np.uint64((1 << TABLE_BITS) - 1), np.uint64(32)
        for begin in range(0, n, LANES):
            state = states[: min(LANES, n - begin)]
            place = state & mask
            own = self.ids[place]
            out[begin : begin + len(state)] = own
            state = self.frequencies[own] * (state >> bits) + place - self.begins[own]
            low = np.flatnonzero(state < np.uint64(LOW))
            state[low] = state[low] << half | words[at : at + len(low)]
            at += len(low)
            states[: len(state)] = state
        return out


def _pack(table: Table, doc_ids: list, ids: list[np.ndarray]) -> tuple[bytes, int]:
    """A block: the documents' ids and lengths, the coders' states and their words."""
    joined = np.concatenate(ids)
    states, words = table.encode(joined)
    index = io.BytesIO()
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_ids, pa.int64()), "n": pa.array(map(len, ids), pa.int64())})
    with pa.ipc.new_stream(index, batch.schema) as out:
        out.write_batch(batch)
    packed = zlib.compress(index.getvalue(), 1)
    return struct.pack("<QQ", len(packed), len(joined)) + packed + states.tobytes() + words.tobytes(), len(joined)


def _unpack(table: Table, block: bytes) -> tuple[list, np.ndarray, np.ndarray]:
    size, n = struct.unpack_from("<QQ", block)
    index = pa.ipc.open_stream(zlib.decompress(block[16 : 16 + size])).read_all()
    states = np.frombuffer(block, dtype="<u8", offset=16 + size, count=LANES)
    words = np.frombuffer(block, dtype="<u4", offset=16 + size + 8 * LANES)
    return index["doc_id"].to_pylist(), index["n"].to_numpy(), table.decode(states, words, n)


def write_archive(tokens: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Writes ``tokens`` in ascending order of ``doc_id``; returns a row per file, in order.

    Rows without an id come first, and repeated ids are ordered by their tokens. Columns:
    ``place`` (from 0), ``file``, ``n_ids``, and ``table_file`` with the shared frequencies.
    """
    spark = tokens.sparkSession
    folder = run_dir(spark, "tokens")
    table = Table.of_counts(count_ids(tokens))
    table_file, out = files.create(folder, ".frequencies")
    with out:
        out.write(zlib.compress(table.frequencies.astype("<u4").tobytes()))
    shared = spark.sparkContext.broadcast(table.frequencies.astype(np.int64))

    def write(batches):
        table, part = Table(shared.value), TaskContext.get().partitionId()
        name, out, marks, number = None, None, [], 0
        doc_ids, ids, held = [], [], 0

        def put() -> None:
            nonlocal name, out, held
            if out is None:
                name, out = files.create(folder, ".tokens")
                out.write(MAGIC)
            block, n = _pack(table, doc_ids, ids)
            marks.append((out.tell(), len(block), len(doc_ids), n, zlib.crc32(block)))
            out.write(block)
            doc_ids.clear()
            ids.clear()
            held = 0

        def close() -> pa.RecordBatch:
            nonlocal out, number
            out.write(np.array(marks, dtype="<u8").tobytes() + struct.pack("<Q", len(marks)) + MAGIC)
            out.close()
            row = {"part": [part], "number": [number], "file": [name], "n_ids": [sum(m[3] for m in marks)]}
            out, number = None, number + 1
            marks.clear()
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for i, data, width in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                doc_ids.append(i)
                ids.append(_numbers(data.as_buffer(), width))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    put()
                    if len(marks) >= FILE_BLOCKS:
                        yield close()
        if ids:
            put()
        if out is not None:
            yield close()

    chosen = tokens.select(F.col(quoted(doc_id)).cast("long").alias("doc_id"), "tokens", "id_bytes")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = chosen.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "tokens")
    written = materialize(ordered.mapInArrow(write, "part long, number long, file string, n_ids long"))
    place = F.row_number().over(Window.orderBy("part", "number")) - 1  # one row per file
    return written.select(place.alias("place"), "file", "n_ids", F.lit(table_file).alias("table_file"))


@lru_cache(maxsize=1)
def _read_table(location: str) -> Table:
    with files.read_stream(location) as stream:
        return Table(np.frombuffer(zlib.decompress(stream.read()), dtype="<u4").astype(np.int64))


def read_archive(archive: DataFrame, row_of, schema: str) -> DataFrame:
    """A row per document of the files that ``write_archive`` returned.

    ``row_of(ids)`` gives the values of ``schema`` for a document's ids (uint32); the row also
    has ``doc_id``, ``start`` (ids of all documents before it) and ``n_tokens``. A block
    whose checksum is wrong stops the job.
    """
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = materialize(archive.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))))

    def checkpoints(batches):
        for batch in batches:
            for row in batch.to_pylist():
                with files.read_at(row["file"]) as file:
                    size = file.size()
                    count, magic = struct.unpack("<Q8s", file.read_at(16, size - 16))
                    if magic != MAGIC:
                        raise ValueError(f"{row['file']} is no token archive or is cut short")
                    marks = np.frombuffer(file.read_at(40 * count, size - 16 - 40 * count), dtype="<u8").reshape(-1, 5)
                begins = row["start"] + np.cumsum([0, *marks[:-1, 3].tolist()])
                names = {"file": [row["file"]] * count, "table_file": [row["table_file"]] * count, "start": begins}
                numbers = {c: marks[:, k].astype(np.int64) for c, k in (("offset", 0), ("size", 1), ("checksum", 4))}
                yield pa.RecordBatch.from_pydict(names | numbers)

    blocks = materialize(placed.select("file", "table_file", "start").mapInArrow(
        checkpoints, "file string, table_file string, start long, offset long, size long, checksum long"
    ))
    names = [part.split()[0] for part in schema.split(", ")]

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                with files.read_at(row["file"]) as file:
                    block = file.read_at(row["size"], row["offset"])
                if zlib.crc32(block) != row["checksum"]:
                    raise ValueError(f"{row['file']}: the block at {row['offset']} is damaged")
                doc_ids, sizes, ids = _unpack(_read_table(row["table_file"]), block)
                ends = np.cumsum(sizes)
                values = [row_of(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                fixed = {"doc_id": pa.array(doc_ids, pa.int64()), "start": row["start"] + ends - sizes, "n_tokens": sizes}
                yield pa.RecordBatch.from_pydict(fixed | dict(zip(names, zip(*values, strict=True), strict=True)))

    tasks = max(1, min(blocks.count(), 20_000))
    return blocks.repartition(tasks).mapInArrow(decode, f"doc_id long, start long, n_tokens long, {schema}")
