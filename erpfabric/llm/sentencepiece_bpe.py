"""Encodes and decodes text with merge-type SentencePiece vocabularies.

The encoder keeps, for each piece of text, an agenda of its adjacent symbol pairs ordered by
the score of the symbol that each pair would form. The best pair (the leftmost of equals)
merges, its two neighbours get new entries, and so on until no pair forms a vocabulary
piece. Characters outside the vocabulary become byte pieces. Short words of one length keep
their agendas side by side in one array, so that a step merges the best pair of each of them;
longer words have a heap each.

In such vocabularies no piece reaches over a word's start, so text is cut into words and
single line breaks first and every distinct one is encoded once per Python worker.

With ``check=True`` each distinct word, and in decoding the ids of each text, is also given to
the sentencepiece library in the same Arrow batch, and a difference stops the job.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erpfabric.llm.batches import add_columns, texts

SPACE = "▁"
WORDS_KEPT = 400_000
#: Longest word, in characters, whose agenda shares an array; its position takes five bits.
SHORT = 32
TOGETHER = 10_000
#: An agenda's entry for a pair that doesn't merge.
NONE = np.iinfo(np.int32).max
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Symbols below zero: a place that a merge has emptied, and OUTSIDE - code point for unknown characters.
GONE, OUTSIDE = -1, -2
#: Puts one replacement character for each byte that is no valid UTF-8.
EACH_BYTE = "erpfabric.each_byte"
codecs.register_error(EACH_BYTE, lambda error: ("\ufffd" * (error.end - error.start), error.end))


class Vocabulary:
    """Pieces of a model file and the table of symbol pairs that merge."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        options = model.normalizer_spec
        if model.trainer_spec.model_type != 2:
            raise ValueError("the vocabulary is not of the merge type (BPE)")
        if options.name != "identity" or options.remove_extra_whitespaces or not options.add_dummy_prefix:
            raise ValueError("only vocabularies that keep text as it is, after one leading space, are supported")
        self.library = SentencePieceProcessor(model_file=path)
        self.end_id = self.library.eos_id()
        self.pieces = [p.piece for p in model.pieces]
        self.types = [p.type for p in model.pieces]
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("a piece of the vocabulary reaches over the start of a word")
        # Characters that only occur inside longer pieces get symbols of their own.
        self.symbols = dict(self.ids)
        for piece in self.ids:
            for char in piece:
                self.symbols.setdefault(char, len(self.pieces) + len(self.symbols))
        self.inner = {s: c for c, s in self.symbols.items() if s >= len(self.pieces)}
        # For each pair of symbols that merges: its place on the agenda and the new symbol. The
        # lower half of a place is left free for the pair's position in the word.
        scores = sorted({-model.pieces[i].score for i in self.ids.values()})
        places = {score: k << 32 for k, score in enumerate(scores)}
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    self.pairs[left, right] = (places[-model.pieces[i].score], i)
        # The same as arrays, ordered by a key made of both symbols; negative symbols never match.
        keys = np.array([left << 31 | right for left, right in self.pairs], dtype=np.int64)
        values = np.array([(place >> 32, made) for place, made in self.pairs.values()], dtype=np.int32)
        order = np.argsort(keys)
        self.pair_keys, self.pair_places, self.pair_made = keys[order], values[order, 0], values[order, 1]
        self.symbol_of = OUTSIDE - np.arange(0x110000)
        singles = {ord(c): i for c, i in self.symbols.items() if len(c) == 1}
        self.symbol_of[list(singles)] = list(singles.values())
        # Whether a comma or full stop never merges with a letter before it.
        self.marks_stand_alone = not any(re.search("[A-Za-z][.,]", piece) for piece in self.ids)
        self.bytes_of = [self._bytes(i) for i in range(len(self.pieces))]

    def _bytes(self, i: int) -> bytes:
        if self.types[i] == BYTE:
            return bytes([int(self.pieces[i][1:-1], 16)])
        if self.types[i] == UNKNOWN:
            return " ⁇ ".encode()
        return self.pieces[i].replace(SPACE, " ").encode() if self.types[i] == NORMAL else b""

    def finish(self, symbols: list[int]) -> list[int]:
        """Final ids: symbols that are no piece become the bytes of their character."""
        if min(symbols) >= 0 and not self.inner:
            return symbols
        out = []
        for s in symbols:
            if 0 <= s < len(self.pieces):
                out.append(s)
            else:
                char = self.inner[s] if s >= 0 else chr(OUTSIDE - s)
                out.extend(self.byte_ids[list(char.encode())].tolist())
        return out


def encode_word(vocabulary: Vocabulary, word: str) -> list[int]:
    """One word's ids by an agenda (a heap) of its adjacent symbol pairs."""
    get, pairs = vocabulary.symbols.get, vocabulary.pairs.get
    symbols = [get(c, OUTSIDE - ord(c)) for c in word]
    before, after = list(range(-1, len(word) - 1)), [*range(1, len(word)), -1]
    agenda = [found[0] + i for i, pair in enumerate(pairwise(symbols)) if (found := pairs(pair))]
    heapify(agenda)
    while agenda:
        top = heappop(agenda)
        left = top & 0xFFFFFFFF
        right = after[left]
        found = pairs((symbols[left], symbols[right]))
        if right < 0 or not found or found[0] + left != top:
            continue  # one of the two has merged with another neighbour since
        merged = symbols[left] = found[1]
        symbols[right] = GONE
        first, last = before[left], after[right]
        after[left] = last
        if last >= 0:
            before[last] = left
            if found := pairs((merged, symbols[last])):
                heappush(agenda, found[0] + left)
        if first >= 0 and (found := pairs((symbols[first], merged))):
            heappush(agenda, found[0] + first)
    return vocabulary.finish([s for s in symbols if s != GONE])


def encode_short_words(vocabulary: Vocabulary, words: list[str]) -> list[bytes]:
    """Ids, as in :func:`encode_word`, of words that all have the same length of up to ``SHORT``.

    Row i of each array holds the i-th characters of all words. One more row stands for what
    is before and after a word; it never merges.
    """
    size, n = len(words[0]), len(words)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(n, size).T
    symbols = np.full((size + 1, n), GONE)
    symbols[:size] = vocabulary.symbol_of[codes]
    rows = np.arange(size + 1)[:, None]
    before, after = np.repeat((rows - 1) % (size + 1), n, axis=1), np.repeat((rows + 1) % (size + 1), n, axis=1)
    agenda, made = np.full((size + 1, n), NONE, dtype=np.int32), np.zeros((size + 1, n), dtype=np.int32)

    def enter(left, word, pair):
        key = pair[0] << 31 | pair[1]
        at = np.minimum(np.searchsorted(vocabulary.pair_keys, key), len(vocabulary.pair_keys) - 1)
        merges = vocabulary.pair_keys[at] == key
        agenda[left, word] = np.where(merges, vocabulary.pair_places[at] * SHORT + left, NONE)
        made[left, word] = vocabulary.pair_made[at]

    everyone = np.arange(n)
    for i in range(size - 1):
        enter(i, everyone, (symbols[i], symbols[i + 1]))
    word = everyone
    while True:
        top = agenda[:, word].min(axis=0)
        word, top = word[top < NONE], top[top < NONE]
        if not len(word):
            break
        left = top % SHORT
        right = after[left, word]
        first, last = before[left, word], after[right, word]
        merged = symbols[left, word] = made[left, word]
        symbols[right, word], agenda[right, word] = GONE, NONE
        after[left, word], before[last, word] = last, left
        enter(left, word, (merged.astype(np.int64), symbols[last, word]))
        enter(first, word, (symbols[first, word], merged))
    left_over = symbols.T != GONE
    flat = symbols.T[left_over].astype("<i4").tobytes()
    ends = (4 * np.cumsum(left_over.sum(axis=1))).tolist()
    ids = [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]
    unusual = (symbols < GONE) | (symbols >= len(vocabulary.pieces))
    for i in np.flatnonzero(unusual.any(axis=0)).tolist():
        ids[i] = array("i", vocabulary.finish(np.frombuffer(ids[i], dtype="<i4").tolist())).tobytes()
    return ids


def encode_words(vocabulary: Vocabulary, words: list[str]) -> dict[str, bytes]:
    """The ids of distinct words as little-endian numbers of four bytes."""
    by_length: dict[int, list[str]] = {}
    for word in words:
        by_length.setdefault(len(word), []).append(word)
    found = {}
    for size, group in by_length.items():
        if size <= SHORT:
            for i in range(0, len(group), TOGETHER):
                some = group[i : i + TOGETHER]
                found.update(zip(some, encode_short_words(vocabulary, some), strict=True))
        else:
            found.update((w, array("i", encode_word(vocabulary, w)).tobytes()) for w in group)
    return found


class Encoder:
    """Encodes texts word by word and keeps the ids of up to ``WORDS_KEPT`` distinct words."""

    def __init__(self, vocabulary: Vocabulary, check: bool):
        self.vocabulary, self.check = vocabulary, check
        self.known: dict[bytes, bytes] = {}
        breaks = "\n" not in vocabulary.symbols  # then a line break never merges
        self.words = re.compile(b"\n| *[^ \n]+| +" if breaks else b" *[^ ]+| +").findall

    def encode(self, lines: list[bytes]) -> list[bytes]:
        """The ids of every text as little-endian numbers of four bytes."""
        if len(self.known) > WORDS_KEPT:
            self.known = {}
        cut = [self.words(b" " + line.replace(SPACE.encode(), b" ")) if line else [] for line in lines]
        self._learn(set().union(*cut).difference(self.known))
        ids_of = self.known.__getitem__
        return [b"".join(map(ids_of, words)) for words in cut]

    def _learn(self, words: set[bytes]) -> None:
        marked = {w for w in words if w[-1:] in b".," and w[-2:-1].isalpha()} if self.vocabulary.marks_stand_alone else set()
        parts = (words - marked).union([w[:-1] for w in marked], {w[-1:] for w in marked})
        new = list(parts.difference(self.known))
        told = [w.decode().replace(" ", SPACE) for w in new]
        ids = list(map(encode_words(self.vocabulary, told).__getitem__, told))
        if self.check:
            self._compare(new, ids)
        self.known.update(zip(new, ids, strict=True))
        known = self.known
        known.update([(w, known[w[:-1]] + known[w[-1:]]) for w in marked])

    def _compare(self, words: list[bytes], ids: list[bytes]) -> None:
        """Each word after a line break, which takes up the space that the library puts first."""
        library = self.vocabulary.library
        first = library.encode("\n")
        others = library.encode([b"\n" + w for w in words], num_threads=1)
        sizes = [len(x) // 4 + len(first) for x in ids]
        head = array("i", first).tobytes()
        if sizes == list(map(len, others)) and head.join([b"", *ids]) == array("i", chain.from_iterable(others)).tobytes():
            return
        for word, own, other in zip(words, ids, others, strict=True):
            if head + own != array("i", other).tobytes():
                raise ValueError(f"{word[:200]!r} is encoded otherwise than by the library, as {other[:50]} after a line break")


@lru_cache(maxsize=2)
def _vocabulary(path: str | None) -> Vocabulary:
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@lru_cache(maxsize=2)
def _encoder(path: str | None, check: bool) -> Encoder:
    """One for all tasks of a Python worker, which thus share the words met so far."""
    return Encoder(_vocabulary(path), check)


def encode(
    df: DataFrame, text: str = "text", ids: str = "ids", model: str | None = None, end: bool = True, check: bool = True,
    decoded: str | None = None,
) -> DataFrame:
    """Adds ``ids`` (array<int>): the text's piece ids, then the end id if ``end``.

    With ``decoded``, that column gets the text that the ids stand for, as from :func:`decode`; it may
    replace ``text``. A null or empty text has no pieces. ``model`` is a model file on every executor; it
    defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """

    def start():
        encoder = _encoder(model, check)
        last = array("i", [encoder.vocabulary.end_id] if end else []).tobytes()

        def step(column):
            made = [x + last for x in encoder.encode(texts(column))]
            offsets = np.cumsum([0, *map(len, made)]) // 4
            flat = np.frombuffer(b"".join(made), dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
            if not decoded:
                return [lists]
            return [lists, decode_texts(encoder.vocabulary, [np.frombuffer(x, dtype=np.int32).tolist() for x in made], check)]

        return step

    return add_columns(df, [text], f"`{ids}` array<int>" + (f", `{decoded}` string" if decoded else ""), start)


def decode_texts(vocabulary: Vocabulary, ids: list[list[int]], check: bool = True) -> list[str]:
    """The text of every list of ids."""
    types, bytes_of = vocabulary.types, vocabulary.bytes_of.__getitem__
    found = []
    for some in ids:
        joined = b"".join(map(bytes_of, some))
        if next((types[i] for i in some if types[i] != CONTROL), None) == NORMAL:
            joined = joined.removeprefix(b" ")
        found.append(joined.decode(errors=EACH_BYTE))
    if check and ids:
        for some, own, other in zip(ids, found, vocabulary.library.decode(ids, num_threads=1), strict=True):
            if own != other:
                raise ValueError(f"ids that begin with {some[:50]} are decoded otherwise than by the library, as {own[:200]!r}")
    return found


def decode(df: DataFrame, ids: str = "ids", text: str = "text", model: str | None = None, check: bool = True) -> DataFrame:
    """Adds ``text``: what the ids stand for, without the leading space that encoding puts first.

    Byte pieces that are no valid UTF-8 become replacement characters; null ids give an
    empty text, and an id outside the vocabulary stops the job.
    """

    def start():
        vocabulary = _vocabulary(model)

        def step(column):
            offsets = column.offsets.to_numpy() - column.offsets[0].as_py()
            values, offsets = column.flatten().to_pylist(), offsets.tolist()
            return [decode_texts(vocabulary, [values[a:b] for a, b in zip(offsets, offsets[1:], strict=False)], check)]

        return step

    return add_columns(df, [ids], f"`{text}` string", start)
