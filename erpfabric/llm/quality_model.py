"""A text classifier on learned subword embeddings.

A text is the mean of the vectors of its features: words, pairs of neighbouring words,
stretches of ``GRAM_SIZES`` bytes within words and their borders, and one feature that every
text has. Features are hashed into ``BUCKETS`` vectors. A softmax over a linear layer gives
the classes' chances. Vectors and layer are learned together by stochastic gradient descent.

A word that repeats the one before it makes one and the same pair whatever the word is, so
that stuttering text is recognised in words never seen.

The mean and the layer are linear, so for scoring the model is reduced to one number per
bucket, and a whole text costs a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpfabric.llm.batches import add_columns, texts

BUCKETS_BITS = 17
BUCKETS = 1 << BUCKETS_BITS
GRAM_SIZES = (1, 2, 3, 4)
SEGMENT = 1 << 20
TRAIN_ROWS = 4000
ALWAYS, REPEAT = 0, 1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(SEGMENT + 3, _BASE, dtype=np.uint64))
    _INVERSE = np.cumprod(np.full(SEGMENT + 3, pow(_BASE, -1, 1 << 64), dtype=np.uint64))
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes + np.uint64(kind)) * _FACTOR
    return ((mixed ^ (mixed >> np.uint64(32))) * _FACTOR >> np.uint64(64 - BUCKETS_BITS)).astype(np.int64)


def _segments(text: bytes) -> Iterator[bytes]:
    """A long text in pieces that end at white space where there is any."""
    while len(text) > SEGMENT:
        cut = max(text.rfind(b" ", 0, SEGMENT), text.rfind(b"\n", 0, SEGMENT)) + 1 or SEGMENT
        yield text[:cut]
        text = text[cut:]
    yield text


def buckets(text: bytes) -> Iterator[np.ndarray]:
    """The buckets of all features of a text, each as often as it occurs."""
    yield np.array([ALWAYS])
    for part in _segments(text):
        line = np.frombuffer(b" " + part + b" ", dtype=np.uint8)
        space = _SPACE[line]
        codes = np.where(space, 32, line).astype(np.uint64)
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        begins, ends = edges[::2], edges[1::2]
        if not len(begins):
            continue
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(codes * _POWERS[: len(codes)])])
        words = (sums[ends] - sums[begins]) * _INVERSE[begins]
        yield _bucket(words, 1)
        pairs = _bucket(words[:-1] * np.uint64(3) + words[1:], 2)
        pairs[words[:-1] == words[1:]] = REPEAT
        yield pairs
        spaces = np.concatenate([[0], np.cumsum(space)])
        for size in GRAM_SIZES:
            n = len(codes) - size + 1
            if n < 1:
                continue
            key = codes[:n].copy()
            for i in range(1, size):
                key = key << np.uint64(8) | codes[i : n + i]
            inner = spaces[size - 1 : n + size - 1] - spaces[1 : n + 1] if size > 2 else np.zeros(n)
            whole = (inner == 0) & ~(space[:n] & space[size - 1 :])
            yield _bucket(key[whole], 2 + size)


def train(examples: list[tuple[np.ndarray, np.ndarray]], classes: list[int], size: int = 8, passes: int = 5, rate: float = 20.0, seed: int = 7) -> np.ndarray:
    """Learns from (buckets, counts) and a class of 0 or 1 each; returns a number per bucket:
    how much the feature speaks for class 1 (the difference of the two classes' logits)."""
    chance = np.random.default_rng(seed)
    vectors = chance.normal(0, 0.1, (BUCKETS, size))
    layer = chance.normal(0, 0.1, (2, size))
    total, done = passes * len(examples), 0
    for _ in range(passes):
        for i in chance.permutation(len(examples)).tolist():
            step = 1 - done / total
            done += 1
            places, counts = examples[i]
            share = counts / counts.sum()
            mean = share @ vectors[places]
            logits = layer @ mean
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[classes[i]] -= 1
            back = error @ layer
            layer -= 0.2 * step * np.outer(error, mean)
            vectors[places] -= rate * step * share[:, None] * back
    return vectors @ (layer[1] - layer[0])


def fit(labelled: DataFrame, text: str = "text", label: str = "label", rows: int = TRAIN_ROWS) -> np.ndarray:
    """Trains on ``rows`` rows at most, those whose text and label hash lowest.

    Rows without a label are left out, null texts are empty. With one class or none in the
    rows there is nothing to learn, and all texts will score one half.
    """
    known = labelled.where(F.col(label).isNotNull())
    some = known.select(text, F.col(label).cast("int").alias("label")).orderBy(F.xxhash64(text, label)).limit(rows)

    def start():
        def step(column):
            found = [np.unique(np.concatenate(list(buckets(x))), return_counts=True) for x in texts(column)]
            return [[a.astype("<i4").tobytes() for a, _ in found], [b.astype("<i4").tobytes() for _, b in found]]

        return step

    made = add_columns(some, [text], "places binary, counts binary", start).select("label", "places", "counts").toArrow()
    numbers = [[np.frombuffer(x.as_buffer(), dtype="<i4") for x in made[c]] for c in ("places", "counts")]
    classes = made["label"].to_pylist()
    if len(set(classes)) < 2:
        return np.zeros(BUCKETS)
    return train(list(zip(*numbers, strict=True)), classes)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Adds ``score``: the chance of class 1, between 0 and 1, also for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def start():
        weigh = shared.value

        def chance(line: bytes) -> float:
            total, n = 0.0, 0
            for places in buckets(line):
                total += weigh[places].sum()
                n += len(places)
            return 1 / (1 + np.exp(-np.clip(total / n, -500, 500)))

        return lambda column: [pa.array([float(chance(x)) for x in texts(column)], pa.float64())]

    return add_columns(docs, [text], "score double", start)
