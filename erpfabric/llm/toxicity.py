"""Predicts how severe the toxicity of a text is, on ordered grades.

A cumulative-link model: one weight per feature, shared by all grades, and an ascending threshold
between each grade and the next. The chance of more than grade ``k`` is
``sigmoid(sum of weights - threshold k)``, and their sum is the expected severity.

Features are sparse: which words of the vocabulary a text has, and which beginnings of words,
for insults take many endings. The vocabulary holds what occurs in at least ``MIN_TEXTS``
training texts and differs between grade 0 and the rest by more than chance would explain.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpfabric.llm.batches import add_columns, texts
from erpfabric.llm.decontamination import PLAIN

MIN_TEXTS = 5
DEVIATIONS = 4.5
STEM_BYTES = (4, 5, 6, 7, 8)
TRAIN_ROWS = 6000


def _features(text: bytes) -> set[bytes]:
    """Distinct words and, with a star, the beginnings of ``STEM_BYTES`` of longer ones."""
    words = set(text.translate(PLAIN).split())
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in STEM_BYTES))


class OrdinalModel:
    def __init__(self, weights: dict[bytes, float], thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def above(self, text: bytes) -> np.ndarray:
        """The chance of a grade above 0, above 1, and so on."""
        total = sum(self.weights[w] for w in _features(text) & self.weights.keys())
        return 1 / (1 + np.exp(np.clip(self.thresholds - total, -500, 500)))


def _vocabulary(lines: list[bytes], toxic: np.ndarray) -> list[bytes]:
    """Features whose number of toxic texts is off its expected value by ``DEVIATIONS``."""
    seen, bad = Counter(), Counter()
    for line, is_toxic in zip(lines, toxic.tolist(), strict=True):
        own = _features(line)
        seen.update(own)
        if is_toxic:
            bad.update(own)
    rate = toxic.mean()
    return sorted(w for w, n in seen.items() if n >= MIN_TEXTS and abs(bad[w] - n * rate) > DEVIATIONS * np.sqrt(n * rate * (1 - rate)))


def train(lines: list[bytes], grades: np.ndarray, passes: int = 400, rate: float = 0.5, decay: float = 1e-4) -> OrdinalModel:
    """Fits weights and thresholds by gradient descent on the likelihood of the grades."""
    top = int(grades.max(initial=0))
    if top == 0 or grades.min() > 0:
        return OrdinalModel({}, np.full(max(top, 1), 20.0 if top == 0 else -20.0))
    words = _vocabulary(lines, grades > 0)
    number = {w: i for i, w in enumerate(words)}
    # Features are made a second time, as those of all texts together would fill the memory.
    pairs = [(i, number[w]) for i, x in enumerate(lines) for w in _features(x) & number.keys()]
    rows, columns = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    over = grades[:, None] > np.arange(top)
    share = np.clip(over.mean(axis=0), 1e-6, 1 - 1e-6)
    weights, thresholds = np.zeros(len(words)), np.maximum.accumulate(np.log(1 / share - 1) + 1e-3 * np.arange(top))
    speed = np.full(len(words) + top, 1e-8)
    places = np.arange(len(grades))
    for _ in range(passes):
        total = np.bincount(rows, weights[columns], minlength=len(grades))
        above = 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -500, 500)))
        # The chance of a grade is the difference of the two chances around it.
        edges = np.concatenate([np.ones((len(grades), 1)), above, np.zeros((len(grades), 1))], axis=1)
        chance = np.maximum(edges[places, grades] - edges[places, grades + 1], 1e-9)
        slope = edges * (1 - edges)
        upper, lower = slope[places, grades] / chance, slope[places, grades + 1] / chance
        by_text = lower - upper
        by_threshold = np.bincount(grades, upper, minlength=top + 1)[1:] - np.bincount(grades, lower, minlength=top + 1)[:-1]
        slopes = np.concatenate([np.bincount(columns, by_text[rows], minlength=len(words)), by_threshold]) / len(grades)
        slopes[: len(words)] += decay * weights
        speed = 0.9 * speed + 0.1 * slopes**2
        move = 0.1 * rate * slopes / np.sqrt(speed + 1e-12)
        weights -= move[: len(words)]
        thresholds = np.maximum.accumulate(thresholds - move[len(words) :])
    return OrdinalModel(dict(zip(words, weights.tolist(), strict=True)), thresholds)


def fit(graded: DataFrame, text: str = "text", grade: str = "grade", rows: int = TRAIN_ROWS) -> OrdinalModel:
    """Trains on ``rows`` rows at most, those whose text and grade hash lowest.

    Grades are whole numbers from 0 (harmless); rows without one are left out, and null texts
    are empty. If all rows are harmless, or none is, every text will be graded the same.
    """
    known = graded.where(F.col(grade) >= 0).select(F.col(text).alias("text"), F.col(grade).cast("int").alias("grade"))
    some = known.orderBy(F.xxhash64("text", "grade")).limit(rows).toArrow()
    return train(texts(some["text"].combine_chunks()), np.array(some["grade"].to_pylist(), dtype=np.int64))


def score(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Adds ``expected_severity`` (double), ``severity`` (the likeliest grade, int) and ``toxic``
    (whether a grade above 0 is likelier than not). Null and empty texts are harmless."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def step(column):
            above = [shared.value.above(x) for x in texts(column)]
            grades = [int(np.argmax(-np.diff(np.concatenate([[1.0], a, [0.0]])))) for a in above]
            return [[float(a.sum()) for a in above], grades, [bool(a[0] > 0.5) for a in above]]

        return step

    return add_columns(docs, [text], "expected_severity double, severity int, toxic boolean", start)
