"""Removal of repeated strings against a search for every string."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from erpfabric.llm import repeats
from llm_texts import prose


def by_search(texts: list[tuple]) -> list[tuple]:
    """Of (id, text) in order: id, size, removed spans and the rest, window by window."""
    seen, out = set(), []
    for doc_id, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for i in range(len(data) - repeats.WINDOW + 1):
            string = data[i : i + repeats.WINDOW]
            if string in seen:
                gone[i : i + repeats.WINDOW] = True
            seen.add(string)
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0)).tolist()
        spans = list(zip(edges[::2], edges[1::2], strict=True))
        out.append((doc_id, len(data), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def rows(df) -> list[tuple]:
    return [(r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in df.collect()]


@pytest.fixture(params=["one block", "many blocks"])
def small_blocks(request, monkeypatch):
    if request.param == "many blocks":
        monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
        monkeypatch.setattr(repeats, "BUCKET_BYTES", 4000)


def test_matches_a_search_for_every_string(spark, small_blocks):
    chance = random.Random(3)
    shared = [prose(100 + i, 60) for i in range(4)] + ["ab" * 90, "é" * 130]
    texts = []
    for i in range(60):
        text = prose(i, 50)
        for _ in range(chance.randrange(3)):
            other = chance.choice(shared)
            begin = chance.randrange(len(other) // 2)
            at = chance.randrange(len(text))
            text = text[:at] + other[begin : begin + chance.choice([90, 99, 100, 101, 150, 400])] + text[at:]
        texts.append((i, text))
    texts += [(60, texts[7][1]), (61, texts[7][1][:300] + "x" + texts[7][1][301:]), (62, shared[0][:99]), (63, None), (64, "")]
    df = spark.createDataFrame(chance.sample(texts, len(texts)), "doc_id long, text string").repartition(5)
    assert sorted(rows(repeats.remove_repeats(df))) == by_search(texts)


def test_every_distance_leads_to_two_sampled_places():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_odd_rows(spark, odd_docs, no_docs):
    got = rows(repeats.remove_repeats(odd_docs))
    texts = sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=lambda x: (x[0] is not None, x[0] or 0))
    assert Counter(map(str, got)) == Counter(map(str, by_search(texts)))
    assert repeats.remove_repeats(no_docs).count() == 0
