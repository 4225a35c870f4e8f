from __future__ import annotations

import random
import re

import numpy as np

from erpfabric.llm import decontamination as d
from erpfabric.llm.fm_index import FMIndex

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_index_finds_every_occurrence():
    chance = random.Random(5)
    runs = [[chance.randint(1, 4) for _ in range(chance.randint(1, 40))] for _ in range(60)] + [[1, 2] * 50] * 3
    symbols = np.array([s for run in runs for s in [*run, 0]])
    index = FMIndex(symbols, 5, sample=8)
    patterns = np.array([[0] * (4 - n) + [chance.randint(1, 4) for _ in range(n)] for n in (1, 2, 3, 4) for _ in range(20)])
    for pattern, low, high in zip(patterns, *index.search(patterns), strict=True):
        wanted = pattern[pattern > 0]
        places = [i for i in range(len(symbols)) if np.array_equal(symbols[i : i + len(wanted)], wanted)]
        assert sorted(index.locate(np.arange(low, max(low, high))).tolist()) == places


def expected(text, phrases):
    words, hit, items = re.findall(WORD, (text or "").lower()), set(), set()
    for phrase, item in phrases:
        for i in range(len(words) - len(phrase) + 1):
            if words[i : i + len(phrase)] == phrase:
                hit.update(range(i, i + len(phrase)))
                items.add(item)
    return len(words), len(hit), sorted(items)


def test_passages_match_a_plain_search_in_one_or_many_blocks(spark, monkeypatch):
    chance = random.Random(6)
    items = [(i, " ".join(chance.choices("abc", k=chance.choice([0, 3, 4, 9])))) for i in range(12)]
    docs = [(i, "x, ".join(" ".join(chance.choices("ABcd", k=12)) for _ in range(4))) for i in range(60)]
    phrases = [(w[k : k + 4], str(i)) for i, t in items if (w := t.split()) for k in range(max(1, len(w) - 3))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    for limit in (d.BLOCK_WORDS, 15):
        monkeypatch.setattr(d, "BLOCK_WORDS", limit)
        found = d.find_passages(frame, bench, window=4).collect()
        assert len(found) == len(docs)
        for row in found:
            hit = sum(p.end - p.begin for p in row["passages"])
            assert (row.n_words, hit, row["items"]) == expected(row.text, phrases)


def test_cut_leaves_no_phrase_and_clean_texts_alone(spark):
    bench = spark.createDataFrame([("q", "one two three four")], "item_id string, text string")
    rows = [(1, "Start. One, two three FOUR! End"), (2, "one two three"), (3, None), (4, "one two one two three four three four")]
    found = d.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    cut = {r.doc_id: r.text for r in d.cut_passages(found).collect()}
    assert cut[1] == "Start. … ! End"
    assert cut[2] == "one two three"
    assert cut[3] is None
    assert cut[4] == "one two … three four"
    again = d.find_passages(spark.createDataFrame(list(cut.items()), "doc_id long, text string"), bench)
    assert again.where("size(passages) > 0").isEmpty()


def test_odd_rows(spark, odd_docs, no_docs):
    bench = spark.createDataFrame([(None, None), (1, "漢字 🙂 Ünïcode"), (None, "漢字 🙂")], "item_id long, text string")
    found = {(r.doc_id, r.text): r for r in d.find_passages(odd_docs, bench).collect()}
    assert len(found) == 8
    assert found[4, None].n_words == 0
    assert sum(r["items"] == ["1"] for r in found.values()) == 1
    assert d.find_passages(no_docs, bench).count() == 0
    assert d.find_passages(odd_docs, bench.limit(0)).where("size(items) > 0").isEmpty()
