from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from erpfabric.llm import quality_model, quality_rules, toxicity
from llm_texts import prose


def test_binomial_tail_is_exact():
    assert quality_rules.at_most(0, 10, 0.1) == pytest.approx(0.9**10)
    assert quality_rules.at_most(1, 3, 0.5) == pytest.approx(0.5)


def test_cutoffs_need_proof(spark):
    """Good texts have no symbols, bad ones many; only the stratum with many labels gets a cutoff."""
    rows = [(s, g, 100, 500, 0 if g else 200, 0, 0, 1, 90) for s, n in (("many", 4000), ("few", 20)) for g in [True] * n + [False] * 10]
    names = ["lang", "good", *quality_rules.MEASURES]
    cutoffs = quality_rules.fit_cutoffs(spark.createDataFrame(rows, names))
    found = {r.stratum: r.cutoffs for r in cutoffs.collect()}
    assert found["few"] == {}
    assert set(found["many"]) == {"symbol_share"}
    kept = quality_rules.with_verdicts(spark.createDataFrame(rows, names), cutoffs)
    assert {(r.lang, r.good): r.kept for r in kept.select("lang", "good", "kept").distinct().collect()} == {
        ("many", True): True, ("many", False): False, ("few", True): True, ("few", False): True
    }


def test_217_good_texts_are_proof_in_each_of_four_strata(spark):
    """No good text has symbols, and a tenth of a bad one's characters are some."""
    names = ["lang", "good", *quality_rules.MEASURES]
    sizes = {"de": 217, "en": 217, "es": 217, "fr": 217, "it": 100}
    rows = [(s, g, 100, 500, 0 if g else 55, 0, 0, 1, 90) for s, n in sizes.items() for g in [True] * n + [False] * 10]
    found = {r.stratum: set(r.cutoffs) for r in quality_rules.fit_cutoffs(spark.createDataFrame(rows, names)).collect()}
    assert found == {s: {"symbol_share"} if n == 217 else set() for s, n in sizes.items()}


def test_all_rules_together_keep_the_limit(spark):
    """Two rules each lose 1 % of the good texts, which is proof for one of them but not for both."""
    names = ["lang", "good", *quality_rules.MEASURES]
    symbols, same_words, plain = (100, 500, 200, 0, 0, 1, 90), (100, 500, 0, 0, 0, 1, 30), (100, 500, 0, 0, 0, 1, 90)
    kinds = [(True, plain, 1960), (True, symbols, 20), (True, same_words, 20), (False, symbols, 100), (False, same_words, 100)]
    frame = spark.createDataFrame([("en", g, *m) for g, m, n in kinds for _ in range(n)], names)
    judged = quality_rules.with_verdicts(frame, quality_rules.fit_cutoffs(frame))
    assert judged.where("good and not kept").count() == 20
    assert judged.where("not good and not kept").count() == 100


def test_measures_of_a_small_text():
    text = b"a b c d e f g h\n# x\na b c d e f g h\n\n# x\n \nlast"
    assert quality_rules.measure(text) == (21, 24, 2, 2, 20, 5, 11)


def test_repeated_windows_match_brute_force():
    """Texts of three words, so that windows of eight often repeat and overlap."""
    chance = random.Random(6)
    for n in [0, 7, 8, 9, 16, *[chance.randint(10, 400) for _ in range(60)]]:
        words = chance.choices(["a", "b", "cc"], weights=[8, 1, 1], k=n)
        windows = [tuple(words[i : i + 8]) for i in range(n - 7)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        found = dict(zip(quality_rules.MEASURES, quality_rules.measure(" ".join(words).encode()), strict=True))
        assert (found["n_words"], found["n_repeat_words"]) == (n, len(hit))


def test_rules_on_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    judged = quality_rules.judge(odd_docs, labels)
    assert judged.count() == 9
    assert {r.doc_id for r in judged.where("kept").collect()} == {1, 2, None, 5}
    assert quality_rules.judge(no_docs, labels).count() == 0
    assert quality_rules.judge(odd_docs, labels.limit(0)).count() == 9


def test_classifier_separates_held_out_texts(spark, odd_docs, no_docs):
    rows = [(prose(i, 80) if i % 2 else prose(i, 80).replace(" ", "%% "), i % 2) for i in range(300)]
    frame = spark.createDataFrame(rows, "text string, label int")
    weights = quality_model.fit(frame.limit(200))
    right = (F.col("score") >= 0.5).cast("int") == F.col("label")
    assert quality_model.score(frame, weights).where(right).count() >= 295
    assert quality_model.score(odd_docs, weights).where("score between 0 and 1").count() == 9
    assert quality_model.score(no_docs, weights).count() == 0
    assert not quality_model.fit(frame.where("label = 1")).any()


def test_long_texts_are_read_in_segments():
    text = (prose(4, 30_000) + " ").encode()
    sizes = [sum(map(len, quality_model.buckets(text * n))) for n in (1, 12)]
    assert len(text) * 12 > quality_model.SEGMENT
    assert abs(sizes[1] - 12 * sizes[0]) < 60


def test_severity_rises_with_the_grade(spark, odd_docs, no_docs):
    """Made-up insults: bad words of which a text has as many as its grade."""
    bad = ["vile", "rotten", "foul"]
    rows = [(" ".join([prose(i, 40), *(bad * 2)[i % 3 : i % 3 + i % 4]]), i % 4) for i in range(600)]
    frame = spark.createDataFrame(rows, "text string, grade int")
    model = toxicity.fit(frame.limit(400))
    assert np.all(np.diff(model.thresholds) >= 0)
    means = toxicity.score(frame, model).groupBy("grade").agg(F.avg("expected_severity").alias("m")).orderBy("grade").collect()
    assert all(a.m + 0.4 < b.m for a, b in zip(means, means[1:], strict=False))
    assert toxicity.score(frame, model).where("toxic = (grade > 0)").count() >= 590
    assert toxicity.score(odd_docs, model).where("not toxic").count() == 9
    assert toxicity.score(no_docs, model).count() == 0
    assert toxicity.score(odd_docs, toxicity.fit(frame.where("grade = 0"))).where("toxic").isEmpty()


def test_toxic_texts_not_learned_from_are_found(spark, data_dir):
    """A fifth of the labelled documents is held out; the labels are grades 0 and 1."""
    labelled = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text").join(
        spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").where("toxic is not null").select("doc_id", F.col("toxic").alias("grade")), "doc_id"
    )
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(labelled.where(~held_out))
    counts = {(r.grade, r.toxic): r["count"] for r in toxicity.score(labelled.where(held_out), model).groupBy("grade", "toxic").count().collect()}
    assert counts[1, True] >= 0.85 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) <= 0.01 * counts[0, False]
