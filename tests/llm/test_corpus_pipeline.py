"""The stages of the corpus pipeline on odd rows: nulls, repeats, an empty table, clashing names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm_texts import prose

#: Names that the stages' operators use for columns of their own.
CLASHING = ["n_words", "kept", "score", "simhash", "simhash_row", "items", "passages", "features", "row", "label"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables with few labels, so that all but clearly bad documents stay."""
    path = str(tmp_path_factory.mktemp("corpus"))
    passage = prose(900, 14)
    texts = [prose(i, 60) for i in range(8)] + [None, "", f"{prose(50, 40)} {passage} {prose(51, 40)}", prose(0, 60)]
    rows = [(i, x, "en", -1, *[f"{c}{i}" for c in CLASHING]) for i, x in enumerate(texts)]
    rows += rows[:1] + [(None, prose(70, 60), None, *[None] * (1 + len(CLASHING)))]
    columns = ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, n_chars long, {columns}").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("stage", range(5))
def test_stages_keep_all_columns(spark, folder, stage):
    name, run = corpus_pipeline.STAGES[stage]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run(spark, docs, folder)
    assert run(spark, docs.limit(0), folder).count() == 0
    if name == "sentencepiece":
        assert out.count() == docs.count() and out.where("doc_id in (8, 9) and n_tokens = 1").count() == 2
        return
    assert out.columns == docs.columns
    for r in out.where("doc_id is not null").collect():
        assert [r[c] for c in CLASHING] == [f"{c}{r.doc_id}" for c in CLASHING]
    ids = sorted(r.doc_id for r in out.where("doc_id is not null").collect())
    whole = [0, 1, 2, 3, 4, 5, 6, 7]
    if name == "near-duplicates":
        assert ids == [*whole, 8, 10]
    elif name == "decontamination":
        assert ids == sorted([0, *range(12)])
        cut = out.where("doc_id = 10").first()
        assert prose(900, 14) not in cut.text and cut.n_chars == len(cut.text)
    else:
        assert set(whole) <= set(ids)


def test_all_stages_in_order(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "ids", "n_tokens"] and out.where(F.size("ids") != F.col("n_tokens")).isEmpty()
