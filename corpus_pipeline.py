"""Prepares ``documents`` for training: filters, near-duplicate removal, decontamination, tokens.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)``, where ``docs`` is
what the stage before has kept, and returns a DataFrame; ``run`` writes each result to the
shared folder and gives it to the next stage. All but the last keep the table's columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpfabric.llm import decontamination, quality_model, quality_rules, sentencepiece_bpe, simhash
from erpfabric.llm.batches import quoted
from erpfabric.llm.jobs import GOOD_FROM, learn_quality
from erpfabric.session import materialize


TEXT_COLUMNS = ["doc_id", "text", "lang"]


def with_others_aside(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` over the text columns, with all others under names that none of its own columns
    has, so that it can't replace any of them. Returns the columns of ``docs``."""
    names = {c: c if c in TEXT_COLUMNS else f"other_column_{i}" for i, c in enumerate(docs.columns)}
    kept = stage(docs.select(*[F.col(quoted(c)).alias(name) for c, name in names.items()]))
    return kept.select(*[F.col(name).alias(c) for c, name in names.items()])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs fitted for their language.

    Null and empty texts have too few words and go. Repeated rows are judged alike.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return with_others_aside(docs, lambda some: quality_rules.judge(some, labels).where("kept"))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes as good. Repeated rows score alike."""
    weights = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_others_aside(docs, lambda some: quality_model.score(some, weights).where(F.col("score") >= GOOD_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group, that with the smallest id; one of repeated rows.

    Texts without words, null ones included, form one group.
    """
    return with_others_aside(docs, lambda some: simhash.keep_one_per_group(some, shingle=3))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passages of benchmark items cut out of their texts.

    ``n_chars`` is counted anew if there is such a column. Null texts stay null or become empty.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    clean = with_others_aside(docs, lambda some: decontamination.cut_passages(decontamination.find_passages(some, items)))
    counted = [F.length("text").cast(f.dataType).alias("n_chars") if f.name == "n_chars" else F.col(quoted(f.name)) for f in docs.schema]
    return clean.select(*counted)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with the end id, and their number. Null texts have the end id
    alone; repeated rows come as often as in ``docs``."""
    encoded = sentencepiece_bpe.encode(docs.select("doc_id", "text"), "text", "ids")
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
