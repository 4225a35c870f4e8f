"""Text jobs over a folder of landed tables: ``job(spark, root)`` returns a DataFrame.

Each job applies one operator of this package to a whole table with its production settings
and returns one row per document (page, conversation), texts reduced to digests.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpfabric.llm import (
    alignment,
    decontamination,
    quality_model,
    quality_rules,
    repeats,
    sentencepiece_bpe,
    sharding,
    simhash,
    token_archive,
    warc,
)
from erpfabric.session import materialize


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many words those take up."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, root, "benchmark"))
    hits = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["begin"])
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to, as digests."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return sentencepiece_bpe.encode(docs, "text", "ids", decoded="text").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle=3)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    judged = quality_rules.judge(docs, _table(spark, root, "labels"))
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record in the WARC archives says, after writing and reading them."""
    records = warc.plan_records(_table(spark, root, "pages").select("page_id", "url", "html"))
    chunks = warc.read_archives(warc.write_archives(records), with_data=False).where("is_last")
    number = r"<urn:page:(.*)>"
    page = F.regexp_extract("record_id", number, 1)
    return chunks.select(
        F.when(page != "None", page).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.regexp_extract("refers_to", number, 1).cast("long").alias("refers_to"),
    )


def archived_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids stand in the token archives, with their checksum."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    tokens = materialize(token_archive.tokenize(docs).drop("text"))
    archive = token_archive.write_archive(tokens)
    return token_archive.read_archive(archive, lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "ids_crc32 long")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document and its place there; shards have nearly equal sizes."""
    placed = sharding.assign_shards(_table(spark, root, "documents"), shards=8)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in every document."""
    return alignment.align(_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document when strings of 100 bytes that occurred before are cut out."""
    cleaned = repeats.remove_repeats(_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


#: Documents that score less are taken as bad.
GOOD_FROM = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by their id, that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = quality_model.TRAIN_ROWS) -> np.ndarray:
    """Fits the quality classifier on at most ``rows`` labelled documents that aren't held out."""
    some = (
        labels.where(~held_out())
        .where("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return quality_model.fit(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id"), rows=rows)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of good quality."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scored = quality_model.score(docs, learn_quality(docs, _table(spark, root, "labels")))
    good = (F.col("score") >= GOOD_FROM).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", good.alias("predicted"))
