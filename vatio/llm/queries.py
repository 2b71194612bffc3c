"""Runs of the text operators over whole tables, each with its production settings.

Every function takes the session and the folder that holds the tables ``documents``,
``labels`` and ``pages`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.llm import (
    exact_dedup,
    language_model,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sentence_pieces,
    url_filter,
    warc,
)
from vatio.llm.common import fold

URL_RULES = """
SELECT * FROM VALUES
    ('net', '/', 'block'),
    ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'),
    ('org', '/fr/', 'allow')
AS rules (host, path, verdict)
"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into SentencePiece ids."""
    encoded = sentence_pieces.encode(_table(spark, folder, "documents"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids")


def pieces_restored(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again."""
    return sentence_pieces.decode(piece_ids(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from two thirds of the labels; rows of
    the held-out third are marked."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = fold("doc_id", 3) == 1
    weights = quality_classifier.train(docs, labels.where(~held_out))
    scores = quality_classifier.score(docs, weights)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the fixed patterns, and all spans."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_samples(docs)))

    def count_of(rank: int) -> Column:
        return F.size(F.filter("base_spans", lambda span: span["rank"] == rank)).cast("long")

    counts = [count_of(rank).alias(f"n_{kind}") for rank, kind in enumerate(secret_scan.KINDS[:3])]
    digest = F.sha2(secret_scan.listed(F.col("base_spans")).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), secret_scan.listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read all records back through the index."""
    records = warc.read_records(warc.write_archives(_table(spark, folder, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a model of nine tenths of them."""
    docs, held_out = _table(spark, folder, "documents"), fold("doc_id", 10) == 0
    scored = language_model.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by the line and document rules, with its cleaned text."""
    return quality_rules.clean_documents(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences; the ids of each piece as a checksum."""
    packed = packing.pack_documents(_table(spark, folder, "documents"))
    return packed.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the rules above."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), spark.sql(URL_RULES))
