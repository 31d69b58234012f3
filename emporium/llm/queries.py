"""The corpus operators with production parameters, each over its whole table.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (exact_dedup, language_id, pieces, quality_ranking, quality_rules, repeated_passages,
                          segmentation, similarity_join, source_mix, token_counts, url_filter)

URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(doc_id: Column) -> Column:
    """Every fifth document by the checksum of its id; models never learn from these."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids and the four best segmentations of every document, and whether the ids decode to its text."""
    return segmentation.encode(_table(spark, folder, "documents"), pieces.read_model(pieces.default_model()))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), pieces.read_model(pieces.default_model()))


def evenly_mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents resampled so that every source weighs the same, in random order."""
    return source_mix.mix_sources(_table(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict for the URL of every page."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), spark.sql(URL_RULES))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as repeated passages, and the digest of what is left."""
    cut = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model of the documents that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit_language_model(docs.where(~_held_out(F.col("doc_id"))))
    found = language_id.identify_language(docs, model)
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of those that are not held out."""
    measured = quality_ranking.measure(_table(spark, folder, "documents"))
    labels = _table(spark, folder, "labels").where(~_held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    ranking = quality_ranking.fit_ranking(measured.join(labels, "doc_id"))
    scored = quality_ranking.score_quality(measured, ranking)
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def rule_judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and rule-based verdict for every document."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    found = exact_dedup.group_copies(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word phrases."""
    return similarity_join.group_similar(_table(spark, folder, "documents"))
