"""Runnable jobs of the corpus operators over landed tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.llm import byte_bpe
from dwellstat.llm.contamination import contaminated_spans
from dwellstat.llm.exact_copies import exact_copies
from dwellstat.llm.lattice import lattice_scores
from dwellstat.llm.near_copies import near_copies
from dwellstat.llm.near_vectors import near_vectors
from dwellstat.llm.quality import quality_scores
from dwellstat.llm.repeated_lines import without_repeated_lines
from dwellstat.llm.surrogates import with_surrogates
from dwellstat.llm.text import in_fold
from dwellstat.llm.urls import Rule, judged_urls

URL_RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]
#: Parts of host names that advertising and gambling sites use.
REJECTED_HOST_TERMS = ["casino", "bets", "pills", "poker", "lottery", "adult", "ads-"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document without the lines that ten or more documents share."""
    cleaned = without_repeated_lines(_table(spark, folder, "documents"), min_chars=1, min_documents=10)
    return cleaned.select("document.doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("document.text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in 13-word passages of the benchmark; a twentieth marks it contaminated."""
    found = contaminated_spans(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=13)
    return found.select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def is_contaminated():
    """At least a twentieth of the words stand in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of those with the same content stays."""
    return exact_copies(_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    encoded = byte_bpe.encode_texts(_table(spark, folder, "documents"))
    return byte_bpe.decode_ids(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles, named after the smallest id."""
    return near_copies(_table(spark, folder, "documents"), shingle_words=3, similarity=0.85)


def subword_lattice_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a subword lattice that a seventh of the documents had no part in."""
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scores = lattice_scores(_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of them."""
    held_out = in_fold(F.col("doc_id"), 4, 2)
    scores = quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out))
    return scores.select("document.doc_id", in_fold(F.col("document.doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page address: by rule, else by character language models."""
    return judged_urls(_table(spark, folder, "pages"), URL_RULES, REJECTED_HOST_TERMS)


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with made-up stand-ins for the personal data in it.

    Set ``spark.dwellstat.surrogates.secret`` to get the same stand-ins in every run; without it each run draws a key.
    """
    secret = spark.conf.get("spark.dwellstat.surrogates.secret", None) or secrets.token_hex(16)
    replaced = with_surrogates(_table(spark, folder, "documents"), secret=secret)
    return replaced.select("document.doc_id", "n_replaced", "document.text")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, named after the smallest id."""
    return near_vectors(_table(spark, folder, "embeddings"), min_cosine=0.9)
