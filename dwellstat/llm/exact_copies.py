"""Exact duplicates by sorting contents.

Texts are compared without white space. Sampled splitters deal the normalised
contents out by range, an external sort puts equal contents next to each other,
and neighbours are compared in full. Every row learns which row of its group
stays.

A content that a large part of all rows share would land in one range, so each
row also carries one of ``salts`` numbers made from its id; splitters can then
fall inside a hot content. Equal neighbours form runs, at most ``salts`` for one
content. Only the runs meet by digest, one row each, and every row then learns
the outcome through its own run, so no task gets a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellstat.llm.text import cut

WHITE_SPACE = " \t\n\x0b\f\r"


def exact_copies(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                 salts: int = 32) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal contents, the row with the longest original text stays, then the
    one with the smallest id. A null text counts as empty, and all empty texts
    are one group. A row without an id loses against rows of the same length
    with one. Of exactly repeated rows one is ``kept``. An empty table gives an
    empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    contents = documents.select(
        F.col(id_column).alias("doc_id"), F.length(text).alias("n_chars"),
        F.translate(text, WHITE_SPACE, "").alias("content"),
    ).select(
        "*", F.sha2("content", 256).alias("text_sha256"), F.substring("content", 1, 16).alias("head"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
    )
    by_range = ("head", "text_sha256", "salt")
    neighbours = Window.partitionBy(*by_range, "content").orderBy(
        F.desc("n_chars"), F.asc_nulls_last("doc_id"))
    placed = cut(contents.repartitionByRange(*by_range).select(
        "doc_id", "n_chars", "text_sha256", "salt", F.row_number().over(neighbours).alias("place")))

    winner = F.when(F.col("place") == 1, F.struct(
        (-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    runs = placed.groupBy("text_sha256", "salt").agg(F.min(winner).alias("first"), F.count("*").alias("rows"))
    same = Window.partitionBy("text_sha256")
    groups = runs.select("text_sha256", "salt", F.min("first").over(same).alias("best"), F.sum("rows").over(same).alias("group_size"))
    return placed.join(groups, ["text_sha256", "salt"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("place") == 1)
         & (F.col("n_chars") == -F.col("best.shortness"))).alias("kept"),
        "text_sha256",
    )
