"""The code-to-label dictionary: scans, label pieces and the label join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.functions.text import label_pieces

#: Dictionary rows that every task may hold, about 30 MB.
BROADCAST_ROWS = 100_000


def scan_variable_dictionary(labels: DataFrame, vintage: int, product: str) -> DataFrame:
    """Dictionary rows of one vintage and product (``acs5``, ``acs5/subject``, ``acs5/profile``)."""
    return labels.where((F.col("vintage") == vintage) & (F.col("product") == product)).select(
        "variable", "label", "concept")


def label_segments(labels: DataFrame) -> DataFrame:
    """One row per label piece split on ``!!``: 1-based position, untrimmed text, piece count."""
    pieces = labels.select("vintage", "variable", label_pieces("label").alias("_pieces"))
    return pieces.select(
        "vintage", "variable", F.posexplode("_pieces").alias("_pos", "segment"),
        F.size("_pieces").alias("n_segments"),
    ).select("vintage", "variable", (F.col("_pos") + 1).alias("position"), "segment", "n_segments")


def attach_labels(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join facts to the dictionary of their vintage; unknown codes get NULL label and concept.

    The dictionary is one row per vintage and variable and does not grow with
    the facts, so it goes to every task and the facts stay where they are. One
    of more than :data:`BROADCAST_ROWS` rows is dealt out with the facts
    instead. Each task then holds its share of the dictionary; the facts, which
    are many more, are never sorted for the join.
    """
    dictionary = labels.select("vintage", "variable", "label", "concept")
    way = "broadcast" if labels.count() <= BROADCAST_ROWS else "shuffle_hash"
    return facts.join(dictionary.hint(way), on=["vintage", "variable"], how="left")


# Reference SQL (DuckDB dialect) for the dictionary scans.
SCAN_VARIABLE_DICTIONARY_2019_PROFILE_SQL = """
SELECT variable, label, concept FROM variable_labels WHERE vintage = 2019 AND product = 'acs5/profile'"""

LABEL_SEGMENTS_SQL = """
SELECT vintage, variable, CAST(pos AS INTEGER) AS position, pieces[pos] AS segment,
       CAST(len(pieces) AS INTEGER) AS n_segments
FROM (SELECT vintage, variable, string_split(label, '!!') AS pieces FROM variable_labels),
     LATERAL (SELECT unnest(range(1, len(pieces) + 1)) AS pos)"""

LABEL_FACTS_SQL = """WITH current_facts AS (
    SELECT * EXCLUDE (_latest) FROM (
        SELECT *, row_number() OVER (PARTITION BY vintage, GEOID, variable
                                     ORDER BY loaded_at DESC, load_id DESC) AS _latest
        FROM survey_facts)
    WHERE _latest = 1)
SELECT c.vintage, c.GEOID, c.NAME, c.variable, c.estimate, c.table_id, c.geo_level, l.label, l.concept
FROM current_facts c LEFT JOIN variable_labels l ON l.vintage = c.vintage AND l.variable = c.variable"""
