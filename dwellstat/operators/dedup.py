"""Removing repeated rows from published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once: NULL equals NULL, doubles exact, text as is.

    A hash aggregate with map-side partial aggregation, so repeats are dropped
    before the shuffle.
    """
    return df.distinct()


def distinct_by_key(df: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """One row per key, the one with the largest ``value``; NULL loses to any number.

    ``row_number() == 1`` is planned with a partial group limit before the
    shuffle, so a key repeated in a third of the rows still sends one row per
    task across the network.
    """
    w = Window.partitionBy(*key).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
