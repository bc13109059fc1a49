"""Links between texts that mean the same thing but are written differently.

* :func:`code_crosswalk` pairs the codes of each release with those of the one
  before, to find codes that were renumbered or reworded.
* :func:`link_history_to_geoids` gives the names in the published histories their
  geography codes, also where they are misspelt.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellstat.functions.geography import place_name, trimmed_name

WORD = re.compile(r"[^\W_]+")
PIECE_CHARS = 3
CROSSWALK_SCHEMA = ("vintage int, variable string, label string, prev_vintage int, prev_variable string, prev_label string, "
                    "similarity double, changed boolean")


def code_crosswalk(labels: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Every code with its partner in the nearest earlier release of its table.

    Labels are compared by their words, rare ones weighing more. The most similar
    pair of free codes is taken first, down to ``min_similarity``; equals go to
    the same code, then to the lowest codes. ``changed`` marks codes that are new,
    renumbered or reworded. A task pairs one table of the dictionary, which
    doesn't grow with the facts.
    """
    codes = labels.select("vintage", F.substring_index("variable", "_", 1).alias("table_id"), "variable", "label").distinct()
    neighbours = Window.partitionBy("table_id").orderBy("vintage")
    releases = codes.select("table_id", "vintage").distinct().select(
        "table_id", F.col("vintage").alias("release"), F.lag("vintage").over(neighbours).alias("prev_vintage")).where("prev_vintage is not null")
    same_table = codes.join(releases, "table_id").where(F.col("vintage").isin(F.col("release"), F.col("prev_vintage")))

    def pair(both: pd.DataFrame) -> pd.DataFrame:
        return _paired(both, min_similarity)

    return same_table.groupBy("table_id", "release").applyInPandas(pair, CROSSWALK_SCHEMA)


def _paired(both: pd.DataFrame, min_similarity: float) -> pd.DataFrame:
    both = both.sort_values("variable", ignore_index=True)
    words: dict[str, int] = {}
    held = [[words.setdefault(word, len(words)) for word in {*WORD.findall(label.lower())}] for label in both["label"]]
    holds = np.zeros((len(both), len(words)))
    for at, found in enumerate(held):
        holds[at, found] = 1
    weights = 1 / holds.sum(axis=0)
    is_new = (both["vintage"] == both["release"]).to_numpy()
    new, old = both[is_new].reset_index(drop=True), both[~is_new].reset_index(drop=True)
    shared = (holds[is_new] * weights) @ holds[~is_new].T
    either = (holds[is_new] @ weights)[:, None] + holds[~is_new] @ weights - shared
    similarity = np.round(np.divide(shared, either, out=np.zeros_like(shared), where=either > 0), 6)
    left, right = np.nonzero(similarity >= min_similarity)
    unlike_code = new["variable"].to_numpy()[left] != old["variable"].to_numpy()[right]
    partner: dict[int, int] = {}
    taken = set()
    for at in np.lexsort((right, left, unlike_code, -similarity[left, right])):
        one, other = int(left[at]), int(right[at])
        if one not in partner and other not in taken:
            partner[one] = other
            taken.add(other)
    rows = []
    for at, row in new.iterrows():
        found = old.loc[partner[at]] if at in partner else None
        code, label = (None, None) if found is None else (found["variable"], found["label"])
        rows.append((row["release"], row["variable"], row["label"], row["prev_vintage"], code, label,
                     None if found is None else similarity[at, partner[at]], (code, label) != (row["variable"], row["label"])))
    return pd.DataFrame(rows, columns=[column.split()[0] for column in CROSSWALK_SCHEMA.split(", ")])


def link_history_to_geoids(names: DataFrame, facts: DataFrame, states: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Every distinct ``Geography`` of ``names`` with the counties or places whose display name is most like it.

    ``geoids`` lists all that reach the greatest ``similarity``: several where
    the name alone can't tell them apart, none where nothing is similar enough.
    """
    landed = facts.where(F.col("geo_level").isin("county", "place")).select("GEOID", trimmed_name("NAME").alias("NAME"), "state_fips").distinct()
    shown = landed.join(states, "state_fips", "left").select(
        "GEOID", _plain(place_name(F.col("NAME"), F.col("state_name"), F.col("state_abbr"))).alias("candidate")).distinct()
    asked = names.select("Geography").distinct().withColumn("name", _plain(F.col("Geography")))
    similar = similar_texts(asked.select("name").distinct(), shown.select("candidate").distinct(), min_similarity)
    best = similar.join(shown, "candidate").groupBy("name", "similarity").agg(F.sort_array(F.collect_set("GEOID")).alias("geoids")).groupBy("name").agg(
        F.max(F.struct("similarity", "geoids")).alias("best"))
    return asked.join(best, "name", "left").select(
        "Geography", "best.similarity", F.coalesce("best.geoids", F.array().cast("array<string>")).alias("geoids"))


def _plain(text: Column) -> Column:
    """Lower case, without outer white space and with single blanks."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def similar_texts(names: DataFrame, candidates: DataFrame, min_similarity: float) -> DataFrame:
    """``name, candidate, similarity`` of all pairs that share enough three-character pieces of those found in either.

    Pieces are put in one order, rarest first. Two sets of which a share t is
    common must meet within the first n - ceil(t * n) + 1 pieces of each, so only
    pairs that share one of these are compared, each at the first piece they share.
    Pairs, of which there may be far more than texts, are never gathered.
    """
    pieces = F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("text") - PIECE_CHARS + 1, F.lit(1))), lambda at: F.substr("text", at, F.lit(PIECE_CHARS))))
    texts = names.select(F.lit(True).alias("asks"), F.col("name").alias("text")).union(
        candidates.select(F.lit(False), "candidate")).select("asks", "text", F.explode(pieces).alias("piece"))
    common = texts.groupBy("piece").agg(F.count("*").alias("common"))
    ordered = texts.join(common, "piece").groupBy("asks", "text").agg(F.sort_array(F.collect_list(F.struct("common", "piece"))).alias("found"))
    ordered = ordered.select("asks", "text", F.col("found.piece").alias("pieces"))
    size = F.size("pieces")
    ordered = ordered.withColumn("rare", F.slice("pieces", F.lit(1), size - F.ceil(size * min_similarity - 1e-9).cast("int") + 1))
    first = ordered.select("*", F.explode("rare").alias("piece"))
    asked = first.where("asks").select("piece", F.col("text").alias("name"), F.col("pieces").alias("own"), F.col("rare").alias("own_rare"))
    offered = first.where("not asks").select("piece", F.col("text").alias("candidate"), F.col("pieces").alias("other"), F.col("rare").alias("other_rare"))
    shared = F.size(F.array_intersect("own", "other"))
    return asked.join(offered, "piece").where(F.col("piece") == F.array_intersect("own_rare", "other_rare")[0]).select(
        "name", "candidate", (shared / (F.size("own") + F.size("other") - shared)).alias("similarity")).where(F.col("similarity") >= min_similarity)
