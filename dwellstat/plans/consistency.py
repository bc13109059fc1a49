"""Checks of the figures against one another.

* :func:`totals_against_parts` compares every total with the sum of its parts.
  The tree of totals comes from the ``!!`` levels of the labels.
* :func:`level_breaks` finds the releases in which a series moves to another
  level by more than its sampling error explains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat import schemas
from dwellstat.plans.changes import Z_90
from dwellstat.sources.facts import CURRENT_FACTS_CTE, current_facts

FACT_COLUMNS = ["vintage", "GEOID", "variable", "estimate", "moe", "loaded_at", "load_id"]
#: The least gain of a cut; for a steady series, the gain follows a chi-squared distribution with one degree of freedom.
MIN_GAIN = 15.0
MIN_STRETCH = 3


def total_groups(labels: DataFrame) -> DataFrame:
    """``vintage, variable, own, parent, n_parts``: the place of each code in the tree of labels.

    Codes with one label share a group, named after the first of them in
    ``own``. ``parent`` is the group of the nearest label above, and ``n_parts``
    counts the codes below the own group. Medians are no sums and left out.
    """
    codes = labels.where(~F.col("label").contains("Median")).select(
        "vintage", "variable", F.substring_index("variable", "_", 1).alias("table_id"), "label").distinct()
    groups = codes.groupBy("vintage", "table_id", "label").agg(F.min("variable").alias("own"))
    depth = F.size(F.split("label", "!!"))
    above = codes.where(F.col("label").contains("!!")).select(
        "vintage", "table_id", "variable", F.explode(F.sequence(F.lit(1), depth - 1)).alias("level"), "label")
    above = above.withColumn("label", F.expr("substring_index(label, '!!', level)"))
    parents = above.join(groups, ["vintage", "table_id", "label"]).groupBy("vintage", "variable").agg(F.max_by("own", "level").alias("parent"))
    parts = parents.groupBy("vintage", F.col("parent").alias("own")).agg(F.count("*").alias("n_parts"))
    return codes.join(groups, ["vintage", "table_id", "label"]).join(parents, ["vintage", "variable"], "left").join(
        parts, ["vintage", "own"], "left").select("vintage", "variable", "own", "parent", "n_parts")


def totals_against_parts(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Every total with the sum of its parts, and whether they agree within their combined margin of error.

    A total counts only if it and all parts in the dictionary have an estimate
    and a margin. Each fact goes into one aggregation twice, as a part of the
    group above and as a total of its own, so facts are never joined with facts.
    """
    current = current_facts(facts.select(*FACT_COLUMNS)).where("estimate is not null and moe is not null")
    placed = current.join(total_groups(labels), ["vintage", "variable"]).where("parent is not null or n_parts is not null")
    roles = F.explode(F.array(F.struct(F.col("parent").alias("group"), F.lit(True).alias("is_part")),
                              F.struct(F.when(F.col("n_parts").isNotNull(), F.col("own")).alias("group"), F.lit(False).alias("is_part")))).alias("role")
    part = F.col("role.is_part")
    sums = placed.select("*", roles).where("role.group is not null").groupBy("vintage", "GEOID", "role.group").agg(
        F.count_if(part).alias("parts"), F.sum(F.when(part, F.col("estimate").cast(schemas.SUM_DECIMAL))).cast("double").alias("parts_sum"),
        F.sum(F.when(part, F.col("moe") * F.col("moe"))).alias("variance"),
        F.collect_list(F.when(~part, F.struct("variable", "estimate", "moe", "n_parts"))).alias("totals"))
    margin = F.sqrt(F.col("variance") + F.col("t.moe") * F.col("t.moe"))
    return sums.select("*", F.explode("totals").alias("t")).where("parts = t.n_parts").select(
        "vintage", "GEOID", "t.variable", "parts", F.col("t.estimate").alias("total"), "parts_sum", margin.alias("margin"),
        (F.abs(F.col("t.estimate") - F.col("parts_sum")) <= margin).alias("agrees"))


def level_breaks(facts: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """``GEOID, variable, vintage, before, after, gain`` of every cut between two levels of a series.

    A series is cut where this lowers the weighted squared distance from the mean
    most, if it does so by more than ``min_gain``, and both parts are treated
    alike. Parts have at least three facts. A fact weighs by its margin of error;
    those without an estimate or with no margin are left out.
    """
    current = current_facts(facts.select(*FACT_COLUMNS)).where("estimate is not null and moe != 0")
    series = current.groupBy("GEOID", "variable").agg(F.sort_array(F.collect_list(F.struct("vintage", "estimate", "moe"))).alias("facts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            geoids, variables, series = batch.columns
            vintages, estimates, moes = series.flatten().flatten()
            of, at, *figures = _cuts(series.value_lengths().to_numpy(), estimates.to_numpy(), moes.to_numpy(), min_gain)
            yield pa.RecordBatch.from_arrays([geoids.take(of), variables.take(of), vintages.take(at), *figures], BREAKS)

    return series.where(F.size("facts") >= 2 * MIN_STRETCH).mapInArrow(
        cut, "GEOID string, variable string, vintage int, before double, after double, gain double")


BREAKS = ["GEOID", "variable", "vintage", "before", "after", "gain"]


def _cuts(lengths: np.ndarray, estimates: np.ndarray, moes: np.ndarray, min_gain: float) -> list[pa.Array]:
    """Series, first fact after the cut, both means and gain of every cut, for many series at once.

    The series lie one after the other. Stretches of the same length are cut
    together, then the parts that this leaves, until no cut gains enough.
    """
    with np.errstate(all="ignore"):  # infinite numbers give no gain to compare
        weights = (Z_90 / moes) ** 2
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0), np.empty(0))]
        stretches = [(np.arange(len(lengths)), np.cumsum(lengths) - lengths, lengths)]
        while stretches:
            series, starts, lengths = map(np.concatenate, zip(*stretches))
            stretches = []
            for length in np.unique(lengths[lengths >= 2 * MIN_STRETCH]):
                own, start = series[lengths == length], starts[lengths == length]
                facts = start[:, None] + np.arange(length)
                weight, total = np.cumsum(weights[facts], axis=1), np.cumsum(weights[facts] * estimates[facts], axis=1)
                inner = slice(MIN_STRETCH - 1, length - MIN_STRETCH)
                left, right = weight[:, inner], weight[:, -1:] - weight[:, inner]
                before, after = total[:, inner] / left, (total[:, -1:] - total[:, inner]) / right
                gain = left * right / weight[:, -1:] * (before - after) ** 2
                best = np.fmax.reduce(gain, axis=1)
                cut = np.flatnonzero(best > min_gain)
                chosen = np.argmax(gain[cut] >= best[cut, None] * (1 - 1e-12), axis=1)
                own, start, size = own[cut], start[cut], chosen + MIN_STRETCH
                found.append((own, start + size, before[cut, chosen], after[cut, chosen], gain[cut, chosen]))
                stretches += [(own, start, size), (own, start + size, length - size)]
    return [pa.array(np.concatenate(column)) for column in zip(*found)]


# Reference SQL (DuckDB dialect) over the landed tables.
TOTALS_AGAINST_PARTS_SQL = "WITH " + CURRENT_FACTS_CTE + """,
codes AS (SELECT vintage, variable, split_part(variable, '_', 1) AS tab, label FROM variable_labels WHERE NOT contains(label, 'Median')),
above AS (
    SELECT c.vintage, c.variable, max(length(p.label)) AS depth
    FROM codes c JOIN codes p ON p.vintage = c.vintage AND p.tab = c.tab AND starts_with(c.label, p.label || '!!')
    GROUP BY c.vintage, c.variable),
edges AS (
    SELECT c.vintage, p.variable AS total, c.variable AS part
    FROM codes c JOIN above a ON a.vintage = c.vintage AND a.variable = c.variable
    JOIN codes p ON p.vintage = c.vintage AND p.tab = c.tab AND starts_with(c.label, p.label || '!!') AND length(p.label) = a.depth),
sizes AS (SELECT vintage, total, count(*) AS parts FROM edges GROUP BY vintage, total),
good AS (SELECT * FROM current_facts WHERE estimate IS NOT NULL AND moe IS NOT NULL)
SELECT t.vintage, t.GEOID, t.variable, s.parts, t.estimate AS total, CAST(sum(CAST(p.estimate AS DECIMAL(18,6))) AS DOUBLE) AS parts_sum,
       sqrt(sum(p.moe * p.moe) + t.moe * t.moe) AS margin,
       abs(t.estimate - CAST(sum(CAST(p.estimate AS DECIMAL(18,6))) AS DOUBLE)) <= sqrt(sum(p.moe * p.moe) + t.moe * t.moe) AS agrees
FROM good t JOIN sizes s ON s.vintage = t.vintage AND s.total = t.variable
JOIN edges e ON e.vintage = t.vintage AND e.total = t.variable
JOIN good p ON p.vintage = t.vintage AND p.GEOID = t.GEOID AND p.variable = e.part
GROUP BY t.vintage, t.GEOID, t.variable, t.estimate, t.moe, s.parts HAVING count(*) = s.parts"""
