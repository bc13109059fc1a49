"""Long-form views of the indicators and of what changes in them.

* :func:`indicators_by_geoid` holds all indicators in one table keyed by
  geography code, for maps and joins.
* :func:`review_changes` lists what the next publish would add to or revise in
  the published histories.
* :func:`published_changes` lists what two published versions differ in.
* :func:`significant_changes` finds estimates that moved by more than their
  sampling error between two periods that share no year.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellstat import schemas
from dwellstat.plans.indicators import COST_BURDEN_BY_TENURE_SQL, INCOME_BY_TENURE_SQL, INDICATORS, MEDIAN_HOME_VALUE_SQL
from dwellstat.plans.indicators import MEDIAN_HOME_VALUE_TRACT_SQL, OWNER_VALUE_DISTRIBUTION_SQL, any_of, labelled_scan
from dwellstat.plans.refresh import shared_scan
from dwellstat.sinks.publish import committed_versions, row_changes
from dwellstat.sources.facts import CURRENT_FACTS_CTE, current_facts
from dwellstat.sources.history import conform

GEOGRAPHY_COLUMNS, PERIOD_COLUMNS = ("Geography", "Tract"), ("Year", "Years")
#: Years that one estimate covers; vintages this far apart share no year.
PERIOD_YEARS = 5
#: A 90 percent margin of error is this many standard errors; a larger change is significant at that level.
Z_90 = 1.645


def _texts_and_measures(indicator: str) -> tuple[list[str], list[str]]:
    fields = schemas.INDICATOR_SCHEMAS[indicator].fields
    return ([f.name for f in fields if f.dataType == T.StringType()], [f.name for f in fields if f.dataType == T.DoubleType()])


def _joined(columns: list[str]) -> Column:
    """Texts joined with ``|``; a NULL counts as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in columns])


def _per_measure(measures: list[str]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))


def indicators_by_geoid(facts: DataFrame, labels: DataFrame, states: DataFrame) -> DataFrame:
    """Every number of every indicator as one row; sums never mix two geography codes.

    The facts are read and reduced once; what the indicators use of them is checkpointed for all fourteen.
    """
    specs = INDICATORS.values()
    scan = shared_scan(labelled_scan(facts, labels, states, any_of(s.scope() for s in specs), rule=any_of(s.rule() for s in specs), shared=True),
                       dry_run=False)
    parts = []
    for spec in specs:
        texts, measures = _texts_and_measures(spec.name)
        geography = next(c for c in texts if c in GEOGRAPHY_COLUMNS)
        period = next(c for c in texts if c in PERIOD_COLUMNS)
        others = [c for c in texts if c not in (geography, period, "GEOID")]
        parts.append(spec.rows(scan, keep_geoid=True).select(
            F.lit(spec.name).alias("indicator"), "GEOID", F.col(geography).alias("Geography"), F.col(period).alias("period"),
            _joined(others).alias("category"), _per_measure(measures).alias("_m"),
        ).select("indicator", "GEOID", "Geography", "period", "category", "_m.measure", "_m.value"))
    return reduce(DataFrame.unionByName, parts)


def review_changes(new: dict[str, DataFrame], history: dict[str, DataFrame]) -> DataFrame:
    """Figures of the new indicator rows that their history lacks, with the distinct values of both sides.

    An item is the text columns of a row. NULL is a value like any other. Copies
    collapse in the first aggregation, before values are gathered per item.
    """
    sides = []
    for name in new:
        texts, measures = _texts_and_measures(name)
        for rows, is_new in ((new[name], True), (history[name], False)):
            sides.append(rows.select(F.lit(name).alias("indicator"), _joined(texts).alias("item"), _per_measure(measures).alias("_m"),
                                     F.lit(is_new).alias("_new")))
    values = reduce(DataFrame.unionByName, sides).groupBy("indicator", "item", "_m.measure", "_m.value").agg(
        F.bool_or("_new").alias("_in_new"), F.bool_or(~F.col("_new")).alias("_in_old"))

    def gathered(side: str) -> Column:
        """Ascending, NULL last; wrapped while gathering, which would skip NULL."""
        kept = F.collect_list(F.when(F.col(side), F.struct("value")))
        return F.array_sort(F.transform(kept, lambda v: v["value"]))

    items = values.groupBy("indicator", "item", "measure").agg(
        F.bool_or(F.col("_in_new") & ~F.col("_in_old")).alias("_changed"), F.bool_or("_in_old").alias("_known"),
        gathered("_in_new").alias("new_values"), gathered("_in_old").alias("old_values"))
    return items.where("_changed").select(
        "indicator", "item", "measure", F.when(F.col("_known"), "revised").otherwise("added").alias("change"), "new_values", "old_values")


def published_changes(spark: SparkSession, root: str, name: str, earlier: str | None = None, later: str | None = None) -> DataFrame:
    """Rows added to and removed from a published indicator between two of its kept versions: ``indicator, texts, numbers, copies``.

    Versions are the paths that :func:`dwellstat.sinks.publish.committed_versions`
    lists; the last two by default. Adding ``copies`` of each row to the earlier
    version gives the later one.
    """
    versions = committed_versions(spark, root, name)
    schema, (texts, measures) = schemas.INDICATOR_SCHEMAS[name], _texts_and_measures(name)
    if later is None and not versions or earlier is None and len(versions) < 2:
        raise ValueError(f"{name} has no two versions under {root}")
    sides = [conform(spark.read.parquet(path), schema) for path in (earlier or versions[-2], later or versions[-1])]
    return row_changes(*sides).select(F.lit(name).alias("indicator"), F.array(*texts).alias("texts"), F.array(*measures).alias("numbers"), "copies")


def significant_changes(facts: DataFrame) -> DataFrame:
    """Current estimates that differ from those five vintages earlier by more than the sampling error.

    The earlier fact is looked up in a window over the few vintages of a
    geography and code, so the facts are not joined with themselves. Missing or
    infinite numbers, and pairs without any margin of error, give no row.
    """
    current = current_facts(facts.select("vintage", "GEOID", "variable", "estimate", "moe", "loaded_at", "load_id"))
    earlier = Window.partitionBy("GEOID", "variable").orderBy("vintage").rangeBetween(-PERIOD_YEARS, -PERIOD_YEARS)
    pairs = current.select("vintage", "GEOID", "variable", "estimate", "moe", F.first(F.struct("estimate", "moe")).over(earlier).alias("base"))
    numbers = [F.col(c) for c in ("estimate", "moe", "base.estimate", "base.moe")]
    finite = reduce(Column.__and__, [F.abs(n) < float("inf") for n in numbers])

    def variance(moe: str) -> Column:
        return F.pow(F.col(moe) / Z_90, F.lit(2))

    error = F.sqrt(variance("moe") + variance("base.moe"))
    change = F.col("estimate") - F.col("base.estimate")
    return pairs.where(finite).select(
        "vintage", "GEOID", "variable", F.col("base.estimate").alias("base_estimate"), "estimate", change.alias("change"),
        F.try_divide(change, error).alias("z")).where(F.abs("z") > Z_90)


# Reference SQL (DuckDB dialect) over the landed tables.
SIGNIFICANT_CHANGES_SQL = "WITH " + CURRENT_FACTS_CTE + """
SELECT * FROM (
    SELECT c.vintage, c.GEOID, c.variable, b.estimate AS base_estimate, c.estimate, c.estimate - b.estimate AS change,
           (c.estimate - b.estimate) / sqrt(pow(c.moe / 1.645, 2) + pow(b.moe / 1.645, 2)) AS z
    FROM current_facts c JOIN current_facts b ON b.GEOID = c.GEOID AND b.variable = c.variable AND b.vintage = c.vintage - 5
    WHERE isfinite(c.estimate) AND isfinite(b.estimate) AND isfinite(c.moe) AND isfinite(b.moe) AND (c.moe != 0 OR b.moe != 0))
WHERE abs(z) > 1.645"""


def _sides_sql(indicator: str, sql: str, history_table: str) -> str:
    texts, measures = _texts_and_measures(indicator)
    item = " || '|' || ".join(f"coalesce({c}, '')" for c in texts)
    return "\nUNION ALL\n".join(
        f"SELECT '{indicator}' AS indicator, {item} AS item, '{m}' AS measure, {m} AS value, {is_new} AS is_new FROM ({rows}) AS r"
        for m in measures for rows, is_new in ((sql, "true"), (f"SELECT * FROM {history_table}", "false")))


REVIEW_CHANGES_SQL = "WITH sides AS (" + "\nUNION ALL\n".join(_sides_sql(*part) for part in [
    ("income_by_tenure", INCOME_BY_TENURE_SQL, "hist_income_tenure"),
    ("median_home_value", MEDIAN_HOME_VALUE_SQL, "hist_home_value"),
    ("median_home_value_tract", MEDIAN_HOME_VALUE_TRACT_SQL, "hist_home_value_tract"),
    ("owner_value_distribution", OWNER_VALUE_DISTRIBUTION_SQL, "hist_value_distribution"),
    ("cost_burden_by_tenure", COST_BURDEN_BY_TENURE_SQL, "hist_tenure_burden"),
]) + """),
lacking AS (
    SELECT DISTINCT indicator, item, measure FROM (
        SELECT indicator, item, measure, value FROM sides WHERE is_new
        EXCEPT SELECT indicator, item, measure, value FROM sides WHERE NOT is_new))
SELECT indicator, item, measure, CASE WHEN bool_or(NOT is_new) THEN 'revised' ELSE 'added' END AS change,
       coalesce(list(DISTINCT value ORDER BY value) FILTER (is_new AND value IS NOT NULL), [])
           || CASE WHEN bool_or(is_new AND value IS NULL) THEN [NULL::DOUBLE] ELSE [] END AS new_values,
       coalesce(list(DISTINCT value ORDER BY value) FILTER (NOT is_new AND value IS NOT NULL), [])
           || CASE WHEN bool_or(NOT is_new AND value IS NULL) THEN [NULL::DOUBLE] ELSE [] END AS old_values
FROM sides JOIN lacking USING (indicator, item, measure)
GROUP BY indicator, item, measure"""
