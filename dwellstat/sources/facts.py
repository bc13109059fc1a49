"""Current facts and the scans built on them.

Facts land once per delivery, and deliveries are repeated and revised. For
every vintage, geography and variable only the latest delivery counts: the one
with the greatest ``loaded_at``, ties broken by the greatest ``load_id``. Exact
copies within one delivery count once.

The reduction is a ``row_number() == 1`` filter over a window keyed on
``GEOID, variable, vintage``. Rows are dealt out by ``GEOID`` alone: the rows of a
geography, which repeat its name and codes, then lie side by side and compress to
less than half. They are sorted once, after the shuffle; steps per geography and
code that follow need neither another shuffle nor another sort. The number of tasks
follows the number of facts: shuffled facts take more than ten times their compressed
size in memory, so tasks merged by that size would sort more than they can hold.

Filters on columns that are fixed for a key (table, level, state, vintage,
variable) are applied *before* the reduction so that they reach the Parquet
scan. Filters on ``NAME`` or ``county_fips`` come after it, because a later
delivery may name a geography differently or leave its county out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellstat.functions.geography import trimmed_name
from dwellstat.functions.text import starts_with_any

FACT_KEY = ("GEOID", "variable", "vintage")
#: Facts that one task sorts, about 300 MB with all columns.
FACTS_PER_TASK = 1_000_000
#: How many times as many it sorts before the facts are dealt out over more tasks than Spark writes to directly.
MOST_TIMES = 6


def by_geography(facts: DataFrame) -> DataFrame:
    """The facts dealt out by ``GEOID``, over more tasks the more there are.

    They are counted first: whole landed tables from their file footers, a streamed batch by reading it once more.
    Up to ``spark.shuffle.sort.bypassMergeThreshold`` tasks, Spark writes rows to the file of their task as it reads
    them. For more it holds all rows of an input split, and landed facts compress so well that these are tens of
    millions. So tasks first get larger before there are more than that.
    """
    context = facts.sparkSession.sparkContext
    direct, count = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")), facts.count()
    tasks = max(min(count // FACTS_PER_TASK + 1, direct), count // (MOST_TIMES * FACTS_PER_TASK) + 1)
    return facts.repartition(max(context.defaultParallelism, tasks), "GEOID")


def current_facts(facts: DataFrame) -> DataFrame:
    """Latest delivery per vintage, GEOID and variable; all columns as landed."""
    return latest_deliveries(by_geography(facts))


def latest_deliveries(facts: DataFrame) -> DataFrame:
    """As :func:`current_facts`, for a narrow pick of facts: each task reduces its keys before the shuffle too."""
    w = Window.partitionBy(*FACT_KEY).orderBy(F.col("loaded_at").desc(), F.col("load_id").desc())
    return facts.withColumn("_latest", F.row_number().over(w)).where(F.col("_latest") == 1).drop("_latest")


def scan_survey_table(facts: DataFrame, table_id: str, vintage: int, geo_level: str, state_fips: str,
                      county_fips: str | None = None) -> DataFrame:
    """Current long facts of one table, vintage and level within a state (and county)."""
    cond = ((F.col("table_id") == table_id) & (F.col("vintage") == vintage) & (F.col("geo_level") == geo_level)
            & (F.col("state_fips") == state_fips))
    current = current_facts(facts.where(cond))
    if county_fips is not None:
        # A later delivery may leave the county code out, so it is tested on the current row only.
        current = current.where(F.col("county_fips") == county_fips)
    return current.select("GEOID", "NAME", "variable", "estimate", "moe")


def scan_multi_vintage(facts: DataFrame, table_id: str, geo_level: str, last_vintage: int,
                       span: int = 5) -> DataFrame:
    """Current facts of one table and level for the ``span`` vintages ending at ``last_vintage``."""
    cond = ((F.col("table_id") == table_id) & (F.col("geo_level") == geo_level)
            & F.col("vintage").between(last_vintage - span + 1, last_vintage))
    return current_facts(facts.where(cond)).select(
        F.col("vintage").cast("string").alias("year"), "GEOID", "NAME", "variable", "estimate", "moe")


def place_selection(prefixes: Sequence[str] | None):
    """Row test for county rows and the places whose trimmed name starts with a prefix.

    An empty or missing prefix list keeps every place.
    """
    level = F.col("geo_level")
    if not prefixes:
        return level.isin("county", "place")
    return (level == "county") | ((level == "place") & starts_with_any(trimmed_name("NAME"), prefixes))


def union_geo_levels(facts: DataFrame, table_id: str, prefixes: Sequence[str] | None) -> DataFrame:
    """Current county facts of a table stacked with those of the selected places."""
    current = current_facts(facts.where((F.col("table_id") == table_id)
                                        & F.col("geo_level").isin("county", "place")))
    return current.where(place_selection(prefixes)).select(
        "vintage", "GEOID", "NAME", "variable", "estimate", "geo_level")


def filter_place_prefix(facts: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Distinct places (GEOID, trimmed NAME) whose name starts with one of the prefixes."""
    places = facts.where(F.col("geo_level") == "place").select("GEOID", trimmed_name("NAME").alias("NAME"))
    return places.where(starts_with_any(F.col("NAME"), prefixes)).distinct()


# Reference SQL (DuckDB dialect) over the landed tables, used to test the scans.
CURRENT_FACTS_CTE = """current_facts AS (
    SELECT * EXCLUDE (_latest) FROM (
        SELECT *, row_number() OVER (PARTITION BY vintage, GEOID, variable
                                     ORDER BY loaded_at DESC, load_id DESC) AS _latest
        FROM survey_facts)
    WHERE _latest = 1)"""

CURRENT_FACTS_SQL = "WITH " + CURRENT_FACTS_CTE + """
SELECT GEOID, NAME, variable, estimate, moe, vintage, table_id, geo_level, state_fips, county_fips, load_id, loaded_at
FROM current_facts"""

SCAN_SURVEY_TABLE_DP04_2023_TRACT_07_114_SQL = "WITH " + CURRENT_FACTS_CTE + """
SELECT GEOID, NAME, variable, estimate, moe FROM current_facts
WHERE table_id = 'DP04' AND vintage = 2023 AND geo_level = 'tract' AND state_fips = '07' AND county_fips = '114'"""

SCAN_MULTI_VINTAGE_S1811_COUNTY_2023_SQL = "WITH " + CURRENT_FACTS_CTE + """
SELECT CAST(vintage AS VARCHAR) AS year, GEOID, NAME, variable, estimate, moe FROM current_facts
WHERE table_id = 'S1811' AND geo_level = 'county' AND vintage BETWEEN 2019 AND 2023"""

UNION_GEO_LEVELS_DP04_SQL = "WITH " + CURRENT_FACTS_CTE + """
SELECT vintage, GEOID, NAME, variable, estimate, geo_level FROM current_facts
WHERE table_id = 'DP04' AND (geo_level = 'county' OR (geo_level = 'place'
      AND (starts_with(trim(NAME), 'Marlow city') OR starts_with(trim(NAME), 'Quenby town'))))"""

FILTER_PLACE_PREFIX_SQL = """
SELECT DISTINCT GEOID, trim(NAME) AS NAME FROM survey_facts
WHERE geo_level = 'place' AND (starts_with(trim(NAME), 'Marlow city') OR starts_with(trim(NAME), 'Quenby town'))"""
