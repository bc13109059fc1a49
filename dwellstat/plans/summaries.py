"""Views of the landed facts that feed maps, legends and monitoring.

All of them aggregate with partial (map-side) aggregation, so a hot state or
table with a large share of the rows sends one partial row per task through
the shuffle rather than its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat import schemas
from dwellstat.functions.geography import place_name, short_name, tract_name, trimmed_name
from dwellstat.operators.aggregate import sum_skip_nulls
from dwellstat.plans.indicators import cost_burden_group
from dwellstat.sources.dictionary import attach_labels
from dwellstat.sources.facts import CURRENT_FACTS_CTE, current_facts

# Rank accuracy of the approximate quantiles: the returned value's rank is within n / accuracy of the exact one.
QUANTILE_ACCURACY = 10_000
# log2 of the sketch size behind the approximate distinct geography counts (about 0.8% relative error).
GEOGRAPHY_SKETCH_LG_K = 14


def label_facts(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Every current fact with the label and concept of its own vintage (NULL when unknown)."""
    cur = current_facts(facts.select("GEOID", "NAME", "variable", "estimate", "vintage", "table_id", "geo_level",
                                     "load_id", "loaded_at"))
    return attach_labels(cur, labels).select("vintage", "GEOID", "NAME", "variable", "estimate", "table_id",
                                             "geo_level", "label", "concept")


def clean_geography_names(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Short, place and tract display names of every landed geography and trimmed name."""
    geos = facts.select("GEOID", trimmed_name("NAME").alias("NAME"), "geo_level", "state_fips").distinct()
    named = geos.join(states, on="state_fips", how="left")
    name, sname, abbr = F.col("NAME"), F.col("state_name"), F.col("state_abbr")
    return named.select(
        "GEOID", "NAME", "geo_level",
        short_name(name, sname, abbr).alias("short_name"),
        place_name(name, sname, abbr).alias("place_name"),
        F.when(F.col("geo_level") == "tract", tract_name(name)).alias("tract_name"),
    )


def code_group_lookup(spark: SparkSession) -> DataFrame:
    """The cost burden code groups as a small table: ``label``, ``position``, ``variables`` (a list)."""
    rows = [(label, pos, codes) for pos, (label, codes) in enumerate(schemas.COST_BURDEN_GROUPS, start=1)]
    return spark.createDataFrame(rows, "label string, position int, variables array<string>")


def classify_by_lookup(codes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Group of each code through the flattened lookup; the first listed group wins, NULL when none.

    Equivalent to :func:`dwellstat.plans.indicators.cost_burden_group`, for
    lookups kept as data rather than code.
    """
    flat = lookup.select("label", "position", F.explode("variables").alias("variable"))
    first = flat.groupBy("variable").agg(F.min_by("label", "position").alias("population"))
    return codes.join(first, on="variable", how="left")


def classify_variables(facts: DataFrame) -> DataFrame:
    """Every DP04 code seen in the facts with its cost burden population group, or NULL."""
    codes = facts.where(F.col("table_id") == "DP04").select("variable").distinct()
    return codes.select("variable", cost_burden_group(F.col("variable")).alias("population"))


def pair_count_percent(facts: DataFrame) -> DataFrame:
    """Each DP04 count folded with its percent twin (code + ``P``) per geography and vintage."""
    cur = current_facts(facts.where(F.col("table_id") == "DP04").select(
        "GEOID", "variable", "estimate", "vintage", "load_id", "loaded_at"))
    code = F.col("variable")
    is_pct = code.endswith("P")
    stem = F.when(is_pct, F.expr("substring(variable, 1, length(variable) - 1)")).otherwise(code)
    return cur.groupBy("vintage", "GEOID", stem.alias("stem")).agg(
        F.max(F.when(~is_pct, F.col("estimate"))).alias("count"),
        F.max(F.when(is_pct, F.col("estimate"))).alias("percent"),
    )


def state_total_housing_units(facts: DataFrame, states: DataFrame) -> DataFrame:
    """County housing unit totals (B25001_001) summed to states per vintage, NULLs skipped."""
    cur = current_facts(facts.where((F.col("variable") == "B25001_001") & (F.col("geo_level") == "county")).select(
        "GEOID", "variable", "estimate", "vintage", "state_fips", "load_id", "loaded_at"))
    totals = cur.groupBy("state_fips", "vintage").agg(
        F.count(F.lit(1)).alias("counties"),
        sum_skip_nulls("estimate").alias("total_units"),
        F.count_if(F.col("estimate").isNull()).alias("null_counties"),
    )
    abbr = states.select("state_fips", "state_abbr")
    return totals.join(abbr, on="state_fips", how="left").select(
        "state_fips", "vintage", "state_abbr", "counties", "total_units", "null_counties")


def latest_vintage_by_geography(facts: DataFrame) -> DataFrame:
    """Newest and oldest vintage with landed facts per geography and table."""
    return facts.groupBy("GEOID", "table_id").agg(
        F.max("vintage").alias("latest_vintage"),
        F.min("vintage").alias("first_vintage"),
        F.count_distinct("vintage").alias("vintages"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def approx_geographies_per_table(facts: DataFrame) -> DataFrame:
    """Distinct geographies per table, vintage and level from a mergeable HLL sketch.

    Small counts stay exact: the sketch keeps a list of hashed coupons until it
    fills, so counts under a few hundred come out as integers.
    """
    return facts.groupBy("table_id", "vintage", "geo_level").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("GEOID", GEOGRAPHY_SKETCH_LG_K)).cast("double").alias(
            "approx_geographies"),
        F.count(F.lit(1)).alias("rows"),
    )


def tract_home_value_quantiles(facts: DataFrame) -> DataFrame:
    """Approximate quartiles of tract median home values per county and vintage (actual tract values)."""
    cur = current_facts(facts.where((F.col("variable") == "DP04_0089") & (F.col("geo_level") == "tract")).select(
        "GEOID", "variable", "estimate", "vintage", "state_fips", "county_fips", "load_id", "loaded_at"))
    valued = cur.where(F.col("estimate").isNotNull())
    q = F.percentile_approx("estimate", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    grouped = valued.groupBy("state_fips", "county_fips", "vintage").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return grouped.select("state_fips", "county_fips", "vintage", "n", F.col("_q")[0].alias("q25"),
                          F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


# Reference SQL (DuckDB dialect) for the views with one exact answer.
CLEAN_GEOGRAPHY_NAMES_SQL = """
WITH geos AS (SELECT DISTINCT GEOID, trim(NAME) AS NAME, geo_level, state_fips FROM survey_facts),
headed AS (
    SELECT g.*, s.state_abbr,
           CASE WHEN suffix(g.NAME, ', ' || s.state_name)
                THEN left(g.NAME, length(g.NAME) - length(s.state_name) - 2) END AS head
    FROM geos g LEFT JOIN state_codes s ON s.state_fips = g.state_fips)
SELECT GEOID, NAME, geo_level,
       CASE WHEN head IS NULL THEN NAME ELSE head || ', ' || state_abbr END AS short_name,
       CASE WHEN head IS NULL THEN NAME
            WHEN suffix(head, ' city') OR suffix(head, ' town') THEN left(head, length(head) - 5) || ', ' || state_abbr
            ELSE head || ', ' || state_abbr END AS place_name,
       CASE WHEN geo_level = 'tract' THEN split_part(NAME, ', ', 1) END AS tract_name
FROM headed"""

CLASSIFY_VARIABLES_SQL = """
SELECT variable,
       CASE WHEN variable IN ('DP04_0141P', 'DP04_0142P') THEN 'Renters'
            WHEN variable IN ('DP04_0114P', 'DP04_0115P') THEN 'Owners with a Mortgage'
            WHEN variable IN ('DP04_0123P', 'DP04_0124P') THEN 'Owners without a Mortgage' END AS population
FROM (SELECT DISTINCT variable FROM survey_facts WHERE table_id = 'DP04')"""

PAIR_COUNT_PERCENT_SQL = "WITH " + CURRENT_FACTS_CTE + """
SELECT vintage, GEOID, stem,
       max(CASE WHEN NOT is_pct THEN estimate END) AS count,
       max(CASE WHEN is_pct THEN estimate END) AS percent
FROM (SELECT *, suffix(variable, 'P') AS is_pct,
             CASE WHEN suffix(variable, 'P') THEN left(variable, length(variable) - 1) ELSE variable END AS stem
      FROM current_facts WHERE table_id = 'DP04')
GROUP BY vintage, GEOID, stem"""

STATE_TOTAL_HOUSING_UNITS_SQL = "WITH " + CURRENT_FACTS_CTE + """
SELECT t.state_fips, t.vintage, s.state_abbr, t.counties, t.total_units, t.null_counties
FROM (SELECT state_fips, vintage, count(*) AS counties,
             CAST(COALESCE(sum(CAST(estimate AS DECIMAL(18,6))), 0) AS DOUBLE) AS total_units,
             count(*) FILTER (WHERE estimate IS NULL) AS null_counties
      FROM current_facts WHERE variable = 'B25001_001' AND geo_level = 'county'
      GROUP BY state_fips, vintage) t
LEFT JOIN state_codes s ON s.state_fips = t.state_fips"""

LATEST_VINTAGE_BY_GEOGRAPHY_SQL = """
SELECT GEOID, table_id, max(vintage) AS latest_vintage, min(vintage) AS first_vintage,
       count(DISTINCT vintage) AS vintages, max(loaded_at) AS last_loaded_at
FROM survey_facts GROUP BY GEOID, table_id"""

EXACT_GEOGRAPHIES_PER_TABLE_SQL = """
SELECT table_id, vintage, geo_level, CAST(count(DISTINCT GEOID) AS DOUBLE) AS approx_geographies, count(*) AS rows
FROM survey_facts GROUP BY table_id, vintage, geo_level"""
