"""Data-quality reports over landed facts, the dictionary and published history.

Label rules break silently when the source changes: a code the dictionary does
not know, a label reworded between vintages or a band outside its list all make
indicator rows vanish or turn NULL. These reports surface such cases before a
refresh is published.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellstat import schemas
from dwellstat.functions.geography import place_name, trimmed_name
from dwellstat.functions.text import in_set
from dwellstat.plans.indicators import (
    INDICATORS, LABELLED_FACTS_CTE, Indicator, any_of, burden_bracket_text, income_band_text, value_band_text,
)
from dwellstat.sources.dictionary import attach_labels
from dwellstat.sources.facts import by_geography, current_facts


def _distinct_with_null(c: Column) -> Column:
    """Distinct values of a column, NULL counting as one value of its own."""
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def unknown_variable_codes(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Landed codes missing from the dictionary of their own vintage."""
    known = labels.select("vintage", "variable")
    unknown = facts.select("vintage", "table_id", "variable", "GEOID").join(known, on=["vintage", "variable"],
                                                                             how="left_anti")
    return unknown.groupBy("vintage", "table_id", "variable").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("GEOID").alias("geographies"))


def dictionary_label_drift(labels: DataFrame) -> DataFrame:
    """Codes whose label text differs from the one of the previous vintage having the code."""
    w = Window.partitionBy("variable").orderBy("vintage")
    seq = labels.select("variable", "vintage", "label").withColumns({
        "prev_vintage": F.lag("vintage").over(w),
        "prev_label": F.lag("label").over(w),
    })
    changed = seq.where(F.col("prev_vintage").isNotNull() & ~F.col("label").eqNullSafe(F.col("prev_label")))
    return changed.select("variable", "vintage", "prev_vintage", "label", "prev_label")


def delivery_profile(facts: DataFrame) -> DataFrame:
    """Volumes, missing values, deliveries, redeliveries and landing times per table, vintage and level.

    The facts are shuffled once, by geography, and sorted by code and delivery.
    A geography and code is redelivered where its second delivery begins. Counts
    per geography are then rolled up per table, vintage and level.
    """
    keys = ["table_id", "vintage", "geo_level"]
    landed = by_geography(facts.select(*keys, "GEOID", "variable", "load_id", "loaded_at", F.col("estimate").isNull().alias("_null")))
    pair = Window.partitionBy("GEOID", "variable", *keys).orderBy("load_id")
    second_begins = (F.dense_rank().over(pair) == 2) & (F.row_number().over(pair) == F.rank().over(pair))
    per_geography = landed.withColumn("_redelivered", second_begins).groupBy(*keys, "GEOID").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("_null").alias("_nulls"), F.count_if("_redelivered").alias("_redelivered"),
        F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last"))
    main = per_geography.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"), F.count("GEOID").alias("geographies"),
        F.sum("_nulls").alias("null_estimates"), F.sum("_redelivered").alias("redelivered"),
        F.min("_first").alias("first_loaded_at"), F.max("_last").alias("last_loaded_at"))
    deliveries = facts.select(*keys, "load_id").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("deliveries"))
    return main.join(deliveries, on=keys).select(*keys, "rows", "geographies", "deliveries", "null_estimates",
                                                 "redelivered", "first_loaded_at", "last_loaded_at")


def delivery_order(loaded_at: Column, load_id: Column) -> Column:
    """Delivery order (landing time, then delivery id) as one exact ``decimal(38,0)``.

    ``micros * 2^64 + (load_id + 2^63)`` keeps the order of the pair, and a
    fixed-width ordering lets ``min_by``/``max_by`` run in a hash aggregate
    instead of a sort-based one.
    """
    d = "decimal(38,0)"
    return (F.unix_micros(loaded_at).cast(d) * F.lit(Decimal(2 ** 64)).cast(d)
            + (load_id.cast(d) + F.lit(Decimal(2 ** 63)).cast(d)))


def revised_estimates(facts: DataFrame) -> DataFrame:
    """Keys whose deliveries disagree on the estimate, with the first and latest values.

    The facts are shuffled once, by geography. Keys whose rows all hold the same
    estimate are dropped first; the others are reduced to one row per delivery and
    then compared, all within the same partition.
    """
    landed = by_geography(facts.select("vintage", "GEOID", "variable", "load_id", "loaded_at", "estimate"))
    key = Window.partitionBy("GEOID", "variable", "vintage")
    known = F.count("estimate").over(key)
    differs = (F.min("estimate").over(key) < F.max("estimate").over(key)) | ((known > 0) & (known < F.count(F.lit(1)).over(key)))
    per_delivery = landed.withColumn("_differs", differs).where("_differs").groupBy("vintage", "GEOID", "variable", "load_id").agg(
        F.max("loaded_at").alias("_at"), F.max("estimate").alias("_estimate"))
    order = delivery_order(F.col("_at"), F.col("load_id"))
    per_key = per_delivery.groupBy("vintage", "GEOID", "variable").agg(
        F.min_by("_estimate", order).alias("first_estimate"),
        F.max_by("_estimate", order).alias("latest_estimate"),
        F.count(F.lit(1)).alias("deliveries"),
        _distinct_with_null(F.col("_estimate")).alias("values"),
    )
    return per_key.where(F.col("values") > 1)


def history_revisions(history: DataFrame) -> DataFrame:
    """Published home values holding more than one value for the same geography and period."""
    per_key = history.groupBy("Geography", "Year").agg(
        _distinct_with_null(F.col("Home_Value")).cast("long").alias("values"),
        F.min("Home_Value").alias("min_value"),
        F.max("Home_Value").alias("max_value"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_key.where(F.col("values") > 1)


def geography_name_collisions(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Display names that distinct county or place GEOIDs share, so published rows would merge."""
    geos = facts.where(F.col("geo_level").isin("county", "place")).select(
        "GEOID", trimmed_name("NAME").alias("NAME"), "state_fips").distinct()
    named = geos.join(states, on="state_fips", how="left").select(
        place_name(F.col("NAME"), F.col("state_name"), F.col("state_abbr")).alias("Geography"), "GEOID")
    pairs = named.distinct()
    grouped = pairs.groupBy("Geography").agg(F.count(F.lit(1)).alias("geoids"),
                                             F.array_sort(F.collect_list("GEOID")).alias("geoid_list"))
    return grouped.where(F.col("geoids") > 1)


_BAND_CHECKS = [
    ("income_by_tenure", income_band_text, schemas.INCOME_BANDS),
    ("owner_value_distribution", value_band_text, schemas.VALUE_BANDS),
    ("cost_burden_by_income", burden_bracket_text, schemas.BURDEN_BANDS),
]


def _current_labelled(facts: DataFrame, labels: DataFrame, indicators: list[Indicator]) -> DataFrame:
    """Keys and labels of the current facts that feed any of the indicators, picked before the reduction."""
    keys = facts.select("GEOID", "NAME", "variable", "vintage", "table_id", "geo_level", "load_id", "loaded_at")
    scoped = keys.where(any_of(spec.scope() for spec in indicators))
    return current_facts(attach_labels(scoped, labels).where(any_of(spec.rule() for spec in indicators)))


def band_domain_check(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Band texts of the income, value and burden indicators that fall outside their band lists."""
    checked = [INDICATORS[name] for name, _, _ in _BAND_CHECKS]
    labelled = _current_labelled(facts, labels, checked)
    parts = []
    for name, band, bands in _BAND_CHECKS:
        rows = INDICATORS[name].picked(labelled).select(F.lit(name).alias("indicator"), band().alias("band"))
        parts.append(rows.where(~in_set(F.col("band"), bands)))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("indicator", "band").agg(F.count(F.lit(1)).alias("rows"))


def _dimension_key(dims: list[Column]) -> Column:
    """One text per combination of dimension values (NULL kept apart from every text)."""
    return F.concat_ws("\u001f", *[F.coalesce(d, F.lit("\u0000")) for d in dims])


def _tag_indicators(rows: DataFrame, membership: dict[str, Column]) -> DataFrame:
    """Each row once per indicator it feeds, with that indicator's dimension key, in one pass."""
    tags = F.array(*[F.when(cond, F.struct(F.lit(name).alias("indicator"),
                                           _dimension_key(INDICATORS[name].dims()).alias("dims")))
                     for name, cond in membership.items()])
    return rows.select("*", F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("_tag"))


def indicator_completeness(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows each geography and vintage yields per indicator against the rows its dictionary promises.

    ``expected_rows`` counts the distinct output rows (dimension values) the
    indicator's rules select from the dictionary of that vintage; ``rows``
    counts those present among the geography's current facts. A geography is
    complete when both agree. Facts are tagged with every indicator they feed
    and aggregated once; the promised counts (indicators times vintages rows)
    are broadcast.
    """
    labelled = _current_labelled(facts, labels, list(INDICATORS.values()))
    fact_tags = {name: spec.scope() & (spec.pick() if spec.pick else F.lit(True)) for name, spec in INDICATORS.items()}
    have = _tag_indicators(labelled, fact_tags).groupBy(
        F.col("_tag.indicator").alias("indicator"), "GEOID", "geo_level", "vintage").agg(
        F.count_distinct("_tag.dims").alias("rows"))

    def promised(spec) -> Column:
        cond = F.col("variable").startswith(spec.table_id + "_")
        if spec.codes:
            cond = cond & F.col("variable").isin(list(spec.codes))
        return cond & (spec.pick() if spec.pick else F.lit(True))

    dictionary = labels.select("vintage", "variable", "label")
    expected = _tag_indicators(dictionary, {name: promised(spec) for name, spec in INDICATORS.items()}).groupBy(
        F.col("_tag.indicator").alias("indicator"), "vintage").agg(F.count_distinct("_tag.dims").alias("expected_rows"))
    levels = F.create_map(*(part for name, spec in INDICATORS.items() for part in (
        F.lit(name), F.array(*map(F.lit, spec.levels)))))
    promises = expected.withColumn("geo_level", F.explode(levels[F.col("indicator")]))
    landed = facts.select("GEOID", "geo_level", "vintage").distinct()
    due = landed.join(promises, on=["vintage", "geo_level"])
    joined = due.join(have, on=["indicator", "GEOID", "geo_level", "vintage"], how="full")
    counts = {name: F.coalesce(name, F.lit(0)).cast("long") for name in ("expected_rows", "rows")}
    return joined.select("indicator", "GEOID", "geo_level", "vintage", *(count.alias(name) for name, count in counts.items()),
                         (counts["rows"] == counts["expected_rows"]).alias("complete"))


# Reference SQL (DuckDB dialect) for the reports with one exact answer.
UNKNOWN_VARIABLE_CODES_SQL = """
SELECT f.vintage, f.table_id, f.variable, count(*) AS fact_rows, count(DISTINCT f.GEOID) AS geographies
FROM survey_facts f
WHERE NOT EXISTS (SELECT 1 FROM variable_labels l WHERE l.vintage = f.vintage AND l.variable = f.variable)
GROUP BY f.vintage, f.table_id, f.variable"""

DICTIONARY_LABEL_DRIFT_SQL = """
SELECT variable, vintage, prev_vintage, label, prev_label FROM (
    SELECT variable, vintage, label,
           lag(vintage) OVER (PARTITION BY variable ORDER BY vintage) AS prev_vintage,
           lag(label) OVER (PARTITION BY variable ORDER BY vintage) AS prev_label
    FROM variable_labels)
WHERE prev_vintage IS NOT NULL AND label IS DISTINCT FROM prev_label"""

DELIVERY_PROFILE_SQL = """
WITH pairs AS (
    SELECT table_id, vintage, geo_level, count(*) AS redelivered FROM (
        SELECT table_id, vintage, geo_level, GEOID, variable FROM survey_facts
        GROUP BY ALL HAVING count(DISTINCT load_id) > 1)
    GROUP BY ALL)
SELECT m.table_id, m.vintage, m.geo_level, m.rows, m.geographies, m.deliveries, m.null_estimates,
       COALESCE(p.redelivered, 0) AS redelivered, m.first_loaded_at, m.last_loaded_at
FROM (SELECT table_id, vintage, geo_level, count(*) AS rows, count(DISTINCT GEOID) AS geographies,
             count(DISTINCT load_id) AS deliveries, count(*) FILTER (WHERE estimate IS NULL) AS null_estimates,
             min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM survey_facts GROUP BY ALL) m
LEFT JOIN pairs p USING (table_id, vintage, geo_level)"""

REVISED_ESTIMATES_SQL = """
WITH ranked AS (
    SELECT vintage, GEOID, variable, estimate, load_id,
           first_value(estimate) OVER (PARTITION BY vintage, GEOID, variable
               ORDER BY loaded_at, load_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_estimate,
           last_value(estimate) OVER (PARTITION BY vintage, GEOID, variable
               ORDER BY loaded_at, load_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS latest_estimate
    FROM survey_facts)
SELECT vintage, GEOID, variable, any_value(first_estimate) AS first_estimate,
       any_value(latest_estimate) AS latest_estimate, count(DISTINCT load_id) AS deliveries,
       count(DISTINCT estimate) + max(CASE WHEN estimate IS NULL THEN 1 ELSE 0 END) AS values
FROM ranked GROUP BY vintage, GEOID, variable
HAVING count(DISTINCT estimate) + max(CASE WHEN estimate IS NULL THEN 1 ELSE 0 END) > 1"""

HISTORY_REVISIONS_SQL = """
SELECT Geography, Year,
       count(DISTINCT Home_Value) + max(CASE WHEN Home_Value IS NULL THEN 1 ELSE 0 END) AS values,
       min(Home_Value) AS min_value, max(Home_Value) AS max_value, count(*) AS rows
FROM hist_home_value GROUP BY Geography, Year
HAVING count(DISTINCT Home_Value) + max(CASE WHEN Home_Value IS NULL THEN 1 ELSE 0 END) > 1"""

GEOGRAPHY_NAME_COLLISIONS_SQL = """
WITH geos AS (SELECT DISTINCT GEOID, trim(NAME) AS NAME, state_fips FROM survey_facts
              WHERE geo_level IN ('county', 'place')),
headed AS (
    SELECT g.GEOID, g.NAME, s.state_abbr,
           CASE WHEN suffix(g.NAME, ', ' || s.state_name)
                THEN left(g.NAME, length(g.NAME) - length(s.state_name) - 2) END AS head
    FROM geos g LEFT JOIN state_codes s ON s.state_fips = g.state_fips),
named AS (
    SELECT DISTINCT GEOID,
           CASE WHEN head IS NULL THEN NAME
                WHEN suffix(head, ' city') OR suffix(head, ' town')
                    THEN left(head, length(head) - 5) || ', ' || state_abbr
                ELSE head || ', ' || state_abbr END AS Geography
    FROM headed)
SELECT Geography, count(*) AS geoids, list_sort(list(GEOID)) AS geoid_list
FROM named GROUP BY Geography HAVING count(*) > 1"""


def _band_sql(indicator: str, band_expr: str, bands: list[str], where: str) -> str:
    listed = ", ".join("'" + b + "'" for b in bands)
    return (f"SELECT '{indicator}' AS indicator, {band_expr} AS band FROM shown WHERE {where} "
            f"AND ({band_expr} IS NULL OR {band_expr} NOT IN ({listed}))")


BAND_DOMAIN_CHECK_SQL = "WITH " + LABELLED_FACTS_CTE + ", bad AS (" + " UNION ALL ".join([
    _band_sql("income_by_tenure", "string_split(label, '!!')[5]", schemas.INCOME_BANDS,
              "table_id = 'S2503' AND geo_level = 'county' AND contains(label, '-occupied') "
              "AND contains(label, '!!HOUSEHOLD INCOME') AND NOT contains(label, '!!Median')"),
    _band_sql("owner_value_distribution", "string_split(label, '!!')[4]", schemas.VALUE_BANDS,
              "table_id = 'DP04' AND geo_level IN ('county', 'place') "
              "AND contains(label, 'VALUE!!Owner-occupied units!!') AND NOT contains(label, 'Median')"),
    _band_sql("cost_burden_by_income", "regexp_replace(string_split(label, '!!')[4], ':', '')", schemas.BURDEN_BANDS,
              "table_id = 'B25106' AND geo_level = 'county' AND contains(label, '!!30 percent') "
              "AND contains(label, 'Renter')"),
]) + """)
SELECT indicator, band, count(*) AS rows FROM bad GROUP BY indicator, band"""
