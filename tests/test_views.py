"""Scans, summaries and quality reports against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows
from dwellstat.plans import quality, summaries
from dwellstat.sources import dictionary, facts as facts_mod
from dwellstat.sources.history import scan_history
from dwellstat.sources.tables import SurveyTables
from dwellstat.schemas import INDICATOR_SCHEMAS

PREFIXES = ["Marlow city", "Quenby town"]

CASES = {
    "current_facts": (lambda t: facts_mod.current_facts(t.facts()), facts_mod.CURRENT_FACTS_SQL),
    "scan_survey_table": (lambda t: facts_mod.scan_survey_table(t.facts(), "DP04", 2023, "tract", "07", "114"),
                          facts_mod.SCAN_SURVEY_TABLE_DP04_2023_TRACT_07_114_SQL),
    "scan_multi_vintage": (lambda t: facts_mod.scan_multi_vintage(t.facts(), "S1811", "county", 2023),
                           facts_mod.SCAN_MULTI_VINTAGE_S1811_COUNTY_2023_SQL),
    "union_geo_levels": (lambda t: facts_mod.union_geo_levels(t.facts(), "DP04", PREFIXES),
                         facts_mod.UNION_GEO_LEVELS_DP04_SQL),
    "filter_place_prefix": (lambda t: facts_mod.filter_place_prefix(t.facts(), PREFIXES),
                            facts_mod.FILTER_PLACE_PREFIX_SQL),
    "scan_variable_dictionary": (lambda t: dictionary.scan_variable_dictionary(t.labels(), 2019, "acs5/profile"),
                                 dictionary.SCAN_VARIABLE_DICTIONARY_2019_PROFILE_SQL),
    "label_segments": (lambda t: dictionary.label_segments(t.labels()), dictionary.LABEL_SEGMENTS_SQL),
    "label_facts": (lambda t: summaries.label_facts(t.facts(), t.labels()), dictionary.LABEL_FACTS_SQL),
    "clean_geography_names": (lambda t: summaries.clean_geography_names(t.facts(), t.states()),
                              summaries.CLEAN_GEOGRAPHY_NAMES_SQL),
    "classify_variables": (lambda t: summaries.classify_variables(t.facts()), summaries.CLASSIFY_VARIABLES_SQL),
    "pair_count_percent": (lambda t: summaries.pair_count_percent(t.facts()), summaries.PAIR_COUNT_PERCENT_SQL),
    "state_total_housing_units": (lambda t: summaries.state_total_housing_units(t.facts(), t.states()),
                                  summaries.STATE_TOTAL_HOUSING_UNITS_SQL),
    "latest_vintage_by_geography": (lambda t: summaries.latest_vintage_by_geography(t.facts()),
                                    summaries.LATEST_VINTAGE_BY_GEOGRAPHY_SQL),
    "unknown_variable_codes": (lambda t: quality.unknown_variable_codes(t.facts(), t.labels()),
                               quality.UNKNOWN_VARIABLE_CODES_SQL),
    "dictionary_label_drift": (lambda t: quality.dictionary_label_drift(t.labels()),
                               quality.DICTIONARY_LABEL_DRIFT_SQL),
    "delivery_profile": (lambda t: quality.delivery_profile(t.facts()), quality.DELIVERY_PROFILE_SQL),
    "revised_estimates": (lambda t: quality.revised_estimates(t.facts()), quality.REVISED_ESTIMATES_SQL),
    "geography_name_collisions": (lambda t: quality.geography_name_collisions(t.facts(), t.states()),
                                  quality.GEOGRAPHY_NAME_COLLISIONS_SQL),
    "band_domain_check": (lambda t: quality.band_domain_check(t.facts(), t.labels()), quality.BAND_DOMAIN_CHECK_SQL),
    "history_revisions": (lambda t: quality.history_revisions(
        scan_history(t.spark, t.path("hist_home_value"), INDICATOR_SCHEMAS["median_home_value"])),
        quality.HISTORY_REVISIONS_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_view_matches_reference_sql(spark, base_dir, name):
    build, sql = CASES[name]
    assert_same_rows(build(SurveyTables(spark, base_dir)), sql, base_dir)


def test_approx_geographies_within_tolerance(spark, base_dir):
    t = SurveyTables(spark, base_dir)
    got = {(r.table_id, r.vintage, r.geo_level): (r.approx_geographies, r.rows)
           for r in summaries.approx_geographies_per_table(t.facts()).collect()}
    _, exact = duckdb_rows(summaries.EXACT_GEOGRAPHIES_PER_TABLE_SQL, base_dir)
    assert len(got) == len(exact)
    for table_id, vintage, level, n, rows in exact:
        approx, got_rows = got[(table_id, vintage, level)]
        assert got_rows == rows
        if n < 100:
            assert approx == n
        else:
            assert abs(approx - n) <= 0.05 * n


def test_tract_quantiles_are_tract_values_near_exact_rank(spark, base_dir):
    t = SurveyTables(spark, base_dir)
    got = summaries.tract_home_value_quantiles(t.facts()).collect()
    _, values = duckdb_rows(
        "WITH " + facts_mod.CURRENT_FACTS_CTE + """
        SELECT state_fips, county_fips, vintage, list_sort(list(estimate)) FROM current_facts
        WHERE variable = 'DP04_0089' AND geo_level = 'tract' AND estimate IS NOT NULL GROUP BY ALL""", base_dir)
    by_key = {(s, c, v): vals for s, c, v, vals in values}
    assert len(got) == len(by_key)
    import math
    for r in got:
        vals = by_key[(r.state_fips, r.county_fips, r.vintage)]
        n = len(vals)
        assert r.n == n and r.q25 <= r.q50 <= r.q75
        for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks, value
            assert min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_indicator_completeness_matches_per_indicator_counts(spark, small_dir):
    """The one-pass report equals counting each indicator on its own."""
    from pyspark.sql import functions as F

    from dwellstat.plans.indicators import INDICATORS
    from dwellstat.sources.dictionary import attach_labels
    from dwellstat.sources.facts import current_facts

    t = SurveyTables(spark, small_dir)
    got = {(r.indicator, r.GEOID, r.vintage): (r.expected_rows, r.rows, r.complete)
           for r in quality.indicator_completeness(t.facts(), t.labels()).collect()}
    labelled = attach_labels(current_facts(t.facts()), t.labels())
    expected = {}
    for name, spec in INDICATORS.items():
        dims = F.struct(*[d.alias(f"d{i}") for i, d in enumerate(spec.dims())])
        promised = t.labels().where(F.col("variable").startswith(spec.table_id + "_"))
        if spec.codes:
            promised = promised.where(F.col("variable").isin(list(spec.codes)))
        if spec.pick is not None:
            promised = promised.where(spec.pick())
        per_vintage = {r.vintage: r.n for r in promised.groupBy("vintage").agg(F.count_distinct(dims).alias("n")).collect()}
        for r in spec.picked(labelled).groupBy("GEOID", "vintage").agg(F.count_distinct(dims).alias("n")).collect():
            e = per_vintage.get(r.vintage, 0)
            expected[(name, r.GEOID, r.vintage)] = (e, r.n, e == r.n)
        for r in t.facts().where(F.col("geo_level").isin(list(spec.levels))).select("GEOID", "vintage").distinct().collect():
            if r.vintage in per_vintage:
                expected.setdefault((name, r.GEOID, r.vintage), (per_vintage[r.vintage], 0, False))
    assert got == expected


def test_lookup_classification_matches_the_expression(spark, small_dir):
    t = SurveyTables(spark, small_dir)
    codes = t.facts().where("table_id = 'DP04'").select("variable").distinct()
    by_lookup = summaries.classify_by_lookup(codes, summaries.code_group_lookup(spark))
    by_expression = summaries.classify_variables(t.facts())
    assert sorted(map(tuple, by_lookup.collect()), key=repr) == sorted(map(tuple, by_expression.collect()), key=repr)
    lookup = summaries.code_group_lookup(spark)
    assert [r.label for r in lookup.orderBy("position").collect()] == [
        "Renters", "Owners with a Mortgage", "Owners without a Mortgage"]
