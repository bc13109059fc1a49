"""Long-form indicators, the review before publishing, significant changes and the run from responses to tables."""

from __future__ import annotations

from datetime import datetime

from compare import assert_same_rows, normalised
from dwellstat import schemas
from dwellstat.plans import changes, jobs
from dwellstat.plans.indicators import INDICATORS, derive_indicator
from dwellstat.sources.tables import SurveyTables


def test_significant_changes_match_reference_sql(spark, base_dir):
    assert assert_same_rows(jobs.significant_changes(spark, base_dir), changes.SIGNIFICANT_CHANGES_SQL, base_dir) > 0


def test_review_matches_reference_sql(spark, base_dir):
    assert assert_same_rows(jobs.review_changes(spark, base_dir), changes.REVIEW_CHANGES_SQL, base_dir) > 0


def test_significant_changes_by_hand(spark):
    at = datetime(2024, 1, 1)

    def fact(geoid, vintage, estimate, moe, load=1):
        return (geoid, "X", "V_1", estimate, moe, vintage, "V", "county", "01", "001", load, at)

    rows = [fact("a", 2018, 100.0, 16.45), fact("a", 2023, 150.0, 0.0),        # five standard errors
            fact("b", 2018, 100.0, 16.45), fact("b", 2023, 116.0, 0.0),        # 1.6 standard errors
            fact("c", 2018, 100.0, 0.0), fact("c", 2023, 200.0, 0.0),          # no error known
            fact("d", 2018, float("nan"), 1.0), fact("d", 2023, 200.0, 1.0),
            fact("e", 2019, 100.0, 1.0), fact("e", 2023, 200.0, 1.0),          # periods overlap
            fact("f", 2018, 100.0, 1.0), fact("f", 2023, 500.0, 1.0), fact("f", 2023, 100.0, 1.0, load=2)]
    found = changes.significant_changes(spark.createDataFrame(rows, schemas.FACTS)).collect()
    assert [(r.GEOID, r.vintage, r.base_estimate, r.change, round(r.z, 6)) for r in found] == [("a", 2023, 100.0, 50.0, 5.0)]


def test_review_by_hand(spark):
    schema = schemas.INDICATOR_SCHEMAS["median_home_value"]
    new = spark.createDataFrame([("A", "p", 1.0), ("A", "p", 1.0), ("B", "p", None), ("B", "p", 2.0), ("C", "p", 3.0), (None, "p", 4.0)], schema)
    old = spark.createDataFrame([("A", "p", 1.0), ("A", "p", 9.0), ("B", "p", 2.0), ("D", "p", 5.0)], schema)
    found = changes.review_changes({"median_home_value": new}, {"median_home_value": old}).collect()
    assert {(r["item"], r.change, tuple(r.new_values), tuple(r.old_values)) for r in found} == {
        ("B|p", "revised", (2.0, None), (2.0,)), ("C|p", "added", (3.0,), ()), ("|p", "added", (4.0,), ())}


def test_places_with_one_name_stay_apart(spark, small_dir):
    """Two invented places clean to the same name; only the table by code keeps their sums apart."""
    t = SurveyTables(spark, small_dir)
    label = spark.createDataFrame([(2023, "acs5/profile", "DP04_0081", "Estimate!!VALUE!!Owner-occupied units!!Less than $50,000", None)], schemas.LABELS)
    state = spark.createDataFrame([("01", "Bellmark", "BK")], schemas.STATES)
    facts = spark.createDataFrame(
        [(code, name, "DP04_0081", value, 1.0, 2023, "DP04", "place", "01", None, 1, datetime(2024, 1, 1))
         for code, name, value in [("0100001", "Twin city, Bellmark", 3.0), ("0100002", "Twin town, Bellmark", 4.0)]], schemas.FACTS)
    mixed = derive_indicator("owner_value_distribution", facts, label, state).collect()
    assert [(r.Geography, r.Estimated_units) for r in mixed] == [("Twin, BK", 7.0)]
    apart = changes.indicators_by_geoid(facts, label, state).where("measure = 'Estimated_units'").collect()
    assert sorted((r.GEOID, r.Geography, r.period, r.category, r.value) for r in apart) == [
        ("0100001", "Twin, BK", "2019-2023", "Less than $50,000", 3.0), ("0100002", "Twin, BK", "2019-2023", "Less than $50,000", 4.0)]

    everything = changes.indicators_by_geoid(t.facts(), t.labels(), t.states())
    by_name = {r.indicator: r["count"] for r in everything.groupBy("indicator").count().collect()}
    assert set(by_name) == set(INDICATORS)
    tracts = everything.where("indicator = 'median_home_value_tract'").select("GEOID", "Geography", "period", "value").collect()
    assert normalised(tracts) == normalised(derive_indicator("median_home_value_tract", t.facts(), t.labels(), t.states()).collect())


def test_refresh_from_responses_reports_every_indicator(spark, small_dir):
    report = {r.indicator: r for r in jobs.refresh_from_extracts(spark, small_dir).collect()}
    assert set(report) == set(INDICATORS)
    assert any(r.new_rows for r in report.values())
    assert report["median_home_value"].published_rows >= spark.read.parquet(f"{small_dir}/hist_home_value.parquet").distinct().count()
