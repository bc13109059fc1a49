"""Hand-worked rows for rules that read labels. All names and values are made up for the test."""

from __future__ import annotations

import datetime

import pytest

from dwellstat import schemas
from dwellstat.plans.indicators import INDICATORS, derive_indicator
from dwellstat.plans.quality import band_domain_check, geography_name_collisions, indicator_completeness
from dwellstat.sources.extracts import ingest_extracts, quarantine_bad_extracts, read_ingested_facts

NOW = datetime.datetime(2024, 1, 1)


def facts(spark, rows):
    """``GEOID, NAME, variable, estimate, vintage, level`` to landed facts of one delivery."""
    return spark.createDataFrame(
        [dict(zip(schemas.FACTS.fieldNames(), [None] * 20), GEOID=g, NAME=n, variable=v, estimate=e, vintage=y, table_id=v.split("_")[0], geo_level=level,
              state_fips=g[:2], county_fips=g[2:] if level == "county" else None, load_id=1, loaded_at=NOW) for g, n, v, e, y, level in rows], schemas.FACTS)


def labels(spark, rows):
    return spark.createDataFrame([dict(zip(schemas.LABELS.fieldNames(), [None] * 9), vintage=y, variable=v, label=text, product="acs5") for y, v, text in rows], schemas.LABELS)


@pytest.fixture(scope="module")
def states(spark):
    return spark.createDataFrame([("07", "Bellmark", "BK")], "state_fips string, state_name string, state_abbr string")


def test_both_disability_spellings_have_one_status(spark, states):
    tail = "!!POVERTY STATUS!!Population 16 and over!!Below 100 percent of the poverty level"
    known = labels(spark, [(y, f"S1811_C0{i}", f"Estimate!!{who}{tail}") for y, spelled in ((2012, "With a disability"), (2020, "With a Disability"))
                           for i, who in enumerate([spelled, "No Disability", "Total"])])
    landed = facts(spark, [("07114", "Carrow County, Bellmark", f"S1811_C0{i}", float(i), y, "county") for y in (2012, 2020) for i in range(3)])
    rows = derive_indicator("disability_by_poverty", landed, known, states).collect()
    assert sorted((r.Year, r.Disability_Status, r.Percent) for r in rows) == [
        ("2008-2012", "Disability", 0.0), ("2008-2012", "No Disability", 1.0), ("2016-2020", "Disability", 0.0), ("2016-2020", "No Disability", 1.0)]


def test_geographies_without_rows_are_reported(spark):
    known = labels(spark, [(2022, "S1903_C03_005", "Estimate!!Median income!!HOUSEHOLD INCOME BY AGE OF HOUSEHOLDER!!15 to 24 years")])
    known = known.union(labels(spark, [(2022, "S1903_C03_006", "Estimate!!Median income!!HOUSEHOLD INCOME BY AGE OF HOUSEHOLDER!!25 to 44 years")]))
    landed = facts(spark, [("07114", "A County, Bellmark", "S1903_C03_005", 1.0, 2022, "county"), ("07115", "B County, Bellmark", "DP04_0001", 1.0, 2022, "county"),
                           ("0711500", "C city, Bellmark", "DP04_0001", 1.0, 2022, "place")])
    rows = indicator_completeness(landed, known).where("indicator = 'income_by_age'").collect()
    assert sorted((r.GEOID, r.expected_rows, r.rows, r.complete) for r in rows) == [("07114", 2, 1, False), ("07115", 2, 0, False)]


def test_unknown_bands_and_colliding_names_are_found(spark, states):
    stem = "Estimate!!VALUE!!Owner-occupied units!!"
    known = labels(spark, [(2022, "DP04_0081", stem + "Less than $50,000"), (2022, "DP04_0082", stem + "$1 to $2")])
    landed = facts(spark, [(g, n, v, 1.0, 2022, "place") for g, n in (("0700100", "Marlow city, Bellmark"), ("0700200", "Marlow town, Bellmark"), ("0700300", "Other city, Bellmark"))
                           for v in ("DP04_0081", "DP04_0082")])
    assert [tuple(r) for r in band_domain_check(landed, known).collect()] == [("owner_value_distribution", "$1 to $2", 3)]
    assert [tuple(r) for r in geography_name_collisions(landed, states).collect()] == [("Marlow, BK", 2, ["0700100", "0700200"])]


@pytest.mark.parametrize("name", ["income_by_age", "units_by_decade_built", "income_by_tenure"])
def test_label_rules_come_before_the_reduction(spark, states, name):
    """The plan is read from the result down to the scans: the window must stand above the label join."""
    known, landed = labels(spark, [(2022, "S1903_C03_005", "x")]), facts(spark, [("07114", "A County, Bellmark", "S1903_C03_005", 1.0, 2022, "county")])
    plan = derive_indicator(name, landed, known, states)._jdf.queryExecution().optimizedPlan().toString()
    assert INDICATORS[name].pick is not None
    assert "Join" in plan[plan.index("Window "):] and "isnotnull(label" in plan[plan.index("Window "):] or "Contains(label" in plan[plan.index("Window "):]


HEADER = '["NAME","B1_001E","B1_001M","state","county"]'
BODIES = {
    "null_body": [None], "not_json": ["", "[[", f'[{HEADER}] and more', f"[{HEADER}]],[", "[1],[2]"],
    "not_table": ['{"error": "x"}', '{"a": 1, "a": 2}', f"[{HEADER}, null]", "[null]", "[[1, 2]]", "7", '"text"', "null"],
    "bad_shape": ["[]", "[[]]", "[[null]]", f'[{HEADER}, ["a"]]', '[["NAME","state","state"]]'],
}


def raw(spark, bodies):
    return spark.createDataFrame(
        [dict(zip(schemas.RAW_EXTRACTS.fieldNames(), [None] * 9), extract_id=i, table_id="B1", vintage=2022, geo_level="county", state_fips="07", fetched_at=NOW, body=b)
         for i, b in enumerate(bodies)], schemas.RAW_EXTRACTS)


def test_reasons_of_bad_responses(spark):
    expected = [(body, reason) for reason, bodies in BODIES.items() for body in bodies] + [(f"[{HEADER}]", None), (f" [{HEADER}] \n", None)]
    found = {r.extract_id: r.reason for r in quarantine_bad_extracts(raw(spark, [body for body, _ in expected])).collect()}
    assert [(body, found.get(i)) for i, (body, _) in enumerate(expected)] == expected


def test_only_plain_numbers_are_values(spark, tmp_path):
    texts = {"12.5": 12.5, "-3": -3.0, "1e3": 1000.0, "NaN": None, "Infinity": None, "12d": None, "": None, "-666666666": None, "(X)": None}
    body = "[" + ",".join([HEADER, *(f'["n","{text}",null,"07","{i:03}"]' for i, text in enumerate(texts))]) + "]"
    ingest_extracts(spark, raw(spark, [body]), str(tmp_path))
    rows = read_ingested_facts(spark, str(tmp_path)).orderBy("GEOID").collect()
    assert [r.estimate for r in rows] == list(texts.values())
