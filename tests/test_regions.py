"""Medians of regions, tracts fitted to their county, and the scorecard."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest

from compare import assert_same_rows, duckdb_rows
from dwellstat import schemas
from dwellstat.plans import jobs
from dwellstat.plans.regions import COUNTY_SCORECARD_SQL, fit_tracts_to_county, region_median_home_value
from dwellstat.sources.facts import CURRENT_FACTS_CTE

AT = datetime(2024, 1, 1)
BANDS = dict(zip(("DP04_81", "DP04_82", "DP04_83", "DP04_88"), ("Less than $50,000", "$50,000 to $99,999", "$100,000 to $149,999", "$1,000,000 or more")))
HOMES_SQL = "WITH " + CURRENT_FACTS_CTE + """
SELECT c.GEOID, c.vintage, c.variable, c.estimate, c.geo_level FROM current_facts c JOIN variable_labels l ON l.vintage = c.vintage AND l.variable = c.variable
WHERE c.table_id = 'DP04' AND geo_level != 'place' AND contains(label, 'VALUE!!Owner-occupied units!!') AND NOT contains(label, 'Median') AND NOT contains(label, 'Percent')"""


def tables(spark, rows):
    labels = [(2023, "p", code, f"Estimate!!VALUE!!Owner-occupied units!!{band}", None) for code, band in BANDS.items()]
    facts = [(geoid, "X", code, value, moe, 2023, "DP04", "county" if len(geoid) == 5 else "tract", geoid[:2], geoid[2:5], 1, AT) for geoid, code, value, moe in rows]
    return spark.createDataFrame(facts, schemas.FACTS), spark.createDataFrame(labels, schemas.LABELS)


def test_region_medians_by_hand(spark, small_dir):
    rows = [("01001", "DP04_81", 10.0, 3.0), ("01003", "DP04_81", None, 9.0), ("01001", "DP04_82", 10.0, 4.0), ("01003", "DP04_83", 20.0, None),
            ("02001", "DP04_88", 5.0, 1.0), ("02001", "DP04_81", 4.0, 1.0), ("03001", "DP04_81", 0.0, 1.0), ("04001", "DP04_81", 1.0, 50.0)]
    facts, labels = tables(spark, rows)
    found = {r.region: tuple(r)[2:] for r in region_median_home_value(facts, labels).collect()}
    assert found == {"01": (2, 40.0, 100_000.0, 87_500.0, 106_250.0), "02": (1, 9.0, 1_000_000.0, pytest.approx(47_411.165), 1_000_000.0),
                     "04": (1, 1.0, 25_000.0, 0.0, 1_000_000.0)}
    both = spark.createDataFrame([("all", "01001"), ("all", "02001"), ("one", "01001")], "region string, GEOID string")
    assert {r.region: (r.counties, r.homes) for r in region_median_home_value(facts, labels, both).collect()} == {"all": (2, 29.0), "one": (1, 20.0)}
    assert jobs.region_median_home_value(spark, small_dir).count() > 0


def test_fitted_tracts_meet_all_totals(spark, base_dir):
    rows = jobs.fit_tracts_to_county(spark, base_dir).collect()
    landed = {(geoid, vintage, code): value for geoid, vintage, code, value, _ in duckdb_rows(HOMES_SQL, base_dir)[1]}
    bands, tracts, starts = defaultdict(float), defaultdict(float), defaultdict(float)
    for r in rows:
        assert r.start == (landed.get((r.GEOID, r.vintage, r.variable)) or 0.5)
        bands[r.GEOID[:5], r.vintage, r.variable] += r.fitted
        for totals, value in ((tracts, r.fitted), (starts, r.start)):
            totals[r.GEOID, r.vintage] += value
            totals[r.GEOID[:5], r.vintage] += value
    assert rows and all(total == pytest.approx(landed[key], rel=1e-4) for key, total in bands.items())
    assert all(tracts[key] / tracts[key[0][:5], key[1]] == pytest.approx(starts[key] / starts[key[0][:5], key[1]], rel=1e-4) for key in tracts)


def test_only_whole_counties_are_fitted(spark):
    rows = [("01001", code, 10.0, 1.0) for code in BANDS] + [("01001000100", "DP04_81", 3.0, 1.0), ("01001000200", "DP04_82", None, 1.0)]
    rows += [("01003", code, 10.0 if code != "DP04_81" else None, 1.0) for code in BANDS] + [("01003000100", "DP04_81", 3.0, 1.0), ("01005000100", "DP04_81", 3.0, 1.0)]
    found = fit_tracts_to_county(*tables(spark, rows)).collect()
    assert len(found) == 8 and {r.GEOID[:5] for r in found} == {"01001"} and all(r.met for r in found)
    assert sum(r.fitted for r in found if r.GEOID == "01001000100") == pytest.approx(40 * 4.5 / 6.5)


def test_scorecard_matches_reference_sql(spark, base_dir):
    assert assert_same_rows(jobs.county_scorecard(spark, base_dir), COUNTY_SCORECARD_SQL, base_dir) > 0
