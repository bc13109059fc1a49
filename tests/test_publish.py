"""Merging with history, publishing versions and refreshing: worked cases and properties."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from dwellstat import schemas
from dwellstat.plans.indicators import INDICATORS, derive_indicator
from dwellstat.plans.merge import MERGE_RULES, merge_indicator
from dwellstat.plans.refresh import backfill_indicators, refresh_indicators, refresh_new_deliveries
from dwellstat.sinks.publish import committed_versions, export_csv, latest_version, publish_table, read_published
from dwellstat.sources.history import scan_history
from dwellstat.sources.tables import HISTORY_TABLES, SurveyTables

HOME = schemas.INDICATOR_SCHEMAS["median_home_value"]
BURDEN = schemas.INDICATOR_SCHEMAS["cost_burden_by_tenure"]


def _ordered(spark, merged, name):
    rows = merged.orderBy(*MERGE_RULES[name].order()).collect()
    return [tuple(r[c] for c in schemas.INDICATOR_SCHEMAS[name].fieldNames()) for r in rows]


def test_repeat_removal_keeps_revisions_newest_period_first(spark):
    new = spark.createDataFrame([("A", "2015-2019", 110.0, "1"), ("B", "2015-2019", None, "2")],
                                "Geography string, Year string, Home_Value double, _ord string")
    old = spark.createDataFrame([("A", "2014-2018", 100.0), ("A", "2015-2019", 105.0), ("B", "2015-2019", None)], HOME)
    merged = merge_indicator("median_home_value", new, old)
    assert _ordered(spark, merged, "median_home_value") == [
        ("A", "2015-2019", 110.0), ("B", "2015-2019", None), ("A", "2015-2019", 105.0), ("A", "2014-2018", 100.0)]
    again = merge_indicator("median_home_value", new, merged.drop("_batch", "_ord", "_new_copies"))
    assert sorted(map(tuple, again.drop("_batch", "_ord", "_new_copies").collect()), key=repr) == \
        sorted(map(tuple, merged.drop("_batch", "_ord", "_new_copies").collect()), key=repr)


def test_keyed_merge_largest_wins_and_null_loses(spark):
    # Made-up cost burden sums for one county and period.
    new = spark.createDataFrame([("C", "2015-2019", "Renters", 7.3 + 36.4, "1"),
                                 ("C", "2015-2019", "Owners with a Mortgage", 17.0, "2"),
                                 ("C", "2015-2019", "Owners without a Mortgage", None, "3")],
                                "Geography string, Year string, Population string, Percentage double, _ord string")
    old = spark.createDataFrame([("C", "2015-2019", "Renters", 43.7), ("C", "2015-2019", "Owners with a Mortgage", 18.5),
                                 ("C", "2015-2019", "Owners without a Mortgage", 9.0)], BURDEN)
    got = {r.Population: r.Percentage for r in merge_indicator("cost_burden_by_tenure", new, old).collect()}
    assert len(got) == 3
    assert got["Owners with a Mortgage"] == 18.5 and got["Owners without a Mortgage"] == 9.0
    assert abs(got["Renters"] - 43.7) < 1e-9


def test_income_by_tenure_fold_on_made_up_facts(spark):
    # Made-up facts for one county and vintage; S2503_C99_001 is a code no dictionary knows.
    at = datetime.datetime(2020, 12, 1)
    facts = spark.createDataFrame([
        ("07114", "Carrow County, Bellmark", code, value, None, 2019, "S2503", "county", "07", "114", 1, at)
        for code, value in [("S2503_C03_002", 400.0), ("S2503_C04_002", 1.0), ("S2503_C03_003", 250.0),
                            ("S2503_C04_003", None), ("S2503_C05_002", 1900.0), ("S2503_C06_002", 8.2),
                            ("S2503_C01_002", 2300.0), ("S2503_C03_013", 85000.0), ("S2503_C99_001", 5.0)]],
        schemas.FACTS)
    band = "!!Occupied housing units!!HOUSEHOLD INCOME!!"
    labels = spark.createDataFrame([
        (2019, "acs5/subject", "S2503_C03_002", "Estimate!!Owner-occupied housing units" + band + "Less than $5,000", None),
        (2019, "acs5/subject", "S2503_C04_002", "Estimate!!Percent owner-occupied housing units" + band +
         "Less than $5,000", None),
        (2019, "acs5/subject", "S2503_C03_003", "Estimate!!Owner-occupied housing units" + band + "$5,000 to $9,999", None),
        (2019, "acs5/subject", "S2503_C04_003", "Estimate!!Percent owner-occupied housing units" + band +
         "$5,000 to $9,999", None),
        (2019, "acs5/subject", "S2503_C05_002", "Estimate!!Renter-occupied housing units" + band + "Less than $5,000", None),
        (2019, "acs5/subject", "S2503_C06_002", "Estimate!!Percent renter-occupied housing units" + band +
         "Less than $5,000", None),
        (2019, "acs5/subject", "S2503_C01_002", "Estimate!!Occupied housing units" + band + "Less than $5,000", None),
        (2019, "acs5/subject", "S2503_C03_013", "Estimate!!Owner-occupied housing units" + band + "Median income (dollars)",
         None),
    ], schemas.LABELS)
    states = spark.createDataFrame([("07", "Bellmark", "BK")], schemas.STATES)
    got = sorted(tuple(r) for r in derive_indicator("income_by_tenure", facts, labels, states).collect())
    # The all-households decoy lacks "-occupied" and the median decoy holds "!!Median": neither counts.
    assert got == sorted([
        ("Carrow County, BK", "2015-2019", "Owner Occupied", "Less than $5,000", 400.0, 1.0),
        ("Carrow County, BK", "2015-2019", "Owner Occupied", "$5,000 to $9,999", 250.0, 0.0),
        ("Carrow County, BK", "2015-2019", "Renter Occupied", "Less than $5,000", 1900.0, 8.2),
    ])


def _files(root):
    out = set()
    for folder, _, names in os.walk(root):
        for n in names:
            p = os.path.join(folder, n)
            out.add((p, os.path.getsize(p), os.path.getmtime(p)))
    return out


def test_dry_run_writes_nothing_and_matches_publishing_counts(spark, small_dir):
    t = SurveyTables(spark, small_dir)
    seeds = {k: t.history_path(k) for k in HISTORY_TABLES}
    root = tempfile.mkdtemp(prefix="published-")
    before, seeds_before = _files(root), _files(small_dir)
    dry = refresh_indicators(spark, t.facts(), t.labels(), t.states(), root, seeds, dry_run=True)
    assert _files(root) == before and _files(small_dir) == seeds_before
    assert not dry.failures and dry.summary.count() == len(INDICATORS)
    real = refresh_indicators(spark, t.facts(), t.labels(), t.states(), root, seeds)
    assert sorted(dry.summary.collect()) == sorted(real.summary.collect())
    for name in INDICATORS:
        assert len(committed_versions(spark, root, name)) == 1
    again = refresh_indicators(spark, t.facts(), t.labels(), t.states(), root, seeds)
    assert not again.failures
    assert all(not p.written for p in again.published.values())
    for name in INDICATORS:
        assert len(committed_versions(spark, root, name)) == 1
    assert sorted(again.summary.collect()) == sorted(real.summary.collect())


def test_published_history_keeps_every_history_row(spark, base_dir):
    t = SurveyTables(spark, base_dir)
    for name in HISTORY_TABLES:
        schema = schemas.INDICATOR_SCHEMAS[name]
        new = derive_indicator(name, t.facts(), t.labels(), t.states(), keep_order=True)
        history = scan_history(spark, t.history_path(name), schema)
        merged = merge_indicator(name, new, history).drop("_batch", "_ord", "_new_copies")
        if MERGE_RULES[name].keyed:
            continue
        assert history.distinct().exceptAll(merged).count() == 0
        assert new.select(*schema.fieldNames()).distinct().exceptAll(merged).count() == 0


def test_failed_table_keeps_old_version_and_others_publish(spark, small_dir):
    t = SurveyTables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="published-")
    bad = tempfile.mkdtemp(prefix="corrupt-")
    # A made-up unreadable history file for one table.
    with open(os.path.join(bad, "part-0.parquet"), "wb") as fh:
        fh.write(b"not parquet at all")
    seeds = {k: t.history_path(k) for k in HISTORY_TABLES}
    seeds["median_home_value"] = bad
    report = refresh_indicators(spark, t.facts(), t.labels(), t.states(), root, seeds)
    assert set(report.failures) == {"median_home_value"}
    assert latest_version(spark, root, "median_home_value") is None
    assert all(latest_version(spark, root, n) for n in INDICATORS if n != "median_home_value")


def test_unfinished_version_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="published-")
    table = spark.createDataFrame([("A", "2015-2019", 1.0)], HOME)
    first = publish_table(spark, table, root, "home", [F.col("Year").desc()])
    os.makedirs(os.path.join(root, "home", "version-0000000002-deadbeef"))
    with open(os.path.join(root, "home", "version-0000000002-deadbeef", "part-0.parquet"), "wb") as fh:
        fh.write(b"half written")
    assert latest_version(spark, root, "home") == first.path
    assert [tuple(r) for r in read_published(spark, root, "home", HOME).collect()] == [("A", "2015-2019", 1.0)]
    second = publish_table(spark, table.union(table), root, "home")
    assert latest_version(spark, root, "home") == second.path
    assert read_published(spark, root, "home", HOME).count() == 2


def test_row_positions_follow_published_order_without_gaps(spark, base_dir):
    t = SurveyTables(spark, base_dir)
    root = tempfile.mkdtemp(prefix="published-")
    name = "median_home_value"
    new = derive_indicator(name, t.facts(), t.labels(), t.states(), keep_order=True)
    merged = merge_indicator(name, new, scan_history(spark, t.history_path(name), HOME))
    publish_table(spark, merged, root, name, MERGE_RULES[name].order())
    rows = read_published(spark, root, name, HOME, with_position=True).collect()
    assert [r._row_pos for r in rows] == list(range(1, len(rows) + 1))
    years = [r.Year for r in rows]
    assert years == sorted(years, reverse=True)
    path = export_csv(spark, root, name, os.path.join(root, "export"))
    csv = spark.read.option("header", True).csv(path).collect()
    assert sorted(int(r.row_pos) for r in csv) == list(range(1, len(rows) + 1))
    shown = export_csv(spark, root, name, os.path.join(root, "shown"), headings=schemas.DISPLAY_NAMES)
    assert spark.read.option("header", True).csv(shown).columns == ["Geography", "Year", "Home Value", "row_pos"]


def test_backfill_equals_union_of_single_vintage_runs(spark, small_dir):
    t = SurveyTables(spark, small_dir)
    names = ["income_by_tenure", "median_home_value_tract", "cost_burden_by_tenure"]
    whole = backfill_indicators(spark, t.facts(), t.labels(), t.states(), tempfile.mkdtemp(), 2019, 2021, names)
    parts = [backfill_indicators(spark, t.facts(), t.labels(), t.states(), tempfile.mkdtemp(), v, v, names)
             for v in (2019, 2020, 2021)]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert sorted(whole.collect()) == sorted(union.collect())
    for name in names:
        single = [derive_indicator(name, t.facts(), t.labels(), t.states(), vintages=[v]) for v in (2019, 2020, 2021)]
        both = derive_indicator(name, t.facts(), t.labels(), t.states(), vintages=[2019, 2020, 2021])
        stacked = single[0].unionByName(single[1]).unionByName(single[2])
        assert both.exceptAll(stacked).count() == 0 and stacked.exceptAll(both).count() == 0


def test_incremental_refresh_equals_full_refreshes(spark, small_dir):
    t = SurveyTables(spark, small_dir)
    seeds = {k: t.history_path(k) for k in HISTORY_TABLES}
    facts = t.facts()
    cut = facts.agg(F.percentile_approx("loaded_at", 0.6)).first()[0]
    early = facts.where(F.col("loaded_at") <= F.lit(cut))
    incremental, full = tempfile.mkdtemp(prefix="inc-"), tempfile.mkdtemp(prefix="full-")
    refresh_new_deliveries(spark, early, t.labels(), t.states(), incremental, seeds)
    touched = refresh_new_deliveries(spark, facts, t.labels(), t.states(), incremental, seeds)
    assert touched.count() > 0
    assert refresh_new_deliveries(spark, facts, t.labels(), t.states(), incremental, seeds).count() == 0
    refresh_indicators(spark, early, t.labels(), t.states(), full, seeds)
    refresh_indicators(spark, facts, t.labels(), t.states(), full, seeds)
    for name in INDICATORS:
        schema = schemas.INDICATOR_SCHEMAS[name]
        a = read_published(spark, incremental, name, schema)
        b = read_published(spark, full, name, schema)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
