"""Deliveries and changes that come late, out of order or in other layouts are never lost."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dwellstat import schemas
from dwellstat.__main__ import main
from dwellstat.plans import jobs
from dwellstat.plans.refresh import backfill_indicators, refresh_indicators, refresh_new_deliveries
from dwellstat.sinks.publish import fingerprint, latest_version, publish_table, read_published
from dwellstat.sources import extracts
from dwellstat.sources.facts import current_facts
from dwellstat.sources.history import CSV_OPTIONS, scan_history
from dwellstat.sources.layout import write_partitioned_facts
from dwellstat.sources.tables import SurveyTables
from dwellstat.streaming import current_facts as stream
from dwellstat.streaming.ingest import ingest_available


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("layout", ["file", "parts", "partitioned"])
def test_streams_read_every_layout_of_a_table(spark, small_dir, layout):
    work = tempfile.mkdtemp()
    t = SurveyTables(spark, small_dir)
    source = {"file": t.path("survey_facts"), "parts": f"{work}/survey_facts.parquet", "partitioned": f"{work}/by-folder.parquet"}[layout]
    if layout == "parts":
        t.facts().repartition(3).write.parquet(source)
    elif layout == "partitioned":
        write_partitioned_facts(t.facts(), source)
    stream.update_available(spark, source, f"{work}/table", f"{work}/checkpoint")
    assert same(stream.read_current_facts(spark, f"{work}/table"), current_facts(t.facts()).select(*stream.COLUMNS))


def test_extract_stream_resumes_on_the_same_checkpoint(spark, small_dir):
    work = tempfile.mkdtemp()
    raw = SurveyTables(spark, small_dir).raw_extracts()
    for part in (0, 1):
        raw.where(F.col("extract_id") % 2 == part).write.mode("append").parquet(f"{work}/landed")
        ingest_available(spark, f"{work}/landed", f"{work}/stream", f"{work}/checkpoint")
    extracts.ingest_extracts(spark, raw, f"{work}/batch")
    assert same(extracts.read_ingested_facts(spark, f"{work}/stream"), extracts.read_ingested_facts(spark, f"{work}/batch"))


def test_changes_committed_after_a_snapshot_count(spark, small_dir):
    """Change names carry no order, so a clock step or a slow writer can't hide a change."""
    root = tempfile.mkdtemp()
    facts = SurveyTables(spark, small_dir).facts()
    for part in range(3):
        stream.apply_batch(facts.where(F.pmod("load_id", F.lit(3)) == part), part, root)
        stream.compact_current_facts(spark, root) if part != 1 else None
    assert same(stream.read_current_facts(spark, root), current_facts(facts).select(*stream.COLUMNS))


def test_deliveries_with_old_or_equal_landing_times_are_taken_in(spark, small_dir):
    root = tempfile.mkdtemp()
    t = SurveyTables(spark, small_dir)
    facts = t.facts().where("table_id = 'S1903' and vintage >= 2022")
    late = facts.where("vintage = 2022").limit(40).select("load_id").distinct().limit(1).first().load_id
    first = refresh_new_deliveries(spark, facts.where(F.col("load_id") != late), t.labels(), t.states(), root)
    assert first.count() == 1
    assert [r.vintages for r in refresh_new_deliveries(spark, facts, t.labels(), t.states(), root).collect()] == [1]
    assert refresh_new_deliveries(spark, facts, t.labels(), t.states(), root).isEmpty()


def test_backfill_keeps_other_periods_and_equals_single_runs(spark):
    t = SurveyTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    name, schema = "income_by_age", schemas.INDICATOR_SCHEMAS["income_by_age"]
    roots = [tempfile.mkdtemp() for _ in range(2)]
    for root in roots:
        refresh_indicators(spark, t.facts(), t.labels(), t.states(), root, vintages=[2010, 2014], names=[name])
    backfill_indicators(spark, t.facts(), t.labels(), t.states(), roots[0], 2019, 2020, [name])
    for vintage in (2019, 2020):
        refresh_indicators(spark, t.facts(), t.labels(), t.states(), roots[1], vintages=[vintage], names=[name])
    whole, single = (read_published(spark, root, name, schema) for root in roots)
    assert whole.select("Year").distinct().count() == 4
    assert same(whole, single)


def test_an_indicator_emptied_by_reworded_labels_keeps_its_version(spark, small_dir):
    t = SurveyTables(spark, small_dir)
    root = tempfile.mkdtemp()
    refresh_indicators(spark, t.facts(), t.labels(), t.states(), root, names=["income_by_age"])
    before = latest_version(spark, root, "income_by_age")
    reworded = t.labels().withColumn("label", F.lit("something else"))
    report = refresh_indicators(spark, t.facts(), reworded, t.states(), root, names=["income_by_age"], skip_unchanged=False)
    assert report.without_new_rows == ["income_by_age"]
    assert latest_version(spark, root, "income_by_age") == before


def test_publishing_builds_on_the_published_version(spark, small_dir):
    root = tempfile.mkdtemp()
    schema = schemas.INDICATOR_SCHEMAS["median_home_value"]
    publish_table(spark, spark.createDataFrame([("Only here", "1999-2003", 1.0)], schema), root, "median_home_value")
    assert jobs.publish_indicator(spark, small_dir, "median_home_value", root).where("Geography = 'Only here'").count() == 1


def test_command_line_refresh_builds_on_itself(spark, small_dir, capsys):
    root = tempfile.mkdtemp()
    options = ["refresh", small_dir, "--publish-root", root, "--state", "07", "--county", "114", "--vintages"]
    main([*options, "2022"])
    assert os.listdir(root) == []
    main([*options, "2022", "--publish"])
    main([*options, "2023", "--publish"])
    years = {r.Year for r in read_published(spark, root, "income_by_age").select("Year").distinct().collect()}
    assert years == {"2018-2022", "2019-2023"}
    geographies = read_published(spark, root, "income_by_age").select("Geography").distinct().count()
    assert geographies == 1
    target = f"{tempfile.mkdtemp()}/csv"
    main(["export", root, "--output", target])
    assert {name for name in os.listdir(target) if name.endswith(".csv") and name[0] != "."} == {f"{name}.csv" for name in os.listdir(root)}
    with open(f"{target}/income_by_age.csv") as lines:
        assert next(lines) == "Geography,Year,Age,Median HH Income\n"


def test_a_delivery_that_lands_in_parts_is_taken_in_whole(spark, small_dir):
    t, root = SurveyTables(spark, small_dir), tempfile.mkdtemp()
    facts = t.facts().where("table_id = 'DP04' and geo_level != 'tract' and vintage = 2023").withColumn("load_id", F.lit(7).cast("long"))
    first = facts.agg(F.min("GEOID")).first()[0]
    refresh_new_deliveries(spark, facts.where(F.col("GEOID") == first), t.labels(), t.states(), root)
    assert read_published(spark, root, "median_home_value").count() == 1
    assert refresh_new_deliveries(spark, facts, t.labels(), t.states(), root).count() > 0
    assert read_published(spark, root, "median_home_value").count() == facts.select("GEOID").distinct().count() > 1
    assert refresh_new_deliveries(spark, facts, t.labels(), t.states(), root).isEmpty()


def test_fingerprints_and_csv_tell_null_from_empty(spark):
    columns = "a string, b string"
    assert fingerprint(spark.createDataFrame([("x", None)], columns), ["a", "b"]) != fingerprint(spark.createDataFrame([(None, "x")], columns), ["a", "b"])
    rows = [(" blanks ", ""), (None, 'say "hi", then\nleave'), ("a\\b", "é"), ("", None)]
    path = f"{tempfile.mkdtemp()}/csv"
    frame = spark.createDataFrame(rows, columns)
    frame.write.options(**CSV_OPTIONS).csv(path)
    assert same(scan_history(spark, path, frame.schema, fmt="csv"), frame)
