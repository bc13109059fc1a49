"""Alarms for incomplete deliveries, exports of all tables, and the feed of published changes."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import datetime

import pytest

from compare import duckdb_rows
from dwellstat import schemas
from dwellstat.plans import changes, jobs
from dwellstat.sinks.publish import committed_versions, export_tables, publish_table
from dwellstat.sources.history import scan_history
from dwellstat.sources.tables import HISTORY_TABLES

START = datetime(2024, 1, 1)


def test_exported_cells_come_back_as_published(spark, base_dir):
    found = Counter((r.indicator, *(frozenset(cells.items()) for cells in (r.texts, r.numbers))) for r in jobs.export_published_tables(spark, base_dir).collect())
    expected = Counter()
    for name, table in HISTORY_TABLES.items():
        fields = schemas.INDICATOR_SCHEMAS[name].fields
        texts = [f.name for f in fields if f.dataType.simpleString() == "string"]
        numbers = [f.name for f in fields if f.dataType.simpleString() == "double"]
        _, rows = duckdb_rows(f"SELECT {', '.join(texts + numbers)} FROM {table}", base_dir)
        shown = [schemas.DISPLAY_NAMES.get(column, column) for column in texts + numbers]
        expected.update((name, frozenset(zip(shown[:len(texts)], row)), frozenset(zip(shown[len(texts):], row[len(texts):]))) for row in rows)
    assert found == expected


def test_one_ordered_file_for_each_table(spark):
    """Awkward texts, made up for the test."""
    root, target = tempfile.mkdtemp(), tempfile.mkdtemp() + "/csv"
    schema = schemas.INDICATOR_SCHEMAS["median_home_value"]
    rows = [(" b ", "01", 2.0), ('say "hi", then\nleave', "", None), ("", None, 1e7), (" b ", "01", 2.0)]
    frame = spark.createDataFrame([(*row, at) for at, row in enumerate(rows)], "Geography string, Year string, Home_Value double, _at int").repartition(3)
    publish_table(spark, frame, root, "median_home_value", [frame["_at"]])
    files = export_tables(spark, root, target, ["median_home_value", "income_by_age"], {"Home_Value": "Value ($)"})
    assert files == [f"{target}/median_home_value.csv"]
    with open(files[0]) as lines:
        assert next(lines) == "Geography,Year,Value ($)\n"
    assert [tuple(r) for r in scan_history(spark, files[0], schema, fmt="csv").collect()] == [(*row[:2], None if row[2] is None else row[2]) for row in rows]
    with pytest.raises(FileExistsError):
        export_tables(spark, root, target, ["median_home_value"], {})


def test_feed_turns_one_version_into_the_next(spark, small_dir):
    root = tempfile.mkdtemp()
    schema = schemas.INDICATOR_SCHEMAS["median_home_value"]
    old = [("A", "p", 1.0), ("A", "p", 1.0), ("B", None, None), ("C", "p", 3.0)]
    new = [("A", "p", 1.0), ("B", None, None), ("C", "p", None), ("D", "p", 4.0), ("D", "p", 4.0)]
    for rows in (old, new):
        publish_table(spark, spark.createDataFrame(rows, schema), root, "median_home_value")
    feed = [(*r.texts, *r.numbers, r.copies) for r in changes.published_changes(spark, root, "median_home_value").collect()]
    assert Counter({tuple(row): copies for *row, copies in feed}) == Counter({("A", "p", 1.0): -1, ("C", "p", 3.0): -1, ("C", "p", None): 1, ("D", "p", 4.0): 2})
    first = committed_versions(spark, root, "median_home_value")[0]
    assert changes.published_changes(spark, root, "median_home_value", first, first).isEmpty()
    with pytest.raises(ValueError):
        changes.published_changes(spark, root, "income_by_age")


def test_feed_of_the_histories(spark, small_dir):
    feed = {}
    for r in jobs.published_changes_feed(spark, small_dir).collect():
        feed.setdefault(r.indicator, Counter())[(*r.texts, *r.numbers)] = r.copies
    for name, table in HISTORY_TABLES.items():
        columns = sorted(schemas.INDICATOR_SCHEMAS[name].fields, key=lambda f: f.dataType.simpleString() == "double")
        listed = ", ".join(f.name for f in columns)
        before = Counter(duckdb_rows(f"SELECT {listed} FROM {table}", small_dir)[1])
        after = Counter(duckdb_rows(f"SELECT {listed} FROM ({jobs.PUBLISH_SQL['publish_' + name]})", small_dir)[1])
        after.subtract(before)
        assert {row: copies for row, copies in after.items() if copies} == feed[name]
