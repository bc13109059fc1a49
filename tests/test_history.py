"""Reading published history with declared types."""

from __future__ import annotations

import os
import tempfile

from dwellstat import schemas
from dwellstat.sinks.publish import publish_table, read_published
from dwellstat.sources.history import scan_history
from dwellstat.sources.tables import SurveyTables

TRACT = schemas.INDICATOR_SCHEMAS["median_home_value_tract"]
HOME = schemas.INDICATOR_SCHEMAS["median_home_value"]


def test_missing_history_is_an_empty_table_with_declared_types(spark):
    df = scan_history(spark, os.path.join(tempfile.mkdtemp(), "never-published"), TRACT)
    assert df.count() == 0 and df.schema == TRACT


def test_csv_history_keeps_leading_zeros(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "tract.csv")
    # Made-up exported tract rows; the second has no value.
    with open(path, "w") as fh:
        fh.write("GEOID,Tract,Year,Home_Value\n07114000100,Census Tract 1,2019-2023,150000\n"
                 "07114000200,Census Tract 2,2019-2023,\n")
    rows = scan_history(spark, path, TRACT, fmt="csv").collect()
    assert [tuple(r) for r in rows] == [("07114000100", "Census Tract 1", "2019-2023", 150000.0),
                                        ("07114000200", "Census Tract 2", "2019-2023", None)]


def test_published_table_reads_back_as_the_same_multiset(spark, base_dir):
    t = SurveyTables(spark, base_dir)
    history = scan_history(spark, t.history_path("median_home_value"), HOME)
    root = tempfile.mkdtemp(prefix="published-")
    publish_table(spark, history, root, "median_home_value")
    back = read_published(spark, root, "median_home_value", HOME)
    assert back.schema == HOME
    assert back.count() == history.count()
    assert back.exceptAll(history).count() == 0 and history.exceptAll(back).count() == 0
    sibling = os.path.join(root, "other")
    os.makedirs(sibling)
    publish_table(spark, history, root, "median_home_value")
    assert os.listdir(sibling) == []
