"""Job-level checks for the jobs whose results have no single SQL statement."""

from __future__ import annotations

from compare import duckdb_rows
from dwellstat.plans import jobs
from dwellstat.plans.indicators import INDICATOR_SQL, INDICATORS


def test_refresh_counts_match_sql_counts(spark, base_dir):
    summary = {r.indicator: (r.new_rows, r.published_rows) for r in jobs.publish_dry_run(spark, base_dir).collect()}
    assert set(summary) == set(INDICATORS)
    for name in INDICATORS:
        _, new = duckdb_rows(f"SELECT count(*) FROM ({INDICATOR_SQL[name]})", base_dir)
        _, published = duckdb_rows(f"SELECT count(*) FROM ({jobs.PUBLISH_SQL['publish_' + name]})", base_dir)
        assert summary[name] == (new[0][0], published[0][0]), name
    published = {r.indicator: (r.new_rows, r.published_rows) for r in jobs.refresh_all_indicators(spark, base_dir).collect()}
    assert published == summary


def test_export_ordered_csv_laws(spark, base_dir):
    rows = sorted(jobs.export_ordered_csv(spark, base_dir).collect(), key=lambda r: r.row_pos)
    assert [r.row_pos for r in rows] == list(range(1, len(rows) + 1))
    _, merged = duckdb_rows(jobs.PUBLISH_SQL["publish_median_home_value"], base_dir)
    exported = sorted(((r.Geography, r.Year, r.Home_Value) for r in rows), key=repr)
    assert exported == sorted((tuple(r) for r in merged), key=repr)
    years = [r.Year for r in rows]
    assert years == sorted(years, reverse=True)
    _, new = duckdb_rows(INDICATOR_SQL["median_home_value"], base_dir)
    new_rows = {tuple(r) for r in new}
    for year in set(years):
        flags = [(r.Geography, r.Year, r.Home_Value) in new_rows for r in rows if r.Year == year]
        assert flags == sorted(flags, reverse=True), year
