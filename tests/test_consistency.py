"""Totals against their parts, and breaks in the level of a series."""

from __future__ import annotations

from datetime import datetime

from compare import assert_same_rows, duckdb_rows
from dwellstat import schemas
from dwellstat.plans import jobs
from dwellstat.plans.consistency import TOTALS_AGAINST_PARTS_SQL, level_breaks, totals_against_parts
from dwellstat.sources.facts import CURRENT_FACTS_CTE

AT = datetime(2024, 1, 1)


def fact(geoid, variable, vintage, estimate, moe, load=1):
    return (geoid, "X", variable, estimate, moe, vintage, "T", "county", "01", "001", load, AT)


def test_totals_match_reference_sql(spark, base_dir):
    assert assert_same_rows(jobs.totals_against_parts(spark, base_dir), TOTALS_AGAINST_PARTS_SQL, base_dir) > 0


def test_tree_of_totals_by_hand(spark):
    labels = [("T_1", "E!!All"), ("T_2", "E!!All!!Owned"), ("T_3", "E!!All!!Rented"), ("T_4", "E!!All!!Rented!!Cash!!Low"),
              ("T_5", "E!!All!!Median"), ("T_6", "E!!All"), ("T_7", "E!!Allied")]
    facts = [fact("a", "T_1", 2023, 10.0, 3.0), fact("a", "T_2", 2023, 4.1, 0.0), fact("a", "T_3", 2023, 10.2, 4.0), fact("a", "T_6", 2023, 14.0, 0.0),
             fact("a", "T_4", 2023, 99.0, 1.0), fact("a", "T_4", 2023, 10.0, 0.0, load=2), fact("b", "T_1", 2023, 1.0, 1.0), fact("b", "T_2", 2023, 1.0, 1.0)]
    found = totals_against_parts(spark.createDataFrame(facts, schemas.FACTS),
                                 spark.createDataFrame([(2023, "p", code, label, None) for code, label in labels], schemas.LABELS)).collect()
    assert {(r.GEOID, r.variable, r.parts, r.total, r.parts_sum, r.margin, r.agrees) for r in found} == {
        ("a", "T_1", 2, 10.0, 14.3, 5.0, True), ("a", "T_6", 2, 14.0, 14.3, 4.0, True), ("a", "T_3", 1, 10.2, 10.0, 4.0, True)}


def test_level_breaks_by_hand(spark):
    def series(geoid, values, moe=1.645):
        return [fact(geoid, "T_1", 2010 + at, value, moe) for at, value in enumerate(values)]

    rows = (series("two", [1.0, 1.0, 1.0, 9.0, 9.0, 9.0, 5.0, 5.0, 5.0]) + series("steady", [1.0, 2.0, 1.0, 2.0, 1.0, 2.0])
            + series("short", [1.0, 1.0, 50.0, 50.0, 50.0]) + series("vague", [1.0, 1.0, 1.0, 9.0, 9.0, 9.0], 100.0)
            + series("gaps", [1.0, None, 1.0, 1.0, 9.0, 9.0, 9.0]) + series("free", [1.0, 1.0, 1.0, 9.0, 9.0, 9.0], 0.0))
    found = level_breaks(spark.createDataFrame(rows, schemas.FACTS)).collect()
    assert sorted((r.GEOID, r.vintage, r.before, r.after, round(r.gain, 6)) for r in found) == [
        ("gaps", 2014, 1.0, 9.0, 96.0), ("two", 2013, 1.0, 7.0, 72.0), ("two", 2016, 9.0, 5.0, 24.0)]


def test_facts_with_infinite_margins_break_no_series(spark):
    rows = [fact(geoid, "T_1", 2010 + at, value, moe) for geoid, margins in (("unsure", [float("inf")] * 3 + [1.645] * 3), ("sure", [1.645] * 6))
            for at, (value, moe) in enumerate(zip([1.0, 1.0, 1.0, 9.0, 9.0, 9.0], margins))]
    assert [(r.GEOID, r.vintage) for r in level_breaks(spark.createDataFrame(rows, schemas.FACTS)).collect()] == [("sure", 2013)]


def misfit(stretch):
    """Weighted squared distance from the weighted mean."""
    weights = [(1.645 / moe) ** 2 for _, _, moe in stretch]
    mean = sum(w * value for w, (_, value, _) in zip(weights, stretch)) / sum(weights)
    return sum(w * (value - mean) ** 2 for w, (_, value, _) in zip(weights, stretch))


def cut_vintages(stretch, min_gain):
    """The cuts by trying each place and measuring both sides anew."""
    gains = [(misfit(stretch) - misfit(stretch[:at]) - misfit(stretch[at:]), -at) for at in range(3, len(stretch) - 2)]
    gain, at = max(gains, default=(0, 0))
    return [stretch[-at][0], *cut_vintages(stretch[:-at], min_gain), *cut_vintages(stretch[-at:], min_gain)] if gain > min_gain else []


def test_level_breaks_match_brute_force(spark, base_dir):
    series = {}
    for geoid, code, *row in duckdb_rows("WITH " + CURRENT_FACTS_CTE + """SELECT GEOID, variable, vintage, estimate, moe FROM current_facts
            WHERE estimate IS NOT NULL AND moe != 0 ORDER BY ALL""", base_dir)[1]:
        series.setdefault((geoid, code), []).append(row)
    expected = sorted((*key, vintage) for key, stretch in series.items() for vintage in cut_vintages(stretch, 2.0))
    found = level_breaks(spark.read.schema(schemas.FACTS).parquet(f"{base_dir}/survey_facts.parquet"), min_gain=2.0).collect()
    assert expected and sorted((r.GEOID, r.variable, r.vintage) for r in found) == expected
