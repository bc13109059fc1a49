"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from dwellstat.plans import jobs, quality, summaries
from dwellstat.plans.indicators import INDICATORS, derive_indicator
from dwellstat.sources import dictionary, extracts
from dwellstat.sources import facts as facts_scans
from dwellstat.sources.facts import current_facts
from dwellstat.sources.tables import SurveyTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", list(INDICATORS))
def test_indicator_plan_pushes_filters_and_broadcasts_dimensions(spark, small_dir, capsys, name):
    t = SurveyTables(spark, small_dir)
    plan = plan_text(derive_indicator(name, t.facts(), t.labels(), t.states()), capsys)
    spec = INDICATORS[name]
    assert f"EqualTo(table_id,{spec.table_id})" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def _node_numbers(plan: str, name: str, marker: str = "") -> list[int]:
    """Numbers of the formatted plan's node details named ``name`` whose text holds ``marker``."""
    found = []
    for block in re.split(r"\n(?=\(\d+\) )", plan):
        m = re.match(r"\((\d+)\) (\w+)", block)
        if m and m.group(2) == name and marker in block:
            found.append(int(m.group(1)))
    return found


def test_current_facts_limits_each_key_before_the_shuffle(spark, small_dir, capsys):
    plan = plan_text(current_facts(SurveyTables(spark, small_dir).facts()), capsys)
    partial = _node_numbers(plan, "WindowGroupLimit", "Partial")
    final = _node_numbers(plan, "WindowGroupLimit", "Final")
    exchanges = _node_numbers(plan, "Exchange")
    sorts = _node_numbers(plan, "Sort")
    # Nodes are numbered from the scan upwards: the shuffle comes first, so that no task sorts whole files, then one sort and the only limit.
    assert not partial and len(final) == len(exchanges) == len(sorts) == 1
    assert exchanges < sorts < final


@pytest.mark.parametrize("name", ["current_facts", "significant_changes", "revised_estimates", "level_breaks", "label_facts"])
def test_facts_are_dealt_out_by_geography_and_sorted_once(spark, small_dir, capsys, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir), capsys)
    assert _node_numbers(plan, "Exchange") == _node_numbers(plan, "Exchange", "hashpartitioning(GEOID")
    assert len(_node_numbers(plan, "Exchange")) == len(_node_numbers(plan, "Sort")) == 1


@pytest.mark.parametrize("name", ["significant_changes", "label_facts"])
def test_tasks_follow_the_number_of_facts(spark, small_dir, capsys, monkeypatch, name):
    monkeypatch.setattr(facts_scans, "FACTS_PER_TASK", 100)
    tasks = SurveyTables(spark, small_dir).facts().count() // 100 + 1
    plan = plan_text(getattr(jobs, name)(spark, small_dir), capsys)
    assert re.search(rf"hashpartitioning\(GEOID#\d+, {tasks}\)", plan)


@pytest.mark.parametrize("name", ["significant_changes", "label_facts"])
def test_tasks_grow_before_shuffled_rows_are_held_in_memory(spark, small_dir, capsys, monkeypatch, name):
    facts = SurveyTables(spark, small_dir).facts().count()
    for per_task, tasks in ((facts // 300, 200), (facts // 3000, facts // (facts // 3000 * facts_scans.MOST_TIMES) + 1)):
        monkeypatch.setattr(facts_scans, "FACTS_PER_TASK", per_task)
        plan = plan_text(getattr(jobs, name)(spark, small_dir), capsys)
        assert re.search(rf"hashpartitioning\(GEOID#\d+, {tasks}\)", plan)


@pytest.mark.parametrize("most_rows, join, shuffles", [(dictionary.BROADCAST_ROWS, "BroadcastHashJoin", 1), (10, "ShuffledHashJoin", 3)])
def test_facts_are_not_sorted_again_for_their_labels(spark, small_dir, capsys, monkeypatch, most_rows, join, shuffles):
    t = SurveyTables(spark, small_dir)
    expected = summaries.label_facts(t.facts(), t.labels())
    monkeypatch.setattr(dictionary, "BROADCAST_ROWS", most_rows)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labelled = summaries.label_facts(t.facts(), t.labels())
        plan = plan_text(labelled, capsys)
        assert labelled.exceptAll(expected).isEmpty() and labelled.count() == expected.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert _node_numbers(plan, join) and len(_node_numbers(plan, "Sort")) == 1
    assert len(_node_numbers(plan, "Exchange")) == shuffles


def test_delivery_profile_shuffles_single_facts_once(spark, small_dir, capsys):
    plan = plan_text(quality.delivery_profile(SurveyTables(spark, small_dir).facts()), capsys)
    by_code = _node_numbers(plan, "Exchange", "variable#")
    assert len(by_code) == 1 and by_code == _node_numbers(plan, "Exchange", "hashpartitioning(GEOID")


def test_views_use_no_python(spark, small_dir, capsys):
    t = SurveyTables(spark, small_dir)
    frames = [
        summaries.approx_geographies_per_table(t.facts()), summaries.tract_home_value_quantiles(t.facts()),
        summaries.state_total_housing_units(t.facts(), t.states()), quality.revised_estimates(t.facts()),
        quality.delivery_profile(t.facts()), quality.indicator_completeness(t.facts(), t.labels()),
        quality.band_domain_check(t.facts(), t.labels()), extracts.decode_extract_rows(t.raw_extracts()),
        extracts.extract_rows(extracts.check_extracts(t.raw_extracts())),
    ]
    for df in frames:
        plan = plan_text(df, capsys)
        assert not any(node in plan for node in PYTHON_NODES)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_label_join_reads_only_needed_columns(spark, small_dir, capsys):
    t = SurveyTables(spark, small_dir)
    plan = plan_text(derive_indicator("median_home_value_tract", t.facts(), t.labels(), t.states()), capsys)
    scan = plan[plan.index("survey_facts.parquet"):]
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "moe" not in read_schema
    assert "In(variable, [DP04_0089])" in plan or "EqualTo(variable,DP04_0089)" in plan
