"""Facts stored in folders by vintage, table and level give the same results with pruned reads."""

from __future__ import annotations

import os
import re
import tempfile

from dwellstat.plans.indicators import derive_indicator
from dwellstat.sources.layout import write_partitioned_facts
from dwellstat.sources.tables import SurveyTables


def test_partitioned_facts_give_the_same_indicators_and_prune(spark, base_dir, capsys):
    flat = SurveyTables(spark, base_dir)
    folder = tempfile.mkdtemp(prefix="landed-")
    write_partitioned_facts(flat.facts(), os.path.join(folder, "survey_facts.parquet"))
    for name in ("state_codes", "variable_labels"):
        os.symlink(flat.path(name), os.path.join(folder, f"{name}.parquet"))
    laid_out = SurveyTables(spark, folder)
    assert laid_out.facts().count() == flat.facts().count()
    for name in ("income_by_tenure", "median_home_value_tract", "cost_burden_by_tenure"):
        a = derive_indicator(name, flat.facts(), flat.labels(), flat.states())
        b = derive_indicator(name, laid_out.facts(), laid_out.labels(), laid_out.states())
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    capsys.readouterr()
    derive_indicator("income_by_tenure", laid_out.facts(), laid_out.labels(), laid_out.states()).explain("formatted")
    plan = capsys.readouterr().out
    filters = re.search(r"PartitionFilters: \[(.*)\]", plan).group(1)
    assert "table_id" in filters and "geo_level" in filters
