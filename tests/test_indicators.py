"""Each indicator table against its reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from dwellstat.plans.indicators import INDICATOR_SQL, INDICATORS, derive_indicator
from dwellstat.sources.tables import SurveyTables


@pytest.mark.parametrize("name", list(INDICATORS))
def test_indicator_matches_reference_sql(spark, base_dir, name):
    t = SurveyTables(spark, base_dir)
    df = derive_indicator(name, t.facts(), t.labels(), t.states())
    n = assert_same_rows(df, INDICATOR_SQL[name], base_dir)
    assert n > 0
