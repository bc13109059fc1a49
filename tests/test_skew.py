"""Hot keys: one key, state or group of copies holding a third of all rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from dwellstat import schemas
from dwellstat.plans import quality, summaries
from dwellstat.sources import facts as facts_scans
from dwellstat.sources.facts import current_facts
from dwellstat.streaming.current_facts import apply_batch, read_current_facts


def skewed_facts(spark, n_other: int = 20000):
    """Made-up facts: a third of the rows are copies of one delivery of one key, plus a hot state."""
    base = datetime.datetime(2024, 1, 1)
    hot_copies = n_other // 2
    spark_range = spark.range(n_other + hot_copies)
    i = F.col("id")
    hot = i < hot_copies
    return spark_range.select(
        F.when(hot, F.lit("84001")).otherwise(F.format_string("%02d%03d", (i % 20) + 1, i % 97)).alias("GEOID"),
        F.lit("Hot County, Jorvale").alias("NAME"),
        F.when(hot, F.lit("B25001_001")).otherwise(F.format_string("DP04_%04d", i % 300)).alias("variable"),
        F.when(hot, F.lit(5.0)).otherwise((i % 1000).cast("double")).alias("estimate"),
        F.lit(None).cast("double").alias("moe"),
        F.when(hot, F.lit(2023)).otherwise(2010 + (i % 14)).cast("int").alias("vintage"),
        F.when(hot, F.lit("B25001")).otherwise(F.lit("DP04")).alias("table_id"),
        F.lit("county").alias("geo_level"),
        F.when(hot, F.lit("84")).otherwise(F.format_string("%02d", (i % 20) + 1)).alias("state_fips"),
        F.lit("001").alias("county_fips"),
        F.when(hot, F.lit(7)).otherwise(i).cast("long").alias("load_id"),
        F.when(hot, F.lit(base)).otherwise(F.lit(base) + F.make_interval(secs=i % 5000)).alias("loaded_at"),
    ).select(*schemas.FACTS.fieldNames())


def test_hot_group_of_copies_reduces_to_one_row(spark):
    facts = skewed_facts(spark)
    cur = current_facts(facts)
    hot = cur.where((F.col("GEOID") == "84001") & (F.col("variable") == "B25001_001")).collect()
    assert len(hot) == 1 and hot[0].estimate == 5.0
    keys = facts.select("vintage", "GEOID", "variable").distinct().count()
    assert cur.count() == keys


def test_hot_state_totals_and_profiles_stay_exact(spark):
    facts = skewed_facts(spark)
    states = spark.createDataFrame([("84", "Jorvale", "JV")], schemas.STATES)
    totals = {(r.state_fips, r.vintage): r for r in summaries.state_total_housing_units(facts, states).collect()}
    assert totals[("84", 2023)].counties == 1 and totals[("84", 2023)].total_units == 5.0
    profile = {(r.table_id, r.vintage): r for r in quality.delivery_profile(facts).collect()}
    hot = profile[("B25001", 2023)]
    assert hot.rows == facts.where(F.col("table_id") == "B25001").count()
    assert hot.deliveries == 1 and hot.redelivered == 0 and hot.geographies == 1
    assert quality.revised_estimates(facts).where(F.col("GEOID") == "84001").count() == 0


def test_more_streamed_facts_are_merged_by_more_tasks(spark, tmp_path, monkeypatch):
    facts = skewed_facts(spark)
    monkeypatch.setattr(facts_scans, "FACTS_PER_TASK", 1000)
    apply_batch(facts, 0, str(tmp_path))
    assert len(list(tmp_path.glob("changes/*/part-*.parquet"))) > 20
    assert read_current_facts(spark, str(tmp_path)).count() == facts.select("vintage", "GEOID", "variable").distinct().count()
