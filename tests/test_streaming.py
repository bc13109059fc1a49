"""The streamed current-facts table equals the batch reduction whatever the arrival order."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from dwellstat.sources.facts import current_facts
from dwellstat.sources.tables import SurveyTables
from dwellstat.streaming import current_facts as stream


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_batch_with_late_rows_and_restarts(spark, base_dir):
    work = tempfile.mkdtemp(prefix="current-")
    facts = SurveyTables(spark, base_dir).facts()
    # Newest deliveries land first and the oldest last, so late rows of older deliveries must not win.
    bucket = F.ntile(3).over(Window.orderBy(F.col("loaded_at").desc()))
    staged = facts.withColumn("_drop", bucket)
    root, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    for n in (1, 2, 3):
        folder = os.path.join(work, "landing", f"drop{n}")
        staged.where(F.col("_drop") == n).drop("_drop").write.parquet(folder)
        stream.update_available(spark, folder, root, checkpoint + str(n))
        if n == 2:
            assert stream.compact_current_facts(spark, root) is not None
    assert _same(stream.read_current_facts(spark, root), current_facts(facts))


def test_replayed_batch_repeats_nothing(spark, small_dir):
    work = tempfile.mkdtemp(prefix="current-")
    facts = SurveyTables(spark, small_dir).facts()
    facts.write.parquet(os.path.join(work, "landing"))
    root = os.path.join(work, "table")
    stream.update_available(spark, os.path.join(work, "landing"), root, os.path.join(work, "ck"))
    # A restart without its checkpoint replays every file.
    stream.update_available(spark, os.path.join(work, "landing"), root, os.path.join(work, "ck-fresh"))
    assert _same(stream.read_current_facts(spark, root), current_facts(facts))


def test_changes_are_merged_by_one_shuffle_of_whole_geographies(spark, small_dir):
    work = tempfile.mkdtemp(prefix="current-")
    SurveyTables(spark, small_dir).facts().write.parquet(os.path.join(work, "landing"))
    for n in (1, 2):
        stream.update_available(spark, os.path.join(work, "landing"), os.path.join(work, "table"), os.path.join(work, f"ck{n}"))
    plan = stream.read_current_facts(spark, os.path.join(work, "table"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Exchange hashpartitioning(GEOID#") == 1
