"""A table of current facts kept up to date as deliveries land.

The table is an upsert on vintage, geography and variable, stored merge-on-read:

* every micro-batch is reduced to its latest delivery per key and written as a
  new change folder under ``<root>/changes``, with a name of its own;
* :func:`compact_current_facts` folds changes into a snapshot, which also lists
  the change folders it contains;
* readers take one snapshot and every committed change that it does not list,
  and reduce them to the latest delivery per key (greatest ``loaded_at``, then
  ``load_id``). Neither clocks nor the order of commits matter, and a late row of
  an older delivery never replaces a newer one.

A replayed micro-batch after a restart writes rows identical to the first
attempt, which the per-key reduction collapses, so restarts neither lose nor
repeat a row. Nothing is ever deleted or rewritten in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dwellstat import schemas
from dwellstat.sinks.publish import hadoop_path
from dwellstat.sources.facts import current_facts
from dwellstat.streaming.landing import FILES_PER_BATCH, landed_stream

COLUMNS = schemas.FACTS.fieldNames()


def apply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Upsert one micro-batch: its latest row per key, written as a new change folder."""
    latest = current_facts(batch.select(*COLUMNS))
    latest.write.mode("errorifexists").parquet(f"{root}/changes/change-{uuid.uuid4().hex}")


def start_current_facts_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                               files_per_batch: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Keep ``root`` up to date with the fact files of the landed table ``source``."""
    stream = landed_stream(spark, source, schemas.FACTS, files_per_batch)
    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, root))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def update_available(spark: SparkSession, source: str, root: str, checkpoint: str,
                     files_per_batch: int = FILES_PER_BATCH) -> None:
    """Apply every fact file landed so far and return once it is committed."""
    query = start_current_facts_stream(spark, source, root, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _committed(spark: SparkSession, folder: str, rows: str = "") -> set[str]:
    """Names below ``folder`` whose rows carry Spark's ``_SUCCESS`` marker."""
    store, base = hadoop_path(spark, folder)
    if not store.exists(base):
        return set()
    names = [status.getPath().getName() for status in store.listStatus(base)]
    return {name for name in names if store.exists(hadoop_path(spark, f"{folder}/{name}{rows}/_SUCCESS")[1])}


def _newest_snapshot(spark: SparkSession, root: str) -> tuple[str | None, set[str]]:
    """The snapshot that contains most changes, and their names: one for each micro-batch so far."""
    found = [(name, {row.change for row in spark.read.parquet(f"{root}/snapshots/{name}/contains").collect()})
             for name in _committed(spark, f"{root}/snapshots", "/rows")]
    return max(found, key=lambda snapshot: (len(snapshot[1]), snapshot[0]), default=(None, set()))


def _current(spark: SparkSession, root: str, changes: set[str]) -> DataFrame:
    """One row per key from the newest snapshot and those of ``changes`` that it does not contain.

    Each snapshot and each change folder already holds one row per key, so a
    single source is returned as it is; several are reduced per key.
    """
    snapshot, contained = _newest_snapshot(spark, root)
    sources = [f"{root}/snapshots/{snapshot}/rows"] * (snapshot is not None)
    sources += [f"{root}/changes/{name}" for name in sorted(changes - contained)]
    if not sources:
        return spark.createDataFrame([], schemas.FACTS)
    rows = spark.read.schema(schemas.FACTS).parquet(*sources).select(*COLUMNS)
    return rows if len(sources) == 1 else current_facts(rows)


def read_current_facts(spark: SparkSession, root: str) -> DataFrame:
    """The current facts table: the latest delivery per key of all committed changes."""
    return _current(spark, root, _committed(spark, f"{root}/changes"))


def compact_current_facts(spark: SparkSession, root: str) -> str | None:
    """Write the current table as a new snapshot of every change committed so far."""
    changes = _committed(spark, f"{root}/changes")
    if not changes:
        return None
    path = f"{root}/snapshots/snapshot-{uuid.uuid4().hex}"
    contained = changes | _newest_snapshot(spark, root)[1]
    spark.createDataFrame([(name,) for name in sorted(contained)], "change string").coalesce(1).write.parquet(f"{path}/contains")
    _current(spark, root, changes).write.mode("errorifexists").parquet(f"{path}/rows")
    return path
