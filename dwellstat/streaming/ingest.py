"""Streaming ingest of raw API responses as they land.

The landed-responses folder is read as a file stream in arrival order. Each
micro-batch goes through the same validation, decoding and quarantine as the
batch job (:func:`dwellstat.sources.extracts.ingest_extracts`). Progress is
checkpointed by Structured Streaming; a batch replayed after a stop is
harmless because the store skips responses it already holds. Stopping and
restarting at any point therefore neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dwellstat import schemas
from dwellstat.sources.extracts import ingest_extracts
from dwellstat.streaming.landing import FILES_PER_BATCH, landed_stream


def start_extract_stream(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                         files_per_batch: int = FILES_PER_BATCH, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start ingesting the Parquet files of the landed table ``source``.

    ``available_now`` processes what has landed and stops; otherwise the query
    keeps running with the given ``processing_time`` trigger.
    """
    stream = landed_stream(spark, source, schemas.RAW_EXTRACTS, files_per_batch)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_extracts(batch.sparkSession, batch, store_root)

    writer = stream.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                     files_per_batch: int = FILES_PER_BATCH) -> None:
    """Ingest everything landed so far and return once it is committed."""
    query = start_extract_stream(spark, source, store_root, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
