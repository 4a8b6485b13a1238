"""Keep the deduplicated event table current from a stream of delivered rows.

Each micro-batch is upserted into the event table keyed by id; the latest
``ingested_at`` wins whatever order rows arrive in.  Progress lives in the
stream's checkpoint, and each batch stages its merged buckets under its batch
id, so a batch replayed after a stop neither loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.ingest import merge_events, read_merged
from ..sources.schema import MATCH_EVENTS


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered event rows as a stream from the Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(MATCH_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch, batch_id)`` for each micro-batch.

    ``available_now`` processes what has arrived and stops (a scheduled run);
    otherwise the query runs on with ``processing_time`` triggers.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stage_name(batch: DataFrame, batch_id: int) -> str:
    """A name for what a micro-batch writes, the same when it is replayed and that of no other stream's batch."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not stream:
        raise RuntimeError("a micro-batch can only be handled inside its stream")
    return f"{stream}-{batch_id}"


def upsert_events(table: str) -> Callable[[DataFrame, int], None]:
    """A batch handler that merges the batch into the event table at ``table``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_events(batch, table, stage_name=stage_name(batch, batch_id))

    return handle


def stream_event_table(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume what has arrived under ``source`` into the event table; return the table.

    Call again after more files arrive: the checkpoint resumes where the last
    run stopped.
    """
    query = run_batches(event_stream(spark, source, max_files_per_trigger), upsert_events(table), checkpoint)
    query.awaitTermination()
    return read_merged(spark, table)
