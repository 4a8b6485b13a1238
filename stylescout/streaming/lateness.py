"""Late deliveries per match, counted by a streaming aggregate.

The stream is joined to the match listings (static, broadcast after a size
check) for kick-off times.  A watermark on ``ingested_at`` bounds how long
Spark waits for out-of-order deliveries; the aggregate is keyed by match
only, so its state is one small row per match, and no row is ever dropped
for arriving late.  Each trigger's updated rows are upserted into the report
table by match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..operators.quality import delivery_delays, late_counts
from ..sources.tables import upsert_table
from .events import stage_name


def late_report_stream(
    events: DataFrame, listings: DataFrame, late_after_seconds: int = 3600, watermark: str = "72 hours"
) -> DataFrame:
    """Streaming ``(match_id, n_rows, n_late, max_delay_seconds)`` over delivered rows."""
    return late_counts(delivery_delays(events.withWatermark("ingested_at", watermark), listings, late_after_seconds))


def run_late_report(
    events: DataFrame, listings: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the report: update mode, each trigger's rows upserted into ``table`` by match."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_table(batch, table, ["match_id"], stage_name=stage_name(batch, batch_id))

    writer = (
        late_report_stream(events, listings)
        .writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
