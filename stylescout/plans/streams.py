"""Streaming queries over the delivered event table, read as a stream of arriving files.

Each query consumes what has arrived (``availableNow``) into tables under the
output root, with its checkpoint beside them, and returns the final result read
back from those tables.  Called again, it goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import vocabulary as V
from ..sources.events import competition_listings, latest_listings
from ..sources.schema import EVENT_HEADER_COLUMNS
from ..sources.tables import job_table_path, path_exists, read_keyed_table, read_matches, table_path
from ..streaming import minutes as SM
from ..streaming.events import event_stream, run_batches, stream_event_table
from ..streaming.lateness import run_late_report
from .minutes import STINTS_SQL
from .profiles import rate_sql


def stream_source(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path the file stream source accepts for a table: its folder, or a glob naming its one file."""
    path = table_path(data_dir, name)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_ingest_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table kept current from the delivered rows read as a stream."""
    base = job_table_path(spark, "stream_events", data_dir)
    source = stream_source(spark, data_dir, "match_events")
    table = stream_event_table(spark, source, f"{base}/events", f"{base}/checkpoint")
    return table.select(*EVENT_HEADER_COLUMNS)


def _contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    base = job_table_path(spark, "stream_contributions", data_dir)
    listings = competition_listings(read_matches(spark, data_dir), V.DEFAULT_COMPETITION_ID)
    handler = SM.contribution_handler(spark, f"{base}/events", f"{base}/contributions", listings)
    stream = event_stream(spark, stream_source(spark, data_dir, "match_events"))
    run_batches(stream, handler, f"{base}/checkpoint").awaitTermination()
    if not path_exists(spark, f"{base}/contributions/_SUCCESS"):
        return spark.createDataFrame(
            [],
            "match_id bigint, player_id bigint, minutes_played int, n_attacking bigint, xg double, npxg double, "
            "assists array<struct<shooter_id: bigint, xa: double>>",
        )
    return SM.read_contributions(spark, f"{base}/contributions")


def stream_minutes_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total minutes per player of competition 37, maintained match by match from the event stream."""
    return SM.minutes_from(_contributions(spark, data_dir))


def stream_player_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """xG and non-penalty xG per 90 of competition-37 attackers, maintained from the event stream."""
    return SM.xg_from(_contributions(spark, data_dir))


def stream_player_xa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected assists per 90 of competition-37 attackers, whichever of an assist and its shot arrives first."""
    return SM.xa_from(_contributions(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed match: delivered rows, rows later than an hour after the action, and the largest delay."""
    base = job_table_path(spark, "late_report", data_dir)
    listings = latest_listings(read_matches(spark, data_dir))
    stream = event_stream(spark, stream_source(spark, data_dir, "match_events"))
    run_late_report(stream, listings, f"{base}/report", f"{base}/checkpoint").awaitTermination()
    if not path_exists(spark, f"{base}/report/_SUCCESS"):
        return spark.createDataFrame([], "match_id bigint, n_rows bigint, n_late bigint, max_delay_seconds bigint")
    return read_keyed_table(spark, f"{base}/report").select("match_id", "n_rows", "n_late", "max_delay_seconds")


# Reference SQL of the streaming queries' final results.
STREAM_MINUTES_PLAYED_SQL = STINTS_SQL + "\nSELECT player_id, total_minutes FROM totals"
STREAM_PLAYER_XG_SQL = rate_sql(["xg", "npxg"])
STREAM_PLAYER_XA_SQL = rate_sql(["xa"])
LATE_EVENT_REPORT_SQL = """
WITH listing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) AS rn FROM matches
  ) WHERE rn = 1
),
d AS (
  SELECT e.match_id, CAST(floor(CAST(epoch_us(e.ingested_at) - epoch_us(l.kick_off)
      - CAST(e.minute * 60 + e.second + CASE WHEN e.period = 2 THEN 900 ELSE 0 END AS BIGINT) * 1000000
    AS DECIMAL(38, 0)) / 1000000) AS BIGINT) AS delay
  FROM match_events e JOIN listing l USING (match_id)
)
SELECT match_id, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3600) AS n_late, max(delay) AS max_delay_seconds
FROM d GROUP BY match_id"""
