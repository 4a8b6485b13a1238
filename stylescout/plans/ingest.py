"""Queries and jobs on delivered rows: snapshot, merges, the clean event table and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators.rates import attacking_events
from ..sources import ingest as I
from ..sources.events import latest_listings, latest_versions_by_id
from ..sources.schema import EVENT_HEADER_COLUMNS
from ..sources.tables import job_table_path, read_match_events, read_matches
from .base import competition_event_table
from .sql import COMPETITION_EVENTS_SQL


def snapshot_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered event row, written partitioned by competition and read back."""
    path = job_table_path(spark, "raw_events", data_dir)
    table = I.write_snapshot(read_match_events(spark, data_dir), read_matches(spark, data_dir), path)
    return table.select(*EVENT_HEADER_COLUMNS, F.col("competition_id").cast("bigint"))


def merge_event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered rows upserted into an empty event table keyed by id; the latest delivery wins."""
    path = job_table_path(spark, "events", data_dir)
    I.merge_events(read_match_events(spark, data_dir), path)
    return I.read_merged(spark, path).select(*EVENT_HEADER_COLUMNS)


def merge_match_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current listing row per match, upserted from the repeated listings."""
    matches = read_matches(spark, data_dir)
    path = job_table_path(spark, "matches", data_dir)
    I.merge_listings(matches, path)
    return I.read_merged(spark, path).select(*matches.columns)


def ingest_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean event table (latest versions, competition and season attached, malformed rows quarantined)."""
    return I.write_clean_events(
        read_match_events(spark, data_dir),
        read_matches(spark, data_dir),
        job_table_path(spark, "clean_events", data_dir),
        job_table_path(spark, "quarantine", data_dir),
    )


def quarantine_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest event version with each format rule it breaks, also written as a side table."""
    events = read_match_events(spark, data_dir)
    latest = latest_versions_by_id(events)
    broken = Q.broken_rules(latest, read_matches(spark, data_dir), events.select("id"))
    path = job_table_path(spark, "quarantine_rules", data_dir)
    broken.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unlinked_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes whose assisted shot id names no delivered event."""
    events = read_match_events(spark, data_dir)
    return Q.unknown_assisted_shots(latest_versions_by_id(events), events.select("id")).select(
        "id", "match_id", "assisted_shot_id", "kind"
    )


def match_score_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed score against goals found in the events, per played match."""
    events = latest_versions_by_id(read_match_events(spark, data_dir))
    return Q.score_check(events, latest_listings(read_matches(spark, data_dir)))


def split_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event and pass-end coordinates as separate x and y columns."""
    return competition_event_table(spark, data_dir).select("id", "location_x", "location_y", "pass_end_x", "pass_end_y")


def filter_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of competition 37, all seasons, with the season of the match's latest listing."""
    return competition_event_table(spark, data_dir).select(
        "id", "match_id", "season_id", "index", "minute", "type_name", "player_id"
    )


def filter_attacking_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition events made in the attacking positions; minutes play no part."""
    return attacking_events(competition_event_table(spark, data_dir)).select(
        "id", "player_id", "position_name", "type_name"
    )


# Reference SQL of these queries, over views named like the tables.
LATEST_EVENTS_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) AS rn FROM match_events
  ) WHERE rn = 1
),
listing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) AS rn FROM matches
  ) WHERE rn = 1
)"""

MERGE_MATCH_LISTINGS_SQL = LATEST_EVENTS_SQL + "\nSELECT * FROM listing"

MERGE_EVENT_REVISIONS_SQL = (
    LATEST_EVENTS_SQL + "\nSELECT " + ", ".join(f'"{c}"' for c in EVENT_HEADER_COLUMNS) + " FROM latest"
)

SNAPSHOT_RAW_EVENTS_SQL = (
    LATEST_EVENTS_SQL
    + "\nSELECT "
    + ", ".join(f'e."{c}"' for c in EVENT_HEADER_COLUMNS)
    + ", l.competition_id FROM match_events e LEFT JOIN listing l USING (match_id)"
)

INGEST_MATCH_EVENTS_SQL = (
    LATEST_EVENTS_SQL
    + """
SELECT e.id, e.match_id, l.competition_id, l.season_id, e.index, e.period, e.minute, e.second,
  e.type.name AS type_name, e.team.id AS team_id, e.player.id AS player_id, e.player.name AS player_name,
  e.position.name AS position_name, e.location[1] AS location_x, e.location[2] AS location_y, e.ingested_at
FROM latest e JOIN listing l USING (match_id)
WHERE e.location IS NULL OR (len(e.location) = 2
  AND e.location[1] BETWEEN 0 AND 120 AND e.location[2] BETWEEN 0 AND 80)"""
)

QUARANTINE_INVALID_EVENTS_SQL = (
    LATEST_EVENTS_SQL
    + """
SELECT id, match_id, 'location_size' AS reason FROM latest WHERE location IS NOT NULL AND len(location) <> 2
UNION ALL
SELECT id, match_id, 'location_range' FROM latest
WHERE coalesce(location[1] < 0 OR location[1] > 120, false) OR coalesce(location[2] < 0 OR location[2] > 80, false)
UNION ALL
SELECT id, match_id, 'missing_pass_length' FROM latest WHERE type.name = 'Pass' AND pass.length IS NULL
UNION ALL
SELECT id, match_id, 'unknown_assisted_shot' FROM latest
WHERE pass.assisted_shot_id IS NOT NULL AND pass.assisted_shot_id NOT IN (SELECT id FROM match_events)
UNION ALL
SELECT id, match_id, 'missing_shot_body_part' FROM latest WHERE type.name = 'Shot' AND shot.body_part IS NULL
UNION ALL
SELECT id, match_id, 'unlisted_match' FROM latest WHERE match_id NOT IN (SELECT match_id FROM matches)"""
)

UNLINKED_ASSISTS_SQL = (
    LATEST_EVENTS_SQL
    + """
SELECT id, match_id, pass.assisted_shot_id AS assisted_shot_id,
  CASE WHEN pass.goal_assist THEN 'goal_assist' WHEN pass.shot_assist THEN 'shot_assist' ELSE 'other' END AS kind
FROM latest
WHERE pass.assisted_shot_id IS NOT NULL AND pass.assisted_shot_id NOT IN (SELECT id FROM match_events)"""
)

MATCH_SCORE_CHECK_SQL = (
    LATEST_EVENTS_SQL
    + """,
goals AS (
  SELECT l.match_id,
    count(*) FILTER (WHERE (e.type.name = 'Shot' AND e.shot.outcome.name = 'Goal' AND e.team.id = l.home_team_id)
      OR (e.type.name = 'Own Goal Against' AND e.team.id = l.away_team_id)) AS event_home,
    count(*) FILTER (WHERE (e.type.name = 'Shot' AND e.shot.outcome.name = 'Goal' AND e.team.id = l.away_team_id)
      OR (e.type.name = 'Own Goal Against' AND e.team.id = l.home_team_id)) AS event_away
  FROM listing l JOIN latest e USING (match_id) GROUP BY l.match_id
)
SELECT l.match_id, l.home_score AS listed_home, l.away_score AS listed_away,
  CAST(coalesce(g.event_home, 0) AS BIGINT) AS event_home, CAST(coalesce(g.event_away, 0) AS BIGINT) AS event_away,
  coalesce(l.home_score = coalesce(g.event_home, 0) AND l.away_score = coalesce(g.event_away, 0), false) AS agree
FROM listing l LEFT JOIN goals g USING (match_id)
WHERE l.match_status = 'available'"""
)

SPLIT_LOCATIONS_SQL = (
    COMPETITION_EVENTS_SQL
    + """
SELECT id, location[1] AS location_x, location[2] AS location_y,
  pass.end_location[1] AS pass_end_x, pass.end_location[2] AS pass_end_y FROM ev"""
)

FILTER_COMPETITION_SQL = (
    COMPETITION_EVENTS_SQL
    + "\nSELECT id, match_id, season_id, index, minute, type.name AS type_name, player.id AS player_id FROM ev"
)

FILTER_ATTACKING_POSITIONS_SQL = (
    COMPETITION_EVENTS_SQL
    + """
SELECT id, player.id AS player_id, position.name AS position_name, type.name AS type_name FROM ev
WHERE position.name IN ('Center Forward', 'Right Center Forward', 'Left Center Forward', 'Right Wing', 'Left Wing',
  'Center Attacking Midfield', 'Secondary Striker')"""
)
