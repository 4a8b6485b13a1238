"""Queries on playing time in the default competition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import minutes as M
from ..sources.tables import read_match_events
from .base import competition_event_table, shared_event_table, minutes_of, stints_of, with_minutes
from .sql import COMPETITION_EVENTS_SQL


def match_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's length, the largest event minute."""
    return M.match_lengths(competition_event_table(spark, data_dir))


def starting_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per starting player of each match."""
    return M.starting_lineups(competition_event_table(spark, data_dir))


def substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substitutions: minute, team, player leaving and player coming on."""
    return M.substitutions(competition_event_table(spark, data_dir))


def resolve_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substitutes who act in at least one event of their match."""
    return M.resolve_substitutes(shared_event_table(spark, data_dir)).select(
        "match_id", "player_id", "team_id", "time_in"
    )


def player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stint per player and match."""
    return stints_of(shared_event_table(spark, data_dir)).select(
        "match_id", "player_id", "team_id", "time_in", "time_out", "minutes_played"
    )


def total_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total minutes per player id over all matches and teams."""
    return minutes_of(shared_event_table(spark, data_dir))


def total_minutes_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total minutes keyed by the exact name string (namesakes merge)."""
    return M.total_minutes_by_name(stints_of(shared_event_table(spark, data_dir)))


def events_with_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of players with a stint, with the player's total minutes."""
    ewm, _ = with_minutes(shared_event_table(spark, data_dir))
    return ewm.select("id", "player_id", "total_minutes")


def player_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player ids seen under several names, and names carried by several ids, over all rows.

    Pairs come from the acting player, the line-up entries and substitution
    replacements of every delivered row, read in one scan; duplicates collapse
    map-side before the shuffles by id and by name.
    """
    raw = read_match_events(spark, data_dir)

    def pair(pid, pname):
        return F.struct(pid.alias("pid"), pname.alias("pname"))

    lineup = F.transform(F.coalesce(F.col("tactics.lineup"), F.array()), lambda e: pair(e["player"]["id"], e["player"]["name"]))
    own = F.array(
        pair(F.col("player.id"), F.col("player.name")),
        pair(F.col("substitution.replacement.id"), F.col("substitution.replacement.name")),
    )
    pairs = (
        raw.select(F.explode(F.concat(own, lineup)).alias("p"))
        .select("p.pid", "p.pname")
        .where("pid IS NOT NULL AND pname IS NOT NULL")
        .distinct()
    )
    by_id = pairs.groupBy("pid").agg(F.count("*").alias("n_distinct")).where("n_distinct > 1")
    by_name = pairs.groupBy("pname").agg(F.count("*").alias("n_distinct")).where("n_distinct > 1")
    return by_id.select(F.lit("id").alias("kind"), F.col("pid").cast("string").alias("value"), "n_distinct").unionByName(
        by_name.select(F.lit("name").alias("kind"), F.col("pname").alias("value"), "n_distinct")
    )


PLAYER_NAME_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT pid, pname FROM (
    SELECT player.id AS pid, player.name AS pname FROM match_events
    UNION ALL
    SELECT substitution.replacement.id, substitution.replacement.name FROM match_events
    UNION ALL
    SELECT u.e.player.id, u.e.player.name FROM (SELECT unnest(tactics.lineup) AS e FROM match_events) u
  ) WHERE pid IS NOT NULL AND pname IS NOT NULL
)
SELECT 'id' AS kind, CAST(pid AS VARCHAR) AS value, count(*) AS n_distinct FROM pairs GROUP BY pid HAVING count(*) > 1
UNION ALL
SELECT 'name', pname, count(*) FROM pairs GROUP BY pname HAVING count(*) > 1"""


# Reference SQL of the minutes queries, over views named like the tables.
STINTS_SQL = (
    COMPETITION_EVENTS_SQL
    + """,
lengths AS (SELECT match_id, max(minute) AS match_length FROM ev GROUP BY match_id),
starters AS (
  SELECT match_id, u.e.player.id AS player_id, u.e.player.name AS player_name, team_id, 0 AS time_in
  FROM (SELECT match_id, team.id AS team_id, unnest(tactics.lineup) AS e FROM ev WHERE type.name = 'Starting XI') u
),
acting AS (SELECT DISTINCT match_id, player.id AS player_id FROM ev WHERE player.id IS NOT NULL),
subs AS (
  SELECT s.match_id, s.substitution.replacement.id AS player_id, s.substitution.replacement.name AS player_name,
         s.team.id AS team_id, s.minute AS time_in
  FROM ev s
  WHERE s.type.name = 'Substitution'
    AND EXISTS (SELECT 1 FROM acting a WHERE a.match_id = s.match_id AND a.player_id = s.substitution.replacement.id)
),
entries AS (
  SELECT match_id, player_id, arg_min(team_id, time_in) AS team_id, arg_min(player_name, time_in) AS player_name,
         min(time_in) AS time_in
  FROM (SELECT * FROM starters UNION ALL SELECT * FROM subs) GROUP BY match_id, player_id
),
exits AS (
  SELECT match_id, player.id AS player_id, min(minute) AS time_off FROM ev
  WHERE type.name = 'Substitution' AND player.id IS NOT NULL GROUP BY ALL
),
stints AS (
  SELECT e.match_id, e.player_id, e.player_name, e.team_id, e.time_in,
         coalesce(x.time_off, l.match_length) AS time_out,
         coalesce(x.time_off, l.match_length) - e.time_in AS minutes_played
  FROM entries e LEFT JOIN exits x USING (match_id, player_id) LEFT JOIN lengths l USING (match_id)
),
totals AS (
  SELECT player_id, min(player_name) AS player_name, CAST(sum(minutes_played) AS BIGINT) AS total_minutes
  FROM stints GROUP BY player_id
)"""
)

PLAYER_STINTS_SQL = STINTS_SQL + "\nSELECT match_id, player_id, team_id, time_in, time_out, minutes_played FROM stints"
TOTAL_MINUTES_SQL = STINTS_SQL + "\nSELECT player_id, player_name, total_minutes FROM totals"
TOTAL_MINUTES_BY_NAME_SQL = (
    STINTS_SQL + "\nSELECT player_name, CAST(sum(minutes_played) AS BIGINT) AS total_minutes FROM stints GROUP BY 1"
)
EVENTS_WITH_MINUTES_SQL = (
    STINTS_SQL + "\nSELECT ev.id, ev.player.id AS player_id, t.total_minutes FROM ev JOIN totals t ON t.player_id = ev.player.id"
)
MATCH_LENGTHS_SQL = COMPETITION_EVENTS_SQL + "\nSELECT match_id, max(minute) AS match_length FROM ev GROUP BY match_id"
