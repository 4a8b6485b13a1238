"""Queries on how teams play: threat, possessions, patterns, and what changes with a player or the score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocabulary as V
from ..functions.columns import per90
from ..operators import possessions as P
from ..operators import presence
from ..operators import threat as T
from ..operators.rates import rate_columns
from ..session import materialize
from ..sources.tables import job_table_path, write_table
from .base import classified, competition_event_table, minutes_of, shared_event_table, with_minutes
from .minutes import STINTS_SQL
from .profiles import FEATURE_SQL, classified_sql
from .sql import COMPETITION_EVENTS_SQL

ACTION_COLUMNS = ["location", "pass_outcome_name", "pass_end_location", "carry_end_location", "shot_outcome_name"]


def expected_threat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone of the pitch with the chance that play from there leads to a goal."""
    return T.threat_grid(T.actions(competition_event_table(spark, data_dir)))


def expected_threat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the threat grid; return the threat that each player's passes and carries add, in all and per 90."""
    events = shared_event_table(spark, data_dir, ACTION_COLUMNS)
    acts = materialize(T.actions(events), "pitch-actions")
    grid = write_table(T.threat_grid(acts), f"{job_table_path(spark, 'expected_threat', data_dir)}/grid")
    added = minutes_of(events).join(T.added_threat(acts, grid), "player_id", "left").fillna(0)
    both = F.col("pass_threat") + F.col("carry_threat")
    return added.select(
        "player_id", "player_name", "total_minutes", "moves", "pass_threat", "carry_threat", both.alias("threat"),
        per90(both, F.col("total_minutes")).alias("threat_per_90"),
    )


def possession_xg_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: the xG per 90 of possessions they take part in, and of those in which they neither shoot nor assist."""
    events = shared_event_table(spark, data_dir, ["possession", "shot_xg", "pass_shot_assist", "pass_goal_assist"])
    rates = minutes_of(events).join(P.possession_xg(events), "player_id", "left").fillna(0.0, ["xg_chain", "xg_buildup"])
    return rates.select("player_id", *(per90(F.col(c), F.col("total_minutes")).alias(c) for c in ("xg_chain", "xg_buildup")))


def passing_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, how often its passing follows each of the five patterns of three passes."""
    return P.passing_motifs(competition_event_table(spark, data_dir))


def on_pitch_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, team and player: the team's xG for and against with and without the player."""
    return presence.on_pitch_difference(shared_event_table(spark, data_dir, ["index", "shot_xg"]))


def game_state_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attackers' profiles while their team leads, is level and trails."""
    events = shared_event_table(spark, data_dir, ["index", "shot_outcome_name", *rate_columns(V.PROFILE_FEATURES)])
    return presence.game_state_profiles(events, classified(with_minutes(events)[0]), V.PROFILE_FEATURES)


LEVELS = {"competition": ["competition_id"], "season": ["season_id"], "team": ["team_id"], "player": ["player_id"]}


def totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, passes, shots, goals and xG of every competition, season, team and player, from one pass over the events.

    Events are first summed up by match at every level, so that matches can be
    counted without keeping lists of them.
    """
    shot = F.col("type_name") == "Shot"
    counts = {
        "passes": F.count_if(F.col("type_name") == "Pass"),
        "shots": F.count_if(shot),
        "goals": F.count_if(shot & (F.col("shot_outcome_name") == "Goal")),
        "xg": F.coalesce(F.sum("shot_xg"), F.lit(0.0)),
    }
    ids = [c for cs in LEVELS.values() for c in cs]
    sets = [["match_id", *ids[: i + 1]] for i in range(len(ids))]
    events = competition_event_table(spark, data_dir, None)
    by_match = events.groupingSets([[F.col(c) for c in s] for s in sets], *map(F.col, ["match_id", *ids])).agg(
        F.grouping_id().alias("left_out"), *(value.alias(name) for name, value in counts.items())
    )
    # Columns that a set leaves out are bits of its number, the finest being the last.
    level = F.element_at(F.create_map(*(x for i, name in enumerate(LEVELS) for x in (F.lit((1 << (len(ids) - 1 - i)) - 1), F.lit(name)))), F.col("left_out").cast("int"))
    known = (level.isin("competition", "season") | F.col("team_id").isNotNull()) & ((level != "player") | F.col("player_id").isNotNull())
    return (
        by_match.withColumn("level", level).where(known).groupBy("level", *ids)
        .agg(F.count("*").alias("matches"), *(F.sum(name).alias(name) for name in counts))
    )


# Merged summaries of this size place a quantile within a thousandth of the lengths by a wide margin.
SKETCH_SIZE = 32768


def stored_pass_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of pass lengths per match; return the long-pass threshold of every season and competition from those alone."""
    events = with_minutes(shared_event_table(spark, data_dir, ["pass_length"], None), ["competition_id"])[0].where("pass_length is not null")
    summary = F.kll_sketch_agg_double("pass_length", SKETCH_SIZE).alias("lengths")
    path = f"{job_table_path(spark, 'pass_lengths', data_dir)}/summaries"
    stored = write_table(events.groupBy("competition_id", "season_id", "match_id").agg(summary), path)
    merged = F.kll_merge_agg_double("lengths", SKETCH_SIZE).alias("lengths")
    seasons = stored.groupBy("competition_id", "season_id").agg(merged)
    whole = stored.groupBy("competition_id").agg(merged).withColumn("season_id", F.lit(None).cast("bigint"))
    return seasons.unionByName(whole).select(
        "competition_id",
        "season_id",
        F.kll_sketch_get_n_double("lengths").alias("n_passes"),
        F.kll_sketch_get_quantile_double("lengths", F.lit(V.LONG_PASS_QUANTILE)).alias("threshold"),
    )


# Reference SQL.

POSSESSION_XG_RATES_SQL = STINTS_SQL + """,
part AS (
  SELECT match_id, possession, team.id AS team_id, player.id AS player_id,
    bool_or(type.name = 'Shot' OR coalesce(pass.shot_assist, false) OR coalesce(pass.goal_assist, false)) AS direct
  FROM ev WHERE type.name IN ('Pass', 'Carry', 'Dribble', 'Shot') GROUP BY ALL
),
chance AS (
  SELECT match_id, possession, team.id AS team_id, coalesce(sum(shot.statsbomb_xg), 0) AS xg FROM ev WHERE type.name = 'Shot' GROUP BY ALL
),
sums AS (
  SELECT player_id, sum(xg) AS chain, coalesce(sum(xg) FILTER (WHERE NOT direct), 0) AS buildup
  FROM part JOIN chance USING (match_id, possession, team_id) GROUP BY player_id
)
SELECT player_id, CASE WHEN total_minutes = 0 THEN 0.0 ELSE coalesce(chain, 0) / total_minutes * 90 END AS xg_chain,
  CASE WHEN total_minutes = 0 THEN 0.0 ELSE coalesce(buildup, 0) / total_minutes * 90 END AS xg_buildup
FROM totals LEFT JOIN sums USING (player_id)"""

PASSING_MOTIFS_SQL = COMPETITION_EVENTS_SQL + """,
p AS (
  SELECT match_id, possession, team.id AS team_id, player.id AS a, pass.recipient.id AS b,
    pass.outcome.name IS NULL AND coalesce(player.id <> pass.recipient.id, false) AS good,
    row_number() OVER (PARTITION BY match_id, possession, team.id ORDER BY index) AS n
  FROM ev WHERE type.name = 'Pass'
),
runs AS (
  SELECT p1.team_id, 'AB' || CASE WHEN p2.b = p1.a THEN 'A' ELSE 'C' END || CASE WHEN p3.b = p1.a THEN 'A' WHEN p3.b = p1.b THEN 'B'
    WHEN p2.b = p1.a THEN 'C' ELSE 'D' END AS motif
  FROM p p1 JOIN p p2 ON (p2.match_id, p2.possession, p2.team_id, p2.n) = (p1.match_id, p1.possession, p1.team_id, p1.n + 1)
  JOIN p p3 ON (p3.match_id, p3.possession, p3.team_id, p3.n) = (p1.match_id, p1.possession, p1.team_id, p1.n + 2)
  WHERE p1.good AND p2.good AND p3.good AND p1.b = p2.a AND p2.b = p3.a
),
named AS (SELECT * FROM (SELECT DISTINCT team_id FROM p), (SELECT unnest(['ABAB', 'ABAC', 'ABCA', 'ABCB', 'ABCD']) AS motif)),
counted AS (SELECT team_id, motif, count(r.motif) AS n FROM named LEFT JOIN runs r USING (team_id, motif) GROUP BY ALL)
SELECT team_id, motif, n, coalesce(n / nullif(sum(n) OVER (PARTITION BY team_id), 0), 0.0) AS share FROM counted"""

_EVERY_COMPETITION_SQL = COMPETITION_EVENTS_SQL.replace(" AND l.competition_id = 37", "").replace("l.season_id", "l.competition_id, l.season_id")

TOTALS_BY_LEVEL_SQL = _EVERY_COMPETITION_SQL + "\nUNION ALL\n".join(
    ("" if i else "\n") + f"""SELECT '{level}' AS level, competition_id, {season} AS season_id, {team} AS team_id, {player} AS player_id,
  count(DISTINCT match_id) AS matches, count(*) FILTER (WHERE type.name = 'Pass') AS passes, count(*) FILTER (WHERE type.name = 'Shot') AS shots,
  count(*) FILTER (WHERE type.name = 'Shot' AND shot.outcome.name = 'Goal') AS goals, coalesce(sum(shot.statsbomb_xg), 0) AS xg
FROM ev WHERE {kept} GROUP BY ALL"""
    for i, (level, season, team, player, kept) in enumerate(
        [
            ("competition", "CAST(NULL AS BIGINT)", "CAST(NULL AS BIGINT)", "CAST(NULL AS BIGINT)", "true"),
            ("season", "season_id", "CAST(NULL AS BIGINT)", "CAST(NULL AS BIGINT)", "true"),
            ("team", "season_id", "team.id", "CAST(NULL AS BIGINT)", "team.id IS NOT NULL"),
            ("player", "season_id", "team.id", "player.id", "team.id IS NOT NULL AND player.id IS NOT NULL"),
        ]
    )
)

ON_PITCH_DIFFERENCE_SQL = STINTS_SQL + """,
played AS (
  SELECT DISTINCT ev.match_id, season_id, team.id AS team_id, match_length FROM ev JOIN lengths USING (match_id)
  WHERE type.name = 'Starting XI' AND len(tactics.lineup) > 0
),
changes AS (SELECT match_id, index, player.id AS off_id, substitution.replacement.id AS on_id FROM ev WHERE type.name = 'Substitution'),
stays AS (
  SELECT s.*, p.season_id,
    CASE WHEN EXISTS (SELECT 1 FROM starters x WHERE x.match_id = s.match_id AND x.player_id = s.player_id) THEN 0
      ELSE (SELECT min(index) FROM changes c WHERE c.match_id = s.match_id AND c.on_id = s.player_id) END AS came,
    coalesce((SELECT min(index) FROM changes c WHERE c.match_id = s.match_id AND c.off_id = s.player_id), 1000000000) AS went
  FROM stints s JOIN played p USING (match_id, team_id)
),
shots AS (SELECT match_id, index, team.id AS team_id, coalesce(shot.statsbomb_xg, 0) AS xg FROM ev WHERE type.name = 'Shot'),
season AS (SELECT season_id, team_id, sum(match_length) AS whole FROM played GROUP BY ALL),
minutes AS (
  SELECT season_id, team_id, player_id, sum(minutes_played) AS minutes_with, any_value(whole) - sum(minutes_played) AS minutes_without
  FROM stays JOIN season USING (season_id, team_id) GROUP BY season_id, team_id, player_id
),
seen AS (
  SELECT m.season_id, m.team_id, m.player_id, x.team_id = m.team_id AS own, coalesce(x.index > s.came AND x.index < s.went, false) AS present, x.xg
  FROM minutes m JOIN played p ON p.season_id = m.season_id AND p.team_id = m.team_id
  JOIN shots x ON x.match_id = p.match_id
  LEFT JOIN stays s ON s.match_id = p.match_id AND s.team_id = m.team_id AND s.player_id = m.player_id
),
sums AS (
  SELECT m.season_id, m.team_id, m.player_id, CAST(minutes_with AS BIGINT) AS minutes_with, CAST(minutes_without AS BIGINT) AS minutes_without,
    coalesce(sum(xg) FILTER (WHERE own AND present), 0) AS xg_for_with, coalesce(sum(xg) FILTER (WHERE NOT own AND present), 0) AS xg_against_with,
    coalesce(sum(xg) FILTER (WHERE own AND NOT present), 0) AS xg_for_without,
    coalesce(sum(xg) FILTER (WHERE NOT own AND NOT present), 0) AS xg_against_without
  FROM minutes m LEFT JOIN seen USING (season_id, team_id, player_id) GROUP BY ALL
)
SELECT *, (xg_for_with - xg_against_with) / nullif(minutes_with, 0) * 90 - (xg_for_without - xg_against_without) / nullif(minutes_without, 0) * 90 AS difference
FROM sums"""

_STATE_SQL = "CASE WHEN lead > 0 THEN 'leading' WHEN lead < 0 THEN 'trailing' ELSE 'level' END"
_LEAD_SQL = """coalesce((SELECT sum(CASE WHEN (g.team_id = {team}) <> g.own THEN 1 ELSE -1 END) FROM goals g
      WHERE g.match_id = {row}.match_id AND g.{field} < {row}.{field}), 0)"""

GAME_STATE_PROFILES_SQL = classified_sql() + f""",
goals AS (
  SELECT match_id, index, minute, team.id AS team_id, type.name = 'Own Goal Against' AS own FROM ev
  WHERE type.name = 'Own Goal Against' OR (type.name = 'Shot' AND shot.outcome.name = 'Goal')
),
acted AS (SELECT *, {_STATE_SQL} AS game_state FROM (SELECT *, {_LEAD_SQL.format(team="att.team.id", row="att", field="index")} AS lead FROM att)),
sums AS (
  SELECT player.id AS player_id, game_state, {", ".join(f"CAST({FEATURE_SQL[f]} AS DOUBLE) AS {f}" for f in V.PROFILE_FEATURES)} FROM acted GROUP BY ALL
),
stays AS (SELECT match_id, player_id, team_id, unnest(range(time_in, time_out)) AS minute FROM stints),
played AS (
  SELECT player_id, {_STATE_SQL} AS game_state, count(*) AS minutes
  FROM (SELECT *, {_LEAD_SQL.format(team="stays.team_id", row="stays", field="minute")} AS lead FROM stays) GROUP BY ALL
),
keys AS (SELECT * FROM (SELECT DISTINCT player_id FROM sums), (SELECT unnest(['leading', 'level', 'trailing']) AS game_state)),
wide AS (
  SELECT player_id, game_state, coalesce(minutes, 0) AS minutes, {", ".join(f"coalesce({f}, 0) AS {f}" for f in V.PROFILE_FEATURES)}
  FROM keys LEFT JOIN played USING (player_id, game_state) LEFT JOIN sums USING (player_id, game_state)
)
SELECT player_id, game_state, minutes, feature, total, CASE WHEN minutes = 0 THEN 0.0 ELSE total / minutes * 90 END AS value
FROM wide UNPIVOT (total FOR feature IN ({", ".join(V.PROFILE_FEATURES)}))"""
