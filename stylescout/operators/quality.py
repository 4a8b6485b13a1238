"""Data-quality checks on delivered events and listings.

Each check is a filter or an aggregate over the deduplicated tables, so it
runs at the same scale as the analysis and never gathers rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vocabulary as V
from ..session import broadcast_if_small

# Names of the broken-format rules, as written in the ``reason`` column.
LOCATION_SIZE = "location_size"
LOCATION_RANGE = "location_range"
MISSING_PASS_LENGTH = "missing_pass_length"
UNKNOWN_ASSISTED_SHOT = "unknown_assisted_shot"
MISSING_SHOT_BODY_PART = "missing_shot_body_part"
UNLISTED_MATCH = "unlisted_match"


def location_size_broken() -> Column:
    """A location is present but does not hold exactly two values."""
    return F.col("location").isNotNull() & (F.size("location") != 2)


def location_range_broken() -> Column:
    """x outside 0-120 or y outside 0-80 (bounds are valid); a missing value breaks nothing."""
    x, y = F.get(F.col("location"), 0), F.get(F.col("location"), 1)
    out_x = (x < F.lit(0.0)) | (x > F.lit(V.PITCH_LENGTH))
    out_y = (y < F.lit(0.0)) | (y > F.lit(V.PITCH_WIDTH))
    return F.coalesce(out_x, F.lit(False)) | F.coalesce(out_y, F.lit(False))


def row_rules(listed: Column) -> dict[str, Column]:
    """Rules that one raw event row can be checked against on its own.

    ``listed`` tells whether the row's match has a listing.
    """
    t = F.col("type.name")
    return {
        LOCATION_SIZE: location_size_broken(),
        LOCATION_RANGE: location_range_broken(),
        MISSING_PASS_LENGTH: (t == "Pass") & F.col("pass.length").isNull(),
        MISSING_SHOT_BODY_PART: (t == "Shot") & F.col("shot.body_part").isNull(),
        UNLISTED_MATCH: ~listed,
    }


def broken_rules(events: DataFrame, listings: DataFrame, known_ids: DataFrame) -> DataFrame:
    """``(id, match_id, reason)``: one row per event and rule it breaks.

    ``events`` are raw rows (latest versions), ``listings`` one row per listed
    match and ``known_ids`` every delivered event id.  The assisted-shot rule
    is an anti join of the few assisting passes against the known ids.
    """
    listed_ids = broadcast_if_small(listings.select("match_id").distinct().withColumn("_listed", F.lit(True)))
    checked = events.join(listed_ids, "match_id", "left").withColumn("_listed", F.coalesce("_listed", F.lit(False)))
    rules = row_rules(F.col("_listed"))
    flags = F.array(*[F.when(test, F.lit(name)) for name, test in rules.items()])
    per_row = checked.select("id", "match_id", F.explode(F.array_compact(flags)).alias("reason"))
    return per_row.unionByName(unknown_assisted_shots(events, known_ids).select("id", "match_id", "reason"))


def unknown_assisted_shots(events: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Passes whose ``assisted_shot_id`` names no delivered event, with ``kind`` of assist."""
    assists = events.where(F.col("pass.assisted_shot_id").isNotNull()).select(
        "id",
        "match_id",
        F.col("pass.assisted_shot_id").alias("assisted_shot_id"),
        F.when(F.col("pass.goal_assist"), F.lit("goal_assist"))
        .when(F.col("pass.shot_assist"), F.lit("shot_assist"))
        .otherwise(F.lit("other"))
        .alias("kind"),
    )
    ids = known_ids.select(F.col("id").alias("assisted_shot_id"))
    missing = assists.join(ids, "assisted_shot_id", "left_anti")
    return missing.withColumn("reason", F.lit(UNKNOWN_ASSISTED_SHOT))


def match_goals(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Goals per listed match found in the events, home and away.

    A goal is a ``Shot`` with outcome ``Goal`` by a team, or an
    ``Own Goal Against`` by its opponent.  ``listings`` gives the home and away
    team of each match; matches without events get 0.
    """
    teams = broadcast_if_small(listings.select("match_id", "home_team_id", "away_team_id"))
    t = F.col("type.name")
    is_goal = (t == "Shot") & (F.col("shot.outcome.name") == "Goal")
    own_goal = t == "Own Goal Against"
    team = F.col("team.id")
    scored = events.select("match_id", "type", "shot", "team").join(teams, "match_id")
    goals = scored.groupBy("match_id").agg(
        F.count_if((is_goal & (team == F.col("home_team_id"))) | (own_goal & (team == F.col("away_team_id")))).alias(
            "event_home"
        ),
        F.count_if((is_goal & (team == F.col("away_team_id"))) | (own_goal & (team == F.col("home_team_id")))).alias(
            "event_away"
        ),
    )
    return listings.select("match_id").join(goals, "match_id", "left").select(
        "match_id",
        F.coalesce("event_home", F.lit(0)).cast("bigint").alias("event_home"),
        F.coalesce("event_away", F.lit(0)).cast("bigint").alias("event_away"),
    )


def score_check(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Listed score against goals in the events, per played match; a null score never agrees."""
    played = listings.where(F.col("match_status") == "available")
    goals = match_goals(events, played)
    out = played.select(
        "match_id", F.col("home_score").alias("listed_home"), F.col("away_score").alias("listed_away")
    ).join(goals, "match_id")
    agree = F.coalesce(
        (F.col("listed_home") == F.col("event_home")) & (F.col("listed_away") == F.col("event_away")), F.lit(False)
    )
    return out.select("match_id", "listed_home", "listed_away", "event_home", "event_away", agree.alias("agree"))


def delivery_delays(events: DataFrame, listings: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per delivered row: ``match_id``, delay in whole seconds and whether it is late.

    A row's clock time is kick-off plus the match clock, with 15 minutes of
    half-time added in period 2; the delay is ``ingested_at`` minus that time.
    Rows of unlisted matches are dropped by the join to ``listings``.
    """
    kick = broadcast_if_small(listings.select("match_id", "kick_off"))
    clock_seconds = F.col("minute") * 60 + F.col("second") + F.when(F.col("period") == 2, F.lit(900)).otherwise(0)
    micros = F.lit(1_000_000)
    delay_micros = F.unix_micros(F.col("ingested_at")) - (F.unix_micros(F.col("kick_off")) + clock_seconds.cast("bigint") * micros)
    # Floor division in whole numbers: subtract the non-negative remainder first.
    delay = ((delay_micros - F.pmod(delay_micros, micros)) / micros).cast("bigint")
    return (
        events.select("match_id", "minute", "second", "period", "ingested_at")
        .join(kick, "match_id")
        .select("match_id", "ingested_at", delay.alias("delay_seconds"))
        .withColumn("late", F.col("delay_seconds") > F.lit(late_after_seconds))
    )


def late_counts(delays: DataFrame) -> DataFrame:
    """``(match_id, n_rows, n_late, max_delay_seconds)`` over delivered rows."""
    return delays.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("late").alias("n_late"),
        F.max("delay_seconds").alias("max_delay_seconds"),
    )
