"""Playing time: match lengths, line-ups, substitutions, stints and total minutes.

A starter is on from minute 0; a substitute from the minute of the substitution
that brings them on, but only if they are the acting player of at least one
event of that match.  A player is off at the minute of the substitution that
takes them off, else at the match length, the greatest event minute of the
match.  Red cards do not end a stint.  All steps group by match first, so they
share the event table's partitioning by match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small


def match_lengths(events: DataFrame) -> DataFrame:
    """``(match_id, match_length)``: the greatest event minute, events without a player included."""
    return events.groupBy("match_id").agg(F.max("minute").alias("match_length"))


def starting_lineups(events: DataFrame) -> DataFrame:
    """One row per line-up entry of each ``Starting XI`` event, in at minute 0."""
    xi = events.where(F.col("type_name") == "Starting XI").select(
        "match_id", "team_id", F.explode("tactics_lineup").alias("entry")
    )
    return xi.select(
        "match_id",
        "team_id",
        F.col("entry.player.id").alias("player_id"),
        F.col("entry.player.name").alias("player_name"),
        F.col("entry.position.name").alias("position_name"),
        F.lit(0).alias("time_in"),
    )


def substitutions(events: DataFrame) -> DataFrame:
    """One row per ``Substitution`` event: minute, team, player leaving and player coming on."""
    return events.where(F.col("type_name") == "Substitution").select(
        "id",
        "match_id",
        "minute",
        "team_id",
        F.col("player_id").alias("player_off_id"),
        F.col("substitution_replacement_id").alias("player_on_id"),
        F.col("substitution_replacement_name").alias("player_on_name"),
    )


def acting_players(events: DataFrame) -> DataFrame:
    """Distinct ``(match_id, player_id)`` of players who act in at least one event."""
    return events.where(F.col("player_id").isNotNull()).select("match_id", "player_id").distinct()


def resolve_substitutes(events: DataFrame) -> DataFrame:
    """Substitutes who act in at least one event of their match, with the minute they come on."""
    subs = substitutions(events).select(
        "match_id",
        F.col("player_on_id").alias("player_id"),
        F.col("player_on_name").alias("player_name"),
        "team_id",
        F.col("minute").alias("time_in"),
    )
    return subs.join(acting_players(events), ["match_id", "player_id"], "left_semi")


def player_stints(events: DataFrame) -> DataFrame:
    """One stint per player and match: time in, time out and minutes played.

    A substitute later taken off gets one row, ``off - on``.  A match without
    substitutions gives its starters the full length.
    """
    starters = starting_lineups(events).select("match_id", "player_id", "player_name", "team_id", "time_in")
    entries = starters.unionByName(resolve_substitutes(events))
    # One entry per player and match even if a delivery lists a player twice: the earliest wins.
    entries = entries.groupBy("match_id", "player_id").agg(
        F.min_by(F.struct("time_in", "team_id", "player_name"), "time_in").alias("e")
    )
    entries = entries.select("match_id", "player_id", "e.team_id", "e.player_name", "e.time_in")
    exits = (
        substitutions(events)
        .where(F.col("player_off_id").isNotNull())
        .groupBy("match_id", F.col("player_off_id").alias("player_id"))
        .agg(F.min("minute").alias("time_off"))
    )
    stints = (
        entries.join(exits, ["match_id", "player_id"], "left")
        .join(match_lengths(events), "match_id", "left")
        .withColumn("time_out", F.coalesce("time_off", "match_length"))
    )
    return stints.select(
        "match_id",
        "player_id",
        "player_name",
        "team_id",
        "time_in",
        "time_out",
        (F.col("time_out") - F.col("time_in")).alias("minutes_played"),
    )


def recovered_starters(events: DataFrame) -> DataFrame:
    """Starters, and their minutes, of teams without a delivered line-up.

    Whoever acts for such a team and did not come on as a substitute must have
    started.  They are off at their substitution, else at the match length.
    """
    team, player = ["match_id", "team_id"], ["match_id", "player_id"]
    acting = events.where(F.col("team_id").isNotNull())
    # Counted over all events of a team, so one aggregate tells which teams lack a line-up.
    listed = F.count_if((F.col("type_name") == "Starting XI") & (F.size("tactics_lineup") > 0))
    unlisted = acting.groupBy(*team).agg(listed.alias("lineups")).where("lineups = 0").select(*team)
    players = acting.where(F.col("player_id").isNotNull()).select(*team, "player_id").distinct().join(unlisted, team, "left_semi")
    changes = substitutions(events)
    came_on = changes.select("match_id", F.col("player_on_id").alias("player_id"))
    off = changes.groupBy("match_id", F.col("player_off_id").alias("player_id")).agg(F.min("minute").alias("time_off"))
    return (
        players.join(came_on, player, "left_anti")
        .join(off, player, "left")
        .join(match_lengths(events), "match_id")
        .select(*team, "player_id", F.coalesce("time_off", "match_length").alias("minutes_played"))
    )


def total_minutes(stints: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Minutes per player (and per ``by`` column) summed over all matches and teams, keyed by id."""
    return stints.groupBy(*by, "player_id").agg(
        F.min("player_name").alias("player_name"),
        F.sum("minutes_played").cast("bigint").alias("total_minutes"),
    )


def total_minutes_by_name(stints: DataFrame) -> DataFrame:
    """Legacy grouping by the exact name string that starts each stint; namesakes merge."""
    return stints.groupBy("player_name").agg(F.sum("minutes_played").cast("bigint").alias("total_minutes"))


def attach_minutes(events: DataFrame, minutes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``total_minutes`` to events; events without a player or without a stint are dropped.

    The minutes table has one row per player, so it is broadcast when its size
    check passes; otherwise the shuffle join relies on AQE to split the hot
    players' partitions.
    """
    right = minutes.select(*by, "player_id", "total_minutes")
    return events.where(F.col("player_id").isNotNull()).join(broadcast_if_small(right), [*by, "player_id"], "inner")

