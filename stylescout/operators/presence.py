"""What happens while a player is on the pitch, or while their team leads, and what happens otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import per90
from ..session import broadcast_if_small
from .minutes import match_lengths, player_stints, starting_lineups
from .profiles import to_long
from .rates import player_totals

STATES = ("leading", "level", "trailing")


def on_pitch_difference(events: DataFrame) -> DataFrame:
    """Per season, team and player: minutes and xG for and against, with the player on the pitch and without.

    ``difference`` is how much better the xG balance per 90 is with the player; null
    if the team never played with, or never without them.  Only matches count for
    which the team's line-up is known.  Stints meet the shots of their match, by the
    order of events.
    """
    team = ["match_id", "team_id"]
    listed = starting_lineups(events)
    played = (
        listed.select(*team).distinct()
        .join(events.select("match_id", "season_id").distinct(), "match_id")
        .join(match_lengths(events), "match_id")
    )
    changes = events.where("type_name = 'Substitution'").select("match_id", "index", "player_id", "substitution_replacement_id")
    came = changes.groupBy("match_id", F.col("substitution_replacement_id").alias("player_id")).agg(F.min("index").alias("on"))
    went = changes.where("player_id is not null").groupBy("match_id", "player_id").agg(F.min("index").alias("off"))
    player = ["match_id", "player_id"]
    started = listed.select(*player, F.lit(0).alias("started")).distinct()
    stints = (
        player_stints(events).select(*team, "player_id", "minutes_played")
        .join(played, team).join(started, player, "left").join(came, player, "left").join(went, player, "left")
        .withColumn("on", F.coalesce("started", "on"))
    )
    shots = events.where("type_name = 'Shot' and shot_xg is not null").select(
        F.col("match_id").alias("in_match"), "index", F.col("team_id").alias("by"), "shot_xg"
    )
    split = lambda own: F.coalesce(F.sum(F.when((F.col("by") == F.col("team_id")) == own, F.col("shot_xg"))), F.lit(0.0))
    during = F.expr("match_id = in_match and index > on and (off is null or index < off)")
    seen = stints.join(shots, during, "left")
    of_player = ["season_id", "team_id", "player_id"]
    per_match = seen.groupBy("match_id", *of_player).agg(
        F.max("minutes_played").alias("minutes"), split(F.lit(True)).alias("for"), split(F.lit(False)).alias("against")
    )
    with_player = per_match.groupBy(*of_player).agg(
        F.sum("minutes").cast("bigint").alias("minutes_with"), F.sum("for").alias("xg_for_with"), F.sum("against").alias("xg_against_with")
    )
    of_match = played.join(shots, F.col("match_id") == F.col("in_match"), "left").groupBy("match_id", "season_id", "team_id").agg(
        F.max("match_length").alias("minutes"), split(F.lit(True)).alias("for"), split(F.lit(False)).alias("against")
    )
    whole = of_match.groupBy("season_id", "team_id").agg(
        F.sum("minutes").alias("all_minutes"), F.sum("for").alias("all_for"), F.sum("against").alias("all_against")
    )
    # What is left over after sums in another order is no xG.
    rest = lambda everything, part: F.when(F.abs(F.col(everything) - F.col(part)) < 1e-9, 0.0).otherwise(F.col(everything) - F.col(part))
    both = with_player.join(whole, ["season_id", "team_id"]).select(
        *of_player,
        "minutes_with",
        (F.col("all_minutes") - F.col("minutes_with")).cast("bigint").alias("minutes_without"),
        "xg_for_with",
        "xg_against_with",
        rest("all_for", "xg_for_with").alias("xg_for_without"),
        rest("all_against", "xg_against_with").alias("xg_against_without"),
    )
    balance = lambda how: (F.col(f"xg_for_{how}") - F.col(f"xg_against_{how}")) / F.nullif(F.col(f"minutes_{how}"), F.lit(0)) * 90
    return both.withColumn("difference", balance("with") - balance("without"))


def match_goals(events: DataFrame) -> DataFrame:
    """``goals`` of each match, few as they are: the ``index`` and ``minute`` of each, the team behind it, and whether it was an own goal."""
    own = F.col("type_name") == "Own Goal Against"
    scored = events.where(own | ((F.col("type_name") == "Shot") & (F.col("shot_outcome_name") == "Goal")))
    return scored.groupBy("match_id").agg(F.collect_list(F.struct("index", "minute", "team_id", own.alias("own"))).alias("goals"))


def game_state(team: Column, before: Column) -> Column:
    """Whether ``team`` leads, trails or is level after the goals in ``before``; an own goal counts for the other team."""
    lead = F.aggregate(before, F.lit(0), lambda sum_, g: sum_ + F.when((g["team_id"] == team) != g["own"], 1).otherwise(-1))
    return F.when(lead > 0, STATES[0]).when(lead < 0, STATES[2]).otherwise(STATES[1])


def game_state_profiles(events: DataFrame, classified: DataFrame, features: Sequence[str]) -> DataFrame:
    """Long-form profiles per player and game state: minutes, the ``total`` behind each feature and its rate per 90.

    ``classified`` are the events of players with minutes, ``events`` all of the
    competition.  An action belongs to the score made by earlier events, a minute to
    that made in earlier minutes.
    """
    # One short row per match with a goal.
    goals = broadcast_if_small(match_goals(events))
    earlier = lambda field, now: F.filter(F.coalesce("goals", F.array()), lambda g: g[field] < now)
    acted = classified.join(goals, "match_id", "left").withColumn("game_state", game_state(F.col("team_id"), earlier("index", F.col("index"))))
    totals = player_totals(acted.drop("goals"), features, by=["game_state"], link_by=[]).drop("total_minutes")
    minute = F.explode(F.sequence(F.col("time_in"), F.col("time_out") - 1))
    played = (
        player_stints(events).where("time_out > time_in").select("match_id", "player_id", "team_id", minute.alias("minute"))
        .join(goals, "match_id", "left")
        .groupBy("player_id", game_state(F.col("team_id"), earlier("minute", F.col("minute"))).alias("game_state"))
        .agg(F.count("*").alias("minutes"))
    )
    state = ["player_id", "game_state"]
    everyone = totals.select("player_id").distinct().withColumn("game_state", F.explode(F.array(*map(F.lit, STATES))))
    filled = everyone.join(played, state, "left").join(totals, state, "left").fillna(0)
    as_doubles = filled.select(*state, "minutes", *(F.col(f).cast("double").alias(f) for f in features))
    return to_long(as_doubles, features, [*state, "minutes"], "total").withColumn("value", per90(F.col("total"), F.col("minutes")))
