"""Players' form: what they did over their latest matches, after every match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import per90
from .assists import linked_goal_assists


def match_threat(events: DataFrame) -> DataFrame:
    """``(match_id, player_id, npxg, xa)``: non-penalty xG and expected assists of each player in each match."""
    keys = ["match_id", "player_id"]
    shots = events.where(F.col("shot_type_name") != "Penalty").select(*keys, F.col("shot_xg").alias("npxg"), F.lit(None).cast("double").alias("xa"))
    assists = linked_goal_assists(
        events.select(*keys, "pass_goal_assist", "pass_assisted_shot_id"), events.where(F.col("shot_xg").isNotNull())
    ).select(*keys, F.lit(None).cast("double").alias("npxg"), "xa")
    return shots.unionByName(assists).groupBy(*keys).agg(F.sum("npxg").alias("npxg"), F.sum("xa").alias("xa"))


def rolling_form(stints: DataFrame, threat: DataFrame, kick_offs: DataFrame, matches: int = 5) -> DataFrame:
    """Per stint: minutes, non-penalty xG and xA per 90 over the player's latest ``matches`` stints, this one included.

    Stints are ordered by kick-off, then match.  A player's stints are few, however many events they hold.
    """
    window = Window.partitionBy("player_id").orderBy("kick_off", "match_id").rowsBetween(1 - matches, 0)
    played = (
        stints.select("match_id", "player_id", "minutes_played")
        .join(threat, ["match_id", "player_id"], "left")
        .join(kick_offs.select("match_id", "kick_off"), "match_id", "left")
        .withColumn("form_minutes", F.coalesce(F.sum("minutes_played").over(window), F.lit(0)).cast("bigint"))
    )
    rate = lambda name: per90(F.coalesce(F.sum(name).over(window), F.lit(0.0)), F.col("form_minutes"))
    return played.select(
        "match_id", "player_id", "kick_off", "form_minutes", rate("npxg").alias("form_npxg"), rate("xa").alias("form_xa")
    )
