"""What teams do with a possession: who takes part in its chances, and in which patterns it is passed on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSSESSION = ["match_id", "possession", "team_id"]
TAKES_PART = ("Pass", "Carry", "Dribble", "Shot")

# Patterns of three passes, with the players named in order of appearance.
MOTIFS = ("ABAB", "ABAC", "ABCA", "ABCB", "ABCD")


def possession_xg(events: DataFrame) -> DataFrame:
    """Per player: ``xg_chain``, the xG of all possessions they take part in, and ``xg_buildup``, of those without a shot or assist of theirs."""
    direct = (F.col("type_name") == "Shot") | F.coalesce("pass_shot_assist", F.lit(False)) | F.coalesce("pass_goal_assist", F.lit(False))
    involved = events.where(F.col("type_name").isin(*TAKES_PART)).groupBy(*POSSESSION, "player_id").agg(
        F.coalesce(F.sum("shot_xg"), F.lit(0.0)).alias("xg"), F.max(direct).alias("direct")
    )
    # Only few players are in a possession.
    chances = involved.groupBy(*POSSESSION).agg(F.sum("xg").alias("xg"), F.collect_list(F.struct("player_id", "direct")).alias("players")).where("xg > 0")
    shared = chances.select("xg", F.inline("players")).where("player_id is not null")
    return shared.groupBy("player_id").agg(
        F.sum("xg").alias("xg_chain"), F.sum(F.when(F.col("direct"), 0.0).otherwise(F.col("xg"))).alias("xg_buildup")
    )


def passing_motifs(events: DataFrame) -> DataFrame:
    """Per team and motif: how often three successive passes of a possession follow it, and its ``share`` of all such patterns.

    Passes follow each other if all arrive, each at another player, who then makes
    the next one.  Patterns may overlap.
    """
    passes = events.where("type_name = 'Pass'").select(
        *POSSESSION,
        "index",
        F.when(
            F.col("pass_outcome_name").isNull() & (F.col("player_id") != F.col("pass_recipient_id")),
            F.struct(F.col("player_id").alias("by"), F.col("pass_recipient_id").alias("to")),
        ).alias("p1"),
    )
    order = Window.partitionBy(*POSSESSION).orderBy("index")
    runs = passes.withColumns({"p2": F.lead("p1", 1).over(order), "p3": F.lead("p1", 2).over(order)})
    a, b, c, d = F.col("p1.by"), F.col("p1.to"), F.col("p2.to"), F.col("p3.to")
    follows = (b == F.col("p2.by")) & (c == F.col("p3.by"))
    third = F.when(c == a, "A").otherwise("C")
    fourth = F.when(d == a, "A").when(d == b, "B").when(c == a, "C").otherwise("D")
    named = runs.select("team_id", F.when(follows, F.concat(F.lit("AB"), third, fourth)).alias("motif"))
    counts = named.groupBy("team_id").agg(F.count("motif").alias("all"), *(F.count_if(F.col("motif") == m).alias(m) for m in MOTIFS))
    share = F.when(F.col("all") > 0, F.col("n") / F.col("all")).otherwise(0.0)
    return counts.unpivot(["team_id", "all"], list(MOTIFS), "motif", "n").select("team_id", "motif", "n", share.alias("share"))
