"""Minutes played and xG per 90 kept current from a stream of delivered events.

Both results add up per match: a player's total minutes is the sum of their
stints, and their xG the sum over matches of their attacking shots' xG.  So
each micro-batch (1) upserts its rows into the event table, (2) recomputes
the per-(match, player) contributions of only the matches the batch touched,
from the latest versions of those matches' events, and (3) replaces those
matches' rows in a contribution table.  A late substitution or a revised xG
therefore replaces what the match contributed before; nothing is added twice.
The final figures are a small aggregate over the contribution table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import per90
from ..operators.minutes import player_stints
from ..operators.rates import attacking_events
from ..sources.events import flatten_events
from ..sources.ingest import merge_events, read_merged
from ..sources.tables import BUCKET, DEFAULT_BUCKETS, bucket_of, path_exists, read_group_table, remove_path, replace_groups
from .events import stage_name


def match_contributions(flat: DataFrame) -> DataFrame:
    """Per match and player: stint minutes (null without a stint), attacking-event counts, xG sums and the shots assisted."""
    stints = player_stints(flat).select("match_id", "player_id", "minutes_played")
    attacking = (
        attacking_events(flat)
        .where(F.col("player_id").isNotNull())
        .groupBy("match_id", "player_id")
        .agg(
            F.count(F.lit(1)).alias("n_attacking"),
            F.sum("shot_xg").alias("xg"),
            F.sum(F.when(F.col("shot_type_name") != "Penalty", F.col("shot_xg"))).alias("npxg"),
        )
    )
    shots = flat.where(F.col("shot_xg").isNotNull()).select(F.col("id").alias("shot_id"), F.col("player_id").alias("shooter_id"), "shot_xg")
    # An assist is linked again whenever its match changes, so it may arrive before its shot.
    assists = (
        attacking_events(flat)
        .where(F.col("player_id").isNotNull() & F.col("pass_goal_assist").isNotNull())
        .select("match_id", "player_id", F.col("pass_assisted_shot_id").alias("shot_id"))
        .join(shots, "shot_id")
        .groupBy("match_id", "player_id")
        .agg(F.collect_list(F.struct("shooter_id", F.col("shot_xg").alias("xa"))).alias("assists"))
    )
    return stints.join(attacking, ["match_id", "player_id"], "full").join(assists, ["match_id", "player_id"], "left")


def touched_matches(spark: SparkSession, batch: DataFrame, events_table: str) -> DataFrame:
    """``match_id`` of the matches whose events a batch changes: its own, and those of stored versions of its ids.

    Only the hash buckets of the batch's ids are read from the event table.
    """
    own = batch.select("match_id")
    if path_exists(spark, events_table + "/_SUCCESS"):
        ids = batch.select("id").distinct()
        buckets = [r[0] for r in ids.select(bucket_of(["id"], DEFAULT_BUCKETS)).distinct().collect()]
        stored = spark.read.parquet(events_table).where(F.col(BUCKET).isin(buckets))
        own = own.unionByName(stored.join(ids, "id", "left_semi").select("match_id"))
    return own.distinct()


def contribution_handler(
    spark: SparkSession, events_table: str, contributions_table: str, listings: DataFrame
) -> Callable[[DataFrame, int], None]:
    """Batch handler for steps (1)-(3); ``listings`` holds the matches in scope (``match_id``).

    The touched matches are stored before the event table changes, so a batch
    replayed after a stop still knows the match that an event has left.
    """
    scope = listings.select("match_id").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        stage = stage_name(batch, batch_id)
        touched_path = f"{contributions_table.rstrip('/')}_touched/{stage}"
        made_touched = not path_exists(spark, touched_path + "/_SUCCESS")
        # Not persisted: the matches are told from two narrow columns, and whole rows are much larger in memory than in their files.
        if made_touched:
            touched_matches(spark, batch, events_table).write.mode("overwrite").parquet(touched_path)
        merge_events(batch, events_table, stage_name=f"events-{stage}")
        touched = spark.read.schema("match_id bigint").parquet(touched_path)
        events = read_merged(spark, events_table).join(touched, "match_id", "left_semi")
        flat = flatten_events(events).join(scope, "match_id")
        replace_groups(
            match_contributions(flat), touched, contributions_table, ["match_id"], stage_name=f"contributions-{stage}"
        )
        if made_touched:
            remove_path(spark, touched_path)

    return handle


def minutes_from(contributions: DataFrame) -> DataFrame:
    """``(player_id, total_minutes)`` of every player with a stint."""
    return (
        contributions.where(F.col("minutes_played").isNotNull())
        .groupBy("player_id")
        .agg(F.sum("minutes_played").cast("bigint").alias("total_minutes"))
    )


def xg_from(contributions: DataFrame) -> DataFrame:
    """``(player_id, xg, npxg)`` per 90 of players with a stint and at least one attacking event."""
    per_player = contributions.groupBy("player_id").agg(
        F.sum("minutes_played").alias("total_minutes"),
        F.count("minutes_played").alias("n_stints"),
        F.sum("n_attacking").alias("n_attacking"),
        F.coalesce(F.sum("xg"), F.lit(0.0)).alias("xg"),
        F.coalesce(F.sum("npxg"), F.lit(0.0)).alias("npxg"),
    )
    kept = per_player.where((F.col("n_stints") > 0) & (F.col("n_attacking") > 0))
    minutes = F.col("total_minutes")
    return kept.select("player_id", per90(F.col("xg"), minutes).alias("xg"), per90(F.col("npxg"), minutes).alias("npxg"))


def xa_from(contributions: DataFrame) -> DataFrame:
    """``(player_id, xa)`` per 90 of the same players; shots count if their player has a stint, too."""
    played = contributions.where(F.col("minutes_played").isNotNull()).select(F.col("player_id").alias("shooter_id")).distinct()
    assisted = contributions.select("player_id", F.inline("assists")).join(played, "shooter_id", "left_semi")
    per_player = contributions.groupBy("player_id").agg(
        F.sum("minutes_played").alias("total_minutes"), F.sum("n_attacking").alias("n_attacking")
    )
    kept = per_player.where("total_minutes is not null and n_attacking > 0")
    sums = assisted.groupBy("player_id").agg(F.sum("xa").alias("xa"))
    return kept.join(sums, "player_id", "left").select("player_id", per90(F.coalesce("xa", F.lit(0.0)), F.col("total_minutes")).alias("xa"))


def read_contributions(spark: SparkSession, path: str) -> DataFrame:
    return read_group_table(spark, path)
