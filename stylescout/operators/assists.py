"""Expected assists: link each goal assist to the shot it led to.

Only passes flagged as goal assists are looked up (any non-missing flag, even
false), so the join shuffles the few assist rows and the shot rows, never the
whole event table.  A pass whose assisted shot is unknown gets 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shot_lookup(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, shot_id, shot_xg)`` of every event id, the lookup side of the assist link."""
    return events.select(*by, F.col("id").alias("shot_id"), F.col("shot_xg").alias("linked_xg"))


def linked_goal_assists(assists: DataFrame, lookup_events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Goal-assist rows of ``assists`` with ``shot_id`` (matched id or null) and ``xa``; both sides agree in ``by``."""
    goal_assists = assists.where(F.col("pass_goal_assist").isNotNull())
    shots = shot_lookup(lookup_events, by).withColumn("pass_assisted_shot_id", F.col("shot_id"))
    linked = goal_assists.join(shots, [*by, "pass_assisted_shot_id"], "left").select(*assists.columns, "shot_id", "linked_xg")
    return linked.withColumn("xa", F.coalesce(F.col("linked_xg"), F.lit(0.0))).drop("linked_xg")


def link_assists(events: DataFrame) -> DataFrame:
    """Every event with ``shot_id`` and ``xa``: the xG of the shot its goal assist points to, else 0."""
    linked = linked_goal_assists(events, events)
    others = (
        events.where(F.col("pass_goal_assist").isNull())
        .withColumn("shot_id", F.lit(None).cast("string"))
        .withColumn("xa", F.lit(0.0))
    )
    return linked.unionByName(others)
