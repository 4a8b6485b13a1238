"""Per-90 rates of attacking actions, fused into one aggregate per player.

Every requested rate is one conditional count or
sum inside a single ``groupBy(player)``, so the events are scanned once, and
partial aggregation combines rows map-side before the shuffle by player (which
also makes a player with a huge share of events harmless).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vocabulary as V
from ..functions.columns import per90, slug
from .assists import linked_goal_assists


def attacking_events(events: DataFrame, positions: Sequence[str] | None = V.ATTACKING_POSITIONS) -> DataFrame:
    """Events made in the given positions; matching is exact, a null position never matches.  None keeps all events."""
    if positions is None:
        return events
    return events.where(F.col("position_name").isin(*positions))


def outcome_column(outcome: str) -> str:
    return "outcome_" + outcome.lower().replace(" ", "_")


def feature_aggregates() -> dict[str, Column]:
    """Aggregate expression of every rate feature except ``xa``, by feature name."""
    aggs: dict[str, Column] = {}
    for s in V.EVENT_TYPE_SLUGS:
        aggs[f"type_{s}"] = F.count_if(F.col("type_slug") == F.lit(s))
    aggs["completed_dribbles"] = F.count_if(F.col("dribble_outcome_name") == "Complete")
    for f in V.DRIBBLE_FLAGS:
        aggs[f"dribble_{f}"] = F.count_if(F.col(f"dribble_{f}"))
    for name, col in V.PASS_HEIGHTS:
        aggs[col] = F.count_if(F.col("pass_height_name") == name)
    for f in V.PASS_FLAGS:
        aggs[f"pass_{f}"] = F.count_if(F.col(f"pass_{f}"))
    aggs["shots"] = F.count_if(F.col("shot_body_part_name").isNotNull())
    for f in V.SHOT_FLAGS:
        aggs[f"shot_{f}"] = F.count_if(F.col(f"shot_{f}"))
    for name, col in V.SHOT_BODY_PARTS:
        aggs[col] = F.count_if(F.col("shot_body_part_name") == name)
    aggs["goals"] = F.count_if(F.col("shot_outcome_name") == "Goal")
    for outcome in V.SHOT_OUTCOMES:
        aggs[outcome_column(outcome)] = F.count_if(F.col("shot_outcome_name") == outcome)
    aggs["xg"] = F.coalesce(F.sum("shot_xg"), F.lit(0.0))
    aggs["npxg"] = F.coalesce(F.sum(F.when(F.col("shot_type_name") != "Penalty", F.col("shot_xg"))), F.lit(0.0))
    return aggs


def rate_columns(features: Sequence[str]) -> list[str]:
    """The event columns that ``features`` are counted from, besides the event's type and player."""
    named = {col: "pass_height_name" for _, col in V.PASS_HEIGHTS} | {col: "shot_body_part_name" for _, col in V.SHOT_BODY_PARTS}
    named |= {outcome_column(o): "shot_outcome_name" for o in V.SHOT_OUTCOMES}
    named |= {"shots": "shot_body_part_name", "goals": "shot_outcome_name", "completed_dribbles": "dribble_outcome_name"}
    several = {
        "xa": ["pass_goal_assist", "pass_assisted_shot_id", "shot_xg"],
        "xg": ["shot_xg"],
        "npxg": ["shot_xg", "shot_type_name"],
        "type": ["location_x", "location_y", "pass_length", "pass_end_x", "pass_end_y"],
    }
    needed = ["position_name"]
    for f in features:
        needed += several["type"] if f.startswith("type_") else several.get(f) or [named.get(f, f)]
    return list(dict.fromkeys(needed))


def player_totals(
    events: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    positions: Sequence[str] | None = V.ATTACKING_POSITIONS,
    lookup_events: DataFrame | None = None,
    key: str = "player_id",
    link_by: Sequence[str] | None = None,
) -> DataFrame:
    """The counts and sums behind ``features`` per player (and ``by`` group), or per value of another ``key``.

    ``events`` carry ``total_minutes`` (see ``attach_minutes``) and, for the
    ``type_`` features, ``type_class``.  One row per player with at least one
    event in ``positions``.  ``xa`` links goal assists to shots among
    ``lookup_events`` (default: ``events``, all positions) that agree with them
    in ``link_by`` (default: ``by``).
    """
    keys = [*by, key]
    link_by = by if link_by is None else link_by
    aggs = feature_aggregates()
    unknown = [f for f in features if f not in aggs and f != "xa"]
    if unknown:
        raise ValueError(f"unknown rate features: {unknown}")
    attacking = attacking_events(events, positions)
    if any(f.startswith("type_") for f in features):
        attacking = attacking.withColumn("type_slug", slug("type_class"))
    counted = [f for f in features if f != "xa"]
    totals = attacking.groupBy(*keys).agg(
        F.max("total_minutes").alias("total_minutes"), *[aggs[f].alias(f) for f in counted]
    )
    if "xa" in features:
        lookup = events if lookup_events is None else lookup_events
        # Only events with an xG can add to xA, so only those are shuffled for the lookup.
        lookup = lookup.where(F.col("shot_xg").isNotNull())
        xa = (
            linked_goal_assists(
                attacking.select(*dict.fromkeys([*keys, *link_by]), "pass_goal_assist", "pass_assisted_shot_id"), lookup, link_by
            )
            .groupBy(*keys)
            .agg(F.sum("xa").alias("xa"))
        )
        totals = totals.join(xa, keys, "left").withColumn("xa", F.coalesce("xa", F.lit(0.0)))
    return totals.select(*keys, "total_minutes", *features)


def player_rates(events: DataFrame, features: Sequence[str], by: Sequence[str] = (), *args, key: str = "player_id", **options) -> DataFrame:
    """The same as rates per 90 minutes; see ``player_totals`` for the arguments."""
    totals, minutes = player_totals(events, features, by, *args, key=key, **options), F.col("total_minutes")
    return totals.select(*by, key, "total_minutes", *[per90(F.col(f), minutes).alias(f) for f in features])
