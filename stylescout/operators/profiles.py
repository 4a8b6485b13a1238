"""Player profiles: minutes plus the 60 per-90 rates, wide or long."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import vocabulary as V
from ..session import broadcast_if_small
from .rates import player_rates


def profiles_wide(
    events: DataFrame,
    names: DataFrame,
    by: Sequence[str] = (),
    features: Sequence[str] = V.PROFILE_FEATURES,
    positions: Sequence[str] | None = V.ATTACKING_POSITIONS,
) -> DataFrame:
    """One row per player: ``player_id, player_name, total_minutes`` and one column per feature.

    ``names`` maps ``player_id`` (and ``by``) to ``player_name``; the total-minutes
    table serves.  Every value is filled, so no rate is null.
    """
    rates = player_rates(events, features, by, positions)
    # One name row per player: broadcast after a row-count check, else a shuffle join.
    named = rates.join(broadcast_if_small(names.select(*by, "player_id", "player_name")), [*by, "player_id"], "left")
    return named.select(*by, "player_id", "player_name", "total_minutes", *features).fillna(0.0, subset=list(features))


def to_long(wide: DataFrame, features: Sequence[str], ids: Sequence[str], value: str = "value") -> DataFrame:
    """Unpivot feature columns to ``(ids..., feature, value)`` rows."""
    return wide.unpivot(list(ids), list(features), "feature", value)


def profiles_long(wide: DataFrame, by: Sequence[str] = (), features: Sequence[str] = V.PROFILE_FEATURES) -> DataFrame:
    return to_long(wide, features, [*by, "player_id", "player_name", "total_minutes"])


def select_features(wide: DataFrame, feature_set: str | Sequence[str] = "pca") -> DataFrame:
    """Long form ``(player_id, feature, value)`` of one named feature set or an explicit list."""
    features = V.FEATURE_SETS[feature_set] if isinstance(feature_set, str) else tuple(feature_set)
    return to_long(wide, features, ["player_id"])


def shortlist_columns(wide: DataFrame) -> DataFrame:
    return wide.select("player_id", "total_minutes", "goals", "pass_goal_assist", "xg", "xa")


def match_requests(requests: DataFrame, acting_names: DataFrame) -> DataFrame:
    """``(request_id, request_name, player_id)`` of requests whose name is, exactly as typed,
    a name the player carries as the acting player; unknown names match nothing."""
    return requests.select("request_id", F.col("player_name").alias("request_name")).join(
        acting_names.select(F.col("player_name").alias("request_name"), "player_id").distinct(), "request_name", "inner"
    )
