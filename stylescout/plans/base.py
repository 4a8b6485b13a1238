"""Shared building blocks of the named queries: the competition's event table,
minutes, events with minutes, classified events and player profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocabulary as V
from ..operators import classify, minutes
from ..operators.profiles import profiles_wide
from ..operators.rates import rate_columns
from ..sources.events import competition_events
from ..sources.tables import read_match_events, read_matches
from ..session import materialize


def competition_event_table(
    spark: SparkSession, data_dir: str, competition_id: int | None = V.DEFAULT_COMPETITION_ID
) -> DataFrame:
    """Flat latest-version events of one competition, with ``season_id``."""
    return competition_events(read_match_events(spark, data_dir), read_matches(spark, data_dir), competition_id)


# What playing time is told from.
MINUTE_COLUMNS = (
    "id", "competition_id", "season_id", "match_id", "minute", "type_name", "team_id", "player_id", "player_name",
    "tactics_lineup", "substitution_replacement_id", "substitution_replacement_name",
)


def shared_event_table(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = (), competition_id: int | None = V.DEFAULT_COMPETITION_ID
) -> DataFrame:
    """The competition's events, deduplicated once and stored for queries that read them many times.

    Minutes and profiles read the events in several branches (line-ups,
    substitutions, match lengths, acting players, the rates), and without storing,
    every branch would scan the delivery and shuffle it by event id again.  Only
    what playing time needs and the given ``columns`` are read, shuffled and
    written.
    """
    events = competition_event_table(spark, data_dir, competition_id)
    return materialize(events.select(*dict.fromkeys([*MINUTE_COLUMNS, *columns])), "competition-events")


def stints_of(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Player stints, carrying the match-level ``by`` columns (such as ``season_id``)."""
    stints = minutes.player_stints(events)
    if by:
        scope = events.select("match_id", *by).distinct()
        stints = stints.join(scope, "match_id", "inner")
    return stints


def minutes_of(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return minutes.total_minutes(stints_of(events, by), by)


def with_minutes(events: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(events_with_minutes, total_minutes)`` of a competition event table."""
    totals = minutes_of(events, by)
    return minutes.attach_minutes(events, totals, by), totals


def classified(events_with_minutes: DataFrame, by: Sequence[str] = (), exact: bool = True) -> DataFrame:
    """Events with minutes and their relabelled ``type_class``; the threshold is taken over all positions."""
    thresholds = classify.long_pass_threshold(events_with_minutes, by=by, exact=exact)
    return classify.classify_events(events_with_minutes, thresholds, by)


def profile_table(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = (),
    features: Sequence[str] = V.PROFILE_FEATURES,
    positions: Sequence[str] | None = V.ATTACKING_POSITIONS,
    competition_id: int | None = V.DEFAULT_COMPETITION_ID,
) -> DataFrame:
    """Wide per-90 profiles of the competition's attackers, one row per player (and ``by`` group)."""
    return profiles_of(shared_event_table(spark, data_dir, rate_columns(features), competition_id), by, features, positions)


def profiles_of(
    events: DataFrame,
    by: Sequence[str] = (),
    features: Sequence[str] = V.PROFILE_FEATURES,
    positions: Sequence[str] | None = V.ATTACKING_POSITIONS,
) -> DataFrame:
    """The same from a stored event table."""
    ewm, totals = with_minutes(events, by)
    if any(f.startswith("type_") for f in features):
        ewm = classified(ewm, by)
    return profiles_wide(ewm, totals, by, features, positions)


def acting_names(events: DataFrame) -> DataFrame:
    """Distinct ``(player_id, player_name)`` of acting players."""
    return events.where(F.col("player_id").isNotNull() & F.col("player_name").isNotNull()).select(
        "player_id", "player_name"
    ).distinct()
