"""From delivered rows to the event table the analysis reads.

Deliveries repeat rows and revise events under the same id.  The valid event
is the row with the greatest ``ingested_at``; match listings are republished
and the valid listing is the one with the greatest ``last_updated``.

The latest version is chosen per event id over every delivered row, before
any filter, so the result does not depend on which match a revision names.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import coord
from ..functions.vocabulary import DEFAULT_COMPETITION_ID, DRIBBLE_FLAGS, PASS_FLAGS, SHOT_FLAGS
from ..session import broadcast_if_small
from .tables import latest_by_key


def latest_listings(matches: DataFrame) -> DataFrame:
    """One listing row per match: the one with the greatest ``last_updated``."""
    return latest_by_key(matches, ["match_id"], ["last_updated"])


def latest_versions_by_id(events: DataFrame) -> DataFrame:
    """One row per event id: the delivery with the greatest ``ingested_at``.

    Copies collapse inside each task before the shuffle by id (see
    ``latest_by_key``), so even an id delivered a huge number of times stays
    cheap.
    """
    return latest_by_key(events, ["id"], ["ingested_at"])


def flatten_events(events: DataFrame) -> DataFrame:
    """Project the nested delivery to the flat columns the analysis reads.

    Only these nested fields are read from Parquet (nested schema pruning), and
    coordinate lists become x and y columns (null when a list is missing or short).
    """
    cols = [
        F.col("id"),
        F.col("match_id"),
        F.col("index"),
        F.col("period"),
        F.col("possession"),
        F.col("minute"),
        F.col("second"),
        F.col("type.name").alias("type_name"),
        F.col("team.id").alias("team_id"),
        F.col("team.name").alias("team_name"),
        F.col("player.id").alias("player_id"),
        F.col("player.name").alias("player_name"),
        F.col("position.name").alias("position_name"),
        coord("location", 0).alias("location_x"),
        coord("location", 1).alias("location_y"),
        F.col("location"),
        F.col("pass.end_location").alias("pass_end_location"),
        F.col("carry.end_location").alias("carry_end_location"),
        F.col("pass.outcome.name").alias("pass_outcome_name"),
        F.col("pass.recipient.id").alias("pass_recipient_id"),
        F.col("pass.length").alias("pass_length"),
        coord("pass.end_location", 0).alias("pass_end_x"),
        coord("pass.end_location", 1).alias("pass_end_y"),
        F.col("pass.height.name").alias("pass_height_name"),
        F.col("pass.assisted_shot_id").alias("pass_assisted_shot_id"),
    ]
    cols += [F.col(f"pass.{f}").alias(f"pass_{f}") for f in PASS_FLAGS]
    cols += [
        F.col("shot.statsbomb_xg").alias("shot_xg"),
        F.col("shot.outcome.name").alias("shot_outcome_name"),
        F.col("shot.type.name").alias("shot_type_name"),
        F.col("shot.body_part.name").alias("shot_body_part_name"),
    ]
    cols += [F.col(f"shot.{f}").alias(f"shot_{f}") for f in SHOT_FLAGS]
    cols += [F.col("dribble.outcome.name").alias("dribble_outcome_name")]
    cols += [F.col(f"dribble.{f}").alias(f"dribble_{f}") for f in DRIBBLE_FLAGS]
    cols += [
        F.col("tactics.lineup").alias("tactics_lineup"),
        F.col("substitution.replacement.id").alias("substitution_replacement_id"),
        F.col("substitution.replacement.name").alias("substitution_replacement_name"),
        F.col("ingested_at"),
    ]
    return events.select(*cols)


def competition_listings(matches: DataFrame, competition_id: int | None = DEFAULT_COMPETITION_ID) -> DataFrame:
    """``(match_id, competition_id, season_id)`` of matches whose latest listing is in the competition."""
    listings = latest_listings(matches)
    if competition_id is not None:
        listings = listings.where(F.col("competition_id") == F.lit(competition_id))
    return listings.select("match_id", "competition_id", "season_id")


def competition_events(
    events: DataFrame, matches: DataFrame, competition_id: int | None = DEFAULT_COMPETITION_ID
) -> DataFrame:
    """Flat, deduplicated events of one competition (all its seasons), with ``season_id``.

    The latest version of each id is chosen over all delivered rows first, so a
    revision that moved an event to another match cannot leave a stale copy
    behind; the shuffle is by event id, which no hot match or team can skew.
    The listing side (one row per match of the competition) is broadcast after
    a size check.
    """
    return of_competition(latest_versions_by_id(flatten_events(events)), matches, competition_id)


def of_competition(events: DataFrame, matches: DataFrame, competition_id: int | None = DEFAULT_COMPETITION_ID) -> DataFrame:
    """Those of flat events, one row each, whose match is in the competition, with ``season_id``."""
    return events.join(broadcast_if_small(competition_listings(matches, competition_id)), "match_id", "inner")
