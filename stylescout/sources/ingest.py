"""Ingest of delivered match events: raw snapshot, merge of revisions and the clean event table.

* ``snapshot`` keeps every delivered row as it came, with the competition of
  its match, partitioned by competition.
* ``merge_events`` and ``merge_listings`` upsert deliveries into keyed tables
  where the latest delivery of each key wins.
* ``clean_events`` turns the latest version of each event into the flat,
  validated event table and sends malformed rows to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import coord
from ..operators.quality import LOCATION_RANGE, LOCATION_SIZE, UNLISTED_MATCH, location_range_broken, location_size_broken
from ..session import broadcast_if_small
from .events import latest_listings, latest_versions_by_id
from .tables import read_keyed_table, upsert_table, write_keyed_table, write_table


def with_competition(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Events with ``competition_id`` and ``season_id`` of their match's latest listing (null if unlisted)."""
    listings = broadcast_if_small(latest_listings(matches).select("match_id", "competition_id", "season_id"))
    return events.join(listings, "match_id", "left")


def snapshot(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Every delivered row, unchanged, plus the ``competition_id`` of its match."""
    listings = broadcast_if_small(latest_listings(matches).select("match_id", "competition_id"))
    return events.join(listings, "match_id", "left").select(*events.columns, "competition_id")


def write_snapshot(events: DataFrame, matches: DataFrame, path: str) -> DataFrame:
    """Write the raw snapshot partitioned by competition and return it read back.

    Rows are sorted by competition inside each task instead of shuffled, so a
    competition holding most rows is still written by every task in parallel,
    and each task keeps one file open at a time.
    """
    rows = snapshot(events, matches).sortWithinPartitions("competition_id")
    return write_table(rows, path, ["competition_id"])


def merge_events(deliveries: DataFrame, path: str, stage_name: str | None = None) -> None:
    """Upsert delivered event rows into the event table at ``path``; the latest ``ingested_at`` wins.

    Rows equal in ``id`` and ``ingested_at`` are copies, so ties are harmless;
    merging the same rows again leaves the table unchanged.  Bucket files are
    sorted by match, so reading a few matches skips most row groups.
    """
    upsert_table(deliveries, path, ["id"], ["ingested_at"], stage_name=stage_name, sort_by=["match_id"])


def load_events(deliveries: DataFrame, path: str) -> None:
    """Start the event table at ``path`` anew with the latest version of each delivered event."""
    write_keyed_table(deliveries, path, ["id"], ["ingested_at"], sort_by=["match_id"])


def merge_listings(listings: DataFrame, path: str, stage_name: str | None = None) -> None:
    """Upsert match listings into the table at ``path``; the latest ``last_updated`` wins."""
    upsert_table(listings, path, ["match_id"], ["last_updated"], stage_name=stage_name)


def read_merged(spark, path: str) -> DataFrame:
    return read_keyed_table(spark, path)


def malformed_reason():
    """The first format rule a row breaks, or null; order: unlisted match, location size, location range."""
    return (
        F.when(F.col("competition_id").isNull(), F.lit(UNLISTED_MATCH))
        .when(location_size_broken(), F.lit(LOCATION_SIZE))
        .when(location_range_broken(), F.lit(LOCATION_RANGE))
    )


CLEAN_COLUMNS = (
    "id",
    "match_id",
    "competition_id",
    "season_id",
    "index",
    "period",
    "minute",
    "second",
    "type_name",
    "team_id",
    "player_id",
    "player_name",
    "position_name",
    "location_x",
    "location_y",
    "ingested_at",
)


def checked_latest(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Latest version of each event id with its competition, season and ``reason`` (null when valid)."""
    return with_competition(latest_versions_by_id(events), matches).withColumn("reason", malformed_reason())


def split_checked(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` of a ``checked_latest`` table.

    ``clean`` has one flat row per valid event id; ``quarantine`` keeps the
    raw columns of the malformed latest versions and their ``reason``.
    """
    clean = latest.where(F.col("reason").isNull()).select(
        "id",
        "match_id",
        "competition_id",
        "season_id",
        "index",
        "period",
        "minute",
        "second",
        F.col("type.name").alias("type_name"),
        F.col("team.id").alias("team_id"),
        F.col("player.id").alias("player_id"),
        F.col("player.name").alias("player_name"),
        F.col("position.name").alias("position_name"),
        coord("location", 0).alias("location_x"),
        coord("location", 1).alias("location_y"),
        "ingested_at",
    )
    quarantine = latest.where(F.col("reason").isNotNull()).drop("competition_id", "season_id")
    return clean, quarantine


def clean_events(events: DataFrame, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` from delivered rows; see ``split_checked``."""
    return split_checked(checked_latest(events, matches))


def write_clean_events(events: DataFrame, matches: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Write the clean event table (partitioned by competition) and its quarantine; return the table.

    The deduplicated, checked rows are computed once and kept (memory, then
    disk) for both writes; a lost executor recomputes its share from the input.
    """
    latest = checked_latest(events, matches).persist()
    try:
        clean, quarantine = split_checked(latest)
        write_table(quarantine, quarantine_path)
        write_table(clean.sortWithinPartitions("competition_id"), path, ["competition_id"])
    finally:
        latest.unpersist()
    # Partition values come back as the narrowest type that fits; the table's own is kept.
    table = events.sparkSession.read.parquet(path)
    return table.withColumn("competition_id", F.col("competition_id").cast("bigint")).select(*CLEAN_COLUMNS)
