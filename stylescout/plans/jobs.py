"""The end-to-end jobs a data team schedules: minutes, profiles, their renewal and style shortlists.

Each job reads the delivered tables, deduplicates events and listings, and
writes its tables under ``<output root>/<job>/``, replacing what an earlier
run wrote, so a rerun on the same input leaves the same tables.  Each returns
its main table as read back from storage, so what callers see is what was
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocabulary as V
from ..operators import clustering as CL
from ..operators.components import Moments, fit_components, moments, standardize
from ..operators.profiles import profiles_long
from ..operators.rates import rate_columns
from ..session import materialize
from ..sources.events import flatten_events, of_competition
from ..sources.ingest import load_events, merge_events, read_merged
from ..sources.tables import output_root, read_match_events, read_matches, write_table
from .base import MINUTE_COLUMNS, profile_table, profiles_of, shared_event_table, stints_of
from .clustering import partners_of, style_points, request_targets
from .components import rotated_loading_frame, variance_frame
from .profiles import PLAYER_PROFILES_SQL
from ..operators.minutes import total_minutes


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    return (out_dir or f"{output_root(spark)}/{job}").rstrip("/")


def player_minutes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stint table and the total-minutes table of competition 37; return the totals."""
    base = job_dir(spark, "player_minutes", out_dir)
    stints = write_table(stints_of(shared_event_table(spark, data_dir)), f"{base}/stints")
    totals = write_table(total_minutes(stints), f"{base}/total_minutes")
    return totals.select("player_id", "player_name", "total_minutes")


def attacker_profiles_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the long-form attacker profiles of competition 37 (one aggregate over the events); return them."""
    base = job_dir(spark, "attacker_profiles", out_dir)
    return write_table(profiles_long(profile_table(spark, data_dir)), f"{base}/profiles")


def refresh_profiles_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loaded_until: str = "2024-01-01T00:00:00Z"
) -> DataFrame:
    """Save the event table, merge newer deliveries into it and renew the attacker profiles from it.

    What was delivered before ``loaded_until`` is the first load, the rest the
    second.  Profiles are built from the saved table after each; returns both
    values of every player and feature, so changes show.
    """
    base = job_dir(spark, "refresh_profiles", out_dir)
    deliveries, matches = read_match_events(spark, data_dir), read_matches(spark, data_dir)
    saved = f"{base}/events"
    first = F.col("ingested_at") < F.to_timestamp(F.lit(loaded_until))

    def renewed(name: str, suffix: str) -> DataFrame:
        # The saved table holds one row per event.
        events = of_competition(flatten_events(read_merged(spark, saved)), matches).select(*dict.fromkeys([*MINUTE_COLUMNS, *rate_columns(V.PROFILE_FEATURES)]))
        events = materialize(events, "competition-events")
        profiles = write_table(profiles_long(profiles_of(events)), f"{base}/{name}")
        return profiles.select(
            "player_id", "feature", F.col("total_minutes").alias(f"minutes_{suffix}"), F.col("value").alias(f"value_{suffix}")
        )

    load_events(deliveries.where(first), saved)
    before = renewed("profiles_first_load", "before")
    merge_events(deliveries.where(~first), saved)
    after = renewed("profiles", "after")
    return before.join(after, ["player_id", "feature"], "full").select(
        "player_id", "feature", "minutes_before", "minutes_after", "value_before", "value_after"
    )


def style_shortlist_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Profiles, component report, Ward tree and cut, and the style partners of every scout request.

    Writes the wide profiles, the explained-variance and varimax tables, the
    merge tree and the cluster labels; returns the style-partner rows.  The
    profiles are written first and every later step reads them back, so the
    event aggregation runs once.
    """
    base = job_dir(spark, "style_shortlist", out_dir)
    events = shared_event_table(spark, data_dir, rate_columns(V.PROFILE_FEATURES))
    wide = write_table(profiles_of(events), f"{base}/profiles_wide")
    fit = fit_components(wide, "player_id", V.PCA_FEATURES, k=V.VARIMAX_COMPONENTS)
    write_table(variance_frame(spark, fit), f"{base}/explained_variance")
    write_table(rotated_loading_frame(spark, fit), f"{base}/varimax_components")
    points = write_table(style_points(wide), f"{base}/style_points")
    tree = write_table(CL.ward_linkage(CL.initial_clusters(points)), f"{base}/ward_tree")
    labels = write_table(CL.cut_tree(tree, points, k), f"{base}/clusters")
    partners = partners_of(request_targets(spark, data_dir, events), labels, wide)
    return write_table(partners, f"{base}/style_partners")


def place_new_season_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_season: int = 90, new_season: int = 106, k: int = 3
) -> DataFrame:
    """Save the style groups of one season as a model, and place the attackers of the next one into them.

    The model is the features' means and deviations and the groups' centres; who was
    in which group is written beside it.  Returns each new player's nearest group
    and distance, and the group they were in before.
    """
    base = job_dir(spark, "season_model", out_dir)
    wide = materialize(profile_table(spark, data_dir, ["season_id"], V.CLUSTERING_FEATURES), "season-profiles")
    before = wide.where(F.col("season_id") == model_season)
    spread = moments(before, V.CLUSTERING_FEATURES)
    rows = [(f, spread.mean[f], spread.sd[f]) for f in V.CLUSTERING_FEATURES]
    write_table(spark.createDataFrame(rows, "feature string, mean double, deviation double"), f"{base}/features")
    points = materialize(style_points(before), "style-points")
    groups = write_table(CL.cut_tree(CL.ward_linkage(CL.initial_clusters(points)), points, k), f"{base}/groups")
    centres = points.join(groups, "player_id").select("cluster", F.posexplode("c")).groupBy("cluster", "pos").agg(F.avg("col").alias("centre"))
    write_table(
        centres.groupBy("cluster").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "centre"))), lambda p: p["centre"]).alias("centre")),
        f"{base}/centres",
    )
    placed = place_players(wide.where(F.col("season_id") == new_season), base)
    return placed.join(groups.select("player_id", F.col("cluster").alias("previous_cluster")), "player_id", "left")


def place_players(wide: DataFrame, model: str) -> DataFrame:
    """``player_id``, ``cluster`` and ``distance``: the nearest group of the model saved at ``model``, the lower number among equals."""
    spark = wide.sparkSession
    # A few numbers per feature and group.
    saved = {r["feature"]: r for r in spark.read.parquet(f"{model}/features").collect()}
    centres = spark.read.parquet(f"{model}/centres").orderBy("cluster").collect()
    if not centres:
        return spark.createDataFrame([], "player_id bigint, cluster int, distance double")
    scale = Moments(0, {f: r["mean"] for f, r in saved.items()}, {f: r["deviation"] for f, r in saved.items()}, {})
    z, _ = standardize(wide, "player_id", V.CLUSTERING_FEATURES, scale)
    groups = F.array(*(F.struct(F.sqrt(CL.squared_distance(F.col("c"), F.lit(r["centre"]))).alias("distance"), F.lit(r["cluster"]).alias("cluster")) for r in centres))
    nearest = CL.points_frame(z, "player_id", V.CLUSTERING_FEATURES).select("player_id", F.array_min(groups).alias("nearest"))
    return nearest.select("player_id", "nearest.cluster", "nearest.distance")


def written_tables(spark: SparkSession, job: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """The tables a job wrote, by name, read back (for inspection and tests)."""
    base = job_dir(spark, job, out_dir)
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return {n: spark.read.parquet(f"{base}/{n}") for n in sorted(names)}


def _profiles_before_sql(day: str) -> str:
    """The profile SQL over the events delivered before a day."""
    delivered = f"WITH match_events AS (SELECT * FROM main.match_events WHERE ingested_at < TIMESTAMP '{day}'), listing AS"
    return PLAYER_PROFILES_SQL.replace("WITH listing AS", delivered, 1)


REFRESH_PROFILES_SQL = f"""
SELECT player_id, feature, b.total_minutes AS minutes_before, a.total_minutes AS minutes_after,
  b.value AS value_before, a.value AS value_after
FROM ({_profiles_before_sql("2024-01-01")}) b FULL JOIN ({PLAYER_PROFILES_SQL}) a USING (player_id, feature)"""
