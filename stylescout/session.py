"""Session helpers: building a session, the shared work folder and checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows that is broadcast to every executor without a shuffle.
DEFAULT_BROADCAST_ROWS = 2_000_000


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "stylescout", driver_memory: str = "8g",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session tuned for the event jobs: ANSI SQL, AQE with skew handling, no web UI.

    ``checkpoint_dir`` is the folder for intermediate tables, which all
    executors must share; without it the session's ``spark.checkpoint.dir`` holds.
    """
    builder = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder; one of
    them must be set, since a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("no folder for intermediate tables: pass checkpoint_dir to build_session or set spark.checkpoint.dir")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder, one per call."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared work folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the work folder and read it back.

    One job computes and stores the rows; the returned DataFrame's lineage
    starts at the stored table, so executor loss later costs a re-read, not a
    recomputation of everything before.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that its row count is bounded.

    Above the bound the plain DataFrame is returned, so the join falls back to a
    shuffle join (and AQE's skew-join split for hot keys).
    """
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df
