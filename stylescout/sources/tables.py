"""Readers and writers for the Parquet tables, always with declared schemas.

Writers replace what they write (``mode("overwrite")``), so running a job
again on the same input leaves the same table.  ``upsert_table`` merges rows
into a keyed table and only rewrites the hash buckets that the new rows touch.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import DEFAULT_BROADCAST_ROWS, materialize, row_count_at_most, work_dir
from .schema import SCHEMAS

# Hash buckets of a keyed table; an upsert rewrites only the buckets its rows fall in.
DEFAULT_BUCKETS = 64
BUCKET = "bucket"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_events")


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matches")


def read_scouting_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scouting_targets")


def output_root(spark: SparkSession) -> str:
    """Where the named jobs write their tables: ``spark.stylescout.output.dir`` if set, to last from run to run,
    else a folder of this application under the shared work folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.stylescout.output.dir", None)
    return (configured or f"{work_dir(spark)}/tables-{spark.sparkContext.applicationId}").rstrip("/")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else df.sparkSession.read.parquet(path)


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def latest_by_key(df: DataFrame, keys: Sequence[str], latest: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``latest`` values (compared left to right).

    Only the columns that are used afterwards are read and shuffled, and each
    task drops all but its own latest row of a key before the shuffle, so a key
    delivered millions of times never lands whole in one task.  Rows tied on
    ``latest`` must be copies; any of them is kept.
    """
    newest = Window.partitionBy(*keys).orderBy(*((F.col(c) if isinstance(c, str) else c).desc() for c in latest))
    return df.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")


def latest_of_repeated(df: DataFrame, keys: Sequence[str], latest: Sequence[str | Column]) -> DataFrame:
    """The same rows as ``latest_by_key``, for wide rows of which few share a key.

    Hashes of the keys tell which may come more than once; only their rows are
    shuffled and compared, all others stay in the task that read them.
    """
    key = F.xxhash64(*keys)
    seen = df.select(key.alias("_key")).groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    repeated = materialize(seen.where("_n > 1").select("_key"), "repeated-keys")
    if not row_count_at_most(repeated, DEFAULT_BROADCAST_ROWS):
        return latest_by_key(df, keys, latest)
    rows, repeated = df.withColumn("_key", key), F.broadcast(repeated)
    once, more = rows.join(repeated, "_key", "left_anti"), rows.join(repeated, "_key", "left_semi")
    return once.drop("_key").unionByName(latest_by_key(more.drop("_key"), keys, latest))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))


def has_buckets(spark: SparkSession, path: str) -> bool:
    """False for a table written by bucket that has no rows, and so no files to tell its columns from."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{BUCKET}=*")
    return len(pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)) > 0


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def write_keyed_table(
    rows: DataFrame, path: str, keys: Sequence[str], latest: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS, sort_by: Sequence[str] = ()
) -> None:
    """Write the latest row per key as a new keyed table at ``path``, in place of what an earlier load left there."""
    newest = latest_of_repeated(rows, keys, latest) if latest else rows.dropDuplicates(list(keys))
    _write_buckets(newest.withColumn(BUCKET, bucket_of(keys, buckets)), path, sort_by, "static")


def _write_buckets(rows: DataFrame, path: str, sort_by: Sequence[str], overwrite: str) -> None:
    """Write rows by bucket; a bucket is written by as many tasks as its size asks for."""
    _write_sorted(rows.hint("rebalance", F.col(BUCKET)), path, sort_by, overwrite)


def _write_sorted(rows: DataFrame, path: str, sort_by: Sequence[str], overwrite: str) -> None:
    dealt = rows.sortWithinPartitions(BUCKET, *sort_by)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy(BUCKET).parquet(path)
    # A dynamic overwrite leaves no completion marker at the table root; write one,
    # so later merges know the table holds rows to merge with.
    _touch(rows.sparkSession, f"{path.rstrip('/')}/_SUCCESS")


def upsert_table(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    latest: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
    stage_name: str | None = None,
    sort_by: Sequence[str] = (),
) -> None:
    """Merge ``updates`` into the keyed Parquet table at ``path``.

    Per key the row with the greatest ``latest`` values wins, among the stored
    row and the updates; on a tie, or with no ``latest``, the update replaces
    the stored row.  The table is partitioned by a hash bucket of the keys, and
    only the buckets the updates touch are read, merged and rewritten (dynamic
    partition overwrite), so a small batch costs a small rewrite however large
    the table is.

    The merged buckets are first written to a staging folder named by
    ``stage_name`` (a micro-batch id, say).  If a run stops while buckets are
    being replaced, the rerun of the same batch finds the finished staging
    folder and copies it again instead of merging with half-replaced buckets.
    Merging the same rows again leaves the table unchanged.  ``sort_by`` sorts
    rows inside each bucket file, so filters on those columns skip row groups.
    """
    spark = updates.sparkSession
    if not path_exists(spark, path + "/_SUCCESS"):
        # Nothing to merge with, and a rerun after a stop starts anew: one write does.
        write_keyed_table(updates, path, keys, latest, buckets, sort_by)
        return
    incoming = updates.withColumn(BUCKET, bucket_of(keys, buckets)).withColumn("_src", F.lit(1))
    staging = f"{path.rstrip('/')}_staging/{stage_name or uuid.uuid4().hex}"
    made_staging = not path_exists(spark, staging + "/_SUCCESS")
    if made_staging:
        touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
        stored = (
            spark.read.parquet(path)
            .where(F.col(BUCKET).isin(touched))
            .select(*updates.columns, BUCKET)
            .withColumn("_src", F.lit(0))
        )
        merged = latest_of_repeated(stored.unionByName(incoming), keys, [*latest, "_src"]).drop("_src")
        _write_buckets(merged, staging, sort_by, "static")
    _replace_buckets(spark, staging, path, sort_by)
    if made_staging:
        remove_path(spark, staging)


def _replace_buckets(spark: SparkSession, staging: str, path: str, sort_by: Sequence[str] = ()) -> None:
    """Overwrite the buckets present in ``staging`` in the table at ``path``; others stay.

    Staged files hold one bucket each, so they are copied without another shuffle.
    """
    if has_buckets(spark, staging):
        _write_sorted(spark.read.parquet(staging), path, sort_by, "dynamic")


def _touch(spark: SparkSession, path: str) -> None:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(hpath, True).close()


def replace_groups(
    rows: DataFrame,
    touched: DataFrame,
    path: str,
    group: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    stage_name: str | None = None,
) -> None:
    """Replace every stored row of the ``touched`` groups by the new ``rows`` of those groups.

    ``touched`` lists the group keys that were recomputed; a touched group
    without new rows ends up empty.  The table is partitioned by a hash bucket
    of ``group`` and only touched buckets are rewritten, through a staging
    folder as in ``upsert_table``, so replaying a batch gives the same table.
    """
    spark = rows.sparkSession
    keys = touched.select(*group).distinct().withColumn(BUCKET, bucket_of(group, buckets))
    incoming = rows.withColumn(BUCKET, bucket_of(group, buckets))
    staging = f"{path.rstrip('/')}_staging/{stage_name or uuid.uuid4().hex}"
    made_staging = not path_exists(spark, staging + "/_SUCCESS")
    if made_staging:
        if path_exists(spark, path + "/_SUCCESS"):
            touched_buckets = [r[0] for r in keys.select(BUCKET).distinct().collect()]
            stored = (
                spark.read.parquet(path)
                .where(F.col(BUCKET).isin(touched_buckets) & ~F.col("_marker"))
                .select(*incoming.columns)
            )
            kept = stored.join(keys.drop(BUCKET), list(group), "left_anti")
            merged = kept.unionByName(incoming)
        else:
            merged = incoming
        # A touched bucket whose groups all vanished still needs rewriting: add one marker row per bucket.
        markers = keys.select(BUCKET).distinct()
        marked = merged.withColumn("_marker", F.lit(False)).unionByName(
            markers.withColumn("_marker", F.lit(True)), allowMissingColumns=True
        )
        _write_buckets(marked, staging, (), "static")
    _replace_buckets(spark, staging, path)
    if made_staging:
        remove_path(spark, staging)


def read_group_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``replace_groups``, without its bucket and marker columns."""
    return spark.read.parquet(path).where(~F.col("_marker")).drop(BUCKET, "_marker")


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``upsert_table``, without its bucket column."""
    return spark.read.parquet(path).drop(BUCKET)


def job_table_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """The place of a job's table under the output root: the same for each run over one data folder."""
    return f"{output_root(spark)}/{name}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
