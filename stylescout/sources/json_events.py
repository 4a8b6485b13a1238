"""Reader for events as the provider publishes them: one JSON array of events per match.

The file ``<match_id>.json`` holds the match's events without a match id, so
the id comes from the file name (Spark's ``_metadata`` column), and the time
the file was written stands in for the delivery time.  The schema is declared,
never inferred; each file is one task, so matches are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .schema import MATCH_EVENTS

# The delivered event record without the fields the file layout supplies.
JSON_EVENT = StructType([f for f in MATCH_EVENTS.fields if f.name not in ("match_id", "ingested_at")])


def read_event_json(spark: SparkSession, path: str) -> DataFrame:
    """Events of every ``<match_id>.json`` file under ``path``, in the column order of ``match_events``."""
    raw = spark.read.schema(JSON_EVENT).option("multiLine", True).json(path)
    match_id = F.regexp_extract(F.col("_metadata.file_name"), r"^(\d+)\.json$", 1)
    with_keys = raw.select(
        "*",
        F.when(match_id != "", match_id.cast("bigint")).alias("match_id"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
    )
    return with_keys.select(*[f.name for f in MATCH_EVENTS.fields])
