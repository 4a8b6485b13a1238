"""Sharding by proportional stratified interleaving: every shard holds the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint
from .text import text_or_empty
from .totals import running_total, unit_hash


def interleave(
    docs: DataFrame, shards: int, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 0
) -> DataFrame:
    """Assign every row to a shard and a slot in it; shard sizes differ by one row at most.

    The rows of each source are shuffled by a seeded hash and ranked; the rank as
    a fraction of the source's rows is a place between 0 and 1.  Sorted by that
    fraction, the sources interleave in proportion, and equal cuts of the sorted
    rows are the shards.  A null source is a source of its own, a null text
    counts as empty, and repeated rows are placed one by one.  An empty table
    gives no rows.
    """
    text = text_or_empty(docs[text_col])
    rows = checkpoint(
        docs.select(
            docs[id_col].alias("id"),
            F.to_json(F.struct(docs[source_col].cast("string").alias("s"))).alias("source"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            unit_hash(docs[id_col], text, seed=seed).alias("shuffled"),
        )
    )
    ranked = running_total(rows, F.lit(1), "shuffled", ["id", "text_crc32"], "rank", group="source")
    sizes = rows.groupBy("source").agg(F.count(F.lit(1)).alias("in_source"))
    placed = checkpoint(ranked.join(sizes, "source").withColumn("fraction", (F.col("rank") + 0.5) / F.col("in_source")))
    numbered = running_total(placed, F.lit(1), "fraction", ["shuffled", "source", "id", "text_crc32"], "number")
    total = max(placed.count(), 1)
    return (
        numbered.withColumn("shard", F.expr(f"cast(number * {shards} div {total} as int)"))
        # The first row of shard s has the number ceil(s * total / shards).
        .withColumn("slot", F.expr(f"number - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot", "fraction")
    )
