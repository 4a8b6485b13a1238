"""Mixing sources to target weights along a curriculum that changes while training goes on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .text import free_name, text_or_empty, word_count
from .totals import running_total, unit_hash

# Weights of the sources in order of their names, and how each changes from the start of training (0) to its
# end (1): heavy sources come early, light ones late.  A schedule only shapes the order; its mean counts as 1.
WEIGHTS = (5.0, 2.0, 1.0)
SCHEDULES = (((0.0, 1.5), (1.0, 0.5)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 0.5), (0.5, 0.75), (1.0, 2.0)))

MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """How many words each source gives: its share by weight of all words, at most ``repeats`` times its own.

    ``sizes`` has one row per ``source`` with its ``source_size``.  What a source
    cannot give goes to the others by weight.  With the sources in order of how
    soon they reach their limit, all before some place are at theirs and the
    rest share one level; the first place where that level fits is the answer.
    """
    in_order = Window.orderBy("null_last", "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("class") + 1)
    classed = (
        sizes.withColumn("null_last", F.col("source").isNull())
        .withColumn("class", (F.row_number().over(in_order) - 1) % len(weights))
        .withColumn("weight", weight)
        .withColumn("limit", F.lit(float(repeats)) * F.col("source_size"))
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "null_last", "source")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    lighter = F.coalesce(F.sum("weight").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    levels = classed.withColumn("level", (F.sum("source_size").over(everything) - full) / (F.sum("weight").over(everything) - lighter))
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), F.col("level").alias("level"))))
    return levels.withColumn("shared", level.over(everything)["level"]).select(
        "source", "source_size", "class", F.least(F.col("limit"), F.col("shared") * F.col("weight")).alias("target")
    )


def _time_of(share: Column, schedule: Sequence[tuple[float, float]]) -> Column:
    """The time at which the integral of a piecewise linear weight schedule reaches ``share`` of its total."""
    pieces = list(zip(schedule, schedule[1:]))
    areas = [(t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in pieces]
    time, before = F.lit(float(schedule[-1][0])), sum(areas)
    for ((t0, w0), (t1, w1)), area in reversed(list(zip(pieces, areas))):
        before -= area
        rest = F.greatest(share * sum(areas) - before, F.lit(0.0))
        slope = (w1 - w0) / (t1 - t0)
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * rest, F.lit(0.0)))
        inverse = F.lit(t0) + F.when(rest > 0, 2 * rest / (w0 + root)).otherwise(0.0)
        time = F.when(share * sum(areas) < before + area, inverse).otherwise(time)
    return time


def curriculum(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = WEIGHTS,
    schedules: Sequence[Sequence[tuple[float, float]]] = SCHEDULES,
    repeats: int = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """One row per document: its source's target, the words the mix takes of it and its training positions.

    The documents of a source follow each other in a seeded order, again and
    again, until the source's target is met; the one where that happens is taken
    whole or not at all, whichever ends nearer.  Where a copy begins in this stream
    of words is its share of the source's demand, and the time at which the integral
    of the source's weight schedule has reached that share is its position in
    training, from 0 to 1.  Rows are sorted by first position; those that the mix leaves out have
    none and come last.

    Rows equal in id, source and text count once.  A null source is a source of
    its own, the last; a null text has no words, and such documents are never
    taken.  An empty table gives no rows.
    """
    rows = checkpoint(
        docs.select(
            docs[id_col].alias("id"),
            docs[source_col].cast("string").alias("source"),
            word_count(docs[text_col]).alias("size"),
            F.xxhash64(text_or_empty(docs[text_col])).alias("text_hash"),
        )
        .distinct()
        .withColumn("shuffled", unit_hash(F.col("id"), F.col("text_hash"), seed=seed))
        # A name for every source, so that null can be joined on.
        .withColumn("source_key", F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")))
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats).withColumn(
        "source_key", F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    )
    placed = running_total(rows, F.col("size"), "shuffled", ["id", "text_hash"], "begin", group="source_key").join(
        targets.drop("source"), "source_key"
    )

    def copy(k: int) -> Column:
        begin = F.col("begin") + k * F.col("source_size")
        taken = F.when(begin + F.col("size") / 2 <= F.col("target"), F.col("size")).otherwise(0).cast("long")
        share = begin / F.greatest(F.col("target"), F.lit(1.0))
        time = F.coalesce(*(F.when(F.col("class") == i, _time_of(share, s)) for i, s in enumerate(schedules)))
        return F.struct(time.alias("position"), taken.alias("words"))

    copies = F.filter(F.array(*(copy(k) for k in range(repeats))), lambda c: c["words"] > 0)
    return (
        placed.withColumn("copies", copies)
        .withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]))
        .withColumn("position", F.get("copies", F.lit(0))["position"])
        .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "taken", "position", "copies", "text_hash")
        .orderBy(F.col("position").asc_nulls_last(), id_col)
    )


def mix(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **options
) -> DataFrame:
    """The training stream itself: the rows of ``docs`` in order of position, as often as the mix takes them.

    A document taken several times is a row each time.  All columns of ``docs`` are
    kept.  Written as files, the stream keeps its order from file to file.  Options
    are those of ``curriculum``.
    """
    plan = curriculum(docs, id_col, source_col, text_col, **options)
    schedule = plan.select(
        plan[id_col].alias("_id"), plan["source"].alias("_source"), plan["text_hash"].alias("_hash"), F.explode("copies").alias("_copy")
    )
    match = (
        docs[id_col].eqNullSafe(schedule["_id"])
        & docs[source_col].cast("string").eqNullSafe(schedule["_source"])
        & (F.xxhash64(text_or_empty(docs[text_col])) == schedule["_hash"])
    )
    joined = docs.join(schedule, match)
    position = free_name(docs.columns, "position")
    stream = joined.select(*(docs[c] for c in docs.columns), schedule["_copy"]["position"].alias(position))
    return stream.orderBy(position).select(*docs.columns)
