"""Running totals over a whole table, without ever sorting one large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices of the order that are summed apart; a task sorts one slice of one group at a time.
SLICES = 4096


def running_total(
    df: DataFrame, value: Column, position: str, ties: Sequence[str], name: str, group: str | None = None, slices: int = SLICES
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one, within ``group`` if given.

    ``position`` is a column in [0, 1) that orders the rows and spreads them
    evenly; ``ties`` orders rows at one position.  The order is cut into slices:
    their totals are summed first, then rows are summed within their slice, so a
    group that holds most of the table is still worked on by many tasks.  ``df``
    is read twice and should be stored.
    """
    key = [group] if group else []
    sliced = df.withColumn("_slice", F.least(F.floor(F.col(position) * slices), F.lit(slices - 1)).cast("int")).withColumn("_value", value)
    by_slice = sliced.groupBy(*key, "_slice").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_slice.select(*key, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*key, "_slice").orderBy(position, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.join(starts, [*key, "_slice"])
        .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .drop("_slice", "_value", "_start")
    )


def unit_hash(*cols: Column, seed: int = 0) -> Column:
    """A hash of the columns as a number in [0, 1): the same on every run, spread evenly."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))
