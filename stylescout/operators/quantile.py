"""Exact and approximate quantiles without gathering a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  The exact quantile here counts equal values first, sorts
the distinct ones over all tasks, and finds the two order statistics by running
counts, so neither a large group nor a much repeated value meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def approx_quantile(df: DataFrame, col: str, p: float, by: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """``percentile_approx`` of ``col``; the rank error is at most ``1 / accuracy`` of the rows."""
    return df.groupBy(*by).agg(F.percentile_approx(F.col(col), F.lit(p), accuracy).cast("double").alias("quantile"))


def exact_quantile(df: DataFrame, col: str, p: float, by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantile (position ``1 + p (n - 1)``) of the non-null values.

    Returns one row per group of ``by`` that has at least one value, with column
    ``quantile``; with no ``by`` it returns one row, null when there are no values.
    """
    by = list(by)
    counts = df.select(*by, F.col(col).cast("double").alias("v")).where("v is not null").groupBy(*by, "v").agg(F.count(F.lit(1)).alias("c"))
    # Stored once, so that the sums of the sorted parts and the values agree on where parts end.
    parts = materialize(counts.orderBy(*by, "v").withColumn("part", F.spark_partition_id()), "sorted-values")
    earlier = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part and group: what the parts before hold of the group, and the group's size.
    starts = (
        parts.groupBy(*by, "part")
        .agg(F.sum("c").alias("held"))
        .select(
            *(F.col(b).alias(f"_{b}") for b in by),
            F.col("part").alias("_part"),
            F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
            F.sum("held").over(Window.partitionBy(*by)).alias("n"),
        )
    )
    same = F.col("part") == F.col("_part")
    for b in by:
        same = same & F.col(b).eqNullSafe(F.col(f"_{b}"))
    within = Window.partitionBy(*by, "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    place = 1 + F.lit(p) * (F.col("n") - 1)
    low = F.floor(place)
    high = F.least(low + 1, F.col("n"))
    last = F.col("before") + F.col("upto")
    holds = lambda rank: (last - F.col("c") < rank) & (last >= rank)
    ranked = parts.join(starts, same).withColumn("upto", F.sum("c").over(within))
    first, second = F.max(F.when(holds(low), F.col("v"))), F.max(F.when(holds(high), F.col("v")))
    return (
        ranked.where(holds(low) | holds(high))
        .groupBy(*by)
        .agg((first + F.max(place - low) * (second - first)).alias("quantile"))
    )
