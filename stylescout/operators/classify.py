"""Relabel passes, shots and pressures by pitch zone and pass length.

The rules keep SQL's three-valued logic on purpose: a test on a missing value
is unknown and makes the label null for good, while ``false AND unknown`` is
false and lets the next rule decide.  Rules for passes are ordered: long first,
then into the box, then into the final third.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import decide
from ..functions import vocabulary as V
from .quantile import approx_quantile, exact_quantile


def long_pass_threshold(
    events: DataFrame, p: float = V.LONG_PASS_QUANTILE, by: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """The ``p`` quantile of pass lengths (column ``threshold``), over all positions."""
    if exact:
        q = exact_quantile(events, "pass_length", p, by)
    else:
        q = approx_quantile(events.where(F.col("pass_length").isNotNull()), "pass_length", p, by)
    return q.withColumnRenamed("quantile", "threshold")


def in_box(x: Column, y: Column) -> Column:
    return (x >= F.lit(V.BOX_X)) & (y > F.lit(V.BOX_Y_LOW)) & (y < F.lit(V.BOX_Y_HIGH))


def pass_label(threshold: Column) -> Column:
    """Label of a pass event under the ordered pass rules."""
    into_final_third = decide(
        F.col("pass_end_x") > F.lit(V.FINAL_THIRD_START), F.lit(V.PASS_INTO_FINAL_THIRD), F.lit("Pass")
    )
    into_box = decide(in_box(F.col("pass_end_x"), F.col("pass_end_y")), F.lit(V.PASS_INTO_BOX), into_final_third)
    return decide(F.col("pass_length") >= threshold, F.lit(V.LONG_PASS), into_box)


def shot_label() -> Column:
    return decide(in_box(F.col("location_x"), F.col("location_y")), F.lit(V.SHOT_IN_BOX), F.lit(V.SHOT_OUTSIDE_BOX))


def pressure_label() -> Column:
    x = F.col("location_x")
    return decide(
        x <= F.lit(V.FIRST_THIRD_END),
        F.lit(V.LOW_PRESSURE),
        decide(x <= F.lit(V.FINAL_THIRD_START), F.lit(V.MIDDLE_PRESSURE), F.lit(V.HIGH_PRESSURE)),
    )


def classified_type(threshold: Column) -> Column:
    """The relabelled type of any event; types other than pass, shot and pressure are unchanged."""
    t = F.col("type_name")
    return (
        F.when(t == "Pass", pass_label(threshold))
        .when(t == "Shot", shot_label())
        .when(t == "Pressure", pressure_label())
        .otherwise(t)
    )


def classify_events(events: DataFrame, thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``type_class`` to every event.

    ``thresholds`` holds one row, read as a scalar subquery, or one row per
    ``by`` group, which is broadcast (one row per season, say).
    """
    if not by:
        return events.withColumn("type_class", classified_type(thresholds.select("threshold").scalar()))
    th = F.broadcast(thresholds.select(*by, "threshold"))
    joined = events.join(th, list(by), "left")
    return joined.withColumn("type_class", classified_type(F.col("threshold"))).drop("threshold")
