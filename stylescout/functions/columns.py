"""Column expressions used across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coord(col: str | Column, i: int) -> Column:
    """The i-th value of a coordinate list, null when the list is missing or too short."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(c, i)


def slug(col: str | Column) -> Column:
    """Lower-case a label, turn every run of other characters than letters and digits
    into one underscore and drop end underscores: ``Ball Receipt*`` -> ``ball_receipt``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_"), "^_+|_+$", "")


def per90(count: Column, minutes: Column, per: float = 90.0) -> Column:
    """``count / minutes * per``; 0 when minutes is 0, so no division by zero."""
    return F.when(minutes == 0, F.lit(0.0)).otherwise(count.cast("double") / minutes * F.lit(per))


def decide(test: Column, when_true: Column, when_false: Column) -> Column:
    """Three-valued ``if``: null when the test is unknown."""
    return F.when(test.isNull(), F.lit(None).cast("string")).when(test, when_true).otherwise(when_false)
