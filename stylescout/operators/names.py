"""Players meant by names as people type them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold(name: str | None) -> str | None:
    """A name without its outer white space, case and Unicode form; accents and inner spaces stay."""
    return None if name is None else unicodedata.normalize("NFC", unicodedata.normalize("NFD", name.strip()).casefold())


def folded(name: str | Column) -> Column:
    """``fold`` of a column; meant for distinct names, which are few beside events."""
    return F.pandas_udf(lambda names: pd.Series([fold(n) for n in names], dtype=object), StringType())(name)


def players_meant(requests: DataFrame, names: DataFrame) -> DataFrame:
    """``(request_id, player_id)``: the distinct players that carry a request's name, folded, in its competition.

    ``names`` has ``player_name``, ``player_id`` and ``competition_id``.  A request
    without a competition means any.
    """
    asked = requests.select("request_id", F.col("competition_id").alias("wanted"), folded("player_name").alias("name"))
    known = names.select(folded("player_name").alias("name"), "player_id", "competition_id")
    in_scope = F.col("wanted").isNull() | (F.col("wanted") == F.col("competition_id"))
    return asked.join(known, "name").where(in_scope).select("request_id", "player_id").distinct()


def match_status(requests: DataFrame, meant: DataFrame) -> DataFrame:
    """Every request with the players it means, and whether those are none (``unknown``), one or more."""
    counts = meant.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    status = F.when(F.col("n").isNull(), "unknown").when(F.col("n") == 1, "unique").otherwise("ambiguous")
    return (
        requests.select("request_id", "player_name")
        .join(meant, "request_id", "left")
        .join(counts, "request_id", "left")
        .select("request_id", "player_name", "player_id", status.alias("status"))
    )
