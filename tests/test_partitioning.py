"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

import pytest

from stylescout.plans import ingest, minutes, profiles

from helpers import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [minutes.player_stints, minutes.total_minutes, profiles.xa_rate, profiles.long_pass_threshold, ingest.match_score_check],
)
def test_same_result_for_any_shuffle_partitioning(spark, odd_dir, query):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(query(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1])
