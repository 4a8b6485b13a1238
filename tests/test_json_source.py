"""Provider JSON files read back as the event rows they were written from."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from stylescout.sources.json_events import read_event_json
from stylescout.sources.schema import MATCH_EVENTS
from stylescout.sources.tables import read_match_events

from helpers import assert_same_rows


def test_json_files_round_trip(spark, odd_dir):
    events = read_match_events(spark, odd_dir)
    folder = tempfile.mkdtemp(prefix="stylescout-test-json-")
    written = events.drop("ingested_at").toJSON().map(json.loads).collect()
    by_match = {}
    for row in written:
        match_id = row.pop("match_id")
        by_match.setdefault(match_id, []).append(row)
    for match_id, rows in by_match.items():
        with open(os.path.join(folder, f"{match_id}.json"), "w", encoding="utf-8") as out:
            json.dump(rows, out, ensure_ascii=False)
    back = read_event_json(spark, folder)
    assert back.columns == [f.name for f in MATCH_EVENTS.fields]
    assert back.where(F.col("ingested_at").isNull()).count() == 0
    assert_same_rows(back.drop("ingested_at").collect(), events.drop("ingested_at").collect())
