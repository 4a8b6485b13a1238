"""Streams consumed in several batches with a stop and restart give the batch results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from stylescout.functions import vocabulary as V
from stylescout.plans import ingest as ingest_plans
from stylescout.plans import streams as stream_plans
from stylescout.sources import tables
from stylescout.sources.events import competition_listings, latest_listings
from stylescout.sources.ingest import merge_events, read_merged
from stylescout.sources.schema import EVENT_HEADER_COLUMNS
from stylescout.sources.tables import read_keyed_table, read_match_events, read_matches
from stylescout.streaming import minutes as SM
from stylescout.streaming.events import event_stream, run_batches, stream_event_table
from stylescout.streaming.lateness import run_late_report

from helpers import assert_matches_sql, assert_same_rows, duck


def deliveries(data_dir: str, parts: int) -> list:
    """The event rows in order of arrival, cut into ``parts`` delivery files' worth of rows."""
    table = pq.read_table(os.path.join(data_dir, "match_events.parquet")).sort_by("ingested_at")
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def deliver(landing: str, chunks, start: int) -> None:
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(landing, f"delivery-{start + i:03d}.parquet"))


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="stylescout-test-landing-")


def test_event_table_survives_a_restart(spark, odd_dir, landing, out_dir):
    chunks = deliveries(odd_dir, 4)
    table, checkpoint = f"{out_dir}/events", f"{out_dir}/checkpoint"
    deliver(landing, chunks[:2], 0)
    stream_event_table(spark, landing, table, checkpoint, max_files_per_trigger=1)
    deliver(landing, chunks[2:], 2)
    result = stream_event_table(spark, landing, table, checkpoint, max_files_per_trigger=1)
    assert_matches_sql(result.select(*EVENT_HEADER_COLUMNS), duck(odd_dir), ingest_plans.MERGE_EVENT_REVISIONS_SQL)


def test_merging_again_changes_nothing_and_order_does_not_matter(spark, odd_dir, out_dir):
    events = read_match_events(spark, odd_dir)
    newest_first, oldest_first = f"{out_dir}/a", f"{out_dir}/b"
    late = events.where("ingested_at >= '2024-01-01'")
    early = events.where("ingested_at < '2024-01-01'")
    merge_events(late, newest_first)
    merge_events(early, newest_first)
    merge_events(early, oldest_first)
    merge_events(late, oldest_first)
    before = read_merged(spark, oldest_first).select(*EVENT_HEADER_COLUMNS).collect()
    merge_events(events, oldest_first)
    after = read_merged(spark, oldest_first).select(*EVENT_HEADER_COLUMNS).collect()
    assert_same_rows(after, before)
    assert_same_rows(read_merged(spark, newest_first).select(*EVENT_HEADER_COLUMNS).collect(), before)


def test_a_merge_shuffles_only_rows_with_repeated_keys(spark, out_dir, monkeypatch):
    shuffled, compare = [], tables.latest_by_key

    def counted(df, keys, latest):
        shuffled.append(df.count())
        return compare(df, keys, latest)

    monkeypatch.setattr(tables, "latest_by_key", counted)
    old = spark.range(100).selectExpr("if(id = 99, null, id) id", "1 at", "'old' said")
    new = spark.range(95, 110).selectExpr("id", "if(id = 96, 0, 1) at", "'new' said").unionByName(old.where("id = 3"))
    tables.upsert_table(old, f"{out_dir}/table", ["id"], ["at"])
    tables.upsert_table(new, f"{out_dir}/table", ["id"], ["at"])
    said = {r["id"]: r["said"] for r in tables.read_keyed_table(spark, f"{out_dir}/table").collect()}
    assert said == {i: "new" if i > 94 and i != 96 else "old" for i in range(110)} | {None: "old"}
    assert sum(shuffled) == 10  # 3 and 95 to 98, stored and delivered again


def test_a_batch_is_not_kept_whole(spark, odd_dir, landing, out_dir, monkeypatch):
    kept, merge = [], SM.merge_events

    def watched(batch, *args, **kwargs):
        kept.append(batch.is_cached or batch.storageLevel.useMemory)
        merge(batch, *args, **kwargs)

    monkeypatch.setattr(SM, "merge_events", watched)
    deliver(landing, deliveries(odd_dir, 1), 0)
    listings = competition_listings(read_matches(spark, odd_dir), V.DEFAULT_COMPETITION_ID)
    handler = SM.contribution_handler(spark, f"{out_dir}/events", f"{out_dir}/contrib", listings)
    run_batches(event_stream(spark, landing), handler, f"{out_dir}/ck").awaitTermination()
    assert kept == [False]


def test_minutes_and_xg_follow_late_and_revised_rows(spark, odd_dir, landing, out_dir):
    chunks = deliveries(odd_dir, 5)
    listings = competition_listings(read_matches(spark, odd_dir), V.DEFAULT_COMPETITION_ID)
    events_table, contributions, checkpoint = f"{out_dir}/events", f"{out_dir}/contrib", f"{out_dir}/ck"

    def run():
        handler = SM.contribution_handler(spark, events_table, contributions, listings)
        run_batches(event_stream(spark, landing, 1), handler, checkpoint).awaitTermination()

    deliver(landing, chunks[:3], 0)
    run()
    deliver(landing, chunks[3:], 3)
    run()
    con = duck(odd_dir)
    contrib = SM.read_contributions(spark, contributions)
    assert_matches_sql(SM.minutes_from(contrib), con, stream_plans.STREAM_MINUTES_PLAYED_SQL)
    assert_matches_sql(SM.xg_from(contrib), con, stream_plans.STREAM_PLAYER_XG_SQL)
    assert_matches_sql(SM.xa_from(contrib), con, stream_plans.STREAM_PLAYER_XA_SQL)


def test_late_report_over_several_batches(spark, odd_dir, landing, out_dir):
    deliver(landing, deliveries(odd_dir, 3), 0)
    listings = latest_listings(read_matches(spark, odd_dir))
    report = f"{out_dir}/report"
    run_late_report(event_stream(spark, landing, 1), listings, report, f"{out_dir}/ck").awaitTermination()
    result = read_keyed_table(spark, report).select("match_id", "n_rows", "n_late", "max_delay_seconds")
    assert_matches_sql(result, duck(odd_dir), stream_plans.LATE_EVENT_REPORT_SQL)
