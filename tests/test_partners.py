"""Queries on style partners take names and profiles from the same stored events."""

from __future__ import annotations

import pytest

from stylescout.plans import base, jobs


@pytest.mark.parametrize("query", [jobs.style_shortlist_job])
def test_the_delivery_is_read_once(spark, small_dir, out_dir, monkeypatch, query):
    reads, read = [], base.read_match_events
    monkeypatch.setattr(base, "read_match_events", lambda *args: reads.append(args) or read(*args))
    assert query(spark, small_dir).count() > 0
    assert len(reads) == 1
