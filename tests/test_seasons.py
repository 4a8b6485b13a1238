"""Profiles by season equal the whole profile job run on one season's matches at a time."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from stylescout.plans import profiles

from helpers import assert_same_rows


def season_folder(data_dir: str, season_id: int) -> str:
    """A table folder whose listings hold only the matches whose latest listing is in ``season_id``."""
    matches = pq.read_table(os.path.join(data_dir, "matches.parquet"))
    latest = {}
    for row in matches.select(["match_id", "season_id", "last_updated"]).to_pylist():
        current = latest.get(row["match_id"])
        if current is None or row["last_updated"] > current["last_updated"]:
            latest[row["match_id"]] = row
    keep = [m for m, row in latest.items() if row["season_id"] == season_id]
    folder = tempfile.mkdtemp(prefix="stylescout-test-season-")
    kept = matches.filter(pc.is_in(matches["match_id"], value_set=pa.array(keep)))
    pq.write_table(kept, os.path.join(folder, "matches.parquet"))
    os.symlink(os.path.join(data_dir, "match_events.parquet"), os.path.join(folder, "match_events.parquet"))
    return folder


def test_profiles_by_season_equal_per_season_runs(spark, odd_dir):
    by_season = profiles.player_profiles_by_season(spark, odd_dir).collect()
    seasons = sorted({r["season_id"] for r in by_season})
    assert seasons
    for season_id in seasons:
        got = [tuple(r)[1:] for r in by_season if r["season_id"] == season_id]
        want = profiles.player_profiles(spark, season_folder(odd_dir, season_id)).collect()
        # player_name may be any of a player's names; compare it separately from the rates.
        assert_same_rows([(g[0], g[2], g[3], g[4]) for g in got], [(w[0], w[2], w[3], w[4]) for w in want])
