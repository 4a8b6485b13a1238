"""Queries on how teams play, against reference SQL and plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from stylescout.operators.threat import solve_threat
from stylescout.plans import tactics
from stylescout.plans.base import competition_event_table, shared_event_table, with_minutes

from helpers import assert_matches_sql, duck

CASES = {
    "possession_xg_rates": (tactics.possession_xg_rates, tactics.POSSESSION_XG_RATES_SQL),
    "passing_motifs": (tactics.passing_motifs, tactics.PASSING_MOTIFS_SQL),
    "totals_by_level": (tactics.totals_by_level, tactics.TOTALS_BY_LEVEL_SQL),
    "on_pitch_difference": (tactics.on_pitch_difference, tactics.ON_PITCH_DIFFERENCE_SQL),
    "game_state_profiles": (tactics.game_state_profiles, tactics.GAME_STATE_PROFILES_SQL),
}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    query, sql = CASES[name]
    assert_matches_sql(query(spark, data_dir), duck(data_dir), sql)


def test_threat_is_the_least_solution():
    """Two cells that only pass to each other would solve the equations with any threat; they are worth nothing."""
    total, goals = np.array([4.0, 2.0, 3.0, 1.0]), np.array([1.0, 0.0, 0.0, 0.0])
    moves = np.array([[0, 1, 0, 0], [1, 0, 0, 0], [0, 0, 0, 3], [0, 0, 1, 0]], dtype=float)
    assert solve_threat(total, goals, moves) == pytest.approx([2 / 7, 1 / 7, 0, 0])


def _cell(point):
    if point is None or len(point) != 2 or not (0 <= point[0] <= 120 and 0 <= point[1] <= 80):
        return None
    return min(int(point[0] // 10), 11), min(int(point[1] // 10), 7)


def test_threat_grid_and_credits_follow_from_the_events(spark, odd_dir, out_dir):
    events = competition_event_table(spark, odd_dir).where("type_name in ('Shot', 'Pass', 'Carry')").collect()
    acts = []
    for e in events:
        done = e["type_name"] == "Carry" or (e["type_name"] == "Pass" and e["pass_outcome_name"] is None)
        start, end = _cell(e["location"]), _cell(e["carry_end_location"] if e["type_name"] == "Carry" else e["pass_end_location"]) if done else None
        if start is not None and not (done and end is None):
            acts.append((e["player_id"], e["type_name"], start, end, e["type_name"] == "Shot" and e["shot_outcome_name"] == "Goal"))
    total, goals, moves = np.zeros(96), np.zeros(96), np.zeros((96, 96))
    at = lambda cell: cell[0] * 8 + cell[1]
    for _, _, start, end, goal in acts:
        total[at(start)] += 1
        goals[at(start)] += goal
        if end is not None:
            moves[at(start), at(end)] += 1
    value = np.zeros(96)
    for _ in range(5000):
        value = (goals + moves @ value) / np.maximum(total, 1)
    grid = {(r["cell_x"], r["cell_y"]): r for r in tactics.expected_threat_grid(spark, odd_dir).collect()}
    assert len(grid) == 96
    assert all(grid[c]["actions"] == total[at(c)] and grid[c]["threat"] == pytest.approx(value[at(c)], abs=1e-9) for c in grid)
    for r in tactics.expected_threat_job(spark, odd_dir).collect():
        own = [value[at(end)] - value[at(start)] for player, _, start, end, _ in acts if player == r["player_id"] and end is not None]
        assert r["moves"] == len(own) and r["threat"] == pytest.approx(sum(own), abs=1e-7)


def test_thresholds_from_summaries_are_near_the_exact_ones(spark, odd_dir, out_dir):
    events = with_minutes(shared_event_table(spark, odd_dir, ["pass_length"], None), ["competition_id"])[0]
    lengths = {}
    for r in events.where("pass_length is not null").select("competition_id", "season_id", "pass_length").collect():
        for season in (r["season_id"], None):
            lengths.setdefault((r["competition_id"], season), []).append(r["pass_length"])
    found = {(r[0], r[1]): r for r in tactics.stored_pass_thresholds(spark, odd_dir).collect()}
    assert found.keys() == lengths.keys()
    for key, r in found.items():
        values = np.sort(lengths[key])
        low, high = np.quantile(values, [0.949, 0.951])
        assert r["n_passes"] == len(values)
        assert values[values <= low].max() <= r["threshold"] <= values[values >= high].min()
