"""How clear style groups are, how lasting features are and where new players belong, against plain NumPy."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pytest

from stylescout.functions import vocabulary as V
from stylescout.plans import jobs, profiles
from stylescout.plans.base import profile_table


def silhouette(points, labels):
    far = np.linalg.norm(points[:, None] - points, axis=2)
    values = []
    for i, own in enumerate(labels):
        same = labels == own
        if same.sum() == 1:
            values.append(0.0)
            continue
        a = far[i][same].sum() / (same.sum() - 1)
        b = min(far[i][labels == other].mean() for other in set(labels) - {own})
        values.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return np.mean(values)


def seasons(spark, data_dir, features):
    found = {}
    for r in profile_table(spark, data_dir, ["season_id"], features).collect():
        found.setdefault(r["season_id"], {})[r["player_id"]] = np.array([r[f] for f in features])
    return found


@pytest.fixture(scope="module")
def seasons_dir():
    """A folder with two seasons of one competition."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_feature_stability(spark, seasons_dir):
    by_season = seasons(spark, seasons_dir, V.PROFILE_FEATURES)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in profiles.feature_stability(spark, seasons_dir).collect()}
    expected = 0
    for a, b in combinations(sorted(by_season), 2):
        both = sorted(by_season[a].keys() & by_season[b].keys())
        for i, feature in enumerate(V.PROFILE_FEATURES if both else ()):
            expected += 1
            x, y = (np.array([by_season[s][p][i] for p in both]) for s in (a, b))
            n, correlation = found[a, b, feature]
            assert n == len(both)
            assert correlation is None if np.ptp(x) == 0 or np.ptp(y) == 0 else correlation == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert len(found) == expected > 0


def test_correlation_of_a_feature_that_never_varies_is_null(spark):
    rows = [(s, p, f, v) for s in (1, 2) for p in range(5) for f, v in (("same", 0.1), ("rising", p + 0.5 * s), ("once", 0.1 if s == 1 else float(p)))]
    found = profiles.season_correlations(spark.createDataFrame(rows, "season_id long, player_id long, feature string, value double"))
    assert {r["feature"]: (r["n_players"], r["correlation"]) for r in found.collect()} == {
        "same": (5, None), "once": (5, None), "rising": (5, pytest.approx(1.0))
    }


def test_new_players_go_to_the_nearest_group(spark, seasons_dir, out_dir):
    by_season = seasons(spark, seasons_dir, V.CLUSTERING_FEATURES)
    old, new = sorted(by_season)[:2]
    values = np.array([by_season[old][p] for p in sorted(by_season[old])])
    mean, spread = values.mean(axis=0), values.std(axis=0, ddof=1)
    spread[np.ptp(values, axis=0) == 0] = np.inf
    placed = {r["player_id"]: r for r in jobs.place_new_season_job(spark, seasons_dir, model_season=old, new_season=new).collect()}
    groups = {r["player_id"]: r["cluster"] for r in jobs.written_tables(spark, "season_model")["groups"].collect()}
    z = {p: (v - mean) / spread for p, v in by_season[old].items()}
    centres = {g: np.mean([z[p] for p in groups if groups[p] == g], axis=0) for g in set(groups.values())}
    assert placed.keys() == by_season[new].keys() and groups.keys() == by_season[old].keys()
    for player, r in placed.items():
        far = {g: np.linalg.norm((by_season[new][player] - mean) / spread - c) for g, c in centres.items()}
        assert r["distance"] == pytest.approx(min(far.values())) == pytest.approx(far[r["cluster"]])
        assert r["previous_cluster"] == groups.get(player)
