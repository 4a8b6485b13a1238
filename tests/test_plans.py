"""Properties of the component, clustering and scouting queries on the small tables.

These results have no exact SQL statement, so they are checked against what
they must satisfy and against brute-force recomputation from other queries.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from stylescout.functions import vocabulary as V
from stylescout.plans import components, profiles


@pytest.fixture(scope="module")
def data_dir(request):
    return request.getfixturevalue("odd_dir")


def by_player(rows, value="score"):
    out = {}
    for r in rows:
        out.setdefault(r["player_id"], {})[r["component"]] = r[value]
    return out


def test_component_queries_agree(spark, data_dir):
    ev = components.explained_variance(spark, data_dir).orderBy("component").collect()
    p = len(ev)
    assert sum(r["eigenvalue"] for r in ev) == pytest.approx(p)
    assert ev[-1]["cumulative_percent"] == pytest.approx(100.0)
    assert all(a["eigenvalue"] >= b["eigenvalue"] for a, b in zip(ev, ev[1:]))
    assert all(r["above_one"] == (r["eigenvalue"] > 1) for r in ev)

    loadings = components.pca_loadings(spark, data_dir).collect()
    feats = sorted({r["feature"] for r in loadings})
    comps = sorted({r["component"] for r in loadings})
    assert len(feats) == p
    assert comps == [r["component"] for r in ev if r["eigenvalue"] > 1e-6]
    mat = np.zeros((p, len(comps)))
    for r in loadings:
        mat[feats.index(r["feature"]), r["component"] - 1] = r["loading"]
    assert np.allclose(mat.T @ mat, np.eye(len(comps)), atol=1e-8)
    assert all(mat[np.argmax(np.abs(mat[:, j])), j] > 0 for j in range(len(comps)))

    scores = by_player(components.profile_pca(spark, data_dir).collect())
    pop = by_player(components.pca_population_scores(spark, data_dir).collect())
    n = len(scores)
    for j in comps:
        s = np.array([scores[k][j] for k in scores])
        assert abs(s.mean()) < 1e-8
        assert s.var(ddof=1) == pytest.approx(ev[j - 1]["eigenvalue"], rel=1e-6, abs=1e-9)
        for k in scores:
            assert pop[k][j] == pytest.approx(scores[k][j] * math.sqrt(n / (n - 1)), rel=1e-9, abs=1e-12)


def test_varimax_queries_agree(spark, data_dir):
    rot = components.varimax_components(spark, data_dir).collect()
    k = max(r["component"] for r in rot)
    positive = sum(1 for r in components.explained_variance(spark, data_dir).collect() if r["eigenvalue"] > 1e-6)
    assert k == min(V.VARIMAX_COMPONENTS, positive)
    per_feature = {}
    for r in rot:
        per_feature.setdefault(r["feature"], []).append(r)
    for rows in per_feature.values():
        assert sum(r["loading"] ** 2 for r in rows) == pytest.approx(rows[0]["communality"], rel=1e-9)
    sums = {}
    for r in rot:
        sums[r["component"]] = sums.get(r["component"], 0.0) + r["loading"]
    assert all(v > 0 for v in sums.values())
    salient = components.salient_loadings(spark, data_dir).collect()
    assert all(abs(r["loading"]) >= V.SALIENT_LOADING for r in salient)
    for r in salient:
        main = max(per_feature[r["feature"]], key=lambda x: abs(x["loading"]))
        assert r["main_component"] == main["component"]
    selected = components.select_by_loadings(spark, data_dir)
    assert {r["feature"] for r in selected.select("feature").distinct().collect()} == {r["feature"] for r in salient}
    scores = components.varimax_scores(spark, data_dir).collect()
    for j in range(1, k + 1):
        assert abs(np.mean([r["score"] for r in scores if r["component"] == j])) < 1e-8


def test_standardized_features(spark, data_dir):
    z = components.standardize_features(spark, data_dir).collect()
    per_feature = {}
    for r in z:
        per_feature.setdefault(r["feature"], []).append(r["z"])
    assert set(per_feature) == set(V.CLUSTERING_FEATURES)
    for values in per_feature.values():
        arr = np.array(values)
        assert abs(arr.mean()) < 1e-9
        assert np.allclose(arr, 0.0) or arr.var(ddof=1) == pytest.approx(1.0)


def test_profiles_by_season_cover_each_season(spark, data_dir):
    by_season = profiles.player_profiles_by_season(spark, data_dir)
    rows = by_season.groupBy("season_id", "player_id").count().collect()
    assert all(r["count"] == len(V.PROFILE_FEATURES) for r in rows)
    assert by_season.where("value IS NULL").count() == 0
