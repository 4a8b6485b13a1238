"""Quantiles, components and clustering checked against independent NumPy computations."""

from __future__ import annotations

import numpy as np
import pytest
from stylescout.operators.components import fit_components, linear_scores, regression_weights
from stylescout.operators.quantile import approx_quantile, exact_quantile


def test_exact_quantile_equals_linear_interpolation(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in range(3):
        values = np.round(rng.gamma(2.0, 10.0, size=400 + 150 * g), 1)  # many repeated values
        rows += [(g, float(v)) for v in values]
        rows += [(g, None)] * 5
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r["quantile"] for r in exact_quantile(df, "v", 0.95, ["g"]).collect()}
    for g in range(3):
        values = np.array([v for gg, v in rows if gg == g and v is not None])
        assert got[g] == pytest.approx(float(np.quantile(values, 0.95)), abs=1e-9)
    whole = exact_quantile(df, "v", 0.95).first()["quantile"]
    assert whole == pytest.approx(float(np.quantile([v for _, v in rows if v is not None], 0.95)), abs=1e-9)


def test_exact_quantile_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantile(df, "v", 0.95).first()["quantile"] is None


def test_approx_quantile_within_rank_error(spark):
    values = np.random.default_rng(5).normal(50, 20, size=5000)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    q = approx_quantile(df, "v", 0.95, accuracy=10_000).first()["quantile"]
    assert np.quantile(values, 0.949) <= q <= np.quantile(values, 0.951)


@pytest.fixture(scope="module")
def wide(spark):
    rng = np.random.default_rng(11)
    n = 60
    base = rng.normal(size=(n, 4))
    cols = {
        "a": base[:, 0],
        "b": base[:, 1] + 0.5 * base[:, 0],
        "c": base[:, 2],
        "d": base[:, 3] - base[:, 2],
        "e": base[:, 0] + base[:, 1],  # a linear combination: the correlation matrix is singular
        "k": np.full(n, 7.0),  # constant: left out of the fit
    }
    rows = [(i, *[float(cols[c][i]) for c in cols]) for i in range(n)]
    return spark.createDataFrame(rows, "player_id long, " + ", ".join(f"{c} double" for c in cols)), cols


def test_components_match_numpy(spark, wide):
    df, cols = wide
    names = ["a", "b", "c", "d", "e", "k"]
    fit = fit_components(df, "player_id", names, k=3)
    assert fit.features == ["a", "b", "c", "d", "e"]
    x = np.column_stack([cols[c] for c in fit.features])
    r = np.corrcoef(x, rowvar=False)
    want = np.sort(np.clip(np.linalg.eigvalsh(r), 0, None))[::-1]
    assert np.allclose(fit.spectrum.eigenvalues, want, atol=1e-8)
    assert fit.spectrum.eigenvalues.sum() == pytest.approx(5.0)
    assert fit.spectrum.defined == 4
    # Scores of each defined component have mean 0 and variance equal to its eigenvalue.
    k = fit.spectrum.defined
    scores = linear_scores(df, "player_id", fit, fit.spectrum.vectors[:, :k]).toPandas()
    for j in range(1, k + 1):
        s = scores[scores.component == j].score.to_numpy()
        assert abs(s.mean()) < 1e-9
        assert s.var(ddof=1) == pytest.approx(fit.spectrum.eigenvalues[j - 1], rel=1e-6)
    # Rotation keeps communalities; regression weights equal pinv(R) L.
    unrotated = fit.spectrum.vectors[:, :3] * np.sqrt(fit.spectrum.eigenvalues[:3])
    assert np.allclose((fit.rotated**2).sum(axis=1), (unrotated**2).sum(axis=1), atol=1e-8)
    assert np.allclose(regression_weights(fit.rotated), np.linalg.pinv(r) @ fit.rotated, atol=1e-6)
    assert np.all(fit.rotated.sum(axis=0) > 0)


def sequential_ward(points: np.ndarray):
    """One merge at a time: ``[(sorted member ids, height)]`` in merge order."""
    clusters = {i: ([i], points[i].copy()) for i in range(len(points))}
    merges = []
    while len(clusters) > 1:
        best = None
        keys = sorted(clusters)
        for ai, a in enumerate(keys):
            for b in keys[ai + 1 :]:
                ma, ca = clusters[a]
                mb, cb = clusters[b]
                na, nb = len(ma), len(mb)
                h = np.sqrt(2.0 * na * nb / (na + nb)) * np.linalg.norm(ca - cb)
                if best is None or h < best[0]:
                    best = (h, a, b)
        h, a, b = best
        ma, ca = clusters.pop(a)
        mb, cb = clusters.pop(b)
        members = sorted(ma + mb)
        clusters[min(a, b)] = (members, (ca * len(ma) + cb * len(mb)) / len(members))
        merges.append((tuple(members), h))
    return merges


def test_quantile_of_much_repeated_values(spark):
    df = spark.range(2000).selectExpr("cast(if(id < 1000, 1.0, 1.0000001) as double) as v")
    assert exact_quantile(df, "v", 0.5).first()["quantile"] == pytest.approx(1.00000005, abs=1e-12)
    assert exact_quantile(df, "v", 0.2).first()["quantile"] == 1.0


def test_varimax_is_no_worse_than_from_random_starts():
    from stylescout.operators.components import varimax

    rng = np.random.default_rng(4)
    loadings = rng.standard_normal((20, 6))
    spread = lambda x: np.var((x / np.sqrt((x**2).sum(axis=1))[:, None]) ** 2, axis=0).sum()
    best = spread(varimax(loadings))
    for _ in range(30):
        turned = loadings @ np.linalg.qr(rng.standard_normal((6, 6)))[0]
        assert spread(varimax(turned, starts=0)) <= best + 1e-7


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(21)
    centres = np.array([[0, 0, 0], [9, 0, 0], [0, 9, 0]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=1.0, size=(8, 3)) for c in centres])
    rows = [(i, [float(v) for v in p]) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "player_id long, c array<double>"), pts
