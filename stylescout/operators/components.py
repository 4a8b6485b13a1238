"""Standardisation, correlations, principal components and varimax rotation.

Spark does every pass over the rows: one aggregate for the moments, one
distributed correlation (MLlib) and one projection for the scores.  Only
p x p matrices reach the driver (p = number of features, 46 by default),
where the eigen decomposition and the rotation of the p x k loadings run;
their size does not grow with the number of players.  Weights go back to the
executors as literals inside the scoring projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Eigenvalues at or below this are treated as zero: their directions are undefined.
EIGEN_TOLERANCE = 1e-6


@dataclass
class Moments:
    n: int
    mean: dict[str, float]
    sd: dict[str, float]
    pop_sd: dict[str, float]

    def varying(self, cols: Sequence[str]) -> list[str]:
        """Columns whose sample standard deviation is positive; the others are constant."""
        return [c for c in cols if self.sd.get(c) is not None and self.sd[c] > 0]


def moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Count, mean and standard deviations of ``cols`` in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs += [
            F.avg(c).alias(f"m{i}"),
            F.stddev_samp(c).alias(f"s{i}"),
            F.stddev_pop(c).alias(f"p{i}"),
        ]
    row = df.agg(*aggs).first()
    return Moments(
        n=row["_n"],
        mean={c: row[f"m{i}"] for i, c in enumerate(cols)},
        sd={c: row[f"s{i}"] for i, c in enumerate(cols)},
        pop_sd={c: row[f"p{i}"] for i, c in enumerate(cols)},
    )


def z_column(c: str, m: Moments, population: bool = False) -> Column:
    """``(value - mean) / sd``; a constant column gets 0."""
    sd = (m.pop_sd if population else m.sd).get(c)
    if sd is None or not sd > 0 or c not in m.varying([c]):
        return F.lit(0.0)
    return (F.col(c) - F.lit(m.mean[c])) / F.lit(sd)


def standardize(
    df: DataFrame, key: str, cols: Sequence[str], m: Moments | None = None, population: bool = False
) -> tuple[DataFrame, Moments]:
    """Z-score ``cols`` (sample standard deviation unless ``population``)."""
    m = m or moments(df, cols)
    return df.select(key, *[z_column(c, m, population).alias(c) for c in cols]), m


def correlation_matrix(z: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Pearson correlation matrix of ``cols`` (distributed with MLlib; p x p to the driver)."""
    if len(cols) == 0:
        return np.zeros((0, 0))
    if len(cols) == 1:
        return np.ones((1, 1))
    vec = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(z.select(*cols))
    mat = Correlation.corr(vec, "_features", "pearson").head()[0]
    r = np.asarray(mat.toArray(), dtype=float)
    np.fill_diagonal(r, 1.0)
    return (r + r.T) / 2.0


@dataclass
class Spectrum:
    features: list[str]
    eigenvalues: np.ndarray  # descending, negatives clipped to 0
    vectors: np.ndarray  # p x p, columns are unit eigenvectors

    @property
    def defined(self) -> int:
        """Number of components whose eigenvalue exceeds the tolerance."""
        return int(np.sum(self.eigenvalues > EIGEN_TOLERANCE))


def spectrum(r: np.ndarray, features: Sequence[str]) -> Spectrum:
    """Eigen decomposition of a correlation matrix, by falling eigenvalue.

    Each eigenvector is signed so that its largest-magnitude entry is positive.
    """
    values, vectors = np.linalg.eigh(r)
    order = np.argsort(-values, kind="stable")
    values = np.clip(values[order], 0.0, None)
    vectors = vectors[:, order]
    for j in range(vectors.shape[1]):
        if vectors[np.argmax(np.abs(vectors[:, j])), j] < 0:
            vectors[:, j] = -vectors[:, j]
    return Spectrum(list(features), values, vectors)


# Starting rotations of the varimax search besides the given axes; the matrix is small, and one start often ends at a lesser optimum.
VARIMAX_STARTS = 100


def varimax(loadings: np.ndarray, normalize: bool = True, tol: float = 1e-10, starts: int = VARIMAX_STARTS) -> np.ndarray:
    """Varimax rotation (Kaiser 1958), in the SVD form of the update: the best of many seeded starts.

    Rows are scaled to unit length before rotating and scaled back after when
    ``normalize``.  Each start iterates until the criterion gains less than
    ``tol`` relatively.
    """
    lam = np.array(loadings, dtype=float)
    p, k = lam.shape
    if k < 2:
        return lam
    scale = np.sqrt(np.sum(lam**2, axis=1)) if normalize else np.ones(p)
    scale = np.where(scale > 0, scale, 1.0)
    x = lam / scale[:, None]
    rng = np.random.default_rng(0)
    best, best_spread = x, -np.inf
    for start in range(starts + 1):
        rotation = np.linalg.qr(rng.standard_normal((k, k)))[0] if start else np.eye(k)
        criterion, gain = 0.0, np.inf
        while gain > tol * criterion:
            z = x @ rotation
            u, s, vt = np.linalg.svd(x.T @ (z**3 - z * (np.sum(z**2, axis=0) / p)))
            rotation = u @ vt
            gain, criterion = float(np.sum(s)) - criterion, float(np.sum(s))
        spread = float(np.sum(np.var((x @ rotation) ** 2, axis=0)))
        if spread > best_spread + 1e-12:
            best, best_spread = x @ rotation, spread
    return best * scale[:, None]


def order_and_sign(rotated: np.ndarray) -> np.ndarray:
    """Order rotated components by falling sum of squared loadings; make each sum positive."""
    ss = np.sum(rotated**2, axis=0)
    out = rotated[:, np.argsort(-ss, kind="stable")]
    signs = np.where(np.sum(out, axis=0) < 0, -1.0, 1.0)
    return out * signs


@dataclass
class ComponentFit:
    """Everything the component queries report, fitted once."""

    moments: Moments
    features: list[str]  # non-constant features in input order
    correlation: np.ndarray
    spectrum: Spectrum
    rotated: np.ndarray | None = None  # p x k varimax loadings

    @property
    def p(self) -> int:
        return len(self.features)


def fit_components(df: DataFrame, key: str, cols: Sequence[str], k: int | None = None) -> ComponentFit:
    """Moments, correlations and spectrum of ``cols``; with ``k`` also the varimax loadings."""
    m = moments(df, cols)
    feats = m.varying(cols)
    z, _ = standardize(df, key, feats, m)
    r = correlation_matrix(z, feats)
    fit = ComponentFit(m, feats, r, spectrum(r, feats))
    if k is not None:
        kk = min(k, fit.spectrum.defined)
        vals = fit.spectrum.eigenvalues[:kk]
        unrotated = fit.spectrum.vectors[:, :kk] * np.sqrt(vals)[None, :]
        fit.rotated = order_and_sign(varimax(unrotated))
    return fit


def linear_scores(
    df: DataFrame, key: str, fit: ComponentFit, weights: np.ndarray, population: bool = False
) -> DataFrame:
    """``(key, component, score)``: z times ``weights`` (p x k), without a shuffle.

    Each row's z-scores form one array; the weight columns are one folded
    literal, exploded per component and combined with a dot product.
    """
    zs = F.array(*[z_column(c, fit.moments, population) for c in fit.features])
    per_component = F.array(
        *[
            F.struct(
                F.lit(j + 1).alias("component"),
                F.array(*[F.lit(float(w)) for w in weights[:, j]]).alias("w"),
            )
            for j in range(weights.shape[1])
        ]
    )
    rows = df.select(key, zs.alias("_z"), F.explode(per_component).alias("_c"))
    dot = F.aggregate(F.zip_with("_z", "_c.w", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    return rows.select(key, F.col("_c.component").alias("component"), dot.alias("score"))


def regression_weights(rotated: np.ndarray) -> np.ndarray:
    """``L (L'L)^-1``: regression score weights that never invert the (possibly singular) correlation matrix."""
    return rotated @ np.linalg.pinv(rotated.T @ rotated)
