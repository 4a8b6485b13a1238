"""Queries on standardised profiles, principal components and varimax rotation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocabulary as V
from ..operators.components import (
    fit_components,
    linear_scores,
    regression_weights,
    standardize,
)
from ..operators.profiles import to_long
from ..session import checkpoint
from .base import profile_table


def _profiles(spark: SparkSession, data_dir: str, features=V.PCA_FEATURES) -> DataFrame:
    return checkpoint(profile_table(spark, data_dir, features=list(features)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the clustering features (sample sd; constant features get 0), long form."""
    wide = _profiles(spark, data_dir, V.CLUSTERING_FEATURES)
    z, _ = standardize(wide, "player_id", V.CLUSTERING_FEATURES)
    return to_long(z, V.CLUSTERING_FEATURES, ["player_id"], "z")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of non-constant PCA features, ``feature_a < feature_b``."""
    fit = fit_components(_profiles(spark, data_dir), "player_id", V.PCA_FEATURES)
    rows = []
    for i, a in enumerate(fit.features):
        for j, b in enumerate(fit.features):
            if a < b:
                rows.append((a, b, float(np.clip(fit.correlation[i, j], -1.0, 1.0))))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, r double")


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalue, percent and cumulative percent of variance per component."""
    fit = fit_components(_profiles(spark, data_dir), "player_id", V.PCA_FEATURES)
    return variance_frame(spark, fit)


def variance_frame(spark, fit) -> DataFrame:
    vals = fit.spectrum.eigenvalues
    p = fit.p
    total = 0.0
    rows = []
    for j, v in enumerate(vals):
        pct = 100.0 * float(v) / p
        total += pct
        rows.append((j + 1, float(v), pct, total, bool(v > 1.0)))
    return spark.createDataFrame(
        rows, "component int, eigenvalue double, percent double, cumulative_percent double, above_one boolean"
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit eigenvectors of the correlation matrix, largest entry positive."""
    fit = fit_components(_profiles(spark, data_dir), "player_id", V.PCA_FEATURES)
    return loading_frame(spark, fit)


def loading_frame(spark, fit) -> DataFrame:
    k = fit.spectrum.defined
    rows = [
        (f, j + 1, float(fit.spectrum.vectors[i, j])) for i, f in enumerate(fit.features) for j in range(k)
    ]
    return spark.createDataFrame(rows, "feature string, component int, loading double")


def profile_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal component scores of every attacker (centred, scaled features)."""
    wide = _profiles(spark, data_dir)
    fit = fit_components(wide, "player_id", V.PCA_FEATURES)
    return linear_scores(wide, "player_id", fit, fit.spectrum.vectors[:, : fit.spectrum.defined])


def pca_population_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same components scored on population z-scores (divisor n)."""
    wide = _profiles(spark, data_dir)
    fit = fit_components(wide, "player_id", V.PCA_FEATURES)
    return linear_scores(wide, "player_id", fit, fit.spectrum.vectors[:, : fit.spectrum.defined], population=True)


def _varimax_fit(spark, data_dir, k=V.VARIMAX_COMPONENTS):
    wide = _profiles(spark, data_dir)
    return wide, fit_components(wide, "player_id", V.PCA_FEATURES, k=k)


def varimax_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Varimax-rotated loadings of the first 13 components, with communalities."""
    _, fit = _varimax_fit(spark, data_dir)
    return rotated_loading_frame(spark, fit)


def rotated_loading_frame(spark, fit) -> DataFrame:
    rot = fit.rotated
    communality = np.sum(rot**2, axis=1)
    rows = [
        (f, j + 1, float(rot[i, j]), float(communality[i]))
        for i, f in enumerate(fit.features)
        for j in range(rot.shape[1])
    ]
    return spark.createDataFrame(rows, "feature string, component int, loading double, communality double")


def varimax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression scores on the rotated components, weights ``L (L'L)^-1``."""
    wide, fit = _varimax_fit(spark, data_dir)
    return linear_scores(wide, "player_id", fit, regression_weights(fit.rotated))


def _salient(spark, fit, cutoff=V.SALIENT_LOADING) -> DataFrame:
    rot = fit.rotated
    rows = []
    for i, f in enumerate(fit.features):
        main = int(np.argmax(np.abs(rot[i, :]))) + 1
        for j in range(rot.shape[1]):
            if abs(rot[i, j]) >= cutoff:
                rows.append((f, j + 1, float(rot[i, j]), main))
    return spark.createDataFrame(rows, "feature string, component int, loading double, main_component int")


def salient_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotated loadings of magnitude at least 0.6, with each feature's main component."""
    _, fit = _varimax_fit(spark, data_dir)
    return _salient(spark, fit).orderBy("main_component", F.abs("loading").desc())


def select_by_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles narrowed to the features with a salient rotated loading, long form."""
    wide, fit = _varimax_fit(spark, data_dir)
    salient = sorted({r[0] for r in _salient(spark, fit).collect()})
    return to_long(wide, salient, ["player_id"]) if salient else spark.createDataFrame(
        [], "player_id bigint, feature string, value double"
    )
