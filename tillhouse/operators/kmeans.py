"""Lloyd's k-means, initialized from a given cluster assignment.

MLlib's k-means initializes from a random sample that depends on partitioning. Starting from a given assignment makes
the result deterministic, and never a worse fit than that assignment. The centroids are first fitted on a coarse
histogram of the points, so few exact iterations, each costing one aggregation, are needed to converge.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    expr,
    greatest,
    least,
    lit,
    rint,
    stddev_pop,
    struct,
)

# Floating-point sums vary in their last digits with summation order. Rounding keeps the result deterministic.
_DECIMAL_PLACES = 9

# Histogram bins per standardized unit, and on each side of zero. Three features produce at most 41^3 bins.
_CELLS_PER_UNIT = 6
_CELLS_PER_SIDE = 20

Centroids = dict[int, np.ndarray]


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale the features to mean 0 and population variance 1. A constant feature becomes 0."""
    moments = df.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in features)
    ).first()
    scaled_cols = {}
    for name in features:
        mean, stddev = (
            round(moment or 0.0, _DECIMAL_PLACES) for moment in moments[name]
        )
        scaled_cols[name] = (col(name) - mean) / stddev if stddev else lit(0.0)
    return df.withColumns(scaled_cols)


def refine_clusters(
    df: DataFrame,
    features: Sequence[str],
    initial_labels: Column,
    k: int,
    tolerance: float = 0.01,
    max_iter: int = 100,
) -> Column:
    """Run k-means on standardized features from ``initial_labels`` and return cluster labels from 0 to ``k - 1``.

    Stops when the fraction of points closer to another cluster's centroid than to their own is at most ``tolerance``.
    """
    labels = initial_labels
    centroids = _fit_coarse_centroids(df, features, initial_labels, max_iter)
    for iteration in range(max_iter if centroids else 0):
        reseeded_centroids = _reseed_empty_clusters(df, features, centroids, k)
        none_reseeded = len(reseeded_centroids) == len(centroids)
        new_labels = _nearest_cluster(features, reseeded_centroids)
        reassigned_fraction, centroids = _reassign_clusters(
            df, features, labels, new_labels
        )
        # Never stop at the initial labels: unlike nearest-centroid labels, they may split identical points.
        if iteration and none_reseeded and reassigned_fraction <= tolerance:
            break
        labels = new_labels
    return labels


def _fit_coarse_centroids(
    df: DataFrame, features: Sequence[str], initial_labels: Column, max_iter: int
) -> Centroids:
    """Approximate the centroids with weighted k-means on points grouped by initial label and histogram bin."""
    bin_cols = [
        greatest(
            least(rint(col(name) * _CELLS_PER_UNIT), lit(_CELLS_PER_SIDE)),
            lit(-_CELLS_PER_SIDE),
        )
        for name in features
    ]
    histogram = (
        df.groupBy(initial_labels.alias("cluster"), *bin_cols)
        .agg(count("*"), *map(avg, features))
        .collect()
    )
    if not histogram:
        return {}
    bins = np.round(sorted(histogram), _DECIMAL_PLACES)
    labels, weights, means = (
        bins[:, 0].astype(int),
        bins[:, len(features) + 1],
        bins[:, -len(features) :],
    )
    for _ in range(max_iter):
        cluster_ids = np.unique(labels)
        centroids = np.array(
            [
                np.average(means[labels == n], axis=0, weights=weights[labels == n])
                for n in cluster_ids
            ]
        )
        labels, previous_labels = (
            cluster_ids[
                np.square(means[:, None] - centroids).sum(axis=2).argmin(axis=1)
            ],
            labels,
        )
        if np.array_equal(labels, previous_labels):
            break
    return dict(
        zip(cluster_ids.tolist(), np.round(centroids, _DECIMAL_PLACES), strict=True)
    )


def _squared_distance(features: Sequence[str], centroid: np.ndarray) -> str:
    diffs = [
        f"(`{name}` - ({value:.{_DECIMAL_PLACES}f}D))"
        for name, value in zip(features, centroid, strict=True)
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _distances(features: Sequence[str], centroids: Centroids) -> Column:
    return expr(
        f"array({', '.join(_squared_distance(features, centroid) for centroid in centroids.values())})"
    )


def _nearest_cluster(features: Sequence[str], centroids: Centroids) -> Column:
    distances = _distances(features, centroids)
    return element_at(
        lit(list(centroids)),
        array_position(distances, array_min(distances)).cast("int"),
    )


def _reassign_clusters(
    df: DataFrame, features: Sequence[str], old_labels: Column, new_labels: Column
) -> tuple[float, Centroids]:
    """Return the fraction of points whose label changed, and the centroids of the new clusters."""
    cluster_stats = (
        df.select(*features, old_labels.alias("_old"), new_labels.alias("_new"))
        .groupBy("_new")
        .agg(count("*"), count_if(col("_old") != col("_new")), *map(avg, features))
        .collect()
    )
    reassigned_fraction = sum(
        reassigned for _, _, reassigned, *_ in cluster_stats
    ) / max(1, sum(size for _, size, *_ in cluster_stats))
    return reassigned_fraction, {
        cluster_id: np.round(mean, _DECIMAL_PLACES)
        for cluster_id, _, _, *mean in sorted(cluster_stats)
    }


def _reseed_empty_clusters(
    df: DataFrame, features: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster at the point farthest from its nearest centroid, unless that distance is zero."""
    centroids = dict(centroids)
    for cluster_id in sorted(set(range(k)) - set(centroids)):
        distance, *point = df.agg(
            F.max(struct(array_min(_distances(features, centroids)), *features))
        ).first()[0]
        if round(distance, _DECIMAL_PLACES):
            centroids[cluster_id] = np.round(point, _DECIMAL_PLACES)
    return centroids
