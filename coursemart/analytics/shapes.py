"""Cluster enrollments by their activity pattern over the course: early and declining, steady, or late.

Runs k-means on each enrollment's activity shape (its share of clicks per period). Centroids are initialized by mean
period rather than randomly, so results are deterministic regardless of partitioning and cluster labels stay stable.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.functions.numbers import try_cast_total, clamp, exact_sum
from coursemart.mart.models import enrollment_join_keys
from coursemart.operators.relations import join_totals
from coursemart.operators.staging import materialize
from coursemart.schemas import ENROLLMENT_COLUMNS, ENROLLMENT_KEY
from coursemart.sources.exports import Tables

PERIOD_DAYS, PERIODS = 28, 10
# Mean-period thresholds that separate the initial early, steady and late clusters.
INITIAL_BOUNDARIES = (3, 5)
# K-means has converged when at most this fraction of enrollments would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.01

_GRID_ITERATIONS = 100
# Round centroids to remove floating-point noise from summation order, which could break ties differently across runs.
_CENTROID_DIGITS = 12
_SHARE_COLUMNS = [f"share_{period}" for period in range(PERIODS)]
_MEAN_SHAPE_EXPR = (
    "array(" + ", ".join(f"avg({column})" for column in _SHARE_COLUMNS) + ") AS mean"
)


def compute_activity_shapes(mart: Tables) -> DataFrame:
    """Compute each active enrollment's share of clicks per period, clamping out-of-range days to the nearest period."""
    join_keys = enrollment_join_keys(mart["fact_activity"])
    activity = mart["fact_activity"].filter(
        "activity_date IS NOT NULL AND total_clicks > 0"
    )
    activity = activity.withColumn(
        "period", clamp(F.floor(F.col("activity_date") / PERIOD_DAYS), 0, PERIODS - 1)
    )
    shapes = (
        activity.withColumnRenamed("total_clicks", "clicks")
        .groupBy(*join_keys)
        .agg(
            try_cast_total(exact_sum("clicks")).alias("total_clicks"),
            F.expr("sum(double(clicks) * period) / sum(double(clicks)) AS mean_period"),
            *[
                F.expr(
                    f"sum(if(period = {period}, double(clicks), 0)) / sum(double(clicks)) AS {column}"
                )
                for period, column in enumerate(_SHARE_COLUMNS)
            ],
        )
    )
    enrollments = mart["dim_student_enrollment"].select(
        ENROLLMENT_KEY, *ENROLLMENT_COLUMNS
    )
    return (
        join_totals(enrollments, join_keys, shapes)
        .filter("mean_period IS NOT NULL")
        .drop(*ENROLLMENT_COLUMNS)
    )


def shape_clusters(mart: Tables) -> DataFrame:
    """Assign each active enrollment to a cluster and compute its distance to that cluster's centroid."""
    shapes = materialize(compute_activity_shapes(mart))
    centroids = _init_centroids(shapes)
    means, _ = _update_centroids(shapes, centroids, centroids)
    while True:
        next_means, reassigned_fraction = _update_centroids(shapes, centroids, means)
        if reassigned_fraction <= CONVERGENCE_THRESHOLD:
            break
        centroids, means = means, next_means
    return _with_nearest_centroid(shapes, centroids, "cluster").selectExpr(
        ENROLLMENT_KEY,
        "total_clicks",
        "cluster",
        f"sqrt({_squared_distances(means)}[cluster]) AS distance",
    )


def _init_centroids(shapes: DataFrame) -> np.ndarray:
    """Initialize centroids with weighted k-means on a coarse grid of at most 37 * 9 * 9 cells for any input size.

    This warm start leaves only one or two passes over the full dataset.
    """
    cell_expr = F.expr(
        "array(floor(4 * mean_period), floor(8 * share_0), floor(8 * (share_1 + share_2))) AS cell"
    )
    cells = sorted(
        shapes.groupBy(cell_expr)
        .agg(F.count("*").alias("members"), F.expr(_MEAN_SHAPE_EXPR))
        .collect()
    )
    points = np.array([row.mean for row in cells]).reshape(-1, PERIODS)
    cell_counts = np.array([row.members for row in cells])
    assignments = np.digitize([row.cell[0] / 4 for row in cells], INITIAL_BOUNDARIES)
    # An initially empty cluster keeps a default one-hot centroid in its part of the course.
    centroids = np.eye(PERIODS)[[0, PERIODS // 2 - 1, PERIODS - 1]]
    for _ in range(_GRID_ITERATIONS):
        for cluster in np.unique(assignments):
            centroids[cluster] = np.average(
                points, axis=0, weights=cell_counts * (assignments == cluster)
            )
        assignments = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    return centroids.round(_CENTROID_DIGITS)


def _update_centroids(
    shapes: DataFrame, prev_centroids: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Compute cluster means under `centroids` and the fraction of rows reassigned from `prev_centroids` in one pass."""
    cluster_stats = (
        _with_nearest_centroid(
            _with_nearest_centroid(shapes, prev_centroids, "before"),
            centroids,
            "cluster",
        )
        .groupBy("cluster")
        .agg(
            F.count("*").alias("members"),
            F.expr("count_if(cluster != before) AS moved"),
            F.expr(_MEAN_SHAPE_EXPR),
        )
        .collect()
    )
    means = centroids.copy()
    for row in cluster_stats:
        means[row.cluster] = row.mean
    reassigned_fraction = sum(row.moved for row in cluster_stats) / max(
        sum(row.members for row in cluster_stats), 1
    )
    return means.round(_CENTROID_DIGITS), reassigned_fraction


def _squared_distances(centroids: np.ndarray) -> str:
    """Build SQL for the array of squared distances from a shape to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({column} - {coord}D, 2)"
            for column, coord in zip(_SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"


def _with_nearest_centroid(
    shapes: DataFrame, centroids: np.ndarray, output_column: str
) -> DataFrame:
    distances = shapes.withColumn("distances", F.expr(_squared_distances(centroids)))
    return distances.withColumn(
        output_column,
        F.expr("int(array_position(distances, array_min(distances)) - 1)"),
    )
