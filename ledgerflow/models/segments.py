"""Segment senders with k-means on the mean, standard deviation and count of their payment amounts."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    rint,
    sqrt,
    struct,
    var_pop,
)

from ledgerflow.functions.numbers import is_finite
from ledgerflow.locations import PathLike, resolve_location
from ledgerflow.operators.summaries import sender_stats
from ledgerflow.schemas import SENDER
from ledgerflow.session import materialise_checkpoint

FEATURE_COLUMNS = ("log_mean", "log_std", "log_count")
_CENTROIDS_FILE = "centres.json"
_CELLS_PER_STDDEV = 16
_MAX_CELLS = 10_000

# K-means has converged once at most this fraction of the points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.002
_MAX_ITERATIONS = 300

Centroids = list[list[float]]


def compute_sender_features(transactions: DataFrame) -> DataFrame:
    """Compute `FEATURE_COLUMNS` for each non-null sender with at least two finite amounts."""
    stats = sender_stats(
        transactions.where(is_finite("amount") & col(SENDER).isNotNull())
    )
    return stats.where(col("count_amount") >= 2).select(
        SENDER,
        log1p(F.abs("mean_amount")).alias("log_mean"),
        log1p("std_amount").alias("log_std"),
        log("count_amount").alias("log_count"),
    )


class Segments:
    """A k-means model whose segments are numbered in ascending order of their centroid coordinates."""

    def __init__(self, centroids: Centroids):
        self.centres = sorted(centroids)

    @classmethod
    def learn(
        cls, points: DataFrame, k: int = 5, n_init: int = 16, seed: int = 0
    ) -> "Segments":
        """Run k-means on all points until convergence.

        A few outliers can easily trap a single run in a poor local optimum, so the initial centroids
        come from the best of `n_init` trials. The trials run on the points aggregated into a grid whose
        cell size scales with their spread.
        """
        points = materialise_checkpoint(
            points.where(is_finite(sum(map(col, FEATURE_COLUMNS)))).select(
                *FEATURE_COLUMNS
            )
        )
        if points.isEmpty():
            return cls([])
        cells = np.array(sorted(_aggregate_to_grid(points).collect()))
        rng = np.random.default_rng(seed)
        _, initial_centroids = min(
            _run_kmeans_trial(cells[:, :-1], cells[:, -1], k, rng)
            for _ in range(n_init)
        )
        return cls(_refine_centroids(points, initial_centroids, k))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: PathLike) -> "Segments":
        """Load a model written by `save`."""
        return cls((resolve_location(spark, model_dir) / _CENTROIDS_FILE).read_json())

    def save(self, spark: SparkSession, model_dir: PathLike) -> None:
        """Save the centroids to `model_dir`, overwriting any existing ones."""
        resolve_location(spark, model_dir).write_json(_CENTROIDS_FILE, self.centres)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add `segment`, the index of each point's nearest centroid."""
        return points.withColumn("segment", _nearest_centroid(self.centres))


def _squared_distances(centroids: Centroids) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col(name) - value) ** 2 for name, value in zip(FEATURE_COLUMNS, centroid)
        )

    return array(*map(squared_distance, centroids)).cast("array<double>")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _refine_centroids(points: DataFrame, centroids: Centroids, k: int) -> Centroids:
    """Refine the centroids with Lloyd's algorithm.

    Each pass computes the new means and counts the points reassigned by the previous update. Clusters
    can end up empty when most points coincide; these are reseeded with the farthest points.
    """
    means = array(*map(avg, FEATURE_COLUMNS))
    previous_centroids = None
    for _ in range(_MAX_ITERATIONS):
        is_reassigned = (
            lit(True)
            if previous_centroids is None
            else _nearest_centroid(previous_centroids) != col("segment")
        )
        by_segment = points.withColumn("segment", _nearest_centroid(centroids)).groupBy(
            "segment"
        )
        segment_stats = by_segment.agg(
            means, count("*"), count_if(is_reassigned)
        ).collect()
        _, new_centroids, sizes, reassigned_counts = zip(*sorted(segment_stats))
        if sum(reassigned_counts) <= _CONVERGENCE_TOLERANCE * sum(sizes):
            return previous_centroids
        previous_centroids = centroids if len(new_centroids) == len(centroids) else None
        centroids = list(new_centroids)
        if len(centroids) < k and points.distinct().limit(k).count() > len(centroids):
            distance_and_point = struct(
                array_min(_squared_distances(centroids)), *FEATURE_COLUMNS
            )
            _, *farthest_point = points.agg(F.max(distance_and_point)).first()[0]
            previous_centroids = None
            centroids = [*centroids, farthest_point]
    return centroids


def _aggregate_to_grid(points: DataFrame) -> DataFrame:
    """Bin the points into at most `_MAX_CELLS` non-empty grid cells and return each cell's mean and count."""
    cell_size = (
        points.agg(sqrt(sum(map(var_pop, FEATURE_COLUMNS)))).first()[0] or 1.0
    ) / _CELLS_PER_STDDEV
    while True:
        cells = points.groupBy(
            *(rint(col(name) / cell_size) for name in FEATURE_COLUMNS)
        )
        cells = cells.agg(
            *(avg(name).alias(name) for name in FEATURE_COLUMNS),
            count("*").alias("weight"),
        )
        if cells.count() <= _MAX_CELLS:
            return cells.select(*FEATURE_COLUMNS, "weight")
        cell_size *= 2


def _run_kmeans_trial(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, Centroids]:
    """Run k-means++ once on the weighted cells and return the cost and centroids."""
    centroids, costs = np.empty((0, len(FEATURE_COLUMNS))), weights

    def squared_distances() -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    while len(centroids) < k and costs.sum() > 0:
        centroids = np.vstack([centroids, rng.choice(cells, p=costs / costs.sum())])
        costs = weights * squared_distances().min(axis=1)
    for _ in range(25):
        assignments = squared_distances().argmin(axis=1)
        membership_weights = (assignments == np.unique(assignments)[:, None]) * weights
        centroids = (
            membership_weights @ cells / membership_weights.sum(axis=1, keepdims=True)
        )
    return weights @ squared_distances().min(axis=1), centroids.tolist()
