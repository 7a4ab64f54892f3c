"""K-means clustering for multiple groups of points at once.

MLlib's implementation fits one group per run, can leave clusters empty, and has an initialization that
depends on partitioning. Here each pass over the data updates all groups, initial centroids depend only
on the points and the seed, and convergence is based on the cost reduction from one more reassignment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, min_by, pmod, xxhash64

from monthwise.functions.matrices import (
    iter_value_masks,
    pairwise_squared_distances,
    to_matrix,
)
from monthwise.operators.batches import map_vectors
from monthwise.operators.moments import sum_batch_stats
from monthwise.session import collect_bounded, create_small_dataframe

MAX_CENTRES = 10_000
_MAX_PASSES = 500
# Number of distinct points sampled per cluster as candidates for the initial centroids.
_CANDIDATES_PER_CLUSTER = 16
# Squared distances below this fraction of a point's squared norm are treated as floating-point error.
_NOISE = 1e-12

_CentroidsByGroup = dict[str, np.ndarray]


@dataclass(frozen=True)
class Clusters:
    """Per-group k-means model: ``anchors`` are the centroids used for assignment, ``centres`` the cluster means.

    Each centre is the exact mean of the points assigned to its anchor. Anchors are the centres from the
    previous iteration, so the two differ only within the convergence tolerance.
    """

    anchors: _CentroidsByGroup
    centres: _CentroidsByGroup
    dim: int

    @classmethod
    def from_table(cls, table: DataFrame, dim: int) -> "Clusters":
        """Load a model saved with ``to_table``, for assigning points from later months."""
        arrow_table = collect_bounded(table, MAX_CENTRES, "cluster centres").sort_by(
            "cluster_id"
        )
        return cls(
            _vectors_by_group(arrow_table, "anchor", dim),
            _vectors_by_group(arrow_table, "centre", dim),
            dim,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per group (``space``) and cluster."""
        rows = [
            {
                "space": group,
                "cluster_id": cluster_id,
                "anchor": anchor,
                "centre": centre,
            }
            for group, anchors in self.anchors.items()
            for cluster_id, (anchor, centre) in enumerate(
                zip(anchors, self.centres[group])
            )
        ]
        return create_small_dataframe(
            spark,
            rows,
            "space string, cluster_id int, anchor array<double>, centre array<double>",
        )

    def assign(self, points: DataFrame, vector: str, group_col: str) -> DataFrame:
        """Replace the vector column with ``cluster_id`` and ``centre_distance``, which are null for unseen groups."""

        def assign_batch(vectors: np.ndarray, groups: pa.Array) -> list:
            labels = np.zeros(len(vectors), np.int32)
            distances = np.full(len(vectors), np.nan)
            for group, mask in iter_value_masks(groups):
                if group in self.anchors:
                    labels[mask] = _nearest_centroid(vectors[mask], self.anchors[group])
                    distances[mask] = np.linalg.norm(
                        vectors[mask] - self.centres[group][labels[mask]], axis=1
                    )
            return [pa.array(labels, mask=np.isnan(distances)), distances]

        return map_vectors(
            points,
            vector,
            self.dim,
            assign_batch,
            "cluster_id int, centre_distance double",
            using=[group_col],
        )


@dataclass(frozen=True)
class _Grouping:
    """Statistics from one iteration: the anchor, size (``members``) and mean of each non-empty cluster."""

    anchors: np.ndarray
    members: np.ndarray
    means: np.ndarray
    cost_to_anchors: float

    def has_settled(self, next_stats: "_Grouping", tolerance: float) -> bool:
        """Check convergence: whether the next iteration's reassignment reduced the cost by at most ``tolerance``."""
        cost = self.cost_to_anchors - self.members @ np.square(
            self.means - self.anchors
        ).sum(axis=1)
        rounding_error = _NOISE * (self.members @ np.square(self.means).sum(axis=1))
        return cost - next_stats.cost_to_anchors <= tolerance * cost + rounding_error


def fit_clusters(
    points: DataFrame,
    vector: str,
    group_col: str,
    dim: int,
    count: int,
    seed: int,
    tolerance: float = 5e-4,
) -> Clusters:
    """Fit ``count`` non-empty clusters per group, or one per distinct point if the group has fewer than ``count``.

    A group has converged once reassigning every point to its nearest centroid would reduce the sum of squared
    distances by a fraction of at most ``tolerance``. ``points`` is scanned every iteration, so materialize it first.
    """
    points = points.select(col(group_col).alias("space"), col(vector).alias("point"))
    centroids = _init_centroids(points, dim, count, seed)
    prev_stats_by_group = {}
    model = Clusters({}, {}, dim)
    for _ in range(_MAX_PASSES):
        if not centroids:
            return model
        stats_by_group = _compute_cluster_stats(points, centroids, dim, count)
        centroids = {}
        for group, stats in stats_by_group.items():
            prev_stats = prev_stats_by_group.pop(group, None)
            new_centroid = (
                _find_farthest_point(points, group, stats.means)
                if len(stats.means) < count
                else None
            )
            if new_centroid is not None:
                centroids[group] = np.vstack([stats.means, new_centroid])
            elif prev_stats is not None and prev_stats.has_settled(stats, tolerance):
                model.anchors[group] = prev_stats.anchors
                model.centres[group] = prev_stats.means
            else:
                centroids[group] = stats.means
                prev_stats_by_group[group] = stats
    raise RuntimeError(
        f"The clusters of {sorted(centroids)} did not settle within {_MAX_PASSES} passes"
    )


def _vectors_by_group(table: pa.Table, vector: str, dim: int) -> _CentroidsByGroup:
    matrix = to_matrix(table[vector], dim)
    return {group: matrix[mask] for group, mask in iter_value_masks(table["space"])}


def _init_centroids(
    points: DataFrame, dim: int, count: int, seed: int
) -> _CentroidsByGroup:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) on a sample: the minimum-hash point of each hash bucket."""
    hashed = points.withColumn("hash", xxhash64(lit(seed), "point"))
    buckets = hashed.groupBy(
        "space", pmod("hash", count * _CANDIDATES_PER_CLUSTER).alias("bucket")
    )
    min_hash_points = buckets.agg(min_by("point", "hash").alias("point"))
    sample = collect_bounded(
        min_hash_points, MAX_CENTRES * _CANDIDATES_PER_CLUSTER, "starting points"
    ).sort_by("bucket")
    centroids = {}
    for group, candidates in _vectors_by_group(sample, "point", dim).items():
        rng = np.random.default_rng(seed)
        selected = [rng.integers(len(candidates))]
        min_sq_dists = np.square(candidates - candidates[selected[0]]).sum(axis=1)
        while len(selected) < count and min_sq_dists.any():
            trials = rng.choice(len(candidates), 8, p=min_sq_dists / min_sq_dists.sum())
            costs = np.minimum(
                pairwise_squared_distances(candidates[trials], candidates), min_sq_dists
            ).sum(axis=1)
            selected.append(trials[costs.argmin()])
            min_sq_dists = np.minimum(
                min_sq_dists,
                np.square(candidates - candidates[selected[-1]]).sum(axis=1),
            )
        centroids[group] = candidates[selected]
    return centroids


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's nearest centroid index. Near-ties take the lowest index, so equal points get equal labels."""
    origin = centroids.mean(axis=0)
    sq_dists = pairwise_squared_distances(vectors - origin, centroids - origin)
    tie_threshold = sq_dists.min(axis=1) + _NOISE * np.abs(sq_dists).max(axis=1)
    return (sq_dists <= tie_threshold[:, None]).argmax(axis=1)


def _compute_cluster_stats(
    points: DataFrame, centroids: _CentroidsByGroup, dim: int, count: int
) -> dict[str, _Grouping]:
    """Compute cluster statistics in one pass. Each task emits only per-cluster size, cost and vector sum."""

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        for group, vectors in _vectors_by_group(batch, "point", dim).items():
            labels = _nearest_centroid(vectors, centroids[group])
            sums = np.zeros((count, dim + 2))
            for cluster_id in np.unique(labels):
                members = vectors[labels == cluster_id]
                sums[cluster_id] = np.append(
                    [
                        len(members),
                        np.square(members - centroids[group][cluster_id]).sum(),
                    ],
                    members.sum(axis=0),
                )
            yield group, sums.ravel()

    stats_by_group = {}
    for group, sums in sum_batch_stats(
        points.filter(col("space").isin(list(centroids))),
        aggregate_batch,
        dim,
        count * (dim + 2),
    ).items():
        sizes, costs, vector_sums = np.hsplit(sums.reshape(count, dim + 2), [1, 2])
        non_empty = np.flatnonzero(sizes)
        stats_by_group[group] = _Grouping(
            centroids[group][non_empty],
            sizes[non_empty, 0],
            vector_sums[non_empty] / sizes[non_empty],
            costs.sum(),
        )
    return stats_by_group


def _find_farthest_point(
    points: DataFrame, group: str, means: np.ndarray
) -> np.ndarray | None:
    """Return the point farthest from its nearest mean to seed a missing cluster, or None if all coincide with means."""
    dim = means.shape[1]
    # A closer point would tie with an existing mean in ``_nearest_centroid``, leaving its new cluster empty.
    min_sq_dist = 10 * _NOISE * np.square(means).sum(axis=1).max()

    def compute_sq_dists(vectors: np.ndarray) -> list[np.ndarray]:
        return [
            np.square(vectors - means[_nearest_centroid(vectors, means)]).sum(axis=1)
        ]

    sq_dists = map_vectors(
        points.filter(col("space") == group),
        "point",
        dim,
        compute_sq_dists,
        "gap double",
        keep_vector=True,
    )
    farthest = (
        sq_dists.filter(col("gap") > float(min_sq_dist))
        .orderBy(desc("gap"), "point")
        .limit(1)
        .toArrow()
    )
    return to_matrix(farthest["point"], dim)[0] if farthest.num_rows else None
