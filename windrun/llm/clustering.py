"""K-means on integer vectors, with a LAESA pivot table to prune distance computations (Micó et al., 1994).

Each vector's distances to a few fixed pivots are precomputed and stored with it. By the triangle inequality, the
difference between a vector's and a centroid's distances to any pivot is a lower bound on their distance. Each round
evaluates the centroid with the lowest bound first, then only those whose bound does not exceed the best distance.

Distances and means are exact integers, so the result matches plain k-means regardless of pivots, partitioning or
row order. Vectors are never shuffled: each round emits one row of partial sums per task and cluster.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.llm.corpus import PassthroughColumns
from windrun.llm.words import to_binary_array, flatten_values
from windrun.operators.batches import Batches, map_batches
from windrun.operators.bounded import create_local_table
from windrun.workspace import materialize

# Every task receives all centroids, so their total number of components is capped.
MAX_CENTROID_COMPONENTS = 1 << 23
# Maximum number of lower bounds or vector components that a task processes at once.
_MAX_CELLS_PER_CHUNK = 1 << 19
# Bounds are differences of square roots. Subtracting this fraction of the roots safely covers any rounding error.
_ROUNDING_TOLERANCE = 1e-12

_PIVOT_TABLE_SCHEMA = "vec_id bigint, vector binary, to_pivots binary"
_ASSIGNMENTS_SCHEMA = "vec_id bigint, cluster int, distance bigint, n_measured int"
_CLUSTERS_SCHEMA = (
    "cluster int, centroid array<bigint>, size bigint, inertia decimal(38, 0)"
)


class Settings(NamedTuple):
    """K-means settings. A component x is quantized to floor(`scale` * x). `pivots` affects only performance."""

    clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: int = 64
    pivots: int = 8
    seed: int = 1


class ClusteringResult(NamedTuple):
    """The DataFrames returned by `cluster_vectors`.

    `assignments` has each vector's `vec_id`, `cluster`, squared `distance`, and `n_measured`, the number of centroids
    that were not pruned. `clusters` has each `cluster` with its `centroid`, `size` and `inertia` (sum of `distance`).
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_vectors(
    embeddings: DataFrame, settings: Settings = Settings()
) -> ClusteringResult:
    """Run k-means on the `embedding` column and assign each row to its nearest final centroid.

    Centroids are initialized to the vectors with the smallest SHA-256 of the seed and `vec_id`. Each round updates them
    to their cluster's mean, rounded down; empty clusters keep their centroid. Ties go to the lowest cluster id.

    A vector is dropped if it is null or has the wrong length, or if a component is null, non-finite or large enough for
    a squared distance to overflow 64 bits (about three million by default). Duplicate rows all count and are returned.
    During initialization, null ids sort last and equal ids are ordered by vector. With fewer vectors than `clusters`,
    there are as many clusters as vectors; with none, both results are empty. Other columns are ignored.
    """
    if (
        min(settings.clusters, settings.dimensions, settings.pivots) < 1
        or settings.rounds < 0
    ):
        raise ValueError(
            "Clusters, dimensions and pivots are at least 1, and rounds at least 0."
        )
    if settings.clusters * settings.dimensions > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"The centroids may have {MAX_CENTROID_COMPONENTS:,} components in all."
        )
    spark = embeddings.sparkSession
    vectors = _quantize_vectors(embeddings, settings)
    id_hash = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = (
        vectors.orderBy(id_hash.asc_nulls_last(), "vector")
        .limit(settings.clusters)
        .collect()
    )
    if not initial_rows:
        return ClusteringResult(
            create_local_table(spark, [], _ASSIGNMENTS_SCHEMA),
            create_local_table(spark, [], _CLUSTERS_SCHEMA),
        )

    centroids = np.array([row.vector for row in initial_rows], np.int64)
    pivots = choose_pivots(centroids, settings.pivots)
    pivot_table = materialize(
        map_batches(
            vectors, partial(_add_pivot_distances, pivots=pivots), _PIVOT_TABLE_SCHEMA
        ),
        "pivot-table",
    )
    for _ in range(settings.rounds):
        centroids = _update_centroids(pivot_table.drop("vec_id"), centroids, pivots)
    assigned = map_batches(
        pivot_table,
        partial(_assign_clusters, centroids=centroids, pivots=pivots),
        _ASSIGNMENTS_SCHEMA,
    )
    assignments = materialize(assigned, "assignments")

    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*"), F.sum(F.col("distance").cast("decimal(28, 0)"))
    )
    stats_by_cluster = {
        cluster_id: (size, inertia)
        for cluster_id, size, inertia in cluster_stats.collect()
    }
    cluster_rows = [
        (cluster_id, centroid, *stats_by_cluster.get(cluster_id, (0, 0)))
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    return ClusteringResult(
        assignments, create_local_table(spark, cluster_rows, _CLUSTERS_SCHEMA)
    )


def choose_pivots(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` pivots by farthest-first traversal, starting from the first candidate."""
    pivots = []
    min_distances = np.full(len(candidates), np.iinfo(np.int64).max)
    for _ in range(min(count, len(candidates))):
        pivots.append(candidates[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, _squared_distances(candidates, pivots[-1])
        )
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    return np.sqrt(
        np.stack([_squared_distances(vectors, pivot) for pivot in pivots], axis=1)
    )


def nearest_centroids(
    vectors: np.ndarray,
    to_pivots: np.ndarray,
    centroids: np.ndarray,
    centroids_to_pivots: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index, exact squared distance, and number of centroids evaluated."""
    lower_bounds = np.zeros((len(centroids), len(vectors)))
    for vector_distances, centroid_distances in zip(to_pivots.T, centroids_to_pivots.T):
        np.maximum(
            lower_bounds,
            np.abs(vector_distances - centroid_distances[:, None]),
            out=lower_bounds,
        )
    lower_bounds -= _ROUNDING_TOLERANCE * (
        to_pivots.max(axis=1) + centroids_to_pivots.max()
    )

    first_candidates = lower_bounds.argmin(axis=0)
    lower_bounds[first_candidates, np.arange(len(vectors))] = np.inf
    nearest = first_candidates.astype(np.int32)
    best_distances = _squared_distances(vectors, centroids[first_candidates])
    num_evaluated = np.ones(len(vectors), np.int32)
    for cluster_id in np.flatnonzero(
        (lower_bounds <= np.sqrt(best_distances)).any(axis=1)
    ):
        rows = np.flatnonzero(lower_bounds[cluster_id] <= np.sqrt(best_distances))
        distances = _squared_distances(vectors[rows], centroids[cluster_id])
        is_better = (distances < best_distances[rows]) | (
            (distances == best_distances[rows]) & (cluster_id < nearest[rows])
        )
        nearest[rows[is_better]], best_distances[rows[is_better]] = (
            cluster_id,
            distances[is_better],
        )
        num_evaluated[rows] += 1
    return nearest, best_distances, num_evaluated


def _quantize_vectors(embeddings: DataFrame, settings: Settings) -> DataFrame:
    max_magnitude = math.isqrt((2**63 - 1) // settings.dimensions) // 2
    scaled_expr = f"{settings.scale} * double(x)"
    # NaN compares greater than any number, and a null component makes the condition null.
    is_valid = f"size(embedding) = {settings.dimensions} AND forall(embedding, x -> abs({scaled_expr}) <= {max_magnitude})"
    return (
        PassthroughColumns(embeddings, "vec_id", "embedding")
        .table.filter(is_valid)
        .selectExpr(
            "bigint(vec_id) AS vec_id",
            f"transform(embedding, x -> int(floor({scaled_expr}))) AS vector",
        )
    )


def _update_centroids(
    pivot_table: DataFrame, centroids: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    sum_partition = partial(_sum_clusters, centroids=centroids, pivots=pivots)
    means = (
        map_batches(
            pivot_table,
            sum_partition,
            "cluster bigint, size bigint, sums array<bigint>",
        )
        .selectExpr("cluster", "size", "posexplode(sums) AS (component, part)")
        .groupBy("cluster", "component")
        .agg(
            F.expr("sum(CAST(part AS decimal(28, 0))) AS total"),
            F.expr("sum(size) AS size"),
        )
        .selectExpr("cluster", "component", "(total - pmod(total, size)) DIV size")
    )
    cluster_ids, components, values = (
        column.to_numpy() for column in means.toArrow().columns
    )
    updated_centroids = centroids.copy()
    updated_centroids[cluster_ids, components] = values
    return updated_centroids


def _squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = np.subtract(vectors, others, dtype=np.int64)
    return np.einsum("ij,ij->i", differences, differences)


def _add_pivot_distances(batches: Batches, pivots: np.ndarray) -> Batches:
    for chunk in _split_batches(batches, max(pivots.shape)):
        vectors = chunk["vector"].flatten().to_numpy().reshape(len(chunk), -1)
        distances = pivot_distances(vectors, pivots)
        yield pa.record_batch(
            {
                "vec_id": chunk["vec_id"],
                "vector": _pack_matrix(vectors),
                "to_pivots": _pack_matrix(distances),
            }
        )


def _sum_clusters(
    batches: Batches, centroids: np.ndarray, pivots: np.ndarray
) -> Batches:
    sums = np.zeros_like(centroids)
    sizes = np.zeros(len(centroids), np.int64)
    centroids_to_pivots = pivot_distances(centroids, pivots)
    for chunk in _split_batches(batches, max(centroids.shape)):
        vectors, to_pivots = _unpack_matrices(chunk)
        nearest = nearest_centroids(vectors, to_pivots, centroids, centroids_to_pivots)[
            0
        ]
        order = np.argsort(nearest)
        cluster_ids, group_starts, counts = np.unique(
            nearest[order], return_index=True, return_counts=True
        )
        sums[cluster_ids] += np.add.reduceat(
            vectors[order], group_starts, dtype=np.int64
        )
        sizes[cluster_ids] += counts
    if len(non_empty_ids := np.flatnonzero(sizes)):
        yield pa.record_batch(
            {
                "cluster": non_empty_ids,
                "size": sizes[non_empty_ids],
                "sums": list(sums[non_empty_ids]),
            }
        )


def _assign_clusters(
    batches: Batches, centroids: np.ndarray, pivots: np.ndarray
) -> Batches:
    centroids_to_pivots = pivot_distances(centroids, pivots)
    for chunk in _split_batches(batches, max(centroids.shape)):
        assignment_columns = nearest_centroids(
            *_unpack_matrices(chunk), centroids, centroids_to_pivots
        )
        yield pa.record_batch(
            [chunk["vec_id"], *assignment_columns],
            ["vec_id", "cluster", "distance", "n_measured"],
        )


def _split_batches(batches: Batches, cells_per_row: int) -> Batches:
    rows_per_chunk = max(_MAX_CELLS_PER_CHUNK // cells_per_row, 1)
    for batch in batches:
        yield from (
            batch[start : start + rows_per_chunk]
            for start in range(0, len(batch), rows_per_chunk)
        )


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).cast(pa.binary())


def _unpack_matrices(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = flatten_values(batch["vector"], np.int32)[0]
    to_pivots = flatten_values(batch["to_pivots"], np.float64)[0]
    return vectors.reshape(len(batch), -1), to_pivots.reshape(len(batch), -1)
