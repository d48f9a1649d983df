"""Tests for pivot-accelerated k-means against a brute-force reference that uses Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.samples import with_conflicting_columns
from windrun.llm import clustering
from windrun.llm.clustering import Settings
from windrun.operators.bounded import create_local_table

POINTS = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=12
)


def find_nearest_centroid(vector, centroids):
    return min(
        (sum((x - y) ** 2 for x, y in zip(vector, centroid)), i)
        for i, centroid in enumerate(centroids)
    )[::-1]


def brute_force(rows, config):
    def sampling_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"{config.seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
    ]
    centroids = [
        vector for _, vector in sorted(rows, key=sampling_key)[: config.clusters]
    ]
    for _ in range(config.rounds):
        labels = [find_nearest_centroid(vector, centroids)[0] for _, vector in rows]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(rows, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    assignments = [
        (vec_id, *find_nearest_centroid(vector, centroids)) for vec_id, vector in rows
    ]
    cluster_distances = [
        [row[2] for row in assignments if row[1] == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    return assignments, [
        (i, centroids[i], len(distances), sum(distances))
        for i, distances in enumerate(cluster_distances)
    ]


def run_clustering(spark, rows, config):
    df = create_local_table(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    assignments_df, clusters_df = clustering.cluster_vectors(
        with_conflicting_columns(df, "vector", "cluster", "x"), config
    )
    return assignments_df.collect(), [
        (*row[:3], int(row.inertia)) for row in clusters_df.collect()
    ]


def assert_equals_brute_force(actual, rows, config):
    assignments, clusters = brute_force(rows, config)
    assert_same_rows([row[:3] for row in actual[0]], assignments)
    assert actual[1] == clusters


@given(POINTS, POINTS, POINTS, st.sampled_from([1, 7, 300_000_007]))
@settings(deadline=None, database=None, max_examples=500)
def test_pruning_finds_nearest_centroid_and_breaks_ties_by_index(
    vectors, centroids, pivots, scale
):
    vectors, centroids, pivots = (
        np.array(points) * scale for points in (vectors, centroids, pivots)
    )
    vectors_to_pivots, centroids_to_pivots = (
        clustering.pivot_distances(points, pivots) for points in (vectors, centroids)
    )
    cluster_ids, distances, _ = clustering.nearest_centroids(
        vectors, vectors_to_pivots, centroids, centroids_to_pivots
    )
    assert list(zip(cluster_ids, distances)) == [
        find_nearest_centroid(vector, centroids.tolist()) for vector in vectors.tolist()
    ]


def test_separated_clusters_match_brute_force_and_skip_most_distance_computations(
    spark, monkeypatch
):
    rng = random.Random(1)
    config = Settings(dimensions=6)
    centres = [[rng.uniform(-20, 20) for _ in range(6)] for _ in range(16)]
    rows = [
        (vec_id, [rng.gauss(x, 1) for x in rng.choice(centres)])
        for vec_id in range(-50, 900)
    ]
    materialized = []
    original_materialize = clustering.materialize
    monkeypatch.setattr(
        clustering,
        "materialize",
        lambda df, label: materialized.append(label) or original_materialize(df, label),
    )
    actual = run_clustering(spark, rows, config)
    assert_equals_brute_force(actual, rows, config)
    assert (
        sum(row.n_measured for row in actual[0]) < 0.25 * 16 * len(rows)
        and materialized.count("pivot-table") == 1
    )


@pytest.mark.parametrize("pivots", [1, 50])
def test_handles_ties_duplicates_empty_clusters_and_invalid_vectors(spark, pivots):
    rng = random.Random(2)
    config = Settings(clusters=9, dimensions=2, scale=1, pivots=pivots)
    rows = [
        (vec_id, [rng.randint(-2, 1) + 0.5, float(rng.randint(-1, 1))])
        for vec_id in range(60)
    ]
    rows += [
        *rows[:9],
        (3, [9.0, 9.0]),
        (None, [1e9, -1e9]),
        *((vec_id, [0.0, 0.0]) for vec_id in range(100, 150)),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e30, 0.0],
    ]
    actual = run_clustering(spark, rows + list(enumerate(invalid_vectors, 200)), config)
    assert_equals_brute_force(actual, rows, config)
    assert any(size == 0 for _, _, size, _ in actual[1])


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_vectors_than_clusters(spark, count):
    rows = [(None if i else 5, [float(i)]) for i in range(count)]
    config = Settings(dimensions=1)
    assert_equals_brute_force(run_clustering(spark, rows, config), rows, config)


@pytest.mark.parametrize(
    "chosen", [Settings(clusters=0), Settings(pivots=0), Settings(clusters=10**6)]
)
def test_rejects_out_of_range_settings(spark, chosen):
    with pytest.raises(ValueError):
        run_clustering(spark, [], chosen)
