"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014).

Edges point from a node to a smaller `parent`. The small-star step merges all connected edges within a partition, so
few rounds are needed. Edges are partitioned by their larger endpoint to avoid skew on the root of a large component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from windrun.operators.batches import Batches, map_batches
from windrun.operators.joins import salted_join
from windrun.workspace import materialize

EDGES_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` must have two non-null bigint columns. Edge direction is ignored and duplicates are allowed.
    """
    left, right = edges.columns
    directed_edges = edges.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("parent")
    )
    edges = materialize(directed_edges.distinct(), "edges")
    num_edges = num_unconverged = edges.count()
    while num_unconverged:
        partitioned_edges = edges.repartition(-(-num_edges // edges_per_task), "node")
        stars = materialize(
            map_batches(partitioned_edges, _merge_partition, EDGES_SCHEMA), "stars"
        )
        parent_bounds = stars.groupBy("node").agg(
            F.min("parent").alias("lowest"), F.max("parent").alias("highest")
        )
        with_grandparents = salted_join(
            stars,
            parent_bounds.selectExpr("node AS parent", "lowest"),
            ["parent"],
            "left",
        )
        reparented_edges = with_grandparents.withColumn(
            "parent", F.coalesce("lowest", "parent")
        )
        deduplicated_edges = reparented_edges.groupBy("node", "parent").agg(
            F.count("lowest").alias("lifts")
        )
        observation = Observation()
        observed_edges = deduplicated_edges.observe(
            observation,
            F.expr("count(*) AS edges"),
            F.expr("count_if(lifts > 0) AS lifted"),
        )
        edges = materialize(observed_edges.drop("lifts"), "edges")
        num_edges = observation.get["edges"]
        num_unconverged = (
            observation.get["lifted"]
            or parent_bounds.filter("lowest < highest").count()
        )
    return edges.withColumnRenamed("parent", "root")


def star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, returning the non-root nodes and the smallest node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = node_indices.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _merge_partition(batches: Batches) -> Batches:
    if buffered_batches := list(batches):
        endpoints = (
            column.to_numpy()
            for column in pa.Table.from_batches(buffered_batches).columns
        )
        yield pa.record_batch(list(star_edges(*endpoints)), ["node", "parent"])
