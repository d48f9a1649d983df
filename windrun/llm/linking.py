"""Link similar members within groups of any size, without materializing all pairs.

Each member is first compared with its group's hub. Matching members are connected through the hub and need no pairwise
comparison, so a group of near duplicates costs one comparison per member. Unmatched members are compared with the rest
of their group in bounded-size tiles that can be distributed across tasks. Group size is not capped, so no link is lost.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.llm.components import EDGES_SCHEMA, star_edges
from windrun.operators.batches import Batches, map_batches
from windrun.operators.columns import repartition_for_fanout
from windrun.operators.joins import salted_join
from windrun.workspace import materialize

# Approximate number of slots per tile. A member uses one slot per `_ITEMS_PER_SLOT` payload items.
TILE_SIZE = 1024
_ITEMS_PER_SLOT = 256


class SimilarityPredicate(NamedTuple):
    """A symmetric predicate, as SQL on the payloads `own` and `other` and as a pairwise matrix of two payload arrays."""

    condition: str
    matrix: Callable[[pa.ListArray, pa.ListArray], np.ndarray]


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    predicate: SimilarityPredicate,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges with the same connected components as all pairs of similar nodes that share a group.

    `members` has one row per `group` and `node`, with the node's payload length (`items`) and `weight`. The node with
    the highest weight is the group's hub; this choice only affects performance. `payloads` has one row per `node`,
    with an array column `payload`. Both inputs are read multiple times.
    """
    hubs = members.groupBy("group").agg(F.expr("max(struct(weight, node)).node AS hub"))
    spokes = salted_join(members.drop("weight"), hubs, ["group"], "inner").filter(
        "node != hub"
    )
    spokes = materialize(spokes, "spokes")
    candidates = (
        spokes.select("node", "hub")
        .distinct()
        .join(payloads.selectExpr("node", "payload AS own"), "node")
    )
    pairs = salted_join(
        candidates,
        payloads.selectExpr("node AS hub", "payload AS other"),
        ["hub"],
        "inner",
        None,
        spokes,
    )
    hub_edges = materialize(
        pairs.filter(predicate.condition).select("node", "hub"), "hub-links"
    )

    flagged = spokes.join(
        hub_edges.withColumn("linked", F.lit(True)), ["node", "hub"], "left"
    )
    tiles = _assign_tiles(
        materialize(flagged.selectExpr("group", "node", "items", "linked"), "judged"),
        payloads,
        tile_size,
    )
    unmatched_tiles = tiles.filter("tile < stray_tiles").selectExpr(
        "group", "explode(sequence(tile, all_tiles - 1)) AS tile", "members AS strays"
    )
    tile_pairs = (
        repartition_for_fanout(unmatched_tiles, "group", "tile")
        .join(tiles, ["group", "tile"])
        .select("strays", "members")
    )
    return map_batches(
        tile_pairs, partial(_compare_tiles, matrix=predicate.matrix), EDGES_SCHEMA
    ).union(_reroot_at_min_node(hub_edges))


def _reroot_at_min_node(hub_edges: DataFrame) -> DataFrame:
    """Re-root each hub's star at its minimum node, since connected components groups edges by their larger endpoint."""
    roots = hub_edges.groupBy("hub").agg(F.expr("least(min(node), hub) AS lowest"))
    return (
        salted_join(hub_edges, roots, ["hub"], "inner")
        .select("node", "lowest")
        .union(roots)
        .filter("node > lowest")
    )


def _assign_tiles(spokes: DataFrame, payloads: DataFrame, tile_size: int) -> DataFrame:
    """Tile the groups that have an unmatched spoke and at least one other spoke. Unmatched spokes get the first tiles."""
    slots_expr = f"items DIV {_ITEMS_PER_SLOT} + 1"
    group_sizes = spokes.groupBy("group").agg(
        F.expr("count(*) AS spokes"),
        F.expr(f"ceil(sum(IF(linked, 0, {slots_expr})) / {tile_size}) AS stray_tiles"),
        F.expr(f"ceil(sum(IF(linked, {slots_expr}, 0)) / {tile_size}) AS linked_tiles"),
    )
    candidates = salted_join(
        spokes, group_sizes.filter("stray_tiles > 0 AND spokes > 1"), ["group"], "inner"
    )
    tile_expr = "IF(linked, stray_tiles, 0) + pmod(xxhash64(node), IF(linked, linked_tiles, stray_tiles)) AS tile"
    tiles = (
        candidates.join(payloads, "node")
        .groupBy(
            "group",
            F.expr(tile_expr),
            "stray_tiles",
            F.expr("stray_tiles + linked_tiles AS all_tiles"),
        )
        .agg(F.expr("collect_list(struct(node, payload)) AS members"))
    )
    return materialize(tiles, "tiles")


def _compare_tiles(
    batches: Batches, matrix: Callable[[pa.ListArray, pa.ListArray], np.ndarray]
) -> Batches:
    """Compare tile pairs, reducing matches to star edges immediately so each pair yields fewer edges than members."""
    for batch in batches:
        stars = []
        for unmatched, members in zip(batch["strays"], batch["members"]):
            (left_nodes, left_payloads), (right_nodes, right_payloads) = (
                unmatched.values.flatten(),
                members.values.flatten(),
            )
            rows, columns = np.nonzero(matrix(left_payloads, right_payloads))
            stars.append(
                star_edges(left_nodes.to_numpy()[rows], right_nodes.to_numpy()[columns])
            )
        if stars:
            yield pa.record_batch(
                list(star_edges(*map(np.concatenate, zip(*stars)))), ["node", "parent"]
            )
