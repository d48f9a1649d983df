"""Distributed random forests, trained level by level from label histograms (Panda et al., 2009).

The algorithm matches MLlib's `RandomForestClassifier`: Poisson bagging, square-root feature subsampling per node,
32 bins and Gini gain. MLlib iterates over all trees for each row. Here each task routes a block of rows
through one tree at a time, which is several times faster.

Each level is one Spark job. Tasks build histograms for the open nodes, the histograms are shuffled by tree and
summed, and only the updated trees are collected. Bagging weights come from a hash of the row ID and counts are
integers, so the trees are unaffected by partitioning or task retries.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, product
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.models.encoding import Encoding
from windrun.models.trees import LEAF, Splits, Tree, gini_gain
from windrun.operators.batches import Batches, map_batches, add_library_to_worker_path
from windrun.operators.quantiles import exact_quantiles
from windrun.workspace import cached, get_unique_scratch_path

BINS = 32
# Maximum number of rows routed through a tree in one vectorized pass.
BLOCK_ROWS = 100_000
# A binned row takes about 25 bytes. Every task shuffles its own histograms, so use a few large tasks.
MIN_ROWS_PER_TASK = 30_000
MAX_ROWS_PER_TASK = 1_000_000

_BLOCKS_SCHEMA = "draws binary, labels binary, cells binary"
_COUNTS_SCHEMA = "number int, min_leaf int, counts binary"
_TREES_SCHEMA = "number int, min_leaf int, split binary, depth binary, counts binary"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount long, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)
# Inverse CDF lookup table that maps a uniform 16-bit integer to a Poisson(1) sample.
_POISSON_LOOKUP = np.uint8(
    np.searchsorted(
        np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
        (np.arange(2**16) + 0.5) / 2**16,
    )
)


class Bins(NamedTuple):
    """Upper bin `edges` per numeric feature and `levels` per categorical feature. A final bin holds other values."""

    edges: list[list[float]]
    levels: list[list[str]]

    @classmethod
    def fit(cls, rows: DataFrame, encoding: Encoding) -> "Bins":
        """Compute bin edges for the numeric features from exact quantiles."""
        numeric_cols = list(encoding.fills)
        probabilities = [i / BINS for i in range(1, BINS)]
        quantiles = (
            exact_quantiles(encoding.scale(rows), numeric_cols, probabilities)
            if numeric_cols
            else {}
        )
        edges = [
            sorted(set(filter(math.isfinite, quantiles.get((None, name), []))))
            for name in numeric_cols
        ]
        return cls(edges, list(encoding.levels.values()))

    @property
    def feature_count(self) -> int:
        """The length of the model's feature vector."""
        return len(self.edges) + sum(map(len, self.levels))

    @property
    def cell_type(self) -> np.dtype:
        """The smallest unsigned dtype that can hold every bin index."""
        return np.min_scalar_type(max(map(len, self.edges + self.levels)))

    def splits(self) -> Splits:
        """Return one candidate split per bin edge and one per categorical level."""
        candidates, feature_offset = [], len(self.edges)
        for column, edges in enumerate(self.edges):
            candidates += [
                (column, i, i + 1, len(edges), column, edge)
                for i, edge in enumerate(edges)
            ]
        for column, levels in enumerate(self.levels, start=len(self.edges)):
            candidates += [
                (column, i, i, i, feature_offset + i, 0.5) for i in range(len(levels))
            ]
            feature_offset += len(levels)
        *index_fields, threshold = np.reshape(candidates, (-1, len(Splits._fields))).T
        return Splits(*(field.astype(np.intp) for field in index_fields), threshold)

    def cells(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        """Convert the encoding's `inputs` to a matrix of bin indices, with one row per input row."""
        indices = [
            np.searchsorted(edges, np.asarray(values))
            for edges, values in zip(self.edges, inputs)
        ]
        for levels, values in zip(self.levels, inputs[len(self.edges) :]):
            indices.append(
                np.asarray(
                    pc.index_in(values, pa.array(levels, values.type)).fill_null(
                        len(levels)
                    )
                )
            )
        return np.column_stack(indices).astype(self.cell_type)


@dataclass(frozen=True)
class BinnedForest:
    """A trained random forest, with `settings` keyed by MLlib parameter name."""

    spark: SparkSession
    bins: Bins
    trees: list[Tree]
    settings: dict[str, Any]

    def probability(self, inputs: Sequence[Column]) -> Column:
        """Predict the probability of label 1 from the encoding's `inputs`. The result matches that of `model`."""
        add_library_to_worker_path(self.spark)
        bins = self.bins
        trees_bc = self.spark.sparkContext.broadcast(self.trees)

        @F.arrow_udf("double")
        def predict_probability(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            splits = bins.splits()
            probs_by_tree = [
                tree.counts / tree.counts.sum(axis=1, keepdims=True)
                for tree in trees_bc.value
            ]
            for binned in map(bins.cells, batches):
                votes = np.zeros((len(binned), 2))
                row_offsets = np.arange(len(binned)) * binned.shape[1]
                for tree, node_probs in zip(trees_bc.value, probs_by_tree):
                    votes += node_probs.take(
                        tree.route(binned.ravel(), row_offsets, splits), axis=0
                    )
                yield pa.array(votes[:, 1] / votes.sum(axis=1))

        return predict_probability(*inputs)

    @cached_property
    def model(self) -> RandomForestClassificationModel:
        """The equivalent MLlib model, built by writing the trees in MLlib's persistence format and loading them."""
        spark = self.spark
        model_path = get_unique_scratch_path(self.spark, "forest")

        def build_metadata(
            model_type: str, uid: str, settings: Mapping[str, Any], **sizes: int
        ) -> str:
            header = {
                "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
                "uid": uid,
            }
            params = {
                "paramMap": settings,
                "defaultParamMap": {"impurity": "gini", "maxBins": BINS},
            }
            return json.dumps(
                header
                | {"timestamp": 0, "sparkVersion": spark.version}
                | params
                | sizes
            )

        trees_bc = spark.sparkContext.broadcast(self.trees)
        splits = self.bins.splits()
        tree_params = {
            name: self.settings[name]
            for name in ("maxDepth", "minInstancesPerNode", "seed")
        }
        sizes = {
            "numFeatures": self.bins.feature_count,
            "numClasses": 2,
            "numTrees": len(self.trees),
        }

        def list_nodes(batches: Batches) -> Batches:
            for batch in batches:
                yield from (
                    _node_rows(number, trees_bc.value[number], splits)
                    for number in batch["id"].to_pylist()
                )

        ids = spark.range(len(self.trees))
        metadata = build_metadata("RandomForest", "forest", self.settings, **sizes)
        tree_metadata = F.format_string(
            build_metadata("DecisionTree", "tree_%d", tree_params), "id"
        ).alias("metadata")
        spark.range(1, numPartitions=1).select(F.lit(metadata)).write.text(
            f"{model_path}/metadata"
        )
        tree_metadata_df = ids.select(
            F.expr("int(id) AS treeID"), tree_metadata, F.expr("1D AS weights")
        )
        tree_metadata_df.write.parquet(f"{model_path}/treesMetadata")
        map_batches(ids, list_nodes, _NODES_SCHEMA).write.parquet(f"{model_path}/data")
        trees_bc.destroy()
        return RandomForestClassificationModel.load(model_path)


def grow_forests(
    rows: DataFrame,
    row_count: int,
    encoding: Encoding,
    shapes: Sequence[tuple[int, int]],
    settings: Mapping[str, Any],
) -> list[BinnedForest]:
    """Train a forest on all rows for each (max depth, min leaf size), using `numTrees` and `seed` from `settings`.

    Sampling does not depend on the depth limit, so shallow trees are truncated from deep ones instead of retrained.
    """
    spark = rows.sparkSession
    seed = settings["seed"]
    tree_count = settings["numTrees"]
    bins = Bins.fit(rows, encoding)
    cores = spark.sparkContext.defaultParallelism
    tasks = min(
        cores * math.ceil(row_count / (cores * MAX_ROWS_PER_TASK)),
        math.ceil(row_count / MIN_ROWS_PER_TASK),
    )
    inputs = rows.select(
        F.expr(f"xxhash64({seed}, 'bag', event_id) AS draw"),
        "label",
        *encoding.inputs(),
    )
    with cached(
        map_batches(
            inputs.repartition(tasks, "draw"),
            partial(_serialize_blocks, bins=bins),
            _BLOCKS_SCHEMA,
        )
    ) as blocks:
        roots = _build_root_nodes(blocks, bins, seed, tree_count)
        trees = {
            key: roots[key[0]]
            for key in product(roots, {min_leaf for _, min_leaf in shapes})
        }
        for depth in range(max(max_depth for max_depth, _ in shapes)):
            if active_trees := {
                key: tree for key, tree in trees.items() if len(tree.open_nodes(depth))
            }:
                trees |= _next_level(
                    blocks, active_trees, bins, seed, max(tasks, cores)
                )
    return [
        BinnedForest(
            spark,
            bins,
            [trees[number, min_leaf].cut(max_depth) for number in range(tree_count)],
            {**settings, "maxDepth": max_depth, "minInstancesPerNode": min_leaf},
        )
        for max_depth, min_leaf in shapes
    ]


def bagging_weights(draws: np.ndarray, seed: int, number: int) -> np.ndarray:
    """Return each row's Poisson bagging weight for tree `number`. `draws` holds unsigned 64-bit row ID hashes."""
    multiplier = np.random.SeedSequence([seed, number]).generate_state(
        1, np.uint64
    ) | np.uint64(1)
    return _POISSON_LOOKUP.take((draws * multiplier >> np.uint64(48)).view(np.int64))


def _build_root_nodes(
    blocks: DataFrame, bins: Bins, seed: int, tree_count: int
) -> dict[int, Tree]:
    def sum_label_weights(batches: Batches) -> Batches:
        for draws, labels, _ in _deserialize_blocks(batches, bins):
            sums = np.int64(
                [
                    np.bincount(labels, bagging_weights(draws, seed, number), 2)
                    for number in range(tree_count)
                ]
            )
            yield pa.record_batch(
                {
                    "number": np.int32(range(tree_count)),
                    "zeros": sums[:, 0],
                    "ones": sums[:, 1],
                }
            )

    totals = (
        map_batches(blocks, sum_label_weights, "number int, zeros long, ones long")
        .groupBy("number")
        .sum("zeros", "ones")
    )
    return {number: Tree.root(counts) for number, *counts in totals.collect()}


def _next_level(
    blocks: DataFrame,
    trees: Mapping[tuple[int, int], Tree],
    bins: Bins,
    seed: int,
    tasks: int,
) -> dict[tuple[int, int], Tree]:
    """Grow each tree by one level. Trees are keyed by (tree number, min leaf size)."""
    trees_bc = blocks.sparkSession.sparkContext.broadcast(trees)
    splits = bins.splits()

    def sample_features(number: int, tree: Tree) -> np.ndarray:
        depth = int(tree.depth[-1])
        return splits.draw(
            len(tree.open_nodes(depth)), bins.feature_count, [seed, number, depth + 1]
        )

    def build_histograms(batches: Batches) -> Batches:
        if task_blocks := _deserialize_blocks(batches, bins):
            cache_key = None
            for (number, min_leaf), tree in trees_bc.value.items():
                # Trees with the same number are identical until `min_leaf` prevents a split, so reuse their counts.
                if cache_key != (number, tree.split.tobytes()):
                    cache_key, sampled_features = (
                        number,
                        tree.split.tobytes(),
                    ), sample_features(number, tree)
                    counts = sum(
                        tree.count(
                            binned,
                            labels,
                            bagging_weights(draws, seed, number),
                            splits,
                            sampled_features,
                        )
                        for draws, labels, binned in task_blocks
                    )
                yield _tree_row(number, min_leaf, counts=counts)

    def split_nodes(batches: Batches) -> Batches:
        partial_counts = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for (number, min_leaf), group in groupby(
            partial_counts, lambda row: (row["number"], row["min_leaf"])
        ):
            counts = sum(
                np.frombuffer(row["counts"], np.uint32).astype(np.int64)
                for row in group
            )
            tree = trees_bc.value[number, min_leaf]
            grown_tree = tree.grow(
                counts.reshape(-1, 2), splits, sample_features(number, tree), min_leaf
            )
            yield _tree_row(number, min_leaf, **grown_tree._asdict())

    histograms = map_batches(blocks, build_histograms, _COUNTS_SCHEMA).repartitionById(
        min(tasks, len(trees)), "number"
    )
    tree_rows = map_batches(
        histograms.sortWithinPartitions("number", "min_leaf"),
        split_nodes,
        _TREES_SCHEMA,
    ).collect()
    trees_bc.destroy()
    return {
        (number, min_leaf): Tree(
            np.frombuffer(split, np.int32),
            np.frombuffer(depth, np.int8),
            np.frombuffer(counts, (np.int64, 2)),
        )
        for number, min_leaf, split, depth, counts in tree_rows
    }


def _serialize_blocks(batches: Batches, bins: Bins) -> Batches:
    for batch in batches:
        draws, labels, *inputs = batch.columns
        arrays = {
            "draws": np.asarray(draws),
            "labels": np.asarray(labels, np.uint8),
            "cells": bins.cells(inputs),
        }
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in arrays.items()}
        )


def _deserialize_blocks(
    batches: Batches, bins: Bins
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Deserialize a task's row hashes, labels and bin indices into blocks of at most `BLOCK_ROWS` rows."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    dtypes = {"draws": np.uint64, "labels": np.uint8, "cells": bins.cell_type}
    draws, labels, binned = (
        np.frombuffer(b"".join(row[col] for row in rows), dtype)
        for col, dtype in dtypes.items()
    )
    if not len(draws):
        return []
    arrays = (draws, labels, binned.reshape(len(draws), -1))
    num_blocks = math.ceil(len(draws) / BLOCK_ROWS)
    return list(zip(*(np.array_split(values, num_blocks) for values in arrays)))


def _tree_row(number: int, min_leaf: int, **arrays: np.ndarray) -> pa.RecordBatch:
    key = {"number": np.int32([number]), "min_leaf": np.int32([min_leaf])}
    return pa.record_batch(
        key | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _node_rows(number: int, tree: Tree, splits: Splits) -> pa.RecordBatch:
    """Return one row per node in MLlib's format. Fields that do not apply to a leaf are set to -1."""
    is_internal = tree.split != LEAF
    row_counts = tree.counts.sum(axis=1)
    split_ids = tree.split[is_internal]
    left = tree.left[is_internal]

    def pad_leaves(values: np.ndarray, dtype: type) -> np.ndarray:
        padded = np.full(len(is_internal), -1, dtype)
        padded[is_internal] = values
        return padded

    split = {
        "featureIndex": pad_leaves(splits.feature[split_ids], np.int32),
        "leftCategoriesOrThreshold": pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(is_internal)], splits.threshold[split_ids]
        ),
        "numCategories": np.full(len(is_internal), -1, np.int32),
    }
    node = {
        "id": np.arange(len(is_internal), dtype=np.int32),
        "prediction": tree.counts.argmax(axis=1).astype(float),
        "impurity": 1 - np.square(tree.counts / row_counts[:, None]).sum(axis=1),
        "impurityStats": pa.ListArray.from_arrays(
            2 * np.arange(len(is_internal) + 1), tree.counts.ravel().astype(float)
        ),
        "rawCount": row_counts,
        "gain": pad_leaves(gini_gain(tree.counts[left], tree.counts[left + 1]), float),
        "leftChild": pad_leaves(left, np.int32),
        "rightChild": pad_leaves(left + 1, np.int32),
        "split": pa.record_batch(split).to_struct_array(),
    }
    tree_ids = np.full(len(is_internal), number, np.int32)
    return pa.record_batch(
        {"treeID": tree_ids, "nodeData": pa.record_batch(node).to_struct_array()}
    )
