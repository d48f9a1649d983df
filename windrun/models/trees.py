"""A decision tree as arrays, and the arithmetic of one level of its growth. `binned_forest` runs it in tasks."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LEAF = -1


class Splits(NamedTuple):
    """Every test that a node can make, ordered by feature.

    Rows are `cells` with one bin per `column`. A row goes right if its bin is from `low` to `high`, that is
    if its `feature` exceeds `threshold`. A test has the bin `place` of its column to itself for counting.
    """

    column: np.ndarray
    place: np.ndarray
    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray

    def draw(self, nodes: int, feature_count: int, seed: Sequence[int]) -> np.ndarray:
        """Which tests each node may choose from: those on a random square root of the features."""
        allowed = np.arange(feature_count) < math.ceil(math.sqrt(feature_count))
        return np.random.default_rng(seed).permuted(
            np.tile(allowed, (nodes, 1)), axis=1
        )[:, self.feature]


class Tree(NamedTuple):
    """Nodes level by level, each with the number of its `split` or `LEAF`, and its `counts` of the two labels."""

    split: np.ndarray
    depth: np.ndarray
    counts: np.ndarray

    @classmethod
    def root(cls, counts: Sequence[int]) -> "Tree":
        """The tree that has not split yet."""
        return cls(np.int32([LEAF]), np.int8([0]), np.int64([counts]))

    @property
    def left(self) -> np.ndarray:
        """Each node's left child, which the right one follows. A leaf leads to itself."""
        inner = self.split != LEAF
        return np.where(inner, 2 * np.cumsum(inner) - 1, np.arange(len(inner)))

    def open_nodes(self, depth: int) -> np.ndarray:
        """The nodes of that depth which hold both labels."""
        return np.flatnonzero((self.depth == depth) & self.counts.all(axis=1))

    def route(
        self, cells: np.ndarray, starts: np.ndarray, splits: Splits
    ) -> np.ndarray:
        """The leaf of each row that `starts` in the flat `cells`."""
        node = np.zeros(len(starts), np.intp)
        if self.depth[-1]:
            left = self.left
            column = splits.column[self.split]
            low = splits.low[self.split].astype(cells.dtype)
            span = np.where(
                self.split == LEAF, 0, splits.high[self.split] - low + 1
            ).astype(cells.dtype)
            for _ in range(self.depth[-1]):
                # Bins are unsigned, so one below `low` wraps round to beyond the span.
                right = _take_unchecked(
                    cells, _take_unchecked(column, node) + starts
                ) - _take_unchecked(low, node) < _take_unchecked(span, node)
                node = _take_unchecked(left, node) + right
        return node

    def count(
        self,
        cells: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        splits: Splits,
        drawn: np.ndarray,
    ) -> np.ndarray:
        """The rows' weight per label in the bin of every test that an open node has `drawn`, node by node."""
        ranks = np.full(len(self.split), len(drawn))
        ranks[self.open_nodes(self.depth[-1])] = np.arange(len(drawn))
        rows = np.flatnonzero(weights != 0)
        starts = rows * cells.shape[1]
        flat = cells.ravel()
        rank = _take_unchecked(ranks, self.route(flat, starts, splits))
        slot = 2 * rank + _take_unchecked(labels, rows)
        weight = _take_unchecked(weights, rows).astype(float)

        node, test = np.nonzero(drawn)
        counts = np.zeros((len(node), 2), np.uint32)
        columns = splits.column[test]
        for column, tests in enumerate(np.bincount(splits.column)):
            own = np.flatnonzero(columns == column)
            asks = np.zeros(len(drawn) + 1, bool)
            asks[node[own]] = True
            # Only the nodes that ask for this column get bins, one run for each label.
            first = (np.cumsum(np.repeat(asks, 2)) - 1) * (tests + 1)
            asked = np.flatnonzero(_take_unchecked(asks, rank))
            bins = _take_unchecked(
                first, _take_unchecked(slot, asked)
            ) + _take_unchecked(flat[column:], _take_unchecked(starts, asked))
            found = np.bincount(
                bins, _take_unchecked(weight, asked), first[-1] + tests + 1
            )
            counts[own] = found[
                first.reshape(-1, 2)[node[own]] + splits.place[test[own], None]
            ]
        return counts

    def grow(
        self, counts: np.ndarray, splits: Splits, drawn: np.ndarray, min_leaf: int
    ) -> "Tree":
        """The tree one level deeper, from `count` summed over all rows. Equal gains go to the earlier test."""
        rank, test = np.nonzero(drawn)
        node = self.open_nodes(self.depth[-1])[rank]
        total = self.counts[node]
        place = splits.place[test]
        # A level's own bin goes right. A number's own bin goes left, together with all lower ones.
        is_level = splits.low[test] == place
        running = np.cumsum(counts, axis=0)
        lower = (
            running
            - (running - counts)[np.arange(len(test)) - np.where(is_level, 0, place)]
        )
        left = np.where(is_level[:, None], total - counts, lower)
        right = total - left

        gain = gini_gain(left, right)
        valid = np.flatnonzero(
            (gain > 0)
            & (left.sum(axis=1) >= min_leaf)
            & (right.sum(axis=1) >= min_leaf)
        )
        ranked = valid[np.lexsort((-gain[valid], node[valid]))]
        best = ranked[np.unique(node[ranked], return_index=True)[1]]
        split = np.append(self.split, np.full(2 * len(best), LEAF, np.int32))
        split[node[best]] = test[best]
        depth = np.append(self.depth, np.full(2 * len(best), self.depth[-1] + 1))
        return Tree(
            split,
            depth,
            np.vstack(
                [self.counts, np.hstack([left[best], right[best]]).reshape(-1, 2)]
            ),
        )

    def cut(self, max_depth: int) -> "Tree":
        """The tree down to that depth. As in MLlib, sibling leaves that favour the same label are merged."""
        left = self.left
        favoured = self.counts.argmax(axis=1)
        inner = (self.split != LEAF) & (self.depth < max_depth)
        for depth in reversed(range(max_depth)):
            nodes = np.flatnonzero(inner & (self.depth == depth))
            first = left[nodes]
            inner[nodes] = (
                inner[first]
                | inner[first + 1]
                | (favoured[first] != favoured[first + 1])
            )
        kept = np.sort(np.r_[0, left[inner], left[inner] + 1])
        return Tree(
            np.where(inner, self.split, LEAF)[kept], self.depth[kept], self.counts[kept]
        )


def gini_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How much the Gini impurity falls when rows are parted into these label counts."""
    left_rows = left.sum(axis=1, dtype=float)
    right_rows = right.sum(axis=1, dtype=float)
    gap = left[:, 1] / np.maximum(left_rows, 1) - right[:, 1] / np.maximum(
        right_rows, 1
    )
    return 2 * left_rows * right_rows * (gap / (left_rows + right_rows)) ** 2


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """`values[places]` for places that are known to be in range, which is faster."""
    return values.take(places, mode="wrap")
