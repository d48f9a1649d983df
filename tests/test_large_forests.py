"""Tests for forests on large datasets: splits against brute force, data pass counts and MLlib model export."""

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows
from windrun.models import binned_forest, forest, tuning
from windrun.models.encoding import Encoding
from windrun.models.features import PICK_NUMERIC
from windrun.models.forest import Forest, TreeParams
from windrun.models.trees import LEAF

SETTINGS = forest.FOREST_SETTINGS | {"numTrees": 20}
SHAPES = [TreeParams(4, 1), TreeParams(4, 40), TreeParams(2, 40)]
# Covers more stadiums than one byte can index, and a categorical feature with no one-hot columns.
ENCODING = Encoding(
    dict.fromkeys(PICK_NUMERIC, 50.0),
    {
        "sportbook": [],
        "stadium_name": [f"park {number}" for number in range(260)],
        "wind_category": ["1", "2"],
    },
)


def generate_synthetic_games(spark, num_games, parks=5):
    """Generate games where warm weather, one wind category and certain parks make Over more likely."""
    numeric_exprs = [
        f"double(nullif(pmod(hash(id, '{name}'), 100), 7)) AS {name}"
        for name in PICK_NUMERIC
    ]
    return spark.range(num_games).selectExpr(
        "string(id) AS event_id",
        "'Main' AS segment",
        "IF(pmod(hash(id), 10) = 0, 'test', 'train') AS split",
        *numeric_exprs,
        "'book' AS sportbook",
        f"concat('park ', 260 - id % {parks}) AS stadium_name",
        "string(nullif(id % 4, 3)) AS wind_category",
        "int(pmod(hash(id, 'label'), 170) < nvl(temp_f, 50) + IF(id % 4 = 1, 30, 0) + IF(id % 5 = 1, 30, 0)) AS label",
    )


def impurity(labels, weights):
    positive_rate = np.average(labels, weights=weights)
    return 2 * positive_rate * (1 - positive_rate) * weights.sum()


@pytest.fixture(scope="module")
def games(spark):
    return generate_synthetic_games(spark, 3000, parks=40)


@pytest.fixture(scope="module")
def grown(games):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(binned_forest, "MIN_ROWS_PER_TASK", 1000)
        patch.setattr(binned_forest, "BLOCK_ROWS", 400)
        return dict(
            zip(
                SHAPES,
                binned_forest.grow_forests(games, 3000, ENCODING, SHAPES, SETTINGS),
            )
        )


@pytest.mark.parametrize("shape", SHAPES[:2])
def test_node_counts_and_splits_match_brute_force(games, grown, shape):
    rows = (
        ENCODING.vectorize(games)
        .selectExpr("xxhash64(42, 'bag', event_id)", "label", "features")
        .collect()
    )
    row_hashes, labels = np.int64([row[:2] for row in rows]).T.copy()
    vectors = np.array([row.features.toArray() for row in rows])
    splits = grown[shape].bins.splits()
    goes_right = (vectors[:, splits.feature] > splits.threshold).T

    def build_expected(tree_idx, node_weights, depth):
        """Build nested (counts, split, left, right) tuples for one level from each node's row weights."""
        counts = [np.bincount(labels, weights, 2).tolist() for weights in node_weights]
        splittable = [
            node
            for node, count in enumerate(counts)
            if all(count) and depth < shape.max_depth
        ]
        best_splits = {}
        for node, candidate_mask in zip(
            splittable,
            splits.draw(len(splittable), vectors.shape[1], [42, tree_idx, depth + 1]),
        ):
            assert len(set(splits.feature[candidate_mask])) == math.ceil(
                math.sqrt(vectors.shape[1])
            )
            best_impurity = impurity(labels, node_weights[node])
            for split_idx in np.flatnonzero(candidate_mask):
                sides = [
                    node_weights[node] * ~goes_right[split_idx],
                    node_weights[node] * goes_right[split_idx],
                ]
                if min(side.sum() for side in sides) >= shape.min_leaf:
                    split_impurity = sum(impurity(labels, side) for side in sides)
                    if split_impurity < best_impurity - 1e-9:
                        best_impurity, best_splits[node] = split_impurity, (
                            split_idx,
                            sides,
                        )
        child_weights = [side for _, sides in best_splits.values() for side in sides]
        subtrees = (
            build_expected(tree_idx, child_weights, depth + 1) if best_splits else []
        )
        level = [(count,) for count in counts]
        for (node, (split_idx, _)), left, right in zip(
            best_splits.items(), subtrees[::2], subtrees[1::2]
        ):
            if len(left + right) > 2 or np.argmax(left[0]) != np.argmax(right[0]):
                level[node] += (split_idx, left, right)
        return level

    def to_tuple(tree, node):
        stats = (tree.counts[node].tolist(),)
        left = tree.left[node]
        return (
            stats
            if tree.split[node] == LEAF
            else (
                *stats,
                tree.split[node],
                to_tuple(tree, left),
                to_tuple(tree, left + 1),
            )
        )

    assert max(tree.depth[-1] for tree in grown[shape].trees) == shape.max_depth
    for tree_idx, tree in enumerate(grown[shape].trees):
        assert [to_tuple(tree, 0)] == build_expected(
            tree_idx,
            [binned_forest.bagging_weights(row_hashes.view(np.uint64), 42, tree_idx)],
            0,
        )


def test_bagging_weights_are_independent_poisson_samples():
    row_hashes = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    bag_weights = np.array(
        [
            binned_forest.bagging_weights(row_hashes, 42, tree_idx)
            for tree_idx in range(100)
        ]
    )
    assert bag_weights.mean(axis=1) == pytest.approx(1, abs=0.01)
    assert (bag_weights == 0).mean(axis=1) == pytest.approx(math.exp(-1), abs=0.01)
    assert np.cov(bag_weights) == pytest.approx(np.eye(100), abs=0.02)


def test_forest_trained_alone_on_repartitioned_data_has_same_trees(games, grown):
    (single_forest,) = binned_forest.grow_forests(
        games.repartition(7), 3000, ENCODING, SHAPES[2:], SETTINGS
    )
    assert any(len(tree.split) > 1 for tree in single_forest.trees)
    np.testing.assert_equal(single_forest.trees, grown[SHAPES[2]].trees)


def test_saved_mllib_model_scores_match_trained_trees(spark, games, grown, out):
    trained = Forest(ENCODING, grown[SHAPES[1]])
    forest.save_forests(spark, {"Main": trained}, out)
    loaded = forest.load_forests(spark, out)["Main"]
    assert loaded.score(games).collect() == trained.score(games).collect()
    assert (loaded.shape, loaded.model.getNumTrees) == (SHAPES[1], 20)
    importances = dict(loaded.ranked_importances())
    assert set(importances) == set(ENCODING.feature_names) and sum(
        importances.values()
    ) == pytest.approx(1)


def test_single_class_data_produces_trees_without_splits(games):
    unders_df = games.selectExpr("* EXCEPT (label)", "0 AS label")
    (trees,) = binned_forest.grow_forests(
        unders_df, 3000, ENCODING, SHAPES[:1], SETTINGS
    )
    assert_same_rows(
        Forest(ENCODING, trees).score(games).select("p_over").distinct().collect(),
        [(0.0,)],
    )
    assert trees.model.totalNumNodes == 20


def test_large_dataset_tuning_makes_one_pass_per_level_for_whole_grid(
    spark, monkeypatch
):
    trees_per_pass = []
    original_next_level = binned_forest._next_level

    def spy_next_level(blocks, trees, *args):
        trees_per_pass.append(len(trees))
        return original_next_level(blocks, trees, *args)

    monkeypatch.setattr(binned_forest, "_next_level", spy_next_level)
    param_grid = [
        TreeParams(max_depth, min_leaf) for max_depth in (1, 2) for min_leaf in (1, 50)
    ]
    trials, forests = tuning.tune_forests(
        generate_synthetic_games(spark, 150_000), param_grid
    )
    assert trees_per_pass == [200, 200, 100, 100]
    (best,) = (trial for trial in trials if trial.is_best)
    assert best.fit_brier < trials[0].fit_brier and best.test_brier < 0.24
    bag_sizes = [tree.counts[0].sum() for tree in forests["Main"].trees.trees]
    assert bag_sizes == pytest.approx(
        [best.fit_games + best.validation_games] * 100, rel=0.02
    )
