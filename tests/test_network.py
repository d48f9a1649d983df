"""Tests for the runs network: gradients, optimiser, early stopping and inference from exported weights."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector

from tests.compare import run_sql
from tests.tables import read_run_report
from windrun.models import boosting, network
from windrun.models.encoding import empty_encoding
from windrun.models.features import RUNS_CATEGORIES
from windrun.operators.bounded import create_local_table
from windrun.operators.splits import SEED, is_sampled
from windrun.plans import runs, runs_sql

ENCODING = empty_encoding(["x", "y"])


def generate_nonlinear_games(spark, num_games, noise):
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (num_games, 2))
    targets = (
        3 * features[:, 0] ** 2
        + 4 * np.abs(features[:, 1])
        + rng.normal(0, noise, num_games)
    )
    rows = [
        (f"{i:05d}", vector, target)
        for i, (vector, target) in enumerate(zip(features.tolist(), targets.tolist()))
    ]
    games = create_local_table(
        spark, rows, "event_id string, features array<double>, total_runs double"
    )
    is_validation = is_sampled(
        "event_id", boosting.VALIDATION_FRACTION, boosting.VALIDATION_SEED
    )
    return (
        games.withColumns(
            {"features": array_to_vector("features"), "held": is_validation}
        ),
        features,
        targets,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    layers = [rng.normal(size=shape) for shape in [(4, 5), (6, 3), (4, 1)]]
    inputs = rng.normal(size=(7, 3))
    targets = rng.normal(size=7)
    gradients = [*map(np.zeros_like, layers)]
    network.differentiate(layers, inputs, targets, gradients)

    def compute_perturbed_loss(layer_idx, weight_idx, delta):
        perturbed = [weights.copy() for weights in layers]
        perturbed[layer_idx][weight_idx] += delta
        return np.mean((network.forward(perturbed, inputs)[-1][:, 0] - targets) ** 2)

    for layer_idx, gradient in enumerate(gradients):
        for weight_idx, analytical in np.ndenumerate(gradient):
            numerical = (
                compute_perturbed_loss(layer_idx, weight_idx, 1e-6)
                - compute_perturbed_loss(layer_idx, weight_idx, -1e-6)
            ) / 2e-6
            assert analytical == pytest.approx(numerical, abs=1e-5)


def test_single_shard_round_matches_reference_adam_on_all_training_rows(spark):
    games, features, targets = generate_nonlinear_games(spark, 500, noise=1)
    train_indices = np.flatnonzero(
        [not row.held for row in games.orderBy("event_id").collect()]
    )
    np.random.default_rng([SEED, 0]).shuffle(train_indices)
    layers = network.initialize_layers([2, 4, 1], targets.mean())
    gradients, first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(3)
    )
    for step, batch in enumerate(
        np.split(train_indices, range(32, len(train_indices), 32)), start=1
    ):
        network.differentiate(layers, features[batch], targets[batch], gradients)
        for layer, gradient, m, v in zip(
            layers, gradients, first_moments, second_moments
        ):
            m[:], v[:] = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
            layer -= (
                0.001 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
            )

    model = network.train_network(games, ENCODING, hidden_units=[4], max_rounds=1)
    for actual, expected in zip(model.layers, layers, strict=True):
        np.testing.assert_allclose(actual, expected, atol=1e-4)


def test_multi_shard_training_converges_is_partition_invariant_and_saves_best_round(
    spark, out
):
    games, _, _ = generate_nonlinear_games(spark, 20_000, noise=3)
    network.train_network(games, ENCODING, patience=1).save(spark, out)
    model = network.RunsNetwork.load(spark, out)
    best_round = boosting.find_best_round(model.curve)
    assert (
        best_round == len(model.curve) - 1
        and model.curve[best_round - 1][1] < 1.1 * 3**2
    )
    errors_by_split = (
        model.predict(games)
        .selectExpr("held", "pow(predicted_runs - total_runs, 2) AS error")
        .groupBy("held")
    )
    assert [row[1] for row in sorted(errors_by_split.avg().collect())] == pytest.approx(
        model.curve[best_round - 1], rel=1e-5
    )

    repartitioned_model = network.train_network(
        games.repartition(5), ENCODING, max_rounds=2
    )
    assert list(map(list, repartitioned_model.curve)) == model.curve[:2]


def test_exported_weights_reproduce_reported_mse_and_beat_mean_baseline(
    spark, large_dir, out
):
    weights_table = runs.runs_network_train(spark, large_dir, out).toPandas()
    games = run_sql(large_dir, runs_sql.ENGINEERED_FEATURES).df().set_index("event_id")
    scaling = weights_table.dropna(subset="input_mean").set_index("input_name")
    scaled_features = (
        games[scaling.index].fillna(scaling.input_median) - scaling.input_mean
    ) / scaling.input_divisor
    activations = scaled_features.join(
        pd.get_dummies(games[list(RUNS_CATEGORIES)].astype(str), dtype=float)
    )
    for (layer_num, layer), units in zip(
        weights_table.groupby("layer"), (64, 32, 16, 1), strict=True
    ):
        weights = pd.DataFrame(
            np.stack(layer.weights), layer.input_name, map(str, range(1, units + 1))
        )
        activations = (activations.assign(bias=1.0) @ weights).clip(
            lower=0 if layer_num < 4 else None
        )

    squared_errors = (activations["1"] - games.total_runs) ** 2
    is_test = games.index.isin(pd.read_parquet(f"{out}/test").event_id)
    baseline_mse = (
        (games.total_runs[is_test] - games.total_runs[~is_test].mean()) ** 2
    ).mean()
    (reported_metrics,) = (
        weights_table[["games", "all_mse", "test_mse", "baseline_mse"]]
        .drop_duplicates()
        .values.tolist()
    )
    assert reported_metrics == pytest.approx(
        [
            len(games),
            squared_errors.mean(),
            squared_errors[is_test].mean(),
            baseline_mse,
        ]
    )
    assert squared_errors[is_test].mean() < baseline_mse

    report = read_run_report(out, "runs_network_train")
    validation_losses = [metrics["validation_mse"] for metrics in report["rounds"]]
    assert (
        validation_losses.index(min(validation_losses)) == len(validation_losses) - 6
        and report["roc_auc"] > 0.5
    )
