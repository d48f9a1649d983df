"""A dense ReLU network that predicts total runs, with data-parallel training over all rows.

In each round, every task starts from the same weights and runs one epoch of mini-batch Adam on its shard. The weights
and Adam moments are then averaged. The data is sharded once and cached on the executors, and each training pass also
computes the previous round's losses, so a round is a single Spark job.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.models.boosting import (
    MAX_ROUNDS,
    EARLY_STOPPING_ROUNDS,
    VALIDATION_SEED,
    VALIDATION_FRACTION,
    find_best_round,
    find_stopping_round,
)
from windrun.models.encoding import Encoding
from windrun.models.layout import count_training_tasks
from windrun.operators.averaging import partition_by_shard, train_shards
from windrun.operators.batches import add_library_to_worker_path
from windrun.operators.bounded import create_local_table
from windrun.operators.splits import SEED, is_sampled
from windrun.sources.versions import get_latest_version, new_version
from windrun.workspace import cached

HIDDEN_UNITS = (64, 32, 16)
LEARNING_RATE = 0.001
BATCH_ROWS = 32
# Standard Adam moment decay rates (beta1, beta2), and the epsilon that prevents division by zero.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-7

BIAS = "bias"
WEIGHTS_SCHEMA = "layer int, input_name string, weights array<double>, input_median double, input_mean double, input_divisor double"

Layers = Sequence[np.ndarray]
"""One weight matrix per layer, with a column per unit and a row per input. The last row holds the biases."""


@dataclass(frozen=True)
class RunsNetwork:
    """The network from the best round, with the training and validation loss of every round.

    If there are too few rows for a validation split, `layers` is empty and the model predicts `train_mean`.
    """

    encoding: Encoding
    layers: Layers
    train_mean: float
    curve: Sequence[Sequence[float]]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `predicted_runs`. The input must have the `features` vector produced by the encoding."""
        if not (layers := self.layers):
            return rows.withColumn("predicted_runs", F.lit(self.train_mean))
        add_library_to_worker_path(rows.sparkSession)

        @F.arrow_udf("double")
        def predicted_runs(features: pa.Array) -> pa.Array:
            return pa.array(forward(layers, _to_feature_matrix(features))[-1][:, 0])

        return rows.withColumn(
            "predicted_runs", predicted_runs(vector_to_array("features"))
        )

    def weights_table(self, spark: SparkSession) -> DataFrame:
        """Return one row of unit weights per layer and input, with scaling parameters for numeric features."""
        fills = self.encoding.fills
        scales = self.encoding.scales
        rows = [
            (
                layer_number,
                name,
                weights,
                fills.get(name),
                *scales.get(name, (None, None)),
            )
            for layer_number, layer in enumerate(self.layers, start=1)
            for name, weights in zip(
                _input_names(self.encoding, layer_number, len(layer)), layer.tolist()
            )
        ]
        return create_local_table(spark, rows, WEIGHTS_SCHEMA)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the `weights_table`, input names and learning curve, replacing any earlier model."""
        metadata = {
            "inputs": self.encoding.feature_names,
            "encoding": asdict(self.encoding),
            "train_mean": self.train_mean,
            "curve": self.curve,
        }
        with new_version(spark, f"{model_dir}/runs_network", metadata) as version_dir:
            self.weights_table(spark).coalesce(1).write.parquet(
                version_dir, "overwrite"
            )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RunsNetwork | None":
        """Load the latest saved network from `model_dir`, or return None if there is none."""
        version = get_latest_version(spark, f"{model_dir}/runs_network")
        if version is None:
            return None
        encoding = Encoding(**version.details["encoding"])
        weights_by_layer = {}
        for row in spark.read.schema(WEIGHTS_SCHEMA).parquet(version.folder).collect():
            weights_by_layer.setdefault(row.layer, {})[row.input_name] = row.weights
        layers = [
            np.array(
                [
                    weights_by_input[name]
                    for name in _input_names(
                        encoding, layer_number, len(weights_by_input)
                    )
                ]
            )
            for layer_number, weights_by_input in sorted(weights_by_layer.items())
        ]
        return cls(
            encoding, layers, version.details["train_mean"], version.details["curve"]
        )


def train_network(
    train_df: DataFrame,
    encoding: Encoding,
    hidden_units: Sequence[int] = HIDDEN_UNITS,
    max_rounds: int = MAX_ROUNDS,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> RunsNetwork:
    """Train a network to predict `total_runs` from `features`, holding out 20% of `event_id`s for early stopping."""
    held_out = is_sampled("event_id", VALIDATION_FRACTION, VALIDATION_SEED).alias(
        "held_out"
    )
    df = train_df.select(
        "event_id",
        vector_to_array("features", "float32").alias("features"),
        "total_runs",
        held_out,
    )
    row_count, val_count, mean = df.selectExpr(
        "count(*)", "count_if(held_out)", "avg(total_runs)"
    ).first()
    if val_count in (0, row_count):
        return RunsNetwork(encoding, [], mean or 0.0, [])

    num_shards = count_training_tasks(row_count)
    initial_layers = initialize_layers(
        [len(encoding.feature_names), *hidden_units, 1], mean
    )
    best_layers, curve = initial_layers, []
    with cached(
        partition_by_shard(
            df.withColumn("shard", F.pmod(F.xxhash64("event_id"), num_shards)),
            num_shards,
        )
    ) as sharded_df:
        for layers, (train_error, val_error) in _iter_training_rounds(
            sharded_df, num_shards, initial_layers
        ):
            curve.append(
                (
                    train_error * row_count / (row_count - val_count),
                    val_error * row_count / val_count,
                )
            )
            if find_best_round(curve) == len(curve):
                best_layers = layers
            if find_stopping_round(curve, patience, max_rounds):
                break
    return RunsNetwork(
        encoding, [layer.astype(float) for layer in best_layers], mean, curve
    )


def initialize_layers(
    layer_sizes: Sequence[int], target_mean: float, seed: int = SEED
) -> Layers:
    """Initialize Glorot uniform weights. The output bias is `target_mean` and all other biases are zero."""
    rng = np.random.default_rng(seed)
    layers = [
        np.vstack(
            [
                rng.uniform(-1, 1, (fan_in, fan_out))
                * math.sqrt(6 / (fan_in + fan_out)),
                np.zeros(fan_out),
            ]
        )
        for fan_in, fan_out in pairwise(layer_sizes)
    ]
    layers[-1][-1] = target_mean
    return layers


def forward(layers: Layers, inputs: np.ndarray) -> list[np.ndarray]:
    """Run a forward pass, returning the inputs followed by each layer's activations. The last layer is linear."""
    activations = [inputs]
    for layer in layers:
        pre_activation = activations[-1] @ layer[:-1] + layer[-1]
        activations.append(
            pre_activation if layer is layers[-1] else np.maximum(pre_activation, 0)
        )
    return activations


def differentiate(
    layers: Layers, inputs: np.ndarray, targets: np.ndarray, gradients: Layers
) -> None:
    """Backpropagate the mean squared error, writing the result to `gradients` in place."""
    *layer_inputs, predictions = forward(layers, inputs)
    deltas = 2 / len(targets) * (predictions - targets[:, None])
    for layer, gradient, layer_input in reversed(
        list(zip(layers, gradients, layer_inputs))
    ):
        gradient[:-1], gradient[-1] = layer_input.T @ deltas, deltas.sum(axis=0)
        if layer_input is not inputs:
            deltas = (deltas @ layer[:-1].T) * (layer_input > 0)


class _TrainingState:
    """Named views into the flat state array that is averaged across shards.

    `errors` holds the training and validation sums of squared errors, each divided by the total row count.
    """

    def __init__(self, flat: np.ndarray, shapes: Sequence[tuple[int, int]]) -> None:
        self.weights, self.mean, self.square = flat[:-3].reshape(3, -1)
        self.steps, self.errors = flat[-3:-2], flat[-2:]
        self.layers = _unflatten_layers(self.weights, shapes)


def _iter_training_rounds(
    sharded_df: DataFrame, num_shards: int, start: Layers
) -> Iterator[tuple[Layers, list[float]]]:
    """Train indefinitely, yielding the layers and their errors after each round."""
    shapes = [layer.shape for layer in start]
    weights = np.concatenate([layer.ravel() for layer in start])
    flat = np.concatenate([weights, np.zeros(2 * len(weights) + 3)]).astype(np.float32)
    for round_number in count():
        prev_flat = flat
        flat = train_shards(
            sharded_df,
            num_shards,
            flat,
            partial(_train_shard, shapes=shapes, number=round_number),
        )
        if round_number:
            yield _TrainingState(prev_flat, shapes).layers, _TrainingState(
                flat, shapes
            ).errors.tolist()


def _train_shard(
    flat: np.ndarray, rows: pa.Table, shapes: Sequence[tuple[int, int]], number: int
) -> float:
    state = _TrainingState(flat, shapes)
    rows = rows.sort_by("event_id")
    inputs = _to_feature_matrix(rows["features"].combine_chunks())
    targets = rows["total_runs"].to_numpy().astype(np.float32)
    held_out = rows["held_out"].to_numpy()
    state.errors[:] = np.bincount(
        held_out, (forward(state.layers, inputs)[-1][:, 0] - targets) ** 2, 2
    ) / len(rows)

    gradient = np.empty_like(state.weights)
    layer_gradients = _unflatten_layers(gradient, shapes)
    train_indices = np.flatnonzero(~held_out)
    np.random.default_rng([SEED, number]).shuffle(train_indices)
    for offset in range(0, len(train_indices), BATCH_ROWS):
        batch = train_indices[offset : offset + BATCH_ROWS]
        differentiate(state.layers, inputs[batch], targets[batch], layer_gradients)
        state.steps += 1
        # Adding 1e-30 keeps the moments of rare indicators from decaying into subnormal floats, which are slow.
        state.mean += (1 - MEAN_DECAY) * (gradient - state.mean + 1e-30)
        state.square += (1 - SQUARE_DECAY) * (
            gradient * gradient - state.square + 1e-30
        )
        bias_correction = math.sqrt(1 - SQUARE_DECAY ** state.steps.item()) / (
            1 - MEAN_DECAY ** state.steps.item()
        )
        state.weights -= (
            LEARNING_RATE
            * bias_correction
            * state.mean
            / (np.sqrt(state.square) + EPSILON)
        )
    return len(rows)


def _unflatten_layers(flat: np.ndarray, shapes: Sequence[tuple[int, int]]) -> Layers:
    parts = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _input_names(encoding: Encoding, layer_number: int, rows: int) -> list[str]:
    return [
        *(encoding.feature_names if layer_number == 1 else map(str, range(1, rows))),
        BIAS,
    ]
