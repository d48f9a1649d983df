"""Distributed training by parameter averaging (McDonald et al., 2010).

Each shard trains its own replica of the weights in one task, and the replicas are averaged by tree aggregation.
Shards are assigned by row content and summed in order, so results are deterministic across task retries.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.operators.batches import Batches, map_batches

# Maximum number of replicas merged in a single task or on the driver.
FAN_IN = 32

# Updates the weights in place from a shard's rows and returns that shard's share of the weighted average.
Trainer = Callable[[np.ndarray, pa.Table], float]

_REPLICAS_SCHEMA = "shard int, share double, weights binary"


def train_round(
    df: DataFrame,
    num_shards: int,
    weights: np.ndarray,
    trainer: Trainer,
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Train for one round and return float32 weights. `df` needs an integer `shard` column in [0, `num_shards`)."""
    return train_shards(
        partition_by_shard(df, num_shards), num_shards, weights, trainer, fan_in
    )


def partition_by_shard(df: DataFrame, num_shards: int) -> DataFrame:
    """Repartition into one partition per `shard`."""
    return df.repartitionById(num_shards, F.col("shard").cast("int"))


def train_shards(
    sharded_df: DataFrame,
    num_shards: int,
    weights: np.ndarray,
    trainer: Trainer,
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Like `train_round`, but take the output of `partition_by_shard`, which callers can cache across rounds."""
    broadcast_weights = sharded_df.sparkSession.sparkContext.broadcast(weights)
    replicas_df = map_batches(
        sharded_df,
        partial(_train_shard, start=broadcast_weights, trainer=trainer),
        _REPLICAS_SCHEMA,
    )
    while num_shards > fan_in:
        num_shards = -(-num_shards // fan_in)
        repartitioned_df = replicas_df.repartitionById(
            num_shards, F.expr(f"int(shard DIV {fan_in})")
        )
        replicas_df = map_batches(
            repartitioned_df, partial(_merge_replicas, fan_in=fan_in), _REPLICAS_SCHEMA
        )
    final_replicas = replicas_df.toArrow()
    broadcast_weights.destroy()
    return _average_replicas(final_replicas)[1] if len(final_replicas) else weights


def _train_shard(batches: Batches, start: Broadcast, trainer: Trainer) -> Batches:
    if batch_list := list(batches):
        rows = pa.Table.from_batches(batch_list)
        weights = start.value.copy()
        yield _build_replica_batch(
            rows["shard"][0].as_py(), trainer(weights, rows), weights
        )


def _merge_replicas(batches: Batches, fan_in: int) -> Batches:
    if batch_list := list(batches):
        replicas = pa.Table.from_batches(batch_list)
        yield _build_replica_batch(
            replicas["shard"][0].as_py() // fan_in, *_average_replicas(replicas)
        )


def _average_replicas(replicas: pa.Table) -> tuple[float, np.ndarray]:
    sorted_replicas = replicas.sort_by("shard")
    shares = sorted_replicas["share"].to_numpy()
    weights = sorted_replicas["weights"]
    weighted_sum = sum(
        share * np.frombuffer(blob.as_buffer(), np.float32)
        for share, blob in zip(shares, weights)
    )
    return shares.sum(), (weighted_sum / shares.sum()).astype(np.float32)


def _build_replica_batch(
    shard: int, share: float, weights: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": np.int32([shard]),
            "share": [float(share)],
            "weights": [weights.tobytes()],
        }
    )
