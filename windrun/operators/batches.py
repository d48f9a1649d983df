"""Helpers for running this library's NumPy code on Arrow batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]


def map_batches(
    table: DataFrame, task: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `task` with `mapInArrow`, making this library importable on local workers."""
    add_library_to_worker_path(table.sparkSession)
    return table.mapInArrow(lambda batches: task(_with_memory_release(batches)), schema)


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library root to the workers' `PYTHONPATH` in local mode. On a cluster, use `--py-files`."""
    sc = spark.sparkContext
    library_root = str(Path(__file__).parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and library_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, library_root])


def _with_memory_release(batches: Batches) -> Batches:
    """Release unused Arrow pool memory before each batch, so that reused workers don't retain it across tasks."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        yield batch
