"""Deterministic partitioning of training data."""

import math

from pyspark.sql import DataFrame

# Forest training uses about 1 KB per row, so this caps a task at roughly 100 MB.
MAX_ROWS_PER_TASK = 100_000
# Each task sends fixed-size tree statistics, so below that cap the task count scales with sqrt(row count).
SQRT_ROWS_PER_TASK = 40


def count_training_tasks(row_count: int) -> int:
    """Return the number of training tasks to use for the given row count."""
    return math.ceil(
        max(math.sqrt(row_count) / SQRT_ROWS_PER_TASK, row_count / MAX_ROWS_PER_TASK, 1)
    )


def repartition_for_training(df: DataFrame, id_col: str, row_count: int) -> DataFrame:
    """Repartition and sort by `id_col` so that partitioning and row order depend only on the data.

    MLlib samples by position within a partition. This ensures that a seed produces the same model
    regardless of file layout, and that a retried task draws the same sample.
    """
    return df.repartition(count_training_tasks(row_count), id_col).sortWithinPartitions(
        id_col
    )
