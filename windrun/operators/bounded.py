"""Size checks for data that is broadcast or collected to the driver."""

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of segments, strata or models for which a job keeps one summary row each.
MAX_GROUPS = 10_000


class TooLargeError(ValueError):
    """Raised when a DataFrame exceeds its size limit."""


def is_small(df: DataFrame, limit_bytes: int | None = None) -> bool:
    """Check whether Spark's size estimate is within `limit_bytes` (default: the auto-broadcast join threshold).

    The estimate is based on file sizes and is far too high after a join.
    """
    if limit_bytes is None:
        limit_bytes = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= limit_bytes
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising `TooLargeError` if there are more than `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLargeError(f"There are more than {max_rows:,} {description}.")
    return rows


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_rows(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows and mark it for a broadcast join."""
    return F.broadcast(create_local_table(spark, rows, schema))


def broadcast_bounded(df: DataFrame, max_rows: int, description: str) -> DataFrame:
    """Evaluate `df` once, check that it has at most `max_rows` rows, and mark it for a broadcast join."""
    return broadcast_rows(
        df.sparkSession, collect_bounded(df, max_rows, description), df.schema
    )
