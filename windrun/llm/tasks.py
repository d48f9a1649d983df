"""Helpers for processing text inside Spark tasks, in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrun.operators.batches import Batches, add_library_to_worker_path

# Intermediate arrays are several times larger than their text, so batches are processed in chunks of about this size.
CHUNK_BYTES = 2 << 20
ROWS_PER_BATCH = 4096


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each chunk's arrays. The first column must be string or binary."""
    add_library_to_worker_path(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in chunks(columns[0])]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive row slices of about `chunk_bytes` each. A text is never split across chunks."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(texts)])
    ]


def iter_chunks(batches: Batches, column_name: str) -> Batches:
    """Split each batch into `chunks` based on the byte size of the given column."""
    for batch in batches:
        yield from (batch[rows] for rows in chunks(batch[column_name]))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema, for tasks that build batches from rows."""
    return to_arrow_schema(StructType.fromDDL(schema))


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_column: str
) -> Batches:
    """Group rows into batches, flushing at `CHUNK_BYTES` of `payload_column` data or `ROWS_PER_BATCH` rows."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row[payload_column] or "")
        if buffer_size >= CHUNK_BYTES or len(buffer) >= ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
