"""Read input tables as file streams and run streaming queries over all available data."""

import math
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from windrun.session import changed_settings
from windrun.sources import files
from windrun.sources.output import JobOutput
from windrun.sources.schemas import INPUT_SCHEMAS, to_ddl
from windrun.sources.tables import replace_nan_with_null

# Split a backlog into at least this many micro-batches, or more if needed to respect MAX_FILES_PER_BATCH.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
# Serialize query startup so that no query inherits another's temporary config override.
_QUERY_START_LOCK = threading.Lock()


def read_table_stream(output: JobOutput, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema.

    A directory is read in place, and new files are picked up by the next run. A single-file table
    is split once into consecutive batch files, which are then replayed.
    """
    spark = output.spark
    schema = INPUT_SCHEMAS[table_name]
    path = f"{data_dir}/{table_name}.parquet"
    if not files.is_directory(spark, path):
        path = _split_into_batch_files(output, path, table_name)
    file_count = len(spark.read.schema(to_ddl(schema)).parquet(path).inputFiles())
    files_per_batch = min(max(file_count // MIN_BATCHES, 1), MAX_FILES_PER_BATCH)
    # Raise maxFileAge: by default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(to_ddl(schema)).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return replace_nan_with_null(reader.parquet(path), schema)


def run_until_caught_up(
    writer: DataStreamWriter, output: JobOutput, max_state_stores: int | None = None
) -> None:
    """Process all files not yet recorded in the stream's checkpoint, then stop.

    Spark commits one state store per shuffle partition in every batch, regardless of its size.
    `max_state_stores` caps their number for a stream whose state is known to be small.
    """
    checkpointed_writer = writer.option(
        "checkpointLocation", output.path(f"progress/{output.job}")
    )
    conf_key = "spark.sql.shuffle.partitions"
    # A query copies the session config at startup, so the override is only needed until it has started.
    with _QUERY_START_LOCK:
        exceeds_limit = max_state_stores is not None and max_state_stores < int(
            output.spark.conf.get(conf_key)
        )
        with changed_settings(
            output.spark, {conf_key: str(max_state_stores)} if exceeds_limit else {}
        ):
            query = checkpointed_writer.trigger(availableNow=True).start()
    query.awaitTermination()


def for_each_batch(
    stream: DataFrame,
    output: JobOutput,
    process_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
    max_state_stores: int | None = None,
) -> None:
    """Call `process_batch` on each micro-batch until all available data is processed."""

    def handle_batch(batch: DataFrame, _batch_id: int) -> None:
        process_batch(batch)

    run_until_caught_up(
        stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch),
        output,
        max_state_stores,
    )


def _split_into_batch_files(
    output: JobOutput, source_path: str, table_name: str
) -> str:
    spark = output.spark
    batch_dir = output.path(f"deliveries/{output.job}/{table_name}")
    source_metadata = {
        "file": source_path,
        "fingerprint": files.fingerprint(spark, source_path),
    }
    stored_metadata = files.read_json_metadata(spark, f"{batch_dir}/_source.json")
    if stored_metadata is None:
        table = spark.read.schema(to_ddl(INPUT_SCHEMAS[table_name])).parquet(
            source_path
        )
        rows_per_file = max(math.ceil(table.count() / MIN_BATCHES), 1)
        table.write.option("maxRecordsPerFile", rows_per_file).parquet(
            batch_dir, mode="overwrite"
        )
        files.write_note(spark, f"{batch_dir}/_source.json", source_metadata)
    elif stored_metadata != source_metadata:
        raise ValueError(
            f"{source_path} changed after it was replayed. Land a growing feed as a folder."
        )
    return batch_dir
