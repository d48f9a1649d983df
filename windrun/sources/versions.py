"""Versioned storage for outputs that are replaced atomically, such as a saved model.

Each write goes to a new numbered directory and is committed by writing its metadata file, so readers still see the
previous version if a write is interrupted. Assumes a single writer. Old versions are never deleted, although only the
latest committed one is needed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from windrun.sources import files
from windrun.sources.schemas import Columns, to_ddl
from windrun.sources.tables import create_empty_table


class TableVersion(NamedTuple):
    """A committed version and the metadata recorded with it."""

    number: int
    folder: str
    details: dict[str, Any]


def get_latest_version(spark: SparkSession, path: str) -> TableVersion | None:
    """Return the latest committed version under `path`, or None if there is none."""
    for name in sorted(
        filter(str.isdecimal, files.list_directory(spark, path)), key=int, reverse=True
    ):
        if (
            metadata := files.read_json_metadata(spark, f"{path}/{name}/_version.json")
        ) is not None:
            return TableVersion(int(name), f"{path}/{name}", metadata["details"])
    return None


@contextmanager
def new_version(
    spark: SparkSession, path: str, details: dict[str, Any]
) -> Iterator[str]:
    """Yield the next version's directory and commit it if the block exits without an error."""
    latest = get_latest_version(spark, path)
    version_dir = f"{path}/{latest.number + 1 if latest else 1:06d}"
    yield version_dir
    files.write_note(spark, f"{version_dir}/_version.json", {"details": details})


def publish_table(df: DataFrame, path: str) -> None:
    """Write `df` as the next version. It can safely be derived from the previous version."""
    with new_version(df.sparkSession, path, {}) as version_dir:
        df.write.parquet(version_dir, "overwrite")


def read_published_table(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read the latest published version, or return an empty DataFrame if there is none."""
    latest = get_latest_version(spark, path)
    return (
        spark.read.schema(to_ddl(schema)).parquet(latest.folder)
        if latest
        else create_empty_table(spark, schema)
    )
