"""Readers that apply the declared schemas to the input tables in a data directory."""

import hashlib
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.functions.numbers import nan_to_null
from windrun.functions.times import parse_time_text
from windrun.operators.columns import ensure_columns
from windrun.sources import files
from windrun.sources.schemas import INPUT_SCHEMAS, Columns, to_ddl


class MissingColumnsError(ValueError):
    """Raised when a stored table is missing columns from its declared schema."""


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path to `<name>.parquet`, or `<name>.csv` if only that exists. Either can be a file or directory."""
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    return (
        csv_path
        if not files.exists(spark, parquet_path) and files.exists(spark, csv_path)
        else parquet_path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. NaN values and missing columns are read as null."""
    path = resolve_table_path(spark, data_dir, name)
    schema = INPUT_SCHEMAS[name]
    if path.endswith(".csv"):
        return replace_nan_with_null(
            _cast_to_schema(_read_raw_csv(spark, path), schema), schema
        )
    return replace_nan_with_null(
        spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema), schema
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist yet, as on the first run."""
    if files.exists(spark, resolve_table_path(spark, data_dir, name)):
        return read_table(spark, data_dir, name)
    return create_empty_table(spark, INPUT_SCHEMAS[name])


def create_empty_table(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return ensure_columns(spark.range(1).select(), schema).limit(0)


def require_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if the stored table is missing a declared column, which a read would silently fill with nulls."""
    path = resolve_table_path(spark, data_dir, name)
    if not files.exists(spark, path):
        return
    stored = (
        _read_raw_csv(spark, path)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    missing = [column for column in INPUT_SCHEMAS[name] if column not in stored.columns]
    if missing:
        raise MissingColumnsError(
            f"{path} lacks required columns: {', '.join(missing)}"
        )


def fingerprint_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str], *settings: object
) -> str:
    """Return a hash that changes whenever any of the stored tables or settings changes."""
    paths = [resolve_table_path(spark, data_dir, name) for name in names]
    state = [settings, {path: files.fingerprint(spark, path) for path in paths}]
    return hashlib.sha256(json.dumps(state, default=str).encode()).hexdigest()


def replace_nan_with_null(df: DataFrame, schema: Columns) -> DataFrame:
    """Replace NaN with null in all top-level double columns."""
    replacements = {
        name: nan_to_null(name)
        for name, data_type in schema.items()
        if data_type == "double"
    }
    return df.withColumns(replacements) if replacements else df


def _read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, header=True, escape='"')


def _cast_to_schema(raw: DataFrame, schema: Columns) -> DataFrame:
    """Cast columns by header name, because the CSV reader would apply a schema by position."""
    casts = {
        name: F.expr(f"try_cast({name} AS {data_type})")
        for name, data_type in schema.items()
    }
    for name, data_type in schema.items():
        if data_type == "timestamp_ntz":
            casts[name] = F.coalesce(parse_time_text(name), casts[name])
    with_all_columns = ensure_columns(raw, dict.fromkeys(schema, "string"))
    return with_all_columns.withColumns(casts).select(*schema)
