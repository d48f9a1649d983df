"""DataFrame helpers for columns, partitioning and unions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrun.functions.names import quoted


def ensure_columns(
    df: DataFrame, column_types: Mapping[str, str], reset: bool = False
) -> DataFrame:
    """Add any missing columns as typed nulls. With `reset`, also set those that already exist to null."""
    null_columns = {
        name: F.expr(f"CAST(NULL AS {data_type})")
        for name, data_type in column_types.items()
        if reset or name not in df.columns
    }
    return df.withColumns(null_columns) if null_columns else df


def find_all_null_columns(df: DataFrame) -> list[str]:
    """Return the names of columns that contain only nulls, using a single scan."""
    non_null_counts = df.selectExpr(
        *(f"count({quoted(name)})" for name in df.columns)
    ).first()
    return [name for name, count in zip(df.columns, non_null_counts) if count == 0]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Otherwise Spark coalesces partitions based on input size, without accounting for the larger output.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def evaluate_once(expr: Column) -> Column:
    """Force an expensive expression, such as text parsing, to be evaluated exactly once per row.

    Spark inlines an expression into each filter and join key that it pushes down, but it never
    pushes one through a generator.
    """
    return F.explode(F.array(expr))


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct once per row (see `evaluate_once`)."""
    return F.inline(F.array(struct_col))
