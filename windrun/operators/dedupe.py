"""Deduplication by key.

These operators are aggregations, so partial (map-side) aggregation means a hot key shuffles only one row
per task. Select the required columns first, since every column of the retained row is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrun.functions.names import join_quoted_names


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def keep_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the full last row per key by `order`, plus any `extra_aggs`. Nulls sort first."""
    return _deduplicate("max_by", df, keys, order, extra_aggs)


def keep_earliest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the full first row per key by `order`, plus any `extra_aggs`. Nulls sort first."""
    return _deduplicate("min_by", df, keys, order, extra_aggs)


def require_unique(df: DataFrame, key: str) -> None:
    """Raise `DuplicateKeyError` if any value of `key` occurs more than once."""
    duplicate = df.groupBy(key).count().filter("count > 1").first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"{key} {duplicate[key]!r} occurs {duplicate['count']} times"
        )


def _deduplicate(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    non_key_cols = join_quoted_names(name for name in df.columns if name not in keys)
    row_agg = F.expr(
        f"{agg_func}(struct({non_key_cols}), struct({join_quoted_names(order)})) AS _kept"
    )
    return (
        df.groupBy(*keys)
        .agg(row_agg, *extra_aggs)
        .selectExpr("* EXCEPT (_kept)", "_kept.*")
    )
