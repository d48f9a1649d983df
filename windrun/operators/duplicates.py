"""Duplicate detection on a subset of columns, using null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.functions.names import join_quoted_names, quoted
from windrun.operators.columns import repartition_for_fanout
from windrun.operators.joins import lookup_join
from windrun.operators.ordering import (
    number_rows,
    with_range_blocks,
    with_running_total,
)
from windrun.workspace import checkpoint, materialize

# Rows per tile in the self-join. Each join key pairs two tiles, so it yields at most TILE_ROWS ** 2 pairs.
TILE_ROWS = 256


def summarize_duplicate_groups(
    df: DataFrame, id_col: str, compare_cols: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return one row per duplicate group with its values, `group_id` (lowest row id) and `group_size`."""
    agg_exprs = {"group_id": f"min({id_col})", "group_size": "count(*)", **extra_aggs}
    agg_cols = [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
    return df.groupBy(*compare_cols).agg(*agg_cols).filter("group_size > 1")


def find_duplicate_rows(
    df: DataFrame, id_col: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return every row that has a duplicate, with its `group_id` and `group_size`."""
    values_expr = f"struct({join_quoted_names(compare_cols)}) AS _values"
    groups_df = summarize_duplicate_groups(df, id_col, compare_cols).selectExpr(
        values_expr, "group_id", "group_size"
    )
    lookup_df = materialize(groups_df, "duplicate-groups")
    return lookup_join(
        df.selectExpr("*", values_expr), lookup_df, ["_values"], "inner"
    ).drop("_values")


def number_members(duplicates_df: DataFrame, id_col: str) -> DataFrame:
    """Add a 1-based `member_no` in id order to `find_duplicate_rows` output. Large groups are numbered in blocks."""
    return number_rows(duplicates_df, "member_no", [id_col], ["group_id"])


def pair_with_first(duplicates_df: DataFrame, id_col: str) -> DataFrame:
    """Pair the first row (struct `a`) of each `find_duplicate_rows` group with each of its other rows (`b`)."""
    row_struct = f"struct({join_quoted_names(duplicates_df.columns)})"
    first_rows_df = duplicates_df.filter(f"{id_col} = group_id").selectExpr(
        "group_id", f"{row_struct} AS a"
    )
    other_rows_df = duplicates_df.filter(f"{id_col} != group_id").selectExpr(
        "group_id", f"{row_struct} AS b"
    )
    return lookup_join(other_rows_df, first_rows_df, ["group_id"], "inner").select(
        "a", "b"
    )


def enumerate_pairs(
    duplicates_df: DataFrame, id_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all pairs in each `find_duplicate_rows` group as structs `a` and `b`, with `pair_no` in id order.

    A group of k rows yields k(k-1)/2 pairs, so prefer group-level output for heavily duplicated data.
    Only the returned pairs are generated, large groups are distributed across tasks in tiles, and
    `pair_no` is derived from the row ranks, so the pairs themselves are never sorted.
    """
    blocked_df = with_range_blocks(duplicates_df, "_range", [id_col])
    ranked_df = with_running_total(
        blocked_df, "_rank", F.lit(1), ["group_id"], "_range", [id_col]
    )
    remaining_in_group = F.expr("group_size - _rank")
    pair_counts_df = with_running_total(
        ranked_df, "_pairs_so_far", remaining_in_group, [], "_range", [id_col]
    )
    checkpointed_df = checkpoint(pair_counts_df)

    row_struct = f"struct({join_quoted_names(duplicates_df.columns)})"
    tile = f"(_rank - 1) div {tile_rows}"
    last_tile = f"(group_size - 1) div {tile_rows}"
    left_df = checkpointed_df.selectExpr(
        "group_id",
        f"{tile} AS _tile_a",
        f"explode(sequence({tile}, {last_tile})) AS _tile_b",
        f"{row_struct} AS a",
        "_rank AS _rank_a",
        "_pairs_so_far - group_size AS _offset",
    )
    right_df = checkpointed_df.selectExpr(
        "group_id",
        f"explode(sequence(0, {tile})) AS _tile_a",
        f"{tile} AS _tile_b",
        f"{row_struct} AS b",
        "_rank AS _rank_b",
    )
    join_keys = ["group_id", "_tile_a", "_tile_b"]
    # Repartition both sides: Spark may broadcast either one, and the other then determines the parallelism.
    pairs_df = (
        repartition_for_fanout(left_df, *join_keys)
        .join(repartition_for_fanout(right_df, *join_keys), join_keys)
        .filter("_rank_a < _rank_b")
    )
    return pairs_df.selectExpr("a", "b", "_offset + _rank_b AS pair_no")


def unpivot_pairs(pairs_df: DataFrame, compare_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one row per pair and compared numeric column, with `feature_no`, `feature` and both values."""
    stack_args = ", ".join(
        f"{feature_no}, '{name}', double(a.{quoted(name)}), double(b.{quoted(name)})"
        for feature_no, name in enumerate(compare_cols, start=1)
    )
    return pairs_df.selectExpr(
        "*",
        f"stack({len(compare_cols)}, {stack_args}) AS (feature_no, feature, value_a, value_b)",
    )
