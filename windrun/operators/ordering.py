"""Skew-resistant window functions that avoid sending all of a key's rows to one task.

`with_range_blocks` range-partitions the rows into blocks of roughly equal size, regardless of skew in keys or
times. Windows are evaluated per key and block. Only the block boundary rows are then brought together per key,
to carry over the aggregate of the preceding blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from windrun.operators.bounded import MAX_GROUPS, broadcast_bounded
from windrun.operators.columns import union_all


def with_range_blocks(table: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """Range-partition by `order` and add a block id column. There is at most one block per shuffle partition."""
    return table.repartitionByRange(*order).withColumn(name, F.spark_partition_id())


def with_previous(
    table: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
) -> DataFrame:
    """Add the value from the key's previous row, equivalent to `lag`."""
    ordered_window = Window.partitionBy(*keys, block).orderBy(*order)
    flagged_df = table.withColumns(
        {
            name: F.lag(value).over(ordered_window),
            "_opens": F.row_number().over(ordered_window) == 1,
            "_closes": _is_last_row(ordered_window),
        }
    )
    boundary_window = _boundary_window(keys, block, "_opens OR _closes").orderBy(*order)
    previous_value = F.when(
        F.col("_opens"), F.lag(value).over(boundary_window)
    ).otherwise(F.col(name))
    return flagged_df.withColumn(name, previous_value).drop("_opens", "_closes")


def with_running_total(
    table: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
) -> DataFrame:
    """Add the running total of a non-null value per key. Summing a literal 1 gives row numbers."""
    running_df = _add_block_running_aggregate(
        table, name, value, F.sum, keys, block, order
    )
    return running_df.withColumn(name, F.expr(f"{name} + coalesce(_carry, 0)")).drop(
        "_carry"
    )


def with_last_known(
    table: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
    where: str = "true",
) -> DataFrame:
    """Forward-fill the last non-null value per key, then filter the rows by `where`."""
    running_df = _add_block_running_aggregate(
        table,
        name,
        value,
        lambda col: F.last(col, ignorenulls=True),
        keys,
        block,
        order,
        where,
    )
    return (
        running_df.withColumn(name, F.coalesce(name, "_carry"))
        .drop("_carry")
        .filter(where)
    )


def number_rows(
    table: DataFrame, name: str, order: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number by `order`, per key or over the whole table."""
    blocked_df = with_range_blocks(table, "_range", [*keys, *order])
    return with_running_total(blocked_df, name, F.lit(1), keys, "_range", order).drop(
        "_range"
    )


def number_first_rows(
    table: DataFrame,
    name: str,
    keys: Sequence[str],
    time_col: str,
    tiebreak: str,
    max_rank: int,
) -> DataFrame:
    """Number each group's first `max_rank` rows by time. Later rows are kept with a null row number.

    Daily counts give the day on which a group reaches `max_rank`, and only rows up to that day are sorted.
    """
    keys = list(keys)
    dated_df = table.withColumn("_day", F.expr(f"CAST({time_col} AS date)"))
    cutoffs_df = (
        cumulative_counts(dated_df.filter("_day IS NOT NULL"), keys, "_day")
        .filter(f"_before < {max_rank}")
        .groupBy(*keys)
        .agg(F.expr("max(_day) AS _last_day"))
    )
    joined_df = dated_df.join(
        broadcast_bounded(cutoffs_df, MAX_GROUPS, "groups"), keys, "left"
    )
    ranked_df = number_rows(
        joined_df.filter("_day <= _last_day"), name, [time_col, tiebreak], keys
    )
    capped_df = ranked_df.withColumn(
        name, F.expr(f"IF({name} <= {max_rank}, {name}, NULL)")
    )
    unranked_df = joined_df.filter("(_day <= _last_day) IS NOT TRUE")
    return union_all([capped_df, unranked_df]).drop("_day", "_last_day")


def cumulative_counts(table: DataFrame, keys: list[str], bucket_col: str) -> DataFrame:
    """Count each group's rows per bucket (`count`), in preceding buckets (`_before`) and in total (`_all`)."""
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = {
        "_before": F.sum("count").over(running_window) - F.col("count"),
        "_all": F.sum("count").over(group_window),
    }
    return table.groupBy(*keys, bucket_col).count().withColumns(totals)


def sum_between(value: str, ordered_window: WindowSpec, low: int, high: int) -> Column:
    """Sum over a range frame (0 if empty). Uses prefix sums, as Spark recomputes a sliding frame for every row."""

    def prefix_sum(bound: int) -> Column:
        return F.coalesce(
            F.sum(value).over(
                ordered_window.rangeBetween(Window.unboundedPreceding, bound)
            ),
            F.lit(0),
        )

    return prefix_sum(high) - prefix_sum(low - 1)


def _add_block_running_aggregate(
    table: DataFrame,
    name: str,
    value: Column,
    agg_func: Callable[[Column], Column],
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
    where: str = "true",
) -> DataFrame:
    """Add the running aggregate within the block as `name`, and the aggregate of preceding blocks as `_carry`."""
    block_window = Window.partitionBy(*keys, block)
    ordered_window = block_window.orderBy(*order)
    running_agg = agg_func(value).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged_df = table.withColumns(
        {name: running_agg, "_closes": _is_last_row(ordered_window)}
    )

    boundary_window = _boundary_window(keys, block, "_closes").orderBy(block)
    preceding_agg = agg_func(F.col(name)).over(
        boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        flagged_df.filter(f"_closes OR ({where})")
        .withColumn("_carry", F.when(F.col("_closes"), preceding_agg))
        .withColumn("_carry", F.first("_carry", ignorenulls=True).over(block_window))
        .drop("_closes")
    )


def _is_last_row(ordered_window: WindowSpec) -> Column:
    return F.lead(F.lit(False), default=True).over(ordered_window)


def _boundary_window(keys: Sequence[str], block: str, is_boundary: str) -> WindowSpec:
    """Build a window that groups each key's boundary rows together and partitions all other rows by block."""
    return Window.partitionBy(*keys, F.expr(f"IF({is_boundary}, NULL, {block})"))
