"""Skew-resistant joins, and the time-based joins that Spark lacks.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. A lookup
side that was just aggregated by the join key does not, so hot keys are salted here instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrun.functions.names import join_quoted_names
from windrun.operators.bloom import apply_bloom_filter
from windrun.operators.bounded import is_small
from windrun.operators.columns import union_all
from windrun.operators.dedupe import keep_latest
from windrun.operators.ordering import with_last_known, with_range_blocks
from windrun.workspace import checkpoint

# A key gets one salt per ROWS_PER_SALT rows, up to MAX_SALTS.
ROWS_PER_SALT = 20_000
MAX_SALTS = 4096
# Caps the broadcast list of hot keys. Any key beyond the cap has less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_CELLS = 2_000_000


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one join from a fact table to a lookup table, handling key skew.

    Uses a plain join if the fact table fits in one task or is streaming (its keys cannot be counted up front).
    Otherwise broadcasts the lookup table if a count confirms it is small, and falls back to `salted_join`.
    """
    unsalted_lookup_df = _prepare_unsalted_lookup(fact_df, lookup_df)
    if unsalted_lookup_df is None:
        return salted_join(fact_df, lookup_df, keys, how, fact_keys=fact_keys)
    return fact_df.join(unsalted_lookup_df, list(keys), how)


def lookup_where(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], condition: str
) -> DataFrame:
    """Perform a left `lookup_join` in which only fact rows that satisfy `condition` can match."""
    flagged_fact_df = fact_df.selectExpr("*", f"{condition} AS _wanted")
    flagged_lookup_df = lookup_df.selectExpr("*", "true AS _wanted")
    return lookup_join(
        flagged_fact_df, flagged_lookup_df, [*keys, "_wanted"]
    ).selectExpr(
        *fact_df.columns, *(name for name in lookup_df.columns if name not in keys)
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int | None = None,
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join that salts hot keys and replicates only those keys' lookup rows.

    Hot keys are detected by scanning the key columns of `fact_df`. If it is expensive to compute, pass
    its source table as `fact_keys`. Fact rows with a null key never match and are always salted.
    """
    keys = list(keys)
    num_salts = F.expr(
        f"least(ceil(count(*) / {rows_per_salt or ROWS_PER_SALT}), {MAX_SALTS}) AS _salts"
    )
    salt_counts_df = (
        (fact_df if fact_keys is None else fact_keys)
        .groupBy(*keys)
        .agg(num_salts)
        .filter("_salts > 1")
    )
    hot_keys_df = F.broadcast(
        salt_counts_df.orderBy(F.desc("_salts"), *keys).limit(MAX_HOT_KEYS)
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    # Salt by input partition id: it separates even identical rows and is stable across task retries.
    salted_fact_df = fact_df.join(hot_keys_df, keys, "left").selectExpr(
        "* EXCEPT (_salts)",
        f"spark_partition_id() % IF({has_null_key}, {MAX_SALTS}, coalesce(_salts, 1)) AS _salt",
    )
    salted_lookup_df = lookup_df.join(hot_keys_df, keys, "left").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_fact_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_keys: int | None = None
) -> DataFrame:
    """Filter by `keys_df` before a shuffle, using a broadcast semi join if the keys fit, else a Bloom filter.

    This is only an optimization. False positives may remain, so the caller must still join on the keys.
    """
    return _apply_key_prefilter(df, keys_df, max_keys or MAX_BROADCAST_KEYS)[0]


def reduce_for_keys(
    df: DataFrame, keys_df: DataFrame, reduce_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Prefilter as in `prefilter_by_keys`, reduce to a few rows per key, then drop any false positives."""
    filtered_df, recheck_keys_df = _apply_key_prefilter(df, keys_df, MAX_BROADCAST_KEYS)
    reduced_df = reduce_func(filtered_df)
    return (
        reduced_df
        if recheck_keys_df is None
        else reduced_df.join(recheck_keys_df, recheck_keys_df.columns, "left_semi")
    )


def get_latest_as_of(
    versions: DataFrame,
    cutoffs_df: DataFrame,
    time: str,
    tiebreak: str,
    payload: Column,
) -> DataFrame:
    """Return the key, `time`, `tiebreak` and `payload` of each key's latest version at or before its cutoff.

    `cutoffs_df` has two columns: a unique key and a cutoff time. With one time per key, this needs fewer
    shuffles than `as_of_join`. The payload is computed as late as possible, but before any shuffle.
    """
    key, cutoff_col = cutoffs_df.columns
    output_cols = [key, time, tiebreak, payload]
    within_cutoff = f"{time} <= {cutoff_col}"
    if (
        unsalted_lookup_df := _prepare_unsalted_lookup(versions, cutoffs_df)
    ) is not None:
        candidates_df = (
            versions.join(unsalted_lookup_df, key)
            .filter(within_cutoff)
            .select(*output_cols)
        )
    else:
        candidates_df = salted_join(
            versions.select(*output_cols), cutoffs_df, [key], "inner"
        ).filter(within_cutoff)
    return keep_latest(candidates_df.drop(cutoff_col), [key], [time, tiebreak])


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tiebreak: str,
) -> DataFrame:
    """Join each left row to its key's latest right row at or before its time. Unmatched rows get nulls.

    Ties go to the highest `tiebreak`. Both sides may have many rows per key: they are unioned into one
    timeline and processed in blocks, avoiding a many-to-many join. The right side is pruned first: rows whose
    key is not in `left` or that follow the key's latest left time are dropped, and rows before its earliest
    left time are reduced to the most recent one. `left` is scanned three times.
    """
    time_bounds_df = left.groupBy(*keys).agg(
        F.min(left_time).alias("_earliest"), F.max(left_time).alias("_latest")
    )
    pruned_df = lookup_join(right, time_bounds_df, keys, "inner").filter(
        f"{right_time} <= _latest"
    )
    candidates_df = pruned_df.selectExpr(
        *keys,
        f"greatest({right_time}, _earliest) AS {left_time}",
        _payload_struct_sql(right, keys),
    )
    latest_row_expr = f"max_by(_row, struct(_row.{right_time}, _row.{tiebreak})) FILTER (WHERE _row IS NOT NULL)"
    timeline_df = _build_timeline(
        left, candidates_df, [*keys, left_time], latest_row_expr
    )
    blocked_df = with_range_blocks(timeline_df, "_block", [*keys, left_time])
    matches_df = with_last_known(
        blocked_df, "_match", F.col("_row"), keys, "_block", [left_time], "_asked"
    )
    return _join_matches(left, matches_df, [*keys, left_time])


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tiebreak: str,
) -> DataFrame:
    """Join each left row to its key's right row that is nearest in time. Unmatched rows get nulls.

    Ties go to the lowest `tiebreak`. A single task processes all of a key's distinct times, so the keys
    should include a date. `left` is scanned twice.
    """
    candidates_df = right.selectExpr(
        *keys, f"{right_time} AS {left_time}", _payload_struct_sql(right, keys)
    )
    timeline_df = _build_timeline(
        left, candidates_df, [*keys, left_time], f"min_by(_row, _row.{tiebreak})"
    )
    running_window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    neighbours = {
        "_before": F.last("_row", ignorenulls=True).over(
            running_window.orderBy(left_time)
        ),
        "_after": F.last("_row", ignorenulls=True).over(
            running_window.orderBy(F.desc(left_time))
        ),
    }
    before_sort_key, after_sort_key = (
        f"named_struct('gap', abs({side}.{right_time} - {left_time}), 'tie', {side}.{tiebreak})"
        for side in neighbours
    )
    nearest_expr = f"IF(_before IS NULL OR _after IS NOT NULL AND {after_sort_key} < {before_sort_key}, _after, _before)"
    matches_df = (
        timeline_df.withColumns(neighbours)
        .filter("_asked")
        .withColumn("_match", F.expr(nearest_expr))
    )
    return _join_matches(left, matches_df, [*keys, left_time])


def _apply_key_prefilter(
    df: DataFrame, keys_df: DataFrame, max_keys: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the filtered DataFrame and, if false positives may remain, the distinct keys to recheck against."""
    distinct_keys_df = checkpoint(keys_df.distinct())
    if (key_count := distinct_keys_df.count()) > max_keys:
        return apply_bloom_filter(df, distinct_keys_df, key_count), distinct_keys_df
    return (
        df.join(F.broadcast(distinct_keys_df), distinct_keys_df.columns, "left_semi"),
        None,
    )


def _prepare_unsalted_lookup(
    fact_df: DataFrame, lookup_df: DataFrame
) -> DataFrame | None:
    """Prepare the lookup table for an unsalted join, or return None if that join could suffer from skew.

    Spark's size estimate ignores compression and exploded arrays, so it is confirmed by a count before broadcasting.
    """
    if fact_df.isStreaming or is_small(fact_df):
        return lookup_df
    if not is_small(lookup_df):
        return None
    checkpointed_df = checkpoint(lookup_df)
    return (
        F.broadcast(checkpointed_df)
        if checkpointed_df.count() * len(checkpointed_df.columns) <= MAX_BROADCAST_CELLS
        else None
    )


def _payload_struct_sql(right: DataFrame, keys: Sequence[str]) -> str:
    return f"struct({join_quoted_names(name for name in right.columns if name not in keys)}) AS _row"


def _build_timeline(
    left: DataFrame, candidates_df: DataFrame, timeline_keys: list[str], winner: str
) -> DataFrame:
    """Return one row per key and time: the `_row` selected by `winner`, and `_asked` if `left` has a row there."""
    left_times_df = left.selectExpr(*timeline_keys, "true AS _asked")
    return (
        union_all([candidates_df, left_times_df])
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in timeline_keys))
        .groupBy(*timeline_keys)
        .agg(F.expr(f"{winner} AS _row"), F.expr("count(_asked) > 0 AS _asked"))
    )


def _join_matches(
    left: DataFrame, matches_df: DataFrame, timeline_keys: list[str]
) -> DataFrame:
    joined_df = lookup_join(
        left, matches_df.select(*timeline_keys, "_match"), timeline_keys
    )
    return joined_df.selectExpr("* EXCEPT (_match)", "_match.*")
