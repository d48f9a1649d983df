"""Exact quantiles without sorting the values or collecting a whole group in one task.

Spark's `percentile` buffers all distinct values of a group in memory. This module uses iterative histogram
refinement instead: each pass counts the values per bin, and the next subdivides only the bins that contain
a target rank. A pass is one scan with a small aggregation and narrows the search by a factor of 2,048, so
two passes are typical and six is the maximum.
"""

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from windrun.functions.names import quoted
from windrun.operators.bounded import broadcast_rows, collect_bounded

BINS_PER_PASS = 2048
MAX_TARGET_RANKS = 1_000_000

SeriesKey = tuple[Any, str]
"""Identifies a series by its group key and column name."""


class _ValueRange(NamedTuple):
    """A range [`low`, `high`] containing `size` of a series' `total` values, preceded by `below` smaller values."""

    group: Any
    name: str
    total: int
    below: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank within this range, or None if the bounds do not determine it."""
        if rank == self.below or self.low == self.high:
            return self.low
        return self.high if rank == self.below + self.size - 1 else None


class Summary(NamedTuple):
    """Summary statistics for a series: quantiles, valid and missing counts, mean and sum of squared deviations."""

    quantiles: list[float]
    total: int
    missing: int
    mean: float
    squares: float
    constant: bool


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    group_col: str | None = None,
) -> dict[SeriesKey, list[float]]:
    """Compute exact quantiles per group and column, interpolating linearly between ranks.

    Nulls and NaNs are ignored, and series with no valid values are omitted. Without `group_col`, all rows
    form a single group whose key is None.
    """
    return {
        key: summary.quantiles
        for key, summary in summarize(df, columns, probabilities, group_col).items()
    }


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    group_col: str | None = None,
) -> dict[SeriesKey, Summary]:
    """Compute the same quantiles as `exact_quantiles`, plus the moments aggregated during the first pass."""
    stack_args = ", ".join(
        f"'{name}', nanvl(CAST({quoted(name)} AS double), NULL)" for name in columns
    )
    values = df.selectExpr(
        f"{group_col or 'CAST(NULL AS int)'} AS group",
        f"stack({len(columns)}, {stack_args}) AS (name, value)",
    )

    initial_bins = _collect_target_bins(
        _with_moments(_placed(_build_initial_bins(values))),
        probabilities,
        [*_ValueRange._fields, *Summary._fields[2:]],
    )
    moments = {
        (row.group, row.name): [row[name] for name in Summary._fields[1:]]
        for row in initial_bins
    }
    value_ranges = [
        _ValueRange(*row[: len(_ValueRange._fields)]) for row in initial_bins
    ]
    positions = {
        (value_range.group, value_range.name): [
            p * (value_range.total - 1) for p in probabilities
        ]
        for value_range in value_ranges
    }
    values_by_rank: dict[SeriesKey, dict[int, float | None]] = {
        key: {} for key in positions
    }
    while value_ranges:
        unresolved_ranges = []
        for value_range in value_ranges:
            key = value_range.group, value_range.name
            target_ranks = {
                round_fn(position)
                for position in positions[key]
                for round_fn in (math.floor, math.ceil)
            }
            target_values = {
                rank: value_range.value_at(rank)
                for rank in target_ranks
                if 0 <= rank - value_range.below < value_range.size
            }
            values_by_rank[key].update(target_values)
            if None in target_values.values():
                unresolved_ranges.append(value_range)
        refined_bins = (
            _collect_target_bins(
                _placed(_refine_bins(values, unresolved_ranges)),
                probabilities,
                _ValueRange._fields,
            )
            if unresolved_ranges
            else []
        )
        value_ranges = [_ValueRange(*row) for row in refined_bins]
    return {
        key: Summary(
            [
                _interpolate(values_by_rank[key], position)
                for position in positions[key]
            ],
            *moments[key],
        )
        for key in positions
    }


def _build_initial_bins(values: DataFrame) -> DataFrame:
    """Assign values to logarithmic bins, each 1.6% wide, so the value range need not be known in advance."""
    # The logarithm of a double is above -745, so adding 746 keeps negative values' bins below 0.
    bin_expr = "IF(value = 0, 0, signum(value) * rint(64 * (ln(abs(value)) + 746)))"
    return values.selectExpr(
        "*", "bigint(NULL) AS total", "0L AS below", f"{bin_expr} AS bin"
    )


def _refine_bins(values: DataFrame, value_ranges: list[_ValueRange]) -> DataFrame:
    """Split each range into equal-width bins, or one bin per distinct value if it has few enough values."""
    group_type = values.schema["group"].dataType.simpleString()
    schema = f"of_group {group_type}, of_name string, total long, below long, size long, low double, high double"
    values_in_range = values.join(
        broadcast_rows(values.sparkSession, value_ranges, schema),
        F.expr("group <=> of_group AND name = of_name AND value BETWEEN low AND high"),
    )
    bin_expr = f"rint({BINS_PER_PASS} * ((value - low) / (high - low)))"
    return values_in_range.selectExpr(
        "*", f"IF(size <= {BINS_PER_PASS}, value, {bin_expr}) AS bin"
    )


def _placed(binned_values: DataFrame) -> DataFrame:
    """Compute per-bin statistics and the cumulative count of values below each bin."""
    parent_keys = ["group", "name", "total", "below"]
    bin_stats = binned_values.groupBy(*parent_keys, "bin").agg(
        F.expr("count(value) AS size"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("count(*) AS bin_rows"),
        F.expr("avg(value) AS bin_mean"),
        F.expr("var_pop(value) AS bin_variance"),
    )
    parent_window = Window.partitionBy(*parent_keys)
    # Repartition by series so that `_with_moments` needs no additional shuffle.
    return bin_stats.repartition("group", "name").withColumns(
        {
            "total": F.coalesce("total", F.sum("size").over(parent_window)),
            "below": F.expr("below - size")
            + F.sum("size").over(parent_window.orderBy("bin")),
        }
    )


def _with_moments(bins: DataFrame) -> DataFrame:
    series_window = "OVER (PARTITION BY group, name)"
    return bins.selectExpr(
        "*",
        f"sum(bin_rows - size) {series_window} AS missing",
        f"try_divide(sum(size * bin_mean) {series_window}, total) AS mean",
        f"min(low) {series_window} = max(high) {series_window} AS constant",
    ).selectExpr(
        "*",
        f"sum(size * (bin_variance + pow(bin_mean - mean, 2))) {series_window} AS squares",
    )


def _collect_target_bins(
    bins: DataFrame, probabilities: Sequence[float], columns: Sequence[str]
) -> list[Row]:
    """Collect only the bins that contain a rank adjacent to a requested quantile position."""
    positions = [f"{p}D * (total - 1)" for p in probabilities]
    contains_target = " OR ".join(
        f"({position} > below - 1 AND {position} < below + size)"
        for position in positions
    )
    return collect_bounded(
        bins.filter(f"size > 0 AND ({contains_target})").select(*columns),
        MAX_TARGET_RANKS,
        "wanted ranks",
    )


def _interpolate(values_by_rank: dict[int, float], position: float) -> float:
    lower = values_by_rank[math.floor(position)]
    upper = values_by_rank[math.ceil(position)]
    return (
        lower
        if lower == upper
        else lower + (upper - lower) * (position - math.floor(position))
    )
