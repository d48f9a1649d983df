"""Regression and Over/Under classification metrics for total runs forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrun.functions.betting import over_probability
from windrun.operators.columns import union_all
from windrun.operators.ordering import with_range_blocks

# Confusion matrix cells, with Over as the positive class.
CONFUSION_CELLS = {
    "tp": "actual_over = 1 AND predicted_over = 1",
    "fp": "actual_over = 0 AND predicted_over = 1",
    "fn": "actual_over = 1 AND predicted_over = 0",
    "tn": "actual_over = 0 AND predicted_over = 0",
}


def picks_against_line(
    forecasts: DataFrame, margin: str = "predicted_runs - total_line"
) -> DataFrame:
    """Add `margin`, `actual_over`, `predicted_over` and `p_over`; all are null when the line is missing.

    Over means strictly above the line, so a push counts as Under.
    """
    return forecasts.withColumn("margin", F.expr(margin)).withColumns(
        {
            "actual_over": F.expr("int(total_runs > total_line)"),
            "predicted_over": F.expr("int(margin > 0)"),
            "p_over": over_probability("margin"),
        }
    )


def forecast_metrics(
    picks: DataFrame, keys: Sequence[str] = (), weight: str = "1L", **extra_aggs: str
) -> DataFrame:
    """Compute regression, classification and probability metrics per key from `picks_against_line` output.

    Each row represents `weight` games. Count ratios with a zero denominator are 0. `extra_aggs` holds
    additional SQL aggregates.
    """

    def weighted_count(condition: str) -> str:
        return f"coalesce(sum({weight}) FILTER (WHERE {condition}), 0)"

    def weighted_mean(expr: str) -> str:
        return f"try_divide(sum({weight} * {expr}), {weighted_count(expr + ' IS NOT NULL')})"

    metrics = {
        "games": weighted_count("true"),
        "mse": weighted_mean("pow(predicted_runs - total_runs, 2)"),
        "mae": weighted_mean("abs(predicted_runs - total_runs)"),
        "lined_games": weighted_count("total_line IS NOT NULL"),
        **{
            cell: weighted_count(condition)
            for cell, condition in CONFUSION_CELLS.items()
        },
        "mean_p_over": weighted_mean("p_over"),
        "brier": weighted_mean("pow(p_over - actual_over, 2)"),
        **extra_aggs,
    }
    totals = picks.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    auc_df = roc_auc(picks, "margin", "actual_over", keys, weight)
    # Union and aggregate instead of joining, so this also works without a join key.
    merge_aggs = [F.expr(f"max({name}) AS {name}") for name in (*metrics, "roc_auc")]
    return (
        union_all([totals, auc_df])
        .groupBy(*keys)
        .agg(*merge_aggs)
        .selectExpr(
            "* EXCEPT (mean_p_over, brier, roc_auc)",
            "coalesce(try_divide(tp + tn, lined_games), 0) AS accuracy",
            "coalesce(try_divide(tp, tp + fp), 0) AS over_precision",
            "coalesce(try_divide(tp, tp + fn), 0) AS over_recall",
            "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
            "mean_p_over",
            "brier",
            "roc_auc",
        )
    )


def roc_auc(
    df: DataFrame, score: str, label: str, keys: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """Compute the exact ROC AUC per key, counting ties as half. It is null unless both classes are present.

    AUC is the fraction of (positive, negative) pairs that the score ranks correctly. Pairs are counted from
    cumulative sums, so they are never materialized and no window partition holds more than one block of scores.
    """
    per_score = (
        df.filter(f"{label} IS NOT NULL")
        .groupBy(*keys, F.expr(f"{score} AS position"))
        .agg(
            F.expr(f"double(sum({weight} * {label})) AS positives"),
            F.expr(f"double(sum({weight} * (1 - {label}))) AS negatives"),
        )
        .selectExpr("*", "positives * negatives / 2 AS wins")
    )
    score_blocks = with_range_blocks(per_score, "block", [*keys, "position"])
    per_block = _merge_auc_partials(score_blocks, [*keys, "block"]).withColumnRenamed(
        "block", "position"
    )
    return _merge_auc_partials(per_block, keys).selectExpr(
        *keys, "try_divide(wins, positives * negatives) AS roc_auc"
    )


def _merge_auc_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial AUC counts per key. Each positive also outranks the negatives in all lower-scoring partials."""
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials.withColumn("beaten", F.sum("negatives").over(preceding_rows))
        .groupBy(*keys)
        .agg(
            F.expr("sum(wins + positives * coalesce(beaten, 0)) AS wins"),
            F.expr("sum(positives) AS positives"),
            F.expr("sum(negatives) AS negatives"),
        )
    )


def confusion_matrix(
    picks: DataFrame, keys: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """Build a confusion matrix per key, with actual outcomes as rows and picks as columns."""
    counts = [
        F.expr(f"sum(IF({condition}, {weight}, 0)) AS {cell}")
        for cell, condition in CONFUSION_CELLS.items()
    ]
    cells = picks.filter("actual_over IS NOT NULL").groupBy(*keys).agg(*counts)
    return cells.selectExpr(
        *keys,
        "stack(2, 'Under', tn, fp, 'Over', fn, tp) AS (actual, picked_under, picked_over)",
    )
