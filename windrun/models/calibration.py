"""Logistic calibration from forecast margin to Over probability, fitted with Newton's method.

Each iteration runs one aggregation across all groups and collects six values per group. MLlib's logistic
regression cannot regularize the intercept, which is needed to keep the fit finite for single-class groups.
"""

from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windrun.functions.betting import over_probability
from windrun.operators.bounded import MAX_GROUPS, broadcast_rows, collect_bounded
from windrun.workspace import checkpoint

L2_PENALTY = 1.0
MAX_ITERATIONS = 200
# Newton's method converges quadratically, so only floating-point error remains after a step this small.
STEP_TOLERANCE = 1e-6


def calibrate(picks: DataFrame, group_col: str, weight_expr: str = "1L") -> DataFrame:
    """Fit a regularized `intercept` and `slope` per group, with Brier scores before and after calibration."""
    points = checkpoint(
        picks.filter("margin IS NOT NULL")
        .groupBy(group_col, "margin", "actual_over", "p_over")
        .agg(F.expr(f"sum({weight_expr}) AS weight"))
    )
    return (
        _apply_curves(points, group_col, _fit_logistic_curves(points, group_col))
        .groupBy(group_col, "intercept", "slope")
        .agg(
            F.expr("sum(weight) AS games"),
            F.expr(
                "sum(weight * pow(p_over - actual_over, 2)) / sum(weight) AS brier_fixed"
            ),
            F.expr(
                "sum(weight * pow(p - actual_over, 2)) / sum(weight) AS brier_fitted"
            ),
        )
        .select(group_col, "games", "intercept", "slope", "brier_fixed", "brier_fitted")
    )


def _fit_logistic_curves(points: DataFrame, group_col: str) -> dict[Any, np.ndarray]:
    """Fit logistic coefficients per group. A step that increases the loss is halved until it no longer does."""
    groups = collect_bounded(
        points.select(group_col).distinct(), MAX_GROUPS, "groups to calibrate"
    )
    candidates = {row[group_col]: np.zeros(2) for row in groups}
    accepted: dict[Any, tuple[np.ndarray, float]] = {}
    converged = {}
    for _ in range(MAX_ITERATIONS):
        if not candidates:
            return converged
        for stats in _compute_loss_and_derivatives(
            _apply_curves(points, group_col, candidates), group_col
        ):
            group = stats[group_col]
            coefs = candidates.pop(group)
            loss = stats.loss + L2_PENALTY * (coefs @ coefs) / 2
            prev_coefs, prev_loss = accepted.get(group, (coefs, np.inf))
            if loss > prev_loss and not np.isclose(loss, prev_loss, rtol=1e-10, atol=0):
                candidates[group] = (coefs + prev_coefs) / 2
                continue
            accepted[group] = coefs, loss
            hessian = np.array(
                [[stats.h0, stats.h1], [stats.h1, stats.h2]]
            ) + L2_PENALTY * np.eye(2)
            step = np.linalg.solve(
                hessian, np.array([stats.g0, stats.g1]) + L2_PENALTY * coefs
            )
            (converged if np.abs(step).max() < STEP_TOLERANCE else candidates)[
                group
            ] = (coefs - step)
    raise ArithmeticError(
        f"The calibration did not converge in {MAX_ITERATIONS} steps."
    )


def _apply_curves(
    points: DataFrame, group_col: str, coefs_by_group: Mapping[Any, np.ndarray]
) -> DataFrame:
    schema = (
        StructType([points.schema[group_col]])
        .add("intercept", "double")
        .add("slope", "double")
    )
    rows = [(group, *coefs.tolist()) for group, coefs in coefs_by_group.items()]
    return (
        points.join(broadcast_rows(points.sparkSession, rows, schema), group_col)
        .selectExpr("*", "intercept + slope * margin AS logit")
        .withColumn("p", over_probability("logit"))
    )


def _compute_loss_and_derivatives(predictions: DataFrame, group_col: str) -> list[Row]:
    terms = {
        "loss": "greatest(logit, 0) + log1p(exp(-abs(logit))) - actual_over * logit",
        **{
            f"g{power}": f"(p - actual_over) * pow(margin, {power})" for power in (0, 1)
        },
        **{f"h{power}": f"p * (1 - p) * pow(margin, {power})" for power in (0, 1, 2)},
    }
    agg_exprs = [
        F.expr(f"sum(weight * ({term})) AS {name}") for name, term in terms.items()
    ]
    return predictions.groupBy(group_col).agg(*agg_exprs).collect()
