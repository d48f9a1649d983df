"""Simple linear regression and correlation by group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_linear_regressions(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Regress `y` on `x` per group, returning `points`, `slope`, `intercept` and `correlation`.

    Rows where either value is null are ignored. A constant `x` gives null estimates, and a constant `y`
    gives a null correlation. Constant columns are detected by comparing min and max, because merging
    partial variances can leave floating-point error where the variance should be 0.
    """
    moments = (
        df.filter(f"{x} IS NOT NULL AND {y} IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS points"),
            F.expr(f"avg({x}) AS mean_x"),
            F.expr(f"avg({y}) AS mean_y"),
            F.expr(f"covar_pop({x}, {y}) AS covariance"),
            F.expr(f"IF(min({x}) < max({x}), var_pop({x}), NULL) AS variance_x"),
            F.expr(f"IF(min({y}) < max({y}), var_pop({y}), NULL) AS variance_y"),
        )
    )
    slope_expr = "try_divide(covariance, variance_x)"
    pearson_expr = "try_divide(covariance, sqrt(variance_x * variance_y))"
    return moments.selectExpr(
        *group_cols,
        "points",
        f"{slope_expr} AS slope",
        f"mean_y - {slope_expr} * mean_x AS intercept",
        f"IF(abs({pearson_expr}) > 1, signum({pearson_expr}), {pearson_expr}) AS correlation",
    )
