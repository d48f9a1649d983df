"""Bootstrap confidence intervals for each group's mean differential and Over rate.

Uses the Poisson bootstrap (Hanley and MacGibbon, "Creating non-parametric bootstrap samples
using Poisson frequencies", 2006): each resample gives every game an independent Poisson(1) weight.
Games with the same differential are pre-aggregated and sampled with a single Poisson(count) draw,
so the cost of resampling does not grow with the number of games.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.operators.splits import SEED

# A resample can be empty (37% of the time for a single game). This still leaves over 1,000 non-empty ones.
RESAMPLES = 2000
CI_QUANTILES = {"low": 0.025, "high": 0.975}


def bootstrap_intervals(
    games: DataFrame,
    keys: Sequence[str],
    num_resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute the exact mean `differential` and Over rate per key, with 95% confidence intervals."""

    @F.pandas_udf("array<long>")
    def sample_weights(sizes: pd.Series, seeds: pd.Series) -> pd.Series:
        """Sample each bucket's Poisson weight for every resample. Index 0 holds the observed count."""
        return pd.Series(
            [
                np.append(
                    size,
                    np.random.default_rng(bucket_seed).poisson(size, num_resamples),
                )
                for size, bucket_seed in zip(sizes, seeds)
            ]
        )

    buckets = games.groupBy(*keys, "differential").agg(F.expr("count(*) AS size"))
    bucket_seed = F.expr(
        f"shiftrightunsigned(xxhash64({seed}, {', '.join(keys)}, differential), 1)"
    )
    exploded_weights = F.posexplode(sample_weights("size", bucket_seed)).alias(
        "resample", "taken"
    )
    # Clamp to [min, max] so floating-point error cannot push the mean of identical values out of range.
    mean_expr = "least(greatest(sum(taken * differential) / sum(taken), min(differential)), max(differential))"
    resample_stats = (
        buckets.select(*keys, "differential", exploded_weights)
        .where("taken > 0")
        .groupBy(*keys, "resample")
        .agg(
            F.expr("sum(taken) AS games"),
            F.expr(f"{mean_expr} AS diff"),
            F.expr("sum(IF(differential > 0, taken, 0)) / sum(taken) AS rate"),
        )
    )
    agg_exprs = ["max(games) FILTER (WHERE resample = 0) AS games"]
    for metric, alias in (("diff", "diff_mean"), ("rate", "over_rate")):
        agg_exprs.append(f"max({metric}) FILTER (WHERE resample = 0) AS {alias}")
        agg_exprs += [
            f"percentile({metric}, {quantile}D) FILTER (WHERE resample > 0) AS {metric}_{bound}"
            for bound, quantile in CI_QUANTILES.items()
        ]
    return resample_stats.groupBy(*keys).agg(*map(F.expr, agg_exprs))
