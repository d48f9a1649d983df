"""Deterministic sampling and train/test splits, based on a seeded row ID hash and independent of file layout."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrun.operators.bounded import MAX_GROUPS, broadcast_bounded
from windrun.operators.ordering import cumulative_counts, number_rows

SEED = 42


def is_sampled(id_col: str, fraction: float, seed: int = SEED) -> Column:
    """Return a boolean column that is true for approximately `fraction` of the IDs."""
    return F.expr(
        f"shiftrightunsigned(xxhash64({seed}, {id_col}), 11) < {fraction}D * pow(2, 53)"
    )


def random_split(
    df: DataFrame, id_col: str, test_fraction: float, seed: int = SEED
) -> DataFrame:
    """Add a `split` column: `test` for approximately `test_fraction` of the rows, otherwise `train`."""
    is_test = is_sampled(id_col, test_fraction, seed)
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def stratified_split(
    df: DataFrame,
    id_col: str,
    strata: Sequence[str],
    test_fraction: float,
    seed: int = SEED,
    round_down: bool = False,
) -> DataFrame:
    """Add a `split` column that assigns exactly `test_fraction` of each stratum to `test`.

    The test size is rounded half up, or floored if `round_down` is set. Also adds `stratum_rows` and
    `stratum_test_rows`.

    The rows with the lowest hashes form the test set. To find the cutoff, rows are counted in 4,096 hash
    buckets and only the bucket containing each stratum's cutoff is sorted. The full input is never shuffled.
    """
    strata = list(strata)
    hash_expr = f"xxhash64({seed}, {id_col})"
    hashed_rows = df.selectExpr(
        "*",
        f"struct({hash_expr}, {id_col}) AS _draw",
        f"shiftright({hash_expr}, 52) AS _slice",
    )
    fraction = Fraction(str(test_fraction))
    test_size_numerator = f"(2 * _all * {fraction.numerator} + {0 if round_down else fraction.denominator})"
    buckets = cumulative_counts(hashed_rows, strata, "_slice").selectExpr(
        "*",
        "_all AS stratum_rows",
        f"{test_size_numerator} div {2 * fraction.denominator} AS stratum_test_rows",
    )
    # A stratum with no test rows keeps its first bucket so that the joins below do not drop it.
    cutoff_rank = "greatest(stratum_test_rows, 1) - _before"
    cutoff_buckets = buckets.filter(f"{cutoff_rank} BETWEEN 1 AND count")
    cutoff_candidates = hashed_rows.join(
        broadcast_bounded(cutoff_buckets, MAX_GROUPS, "strata"), [*strata, "_slice"]
    )
    cutoffs = (
        number_rows(cutoff_candidates, "_place", ["_draw"], strata)
        .filter(f"_place = {cutoff_rank}")
        .selectExpr(*strata, "stratum_rows", "stratum_test_rows", "_draw AS _last_draw")
    )
    split_expr = (
        "IF(stratum_test_rows > 0 AND _draw <= _last_draw, 'test', 'train') AS split"
    )
    return hashed_rows.join(
        broadcast_bounded(cutoffs, MAX_GROUPS, "strata"), strata
    ).selectExpr("* EXCEPT (_draw, _slice, _last_draw)", split_expr)
