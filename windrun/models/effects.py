"""Ridge regression of runs on team and stadium effects.

Games are first aggregated by team and stadium. The number of teams grows with the number of leagues, so team
data stays distributed: given the stadium effects, each team's effect depends only on its own aggregates. This
leaves one equation per stadium, solved by preconditioned conjugate gradients. The matrix is never materialized:
each iteration computes a matrix-vector product in one pass over the teams.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.operators.bounded import broadcast_rows, collect_bounded
from windrun.workspace import checkpoint

L2_PENALTY = 10.0
# The stadium count does not grow with the number of games. This caps broadcast vector size; exceeding it is an error.
MAX_STADIUMS = 1_000_000
# The solver stops when the residual has shrunk by this factor.
TOLERANCE = 1e-13


def fit_team_and_stadium_effects(
    games: DataFrame, penalty: float = L2_PENALTY
) -> DataFrame:
    """Return mean runs per side per game for each team and stadium, both raw and adjusted for the other factor."""
    unpivot_expr = (
        "stack(2, home_team, home_score, away_team, away_score) AS (team, runs)"
    )
    totals = checkpoint(
        games.selectExpr("stadium_id AS stadium", unpivot_expr)
        .groupBy("team", "stadium")
        .agg(F.expr("count(*) AS size"), F.expr("sum(runs) AS runs"))
    )
    global_mean = (
        totals.selectExpr("try_divide(sum(runs), sum(size))").first()[0] or 0.0
    )
    aggregates = totals.withColumn(
        "excess", F.col("runs") - F.col("size") * global_mean
    )
    teams = _fit_conditional_effects(
        aggregates,
        "team",
        _solve_stadium_effects(aggregates, penalty),
        "stadium",
        penalty,
    )
    stadiums = _fit_conditional_effects(aggregates, "stadium", teams, "team", penalty)

    def format_effects(effects: DataFrame, factor: str) -> DataFrame:
        return effects.selectExpr(
            f"'{factor}' AS kind",
            f"string({factor}) AS subject",
            "observations",
            "raw_mean",
            f"{global_mean!r}D + effect AS adjusted_mean",
        )

    return format_effects(teams, "team").unionByName(
        format_effects(stadiums, "stadium")
    )


def _fit_conditional_effects(
    aggregates: DataFrame,
    factor: str,
    other_effects: DataFrame,
    other_factor: str,
    penalty: float,
) -> DataFrame:
    """Fit the effects of `factor` while holding the effects of `other_factor` fixed."""
    return (
        aggregates.join(other_effects.select(other_factor, "effect"), other_factor)
        .groupBy(factor)
        .agg(
            F.expr(f"sum(excess - size * effect) / (sum(size) + {penalty}D) AS effect"),
            F.expr("sum(size) AS observations"),
            F.expr("sum(runs) / sum(size) AS raw_mean"),
        )
    )


def _solve_stadium_effects(aggregates: DataFrame, penalty: float) -> DataFrame:
    """Eliminate the team effects from the normal equations and solve the reduced system for the stadium effects."""
    spark = aggregates.sparkSession
    per_stadium = aggregates.groupBy("stadium").agg(
        F.expr("sum(size) AS size"), F.expr("sum(excess) AS excess")
    )
    totals = collect_bounded(per_stadium, MAX_STADIUMS, "stadiums")
    stadium_indices = [(row.stadium, index) for index, row in enumerate(totals)]
    # Each team's array has at most one entry per stadium, so the MAX_STADIUMS check above bounds its size.
    teams = checkpoint(
        aggregates.join(
            broadcast_rows(spark, stadium_indices, "stadium long, place int"), "stadium"
        )
        .groupBy("team")
        .agg(
            F.expr("collect_list(struct(place, size)) AS visits"),
            F.expr(f"sum(size) + {penalty}D AS weight"),
            F.expr("sum(excess) AS excess"),
        )
        .drop("team")
    )
    agg_exprs = (
        F.expr("sum(size * excess / weight) AS excess"),
        F.expr("sum(size / weight * size) AS diagonal"),
    )
    visits = teams.selectExpr("inline(visits)", "weight", "excess")
    team_corrections = (
        visits.groupBy("place").agg(*agg_exprs).toArrow().sort_by("place")
    )
    weights = np.array([row.size + penalty for row in totals])
    effects = conjugate_gradients(
        lambda vector: weights * vector - _absorbed_stadium_effects(teams, vector),
        np.array([row.excess for row in totals])
        - team_corrections["excess"].to_numpy(),
        weights - team_corrections["diagonal"].to_numpy(),
    )
    rows = [(row.stadium, effect) for row, effect in zip(totals, effects.tolist())]
    return broadcast_rows(spark, rows, "stadium long, effect double")


def _absorbed_stadium_effects(teams: DataFrame, vector: np.ndarray) -> np.ndarray:
    """Compute the part of the stadium effects in `vector` absorbed by the team effects, summed per stadium."""
    vector_bc = teams.sparkSession.sparkContext.broadcast(vector)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(vector_bc.value))
        for batch in batches:
            stadium_indices, sizes = (
                field.to_numpy() for field in batch["visits"].flatten().flatten()
            )
            team_indices = batch["visits"].value_parent_indices().to_numpy()
            absorbed = (
                np.bincount(team_indices, sizes * vector_bc.value[stadium_indices])
                / batch["weight"].to_numpy()
            )
            sums += np.bincount(
                stadium_indices, sizes * absorbed[team_indices], len(sums)
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(sums), "amount": sums[sums != 0]}
        )

    indices, sums = (
        teams.mapInArrow(sum_partition, "place long, amount double")
        .groupBy("place")
        .sum("amount")
        .toArrow()
    )
    vector_bc.unpersist()
    return np.bincount(indices.to_numpy(), sums.to_numpy(), len(vector))


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system from matrix-vector products, using a Jacobi (diagonal) preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    while error > TOLERANCE**2 * initial_error:
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return solution
