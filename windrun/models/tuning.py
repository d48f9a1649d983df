"""Per-segment tuning of tree hyperparameters on a validation set held out from the training games."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.models.forest import (
    MODEL_INPUT_COLUMNS,
    Forest,
    TreeParams,
    fit_pick_encodings,
)
from windrun.operators.bounded import MAX_GROUPS, collect_bounded
from windrun.operators.splits import SEED, stratified_split
from windrun.parallel import map_concurrently, run_concurrently
from windrun.workspace import materialize

VALIDATION_FRACTION = 0.2
TRIALS_SCHEMA = (
    "segment string, max_depth int, min_leaf int, fit_games bigint, validation_games bigint, "
    "fit_brier double, validation_brier double, is_best boolean, test_brier double"
)


class Trial(NamedTuple):
    """One row of `TRIALS_SCHEMA`. Only a segment's best trial is refitted and has a test score."""

    segment: str
    max_depth: int
    min_leaf: int
    fit_games: int
    validation_games: int
    fit_brier: float
    validation_brier: float
    is_best: bool = False
    test_brier: float | None = None


def tune_forests(
    games: DataFrame, shapes: Sequence[TreeParams]
) -> tuple[list[Trial], dict[str, Forest]]:
    """Evaluate each parameter set in `shapes` and refit each segment's best on all its training games.

    `games` needs a `split` column. Ties go to the simpler trees. Segments without validation or test games are skipped.
    """
    spark = games.sparkSession
    split_df = _with_validation_split(games)
    counts_df = (
        split_df.groupBy("segment")
        .pivot("part", ["fit", "validation", "test"])
        .count()
        .dropna()
    )
    counts = {
        row.segment: row for row in collect_bounded(counts_df, MAX_GROUPS, "segments")
    }
    fit_encodings, train_encodings = run_concurrently(
        spark,
        lambda: fit_pick_encodings(split_df.filter("part = 'fit'"), "segment"),
        lambda: fit_pick_encodings(split_df.filter("part != 'test'"), "segment"),
    )

    def filter_games(segment: str, *parts: str) -> DataFrame:
        return split_df.filter(
            (F.col("segment") == segment) & F.col("part").isin(*parts)
        )

    def run_trials(segment: str) -> dict[TreeParams, Trial]:
        split_sizes = counts[segment]
        candidates = Forest.fit_shapes(
            filter_games(segment, "fit"),
            split_sizes.fit,
            fit_encodings[segment],
            shapes,
        )

        def evaluate(params: TreeParams) -> Trial:
            scores = _brier_scores(
                candidates[params], filter_games(segment, "fit", "validation")
            )
            return Trial(
                segment,
                *params,
                split_sizes.fit,
                split_sizes.validation,
                scores["fit"],
                scores["validation"]
            )

        return map_concurrently(spark, evaluate, shapes)

    # Process segments sequentially so that only one segment's candidate models are in memory.
    trials = {
        (segment, params): trial
        for segment in sorted(counts)
        for params, trial in run_trials(segment).items()
    }

    def refit(segment: str) -> Forest:
        simplest_first = sorted(
            shapes, key=lambda params: (params.max_depth, -params.min_leaf)
        )
        best_params = min(
            simplest_first, key=lambda params: trials[segment, params].validation_brier
        )
        train_count = counts[segment].fit + counts[segment].validation
        forest = Forest.fit(
            filter_games(segment, "fit", "validation"),
            train_count,
            train_encodings[segment],
            best_params,
        )
        test_brier = _brier_scores(forest, filter_games(segment, "test"))["test"]
        trials[segment, best_params] = trials[segment, best_params]._replace(
            is_best=True, test_brier=test_brier
        )
        return forest

    forests = map_concurrently(spark, refit, sorted(counts))
    return list(trials.values()), forests


def _with_validation_split(games: DataFrame) -> DataFrame:
    """Assign each game a `part`: `fit`, `validation` or `test`."""
    # Salt the id: the train/test split already sampled on the raw id, leaving only high values in the training set.
    train_df = games.filter("split = 'train'").selectExpr(
        "* EXCEPT (split)", "concat('validation ', event_id) AS draw_id"
    )
    split_df = stratified_split(
        train_df, "draw_id", ["segment"], VALIDATION_FRACTION, SEED, round_down=True
    )
    tuning_df = split_df.selectExpr(
        "segment",
        *MODEL_INPUT_COLUMNS,
        "IF(split = 'test', 'validation', 'fit') AS part"
    )
    test_df = games.filter("split = 'test'").selectExpr(
        "segment", *MODEL_INPUT_COLUMNS, "split AS part"
    )
    return materialize(tuning_df.unionByName(test_df), "tuning-parts")


def _brier_scores(forest: Forest, df: DataFrame) -> dict[str, float]:
    """Compute the Brier score per `part`, rounded so that summation order cannot break ties between forests."""
    return dict(
        forest.score(df)
        .groupBy("part")
        .agg(F.expr("round(avg(pow(p_over - label, 2)), 12)"))
        .collect()
    )
