"""Feature, training and scoring jobs for the per-segment Over/Under random forests.

`removed` lists additional numeric or indicator features to exclude. `max_depth` and `min_leaf` are
tree hyperparameters, and `test_share` is the fraction of games held out for testing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.models import features, forest, tuning
from windrun.models.encoding import Encoding, empty_encoding, fit_levels
from windrun.models.features import PICK_CATEGORIES, PICK_NUMERIC, PICK_TEST_FRACTION
from windrun.models.forest import DEFAULT_TREE_PARAMS, TreeParams
from windrun.operators import splits
from windrun.operators.bounded import (
    MAX_GROUPS,
    broadcast_bounded,
    collect_bounded,
    create_local_table,
)
from windrun.operators.columns import union_all
from windrun.plans.chain import game_table_build
from windrun.plans.inputs import sheet_games
from windrun.sources.output import JobOutput
from windrun.sources.schemas import INPUT_SCHEMAS
from windrun.sources.tables import read_table, read_tables
from windrun.stages.events import FIRST_SEASON
from windrun.stages.odds import ODDS_HISTORY_START
from windrun.stages.venues import SEGMENTS
from windrun.workspace import materialize

PICK_COLUMNS = ("slate_row", "event_id", "segment", "p_over", "pick")
_SLATE_COLUMNS = (
    *INPUT_SCHEMAS["upcoming_games"],
    "stadium_name",
    "segment",
    "wind_category",
)


def classifier_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    removed: Sequence[str] = (),
) -> DataFrame:
    """Return the encoded model features for labelled games.

    One row per game that went Over or Under, with nulls imputed from the segment's medians and active
    indicators listed by name. The run report includes each segment's ordered feature list.
    """
    games = _load_labelled_games(spark, data_dir)
    encodings = forest.fit_pick_encodings(games, "segment", removed)
    JobOutput(spark, output_dir, "classifier_features").report(
        features={
            segment: encoding.feature_names for segment, encoding in encodings.items()
        }
    )
    numeric_columns = [name for name in PICK_NUMERIC if name not in removed]
    return _encode(games, encodings).select(
        "event_id", "segment", "label", *numeric_columns, "indicators"
    )


def align_upcoming_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align upcoming games with the `classifier_features` feature set for use by an external model.

    Category levels unseen in training set no indicator. Null numeric features are filled with 0 and
    counted in `zero_filled`.
    """
    levels = fit_levels(
        _load_labelled_games(spark, data_dir), PICK_CATEGORIES, "segment"
    )
    encodings = {
        segment: replace(
            empty_encoding(PICK_NUMERIC), levels=segment_levels
        ).without_first_levels()
        for segment, segment_levels in levels.items()
    }
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in PICK_NUMERIC))
    slate = features.build_slate_features(
        *read_tables(spark, data_dir, "upcoming_games", "stadiums")
    )
    aligned = _encode(slate.withColumn("zero_filled", null_count), encodings)
    return aligned.select(
        "slate_row", "segment", *PICK_NUMERIC, "indicators", "zero_filled"
    )


def stratified_split(
    spark: SparkSession, data_dir: str, *, test_share: float = PICK_TEST_FRACTION
) -> DataFrame:
    """Split games into train and test sets, stratified by segment and label.

    Holds out 10% by default. Sampling is seeded and depends only on the event ids.
    """
    return _split_games(_load_labelled_games(spark, data_dir), test_share).selectExpr(
        "event_id",
        "segment",
        "label",
        "split",
        "stratum_rows AS stratum_games",
        "stratum_test_rows AS stratum_test_games",
    )


def forest_train_evaluate(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    *,
    removed: Sequence[str] = (),
    test_share: float = PICK_TEST_FRACTION,
    max_depth: int = DEFAULT_TREE_PARAMS.max_depth,
    min_leaf: int = DEFAULT_TREE_PARAMS.min_leaf,
) -> DataFrame:
    """Train and save one Over/Under forest per segment, and evaluate it on held-out games.

    Medians and category levels are also fitted on the training set. Returns one row per segment with accuracy,
    Brier score and a majority-class baseline. The run report ranks the features by importance.
    """
    games = _materialize_split_games(_load_labelled_games(spark, data_dir), test_share)
    output = JobOutput(spark, model_dir, "forest_train_evaluate")
    forests = _train_and_save(games, output, removed, TreeParams(max_depth, min_leaf))
    return forest.evaluate_picks(
        forest.score_games(games, forests, "segment"), "segment"
    ).select(
        "segment",
        "train_games",
        "test_games",
        "majority_label",
        "baseline_accuracy",
        "train_accuracy",
        "test_accuracy",
        "brier",
        "mean_p_over",
    )


def forest_tuning(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    *,
    max_depths: Sequence[int] = (3, 6, 12),
    min_leaves: Sequence[int] = (1, 50),
    test_share: float = PICK_TEST_FRACTION,
) -> DataFrame:
    """Grid-search tree depth and leaf size, and save the best forest for each segment.

    Returns one row per segment and combination, with training and validation Brier scores. Validation uses 20% of
    the training games. Only the best model, refitted on all training games, is evaluated on the test set.
    """
    param_grid = [
        TreeParams(*params) for params in dict.fromkeys(product(max_depths, min_leaves))
    ]
    trials, forests = tuning.tune_forests(
        _materialize_split_games(_load_labelled_games(spark, data_dir), test_share),
        param_grid,
    )
    output = JobOutput(spark, model_dir, "forest_tuning")
    forest.save_forests(spark, forests, output.folder)
    output.report(
        chosen={segment: model.shape._asdict() for segment, model in forests.items()}
    )
    return create_local_table(spark, trials, tuning.TRIALS_SCHEMA)


def feeds_to_pick_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_season: int = FIRST_SEASON,
    end_date: date | None = None,
    odds_cutoff: datetime = ODDS_HISTORY_START,
    test_share: float = PICK_TEST_FRACTION,
) -> DataFrame:
    """Run the end-to-end pipeline from raw feeds to a pick for every upcoming game.

    Builds `game_table` through `end_date` (default: today in UTC), trains and saves the forests on its labelled
    games, and writes the scored slate to `pick_sheet`. `history_games` is the segment's labelled game count.
    The run report includes each forest's test metrics and the number of events outside the backfill window.
    """
    output = JobOutput(spark, output_dir, "feeds_to_pick_sheet")
    backfill_window = {
        "first_season": first_season,
        "end_date": end_date or datetime.now(UTC).date(),
    }
    game_table = game_table_build(
        spark, data_dir, output.folder, **backfill_window, odds_cutoff=odds_cutoff
    )
    games = _materialize_split_games(
        features.build_labelled_games(game_table), test_share
    )
    forests = _train_and_save(games, output)
    evaluation = forest.evaluate_picks(
        forest.score_games(games, forests, "segment"), "segment"
    )
    metrics = evaluation.select(
        "segment", "baseline_accuracy", "test_accuracy", "brier"
    )
    metric_rows = collect_bounded(metrics, MAX_GROUPS, "forests")

    segment_counts = broadcast_bounded(
        games.groupBy("segment").count(), MAX_GROUPS, "segments"
    )
    picks = _score_upcoming_games(
        read_table(spark, data_dir, "upcoming_games"), data_dir, forests
    ).join(segment_counts, "segment", "left")
    sheet = picks.selectExpr(
        *_SLATE_COLUMNS, "coalesce(count, 0) AS history_games", "p_over", "pick"
    )
    written = output.write(sheet, "pick_sheet")
    outside_window_count = JobOutput(
        spark, output.folder, "game_table_build"
    ).last_report()["events_outside_window"]
    output.report(
        events_outside_window=outside_window_count,
        forests=[row.asDict() for row in metric_rows],
    )
    return written


def forest_score_upcoming(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict Over or Under for every upcoming game using its segment's saved forest.

    Nulls are imputed with the saved medians, so a game's pick does not depend on the rest of the slate. If
    `model_dir` has no forests yet, they are trained and saved first. Writes `scored_slate`, including the teams,
    start time and line for each pick, to `output_dir`, falling back to the model directory.
    """
    forests = load_or_train_forests(spark, data_dir, model_dir)
    scored = _score_upcoming_games(
        read_table(spark, data_dir, "upcoming_games"), data_dir, forests
    )
    output = JobOutput(spark, output_dir or model_dir, "forest_score_upcoming")
    return output.write(
        scored.select(*_SLATE_COLUMNS, "p_over", "pick"), "scored_slate"
    ).select(*PICK_COLUMNS)


def forest_feature_importances(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the feature importances of each segment's forest.

    One row per feature, ranked by its share of the impurity reduction. If `model_dir` has no saved
    forests, new ones are trained but not saved.
    """
    forests = forest.load_forests(spark, model_dir) if model_dir else None
    if forests is None:
        forests = forest.train_forests(
            _materialize_split_games(_load_labelled_games(spark, data_dir)), "segment"
        )
    return forest.build_importance_table(spark, forests)


def walk_forward_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    removed: Sequence[str] = (),
    max_depth: int = DEFAULT_TREE_PARAMS.max_depth,
    min_leaf: int = DEFAULT_TREE_PARAMS.min_leaf,
) -> DataFrame:
    """Run a walk-forward backtest, training only on earlier seasons to avoid look-ahead bias.

    Returns one row per segment and season after the first, with accuracy and the profit from staking 100 on
    every pick.
    """
    columns = ("segment", "commence_time", "under_odds", *forest.MODEL_INPUT_COLUMNS)
    games = materialize(
        _load_labelled_games(spark, data_dir).select(*columns), "labelled"
    )
    folds = forest.walk_forward_folds(games)
    forests = forest.train_forests(
        folds, "fold", removed, TreeParams(max_depth, min_leaf)
    )
    scored = forest.score_games(folds, forests, "fold")
    return forest.evaluate_picks(scored, "segment", "season").selectExpr(
        "segment",
        "season",
        "train_games",
        "test_games",
        "baseline_accuracy",
        "test_accuracy AS accuracy",
        "brier",
        "bets",
        "profit",
    )


def load_or_train_forests(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> dict[str, forest.Forest]:
    """Load the forests from the model directory, training and saving them first if none exist."""
    output = JobOutput(spark, model_dir, "forest_train_evaluate")
    forests = forest.load_forests(spark, output.folder)
    if forests is None:
        _train_and_save(
            _materialize_split_games(_load_labelled_games(spark, data_dir)), output
        )
        forests = forest.load_forests(spark, output.folder)
    return forests


def score_slate(
    slate: DataFrame, data_dir: str, forests: Mapping[str, forest.Forest]
) -> DataFrame:
    """Return picks for a batch or streaming DataFrame of upcoming games."""
    return _score_upcoming_games(slate, data_dir, forests).select(*PICK_COLUMNS)


def _score_upcoming_games(
    slate: DataFrame, data_dir: str, forests: Mapping[str, forest.Forest]
) -> DataFrame:
    games = features.build_slate_features(
        slate, read_table(slate.sparkSession, data_dir, "stadiums")
    )
    return forest.score_games(games, forests, "segment")


def _load_labelled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_labelled_games(sheet_games(spark, data_dir))


def _split_games(games: DataFrame, test_share: float) -> DataFrame:
    return splits.stratified_split(games, "event_id", ["segment", "label"], test_share)


def _materialize_split_games(
    labelled_games: DataFrame, test_share: float = PICK_TEST_FRACTION
) -> DataFrame:
    """Materialize the train/test split so repeated fitting and scoring passes do not recompute it."""
    games = _split_games(labelled_games, test_share)
    return materialize(
        games.select("segment", "split", "under_odds", *forest.MODEL_INPUT_COLUMNS),
        "split",
    )


def _train_and_save(
    games: DataFrame,
    output: JobOutput,
    removed: Sequence[str] = (),
    tree_params: TreeParams = DEFAULT_TREE_PARAMS,
) -> dict[str, forest.Forest]:
    forests = forest.train_forests(games, "segment", removed, tree_params)
    forest.save_forests(output.spark, forests, output.folder)
    output.report(
        importances={
            segment: dict(model.ranked_importances())
            for segment, model in forests.items()
        }
    )
    return forests


def _encode(games: DataFrame, encodings: Mapping[str, Encoding]) -> DataFrame:
    """Apply each segment's encoding to its rows, using an empty encoding if none was fitted."""
    default_encoding = empty_encoding(PICK_NUMERIC)
    return union_all(
        encodings.get(segment, default_encoding).apply(
            games.filter(f"segment = '{segment}'")
        )
        for segment in SEGMENTS
    )
