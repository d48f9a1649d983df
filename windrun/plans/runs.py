"""Jobs that build features for, train and evaluate the total runs models.

`max_depth`, `min_leaf` and `step` are the gradient-boosted tree hyperparameters. `test_share` is the fraction of
games held out for testing.
"""

from dataclasses import asdict

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.models import metrics
from windrun.models.boosting import (
    DEFAULT_BOOSTING_PARAMS,
    BoostingParams,
    RunsModel,
    train_runs_model,
)
from windrun.models.encoding import Encoding, fit_standardized
from windrun.models.features import (
    RUNS_CATEGORIES,
    RUNS_NUMERIC,
    RUNS_TEST_FRACTION,
    build_runs_features,
)
from windrun.models.form import PARK_LOOKBACK_DAYS, RECENT_GAMES, with_pregame_form
from windrun.models.network import RunsNetwork, train_network
from windrun.operators.columns import union_all
from windrun.operators.splits import random_split
from windrun.parallel import map_concurrently, run_concurrently
from windrun.plans.inputs import sheet_games
from windrun.sources import files
from windrun.sources.output import JobOutput
from windrun.sources.schemas import ODDS_COLUMNS, SETTLEMENT_COLUMNS
from windrun.sources.tables import read_tables
from windrun.workspace import cached, materialize

BET_COLUMNS = (*ODDS_COLUMNS, *SETTLEMENT_COLUMNS)
NORMALIZED_NUMERIC = (
    *RUNS_NUMERIC,
    "total_runs",
    "total_line",
    "over_odds",
    "under_odds",
    "over_payout",
    "under_payout",
    "differential",
)
ENCODING_FILENAME = "runs_encoding.json"


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs model's features for each usable game, before imputation and scaling.

    Month, weekday, wind and field orientation are encoded as sine and cosine components, so that similar angles
    have similar values.
    """
    return build_runs_features(sheet_games(spark, data_dir)).select(
        "event_id",
        *RUNS_NUMERIC,
        "stadium_id",
        "is_indoor",
        "precip_flag",
        "total_runs",
    )


def pregame_form_features(
    spark: SparkSession,
    data_dir: str,
    *,
    recent_games: int = RECENT_GAMES,
    park_days: int = PARK_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute the same point-in-time form features for historical and upcoming games.

    Returns one row per game in the game sheet and the upcoming slate, with each team's scoring, Over rate and rest
    over its last `recent_games` games, and the stadium's scoring over the last `park_days` days. Only results from
    earlier days are used, to prevent data leakage.
    """
    sheet, slate = read_tables(spark, data_dir, "game_sheet", "upcoming_games")
    game_columns = ("commence_time", "home_team", "away_team", "stadium_id")
    historical = sheet.selectExpr(
        "'sheet' AS origin", "event_id AS row_id", *game_columns
    )
    upcoming = slate.selectExpr(
        "'slate' AS origin", "string(slate_row) AS row_id", *game_columns
    )
    return with_pregame_form(
        historical.unionByName(upcoming), sheet, recent_games, park_days
    ).drop(*game_columns)


def regression_feature_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_share: float = RUNS_TEST_FRACTION,
    with_differential: bool = False,
) -> DataFrame:
    """Write the runs model's imputed, scaled and encoded `train` and `test` tables, split 80/20 by default.

    Medians, means and standard deviations are fitted on the training rows and saved alongside the tables. Only the
    test table includes the odds. The differential leaks the target, so it is excluded from the features unless
    `with_differential` is set.
    """
    games, encoding = _split_and_fit_encoding(
        spark, data_dir, test_share, with_differential
    )
    written = _write_split(
        games, encoding, JobOutput(spark, output_dir, "regression_feature_split")
    )
    features = (*encoding.fills, encoding.stored_indicators())
    return written.select("event_id", "split", *features, "total_runs", *BET_COLUMNS)


def normalized_game_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a standardized table of all usable games for exploration in other tools.

    Every numeric column, including runs and odds, is median-imputed and standardized. Writes
    `normalized_games` with one-hot encoded categorical columns.
    """
    output = JobOutput(spark, output_dir, "normalized_game_table")
    games = build_runs_features(sheet_games(spark, data_dir)).fillna(
        {"sportbook": "nan"}
    )
    encoding = fit_standardized(
        games, NORMALIZED_NUMERIC, sorted([*RUNS_CATEGORIES, "sportbook"])
    )
    base_columns = ("event_id", *NORMALIZED_NUMERIC, "outcome")
    normalized = encoding.scale(games).select(
        *base_columns, *encoding.indicator_columns()
    )
    written = output.write(
        output.measure(normalized, rows="count(*)"), "normalized_games"
    )
    output.report(features=len(encoding.feature_names), encoding=asdict(encoding))
    return written.select(*base_columns, encoding.stored_indicators())


def runs_regressor_evaluate(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    *,
    split_dir: str | None = None,
    test_share: float = RUNS_TEST_FRACTION,
    max_depth: int = DEFAULT_BOOSTING_PARAMS.max_depth,
    min_leaf: int = DEFAULT_BOOSTING_PARAMS.min_leaf,
    step: float = DEFAULT_BOOSTING_PARAMS.step,
) -> DataFrame:
    """Train and save the runs model, then evaluate its predictions and picks on the test set.

    Returns one row with the model's error metrics, the error of a baseline that predicts the training mean, and
    metrics for its picks against the line. `split_dir` is the output of `regression_feature_split`; if omitted,
    the split is written first.
    """
    output = JobOutput(spark, model_dir, "runs_regressor_evaluate")
    train, test, encoding = _load_or_create_split(
        output, data_dir, split_dir, test_share
    )
    model = train_runs_model(train, encoding, BoostingParams(max_depth, min_leaf, step))
    model.save(spark, output.folder)

    test_metrics = _evaluate_forecasts(model, model.predict(test), train.count())
    measured = output.measure(
        test_metrics, test_games_without_line="sum(test_games - lined_games)"
    )
    written = output.write(measured, "runs_metrics")
    output.report(trees_grown=len(model.curve))
    return written


def runs_network_train(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    *,
    split_dir: str | None = None,
    test_share: float = RUNS_TEST_FRACTION,
) -> DataFrame:
    """Train, evaluate and save a 64-32-16-1 neural network for total runs, and return its weights for external use.

    Returns one row per layer and input, each with the network's error metrics. To apply the weights, impute each
    numeric feature with `input_median`, subtract `input_mean` and divide by `input_divisor`. All layers except the
    last use a ReLU activation. The run report contains the learning curve and the same metrics as
    `runs_regressor_evaluate`. `split_dir` also works as it does in that job.
    """
    output = JobOutput(spark, model_dir, "runs_network_train")
    train, test, encoding = _load_or_create_split(
        output, data_dir, split_dir, test_share
    )
    network = train_network(train, encoding)
    predictions = materialize(
        network.predict(test).select("total_runs", "total_line", "predicted_runs"),
        "forecasts",
    )
    all_predictions = union_all([network.predict(train), predictions])
    test_metrics, (all_mse,), _ = run_concurrently(
        spark,
        _evaluate_forecasts(network, predictions, train.count()).first,
        all_predictions.selectExpr("avg(pow(predicted_runs - total_runs, 2))").first,
        lambda: network.save(spark, output.folder),
    )
    output.report(
        rounds=[
            dict(zip(("train_mse", "validation_mse"), losses))
            for losses in network.curve
        ],
        test_games_without_line=test_metrics.test_games - test_metrics.lined_games,
        **test_metrics.asDict(),
    )
    mse_values = {
        "all_mse": all_mse,
        "test_mse": test_metrics.mse,
        "baseline_mse": test_metrics.baseline_mse,
    }
    mse_columns = {name: F.lit(mse).cast("double") for name, mse in mse_values.items()}
    return network.weights_table(spark).withColumns(
        {"games": F.lit(test_metrics.games).cast("bigint"), **mse_columns}
    )


def runs_regressor_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    *,
    test_share: float = RUNS_TEST_FRACTION,
) -> DataFrame:
    """Predict total runs for every game in the game sheet using the saved runs model.

    Games with a line also get a pick and an Over probability. `split` identifies the games eligible for
    training. If `model_dir` has no saved model, one is trained and saved first.
    """
    model = (model_dir and RunsModel.load(spark, model_dir)) or _train_and_save(
        spark, data_dir, model_dir, test_share
    )
    vectors = model.encoding.vectorize(_split_games(spark, data_dir, test_share))
    return metrics.picks_against_line(model.predict(vectors)).select(
        "event_id",
        "split",
        "total_runs",
        "total_line",
        "predicted_runs",
        "actual_over",
        "predicted_over",
        "p_over",
    )


def regressor_early_stopping(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    *,
    test_share: float = RUNS_TEST_FRACTION,
    max_depth: int = DEFAULT_BOOSTING_PARAMS.max_depth,
    min_leaf: int = DEFAULT_BOOSTING_PARAMS.min_leaf,
    step: float = DEFAULT_BOOSTING_PARAMS.step,
) -> DataFrame:
    """Train and save the runs model, and return its learning curve.

    Returns one row per tree, up to 100. Training stops early once five consecutive trees fail to reduce the
    validation error. The model is saved as of the iteration marked `is_best`.
    """
    model = _train_and_save(
        spark,
        data_dir,
        model_dir,
        test_share,
        BoostingParams(max_depth, min_leaf, step),
    )
    return model.curve_table(spark)


def _split_games(spark: SparkSession, data_dir: str, test_share: float) -> DataFrame:
    return random_split(
        build_runs_features(sheet_games(spark, data_dir)), "event_id", test_share
    )


def _split_and_fit_encoding(
    spark: SparkSession,
    data_dir: str,
    test_share: float,
    with_differential: bool = False,
) -> tuple[DataFrame, Encoding]:
    games = _split_games(spark, data_dir, test_share)
    numeric_columns = (
        (*RUNS_NUMERIC, "differential") if with_differential else RUNS_NUMERIC
    )
    return games, fit_standardized(
        games, numeric_columns, RUNS_CATEGORIES, fit_on="split = 'train'"
    )


def _write_split(games: DataFrame, encoding: Encoding, output: JobOutput) -> DataFrame:
    """Encode the games once, write the train and test tables, and return their union with a `split` column."""
    output_columns = [
        "event_id",
        *encoding.fills,
        *encoding.indicator_columns(),
        "total_runs",
    ]
    required_columns = [
        "event_id",
        "split",
        *encoding.fills,
        *RUNS_CATEGORIES,
        "total_runs",
        *BET_COLUMNS,
    ]

    def write_split_table(part: str) -> DataFrame:
        bet_columns = BET_COLUMNS if part == "test" else ()
        split_df = encoded.filter(f"split = '{part}'").select(
            *output_columns, *bet_columns
        )
        written = output.write(
            output.measure(split_df, **{f"{part}_rows": "count(*)"}), part
        )
        return written.selectExpr("*", f"'{part}' AS split")

    with cached(encoding.scale(games).select(*required_columns)) as encoded:
        splits = map_concurrently(output.spark, write_split_table, ("train", "test"))
    files.write_note(output.spark, output.path(ENCODING_FILENAME), asdict(encoding))
    output.report(features=len(encoding.feature_names))
    return union_all(splits.values())


def _load_or_create_split(
    output: JobOutput, data_dir: str, split_dir: str | None, test_share: float
) -> tuple[DataFrame, DataFrame, Encoding]:
    """Load the train and test tables and their encoding, writing them first if `split_dir` is None."""
    spark = output.spark
    if split_dir is None:
        split_dir = output.folder
        split_output = JobOutput(spark, split_dir, "regression_feature_split")
        _write_split(
            *_split_and_fit_encoding(spark, data_dir, test_share), split_output
        )
    train, test = (_read_split(spark, split_dir, part) for part in ("train", "test"))
    return (
        train,
        test,
        Encoding(**files.read_json_metadata(spark, f"{split_dir}/{ENCODING_FILENAME}")),
    )


def _evaluate_forecasts(
    model: RunsModel | RunsNetwork, predictions: DataFrame, train_rows: int
) -> DataFrame:
    return metrics.forecast_metrics(
        metrics.picks_against_line(predictions),
        baseline_mse=f"avg(pow(total_runs - {model.train_mean!r}D, 2))",
    ).selectExpr(
        f"games + {train_rows} AS games",
        "games AS test_games",
        "mse",
        "mae",
        "baseline_mse",
        "* EXCEPT (games, mse, mae, baseline_mse, mean_p_over)",
    )


def _read_split(spark: SparkSession, split_dir: str, part: str) -> DataFrame:
    """Read one split and assemble all columns except the ID, target and bet columns into a `features` vector."""
    split_df = spark.read.parquet(f"{split_dir}/{part}")
    feature_columns = [
        name
        for name in split_df.columns
        if name not in ("event_id", "total_runs", *BET_COLUMNS)
    ]
    return (
        VectorAssembler(inputCols=feature_columns, outputCol="features")
        .transform(split_df)
        .drop(*feature_columns)
    )


def _train_and_save(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    test_share: float,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> RunsModel:
    games, encoding = _split_and_fit_encoding(spark, data_dir, test_share)
    model = train_runs_model(
        encoding.vectorize(games.filter("split = 'train'")), encoding, boosting
    )
    model.save(spark, JobOutput(spark, model_dir, "runs_model").folder)
    return model
