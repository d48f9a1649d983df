"""Jobs that compute statistical estimates from the game sheet without a trained model."""

from pyspark.sql import DataFrame, SparkSession

from windrun.models import metrics
from windrun.models.baseline import stadium_average_picks
from windrun.models.bootstrap import bootstrap_intervals
from windrun.models.calibration import calibrate
from windrun.models.effects import fit_team_and_stadium_effects
from windrun.plans.inputs import sheet_games
from windrun.sources.tables import read_table


def baseline_pick_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline forecast, which predicts each stadium's mean runs from prior seasons.

    Returns one row per segment with the same metrics as `runs_regressor_evaluate`.
    """
    picks = stadium_average_picks(sheet_games(spark, data_dir))
    return metrics.forecast_metrics(picks, ["segment"], "weight")


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stadium-average baseline's confusion matrix to show its bias over time.

    Returns counts of actual versus predicted Unders and Overs per segment and season.
    """
    picks = stadium_average_picks(sheet_games(spark, data_dir))
    return metrics.confusion_matrix(picks, ["segment", "season"], "weight")


def over_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether Over probabilities derived from the predicted margin over the line are overconfident.

    Returns, per segment, the best-fit logistic curve for the stadium-average forecast and the Brier scores
    of the fitted and fixed curves.
    """
    return calibrate(
        stadium_average_picks(sheet_games(spark, data_dir)), "segment", "weight"
    )


def team_park_run_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate park effects on run scoring from team offensive strength.

    Returns one row per team and per stadium with its mean runs per side, both observed and adjusted by a
    ridge regression on team and stadium.
    """
    return fit_team_and_stadium_effects(read_table(spark, data_dir, "game_sheet"))


def bootstrap_wind_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 95% bootstrap confidence intervals for the wind effect.

    Returns the mean differential and Over rate of decided games, with confidence bounds, per segment and
    wind category. Resampling is seeded.
    """
    is_decided_with_wind = "outcome IN ('Over', 'Under') AND wind_category IS NOT NULL"
    return bootstrap_intervals(
        sheet_games(spark, data_dir).filter(is_decided_with_wind),
        ["segment", "wind_category"],
    )
