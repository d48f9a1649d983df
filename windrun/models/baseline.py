"""Baseline forecast that predicts each stadium's mean runs over prior seasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrun.models.metrics import picks_against_line
from windrun.workspace import checkpoint


def stadium_average_picks(games: DataFrame) -> DataFrame:
    """Return baseline forecasts and picks. Each row aggregates `weight` games with the same result and line.

    Games at a stadium with no prior seasons have no forecast and are dropped.
    """
    season_keys = ["stadium_id", "season"]
    with_season = games.withColumn("season", F.expr("year(commence_time)"))
    grouped = with_season.groupBy("segment", *season_keys, "total_runs", "total_line")
    game_counts = checkpoint(grouped.agg(F.expr("count(*) AS weight")))
    season_totals = game_counts.groupBy(*season_keys).agg(
        F.expr("sum(weight * total_runs) AS runs"), F.expr("sum(weight) AS games")
    )
    prior_seasons = (
        Window.partitionBy("stadium_id")
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_mean = F.sum("runs").over(prior_seasons) / F.sum("games").over(prior_seasons)
    forecasts = season_totals.select(*season_keys, prior_mean.alias("predicted_runs"))
    with_forecast = game_counts.join(
        forecasts.filter("predicted_runs IS NOT NULL"), season_keys
    )
    # Round so that mathematically equal margins tie despite floating-point error.
    return picks_against_line(
        with_forecast, margin="round(predicted_runs - total_line, 9)"
    )
