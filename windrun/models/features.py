"""Feature definitions for the runs and pick models. Scores, line and differential are never used as features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.functions.times import calendar_cycles
from windrun.functions.weather import is_wet
from windrun.functions.wind import bearing_components, wind_across
from windrun.sources.schemas import WEATHER_COLUMNS
from windrun.stages.venues import ROOFED, locate
from windrun.stages.weather import classify_wind

# The runs model predicts a game's total runs.
RUNS_TEST_FRACTION = 0.2
RUNS_NUMERIC = (
    *(
        column
        for column in WEATHER_COLUMNS
        if column not in ("wind_speed_mph", "wind_dir")
    ),
    "wind_vector",
    "wind_parallel",
    "wind_cross",
    "month_sin",
    "month_cos",
    "dow_sin",
    "dow_cos",
    "batt_x",
    "batt_y",
)
RUNS_CATEGORIES = ("is_indoor", "precip_flag", "stadium_id")

# The pick model, one per segment, predicts Over or Under.
PICK_TEST_FRACTION = 0.1
PICK_NUMERIC = (
    "latitude",
    "over_odds",
    *(column for column in WEATHER_COLUMNS if column != "wind_dir"),
    "wind_vector",
    "wind_head",
    "wind_cross",
)
PICK_CATEGORIES = ("sportbook", "stadium_name", "wind_category")


def build_runs_features(games: DataFrame) -> DataFrame:
    """Add the runs model's wind, calendar and orientation features to finalized games."""
    crosswind = wind_across(
        "wind_speed_mph", "wind_dir", "compass_bearing", from_left=True
    )
    return games.withColumns(
        {
            "wind_parallel": F.col("wind_vector"),
            "wind_cross": crosswind,
            **calendar_cycles("commence_time"),
            **bearing_components("compass_bearing"),
            "is_indoor": F.expr(f"int(segment = '{ROOFED}')"),
            "precip_flag": is_wet("precipitation").cast("int"),
        }
    )


def build_pick_features(games: DataFrame) -> DataFrame:
    """Add the pick model's wind features to games whose wind is already classified."""
    crosswind = wind_across("wind_speed_mph", "wind_dir", "compass_bearing")
    return games.withColumns(
        {"wind_head": F.col("wind_vector"), "wind_cross": crosswind}
    )


def build_labelled_games(games: DataFrame) -> DataFrame:
    """Filter finalized games to Over (`label` 1) or Under (0) outcomes and add the pick features."""
    decided_games = games.filter("outcome IN ('Over', 'Under')")
    return build_pick_features(
        decided_games.withColumn("label", F.expr("int(outcome = 'Over')"))
    )


def build_slate_features(slate: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Add the segment and pick features to upcoming games, using the same logic as in training."""
    return build_pick_features(classify_wind(locate(slate, stadiums)))
