"""Data quality checks for the source feeds and the game sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.operators.joins import lookup_join
from windrun.sources.schemas import ODDS_COLUMNS, WEATHER_COLUMNS
from windrun.stages.boxscores import get_latest_valid_responses, parse_responses
from windrun.stages.schedule import flatten_listings

PROFILED_COLUMNS = {**ODDS_COLUMNS, **WEATHER_COLUMNS, "compass_bearing": "double"}
SCORE_SOURCES = ("schedule", "line", "box")


def profile_column_completeness(games: DataFrame) -> DataFrame:
    """Count total rows, non-null rows and distinct values per stadium and profiled column."""
    stack_args = ", ".join(
        f"'{name}', NULL, {name}" if dtype == "string" else f"'{name}', {name}, NULL"
        for name, dtype in PROFILED_COLUMNS.items()
    )
    unpivoted = games.selectExpr(
        "stadium_id",
        f"stack({len(PROFILED_COLUMNS)}, {stack_args}) AS (column_name, number, text)",
    )
    # Pre-aggregate by value to spread a skewed stadium key across tasks.
    value_counts = unpivoted.groupBy(
        "stadium_id", "column_name", "number", "text"
    ).count()
    has_value = "number IS NOT NULL OR text IS NOT NULL"
    return value_counts.groupBy("stadium_id", "column_name").agg(
        F.expr("sum(count) AS games"),
        F.expr(f"sum(IF({has_value}, count, 0)) AS filled"),
        F.expr(f"count_if({has_value}) AS distinct_values"),
        F.expr(f"count_if({has_value}) = 0 AS all_null"),
    )


def reconcile_scores(schedule: DataFrame, boxscores: DataFrame) -> DataFrame:
    """Reconcile each finished game's runs across the schedule, linescore and box score."""
    finished_games = flatten_listings(schedule).filter("status_code = 'F'")
    listing_runs = finished_games.selectExpr(
        "listing_id",
        "game_pk",
        "home_score AS schedule_home",
        "away_score AS schedule_away",
        "linescore.teams.home.runs AS line_home",
        "linescore.teams.away.runs AS line_away",
    ).distinct()
    boxscore_runs = get_latest_valid_responses(
        parse_responses(boxscores, ["home_runs", "away_runs"])
    ).selectExpr("game_pk", "home_runs AS box_home", "away_runs AS box_away")
    cols_by_side = [
        [f"{source}_{side}" for source in SCORE_SOURCES] for side in ("home", "away")
    ]
    has_mismatch = " OR ".join(
        f"least({', '.join(cols)}) != greatest({', '.join(cols)})"
        for cols in cols_by_side
    )
    has_null = " OR ".join(
        f"{column} IS NULL" for cols in cols_by_side for column in cols
    )
    finding_expr = f"CASE WHEN {has_mismatch} THEN 'mismatch' WHEN {has_null} THEN 'incomplete' ELSE 'agreed' END"
    return lookup_join(listing_runs, boxscore_runs, ["game_pk"]).selectExpr(
        *listing_runs.columns, "box_home", "box_away", f"{finding_expr} AS finding"
    )
