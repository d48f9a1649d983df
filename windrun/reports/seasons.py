"""Season reports computed across all venues and teams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.operators.columns import ensure_columns
from windrun.operators.dedupe import keep_latest
from windrun.operators.joins import lookup_where
from windrun.stages.boxscores import STAT_COLUMNS, game_boxscores
from windrun.stages.schedule import (
    COMPETITIVE_GAME_TYPES,
    REGULAR_SEASON_GAME_TYPES,
    SIDES,
    filter_schedule,
    flatten_listings,
    extract_listing_details,
)
from windrun.stages.venues import join_venues, deduplicate_venues

VENUE_SEASON_KEY = ["stadium_id", "season"]
# Left null in the final games table, to be populated with wind and odds later.
PLACEHOLDER_COLUMNS = {
    "wind_direction": "string",
    "wind_speed": "string",
    "over_under_line": "double",
    "differential": "double",
}
FINAL_GAME_DETAILS = [
    "game_pk",
    "game_date",
    "detailed_state",
    "home_score",
    "away_score",
]

SUMMARY_METRICS = {
    "Total Games": "count(*)",
    "Home Team Wins": "sum(int(home_score > away_score))",
    "Away Team Wins": "sum(int(away_score > home_score))",
    "Average Attendance": "avg(attendance)",
    "Total Runs Scored": "sum(home_score + away_score)",
    "Average Runs Per Game": "sum(home_score + away_score) / count(*)",
    "Total Home Runs": "sum(home_home_runs + away_home_runs)",
    "Average Game Duration (minutes)": "avg(game_duration)",
    "Day Games": "count_if(day_night = 'day')",
    "Night Games": "count_if(day_night = 'night')",
}
SUMMARY_DETAILS = ["day_night", "status_code", "game_pk", "home_score", "away_score"]
SUMMARY_STAT_COLUMNS = [
    "away_home_runs",
    "home_home_runs",
    "attendance",
    "game_duration",
]

# Maps each profile attribute to the SQL expressions for its (text_value, number_value).
PROFILE_ATTRIBUTES = {
    "Stadium ID": ("string(stadium_id)", "NULL"),
    "Stadium Name": ("coalesce(stadium_name, '')", "NULL"),
    "City": ("coalesce(city, '')", "NULL"),
    "State": ("coalesce(state_name, '')", "NULL"),
    "Latitude": ("NULL", "latitude"),
    "Longitude": ("NULL", "longitude"),
    "Field Info": ("field_info", "NULL"),
    "Season": ("season", "NULL"),
    "Games Analyzed": ("NULL", "double(games)"),
}


def get_season_listings(
    schedule: DataFrame, venue_feed: DataFrame, details: Sequence[str] | None = None
) -> DataFrame:
    """Return competitive listings at venues in the feed, with the `details` columns (all by default)."""
    competitive_games = filter_schedule(schedule, COMPETITIVE_GAME_TYPES).filter(
        "season IS NOT NULL"
    )
    venue_games = join_venues(
        competitive_games, venue_feed.select("stadium_id").distinct(), "left_semi"
    )
    columns = None if details is None else [*VENUE_SEASON_KEY, *details]
    return extract_listing_details(venue_games, columns)


def build_full_stats(
    listings: DataFrame,
    boxscores: DataFrame,
    stat_columns: Sequence[str] = STAT_COLUMNS,
) -> DataFrame:
    """Join box score stats to the listings of finished games. Other listings get null stats."""
    game_stats = game_boxscores(boxscores, stat_columns)
    return lookup_where(listings, game_stats, ["game_pk"], "status_code = 'F'")


def get_final_games(listings: DataFrame) -> DataFrame:
    """Return games in the `Final` state with their scores and null placeholders for wind and odds."""
    final_games = listings.filter("detailed_state = 'Final'").selectExpr(
        "listing_id",
        *VENUE_SEASON_KEY,
        "game_pk",
        "game_date",
        "home_score",
        "away_score",
        "home_score + away_score AS total_runs",
    )
    return ensure_columns(final_games, PLACEHOLDER_COLUMNS)


def summarize_seasons(stats: DataFrame) -> DataFrame:
    """Compute the ten summary metrics, with one row per venue, season and metric."""
    metric_structs = ", ".join(
        f"struct({metric_no} AS metric_no, '{metric}' AS metric, double({agg_expr}) AS metric_value)"
        for metric_no, (metric, agg_expr) in enumerate(SUMMARY_METRICS.items(), start=1)
    )
    season_metrics = stats.groupBy(*VENUE_SEASON_KEY).agg(
        F.expr(f"array({metric_structs}) AS figures")
    )
    return season_metrics.selectExpr(*VENUE_SEASON_KEY, "inline(figures)")


def build_venue_profiles(listings: DataFrame, venue_feed: DataFrame) -> DataFrame:
    """Build the nine profile attributes, with one row per venue, season and attribute."""
    game_counts = listings.groupBy(*VENUE_SEASON_KEY).agg(F.expr("count(*) AS games"))
    stack_args = ", ".join(
        f"{attribute_no}, '{name}', {text_expr}, {number_expr}"
        for attribute_no, (name, (text_expr, number_expr)) in enumerate(
            PROFILE_ATTRIBUTES.items(), start=1
        )
    )
    columns = "attribute_no, attribute_name, text_value, number_value"
    return game_counts.join(deduplicate_venues(venue_feed), "stadium_id").selectExpr(
        *VENUE_SEASON_KEY,
        f"stack({len(PROFILE_ATTRIBUTES)}, {stack_args}) AS ({columns})",
    )


def compute_team_totals(schedule: DataFrame, boxscores: DataFrame) -> DataFrame:
    """Compute each team's regular-season record, batting average and earned run average."""
    finished_games = flatten_listings(
        filter_schedule(schedule, REGULAR_SEASON_GAME_TYPES)
    ).filter("status_code = 'F'")
    listings = finished_games.select(
        "game_pk", "listing_id", "sport_key", "season", "home_team", "away_team"
    )
    stat_names = (
        "runs",
        "hits",
        "at_bats",
        "home_runs",
        "earned_runs",
        "innings_pitched",
    )
    game_stats = game_boxscores(
        boxscores, [f"{side}_{name}" for side in SIDES for name in stat_names]
    )
    games = keep_latest(listings, ["game_pk"], ["listing_id"]).join(
        game_stats, "game_pk"
    )

    def build_team_struct(side: str, opponent: str) -> str:
        team_fields = ", ".join(
            f"{side}_{name} AS {name}" for name in ("team", *stat_names)
        )
        return f"struct({team_fields}, {opponent}_runs AS runs_allowed)"

    team_games = games.selectExpr(
        "sport_key",
        "season",
        f"inline(array({build_team_struct(*SIDES)}, {build_team_struct(*SIDES[::-1])}))",
    ).filter("team IS NOT NULL AND season IS NOT NULL")
    # Innings pitched is not a decimal: 8.2 means eight full innings plus two outs.
    innings, extra_outs = (
        rf"try_cast(regexp_extract(innings_pitched, r'^(\d+)\.(\d+)\z', {group_index}) AS bigint)"
        for group_index in (1, 2)
    )
    sum_columns = ("runs", "runs_allowed", "hits", "at_bats", "home_runs")
    totals = team_games.groupBy("sport_key", "season", "team").agg(
        F.expr("count(*) AS games"),
        F.expr("count_if(runs > runs_allowed) AS wins"),
        *(F.expr(f"sum({name}) AS {name}") for name in sum_columns),
        F.expr(f"sum(coalesce(3 * {innings} + {extra_outs}, 0)) AS outs"),
        F.expr("sum(earned_runs) AS earned_runs"),
    )
    return totals.selectExpr(
        "* EXCEPT (earned_runs)",
        "try_divide(hits, at_bats) AS batting_average",
        "try_divide(27 * earned_runs, outs) AS earned_run_average",
    )
