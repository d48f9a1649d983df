"""Filter and flatten listings from the schedule feed.

The feed may contain duplicate listings. `flatten_listings` does not deduplicate them, so callers can
filter rows and prune columns before the deduplication shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.functions.text import normalize_name
from windrun.functions.times import parse_time_text
from windrun.operators.ordering import number_rows

REGULAR_SEASON_GAME_TYPES = ("R",)
# Regular-season games and the four postseason rounds; exhibition games are excluded.
COMPETITIVE_GAME_TYPES = ("R", "F", "D", "L", "W")
SIDES = ("away", "home")

# Maps each detail column to its source field and the default used when that field is null.
_BASE_FIELDS = {
    "day_night": ("day_night", "''"),
    "game_type": ("game_type", "''"),
    "season": ("season", "''"),
    "series_description": ("series_description", "''"),
    "series_game_number": ("series_game_number", "NULL"),
    "game_number": ("game_number", "1"),
    "double_header": ("double_header", "'N'"),
    "scheduled_innings": ("scheduled_innings", "9"),
    "away_team": ("teams.away.team.name", "''"),
    "away_team_abbr": ("teams.away.team.abbreviation", "''"),
    "home_team": ("teams.home.team.name", "''"),
    "home_team_abbr": ("teams.home.team.abbreviation", "''"),
    "detailed_state": ("game_status.detailed_state", "''"),
    "status_code": ("game_status.status_code", "''"),
}
_OPTIONAL_STRUCTS = {
    "linescore": {
        "current_inning": ("current_inning", "NULL"),
        "inning_state": ("inning_state", "''"),
        "away_score": ("teams.away.runs", "0"),
        "home_score": ("teams.home.runs", "0"),
        "away_line_hits": ("teams.away.hits", "0"),
        "home_line_hits": ("teams.home.hits", "0"),
        "away_errors": ("teams.away.errors", "0"),
        "home_errors": ("teams.home.errors", "0"),
        "away_left_on_base": ("teams.away.left_on_base", "0"),
        "home_left_on_base": ("teams.home.left_on_base", "0"),
    },
    "weather": {
        "weather_temp": ("temp", "''"),
        "weather_condition": ("condition", "''"),
        "wind": ("wind", "''"),
        "wind_speed": ("wind_speed", "''"),
        "wind_direction": ("wind_direction", "''"),
    },
    "decisions": {
        "winning_pitcher": ("winner.full_name", "''"),
        "winning_pitcher_id": ("winner.id", "NULL"),
        "losing_pitcher": ("loser.full_name", "''"),
        "losing_pitcher_id": ("loser.id", "NULL"),
        "save_pitcher": ("save.full_name", "''"),
        "save_pitcher_id": ("save.id", "NULL"),
    },
}


def filter_schedule(
    schedule: DataFrame,
    game_types: Sequence[str] | None = None,
    seasons: Sequence[int | str] | None = None,
    stadium_ids: Sequence[int] | None = None,
    scored_only: bool = False,
) -> DataFrame:
    """Return the listings that match all given filters. Every predicate is pushed down to the scan."""
    filters = {
        "game_type": game_types,
        "season": None if seasons is None else [str(season) for season in seasons],
        "stadium_id": stadium_ids,
    }
    for column, values in filters.items():
        if values is not None:
            schedule = schedule.filter(F.col(column).isin(list(values)))
    if scored_only:
        schedule = schedule.filter(
            "teams.home.score IS NOT NULL AND teams.away.score IS NOT NULL"
        )
    return schedule


def flatten_listings(schedule: DataFrame) -> DataFrame:
    """Flatten status, teams and scores into top-level columns and parse `game_date` to UTC."""
    return schedule.selectExpr(
        "*",
        "game_date AS game_date_text",
        "game_status.*",
        "teams.home.team.name AS home_team",
        "teams.away.team.name AS away_team",
        "teams.home.score AS home_score",
        "teams.away.score AS away_score",
        "teams.home.score + teams.away.score AS total_runs",
    ).withColumn("game_date", parse_time_text("game_date"))


def get_listing_starts(schedule: DataFrame) -> DataFrame:
    """Return distinct (`listing_id`, `stadium_id`, `game_date`) rows with a non-null stadium and date."""
    starts = flatten_listings(schedule).select("listing_id", "stadium_id", "game_date")
    return starts.filter("stadium_id IS NOT NULL AND game_date IS NOT NULL").distinct()


def build_results_table(schedule: DataFrame) -> DataFrame:
    """Build the game results used for matching. `meeting_no` numbers games per team pair and date in feed order."""
    listings = flatten_listings(schedule).select(
        "listing_id",
        "game_pk",
        "stadium_id",
        "season",
        F.expr("CAST(game_date AS date) AS start_date"),
        normalize_name("home_team").alias("home_norm"),
        normalize_name("away_team").alias("away_norm"),
        "home_score",
        "away_score",
        "total_runs",
    )
    with_team_pair = listings.distinct().selectExpr(
        "*", "concat_ws('|', sort_array(array(home_norm, away_norm))) AS pairing"
    )
    numbered = number_rows(
        with_team_pair, "place", ["listing_id"], keys=["start_date", "pairing"]
    )
    has_matchup_key = (
        "start_date IS NOT NULL AND home_norm IS NOT NULL AND away_norm IS NOT NULL"
    )
    return numbered.selectExpr(
        *listings.columns, f"IF({has_matchup_key}, int(place), NULL) AS meeting_no"
    )


def extract_listing_details(
    schedule: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return deduplicated listing details with defaults for missing fields, optionally limited to `columns`.

    An optional struct that is null, or contains only nulls, yields nulls instead of defaults.
    """
    detail_exprs = [
        f"coalesce({field}, {default}) AS {name}"
        for name, (field, default) in _BASE_FIELDS.items()
    ]
    for struct_name, field_specs in _OPTIONAL_STRUCTS.items():
        direct_fields = schedule.schema[struct_name].dataType.names
        is_present = " OR ".join(
            f"{struct_name}.{field} IS NOT NULL" for field in direct_fields
        )
        detail_exprs += [
            f"IF({is_present}, coalesce({struct_name}.{field}, {default}), NULL) AS {name}"
            for name, (field, default) in field_specs.items()
        ]
    parsed = schedule.withColumn("game_date", parse_time_text("game_date"))
    flattened = parsed.selectExpr(
        "listing_id", "stadium_id", "game_pk", "game_date", *detail_exprs
    )
    return (
        flattened if columns is None else flattened.select("listing_id", *columns)
    ).distinct()
