"""Explicit schemas for all input tables and the game table. Schemas are never inferred."""

from collections.abc import Mapping

from windrun.functions.names import quoted

Columns = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in schema order."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def struct(**fields: str) -> str:
    """Return the DDL type string for a struct."""
    return f"struct<{to_ddl(fields)}>"


def array_of_structs(**fields: str) -> str:
    """Return the DDL type string for an array of structs."""
    return f"array<{struct(**fields)}>"


def columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    """Map each column name to the given data type."""
    return dict.fromkeys(names, dtype)


EVENT_TEXT_COLUMNS = columns_of_type(
    "string", "sport_key", "sport_title", "commence_time", "home_team", "away_team"
)
ODDS_COLUMNS = {
    **columns_of_type("double", "total_line", "over_odds", "under_odds"),
    "sportbook": "string",
}
SETTLEMENT_COLUMNS = {
    "outcome": "string",
    **columns_of_type("double", "over_payout", "under_payout"),
}
MATCH_COLUMNS = {
    "game_pk": "bigint",
    **columns_of_type("int", "home_score", "away_score", "total_runs"),
    "stadium_id": "bigint",
}
STADIUM_COLUMNS = {
    "stadium_name": "string",
    **columns_of_type("double", "latitude", "longitude", "compass_bearing"),
    "outdoor_only": "string",
}

# Maps each weather column to its source array field in the hourly feed.
HOURLY_SOURCE_FIELDS = {
    "temp_f": "temperature_2m",
    "pressure_msl": "pressure_msl",
    "rel_humidity": "relative_humidity_2m",
    "dew_point": "dew_point_2m",
    "apparent_temp": "apparent_temperature",
    "wind_speed_mph": "wind_speed_10m",
    "wind_dir": "wind_direction_10m",
    "wind_gusts_mph": "wind_gusts_10m",
    "precipitation": "precipitation",
}
WEATHER_COLUMNS = columns_of_type("double", *HOURLY_SOURCE_FIELDS)

EVENT_SNAPSHOTS_SCHEMA = {
    "response_id": "bigint",
    "sport_key": "string",
    "snapshot_ts": "timestamp_ntz",
    "landed_at": "timestamp_ntz",
    "event_list": array_of_structs(id="string", **EVENT_TEXT_COLUMNS),
}

EVENT_MASTER_SCHEMA = {"event_id": "string", **EVENT_TEXT_COLUMNS}

_SIDE_TYPE = struct(score="int", team=struct(name="string", abbreviation="string"))
_LINESCORE_TYPE = struct(
    **columns_of_type("int", "runs", "hits", "errors", "left_on_base")
)
_PITCHER_TYPE = struct(id="bigint", full_name="string")
SCHEDULE_GAMES_SCHEMA = {
    "listing_id": "bigint",
    "sport_key": "string",
    "game_pk": "bigint",
    "game_date": "string",
    "stadium_id": "bigint",
    **columns_of_type(
        "string", "season", "game_type", "day_night", "series_description"
    ),
    **columns_of_type("int", "series_game_number", "game_number"),
    "double_header": "string",
    "scheduled_innings": "int",
    "game_status": struct(detailed_state="string", status_code="string"),
    "teams": struct(home=_SIDE_TYPE, away=_SIDE_TYPE),
    "linescore": struct(
        current_inning="int",
        inning_state="string",
        teams=struct(home=_LINESCORE_TYPE, away=_LINESCORE_TYPE),
    ),
    "weather": struct(
        **columns_of_type(
            "string", "temp", "condition", "wind", "wind_speed", "wind_direction"
        )
    ),
    "decisions": struct(winner=_PITCHER_TYPE, loser=_PITCHER_TYPE, save=_PITCHER_TYPE),
}

BOXSCORES_SCHEMA = {
    "response_id": "bigint",
    "game_pk": "bigint",
    "landed_at": "timestamp_ntz",
    "body": "string",
}

_OUTCOMES_TYPE = array_of_structs(name="string", price="double", point="double")
ODDS_SNAPSHOTS_SCHEMA = {
    "response_id": "bigint",
    "event_id": "string",
    "snapshot_ts": "timestamp_ntz",
    "landed_at": "timestamp_ntz",
    "odds_format": "string",
    "bookmakers": array_of_structs(
        key="string", markets=array_of_structs(key="string", outcomes=_OUTCOMES_TYPE)
    ),
}

WEATHER_HOURLY_SCHEMA = {
    "response_id": "bigint",
    "stadium_id": "bigint",
    "landed_at": "timestamp_ntz",
    "hourly": struct(
        time="array<string>",
        **columns_of_type("array<double>", *HOURLY_SOURCE_FIELDS.values()),
    ),
}

WEATHER_LOCAL_SCHEMA = {
    "response_id": "bigint",
    "stadium_id": "bigint",
    "landed_at": "timestamp_ntz",
    "utc_offset_seconds": "int",
    "hourly": struct(
        time="array<string>",
        temperature_2m="array<double>",
        relativehumidity_2m="array<double>",
        wind_speed_10m="array<double>",
        wind_direction_10m="array<double>",
        weathercode="array<int>",
    ),
}

_COORDINATES_TYPE = struct(latitude="double", longitude="double")
VENUE_FEED_SCHEMA = {
    "entry_id": "bigint",
    "stadium_id": "bigint",
    "venue_name": "string",
    "venue_location": struct(
        city="string", state="string", default_coordinates=_COORDINATES_TYPE
    ),
    "field_info": struct(description="string"),
}

STADIUMS_SCHEMA = {
    "stadium_id": "bigint",
    **columns_of_type("string", "stadium_name", "city", "state_name"),
    **columns_of_type("double", "latitude", "longitude"),
    "field_info": "string",
    "compass_bearing": "double",
    "outdoor_only": "string",
}

_FIXTURE_COLUMNS = {
    **columns_of_type("string", "event_id", "sport_key"),
    "commence_time": "timestamp_ntz",
    **columns_of_type("string", "home_team", "away_team"),
}
GAME_SHEET_SCHEMA = {
    **_FIXTURE_COLUMNS,
    "game_pk": "bigint",
    **columns_of_type("int", "home_score", "away_score"),
    "stadium_id": "bigint",
    **ODDS_COLUMNS,
    **WEATHER_COLUMNS,
}

UPCOMING_GAMES_SCHEMA = {
    "slate_row": "bigint",
    **_FIXTURE_COLUMNS,
    "stadium_id": "bigint",
    **ODDS_COLUMNS,
    **WEATHER_COLUMNS,
}

INPUT_SCHEMAS: dict[str, Columns] = {
    "event_snapshots": EVENT_SNAPSHOTS_SCHEMA,
    "event_master": EVENT_MASTER_SCHEMA,
    "schedule_games": SCHEDULE_GAMES_SCHEMA,
    "boxscores": BOXSCORES_SCHEMA,
    "odds_snapshots": ODDS_SNAPSHOTS_SCHEMA,
    "weather_hourly": WEATHER_HOURLY_SCHEMA,
    "weather_local": WEATHER_LOCAL_SCHEMA,
    "venue_feed": VENUE_FEED_SCHEMA,
    "stadiums": STADIUMS_SCHEMA,
    "game_sheet": GAME_SHEET_SCHEMA,
    "upcoming_games": UPCOMING_GAMES_SCHEMA,
}

GAME_TABLE_SCHEMA = {
    **EVENT_MASTER_SCHEMA,
    "commence_time": "timestamp_ntz",
    **MATCH_COLUMNS,
    **STADIUM_COLUMNS,
    **ODDS_COLUMNS,
    **SETTLEMENT_COLUMNS,
    **WEATHER_COLUMNS,
    "wind_category": "string",
    **columns_of_type("double", "wind_vector", "differential"),
    **columns_of_type("string", "segment", "era"),
}
