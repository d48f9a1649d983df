"""Shared loaders that build job inputs from the data directory."""

from pyspark.sql import DataFrame, SparkSession

from windrun.sources.tables import read_table, read_tables
from windrun.stages import events, games, weather
from windrun.workspace import materialize


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event master table and parse its start times."""
    return events.parse_start_times(read_table(spark, data_dir, "event_master"))


def load_located_events(
    spark: SparkSession, data_dir: str, rules: games.Rules = games.Rules()
) -> DataFrame:
    """Load the stored events and match them to scheduled games and stadiums."""
    schedule, stadiums = read_tables(spark, data_dir, "schedule_games", "stadiums")
    return games.locate_events(
        stored_events(spark, data_dir), schedule, stadiums, rules=rules
    )


def load_games_with_weather(
    spark: SparkSession, data_dir: str, rules: games.Rules = games.Rules()
) -> DataFrame:
    """Load the stored events eligible for enrichment and add their weather."""
    eligible = materialize(
        load_located_events(spark, data_dir, rules).filter(games.IS_ENRICHED), "located"
    )
    entries = weather.parse_hourly_entries(
        read_table(spark, data_dir, "weather_hourly")
    )
    readings = weather.get_game_readings(eligible, entries)
    return weather.add_weather(
        eligible,
        readings,
        circular_wind=rules.circular_wind,
        require_bearing=rules.require_bearing,
    )


def sheet_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and finalize the open-air and roofed games from `game_sheet`."""
    return games.get_usable_games(
        *read_tables(spark, data_dir, "game_sheet", "stadiums")
    )
