"""Repair a stored game sheet by deduplicating games and backfilling missing weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.operators.joins import lookup_join
from windrun.sources.partitioned import PartitionedTable
from windrun.sources.schemas import ODDS_COLUMNS, WEATHER_COLUMNS
from windrun.stages import weather
from windrun.stages.weather import LACKS_WEATHER
from windrun.workspace import materialize

GAME_KEY = ["game_pk", "commence_time"]


def find_duplicate_rows(sheet: DataFrame) -> DataFrame:
    """Return each game's duplicate rows with all columns, plus the retained row's ID as `survivor_id`.

    The retained row has the most non-null odds and weather values. Ties are broken by the lowest `event_id`.
    """
    null_count_expr = " + ".join(
        f"int({column} IS NULL)" for column in (*ODDS_COLUMNS, *WEATHER_COLUMNS)
    )
    games = sheet.groupBy(*GAME_KEY).agg(
        F.expr(f"min(struct({null_count_expr}, event_id)).event_id AS survivor_id"),
        F.expr("count(*) AS copies"),
    )
    duplicated_games = materialize(
        games.filter("copies > 1").drop("copies"), "repeated-games"
    )
    return lookup_join(sheet, duplicated_games, GAME_KEY, "inner").filter(
        "event_id != survivor_id"
    )


def backfill_missing_weather(sheet: DataFrame, responses: DataFrame) -> DataFrame:
    """Backfill rows whose weather columns are all null, returning only those that `responses` has data for."""
    missing_weather = sheet.filter(LACKS_WEATHER).drop(*WEATHER_COLUMNS)
    slots = weather.slot_weather(
        weather.get_game_readings(
            missing_weather, weather.parse_hourly_entries(responses)
        )
    )
    backfilled = lookup_join(
        weather.with_start_hour(missing_weather, "commence_time"),
        slots,
        weather.SLOT_KEY,
        "inner",
    )
    return backfilled.filter(f"NOT ({LACKS_WEATHER})").select(*sheet.columns)


def repair_sheet(
    sheet: PartitionedTable, quarantine: PartitionedTable, responses: DataFrame
) -> dict[str, int]:
    """Quarantine a stored sheet's duplicates, backfill weather for the other rows, and return this run's counts.

    Rows are quarantined before deletion and the sheet is updated atomically, so an interrupted run loses no data.
    """
    stored = sheet.read()
    duplicates = materialize(find_duplicate_rows(stored), "surplus-rows")
    missing_weather = materialize(
        stored.filter(LACKS_WEATHER).join(duplicates, "event_id", "left_anti"),
        "lacking-weather",
    )
    backfilled = materialize(
        backfill_missing_weather(missing_weather, responses), "filled-rows"
    )
    quarantine.upsert(duplicates)
    sheet.upsert(backfilled, removed=duplicates)
    backfilled_count = backfilled.count()
    return {
        "removed": duplicates.count(),
        "filled": backfilled_count,
        "still_missing": missing_weather.count() - backfilled_count,
    }
