"""Jobs that repair stored game data or propose corrections."""

from pyspark.sql import DataFrame, SparkSession

from windrun.plans.inputs import stored_events
from windrun.reports.bearings import estimate_bearings
from windrun.sources.output import JobOutput
from windrun.sources.partitioned import (
    DEFAULT_PERIOD,
    PartitionedTable,
    partition_by_period,
)
from windrun.sources.schemas import GAME_SHEET_SCHEMA, WEATHER_COLUMNS
from windrun.sources.tables import (
    fingerprint_tables,
    create_empty_table,
    read_table,
    read_tables,
)
from windrun.stages.recovery import diagnose_extras
from windrun.stages.repair import repair_sheet
from windrun.stages.weather import LACKS_WEATHER

REMOVED_GAMES_SCHEMA = {**GAME_SHEET_SCHEMA, "survivor_id": "string"}


def game_sheet_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Deduplicate the game sheet and backfill missing weather.

    Repairs a stored copy, `game_sheet.parquet`, so the output directory can be used as a data directory. The copy is
    recreated only when the source changes; otherwise only repaired partitions are rewritten. Each game's most complete
    row is kept and its duplicates move to `removed_games`. Values are never merged across rows, and partially
    populated weather is left unchanged.

    Returns one row per source row with its repair status. The run report counts the changes made by this run.
    """
    output = JobOutput(spark, output_dir, "game_sheet_repair")
    if output.folder.rstrip("/") == data_dir.rstrip("/"):
        raise ValueError(
            "The repaired copy would replace the sheet itself. Choose another output folder."
        )
    source_sheet, weather_responses = read_tables(
        spark, data_dir, "game_sheet", "weather_hourly"
    )
    partitioning = partition_by_period("commence_time", period)
    sheet = PartitionedTable(
        spark,
        output.path("game_sheet.parquet"),
        GAME_SHEET_SCHEMA,
        ["event_id"],
        partitioning,
    )
    removed_games = PartitionedTable(
        spark,
        output.path("removed_games"),
        REMOVED_GAMES_SCHEMA,
        ["event_id"],
        partitioning,
    )
    source_fingerprint = fingerprint_tables(spark, data_dir, ["game_sheet"])
    if sheet.details.get("source") != source_fingerprint:
        removed_games.replace(create_empty_table(spark, REMOVED_GAMES_SCHEMA))
        sheet.replace(source_sheet, source=source_fingerprint)
    output.report(**repair_sheet(sheet, removed_games, weather_responses))

    return (
        source_sheet.selectExpr("event_id", f"{LACKS_WEATHER} AS lacked")
        .join(
            removed_games.read().select("event_id", "survivor_id"), "event_id", "left"
        )
        .join(sheet.read().select("event_id", *WEATHER_COLUMNS), "event_id", "left")
        .selectExpr(
            "event_id",
            "coalesce(survivor_id, event_id) AS survivor_id",
            f"""CASE WHEN survivor_id IS NOT NULL THEN 'removed'
                     WHEN NOT lacked THEN 'kept'
                     WHEN {LACKS_WEATHER} THEN 'still_missing'
                     ELSE 'filled' END AS repair""",
            *WEATHER_COLUMNS,
        )
    )


def extras_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Diagnose why each event in `Extras` is unmatched and propose a matching game.

    Matching allows team names without a city or accents, start times shifted by up to a day, and playoff games.
    Source data is not modified; results are written to `extras_proposals` for manual review.
    """
    output = JobOutput(spark, output_dir, "extras_recovery")
    proposals = diagnose_extras(
        stored_events(spark, data_dir), read_table(spark, data_dir, "schedule_games")
    )
    measured = output.measure(
        proposals, extras="count(*)", proposed="count(listing_id)"
    )
    written = output.write(measured, "extras_proposals")
    output.report()
    return written


def stadium_bearing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate manually maintained stadium bearings and estimate missing ones from game wind reports.

    For example, wind measured from the west and reported as blowing in means the batter faces west. Returns one row
    per stadium; a large `gap_degrees` with a high `concentration` suggests an incorrect bearing.
    """
    return estimate_bearings(
        *read_tables(spark, data_dir, "stadiums", "schedule_games", "weather_hourly")
    )
