"""Jobs that build season reports for venues and teams."""

import re
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.functions.times import time_literal
from windrun.operators.columns import union_all
from windrun.operators.joins import prefilter_by_keys
from windrun.plans.refresh import INITIAL_LOAD_CUTOFF
from windrun.reports import seasons as reports
from windrun.reports.season_export import SeasonExport
from windrun.reports.seasons import VENUE_SEASON_KEY
from windrun.sources.output import JobOutput
from windrun.sources.tables import read_tables
from windrun.stages.venues import deduplicate_venues

_SOURCES = ("schedule_games", "venue_feed", "boxscores")
# Maps each venue-season row count to its source table and filter condition.
_COUNTS = {
    "full_rows": ("Full_Stats", "true"),
    "primary_rows": ("Primary", "true"),
    "boxscore_rows": ("Full_Stats", "response_id IS NOT NULL"),
    "summary_rows": ("Summary", "true"),
    "info_rows": ("Stadium_Info", "true"),
}


def venue_season_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stadium_id: str | int | None = None,
    season: str | int | None = None,
) -> DataFrame:
    """Export a season report for every venue: final games, full statistics, summary and venue profile.

    The four tables are written as plain partitioned Parquet under `venue_seasons`. A run filtered by stadium or season
    parses only the matching box scores and overwrites only those partitions. Returns the row counts for this run.
    """
    schedule, feed, boxscores = read_tables(spark, data_dir, *_SOURCES)
    filters = [
        F.col(column) == value
        for column, value in _validate_partition_filter(
            feed, stadium_id, season
        ).items()
    ]
    partition_filter = reduce(and_, filters, F.lit(True))
    export = SeasonExport(
        spark, JobOutput(spark, output_dir, "venue_season_export").path("venue_seasons")
    )
    if filters:
        listings = schedule.filter(partition_filter)
        export.store(
            listings,
            feed,
            prefilter_by_keys(boxscores, listings.select("game_pk")),
            partition_filter,
        )
    else:
        _export_all(
            export, schedule, feed, boxscores, _get_read_cutoff(boxscores, datetime.min)
        )

    row_counts = (
        _count_rows(export, *_COUNTS)
        .filter(partition_filter)
        .join(deduplicate_venues(feed), "stadium_id")
    )
    name_expr = "coalesce(stadium_name, concat('Stadium_', stadium_id)) AS stadium_name"
    return row_counts.selectExpr(*VENUE_SEASON_KEY, name_expr, *_COUNTS)


def season_export_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_load_before: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Incrementally refresh the season export in `output_dir` with the box scores that landed since the last write.

    Only those box scores are parsed, and only the affected stadium-season partitions are rewritten. If no export
    exists, an initial load runs first on the box scores that landed before `first_load_before`. New schedule listings
    require a new export.

    Returns one row per stadium and season, with the number of games whose box score this run added or corrected.
    """
    schedule, feed, boxscores = read_tables(spark, data_dir, *_SOURCES)
    output = JobOutput(spark, output_dir, "season_export_refresh")
    export = SeasonExport(spark, output.path("venue_seasons"))
    if not export.exists:
        _export_all(export, schedule, feed, boxscores, first_load_before)

    new_boxscores = boxscores.filter(f"landed_at >= {time_literal(export.read_before)}")
    cutoff = _get_read_cutoff(new_boxscores, export.read_before)
    changes = export.apply_boxscores(
        new_boxscores.filter(f"landed_at < {time_literal(cutoff)}"), cutoff
    )
    output.report(read_before=cutoff.isoformat(), updated_seasons=changes.count())

    def build_metric_expr(name: str) -> str:
        return f"max(metric_value) FILTER (WHERE metric = '{name}')"

    summary_metrics = (
        export.read("Summary")
        .groupBy(*VENUE_SEASON_KEY)
        .agg(
            F.expr(f"{build_metric_expr('Average Attendance')} AS average_attendance"),
            F.expr(f"{build_metric_expr('Total Home Runs')} AS total_home_runs"),
        )
    )
    row_counts = _count_rows(export, "full_rows", "primary_rows", "boxscore_rows")
    return (
        row_counts.join(changes, VENUE_SEASON_KEY, "left")
        .join(summary_metrics, VENUE_SEASON_KEY)
        .selectExpr(
            *row_counts.columns,
            "coalesce(added, 0) AS added_rows",
            "coalesce(corrected, 0) AS corrected_rows",
            "IF(added IS NULL, 'unchanged', 'updated') AS refresh",
            "average_attendance",
            "total_home_runs",
        )
    )


def season_full_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each regular-season and postseason listing's details to its game's box score.

    Box score columns are null unless the listing has status `F` and a usable box score.
    """
    schedule, feed, boxscores = read_tables(spark, data_dir, *_SOURCES)
    return reports.build_full_stats(
        reports.get_season_listings(schedule, feed), boxscores
    )


def season_final_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each venue's finished games as a worksheet for adding wind and odds.

    Scores come from the linescore. The wind and odds columns are null.
    """
    schedule, feed = read_tables(spark, data_dir, "schedule_games", "venue_feed")
    return reports.get_final_games(
        reports.get_season_listings(schedule, feed, reports.FINAL_GAME_DETAILS)
    )


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten summary metrics for each venue and season, one row per metric.

    The metrics cover games, wins, attendance, runs, home runs, duration and day or night games. The denominator
    of runs per game includes all listed games, played or not.
    """
    schedule, feed, boxscores = read_tables(spark, data_dir, *_SOURCES)
    listings = reports.get_season_listings(schedule, feed, reports.SUMMARY_DETAILS)
    return reports.summarize_seasons(
        reports.build_full_stats(listings, boxscores, reports.SUMMARY_STAT_COLUMNS)
    )


def venue_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nine attributes for each venue and season, one row per attribute.

    Numeric and text values are in separate columns. If the feed has duplicates of a venue, the first entry is used.
    """
    schedule, feed = read_tables(spark, data_dir, "schedule_games", "venue_feed")
    return reports.build_venue_profiles(
        reports.get_season_listings(schedule, feed, details=()), feed
    )


def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate box scores into regular-season totals for each team.

    Returns one row per league, season and team, with record, batting average and earned-run average. Games with
    duplicate listings are counted once.
    """
    return reports.compute_team_totals(
        *read_tables(spark, data_dir, "schedule_games", "boxscores")
    )


def _validate_partition_filter(
    feed: DataFrame, stadium_id: str | int | None, season: str | int | None
) -> dict[str, str | int]:
    partition_spec: dict[str, str | int] = {}
    if season is not None:
        if not re.fullmatch("[0-9]{4}", str(season)):
            raise ValueError(f"A season is a four-digit year, not {season!r}.")
        partition_spec["season"] = str(season)
    if stadium_id is not None:
        if not re.fullmatch("[0-9]{1,18}", str(stadium_id)):
            raise ValueError(f"A stadium id is a number, not {stadium_id!r}.")
        if feed.filter(F.col("stadium_id") == int(stadium_id)).isEmpty():
            raise ValueError(f"The venue feed has no stadium {stadium_id}.")
        partition_spec["stadium_id"] = int(stadium_id)
    return partition_spec


def _export_all(
    export: SeasonExport,
    schedule: DataFrame,
    feed: DataFrame,
    boxscores: DataFrame,
    cutoff: datetime,
) -> None:
    export.store(
        schedule,
        feed,
        boxscores.filter(f"landed_at < {time_literal(cutoff)}"),
        read_before=cutoff,
    )


def _get_read_cutoff(responses: DataFrame, default: datetime) -> datetime:
    """Return the exclusive upper bound on `landed_at`, or `default` if there are no responses.

    Capturing the cutoff up front defers responses that land during a run to the next run.
    """
    return (
        responses.selectExpr("max(landed_at) + INTERVAL 1 MICROSECOND").first()[0]
        or default
    )


def _count_rows(export: SeasonExport, *counts: str) -> DataFrame:
    """Compute the requested `_COUNTS` per venue and season, scanning each required table once."""
    flag_exprs: dict[str, list[str]] = {}
    for name in counts:
        table, condition = _COUNTS[name]
        flag_exprs.setdefault(table, []).append(f"{condition} AS {name}")
    flags = union_all(
        export.read(table).selectExpr(*VENUE_SEASON_KEY, *exprs)
        for table, exprs in flag_exprs.items()
    )
    return flags.groupBy(*VENUE_SEASON_KEY).agg(
        *(F.expr(f"count_if({name}) AS {name}") for name in counts)
    )
