"""Incremental refresh job for the stored game table."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from windrun.functions.times import time_literal
from windrun.operators.columns import union_all
from windrun.operators.joins import prefilter_by_keys
from windrun.parallel import run_concurrently
from windrun.plans.feeds import Feeds
from windrun.plans.ingest import upsert_readings, readings_table
from windrun.sources.output import JobOutput
from windrun.sources.partitioned import (
    DEFAULT_PERIOD,
    PartitionedTable,
    partition_by_period,
)
from windrun.sources.schemas import EVENT_MASTER_SCHEMA, GAME_TABLE_SCHEMA
from windrun.sources.tables import fingerprint_tables
from windrun.stages import changes, events, games, matching, odds, weather
from windrun.workspace import materialize

# Feeds with a `landed_at` ingestion timestamp. Their responses must become visible in `landed_at` order.
LANDED_FEEDS = ("event_snapshots", "odds_snapshots", "weather_hourly")
INITIAL_LOAD_CUTOFF = datetime(2025, 7, 1)
COMPARED_COLUMNS = (
    "segment",
    "era",
    "total_runs",
    "total_line",
    "over_odds",
    "outcome",
    "temp_f",
    "wind_category",
    "differential",
)

Watermarks = dict[str, str]
"""Maps each feed to the exclusive upper bound of its processed `landed_at` values, as an ISO timestamp."""


def game_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_load_before: datetime = INITIAL_LOAD_CUTOFF,
    first_season: int = events.FIRST_SEASON,
    end_date: date = events.END_DATE,
    nearest_start: bool = False,
    circular_wind: bool = False,
    require_bearing: bool = False,
    odds_cutoff: datetime = odds.ODDS_HISTORY_START,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Incrementally refresh the stored game table, `live_game_table`.

    Rebuilds only events that newly landed responses can affect, and deletes those superseded by a late-arriving
    snapshot. Only the affected partitions are rewritten, and rows and watermarks are committed together.
    Event lists are reread only if the feed, the event master or the date range has changed. Corrections to the
    schedule or stadium list, and changes to the build rules, require a full rebuild.

    If the table does not exist, an initial load first builds it from the responses that landed before
    `first_load_before`. Returns every event with its refresh status: inserted, updated or unchanged.
    """
    output = JobOutput(spark, output_dir, "game_table_refresh")
    rules = games.Rules(nearest_start, circular_wind, require_bearing, odds_cutoff)
    feeds = Feeds.read(spark, data_dir, first_season, end_date, rules)
    partitioning = partition_by_period("commence_time", period)
    table = PartitionedTable(
        spark,
        output.path("live_game_table"),
        GAME_TABLE_SCHEMA,
        ["event_id"],
        partitioning,
    )
    # Store the readings too, so later runs do not have to reread processed weather responses.
    readings = readings_table(spark, output.path("refresh_state"), period)
    basis = {
        "rules": repr(rules),
        "events": fingerprint_tables(
            spark, data_dir, ["event_master"], first_season, end_date
        ),
    }
    if not table.exists:
        _run_initial_load(
            feeds,
            table,
            readings,
            dict.fromkeys(LANDED_FEEDS, first_load_before.isoformat()),
            basis,
        )
    elif table.details["basis"]["rules"] != basis["rules"]:
        raise ValueError(
            f"The stored table was built by other rules: {table.details['basis']['rules']}"
        )

    refresh_statuses = _run_incremental_load(output, feeds, table, readings, basis)
    output.report(
        progress=table.details["progress"],
        events_outside_window=table.details["outside"],
    )
    games_with_status = (
        table.read()
        .select("event_id", *COMPARED_COLUMNS)
        .join(refresh_statuses, "event_id", "left")
    )
    return games_with_status.fillna({"refresh": "unchanged"})


def _run_initial_load(
    feeds: Feeds,
    table: PartitionedTable,
    readings: PartitionedTable,
    progress: Watermarks,
    basis: dict[str, str],
) -> None:
    initial_feeds = _filter_by_watermarks(feeds, "<", progress)
    all_events, outside_window_count, _ = run_concurrently(
        table.spark,
        initial_feeds.all_events,
        initial_feeds.count_outside,
        lambda: upsert_readings(readings, initial_feeds.weather_hourly),
    )
    seasons = matching.collect_event_seasons(all_events)
    rows = _build_rows(initial_feeds, all_events, seasons, readings)
    table.replace(
        rows,
        progress=progress,
        seasons=seasons,
        basis=basis,
        outside=outside_window_count,
    )


def _run_incremental_load(
    output: JobOutput,
    feeds: Feeds,
    table: PartitionedTable,
    readings: PartitionedTable,
    basis: dict[str, str],
) -> DataFrame:
    """Rebuild and upsert the affected events, and return the refresh status of each."""
    # Fix the upper watermarks first so responses that land mid-run are deferred to the next run.
    previous_progress, seasons, outside_window_count = (
        table.details[name] for name in ("progress", "seasons", "outside")
    )
    progress = _advance_watermarks(feeds, previous_progress)
    current_feeds = _filter_by_watermarks(feeds, "<", progress)
    stored_games = table.read()
    incremental_feeds = _filter_by_watermarks(current_feeds, ">=", previous_progress)
    affected_id_dfs = [
        changes.find_repriced_events(
            stored_games.join(
                changes.get_earliest_new_quotes(incremental_feeds.odds_snapshots),
                "event_id",
            )
        )
    ]
    if progress["weather_hourly"] != previous_progress["weather_hourly"]:
        upsert_readings(readings, incremental_feeds.weather_hourly)
        affected_id_dfs.append(
            changes.find_events_with_new_weather(
                stored_games, incremental_feeds.weather_hourly
            )
        )
    current_events = stored_games
    if (
        progress["event_snapshots"] != previous_progress["event_snapshots"]
        or basis != table.details["basis"]
    ):
        current_events, outside_window_count = run_concurrently(
            output.spark, current_feeds.all_events, current_feeds.count_outside
        )
        seasons = matching.collect_event_seasons(current_events)
        affected_id_dfs.append(
            changes.find_changed_events(stored_games, current_events)
        )
        if changed_seasons := sorted(set(seasons) ^ set(table.details["seasons"])):
            affected_id_dfs.append(
                changes.find_events_to_rematch(
                    stored_games, feeds.schedule_games, changed_seasons
                )
            )

    affected_ids = materialize(
        output.measure(
            union_all(affected_id_dfs).distinct(), affected_events="count(*)"
        ),
        "affected",
    )
    pruned_feeds = replace(
        current_feeds,
        odds_snapshots=changes.prune_odds_history(
            affected_ids, current_feeds.odds_snapshots
        ),
    )
    events_to_rebuild = current_events.select(*EVENT_MASTER_SCHEMA).join(
        affected_ids, "event_id"
    )
    outdated, rebuilt = run_concurrently(
        output.spark,
        lambda: materialize(stored_games.join(affected_ids, "event_id"), "outdated"),
        lambda: materialize(
            _build_rows(pruned_feeds, events_to_rebuild, seasons, readings), "rebuilt"
        ),
    )
    table.upsert(
        rebuilt,
        outdated,
        progress=progress,
        seasons=seasons,
        basis=basis,
        outside=outside_window_count,
    )
    return changes.classify_changes(outdated, rebuilt, COMPARED_COLUMNS).select(
        "event_id", "refresh"
    )


def _build_rows(
    feeds: Feeds,
    parsed_events: DataFrame,
    seasons: list[int],
    readings: PartitionedTable,
) -> DataFrame:
    located_events = materialize(feeds.locate(parsed_events, seasons), "located")
    game_hours = weather.get_game_hours(located_events.filter(games.IS_ENRICHED))
    return games.enrich(
        located_events,
        feeds.odds_snapshots,
        prefilter_by_keys(readings.read_beside(game_hours), game_hours),
        feeds.rules,
    )


def _filter_by_watermarks(feeds: Feeds, comparison: str, progress: Watermarks) -> Feeds:
    """Filter each feed to responses that landed before (`<`) or at or after (`>=`) its watermark."""
    filtered_feeds = {
        name: getattr(feeds, name).filter(
            f"landed_at {comparison} {time_literal(datetime.fromisoformat(watermark))}"
        )
        for name, watermark in progress.items()
    }
    return replace(feeds, **filtered_feeds)


def _advance_watermarks(feeds: Feeds, watermarks: Watermarks) -> Watermarks:
    next_watermark_expr = "max(landed_at) + INTERVAL 1 MICROSECOND AS moment"
    incremental_feeds = _filter_by_watermarks(feeds, ">=", watermarks)
    upper_bounds = union_all(
        getattr(incremental_feeds, name).selectExpr(
            f"'{name}' AS feed", next_watermark_expr
        )
        for name in watermarks
    )
    new_watermarks = {
        row.feed: row.moment.isoformat() for row in upper_bounds.collect() if row.moment
    }
    return {
        name: max(watermark, new_watermarks.get(name, watermark))
        for name, watermark in watermarks.items()
    }
