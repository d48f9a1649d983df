"""Jobs driven by schedule listings instead of betting events."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.operators.columns import find_all_null_columns
from windrun.operators.joins import lookup_join
from windrun.parallel import run_concurrently
from windrun.plans.inputs import stored_events
from windrun.sources.output import JobOutput
from windrun.sources.tables import read_table, read_tables
from windrun.stages import (
    local_weather,
    matching,
    odds,
    schedule,
    strict,
    venues,
    weather,
)
from windrun.workspace import materialize

log = logging.getLogger(__name__)


def odds_by_start_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    same_teams: bool = False,
) -> DataFrame:
    """Join odds to finished games by start time, without using the event master table.

    Each game is matched to the first event with the same start time in its league's latest snapshot. Its quote
    is the first Over in that event's latest American-odds snapshot, converted to decimal odds. Games that
    cannot be priced are kept with a `skip_reason`. Writes `games_with_odds`.
    """
    output = JobOutput(spark, output_dir, "odds_by_start_time")
    listings, event_snapshots, odds_snapshots = read_tables(
        spark, data_dir, "schedule_games", "event_snapshots", "odds_snapshots"
    )
    id_columns = ("listing_id", "sport_key", "game_pk", "game_date_text", "game_date")
    result_columns = (
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        "total_runs",
    )
    competitive = schedule.flatten_listings(
        schedule.filter_schedule(listings, schedule.COMPETITIVE_GAME_TYPES)
    )
    finished = competitive.filter("detailed_state = 'Final'").select(
        *id_columns, *result_columns
    )
    matched = materialize(
        matching.attach_event_by_start(
            finished, event_snapshots, same_teams
        ).distinct(),
        "identified",
    )
    priced = odds.price_by_first_over(matched, odds_snapshots)
    observed = output.measure(priced, games="count(*)", skipped="count(skip_reason)")
    written = output.write(observed, "games_with_odds")
    output.report()
    return written.select(
        "listing_id", "game_pk", "event_id", "over_under_total", "odds", "skip_reason"
    )


def one_shot_game_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seasons: Sequence[int] = strict.SEASONS,
    stadium_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Build a strict table containing only games with a score, a complete quote and weather.

    Uses the first totals market of the latest American-odds snapshot, and local weather readings within an
    hour of the start time. `one_shot_reject_reasons` gives the reason for every game in `seasons` that is
    excluded, and the run report counts the listings from other seasons.

    Writes `strict_games` with all-null columns dropped. If `total_runs` or `total_line` is entirely null,
    no table is written and the report records an error.
    """
    output = JobOutput(spark, output_dir, "one_shot_game_table")
    is_skipped = f"reason IN {tuple(strict.ODDS_REJECT_RULES)}"
    is_priced = "reason IS NULL OR reason = 'no_weather'"
    validated = output.measure(
        _load_screened_games(spark, data_dir, seasons, stadium_ids),
        games_found=f"count_if({is_skipped} OR {is_priced})",
        games_priced=f"count_if({is_priced})",
        games_skipped=f"count_if({is_skipped})",
        games_enriched="count_if(reason IS NULL)",
    )
    valid_games = materialize(
        validated.filter("reason IS NULL").select(*strict.STRICT_COLUMNS), "strict"
    )
    null_columns, other_season_count = run_concurrently(
        spark,
        lambda: find_all_null_columns(valid_games),
        lambda: _count_other_seasons(spark, data_dir, seasons, stadium_ids),
    )
    if {"total_runs", "total_line"} & set(null_columns):
        error = "No game has both runs and a line, so no table was written."
        log.error(error)
        output.report(listings_outside_seasons=other_season_count, error=error)
    else:
        output.write(valid_games.drop(*null_columns), "strict_games")
        output.report(
            listings_outside_seasons=other_season_count, columns_left_out=null_columns
        )
    return valid_games


def one_shot_reject_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seasons: Sequence[int] = strict.SEASONS,
    stadium_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the reject reason for each regular-season listing that `one_shot_game_table` excludes.

    `reason` is the first validation rule that fails, checked in order from stadium to weather. Writes
    `strict_games_quarantine` partitioned by reason.
    """
    output = JobOutput(spark, output_dir, "one_shot_reject_reasons")
    rejected = _load_screened_games(spark, data_dir, seasons, stadium_ids).filter(
        "reason IS NOT NULL"
    )
    reasons = [
        *strict.GAME_REJECT_RULES,
        *strict.ODDS_REJECT_RULES,
        *strict.WEATHER_REJECT_RULES,
    ]
    observed = output.measure(
        rejected.select("listing_id", "game_pk", "event_id", "reason"),
        **{reason: f"count_if(reason = '{reason}')" for reason in reasons},
    )
    written = output.write(observed, "strict_games_quarantine", ["reason"])
    output.report(
        listings_outside_seasons=_count_other_seasons(
            spark, data_dir, seasons, stadium_ids
        )
    )
    return written


def band_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weather from an hour before each listing's start time to an hour after.

    One row per listing with readings: arithmetic means, the circular mean of the wind direction, and the
    most frequent weather code.
    """
    listings, responses = read_tables(
        spark, data_dir, "schedule_games", "weather_local"
    )
    aggregates = local_weather.aggregate_weather_around_start(
        schedule.flatten_listings(listings), responses
    )
    return lookup_join(
        schedule.get_listing_starts(listings),
        aggregates,
        local_weather.START_KEY,
        "inner",
    ).drop(*local_weather.START_KEY)


def weather_refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly weather data for the collector to refetch.

    One row per stadium and contiguous range of hours that a listing needs and that lack temperature or wind,
    with the number of affected listings.
    """
    listings, stadiums, responses = read_tables(
        spark, data_dir, "schedule_games", "stadiums", "weather_hourly"
    )
    geocoded_stadiums = stadiums.filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    ).select("stadium_id")
    start_times = schedule.get_listing_starts(
        venues.join_venues(listings, geocoded_stadiums, "left_semi")
    )
    return weather.find_missing_ranges(start_times, responses)


def _count_other_seasons(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[int],
    stadium_ids: Sequence[int] | None,
) -> int:
    """Count the regular-season listings outside `seasons`, including those with a null season."""
    listings = read_table(spark, data_dir, "schedule_games")
    regular_season = schedule.filter_schedule(
        listings, schedule.REGULAR_SEASON_GAME_TYPES, None, stadium_ids
    )
    in_seasons = F.col("season").isin([str(season) for season in seasons])
    return (
        regular_season.filter(~in_seasons.eqNullSafe(True))
        .select("listing_id")
        .distinct()
        .count()
    )


def _load_screened_games(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[int],
    stadium_ids: Sequence[int] | None,
) -> DataFrame:
    listings = read_table(spark, data_dir, "schedule_games")
    return strict.validate_games(
        schedule.filter_schedule(
            listings, schedule.REGULAR_SEASON_GAME_TYPES, seasons, stadium_ids
        ),
        read_table(spark, data_dir, "stadiums"),
        stored_events(spark, data_dir),
        *read_tables(spark, data_dir, "odds_snapshots", "weather_local"),
    )
