"""Check that every job with an exact result returns the same rows as its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from windrun.operators import joins
from windrun.plans import (
    audits,
    audits_sql,
    chain,
    chain_sql,
    estimates,
    estimates_sql,
    ingest,
    ingest_sql,
    listings,
    listings_sql,
    markets,
    markets_sql,
    picks,
    picks_sql,
    refresh,
    refresh_sql,
    repairs,
    repairs_sql,
    runs,
    runs_sql,
    seasons,
    seasons_sql,
    steps,
    steps_sql,
    weather,
    weather_sql,
)
from windrun.session import changed_settings
from windrun.streaming import games, games_sql, lines, lines_sql

REFERENCE_QUERIES = {
    ingest.event_feed_ingest: ingest_sql.EVENT_ENTRIES,
    ingest.schedule_feed_ingest: ingest_sql.SCHEDULE_RESULTS,
    ingest.odds_feed_ingest: ingest_sql.ODDS_OUTCOMES,
    ingest.boxscore_ingest: ingest_sql.GAME_BOXSCORES,
    ingest.weather_readings_upsert: ingest_sql.WEATHER_READINGS,
    ingest.local_weather_readings: ingest_sql.LOCAL_WEATHER_READINGS,
    ingest.game_details: ingest_sql.GAME_DETAILS,
    ingest.venue_catalog: ingest_sql.VENUE_CATALOG,
    ingest.venue_directory: ingest_sql.VENUE_DIRECTORY,
    steps.event_backfill: steps_sql.BACKFILLED_EVENTS,
    steps.match_events_to_games: steps_sql.MATCHED_GAMES,
    steps.locate_games: steps_sql.LOCATED_GAMES,
    steps.price_games: steps_sql.PRICED_GAMES,
    steps.add_game_weather: steps_sql.GAME_WEATHER,
    steps.finalize_games: steps_sql.FINALIZED_GAMES,
    steps.backfill_missing_odds: steps_sql.BACKFILLED_ODDS,
    steps.enrichment_cap: steps_sql.CAPPED_ENRICHMENT,
    chain.game_table_build: chain_sql.GAME_TABLE,
    chain.feeds_to_wind_report: chain_sql.WIND_REPORT,
    chain.feeds_to_game_sheet: chain_sql.GAME_SHEET,
    chain.stage_audit: chain_sql.STAGE_COUNTS,
    refresh.game_table_refresh: refresh_sql.REFRESHED_GAMES,
    repairs.game_sheet_repair: repairs_sql.REPAIRED_SHEET,
    repairs.extras_recovery: repairs_sql.EXTRAS_PROPOSALS,
    repairs.stadium_bearing_audit: repairs_sql.ESTIMATED_BEARINGS,
    listings.odds_by_start_time: listings_sql.ODDS_BY_START,
    listings.one_shot_game_table: listings_sql.STRICT_GAMES,
    listings.one_shot_reject_reasons: listings_sql.REJECT_REASONS,
    listings.band_weather: listings_sql.WINDOW_WEATHER,
    listings.weather_refetch_ranges: listings_sql.REFETCH_RANGES,
    weather.weather_report_bundle: weather_sql.REPORT_BUNDLE,
    weather.stats_by_outcome: weather_sql.STATS_BY_OUTCOME,
    weather.stats_by_wind: weather_sql.STATS_BY_WIND,
    weather.stats_by_wind_strength: weather_sql.STATS_BY_WIND_STRENGTH,
    weather.stats_by_temp_quartile: weather_sql.STATS_BY_TEMP_QUARTILE,
    weather.stats_by_precip: weather_sql.STATS_BY_PRECIP,
    weather.correlation_matrix: weather_sql.CORRELATIONS,
    weather.weather_payout_cube: weather_sql.PAYOUT_CUBE,
    weather.stadium_weather_slopes: weather_sql.STADIUM_SLOPES,
    weather.wind_averaging_gap: weather_sql.WIND_AVERAGING_COMPARISON,
    weather.weather_condition_hours: weather_sql.CONDITION_HOURS,
    seasons.venue_season_export: seasons_sql.EXPORT_MANIFEST,
    seasons.season_export_refresh: seasons_sql.REFRESHED_SEASONS,
    seasons.season_full_stats: seasons_sql.FULL_STATS,
    seasons.season_final_games: seasons_sql.FINAL_GAMES,
    seasons.season_summary: seasons_sql.SEASON_SUMMARY,
    seasons.venue_season_profile: seasons_sql.VENUE_PROFILES,
    seasons.team_season_totals: seasons_sql.TEAM_TOTALS,
    markets.line_movement: markets_sql.LINE_MOVEMENT,
    markets.bookmaker_line_history: markets_sql.LINE_HISTORY,
    markets.closing_consensus: markets_sql.CLOSING_CONSENSUS,
    markets.bookmaker_scorecard: markets_sql.BOOKMAKER_SCORECARD,
    markets.quote_rule_comparison: markets_sql.QUOTE_RULES,
    markets.wind_strategy_backtest: markets_sql.WIND_BACKTEST,
    audits.snapshot_day_coverage: audits_sql.DAY_COVERAGE,
    audits.event_start_history: audits_sql.START_HISTORY,
    audits.match_nearest_start: audits_sql.NEAREST_MATCHES,
    audits.score_reconciliation: audits_sql.SCORE_FINDINGS,
    audits.empty_column_audit: audits_sql.COLUMN_COMPLETENESS,
    audits.duplicate_members_side_by_side: audits_sql.DUPLICATE_MEMBER_VALUES,
    audits.duplicate_pairs_side_by_side: audits_sql.DUPLICATE_PAIR_VALUES,
    picks.classifier_features: picks_sql.CLASSIFIER_FEATURES,
    picks.align_upcoming_features: picks_sql.ALIGNED_FEATURES,
    runs.engineered_features: runs_sql.ENGINEERED_FEATURES,
    runs.pregame_form_features: runs_sql.PREGAME_FORM,
    runs.normalized_game_table: runs_sql.NORMALIZED_GAMES,
    estimates.baseline_pick_metrics: estimates_sql.BASELINE_METRICS,
    estimates.baseline_confusion_matrix: estimates_sql.BASELINE_CONFUSION,
    games.stream_event_master: games_sql.LIVE_EVENTS_SQL,
    games.stream_game_weather: games_sql.LIVE_GAME_WEATHER_SQL,
    games.stream_wind_report: games_sql.LIVE_WIND_REPORT_SQL,
    games.stream_final_boxscores: games_sql.LIVE_FINAL_GAMES_SQL,
    lines.stream_closing_odds: lines_sql.LIVE_CLOSING_ODDS_SQL,
    lines.stream_line_windows: lines_sql.LIVE_LINE_WINDOWS_SQL,
    lines.stream_line_moves: lines_sql.LIVE_LINE_ALERTS_SQL,
}

# The sample tables are small, so the "large" profile forces the code paths meant for large inputs:
# heavily salted joins instead of broadcast joins, Bloom filter pruning and windows spanning many blocks.
PLANNER_CONFIGS = {
    "small": {},
    "large": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    },
}
LIMIT_OVERRIDES = {
    "small": [],
    "large": [(joins, "ROWS_PER_SALT", 20), (joins, "MAX_BROADCAST_KEYS", 1)],
}


@pytest.fixture(scope="module", params=PLANNER_CONFIGS)
def comparisons(request, spark, mixed_dir):
    """Run the selected tests' comparisons concurrently, since one small job leaves most cores idle."""

    def compare(job):
        assert_matches_sql(job(spark, mixed_dir), mixed_dir, REFERENCE_QUERIES[job])

    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_jobs = [
        params["job"]
        for params in test_params
        if params["comparisons"] == request.param
    ]
    planner_settings = changed_settings(spark, PLANNER_CONFIGS[request.param])
    with planner_settings, pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        4
    ) as pool:
        for override in LIMIT_OVERRIDES[request.param]:
            patch.setattr(*override)
        yield {job: pool.submit(compare, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
