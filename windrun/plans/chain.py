"""Jobs that run the end-to-end pipeline from the raw feeds to the game table.

Events are backfilled from `first_season` through `end_date`, and each run reports how many feed events fall
outside that date range. See `games.Rules` for the other options.
"""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from windrun.operators.columns import union_all
from windrun.operators.dedupe import require_unique
from windrun.plans.feeds import FEED_TABLES, Feeds
from windrun.reports import weather as weather_reports
from windrun.sources.output import JobOutput
from windrun.sources.schemas import (
    EVENT_MASTER_SCHEMA,
    GAME_SHEET_SCHEMA,
    GAME_TABLE_SCHEMA,
)
from windrun.sources.tables import fingerprint_tables
from windrun.stages import events, games, odds, weather
from windrun.workspace import materialize

RULE_SETS = {
    "standard": games.Rules(),
    "nearest_start": games.Rules(nearest_start=True),
    "circular_wind": games.Rules(circular_wind=True),
    "require_bearing": games.Rules(require_bearing=True),
    "all_three": games.Rules(
        nearest_start=True, circular_wind=True, require_bearing=True
    ),
}
_REPORT_INPUT_COLUMNS = (
    "event_id",
    "commence_time",
    "total_runs",
    "stadium_id",
    "compass_bearing",
    "segment",
    "era",
)


def game_table_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_season: int = events.FIRST_SEASON,
    end_date: date = events.END_DATE,
    nearest_start: bool = False,
    circular_wind: bool = False,
    require_bearing: bool = False,
    odds_cutoff: datetime = odds.ODDS_HISTORY_START,
) -> DataFrame:
    """Build the game table: backfill events, match them to the schedule, and join stadiums, odds and weather.

    Returns one row for every event; only usable games in the odds era are enriched with odds and weather.
    Validates that `event_id` is unique, then writes `game_table` partitioned by segment and era.

    Each stage is checkpointed under `stages`. If the inputs are unchanged, a rerun resumes after the last
    completed stage.
    """
    output = JobOutput(spark, output_dir, "game_table_build")
    rules = games.Rules(nearest_start, circular_wind, require_bearing, odds_cutoff)
    feeds = Feeds.read(spark, data_dir, first_season, end_date, rules)
    input_fingerprint = fingerprint_tables(
        spark, data_dir, FEED_TABLES, first_season, end_date, rules
    )

    def write_game_table() -> DataFrame:
        master = output.stage(
            "event_master", feeds.merged_master, input_fingerprint
        ).select(*EVENT_MASTER_SCHEMA)
        located_games = output.stage(
            "located",
            lambda: feeds.locate(events.parse_start_times(master)),
            input_fingerprint,
        )
        enriched_games = output.stage(
            "enriched", lambda: feeds.enrich(located_games), input_fingerprint
        )
        require_unique(enriched_games, "event_id")
        metric_exprs = {
            "game_table_rows": "count(*)",
            **games.SEGMENT_COUNTS,
            **games.ENRICHMENT_COUNTS,
        }
        return output.write(
            output.measure(enriched_games.select(*GAME_TABLE_SCHEMA), **metric_exprs),
            "game_table",
            ["segment", "era"],
        )

    return feeds.run_and_report(output, write_game_table)


def feeds_to_wind_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_season: int = events.FIRST_SEASON,
    end_date: date = events.END_DATE,
    nearest_start: bool = False,
    circular_wind: bool = False,
    require_bearing: bool = False,
    odds_cutoff: datetime = odds.ODDS_HISTORY_START,
) -> DataFrame:
    """Compute the Over rate by wind category directly from the feeds.

    Returns one row per segment and wind category, excluding pushes. `over_rate` counts games without a line
    as not Over, while `decided_over_rate` excludes them. Writes `wind_report`.
    """
    output = JobOutput(spark, output_dir, "feeds_to_wind_report")
    rules = games.Rules(nearest_start, circular_wind, require_bearing, odds_cutoff)
    feeds = Feeds.read(spark, data_dir, first_season, end_date, rules)

    def write_wind_report() -> DataFrame:
        eligible_games = (
            feeds.locate(feeds.all_events())
            .filter(games.IS_ENRICHED)
            .select(*_REPORT_INPUT_COLUMNS)
        )
        enriched_games = feeds.enrich(materialize(eligible_games, "located"))
        report = weather_reports.build_wind_summary(
            weather_reports.drop_pushes(enriched_games)
        )
        return output.write(output.measure(report, games="sum(games)"), "wind_report")

    return feeds.run_and_report(output, write_wind_report)


def wind_report_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_season: int = events.FIRST_SEASON,
    end_date: date = events.END_DATE,
) -> DataFrame:
    """Measure how the wind report changes when the default pipeline rules are replaced by more rigorous ones.

    Returns the `feeds_to_wind_report` rows for each of `RULE_SETS`. `changed_games` counts events that are
    missing from the standard report or differ from it in segment, wind or differential. The event merge and
    the odds and weather enrichment run once for all five rule sets. Writes `wind_sensitivity`.
    """
    output = JobOutput(spark, output_dir, "wind_report_sensitivity")
    feeds = Feeds.read(spark, data_dir, first_season, end_date)

    def write_sensitivity_report() -> DataFrame:
        all_events = feeds.all_events()
        match_variants = union_all(
            replace(feeds, rules=games.Rules(nearest_start=nearest_start))
            .locate(all_events)
            .selectExpr(*_REPORT_INPUT_COLUMNS, f"{nearest_start} AS nearest_start")
            for nearest_start in (False, True)
        )
        located_games = materialize(match_variants.filter(games.IS_ENRICHED), "located")
        readings = weather.get_game_readings(
            located_games, weather.parse_hourly_entries(feeds.weather_hourly)
        )
        closing_odds = odds.get_closing_odds(
            located_games.select("event_id", "commence_time").distinct(),
            feeds.odds_snapshots,
        )
        enriched_games = weather_reports.drop_pushes(
            odds.attach_odds_and_settle(
                weather.add_weather(located_games, readings), closing_odds
            )
        )
        return output.write(
            weather_reports.compute_wind_sensitivity(enriched_games, RULE_SETS),
            "wind_sensitivity",
        )

    return feeds.run_and_report(output, write_sensitivity_report)


def feeds_to_game_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_season: int = events.FIRST_SEASON,
    end_date: date = events.END_DATE,
    nearest_start: bool = False,
    circular_wind: bool = False,
    require_bearing: bool = False,
    odds_cutoff: datetime = odds.ODDS_HISTORY_START,
) -> DataFrame:
    """Build the game sheet, the input to reports and models, from the feeds.

    Returns one row per usable game in the odds era. Writes `game_sheet.parquet`, so the output directory can
    be used as a `data_dir` once the stadiums table is added.
    """
    output = JobOutput(spark, output_dir, "feeds_to_game_sheet")
    rules = games.Rules(nearest_start, circular_wind, require_bearing, odds_cutoff)
    feeds = Feeds.read(spark, data_dir, first_season, end_date, rules)

    def write_game_sheet() -> DataFrame:
        game_sheet = (
            feeds.game_rows().filter(games.IS_ENRICHED).select(*GAME_SHEET_SCHEMA)
        )
        return output.write(
            output.measure(game_sheet, games="count(*)"), "game_sheet.parquet"
        )

    return feeds.run_and_report(output, write_game_sheet)


def stage_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_season: int = events.FIRST_SEASON,
    end_date: date = events.END_DATE,
    nearest_start: bool = False,
    circular_wind: bool = False,
    require_bearing: bool = False,
    odds_cutoff: datetime = odds.ODDS_HISTORY_START,
) -> DataFrame:
    """Count events at each pipeline stage to show where games are dropped.

    Returns twelve counts, ranging from stored and new events to usable games with missing odds or weather.
    Writes `stage_audit`.
    """
    output = JobOutput(spark, output_dir, "stage_audit")
    rules = games.Rules(nearest_start, circular_wind, require_bearing, odds_cutoff)
    feeds = Feeds.read(spark, data_dir, first_season, end_date, rules)
    return feeds.run_and_report(
        output,
        lambda: output.write(
            games.compute_stage_counts(feeds.game_rows()), "stage_audit"
        ),
    )
