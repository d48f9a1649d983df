"""Jobs that analyze the totals market."""

from pyspark.sql import DataFrame, SparkSession

from windrun.plans.inputs import sheet_games, stored_events
from windrun.reports import markets as reports
from windrun.sources.output import JobOutput
from windrun.sources.tables import read_table
from windrun.stages.matching import match_games
from windrun.stages.odds import compare_quote_rules


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how far and how often the totals line moved before each event.

    One row per stored event with a line: its opening, last, lowest, highest and time-weighted line, and the
    number of moves.
    """
    odds = read_table(spark, data_dir, "odds_snapshots")
    return reports.summarize_line_movement(stored_events(spark, data_dir), odds)


def bookmaker_line_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each bookmaker's line for point-in-time lookups.

    One row per event, bookmaker and run of consecutive snapshots with the same line, valid from its first
    snapshot until the one in which the line was `moved` or `withdrawn`. Writes `line_history`.
    """
    output = JobOutput(spark, output_dir, "bookmaker_line_history")
    history = reports.build_line_history(read_table(spark, data_dir, "odds_snapshots"))
    written = output.write(output.measure(history, versions="count(*)"), "line_history")
    output.report()
    return written


def closing_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most common closing line and the bookmakers offering the best odds on it.

    One row per stored event, from its latest decimal-odds snapshot before the start time, with the median
    line and the spread between bookmakers.
    """
    odds = read_table(spark, data_dir, "odds_snapshots")
    return reports.compute_consensus(
        reports.get_closing_books(stored_events(spark, data_dir), odds)
    )


def bookmaker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure closing-line accuracy, bias and price margin per bookmaker and season.

    Accuracy and bias compare the closing lines with the runs scored.
    """
    events = stored_events(spark, data_dir)
    closing_quotes = reports.get_closing_books(
        events, read_table(spark, data_dir, "odds_snapshots")
    )
    matched = match_games(events, read_table(spark, data_dir, "schedule_games"))
    return reports.build_bookmaker_scorecard(closing_quotes, matched)


def approx_bookmaker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct events each bookmaker offers totals on, to identify reliable sources.

    One row per bookmaker and month, plus an `ALL` rollup. Counts are exact up to 8,192, with about 1% error
    above that.
    """
    return reports.estimate_bookmaker_coverage(
        read_table(spark, data_dir, "odds_snapshots")
    )


def quote_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the quote selection rules.

    One row per odds response, with the quotes that `price_games`, `odds_by_start_time` and
    `one_shot_game_table` would each select from it.
    """
    return compare_quote_rules(read_table(spark, data_dir, "odds_snapshots"))


def wind_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest betting Over in strong tailwinds and Under in strong headwinds at open-air games.

    One row per strategy and day, with cumulative profit and drawdown on stakes of 100. Always-Over and
    always-Under strategies are included as baselines.
    """
    return reports.backtest_wind_strategy(sheet_games(spark, data_dir))
