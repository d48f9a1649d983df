"""Totals market reports: line movement, bookmaker comparisons and strategy backtests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrun.functions import quotes
from windrun.functions.betting import STAKE
from windrun.functions.times import floor_hour, seconds_between
from windrun.functions.wind import STRONG_WIND_MPH
from windrun.operators.columns import evaluate_once, expand_struct
from windrun.operators.dedupe import keep_latest
from windrun.operators.joins import lookup_join
from windrun.operators.ordering import (
    with_previous,
    with_range_blocks,
    with_running_total,
)
from windrun.stages.odds import get_closing_quotes
from windrun.stages.venues import OPEN_AIR
from windrun.workspace import materialize

SNAPSHOT_KEY = ["event_id", "snapshot_ts"]
# A line that changes by this many runs or more raises an alert.
ALERT_THRESHOLD_RUNS = 1.0
# Theta sketches retain 2^13 hashes: counts are exact up to that many events, with about 1.1% error above it.
SKETCH_SIZE_LOG2 = 13


def extract_snapshot_lines(odds: DataFrame) -> DataFrame:
    """Extract each snapshot's `total_line` regardless of odds format, or null if it has none."""
    first_quotes = odds.select(
        *SNAPSHOT_KEY,
        "response_id",
        expand_struct(quotes.first_complete_quote("bookmakers")),
    )
    return first_quotes.select(*SNAPSHOT_KEY, "response_id", "total_line")


def summarize_line_movement(events: DataFrame, odds: DataFrame) -> DataFrame:
    """Summarize each event's line movement from its first snapshot to its start time.

    Aggregates per block and then per event to handle skew, so no single task reads all snapshots
    of a heavily polled event.
    """
    start_times = events.select("event_id", "commence_time")
    pregame_lines = lookup_join(
        extract_snapshot_lines(odds), start_times, ["event_id"], "inner", fact_keys=odds
    ).filter("snapshot_ts <= commence_time")
    lines = keep_latest(pregame_lines, SNAPSHOT_KEY, ["response_id"]).filter(
        "total_line IS NOT NULL"
    )
    with_offsets = lines.withColumn(
        "at", seconds_between("commence_time", "snapshot_ts")
    )
    intervals = with_range_blocks(with_offsets, "block", SNAPSHOT_KEY).selectExpr(
        "event_id",
        "block",
        "at AS first_at",
        "at AS last_at",
        *(
            f"total_line AS {prefix}_line"
            for prefix in ("opening", "last", "low", "high")
        ),
        "1L AS snapshots",
        "0L AS moves",
        "0D AS line_seconds",
    )
    event_intervals = _merge_line_intervals(
        _merge_line_intervals(intervals, ["event_id", "block"]), ["event_id"]
    )
    # Offsets are relative to the event start and therefore negative: the last line lasts -last_at seconds.
    weighted_avg_expr = "try_divide(line_seconds - last_line * last_at, -first_at)"
    return event_intervals.selectExpr(
        "event_id",
        "snapshots",
        "opening_line",
        "last_line",
        "low_line",
        "high_line",
        "moves",
        f"coalesce({weighted_avg_expr}, last_line) AS time_weighted_line",
    )


def _merge_line_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive line intervals into one interval per key, with the same aggregate columns."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    lagged = intervals.withColumns(
        {
            "held_line": F.lag("last_line").over(window),
            "held_at": F.lag("last_at").over(window),
        }
    )
    return lagged.groupBy(*keys).agg(
        F.expr("min(first_at) AS first_at"),
        F.expr("max(last_at) AS last_at"),
        F.expr("min_by(opening_line, first_at) AS opening_line"),
        F.expr("max_by(last_line, last_at) AS last_line"),
        F.expr("min(low_line) AS low_line"),
        F.expr("max(high_line) AS high_line"),
        F.expr("sum(snapshots) AS snapshots"),
        F.expr("sum(moves) + count_if(opening_line != held_line) AS moves"),
        F.expr(
            "sum(line_seconds + coalesce(held_line * (first_at - held_at), 0)) AS line_seconds"
        ),
    )


def build_line_history(odds: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of lines per event and bookmaker.

    Each row covers consecutive snapshots with the same line. Snapshots are exploded by bookmaker only
    after the lag, and only the changes are passed downstream.
    """
    snapshot_quotes = odds.select(
        *SNAPSHOT_KEY,
        "response_id",
        evaluate_once(quotes.complete_quotes("bookmakers")).alias("quotes"),
    )
    snapshot_lines = snapshot_quotes.select(
        *SNAPSHOT_KEY, "response_id", quotes.bookmaker_lines("quotes").alias("lines")
    )
    snapshots = materialize(
        keep_latest(snapshot_lines, SNAPSHOT_KEY, ["response_id"]).drop("response_id"),
        "bookmaker-lines",
    )

    window_args = (["event_id"], "block", ["snapshot_ts"])
    lagged = with_previous(
        with_range_blocks(snapshots, "block", SNAPSHOT_KEY),
        "before",
        F.col("lines"),
        *window_args,
    )
    explode_books_expr = "explode(array_union(map_keys(lines), coalesce(map_keys(before), array()))) AS sportbook"
    changes = (
        with_running_total(lagged, "snapshot_no", F.lit(1), *window_args)
        .selectExpr("*", explode_books_expr)
        .selectExpr(
            "* EXCEPT (lines, before)",
            "lines[sportbook] AS line",
            "before[sportbook] AS line_before",
        )
        .filter("NOT line <=> line_before")
    )
    opens_version = F.expr("int(line IS NOT NULL)")
    numbered_changes = with_running_total(
        changes, "opened", opens_version, ["event_id", "sportbook"], *window_args[1:]
    )

    # A change opens a version if its line is non-null, and closes one if the previous line was non-null.
    boundaries_expr = "stack(2, true, int(opened), false, int(opened) - int(line IS NOT NULL)) AS (opens, version_no)"
    snapshot_struct = "struct(snapshot_ts, snapshot_no, line)"
    versions = (
        numbered_changes.selectExpr("*", boundaries_expr)
        .filter("IF(opens, line, line_before) IS NOT NULL")
        .groupBy("event_id", "sportbook", "version_no")
        .agg(
            F.expr(f"max(IF(opens, {snapshot_struct}, NULL)) AS first"),
            F.expr(f"max(IF(opens, NULL, {snapshot_struct})) AS next"),
        )
    )
    snapshot_counts = snapshots.groupBy("event_id").agg(
        F.expr("count(*) AS all_snapshots")
    )
    return lookup_join(
        versions, snapshot_counts, ["event_id"], "inner", fact_keys=snapshots
    ).selectExpr(
        "event_id",
        "sportbook",
        "version_no",
        "first.line AS total_line",
        "first.snapshot_ts AS valid_from",
        "next.snapshot_ts AS valid_to",
        "coalesce(next.snapshot_no, all_snapshots + 1) - first.snapshot_no AS snapshots",
        "CASE WHEN next.line IS NOT NULL THEN 'moved' WHEN next IS NOT NULL THEN 'withdrawn' END AS ended_by",
    )


def with_window_start(lines: DataFrame) -> DataFrame:
    """Add `window_start`, the snapshot timestamp truncated to the hour."""
    return lines.withColumn("window_start", floor_hour("snapshot_ts"))


def aggregate_hourly_lines(lines: DataFrame) -> DataFrame:
    """Compute the open, close, low, high and mean line per event and `window_start`. Expects deduplicated input."""
    sort_key = "struct(snapshot_ts, response_id)"
    return lines.groupBy("event_id", "window_start").agg(
        F.expr("count(*) AS snapshots"),
        F.expr(f"min_by(total_line, {sort_key}) AS open_line"),
        F.expr(f"max_by(total_line, {sort_key}) AS close_line"),
        F.expr("min(total_line) AS low_line"),
        F.expr("max(total_line) AS high_line"),
        F.expr("avg(total_line) AS mean_line"),
    )


def detect_line_jumps(
    lines: DataFrame, threshold_runs: float = ALERT_THRESHOLD_RUNS
) -> DataFrame:
    """Return lines that differ from the previous line by at least `threshold_runs`.

    Expects one row per event and snapshot timestamp.
    """
    with_blocks = with_range_blocks(
        lines.select(*SNAPSHOT_KEY, "total_line"), "block", SNAPSHOT_KEY
    )
    line_struct = F.struct("snapshot_ts", "total_line")
    lagged = with_previous(
        with_blocks, "previous", line_struct, ["event_id"], "block", ["snapshot_ts"]
    )
    return lagged.selectExpr(
        *SNAPSHOT_KEY,
        "previous.snapshot_ts AS previous_ts",
        "previous.total_line AS previous_line",
        "total_line",
        "total_line - previous.total_line AS line_change",
    ).filter(f"abs(line_change) >= {threshold_runs}")


def get_closing_books(events: DataFrame, odds: DataFrame) -> DataFrame:
    """Return a `books` array per event with each bookmaker's first closing quote, if that quote is valid."""
    closing_quotes = get_closing_quotes(
        events, odds, quotes.complete_quotes("bookmakers")
    )
    valid_books_expr = """filter(quote, (book, place) ->
        array_position(quote.sportbook, book.sportbook) = place + 1
        AND book.total_line IS NOT NULL AND book.over_odds > 1 AND book.under_odds > 1)"""
    return closing_quotes.select(
        "event_id", evaluate_once(F.expr(valid_books_expr)).alias("books")
    ).filter("size(books) > 0")


def compute_consensus(closing_books: DataFrame) -> DataFrame:
    """Compute each event's median line, consensus (most common) line and best odds at the consensus line.

    Takes the output of `get_closing_books`. An event's quotes come from one snapshot and are already
    in one row, so no shuffle is needed.
    """
    with_sorted_lines = closing_books.selectExpr(
        "*", "sort_array(books.total_line) AS lines"
    )
    line_counts_expr = """transform(array_distinct(lines), line ->
        named_struct('against', -size(filter(lines, other -> other = line)), 'line', line))"""
    with_consensus = with_sorted_lines.selectExpr(
        "*", f"array_min({line_counts_expr}).line AS consensus_line"
    )

    def build_best_odds_expr(side: str) -> str:
        return f"""array_min(transform(filter(books, book -> book.total_line = consensus_line),
            book -> named_struct('cost', -book.{side}_odds, 'book', book.sportbook))) AS best_{side}"""

    return with_consensus.selectExpr(
        "*", build_best_odds_expr("over"), build_best_odds_expr("under")
    ).selectExpr(
        "event_id",
        "bigint(size(lines)) AS books",
        "(lines[int((size(lines) - 1) div 2)] + lines[int(size(lines) div 2)]) / 2 AS median_line",
        "array_max(lines) - array_min(lines) AS line_spread",
        "consensus_line",
        "-best_over.cost AS best_over_odds",
        "best_over.book AS best_over_book",
        "-best_under.cost AS best_under_odds",
        "best_under.book AS best_under_book",
    )


def build_bookmaker_scorecard(
    closing_books: DataFrame, matched_events: DataFrame
) -> DataFrame:
    """Compare closing lines with actual runs scored, per bookmaker and season."""
    results = matched_events.filter("total_runs IS NOT NULL").selectExpr(
        "event_id", "year(commence_time) AS season", "total_runs"
    )
    quotes_with_results = closing_books.join(results, "event_id").selectExpr(
        "season", "total_runs", "inline(books)"
    )
    return quotes_with_results.groupBy("sportbook", "season").agg(
        F.expr("count(*) AS quotes"),
        F.expr("count_if(total_runs > total_line) AS overs"),
        F.expr("count_if(total_runs < total_line) AS unders"),
        F.expr("count_if(total_runs = total_line) AS pushes"),
        F.expr("avg(total_runs - total_line) AS mean_differential"),
        F.expr("avg(abs(total_runs - total_line)) AS mean_abs_error"),
        F.expr("avg(1 / over_odds + 1 / under_odds - 1) AS mean_margin"),
    )


def estimate_bookmaker_coverage(odds: DataFrame) -> DataFrame:
    """Estimate the number of distinct events each bookmaker quotes, per month and overall (`ALL`).

    The overall estimate merges the monthly sketches. A merged theta sketch retains the lowest hashes,
    so the estimate is unaffected by row order or duplicates.
    """
    snapshot_books = odds.select(
        *SNAPSHOT_KEY,
        F.explode(quotes.quoting_bookmakers("bookmakers")).alias("sportbook"),
    ).filter("sportbook IS NOT NULL")
    month = F.expr("trunc(CAST(snapshot_ts AS date), 'MONTH') AS month")
    monthly_sketches = snapshot_books.groupBy("sportbook", month).agg(
        F.expr("min(snapshot_ts) AS first_seen"),
        F.expr("max(snapshot_ts) AS last_seen"),
        F.expr(f"theta_sketch_agg(xxhash64(event_id), {SKETCH_SIZE_LOG2}) AS events"),
    )
    period_sketches = monthly_sketches.selectExpr(
        "*", "explode(array(left(string(month), 7), 'ALL')) AS period"
    )
    sketch_union_expr = f"theta_union_agg(events, {SKETCH_SIZE_LOG2})"
    return period_sketches.groupBy("sportbook", "period").agg(
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr(f"theta_sketch_estimate({sketch_union_expr}) AS approx_events"),
    )


def backtest_wind_strategy(games: DataFrame) -> DataFrame:
    """Compute daily and cumulative profit from betting Over in strong tailwinds and Under in strong headwinds.

    Includes always-Over and always-Under strategies as baselines.
    """
    wind_side_expr = f"""IF(wind_speed_mph > {STRONG_WIND_MPH},
        CASE wind_category WHEN 'Tailwind' THEN 'Over' WHEN 'Headwind' THEN 'Under' END, NULL)"""
    strategies = f"'always_over', 'Over', 'always_under', 'Under', 'follow_wind', {wind_side_expr}"
    bets = (
        games.filter(f"segment = '{OPEN_AIR}' AND outcome IS NOT NULL")
        .selectExpr("*", f"stack(3, {strategies}) AS (strategy, side)")
        .selectExpr(
            "strategy",
            "CAST(commence_time AS date) AS bet_date",
            "side",
            "outcome",
            "CASE side WHEN 'Over' THEN over_odds WHEN 'Under' THEN under_odds END AS odds",
        )
        .filter("odds IS NOT NULL")
    )
    profit_expr = (
        f"{STAKE} * CASE outcome WHEN side THEN odds - 1 WHEN 'Push' THEN 0 ELSE -1 END"
    )
    daily_totals = bets.groupBy("strategy", "bet_date").agg(
        F.expr("count(*) AS bets"),
        F.expr("count_if(outcome = side) AS wins"),
        F.expr(f"sum({profit_expr}) AS profit"),
    )
    # Bets are already aggregated by day, so each window partition is bounded by the number of dates.
    window = Window.partitionBy("strategy").orderBy("bet_date")
    running_totals = daily_totals.withColumn("running", F.sum("profit").over(window))
    return running_totals.withColumn("peak", F.max("running").over(window)).selectExpr(
        "strategy",
        "bet_date",
        "bets",
        "wins",
        "round(profit, 2) AS profit",
        "round(running, 2) AS running_profit",
        "round(greatest(peak, 0) - running, 2) AS drawdown",
    )
