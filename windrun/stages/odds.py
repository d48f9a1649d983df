"""Join games to the latest totals quote as of their start time, and settle the bets."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrun.functions import quotes
from windrun.functions.betting import american_to_decimal, payout, settle_outcome
from windrun.functions.times import time_literal
from windrun.operators.columns import ensure_columns, expand_struct
from windrun.operators.joins import as_of_join, get_latest_as_of
from windrun.operators.ordering import number_first_rows
from windrun.sources.schemas import ODDS_COLUMNS

# The odds feed has no history before this timestamp, so earlier games are archived without odds.
ODDS_HISTORY_START = datetime(2023, 5, 3, 5, 30)
LACKS_ODDS = " AND ".join(f"{column} IS NULL" for column in ODDS_COLUMNS)


def with_era(games: DataFrame, cutoff: datetime = ODDS_HISTORY_START) -> DataFrame:
    """Add `era`: `old` before the cutoff, `new` at or after it, and null if the start time is missing."""
    cutoff_literal = time_literal(cutoff)
    era = f"CASE WHEN commence_time < {cutoff_literal} THEN 'old' WHEN commence_time >= {cutoff_literal} THEN 'new' END"
    return games.withColumn("era", F.expr(era))


def get_closing_quotes(events: DataFrame, odds: DataFrame, quote: Column) -> DataFrame:
    """Extract `quote` from each event's latest decimal odds snapshot at or before its start time.

    Snapshots without a quote are included so that a withdrawn market does not fall back to a stale quote.
    """
    decimal_odds = odds.filter("odds_format = 'decimal'")
    start_times = events.select("event_id", "commence_time")
    return get_latest_as_of(
        decimal_odds, start_times, "snapshot_ts", "response_id", quote.alias("quote")
    )


def get_closing_odds(events: DataFrame, odds: DataFrame) -> DataFrame:
    """Return the four odds columns for each event with a decimal odds snapshot at or before its start time."""
    closing_quotes = get_closing_quotes(
        events, odds, quotes.first_complete_quote("bookmakers")
    )
    return closing_quotes.select("event_id", "response_id", "snapshot_ts", "quote.*")


def settle_bets(games: DataFrame) -> DataFrame:
    """Add `differential`, `outcome` and both payouts from `total_runs` and the odds columns."""
    with_outcomes = games.withColumns(
        {
            "differential": F.expr("total_runs - total_line"),
            "outcome": settle_outcome("total_runs", "total_line"),
        }
    )
    return with_outcomes.withColumns(
        {
            "over_payout": payout("Over", "outcome", "over_odds"),
            "under_payout": payout("Under", "outcome", "under_odds"),
        }
    )


def attach_odds_and_settle(games: DataFrame, closing_odds: DataFrame) -> DataFrame:
    """Replace each game's odds with its closing odds and settle the bets. Unmatched games get null odds."""
    odds_lookup = closing_odds.select("event_id", *ODDS_COLUMNS)
    return settle_bets(games.drop(*ODDS_COLUMNS).join(odds_lookup, "event_id", "left"))


def mark_missing_odds(sheet: DataFrame) -> DataFrame:
    """Settle bets with the existing odds. Set `backfill` to `still_missing` if all odds are null, otherwise `kept`."""
    derived_columns = {
        "total_runs": F.expr("home_score + away_score"),
        "backfill": F.expr(f"IF({LACKS_ODDS}, 'still_missing', 'kept')"),
    }
    return settle_bets(ensure_columns(sheet, ODDS_COLUMNS).withColumns(derived_columns))


def retry_missing_odds(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Retry the lookup for rows with no odds and return those rows. `backfill` is `filled` if any value was found."""
    missing = games.filter(LACKS_ODDS)
    status = F.expr(f"IF({LACKS_ODDS}, 'still_missing', 'filled')")
    return attach_odds_and_settle(missing, get_closing_odds(missing, odds)).withColumn(
        "backfill", status
    )


def cap_enrichment(games: DataFrame, cap: int) -> DataFrame:
    """Keep odds only for the first `cap` games in each segment, and add `queue_no` and `within_cap`."""
    ranked = number_first_rows(
        games, "queue_no", ["segment"], "commence_time", "event_id", cap
    )
    return ranked.withColumns(
        {
            "within_cap": F.expr("queue_no IS NOT NULL"),
            "queue_no": F.expr("int(queue_no)"),
            **{
                column: F.expr(f"IF(queue_no IS NULL, NULL, {column})")
                for column in ODDS_COLUMNS
            },
        }
    )


def attach_american_quote(
    listings: DataFrame, odds: DataFrame, quote: Column
) -> DataFrame:
    """Add `snapshot_ts` and `quote` from the event's latest American odds snapshot as of each `game_date`."""
    american_odds = odds.filter("odds_format = 'american'")
    snapshots = american_odds.select(
        "event_id", "snapshot_ts", "response_id", quote.alias("quote")
    )
    return as_of_join(
        listings, snapshots, ["event_id"], "game_date", "snapshot_ts", "response_id"
    )


def price_by_first_over(listings: DataFrame, odds: DataFrame) -> DataFrame:
    """Add `over_under_total` and decimal `odds` from the first Over quote, or a `skip_reason` if unavailable."""
    with_quotes = attach_american_quote(
        listings, odds, quotes.first_over_quote("bookmakers")
    )
    reason = """CASE WHEN game_pk IS NULL OR game_date_text IS NULL THEN 'missing_key'
                     WHEN game_date IS NULL THEN 'bad_date'
                     WHEN event_id IS NULL THEN 'no_event'
                     WHEN quote.total_line IS NULL THEN 'no_market' END"""
    is_priced = F.expr("skip_reason IS NULL")
    columns = {
        "event_id": F.expr("IF(skip_reason = 'missing_key', NULL, event_id)"),
        "over_under_total": F.when(is_priced, F.col("quote.total_line")),
        "odds": F.when(is_priced, american_to_decimal("quote.over_odds")),
    }
    result = with_quotes.withColumn("skip_reason", F.expr(reason)).withColumns(columns)
    return result.select(*listings.columns, "over_under_total", "odds", "skip_reason")


def outcomes_table(odds: DataFrame) -> DataFrame:
    """Explode responses into one row per totals outcome. A response with none keeps one row with positions of -1."""
    response_columns = ["response_id", "event_id", "snapshot_ts", "odds_format"]
    outcomes = quotes.totals_outcomes("bookmakers").alias("outcomes")
    responses = odds.select(*response_columns, outcomes).dropDuplicates(["response_id"])
    decimal_price = F.when(F.expr("odds_format = 'decimal'"), F.col("price")).when(
        F.expr("odds_format = 'american'"), american_to_decimal("price")
    )
    return (
        responses.selectExpr(*response_columns, "inline_outer(outcomes)")
        .fillna(-1, ["book_pos", "market_pos", "outcome_pos"])
        .withColumn("decimal_price", decimal_price)
    )


def compare_quote_rules(odds: DataFrame) -> DataFrame:
    """Apply all three quote selection rules to each response and flag whether their lines agree."""
    quotes_by_rule = F.struct(
        quotes.first_complete_quote("bookmakers").alias("complete"),
        quotes.first_over_quote("bookmakers").alias("first_over"),
        quotes.first_market_quote("bookmakers").alias("first_market"),
    )
    strict_quote = F.when(quotes.is_full_quote("first_market"), F.col("first_market"))
    return (
        odds.select("response_id", "event_id", expand_struct(quotes_by_rule))
        .withColumn("strict", strict_quote)
        .selectExpr(
            "response_id",
            "event_id",
            "complete.total_line AS complete_line",
            "complete.over_odds AS complete_over",
            "complete.under_odds AS complete_under",
            "complete.sportbook AS complete_book",
            "first_over.total_line AS first_over_line",
            "first_over.over_odds AS first_over_price",
            "strict.total_line AS strict_line",
            "strict.over_odds AS strict_over",
            "strict.under_odds AS strict_under",
            """complete.total_line <=> first_over.total_line
               AND complete.total_line <=> strict.total_line AS lines_agree""",
        )
        .distinct()
    )
