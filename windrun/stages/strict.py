"""Build the strict game table: scored games with complete American odds and start-time weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.functions.quotes import first_market_quote, is_full_quote
from windrun.functions.wind import wind_into
from windrun.operators.joins import lookup_join
from windrun.stages.local_weather import START_KEY, aggregate_weather_around_start
from windrun.stages.matching import attach_nearest_event
from windrun.stages.odds import attach_american_quote
from windrun.stages.schedule import flatten_listings
from windrun.stages.venues import join_venues
from windrun.workspace import materialize

SEASONS = (2022, 2023, 2024, 2025)

# Rejection reasons and their SQL conditions, in evaluation order.
GAME_REJECT_RULES = {
    "unknown_stadium": "known_stadium IS NULL",
    "no_score": "total_runs IS NULL",
    "bad_date": "game_date IS NULL",
}
ODDS_REJECT_RULES = {
    "no_event": "event_id IS NULL",
    "no_snapshot": "snapshot_ts IS NULL",
    "no_data": "quote.failed",
    "no_market": "quote.market IS NULL",
    "incomplete_odds": "NOT full_quote",
}
WEATHER_REJECT_RULES = {"no_weather": "readings IS NULL"}

STRICT_COLUMNS = [
    "listing_id",
    "game_pk",
    "game_date",
    "stadium_id",
    "compass_bearing",
    "away_score",
    "home_score",
    "total_runs",
    "total_line",
    "odds_over",
    "odds_under",
    "wind_direction",
    "wind_speed_mph",
    "temp_f",
    "humidity",
    "differential",
    "wind_into",
]


def validate_games(
    schedule: DataFrame,
    stadiums: DataFrame,
    events: DataFrame,
    odds: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Return one row per listing with `STRICT_COLUMNS`, `event_id` and a rejection `reason` (null if valid)."""
    listings = flatten_listings(schedule).select(
        "listing_id",
        "game_pk",
        *START_KEY,
        "home_team",
        "away_team",
        "home_score",
        "away_score",
    )
    # Materialize because each join below rereads the games to get its join keys.
    games = materialize(attach_nearest_event(listings, events).distinct(), "identified")
    quote = F.struct(
        F.expr("bookmakers IS NULL AS failed"),
        first_market_quote("bookmakers").alias("market"),
    )
    with_quotes = attach_american_quote(
        games.select("listing_id", "event_id", "game_date"), odds, quote
    )
    bearings = stadiums.selectExpr(
        "stadium_id", "compass_bearing", "true AS known_stadium"
    )
    joined = (
        join_venues(
            lookup_join(
                games, aggregate_weather_around_start(games, weather), START_KEY
            ),
            bearings,
        )
        .join(with_quotes.select("listing_id", "snapshot_ts", "quote"), "listing_id")
        .withColumns(
            {
                "total_runs": F.expr("home_score + away_score"),
                "total_line": F.col("quote.market.total_line"),
                "odds_over": F.col("quote.market.over_odds"),
                "odds_under": F.col("quote.market.under_odds"),
                "full_quote": is_full_quote("quote.market"),
                "wind_into": wind_into("wind_direction", "compass_bearing"),
            }
        )
    )
    reject_rules = {**GAME_REJECT_RULES, **ODDS_REJECT_RULES, **WEATHER_REJECT_RULES}
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in reject_rules.items()
    )
    validated = joined.withColumns(
        {
            "differential": F.expr("total_runs - total_line"),
            "reason": F.expr(f"CASE {when_clauses} END"),
            "event_id": F.expr(
                f"IF({' OR '.join(GAME_REJECT_RULES.values())}, NULL, event_id)"
            ),
        }
    )
    return validated.select(*STRICT_COLUMNS, "event_id", "reason")
