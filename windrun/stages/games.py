"""Build the game table by matching events to games and adding stadiums, odds and weather."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.stages.matching import match_games
from windrun.stages.odds import (
    LACKS_ODDS,
    ODDS_HISTORY_START,
    get_closing_odds,
    attach_odds_and_settle,
    settle_bets,
    with_era,
)
from windrun.stages.venues import IS_USABLE, OPEN_AIR, ROOFED, UNUSABLE, locate
from windrun.stages.weather import LACKS_WEATHER, add_weather, classify_wind

# Only these games get odds and weather. All others stay in the table without them.
IS_ENRICHED = f"{IS_USABLE} AND era = 'new'"

# Backfill metrics, as aggregate expressions over the merged master table.
BACKFILL_COUNTS = {
    "stored_events": "count_if(found_on IS NULL)",
    "new_events": "count(found_on)",
    "duplicates_dropped": "coalesce(sum(sightings), 0) - count(found_on)",
}
MATCH_COUNTS = {
    "matched_complete": "count_if(sheet = 'Main')",
    "matched_incomplete": "count_if(sheet = 'Extras')",
}
SEGMENT_COUNTS = {
    "main": f"count_if(segment = '{OPEN_AIR}')",
    "indoor_extras": f"count_if(segment = '{ROOFED}')",
    "extras": f"count_if(segment = '{UNUSABLE}')",
}
ENRICHMENT_COUNTS = {
    "archived": f"count_if({IS_USABLE} AND era = 'old')",
    "missing_odds": f"count_if({IS_ENRICHED} AND {LACKS_ODDS})",
    "missing_weather": f"count_if({IS_ENRICHED} AND {LACKS_WEATHER})",
}


class Rules(NamedTuple):
    """Options for building the game table. Each flag replaces a simple default with a more accurate rule.

    `nearest_start` matches each event of a double-header to its own game, `circular_wind` uses the circular mean of
    wind directions, and `require_bearing` leaves the wind unclassified when a field's bearing is unknown. Games before
    `odds_cutoff` are archived without odds or weather.
    """

    nearest_start: bool = False
    circular_wind: bool = False
    require_bearing: bool = False
    odds_cutoff: datetime = ODDS_HISTORY_START


def locate_events(
    events: DataFrame,
    schedule: DataFrame,
    stadiums: DataFrame,
    seasons: Sequence[int] | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Join each event to its game and stadium, and add `segment` and `era`."""
    matched = match_games(events, schedule, seasons, rules.nearest_start)
    return with_era(
        locate(matched, stadiums, eligible="sheet = 'Main'"), rules.odds_cutoff
    )


def enrich(
    games: DataFrame, odds: DataFrame, readings: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Add weather and closing odds to the output of `locate_events`, and settle the bets.

    Materialise `games` first, because it is read more than once.
    """
    games_with_weather = add_weather(
        games, readings, IS_ENRICHED, rules.circular_wind, rules.require_bearing
    )
    return attach_odds_and_settle(
        games_with_weather, get_closing_odds(games.filter(IS_ENRICHED), odds)
    )


def finalize_sheet(sheet: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Add stadium, segment, bet settlement and wind class columns to a stored game sheet."""
    with_totals = locate(sheet, stadiums).withColumn(
        "total_runs", F.expr("home_score + away_score")
    )
    return classify_wind(settle_bets(with_totals))


def get_usable_games(sheet: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Finalize the sheet and return its open-air and roofed games, the input to reports and models."""
    return finalize_sheet(sheet, stadiums).filter(IS_USABLE)


def compute_stage_counts(games: DataFrame) -> DataFrame:
    """Count the rows each stage kept, dropped or left incomplete, in a single pass over the built game table."""
    counts = {**BACKFILL_COUNTS, **MATCH_COUNTS, **SEGMENT_COUNTS, **ENRICHMENT_COUNTS}
    per_year = games.groupBy(F.expr("year(commence_time) AS year")).agg(
        *(F.expr(f"{aggregate} AS {metric}") for metric, aggregate in counts.items())
    )
    totals = per_year.selectExpr(
        "count(year) AS seasons",
        *(f"coalesce(sum({metric}), 0) AS {metric}" for metric in counts),
    )
    return totals.unpivot([], totals.columns, "metric", "row_count")
