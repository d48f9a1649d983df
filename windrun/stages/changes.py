"""Finding the rows of a stored game table that newly landed responses can change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.functions.numbers import EPSILON
from windrun.functions.times import time_literal
from windrun.operators.joins import lookup_join
from windrun.sources.schemas import EVENT_TEXT_COLUMNS, GAME_TABLE_SCHEMA
from windrun.stages.games import IS_ENRICHED
from windrun.stages.matching import MATCHUP_KEY, get_candidate_games, with_matchup_key
from windrun.stages.weather import (
    READING_KEY,
    parse_hourly_entries,
    explode_required_hours,
    with_start_hour,
)


def find_changed_events(stored: DataFrame, events: DataFrame) -> DataFrame:
    """The ids of events that are new, gone, or now described by another entry."""
    described = f"struct({', '.join(EVENT_TEXT_COLUMNS)})"
    before = stored.selectExpr("event_id", f"{described} AS before")
    after = events.selectExpr("event_id", f"{described} AS after")
    return (
        before.join(after, "event_id", "full")
        .filter("NOT before <=> after")
        .select("event_id")
    )


def get_earliest_new_quotes(new_odds: DataFrame) -> DataFrame:
    """Each event with the `snapshot_ts` of its earliest new decimal snapshot."""
    decimal = new_odds.filter("odds_format = 'decimal'")
    return decimal.groupBy("event_id").agg(F.expr("min(snapshot_ts) AS snapshot_ts"))


def find_repriced_events(quoted: DataFrame) -> DataFrame:
    """Of stored games with their `earliest_new_quotes`, the ids of those for which it lies before the start."""
    return quoted.filter(f"{IS_ENRICHED} AND snapshot_ts <= commence_time").select(
        "event_id"
    )


def find_events_with_new_weather(
    stored: DataFrame, new_weather: DataFrame
) -> DataFrame:
    """The ids of games with a new reading for one of their hours."""
    needed = explode_required_hours(
        with_start_hour(stored.filter(IS_ENRICHED), "commence_time")
    )
    revised = parse_hourly_entries(new_weather).select(*READING_KEY).distinct()
    return lookup_join(
        needed.select("event_id", *READING_KEY), revised, READING_KEY, "left_semi"
    ).select("event_id")


def find_events_to_rematch(
    stored: DataFrame, schedule: DataFrame, seasons: Sequence[int]
) -> DataFrame:
    """The ids of events with a candidate game in seasons that are newly read, or no longer."""
    meetings = get_candidate_games(schedule, seasons).select(*MATCHUP_KEY).distinct()
    keyed = with_matchup_key(stored, "commence_time").select("event_id", *MATCHUP_KEY)
    return lookup_join(keyed, meetings, MATCHUP_KEY, "left_semi").select("event_id")


def prune_odds_history(affected: DataFrame, odds: DataFrame) -> DataFrame:
    """The odds that landed since any of the events was first quoted.

    A scan of two columns finds that moment. The bookmaker lists in all older files are then skipped.
    """
    own = lookup_join(
        odds.select("event_id", "landed_at"), affected, ["event_id"], "left_semi"
    )
    (since,) = own.selectExpr("min(landed_at)").first()
    return (
        odds.limit(0)
        if since is None
        else odds.filter(f"landed_at >= {time_literal(since)}")
    )


def classify_changes(
    before: DataFrame, after: DataFrame, compared: Sequence[str]
) -> DataFrame:
    """The later table's compared columns, and `refresh`: `inserted`, `updated` or `unchanged`."""

    def same(column: str) -> str:
        equal = f"{column} <=> earlier.{column}"
        close = f"abs({column} - earlier.{column}) <= {EPSILON}"
        return (
            f"({equal} OR {close})" if GAME_TABLE_SCHEMA[column] == "double" else equal
        )

    earlier = before.selectExpr("event_id", f"struct({', '.join(compared)}) AS earlier")
    return after.join(earlier, "event_id", "left").selectExpr(
        "event_id",
        *compared,
        f"""CASE WHEN earlier IS NULL THEN 'inserted'
                 WHEN {" AND ".join(map(same, compared))} THEN 'unchanged'
                 ELSE 'updated' END AS refresh""",
    )
