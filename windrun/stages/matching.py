"""Match betting events to scheduled games.

The two feeds have no common ID. The join key is the UTC date plus the unordered pair of normalised
team names, which allows matching with an equi-join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrun.functions.text import normalize_name
from windrun.functions.times import seconds_between
from windrun.operators.bounded import collect_bounded
from windrun.operators.dedupe import keep_earliest
from windrun.operators.joins import as_of_join, lookup_join, nearest_join
from windrun.sources.schemas import MATCH_COLUMNS
from windrun.stages.events import parse_start_times, explode_snapshot_entries
from windrun.stages.schedule import (
    REGULAR_SEASON_GAME_TYPES,
    filter_schedule,
    flatten_listings,
)

MATCHUP_KEY = ["meeting_date", "pairing"]
IS_COMPLETE = " AND ".join(f"{column} IS NOT NULL" for column in MATCH_COLUMNS)
# Years have four digits, which bounds the number of distinct seasons.
MAX_SEASONS = 10_002


def with_matchup_key(games: DataFrame, start: str) -> DataFrame:
    """Add the `MATCHUP_KEY` columns and `home_norm`, derived from the `start` column, `home_team` and `away_team`."""
    normalized = games.withColumns(
        {
            "home_norm": normalize_name("home_team"),
            "away_norm": normalize_name("away_team"),
        }
    )
    has_names = "home_team IS NOT NULL AND away_team IS NOT NULL"
    return normalized.selectExpr(
        "* EXCEPT (away_norm)",
        f"IF({has_names}, CAST({start} AS date), NULL) AS meeting_date",
        "concat_ws('|', sort_array(array(home_norm, away_norm))) AS pairing",
    )


def collect_event_seasons(events: DataFrame) -> list[int]:
    """Collect the distinct event start years in ascending order."""
    years = events.selectExpr("year(commence_time) AS year").distinct()
    rows = collect_bounded(years, MAX_SEASONS, "seasons")
    return sorted(row.year for row in rows if row.year is not None)


def get_candidate_games(schedule: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Return the regular-season listings for `seasons` with their matchup key."""
    listings = flatten_listings(
        filter_schedule(schedule, REGULAR_SEASON_GAME_TYPES, seasons)
    )
    return with_matchup_key(listings, "game_date").selectExpr(
        *MATCHUP_KEY,
        "listing_id",
        "game_date",
        "home_norm AS listed_home",
        *MATCH_COLUMNS,
    )


def match_games(
    events: DataFrame,
    schedule: DataFrame,
    seasons: Sequence[int] | None = None,
    nearest_start: bool = False,
) -> DataFrame:
    """Add each event's game, scores and stadium. Set `sheet` to `Main` if all are present, otherwise `Extras`.

    Events match the day's first listing for their teams, so both events of a double-header get the same game
    unless `nearest_start` is set. Only `seasons` are read, defaulting to the events' start years.
    """
    candidates = get_candidate_games(
        schedule, collect_event_seasons(events) if seasons is None else seasons
    )
    keyed_events = with_matchup_key(events, "commence_time")
    if nearest_start:
        matched = nearest_join(
            keyed_events,
            candidates,
            MATCHUP_KEY,
            "commence_time",
            "game_date",
            "listing_id",
        )
    else:
        matched = lookup_join(
            keyed_events,
            keep_earliest(candidates, MATCHUP_KEY, ["listing_id"]),
            MATCHUP_KEY,
        )
    return matched.selectExpr(
        *events.columns,
        "game_pk",
        "IF(home_norm = listed_home, home_score, away_score) AS home_score",
        "IF(home_norm = listed_home, away_score, home_score) AS away_score",
        "total_runs",
        "stadium_id",
        f"IF({IS_COMPLETE}, 'Main', 'Extras') AS sheet",
    )


def compare_with_nearest(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """Match events to games by nearest start time, and flag where matching by feed order would differ."""
    listings = get_candidate_games(schedule, collect_event_seasons(events)).filter(
        "meeting_date IS NOT NULL"
    )
    deduplicated = listings.select(
        *MATCHUP_KEY, "game_date", "listing_id", "game_pk", "total_runs"
    ).distinct()
    first_per_start = keep_earliest(
        deduplicated,
        [*MATCHUP_KEY, "game_date"],
        ["listing_id"],
        F.expr("count(*) AS listings"),
    )
    # With one row per start time, the window partition size is bounded by the number of seconds in a day.
    matchup_window = Window.partitionBy(*MATCHUP_KEY)
    candidates = first_per_start.withColumns(
        {
            "listings": F.sum("listings").over(matchup_window),
            "first_listing": F.min("listing_id").over(matchup_window),
        }
    )
    keyed_events = with_matchup_key(events, "commence_time").select(
        "event_id", "commence_time", *MATCHUP_KEY
    )
    return nearest_join(
        keyed_events,
        candidates,
        MATCHUP_KEY,
        "commence_time",
        "game_date",
        "listing_id",
    ).select(
        "event_id",
        F.expr("coalesce(listings, 0) AS candidates"),
        "listing_id",
        "game_pk",
        "total_runs",
        seconds_between("commence_time", "game_date")
        .cast("bigint")
        .alias("gap_seconds"),
        F.expr("listing_id != first_listing AS differs_from_first"),
    )


def attach_nearest_event(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Add to each listing the `event_id` with the same matchup key and the nearest start time."""
    candidates = with_matchup_key(events, "commence_time").select(
        *MATCHUP_KEY, "commence_time", "event_id"
    )
    keyed_listings = with_matchup_key(listings, "game_date")
    matched = nearest_join(
        keyed_listings,
        candidates,
        MATCHUP_KEY,
        "game_date",
        "commence_time",
        "event_id",
    )
    return matched.select(*listings.columns, "event_id")


def attach_event_by_start(
    listings: DataFrame, snapshots: DataFrame, same_teams: bool = False
) -> DataFrame:
    """Add the first `event_id` with the listing's exact start time, from the league's latest snapshot as of that time.

    Simultaneous games get the same event unless `same_teams` is set.
    """
    start_keys = ["sport_key", "game_date"]
    team_keys = MATCHUP_KEY if same_teams else []
    games = with_matchup_key(listings, "game_date")
    versions = snapshots.select("sport_key", "snapshot_ts", "response_id")
    as_of_snapshots = as_of_join(
        games.select(*start_keys, *team_keys).distinct(),
        versions,
        ["sport_key"],
        "game_date",
        "snapshot_ts",
        "response_id",
    ).filter("response_id IS NOT NULL")

    entries = parse_start_times(
        explode_snapshot_entries(snapshots, "response_id")
    ).withColumnRenamed("commence_time", "game_date")
    join_keys = ["response_id", "game_date", *team_keys]
    candidates = with_matchup_key(entries, "game_date").select(
        *join_keys, "list_pos", "event_id"
    )
    matched = as_of_snapshots.join(
        keep_earliest(candidates, join_keys, ["list_pos"]), join_keys
    ).select(*start_keys, *team_keys, "event_id")
    return lookup_join(games, matched, [*start_keys, *team_keys]).select(
        *listings.columns, "event_id"
    )
