"""Fallback matching with relaxed criteria for events that the matching stage left unmatched.

An event's team name matches a listing's if it is a suffix of it. Listings are exploded by the name suffixes that
occur in events, which keeps the match an equi-join. Candidates are counted with a range window, which avoids
generating event-listing pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrun.functions.text import fold_name
from windrun.functions.times import seconds_between
from windrun.operators.columns import union_all
from windrun.operators.joins import lookup_join, nearest_join
from windrun.operators.ordering import sum_between
from windrun.stages.matching import (
    MATCHUP_KEY,
    get_candidate_games,
    collect_event_seasons,
    match_games,
    with_matchup_key,
)
from windrun.stages.schedule import (
    COMPETITIVE_GAME_TYPES,
    SIDES,
    filter_schedule,
    flatten_listings,
)
from windrun.workspace import materialize

# Maximum gap between the start times of an event and a candidate listing. Must not exceed one day.
MATCH_TOLERANCE_SECONDS = 24 * 3600
PROPOSAL_COLUMNS = ("listing_id", "game_pk", "stadium_id", "total_runs")

_BLOCKING_KEY = ["sport_key", "teams", "day"]


def diagnose_extras(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each event that `match_games` routes to `Extras`, with its `reason` and nearest candidate listing.

    `candidates` counts the scored, competitive, same-league listings within tolerance that are not already matched.
    """
    seasons = collect_event_seasons(events)
    matched = materialize(match_games(events, schedule, seasons), "matched")
    diagnosed = _with_reason(
        matched.filter("sheet = 'Extras'").select(*events.columns), schedule, seasons
    )
    key_exprs = (
        f"{_build_team_pair_key('home', 'away')} AS teams",
        "date(commence_time) AS day",
    )
    extras = materialize(
        _with_normalized_names(diagnosed).selectExpr("*", *key_exprs), "extras"
    )

    matched_game_ids = matched.filter("sheet = 'Main'").select("game_pk").distinct()
    candidates = materialize(
        _explode_blocking_keys(
            _get_unmatched_listings(schedule, matched_game_ids), extras
        ),
        "offers",
    )
    nearest = nearest_join(
        extras, candidates, _BLOCKING_KEY, "commence_time", "game_date", "listing_id"
    )
    with_counts = lookup_join(
        nearest,
        _count_candidates_within_tolerance(extras, candidates),
        [*_BLOCKING_KEY, "commence_time"],
        fact_keys=extras,
    )
    proposals = with_counts.withColumn(
        "gap_seconds", seconds_between("commence_time", "game_date").cast("bigint")
    )
    return proposals.selectExpr(
        "event_id",
        "reason",
        "coalesce(candidates, 0) AS candidates",
        *(
            f"IF(candidates > 0, {name}, NULL) AS {name}"
            for name in (*PROPOSAL_COLUMNS, "gap_seconds")
        ),
    )


def _with_reason(
    extras: DataFrame, schedule: DataFrame, seasons: Sequence[int]
) -> DataFrame:
    matchups = (
        get_candidate_games(schedule, seasons)
        .selectExpr(*MATCHUP_KEY, "true AS listed")
        .distinct()
    )
    return lookup_join(
        with_matchup_key(extras, "commence_time"), matchups, MATCHUP_KEY
    ).selectExpr(
        *extras.columns,
        """CASE WHEN commence_time IS NULL THEN 'bad_start'
                WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
                WHEN listed THEN 'incomplete_listing'
                ELSE 'no_match' END AS reason""",
    )


def _with_normalized_names(games: DataFrame) -> DataFrame:
    return games.withColumns({side: fold_name(f"{side}_team") for side in SIDES})


def _build_team_pair_key(left: str, right: str) -> str:
    return f"IF({left} < {right}, concat({left}, '|', {right}), concat({right}, '|', {left}))"


def _get_unmatched_listings(
    schedule: DataFrame, matched_game_ids: DataFrame
) -> DataFrame:
    scored = _with_normalized_names(
        flatten_listings(
            filter_schedule(schedule, COMPETITIVE_GAME_TYPES, scored_only=True)
        )
    )
    complete = scored.select(
        "sport_key", "game_date", *SIDES, *PROPOSAL_COLUMNS
    ).dropna()
    return materialize(
        lookup_join(complete, matched_game_ids, ["game_pk"], "left_anti").distinct(),
        "free-listings",
    )


def _explode_blocking_keys(listings: DataFrame, extras: DataFrame) -> DataFrame:
    """Explode each listing into one row per team-name suffix pair and day on which an event could match it."""

    def get_team_names(games: DataFrame) -> DataFrame:
        return (
            games.selectExpr("sport_key", "explode(array(home, away)) AS name")
            .filter("name != ''")
            .distinct()
        )

    suffix_expr = "explode(transform(sequence(1, length(name)), start -> substr(name, start))) AS ending"
    event_team_names = get_team_names(extras).withColumnRenamed("name", "ending")
    matching_suffixes = lookup_join(
        get_team_names(listings).selectExpr("*", suffix_expr),
        event_team_names,
        ["sport_key", "ending"],
        "left_semi",
    )
    suffixes_by_name = materialize(
        matching_suffixes.groupBy("sport_key", "name").agg(
            F.collect_list("ending").alias("own")
        ),
        "endings",
    )
    for side in SIDES:
        listings = lookup_join(
            listings,
            suffixes_by_name.toDF("sport_key", side, f"{side}s"),
            ["sport_key", side],
            "inner",
        )

    pairs_expr = f"flatten(transform(homes, one -> transform(aways, other -> {_build_team_pair_key('one', 'other')})))"
    days_expr = "explode(sequence(date(game_date) - 1, date(game_date) + 1)) AS day"
    with_team_pairs = listings.selectExpr(
        "*", f"explode(array_distinct({pairs_expr})) AS teams"
    )
    return with_team_pairs.selectExpr(
        "sport_key", "teams", days_expr, "game_date", *PROPOSAL_COLUMNS
    )


def _count_candidates_within_tolerance(
    extras: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count `candidates` per blocking key and start time.

    Window partitions are bounded: each spans three days, with at most one row per second.
    """
    event_starts = extras.selectExpr(
        *_BLOCKING_KEY, "commence_time", "true AS asked"
    ).dropna()
    timeline = (
        union_all(
            [
                event_starts,
                candidates.selectExpr(
                    *_BLOCKING_KEY, "game_date AS commence_time", "listing_id"
                ),
            ]
        )
        .groupBy(*_BLOCKING_KEY, "commence_time")
        .agg(F.expr("count(listing_id) AS listings"), F.expr("any(asked) AS asked"))
    )
    offset_seconds = seconds_between(
        "CAST(day AS timestamp_ntz)", "commence_time"
    ).cast("bigint")
    candidate_count = sum_between(
        "listings",
        Window.partitionBy(*_BLOCKING_KEY).orderBy(offset_seconds),
        -MATCH_TOLERANCE_SECONDS,
        MATCH_TOLERANCE_SECONDS,
    )
    return (
        timeline.withColumn("candidates", candidate_count)
        .filter("asked")
        .drop("listings", "asked")
    )
