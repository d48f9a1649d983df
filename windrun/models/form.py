"""Point-in-time team and stadium features, computed from dates before each game.

History is first reduced to at most `RECENT_GAMES` rows per team and day, and one row per stadium and day. Window
partition sizes are then bounded by the number of days, however many games a team or stadium has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrun.operators.columns import union_all
from windrun.operators.dedupe import keep_earliest
from windrun.operators.joins import lookup_join
from windrun.operators.ordering import sum_between
from windrun.stages.repair import GAME_KEY
from windrun.workspace import materialize

RECENT_GAMES = 10
PARK_LOOKBACK_DAYS = 365

_OPPONENTS = {"home": "away", "away": "home"}


def with_pregame_form(
    games: DataFrame,
    past_games: DataFrame,
    recent_games: int = RECENT_GAMES,
    park_days: int = PARK_LOOKBACK_DAYS,
) -> DataFrame:
    """Add each team's recent scoring, Over rate and rest days, plus stadium scoring, using only earlier UTC dates.

    `games` may be past or upcoming and needs `commence_time`, `home_team`, `away_team` and `stadium_id`. `past_games`
    is deduplicated by game key. Without history, the counts are 0 and the other features are null.
    """
    if min(recent_games, park_days) < 1:
        raise ValueError("Form is measured over at least one game and one day.")
    history_cols = (
        "event_id",
        *GAME_KEY,
        "stadium_id",
        "total_line",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
    )
    history = materialize(
        _with_day(
            keep_earliest(past_games.select(*history_cols), GAME_KEY, ["event_id"])
        ),
        "history",
    )
    target_games = _with_day(games)
    team_form = materialize(
        _team_form(history, target_games, recent_games), "team-form"
    )

    joined = lookup_join(
        target_games,
        _park_form(history, target_games, park_days),
        ["stadium_id", "_day"],
    )
    columns = list(games.columns)
    for side in _OPPONENTS:
        side_form = team_form.selectExpr(
            f"team AS {side}_team", "_day", f"form AS _{side}"
        )
        joined = lookup_join(
            joined, side_form, [f"{side}_team", "_day"], fact_keys=target_games
        )
        columns += [
            f"coalesce(_{side}.games, 0) AS {side}_games",
            *(
                f"_{side}.{name} AS {side}_{name}"
                for name in ("scored", "allowed", "over_rate")
            ),
            f"_day - _{side}._day AS {side}_rest_days",
        ]
    return joined.selectExpr(
        *columns,
        "coalesce(_games, 0) AS park_games",
        "try_divide(_runs, _games) AS park_runs",
    )


def _with_day(games: DataFrame) -> DataFrame:
    return games.selectExpr("*", "unix_date(date(commence_time)) AS _day")


def _team_form(
    history: DataFrame, target_games: DataFrame, recent_games: int
) -> DataFrame:
    """Compute each team's rolling `form` as of the start of each day it appears in `target_games`."""
    is_over = "int(nullif(home_score + away_score - total_line, 0) > 0)"
    side_structs = ", ".join(
        f"struct({side}_team AS team, {side}_score AS scored, {opponent}_score AS allowed, {side == 'home'} AS at_home)"
        for side, opponent in _OPPONENTS.items()
    )
    team_games = history.selectExpr(
        "_day", *GAME_KEY, f"{is_over} AS is_over", f"inline(array({side_structs}))"
    )
    order_cols = ["commence_time", "game_pk", "at_home"]
    # Spark applies this limit within each task, before the shuffle.
    recency_rank = F.row_number().over(
        Window.partitionBy("team", "_day").orderBy(*map(F.desc, order_cols))
    )
    latest_games = team_games.withColumn("from_last", recency_rank).filter(
        f"from_last <= {recent_games}"
    )

    rolling_window = (
        Window.partitionBy("team").orderBy(*order_cols).rowsBetween(1 - recent_games, 0)
    )
    form = F.struct(
        F.count("*").over(rolling_window).alias("games"),
        F.avg("scored").over(rolling_window).alias("scored"),
        F.avg("allowed").over(rolling_window).alias("allowed"),
        F.avg("is_over").over(rolling_window).alias("over_rate"),
        "_day",
    )
    end_of_day_form = (
        latest_games.withColumn("form", form)
        .filter("from_last = 1")
        .select("team", "_day", "form")
    )
    lookup_keys = target_games.selectExpr(
        "explode(array(home_team, away_team)) AS team", "_day", "true AS asked"
    )
    prior_days = (
        Window.partitionBy("team")
        .orderBy("_day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    timeline = union_all([end_of_day_form, lookup_keys.dropna().distinct()])
    return (
        timeline.withColumn("form", F.last("form", ignorenulls=True).over(prior_days))
        .filter("asked")
        .drop("asked")
    )


def _park_form(
    history: DataFrame, target_games: DataFrame, park_days: int
) -> DataFrame:
    """Sum each stadium's games and runs over the `park_days` days preceding each game day."""
    game_runs = history.selectExpr(
        "stadium_id", "_day", "home_score + away_score AS runs"
    )
    daily_totals = (
        union_all([game_runs, target_games.select("stadium_id", "_day").dropna()])
        .groupBy("stadium_id", "_day")
        .agg(F.count("runs").alias("games"), F.sum("runs").alias("runs"))
    )
    stadium_window = Window.partitionBy("stadium_id").orderBy("_day")
    rolling_sums = (
        sum_between(name, stadium_window, -park_days, -1).alias(f"_{name}")
        for name in ("games", "runs")
    )
    return daily_totals.select("stadium_id", "_day", *rolling_sums)
