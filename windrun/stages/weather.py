"""Parse hourly UTC weather and compute its weighted mean over the first hours of a game."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrun.functions.names import join_quoted_names
from windrun.functions.times import floor_hour, parse_hour_text
from windrun.functions.wind import circular_direction, wind_along, wind_category
from windrun.operators.columns import evaluate_once
from windrun.operators.dedupe import keep_latest
from windrun.operators.joins import lookup_where, reduce_for_keys, prefilter_by_keys
from windrun.sources.schemas import HOURLY_SOURCE_FIELDS, WEATHER_COLUMNS

# Weights for a game's start hour and the hours that follow it.
HOUR_WEIGHTS = (1.0, 1.0, 0.5)
READING_KEY = ["stadium_id", "reading_ts"]
SLOT_KEY = ["stadium_id", "start_hour"]
# Deduplication order: the latest response takes precedence, then the last array position within it.
PRECEDENCE_COLUMNS = ["response_id", "list_pos"]
LACKS_WEATHER = " AND ".join(f"{column} IS NULL" for column in WEATHER_COLUMNS)

_EXPLODE_HOUR_OFFSETS = f"explode(sequence(0, {len(HOUR_WEIGHTS) - 1})) AS hour_no"


def explode_hours(responses: DataFrame) -> DataFrame:
    """Explode `hourly.time` into rows with `list_pos` and `clock_time` (null if unparseable)."""
    hours = responses.selectExpr(
        "*", "posexplode(hourly.time) AS (list_pos, hour_text)"
    )
    return hours.withColumn("clock_time", evaluate_once(parse_hour_text("hour_text")))


def parse_hourly_entries(responses: DataFrame) -> DataFrame:
    """Return one row per parseable hour in each response. Short or missing value arrays yield nulls."""
    value_exprs = [
        f"nanvl(get(hourly.{source}, list_pos), NULL) AS {column}"
        for column, source in HOURLY_SOURCE_FIELDS.items()
    ]
    valid_hours = explode_hours(responses).filter("clock_time IS NOT NULL")
    return valid_hours.selectExpr(
        "stadium_id", "clock_time AS reading_ts", *PRECEDENCE_COLUMNS, *value_exprs
    )


def latest_readings(entries: DataFrame) -> DataFrame:
    """Return the latest entry per stadium and timestamp. Its nulls are never filled from older entries."""
    return keep_latest(entries, READING_KEY, PRECEDENCE_COLUMNS)


def count_response_errors(responses: DataFrame) -> DataFrame:
    """Return a single row counting failed responses and unparseable hours, ignoring duplicate deliveries."""
    hours = responses.selectExpr(
        "response_id",
        "hourly.time IS NULL AS failed",
        "posexplode_outer(hourly.time) AS (list_pos, hour_text)",
    )
    errors = hours.filter(parse_hour_text("hour_text").isNull()).distinct()
    return errors.selectExpr(
        "count_if(failed) AS failed_responses", "count(list_pos) AS unreadable_hours"
    )


def with_start_hour(games: DataFrame, start: str) -> DataFrame:
    """Add `start_hour`. Games in the same slot (stadium and start hour) share the same weather."""
    return games.withColumn("start_hour", floor_hour(start))


def explode_required_hours(slots: DataFrame) -> DataFrame:
    """Explode each slot into one row per `reading_ts` needed to compute its weather."""
    return slots.selectExpr("*", _EXPLODE_HOUR_OFFSETS).selectExpr(
        "* EXCEPT (hour_no)", "start_hour + hour_no * INTERVAL 1 HOUR AS reading_ts"
    )


def slot_weather(entries: DataFrame) -> DataFrame:
    """Compute weighted means and a `readings` count for every slot with at least one entry.

    Null values and their weights are excluded. `wind_dir` is an arithmetic mean and `circular_dir`
    is a circular mean. This uses a single aggregation, so it also supports streaming DataFrames.
    """
    weights_by_hour = {
        f"hour_{offset}": weight for offset, weight in enumerate(HOUR_WEIGHTS)
    }
    # Stored readings are already deduplicated per hour and no longer have `list_pos`.
    order_by = join_quoted_names(
        name for name in PRECEDENCE_COLUMNS if name in entries.columns
    )
    latest_reading_expr = (
        f"max_by(struct({join_quoted_names(WEATHER_COLUMNS)}), struct({order_by}))"
    )
    agg_exprs = [
        F.expr(f"{latest_reading_expr} FILTER (WHERE hour_no = {offset}) AS {hour}")
        for offset, hour in enumerate(weights_by_hour)
    ]
    slots = (
        entries.selectExpr("*", _EXPLODE_HOUR_OFFSETS)
        .groupBy(
            "stadium_id", F.expr("reading_ts - hour_no * INTERVAL 1 HOUR AS start_hour")
        )
        .agg(*agg_exprs)
    )

    def weighted_mean(template: str) -> str:
        terms = [
            (template.format(hour=hour), weight)
            for hour, weight in weights_by_hour.items()
        ]
        weighted_sum = " + ".join(
            f"coalesce({value} * {weight}D, 0D)" for value, weight in terms
        )
        total_weight = " + ".join(
            f"IF({value} IS NULL, 0D, {weight}D)" for value, weight in terms
        )
        return f"try_divide({weighted_sum}, {total_weight})"

    means = slots.selectExpr(
        *SLOT_KEY,
        " + ".join(f"int({hour} IS NOT NULL)" for hour in weights_by_hour)
        + " AS readings",
        *(
            f"{weighted_mean('{hour}.' + column)} AS {column}"
            for column in WEATHER_COLUMNS
        ),
        f"{weighted_mean('sin(radians({hour}.wind_dir))')} AS mean_sine",
        f"{weighted_mean('cos(radians({hour}.wind_dir))')} AS mean_cosine",
    )
    circular_mean = circular_direction("mean_sine", "mean_cosine")
    return means.withColumn("circular_dir", circular_mean).drop(
        "mean_sine", "mean_cosine"
    )


def classify_wind(games: DataFrame, require_bearing: bool = False) -> DataFrame:
    """Add `wind_category` and `wind_vector` from wind speed, wind direction and the stadium's bearing."""
    wind_columns = ("wind_speed_mph", "wind_dir", "compass_bearing")
    return games.withColumns(
        {
            "wind_category": wind_category(*wind_columns, require_bearing),
            "wind_vector": wind_along(*wind_columns),
        }
    )


def get_game_hours(games: DataFrame) -> DataFrame:
    """Return the (stadium, hour) keys needed for each game's weather, without deduplicating across games."""
    return explode_required_hours(with_start_hour(games, "commence_time")).select(
        *READING_KEY
    )


def get_game_readings(games: DataFrame, entries: DataFrame) -> DataFrame:
    """Return only the latest readings the games need. Nearly all other hours are filtered out before any shuffle."""
    return reduce_for_keys(entries, get_game_hours(games), latest_readings)


def add_weather(
    games: DataFrame,
    readings: DataFrame,
    eligible: str = "true",
    circular_wind: bool = False,
    require_bearing: bool = False,
) -> DataFrame:
    """Join slot weather to the games that satisfy `eligible`, replacing any existing weather columns.

    With `circular_wind`, wind direction uses a circular mean: 350 and 10 degrees average to 0 instead of 180.
    """
    keyed_games = with_start_hour(
        games.drop(*WEATHER_COLUMNS, "circular_dir"), "commence_time"
    )
    joined = lookup_where(
        keyed_games, slot_weather(readings).drop("readings"), SLOT_KEY, eligible
    ).drop("start_hour")
    if circular_wind:
        joined = joined.withColumn("wind_dir", F.col("circular_dir"))
    return classify_wind(joined, require_bearing)


def find_missing_ranges(starts: DataFrame, responses: DataFrame) -> DataFrame:
    """Find ranges of consecutive hours in which scheduled games are missing temperature or wind data."""
    slots = (
        with_start_hour(starts, "game_date")
        .groupBy(*SLOT_KEY)
        .agg(F.expr("count(*) AS listings"))
    )
    is_usable = (
        "temp_f IS NOT NULL AND wind_speed_mph IS NOT NULL AND wind_dir IS NOT NULL"
    )
    flagged_entries = parse_hourly_entries(responses).selectExpr(
        *READING_KEY, *PRECEDENCE_COLUMNS, f"{is_usable} AS usable"
    )
    required_hours = explode_required_hours(slots)
    usable_readings = latest_readings(
        prefilter_by_keys(flagged_entries, required_hours.select(*READING_KEY))
    ).filter("usable")
    missing_hours = required_hours.join(usable_readings, READING_KEY, "left_anti")
    # Listings are already aggregated per slot, so each stadium's window partition is bounded by the date range.
    hour_rank = F.dense_rank().over(
        Window.partitionBy("stadium_id").orderBy("reading_ts")
    )
    with_range_key = missing_hours.withColumn("place", hour_rank).selectExpr(
        "*", "reading_ts - place * INTERVAL 1 HOUR AS run"
    )
    slot_ranges = with_range_key.groupBy(*SLOT_KEY, "run", "listings").agg(
        F.expr("min(reading_ts) AS first_hour"), F.expr("max(reading_ts) AS last_hour")
    )
    ranges = slot_ranges.groupBy("stadium_id", "run").agg(
        F.expr("min(first_hour) AS first_hour"),
        F.expr("max(last_hour) AS last_hour"),
        F.expr("sum(listings) AS listings"),
    )
    length_expr = "(last_hour - first_hour) div INTERVAL 1 HOUR + 1 AS missing_hours"
    return ranges.selectExpr(
        "stadium_id", "first_hour", "last_hour", length_expr, "listings"
    )
