"""Parse the secondary weather feed (metric units, local time) and aggregate it around game start times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.functions.times import floor_hour
from windrun.functions.weather import (
    celsius_to_fahrenheit,
    condition_label,
    metres_per_second_to_mph,
)
from windrun.functions.wind import circular_direction
from windrun.operators.joins import prefilter_by_keys
from windrun.stages.weather import PRECEDENCE_COLUMNS, latest_readings, explode_hours

# A game uses the readings within this many hours before or after its start time, inclusive.
WINDOW_HOURS = 1
START_KEY = ["stadium_id", "game_date"]
_MEAN_COLUMNS = ("temp_f", "humidity", "wind_speed_mph")


def parse_local_entries(responses: DataFrame) -> DataFrame:
    """Explode responses into hourly rows, converted to UTC, Fahrenheit and mph.

    Drops responses without a UTC offset and entries with an unparseable timestamp.
    """
    hourly_entries = explode_hours(responses.filter("utc_offset_seconds IS NOT NULL"))
    metric_readings = hourly_entries.filter("clock_time IS NOT NULL").selectExpr(
        "stadium_id",
        "clock_time - utc_offset_seconds * INTERVAL 1 SECOND AS reading_ts",
        *PRECEDENCE_COLUMNS,
        "nanvl(get(hourly.temperature_2m, list_pos), NULL) AS temp_f",
        "nanvl(get(hourly.relativehumidity_2m, list_pos), NULL) AS humidity",
        "nanvl(get(hourly.wind_speed_10m, list_pos), NULL) AS wind_speed_mph",
        "nanvl(get(hourly.wind_direction_10m, list_pos), NULL) AS wind_direction",
        "get(hourly.weathercode, list_pos) AS weather_code",
    )
    return metric_readings.withColumns(
        {
            "temp_f": celsius_to_fahrenheit("temp_f"),
            "wind_speed_mph": metres_per_second_to_mph("wind_speed_mph"),
        }
    )


def get_local_readings(responses: DataFrame) -> DataFrame:
    """Return the latest reading for each stadium and UTC timestamp."""
    return latest_readings(parse_local_entries(responses)).drop(*PRECEDENCE_COLUMNS)


def count_conditions(responses: DataFrame) -> DataFrame:
    """Count readings by stadium and weather condition."""
    codes = parse_local_entries(responses).select(
        "stadium_id", "reading_ts", *PRECEDENCE_COLUMNS, "weather_code"
    )
    labelled = latest_readings(codes).withColumn(
        "condition_label", condition_label("weather_code")
    )
    return labelled.groupBy("stadium_id", "condition_label").agg(
        F.expr("count(*) AS readings")
    )


def aggregate_weather_around_start(games: DataFrame, responses: DataFrame) -> DataFrame:
    """Return mean readings and the most frequent weather code for each stadium and `game_date`.

    Start times with no readings in their window are omitted. The range join is implemented as an equi-join on the
    hour and runs once per distinct start time, regardless of how many games share it.
    """
    hour_offsets = f"explode(sequence(-{WINDOW_HOURS}, {WINDOW_HOURS})) AS shift"
    required_hours = (
        games.select(*START_KEY)
        .distinct()
        .selectExpr("*", hour_offsets)
        .withColumn("hour", floor_hour("(game_date + shift * INTERVAL 1 HOUR)"))
    )
    entries = parse_local_entries(responses).withColumn(
        "hour", floor_hour("reading_ts")
    )
    readings = latest_readings(
        prefilter_by_keys(entries, required_hours.select("stadium_id", "hour"))
    )
    readings_in_window = required_hours.join(readings, ["stadium_id", "hour"]).filter(
        f"abs(reading_ts - game_date) <= INTERVAL {WINDOW_HOURS} HOUR"
    )

    measures = {
        **{column: column for column in _MEAN_COLUMNS},
        "sine": "sin(radians(wind_direction))",
        "cosine": "cos(radians(wind_direction))",
    }
    totals_by_code = readings_in_window.groupBy(*START_KEY, "weather_code").agg(
        F.expr("count(*) AS readings"),
        F.expr("min(reading_ts) AS first_read"),
        *(F.expr(f"sum({expr}) AS {name}_sum") for name, expr in measures.items()),
        *(F.expr(f"count({expr}) AS {name}_count") for name, expr in measures.items()),
    )
    frequency_sort_key = "IF(weather_code IS NULL, NULL, struct(-readings, first_read))"
    aggregated = totals_by_code.groupBy(*START_KEY).agg(
        F.expr("int(sum(readings)) AS readings"),
        F.expr(f"min_by(weather_code, {frequency_sort_key}) AS weather_code"),
        *(
            F.expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}")
            for name in measures
        ),
    )
    direction = circular_direction("sine", "cosine").alias("wind_direction")
    return aggregated.select(
        *START_KEY, "readings", *_MEAN_COLUMNS, direction, "weather_code"
    )
