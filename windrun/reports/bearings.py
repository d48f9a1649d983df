"""Estimate each stadium's compass bearing from the wind reported at its games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.functions.numbers import zero_if_tiny
from windrun.functions.times import floor_hour
from windrun.functions.wind import angular_distance, circular_direction
from windrun.operators.joins import reduce_for_keys
from windrun.stages.schedule import flatten_listings
from windrun.stages.weather import (
    PRECEDENCE_COLUMNS,
    READING_KEY,
    parse_hourly_entries,
    latest_readings,
)
from windrun.workspace import materialize

# Maps the scorer's wind description to the angle the wind comes from, relative to the batter's line of sight.
REPORTED_ANGLES = {
    "blowing in": 0,
    "left to right": 90,
    "blowing out": 180,
    "right to left": 270,
}


def count_wind_reports(schedule: DataFrame) -> DataFrame:
    """Count the listings that report wind above 0 mph, per stadium, hour and `angle`."""
    direction_expr = r"regexp_extract(weather.wind, r'^0*[1-9][0-9]* mph, (.*)\z')"
    when_clauses = " ".join(
        f"WHEN '{description}' THEN {angle}"
        for description, angle in REPORTED_ANGLES.items()
    )
    reports = flatten_listings(schedule).select(
        "listing_id",
        "stadium_id",
        floor_hour("game_date").alias("reading_ts"),
        F.expr(f"CASE {direction_expr} {when_clauses} END AS angle"),
    )
    return (
        reports.dropna()
        .distinct()
        .groupBy(*READING_KEY, "angle")
        .agg(F.expr("count(*) AS listings"))
    )


def estimate_bearings(
    stadiums: DataFrame, schedule: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compare each stadium's bearing with the circular mean of the bearings implied by its wind reports.

    The implied bearing is the measured wind direction minus the reported angle. `concentration` is the mean
    resultant length: 1 when all reports agree and near 0 when they show no consistent direction.
    """
    reports = materialize(count_wind_reports(schedule), "wind-reports")
    directions = parse_hourly_entries(responses).select(
        *READING_KEY, *PRECEDENCE_COLUMNS, "wind_dir"
    )
    readings = reduce_for_keys(
        directions, reports.select(*READING_KEY), latest_readings
    ).filter("wind_dir IS NOT NULL")
    mean_exprs = [
        F.expr(
            f"sum(listings * {trig_fn}(radians(wind_dir - angle))) / sum(listings) AS mean_{trig_fn}"
        )
        for trig_fn in ("sin", "cos")
    ]
    mean_vectors = (
        reports.join(readings, READING_KEY)
        .groupBy("stadium_id")
        .agg(F.expr("sum(listings) AS observations"), *mean_exprs)
    )
    estimates = stadiums.join(mean_vectors, "stadium_id", "left").select(
        "stadium_id",
        "compass_bearing",
        F.expr("coalesce(observations, 0) AS observations"),
        zero_if_tiny("hypot(mean_sin, mean_cos)").alias("concentration"),
        circular_direction("mean_sin", "mean_cos").alias("estimated_bearing"),
    )
    return estimates.withColumn(
        "gap_degrees",
        F.round(angular_distance("estimated_bearing", "compass_bearing"), 6),
    )
