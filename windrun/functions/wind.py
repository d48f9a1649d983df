"""Wind features relative to the batter.

`direction` is where the wind blows from and `bearing` is where the batter faces, both in degrees,
so equal values mean a direct headwind.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from windrun.functions.numbers import EPSILON, zero_if_tiny

# Cone half-angles, in degrees, for classifying wind as a headwind or tailwind and as blowing straight in.
CATEGORY_CONE = 50
INTO_CONE = 45
STRONG_WIND_MPH = 10


def _relative_angle_sql(direction: str, bearing: str) -> str:
    return f"pmod({direction} - {bearing}, 360)"


def _rounded_angle_sql(direction: str, bearing: str) -> str:
    """Round the relative angle to nine decimals, so float error cannot put 270.02 - 140.02 below the 130 boundary."""
    return f"(rint({_relative_angle_sql(direction, bearing)} * 1e9) / 1e9)"


def _within_cone_sql(angle: str, half_angle: int) -> str:
    return f"({angle} <= {half_angle} OR {angle} >= {360 - half_angle})"


def wind_category(
    speed: str, direction: str, bearing: str, require_bearing: bool = False
) -> Column:
    """Classify wind as `Headwind`, `Tailwind` or `Crosswind`. Return null if speed or direction is null.

    A null bearing yields `Crosswind`, or null if `require_bearing` is set.
    """
    angle = _rounded_angle_sql(direction, bearing)
    required_columns = (
        (speed, direction, bearing) if require_bearing else (speed, direction)
    )
    any_null = " OR ".join(f"{column} IS NULL" for column in required_columns)
    return F.expr(f"""
        CASE WHEN {any_null} THEN NULL
             WHEN {_within_cone_sql(angle, CATEGORY_CONE)} THEN 'Headwind'
             WHEN {angle} BETWEEN {180 - CATEGORY_CONE} AND {180 + CATEGORY_CONE} THEN 'Tailwind'
             ELSE 'Crosswind' END""")


def wind_into(direction: str, bearing: str) -> Column:
    """Return `Yes` if the wind blows straight in from the field, otherwise `No` (including for null inputs)."""
    return F.expr(
        f"IF({_within_cone_sql(_rounded_angle_sql(direction, bearing), INTO_CONE)}, 'Yes', 'No')"
    )


def wind_strength(
    category: str, speed: str, threshold_mph: float = STRONG_WIND_MPH
) -> Column:
    """Append `_Strong` or `_Weak` to the category based on speed. Return null if the category is null."""
    return F.expr(
        f"concat({category}, IF({speed} > {threshold_mph}D, '_Strong', '_Weak'))"
    )


def wind_along(speed: str, direction: str, bearing: str) -> Column:
    """Return the headwind component: positive towards the batter, negative when blowing out."""
    return zero_if_tiny(
        f"{speed} * cos(radians({_relative_angle_sql(direction, bearing)}))"
    )


def wind_across(
    speed: str, direction: str, bearing: str, from_left: bool = False
) -> Column:
    """Return the crosswind component: positive from the batter's right, or from the left if `from_left` is set."""
    sign = -1 if from_left else 1
    return zero_if_tiny(
        f"{sign} * {speed} * sin(radians({_relative_angle_sql(direction, bearing)}))"
    )


def bearing_components(bearing: str) -> dict[str, Column]:
    """Encode the bearing as unit vector components, so 359 degrees is adjacent to 0 degrees."""
    return {
        "batt_x": zero_if_tiny(f"cos(radians({bearing}))"),
        "batt_y": zero_if_tiny(f"sin(radians({bearing}))"),
    }


def circular_direction(mean_sine: str, mean_cosine: str) -> Column:
    """Return the circular mean direction in [0, 360), or null if the directions cancel out."""
    angle = f"pmod(round(degrees(atan2({mean_sine}, {mean_cosine})), 6), 360)"
    return F.expr(f"IF(hypot({mean_sine}, {mean_cosine}) >= {EPSILON}, {angle}, NULL)")


def angular_distance(first: str, second: str) -> Column:
    """Return the smallest angle between two directions, from 0 to 180 degrees."""
    angle = _relative_angle_sql(first, second)
    return F.expr(f"least({angle}, 360 - {angle})")
