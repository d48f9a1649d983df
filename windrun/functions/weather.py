"""Unit conversions and labels for weather readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MPH_PER_METRE_PER_SECOND = 2.23694

# WMO weather interpretation codes and their labels.
CONDITION_LABELS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    56: "Light freezing drizzle",
    57: "Dense freezing drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    66: "Light freezing rain",
    67: "Heavy freezing rain",
    71: "Slight snow fall",
    73: "Moderate snow fall",
    75: "Heavy snow fall",
    77: "Snow grains",
    80: "Slight rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    85: "Slight snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}


def celsius_to_fahrenheit(celsius: str) -> Column:
    """Convert degrees Celsius to degrees Fahrenheit."""
    return F.expr(f"{celsius} * 9D / 5 + 32")


def metres_per_second_to_mph(speed: str) -> Column:
    """Convert metres per second to miles per hour."""
    return F.expr(f"{speed} * {MPH_PER_METRE_PER_SECOND}D")


def is_wet(precipitation: str) -> Column:
    """Return whether precipitation is greater than zero, treating null as zero."""
    return F.expr(f"coalesce({precipitation} > 0, false)")


def precip_flag(precipitation: str) -> Column:
    """Return `Wet` if there was any precipitation, otherwise `Dry`."""
    return F.when(is_wet(precipitation), "Wet").otherwise("Dry")


def condition_label(code: str) -> Column:
    """Map a WMO weather code to its label, or `Unknown` if the code is null or unrecognized."""
    cases = " ".join(
        f"WHEN {wmo_code} THEN '{label}'"
        for wmo_code, label in CONDITION_LABELS.items()
    )
    return F.expr(f"CASE {code} {cases} ELSE 'Unknown' END")
