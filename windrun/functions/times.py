"""Timestamp helpers. Timestamps are `timestamp_ntz` values in UTC, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from windrun.functions.numbers import zero_if_tiny

# The feeds use two time formats: a timestamp with a UTC offset, and an hourly timestamp without one.
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"
HOUR_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def time_literal(timestamp: datetime) -> str:
    """Return a SQL `TIMESTAMP_NTZ` literal in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.replace(tzinfo=None) - timestamp.utcoffset()
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def parse_time_text(text: str) -> Column:
    """Parse a string like `2024-05-01T12:05:00-07:00` or `...Z` into a UTC timestamp, or null if invalid."""
    epoch_seconds = f"unix_seconds(try_cast({text} AS timestamp_ltz))"
    utc_timestamp = (
        f"timestampadd(SECOND, {epoch_seconds}, {time_literal(datetime(1970, 1, 1))})"
    )
    return F.expr(f"IF({text} RLIKE r'{TIMESTAMP_PATTERN}', {utc_timestamp}, NULL)")


def parse_hour_text(text: str) -> Column:
    """`2024-05-01T19:00` as a timestamp on the same clock; null when unreadable."""
    return F.expr(
        f"IF({text} RLIKE r'{HOUR_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"
    )


def format_iso(timestamp: str) -> Column:
    """Format a timestamp as ISO 8601 with second precision, e.g. `2024-05-01T19:05:00Z`."""
    # Avoid date_format: it converts through the session time zone and shifts times that fall in a DST gap.
    return F.expr(
        f"concat(replace(left(CAST({timestamp} AS string), 19), ' ', 'T'), 'Z')"
    )


def floor_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    midnight = f"CAST(CAST({timestamp} AS date) AS timestamp_ntz)"
    return F.expr(f"{midnight} + hour({timestamp}) * INTERVAL 1 HOUR")


def seconds_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return F.expr(f"CAST(CAST({end} - {start} AS decimal(18, 6)) AS double)")


def calendar_cycles(timestamp: str) -> dict[str, Column]:
    """Encode month and weekday as cyclical sine/cosine features, so December is adjacent to January."""
    angles = {
        "month": f"2 * pi() * month({timestamp}) / 12",
        "dow": f"2 * pi() * weekday({timestamp}) / 7",
    }
    return {
        f"{cycle}_{trig_func}": zero_if_tiny(f"{trig_func}({angle})")
        for cycle, angle in angles.items()
        for trig_func in ("sin", "cos")
    }
