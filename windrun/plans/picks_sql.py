"""DuckDB SQL equivalents of the pick model's feature tables."""

from windrun.plans.inputs_sql import (
    CLEAN_NUMBERS,
    SHEET,
    WIND_CLASS,
    format_each,
    snap_to_zero,
)

_NUMERIC = """latitude over_odds temp_f pressure_msl rel_humidity dew_point apparent_temp wind_speed_mph
    wind_gusts_mph precipitation wind_vector wind_head wind_cross""".split()
_CATEGORIES = ("sportbook", "stadium_name", "wind_category")
_WIND_COMPONENTS = f"""{snap_to_zero("wind_speed_mph * cos(radians(wind_dir - compass_bearing))")} AS wind_head,
    {snap_to_zero("wind_speed_mph * sin(radians(wind_dir - compass_bearing))")} AS wind_cross"""
_INDICATOR = "CASE WHEN {0} > min({0}) OVER in_segment THEN '{0}_' || {0} END"

CLASSIFIER_FEATURES = f"""
WITH {SHEET}
SELECT event_id, segment, (outcome = 'Over')::INT AS label,
    {format_each("coalesce({0}, median({0}) OVER in_segment, 0) AS {0}", _NUMERIC)},
    list_filter([{format_each(_INDICATOR, _CATEGORIES)}], lambda name: name IS NOT NULL) AS indicators
FROM (SELECT *, {_WIND_COMPONENTS} FROM games WHERE outcome IN ('Over', 'Under'))
WINDOW in_segment AS (PARTITION BY segment)"""

ALIGNED_FEATURES = f"""
WITH {SHEET},
trained AS (
    SELECT segment, list(DISTINCT name) AS known
    FROM (SELECT segment, unnest(indicators) AS name FROM ({CLASSIFIER_FEATURES})) GROUP BY segment),
slate AS (
    SELECT *, roof AS segment, {WIND_CLASS}, {_WIND_COMPONENTS}
    FROM (SELECT * REPLACE ({CLEAN_NUMBERS}) FROM upcoming_games) JOIN parks USING (stadium_id)
    WHERE roof IS NOT NULL)
SELECT slate_row, segment, {format_each("coalesce({0}, 0) AS {0}", _NUMERIC)},
    list_filter([{format_each("'{0}_' || {0}", _CATEGORIES)}], lambda name: list_contains(known, name)) AS indicators,
    list_sum([{format_each("(slate.{0} IS NULL)::INT", _NUMERIC)}])::INT AS zero_filled
FROM slate LEFT JOIN trained USING (segment)"""
