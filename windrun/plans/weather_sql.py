"""DuckDB SQL equivalents of the weather reports."""

from windrun.functions.weather import CONDITION_LABELS
from windrun.plans.inputs_sql import (
    LOCAL_READINGS,
    OVER_MEASURES,
    SHEET,
    STORED_MASTER,
    NON_PUSH_GAMES,
    WIND_CLASS,
    relative_angle,
    classify_wind_direction,
    format_each,
    snap_to_zero,
)
from windrun.plans.steps_sql import AVERAGED_WEATHER, LOCATED

STATS_BY_OUTCOME = f"""
WITH {NON_PUSH_GAMES}
SELECT segment, binary_outcome, count(differential) AS diff_count,
    avg(differential) AS diff_mean, stddev_samp(differential) AS diff_std,
    avg(temp_f) AS temp_mean, stddev_samp(temp_f) AS temp_std,
    avg(wind_speed_mph) AS wind_speed_mean, stddev_samp(wind_speed_mph) AS wind_speed_std,
    avg(precipitation) AS precip_mean, stddev_samp(precipitation) AS precip_std
FROM unpushed GROUP BY ALL"""

STATS_BY_WIND = f"""
WITH {NON_PUSH_GAMES}
SELECT segment, wind_category, {OVER_MEASURES} FROM unpushed WHERE wind_category IS NOT NULL GROUP BY ALL"""

STATS_BY_WIND_STRENGTH = f"""
WITH {NON_PUSH_GAMES}
SELECT segment, wind_category || CASE WHEN wind_speed_mph > 10 THEN '_Strong' ELSE '_Weak' END
    AS wind_strength, {OVER_MEASURES}
FROM unpushed WHERE wind_category IS NOT NULL GROUP BY ALL"""

STATS_BY_TEMP_QUARTILE = f"""
WITH {NON_PUSH_GAMES},
edges AS (SELECT segment, quantile_cont(temp_f, [0.25, 0.5, 0.75]) AS edge FROM unpushed GROUP BY segment)
SELECT segment,
    CASE WHEN temp_f <= edge[1] THEN 'Q1' WHEN temp_f <= edge[2] THEN 'Q2'
        WHEN temp_f <= edge[3] THEN 'Q3' ELSE 'Q4' END AS temp_quartile,
    min(temp_f) AS temp_min, max(temp_f) AS temp_max, {OVER_MEASURES}
FROM unpushed JOIN edges USING (segment) WHERE temp_f IS NOT NULL GROUP BY ALL"""

STATS_BY_PRECIP = f"""
WITH {NON_PUSH_GAMES}
SELECT segment, CASE WHEN precipitation > 0 THEN 'Wet' ELSE 'Dry' END AS precip_flag, {OVER_MEASURES}
FROM unpushed GROUP BY ALL"""

_CORRELATION_COLUMNS = """differential binary_outcome temp_f pressure_msl rel_humidity dew_point apparent_temp
    wind_speed_mph wind_gusts_mph precipitation""".split()
CORRELATIONS = f"""
WITH {NON_PUSH_GAMES},
cells AS (
    SELECT event_id, segment, unnest([{format_each("'{0}'", _CORRELATION_COLUMNS)}]) AS name,
        unnest([{format_each("{0}::DOUBLE", _CORRELATION_COLUMNS)}]) AS v
    FROM unpushed)
SELECT segment, a.name AS variable_a, b.name AS variable_b,
    CASE WHEN count(DISTINCT a.v) FILTER (b.v IS NOT NULL) > 1
        AND count(DISTINCT b.v) FILTER (a.v IS NOT NULL) > 1 THEN corr(a.v, b.v) END AS correlation
FROM cells a JOIN cells b USING (event_id, segment) GROUP BY segment, a.name, b.name"""


def _build_unpivot_sql(report_name: str, query: str, group_col: str) -> str:
    return f"""
    SELECT segment, '{report_name}' AS report, {group_col}::VARCHAR AS group_label, measure, measure_value
    FROM (SELECT segment, {group_col}, COLUMNS(* EXCLUDE (segment, {group_col}))::DOUBLE FROM ({query}))
    UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (segment, {group_col}))))"""


REPORT_BUNDLE = f"""
{_build_unpivot_sql("stats_by_outcome", STATS_BY_OUTCOME, "binary_outcome")}
UNION ALL {_build_unpivot_sql("stats_by_wind", STATS_BY_WIND, "wind_category")}
UNION ALL {_build_unpivot_sql("stats_by_wind_strength", STATS_BY_WIND_STRENGTH, "wind_strength")}
UNION ALL {_build_unpivot_sql("stats_by_temp_quartile", STATS_BY_TEMP_QUARTILE, "temp_quartile")}
UNION ALL {_build_unpivot_sql("stats_by_precip", STATS_BY_PRECIP, "precip_flag")}
UNION ALL SELECT segment, 'correlation_matrix', variable_a, variable_b, correlation FROM ({CORRELATIONS})"""

_DIMENSIONS = ("segment", "season", "wind_category", "precip_flag")
PAYOUT_CUBE = f"""
WITH {SHEET},
labelled AS (
    SELECT segment, year(commence_time)::VARCHAR AS season, coalesce(wind_category, 'Unknown') AS wind_category,
        CASE WHEN precipitation > 0 THEN 'Wet' ELSE 'Dry' END AS precip_flag, outcome, over_payout, under_payout
    FROM games WHERE outcome IS NOT NULL)
SELECT {format_each("coalesce({0}, 'ALL') AS {0}", _DIMENSIONS)}, count(*) AS games,
    count(*) FILTER (outcome = 'Push') AS pushes,
    avg((outcome = 'Over')::INT) FILTER (outcome != 'Push') AS decided_over_rate,
    avg(over_payout) AS mean_over_payout, avg(under_payout) AS mean_under_payout
FROM labelled GROUP BY CUBE ({format_each("labelled.{0}", _DIMENSIONS)}) HAVING count(*) > 0"""

STADIUM_SLOPES = f"""
WITH {SHEET},
points AS (
    SELECT stadium_id, differential AS y, unnest(['temp_f', 'precipitation', 'wind_vector']) AS variable_name,
        unnest([temp_f, precipitation, wind_vector]) AS x
    FROM games)
SELECT stadium_id, variable_name, count(*) AS games,
    CASE WHEN count(DISTINCT x) > 1 THEN {snap_to_zero("regr_slope(y, x)")} END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN {snap_to_zero("regr_intercept(y, x)")} END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN {snap_to_zero("corr(y, x)")} END AS correlation
FROM points WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY stadium_id, variable_name"""

WIND_AVERAGING_COMPARISON = f"""
WITH {STORED_MASTER}, {LOCATED}, {AVERAGED_WEATHER},
plain AS (SELECT *, {WIND_CLASS} FROM due JOIN averaged USING (event_id)),
vectors AS (
    SELECT event_id, sum(weight * sin(radians(wind_dir))) / sum(weight) AS y,
        sum(weight * cos(radians(wind_dir))) / sum(weight) AS x
    FROM game_readings WHERE wind_dir IS NOT NULL GROUP BY event_id),
compared AS (
    SELECT *, round(degrees(atan2(y, x)), 6) AS circular, 180 - abs({relative_angle("wind_dir", "circular")} - 180) AS gap
    FROM plain JOIN vectors USING (event_id) WHERE wind_vector IS NOT NULL AND sqrt(x * x + y * y) >= 1e-9)
SELECT segment, wind_category AS plain_category, {classify_wind_direction("circular")} AS circular_category,
    count(*) AS games, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM compared GROUP BY ALL"""

CONDITION_HOURS = f"""
WITH {LOCAL_READINGS}, labels (weather_code, label) AS (VALUES {format_each("{0}", map(str, CONDITION_LABELS.items()))})
SELECT stadium_id, coalesce(label, 'Unknown') AS condition_label, count(*) AS readings
FROM local_readings LEFT JOIN labels USING (weather_code) GROUP BY ALL"""
