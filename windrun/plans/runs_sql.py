"""DuckDB SQL equivalents of the runs model's feature tables."""

from windrun.plans.inputs_sql import SHEET, format_each, snap_to_zero

_FEATURES = """temp_f pressure_msl rel_humidity dew_point apparent_temp wind_gusts_mph precipitation
    wind_vector wind_parallel wind_cross month_sin month_cos dow_sin dow_cos batt_x batt_y""".split()
_SCALED = (
    *_FEATURES,
    *"total_runs total_line over_odds under_odds over_payout under_payout differential".split(),
)

ENGINEERED = f"""{SHEET},
engineered AS (
    SELECT *,
        {snap_to_zero("wind_speed_mph * cos(radians(compass_bearing - wind_dir))")} AS wind_parallel,
        {snap_to_zero("wind_speed_mph * sin(radians(compass_bearing - wind_dir))")} AS wind_cross,
        {format_each(snap_to_zero("{0}(2 * pi() * month(commence_time) / 12)") + " AS month_{0}", ("sin", "cos"))},
        {format_each(snap_to_zero("{0}(2 * pi() * (isodow(commence_time) - 1) / 7)") + " AS dow_{0}", ("sin", "cos"))},
        {snap_to_zero("cos(radians(compass_bearing))")} AS batt_x, {snap_to_zero("sin(radians(compass_bearing))")} AS batt_y,
        (segment = 'IndoorExtras')::INT AS is_indoor, coalesce(precipitation > 0, false)::INT AS precip_flag
    FROM games)"""

ENGINEERED_FEATURES = f"""
WITH {ENGINEERED}
SELECT event_id, {format_each("{0}", _FEATURES)}, stadium_id, is_indoor, precip_flag, total_runs FROM engineered"""

_STANDARDIZED = """CASE WHEN min({0}) OVER () = max({0}) OVER () THEN 0
    ELSE ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END AS {0}"""
NORMALIZED_GAMES = f"""
WITH {ENGINEERED},
filled AS (
    SELECT * REPLACE ({format_each("coalesce({0}, median({0}) OVER (), 0) AS {0}", _SCALED)}) FROM engineered)
SELECT event_id, {format_each(_STANDARDIZED, _SCALED)}, outcome,
    ['is_indoor_' || is_indoor, 'precip_flag_' || precip_flag, 'sportbook_' || coalesce(sportbook, 'nan'),
        'stadium_id_' || stadium_id] AS indicators
FROM filled"""


def _build_team_form_cte(side: str) -> str:
    return f"""{side}_form AS (
    SELECT origin, row_id, count(scored) AS {side}_games, avg(scored) AS {side}_scored, avg(allowed) AS {side}_allowed,
        avg((total_runs > total_line)::INT) FILTER (total_runs != total_line) AS {side}_over_rate,
        min(game_day - commence_time::DATE)::INT AS {side}_rest_days
    FROM (
        FROM asked LEFT JOIN appearances ON team = {side}_team AND commence_time::DATE < game_day
        QUALIFY row_number() OVER (
            PARTITION BY origin, row_id ORDER BY commence_time DESC, game_pk DESC, at_home DESC) <= 10)
    GROUP BY origin, row_id)"""


PREGAME_FORM = f"""
WITH {SHEET},
history AS (FROM sheet QUALIFY row_number() OVER (PARTITION BY game_pk, commence_time ORDER BY event_id) = 1),
appearances AS (
    SELECT commence_time, game_pk, total_runs, total_line, unnest([true, false]) AS at_home,
        unnest([home_team, away_team]) AS team, unnest([home_score, away_score]) AS scored,
        unnest([away_score, home_score]) AS allowed
    FROM history),
asked (origin, row_id, game_day, home_team, away_team, park) AS (
    SELECT 'sheet', event_id, commence_time::DATE, home_team, away_team, stadium_id FROM game_sheet
    UNION ALL
    SELECT 'slate', slate_row::VARCHAR, commence_time::DATE, home_team, away_team, stadium_id FROM upcoming_games),
{_build_team_form_cte("home")}, {_build_team_form_cte("away")},
park_form AS (
    SELECT origin, row_id, count(total_runs) AS park_games, avg(total_runs) AS park_runs
    FROM asked LEFT JOIN history ON stadium_id = park AND commence_time::DATE BETWEEN game_day - 365 AND game_day - 1
    GROUP BY origin, row_id)
FROM home_form JOIN away_form USING (origin, row_id) JOIN park_form USING (origin, row_id)"""
