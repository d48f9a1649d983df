"""DuckDB SQL for the expected output of the game streaming jobs once all input has been processed."""

from windrun.plans.ingest_sql import GAME_BOXSCORES
from windrun.plans.inputs_sql import (
    GAME_HOURS,
    LISTINGS,
    OVER_MEASURES,
    READINGS,
    NON_PUSH_GAMES,
    WEIGHTED_MEANS,
)

LIVE_EVENTS_SQL = """
SELECT *, NULL::TIMESTAMP AS first_seen FROM event_master
UNION ALL
SELECT e.id, e.sport_key, e.sport_title, e.commence_time, e.home_team, e.away_team, snapshot_ts
FROM (SELECT *, unnest(event_list) AS e, generate_subscripts(event_list, 1) AS list_pos FROM event_snapshots)
WHERE e.id IS NOT NULL AND e.id NOT IN (SELECT event_id FROM event_master)
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY snapshot_ts, response_id, list_pos) = 1"""

LIVE_GAME_WEATHER_SQL = f"""
WITH {LISTINGS}, {READINGS}
SELECT listing_id, count(*)::INT AS readings, {WEIGHTED_MEANS}
FROM (SELECT listing_id, stadium_id, start, {GAME_HOURS} FROM listings) g
JOIN readings r ON r.stadium_id = g.stadium_id AND reading_ts = date_trunc('hour', start) + to_hours(hour_no)
GROUP BY listing_id"""

LIVE_WIND_REPORT_SQL = f"""
WITH {NON_PUSH_GAMES}
SELECT segment, year(commence_time)::INT AS season, wind_category, {OVER_MEASURES}
FROM unpushed WHERE wind_category IS NOT NULL GROUP BY ALL"""

LIVE_FINAL_GAMES_SQL = f"""
WITH {LISTINGS}
SELECT listing_id, game_pk, stadium_id, response_id, home_runs + away_runs AS total_runs,
    home_home_runs + away_home_runs AS total_home_runs, attendance
FROM listings LEFT JOIN ({GAME_BOXSCORES}) USING (game_pk) WHERE game_status.status_code = 'F'"""
