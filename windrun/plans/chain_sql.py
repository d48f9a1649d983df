"""DuckDB reference queries for the end-to-end pipeline jobs."""

from windrun.plans.inputs_sql import (
    ODDS,
    OVER_MEASURES,
    SETTLEMENT,
    WEATHER,
    WIND_CLASS,
)
from windrun.plans.steps_sql import (
    AVERAGED_WEATHER,
    CLOSING_ODDS,
    LOCATED,
    MERGED_MASTER,
)

ENRICHED_GAMES = f"""{MERGED_MASTER}, {LOCATED}, {CLOSING_ODDS}, {AVERAGED_WEATHER},
built AS (
    SELECT *, {SETTLEMENT}, {WIND_CLASS}
    FROM located LEFT JOIN closing USING (event_id) LEFT JOIN averaged USING (event_id))"""

GAME_TABLE = f"""
WITH {ENRICHED_GAMES}
SELECT event_id, sport_key, sport_title, commence_time, home_team, away_team, game_pk, home_score,
    away_score, total_runs, stadium_id, stadium_name, latitude, longitude, compass_bearing, outdoor_only,
    {ODDS}, outcome, over_payout, under_payout, {WEATHER}, wind_category, wind_vector, differential,
    segment, era
FROM built"""

GAME_SHEET = f"""
WITH {ENRICHED_GAMES}
SELECT event_id, sport_key, commence_time, home_team, away_team, game_pk, home_score, away_score, stadium_id,
    {ODDS}, {WEATHER}
FROM built WHERE era = 'new' AND segment != 'Extras'
"""

WIND_REPORT = f"""
WITH {ENRICHED_GAMES}
SELECT segment, wind_category, count(*) AS games, {OVER_MEASURES},
    avg((outcome = 'Over')::INT) AS decided_over_rate
FROM built
WHERE era = 'new' AND segment != 'Extras' AND outcome IS DISTINCT FROM 'Push' AND wind_category IS NOT NULL
GROUP BY segment, wind_category"""

STAGE_COUNTS = f"""
WITH {ENRICHED_GAMES},
counts AS (
    SELECT (SELECT count(*) FROM event_master) AS stored_events,
        count(found_on) AS new_events,
        (SELECT count(*) FROM sightings) - count(found_on) AS duplicates_dropped,
        count(DISTINCT year(commence_time)) AS seasons,
        count(*) FILTER (sheet = 'Main') AS matched_complete,
        count(*) FILTER (sheet = 'Extras') AS matched_incomplete,
        count(*) FILTER (segment = 'Main') AS main,
        count(*) FILTER (segment = 'IndoorExtras') AS indoor_extras,
        count(*) FILTER (segment = 'Extras') AS extras,
        count(*) FILTER (segment != 'Extras' AND era = 'old') AS archived,
        count(*) FILTER (segment != 'Extras' AND era = 'new' AND sportbook IS NULL
            AND coalesce(total_line, over_odds, under_odds) IS NULL) AS missing_odds,
        count(*) FILTER (segment != 'Extras' AND era = 'new' AND coalesce({WEATHER}) IS NULL)
            AS missing_weather
    FROM built)
UNPIVOT counts ON COLUMNS(*) INTO NAME metric VALUE row_count"""
