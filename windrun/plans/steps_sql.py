"""DuckDB SQL equivalents of the individual pipeline stages."""

from windrun.plans.inputs_sql import (
    GAME_HOURS,
    MATCHED,
    ODDS,
    PARKS,
    QUOTES,
    READINGS,
    SETTLEMENT,
    SHEET,
    STORED_MASTER,
    WEATHER,
    WEIGHTED_MEANS,
    WIND_CLASS,
    format_each,
    parse_utc_timestamp,
)

MIDNIGHT_SNAPSHOTS = f"""days AS (
    SELECT sport_key, unnest(generate_series(
        TIMESTAMP '2021-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS midnight
    FROM (SELECT DISTINCT sport_key FROM event_snapshots)),
midnights AS (
    FROM (
        SELECT d.sport_key AS league, midnight, response_id
        FROM days d LEFT JOIN event_snapshots s ON s.sport_key = d.sport_key AND snapshot_ts <= midnight
        QUALIFY row_number() OVER (
            PARTITION BY league, midnight ORDER BY snapshot_ts DESC, response_id DESC) = 1
    ) LEFT JOIN (SELECT DISTINCT * FROM event_snapshots) USING (response_id)),
sightings AS (
    FROM (SELECT league, midnight, response_id, unnest(event_list) AS e,
        generate_subscripts(event_list, 1) AS list_pos FROM midnights)
    WHERE e.id IS NOT NULL AND {parse_utc_timestamp("e.commence_time")} BETWEEN midnight AND midnight + INTERVAL 1 DAY)"""

MERGED_MASTER = f"""{MIDNIGHT_SNAPSHOTS},
master AS MATERIALIZED (
    SELECT *, NULL::DATE AS found_on FROM event_master
    UNION ALL
    SELECT e.id, e.sport_key, e.sport_title, e.commence_time, e.home_team, e.away_team, midnight::DATE
    FROM sightings WHERE e.id NOT IN (SELECT event_id FROM event_master)
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY midnight, response_id, list_pos) = 1)"""

LOCATED = f"""{MATCHED}, {PARKS},
located AS MATERIALIZED (
    SELECT *, coalesce(CASE WHEN sheet = 'Main' THEN roof END, 'Extras') AS segment,
        CASE commence_time < TIMESTAMP '2023-05-03 05:30:00' WHEN true THEN 'old' WHEN false THEN 'new' END
            AS era
    FROM matched LEFT JOIN parks USING (stadium_id)),
due AS (FROM located WHERE segment != 'Extras' AND era = 'new')"""

CLOSING_ODDS = f"""{QUOTES},
closing AS (
    SELECT event_id, response_id, snapshot_ts, {format_each("q.{0}", ODDS.split(", "))}
    FROM due JOIN quotes q USING (event_id)
    WHERE odds_format = 'decimal' AND snapshot_ts <= commence_time
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY snapshot_ts DESC, response_id DESC) = 1)"""

AVERAGED_WEATHER = f"""{READINGS},
game_readings AS (
    SELECT event_id, weight, r.*
    FROM (SELECT *, {GAME_HOURS} FROM due) g JOIN readings r ON r.stadium_id = g.stadium_id
        AND reading_ts = date_trunc('hour', commence_time) + to_hours(hour_no)),
averaged AS (SELECT event_id, {WEIGHTED_MEANS} FROM game_readings GROUP BY event_id)"""

BACKFILLED_EVENTS = f"WITH {MERGED_MASTER} FROM master"

MATCHED_GAMES = f"""
WITH {STORED_MASTER}, {MATCHED}
SELECT event_id, commence_time, game_pk, home_score, away_score, total_runs, stadium_id, sheet FROM matched"""

LOCATED_GAMES = f"""
WITH {STORED_MASTER}, {LOCATED}
SELECT event_id, commence_time, game_pk, total_runs, stadium_id, stadium_name, latitude, longitude,
    compass_bearing, outdoor_only, segment
FROM located"""

PRICED_GAMES = f"""
WITH {STORED_MASTER}, {LOCATED}, {CLOSING_ODDS}
SELECT * EXCLUDE (differential) FROM (
    SELECT event_id, segment, era, total_runs, {ODDS}, {SETTLEMENT}
    FROM located LEFT JOIN closing USING (event_id) WHERE segment != 'Extras')"""

GAME_WEATHER = f"""
WITH {STORED_MASTER}, {LOCATED}, {AVERAGED_WEATHER}
SELECT event_id, segment, {WEATHER}, {WIND_CLASS} FROM due LEFT JOIN averaged USING (event_id)"""

FINALIZED_GAMES = f"""
WITH {SHEET}
SELECT event_id, segment, total_runs, differential, outcome, over_payout, under_payout,
    wind_category, wind_vector
FROM finalized"""

_NO_ODDS = "total_line IS NULL AND over_odds IS NULL AND under_odds IS NULL AND sportbook IS NULL"
BACKFILLED_ODDS = f"""
WITH {SHEET}, due AS (FROM sheet WHERE {_NO_ODDS}), {CLOSING_ODDS},
merged AS (
    SELECT event_id, total_runs, 'kept' AS backfill, {ODDS} FROM sheet WHERE NOT ({_NO_ODDS})
    UNION ALL
    SELECT event_id, total_runs, CASE WHEN {_NO_ODDS} THEN 'still_missing' ELSE 'filled' END, {ODDS}
    FROM (SELECT event_id, total_runs FROM due) LEFT JOIN closing USING (event_id))
SELECT * EXCLUDE (differential) FROM (SELECT event_id, backfill, {ODDS}, {SETTLEMENT} FROM merged)"""

CAPPED_ENRICHMENT = f"""
WITH {SHEET}
SELECT event_id, segment, place <= 10000 AS within_cap, CASE WHEN within_cap THEN place::INT END AS queue_no,
    {format_each("CASE WHEN within_cap THEN {0} END AS {0}", ODDS.split(", "))}
FROM (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY commence_time, event_id) AS place FROM games)"""
