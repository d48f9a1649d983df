"""DuckDB SQL equivalents of the repair jobs."""

from windrun.plans.inputs_sql import (
    LISTINGS,
    MATCHED,
    ODDS,
    PARKS,
    READINGS,
    SHEET,
    STORED_MASTER,
    WEATHER,
    WEATHER_SOURCE_FIELDS,
    relative_angle,
    format_each,
    snap_to_zero,
)
from windrun.plans.steps_sql import AVERAGED_WEATHER

_NON_NULL_COUNT = " + ".join(
    f"({name} IS NOT NULL)::INT" for name in f"{ODDS}, {WEATHER}".split(", ")
)
REPAIRED_SHEET = f"""
WITH {SHEET},
judged AS (
    SELECT *, coalesce({WEATHER}) IS NULL AS lacked, first(event_id) OVER (
        PARTITION BY game_pk, commence_time ORDER BY {_NON_NULL_COUNT} DESC, event_id) AS survivor_id
    FROM sheet),
due AS (SELECT event_id, stadium_id, commence_time FROM judged WHERE lacked AND event_id = survivor_id),
{AVERAGED_WEATHER}
SELECT event_id, survivor_id,
    CASE WHEN event_id != survivor_id THEN 'removed' WHEN NOT lacked THEN 'kept'
        WHEN coalesce({format_each("a.{0}", WEATHER_SOURCE_FIELDS)}) IS NULL THEN 'still_missing' ELSE 'filled' END AS repair,
    {format_each("CASE WHEN event_id = survivor_id THEN coalesce(j.{0}, a.{0}) END AS {0}", WEATHER_SOURCE_FIELDS)}
FROM judged j LEFT JOIN averaged a USING (event_id)"""

_NORMALIZED_TEAM_NAMES = format_each(
    "strip_accents(replace({0}, ' ', '')) AS {0}", ("home", "away")
)
EXTRAS_PROPOSALS = f"""
WITH {STORED_MASTER}, {MATCHED},
extras AS (SELECT * REPLACE ({_NORMALIZED_TEAM_NAMES}) FROM matched WHERE sheet = 'Extras'),
free AS (
    SELECT * REPLACE ({_NORMALIZED_TEAM_NAMES}), teams.home.score + teams.away.score AS runs FROM listings
    WHERE game_type IN ('R', 'F', 'D', 'L', 'W') AND stadium_id IS NOT NULL AND runs IS NOT NULL
        AND game_pk IS NOT NULL AND game_pk NOT IN (SELECT game_pk FROM matched WHERE sheet = 'Main')),
proposed AS (
    SELECT event_id, count(*) OVER (PARTITION BY event_id) AS fitting, listing_id, l.game_pk, l.stadium_id,
        runs AS total_runs, date_diff('second', commence_time, start) AS gap_seconds
    FROM extras e JOIN free l USING (sport_key)
    WHERE abs(gap_seconds) <= 86400 AND e.home != '' AND e.away != ''
        AND (suffix(l.home, e.home) AND suffix(l.away, e.away) OR suffix(l.home, e.away) AND suffix(l.away, e.home))
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY abs(gap_seconds), listing_id) = 1)
SELECT event_id,
    CASE WHEN commence_time IS NULL THEN 'bad_start' WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
        WHEN event_id IN (SELECT event_id FROM candidates) THEN 'incomplete_listing' ELSE 'no_match' END AS reason,
    coalesce(fitting, 0) AS candidates, p.* EXCLUDE (event_id, fitting)
FROM extras LEFT JOIN proposed p USING (event_id)"""

ESTIMATED_BEARINGS = f"""
WITH {PARKS}, {LISTINGS}, {READINGS},
wordings (wording, turn) AS (
    VALUES ('blowing in', 0), ('left to right', 90), ('blowing out', 180), ('right to left', 270)),
implied AS (
    SELECT l.stadium_id, count(*) AS reports,
        avg(sin(radians(wind_dir - turn))) AS sine, avg(cos(radians(wind_dir - turn))) AS cosine
    FROM listings l JOIN readings r ON r.stadium_id = l.stadium_id AND reading_ts = date_trunc('hour', start)
    JOIN wordings ON regexp_full_match(weather.wind, '[0-9]*[1-9][0-9]* mph, ' || wording)
    WHERE wind_dir IS NOT NULL GROUP BY l.stadium_id)
SELECT stadium_id, compass_bearing, coalesce(reports, 0) AS observations,
    {snap_to_zero("sqrt(sine * sine + cosine * cosine)")} AS concentration,
    CASE WHEN concentration > 0 THEN {relative_angle("round(degrees(atan2(sine, cosine)), 6)", "0")} END AS estimated_bearing,
    round(180 - abs(180 - {relative_angle("estimated_bearing")}), 6) AS gap_degrees
FROM parks LEFT JOIN implied USING (stadium_id)"""
