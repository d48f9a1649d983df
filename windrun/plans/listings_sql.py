"""DuckDB reference queries for the jobs driven by schedule listings."""

from windrun.plans.inputs_sql import (
    DECIMAL_PRICE,
    EVENTS,
    FIRST_MARKETS,
    FIRST_OVERS,
    LISTINGS,
    LOCAL_READINGS,
    OUTCOMES,
    PARKS,
    READINGS,
    SAME_MATCHUP,
    STORED_MASTER,
    relative_angle,
    parse_utc_timestamp,
)

AMERICAN_ODDS = """american AS (
    SELECT listing_id, response_id, bookmakers IS NULL AS failed
    FROM identified JOIN responses USING (event_id)
    WHERE odds_format = 'american' AND snapshot_ts <= start
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY snapshot_ts DESC, response_id DESC) = 1)"""

ODDS_BY_START = f"""
WITH {LISTINGS}, {OUTCOMES}, {FIRST_OVERS},
finals AS (
    FROM listings WHERE game_status.detailed_state = 'Final' AND game_type IN ('R', 'F', 'D', 'L', 'W')),
latest AS (
    SELECT listing_id, start, response_id
    FROM finals JOIN event_snapshots USING (sport_key) WHERE snapshot_ts <= start
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY snapshot_ts DESC, response_id DESC) = 1),
entries AS (
    SELECT response_id, unnest(event_list) AS e, generate_subscripts(event_list, 1) AS list_pos
    FROM event_snapshots),
identified AS (
    SELECT listing_id, start, e.id AS event_id
    FROM latest JOIN entries USING (response_id) WHERE {parse_utc_timestamp("e.commence_time")} = start
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY list_pos) = 1),
{AMERICAN_ODDS},
judged AS (
    SELECT listing_id, game_pk, event_id, point, price,
        CASE WHEN game_pk IS NULL OR game_date IS NULL THEN 'missing_key'
            WHEN finals.start IS NULL THEN 'bad_date' WHEN event_id IS NULL THEN 'no_event'
            WHEN point IS NULL THEN 'no_market' END AS skip_reason
    FROM finals LEFT JOIN identified USING (listing_id) LEFT JOIN american USING (listing_id)
    LEFT JOIN first_overs USING (response_id))
SELECT listing_id, game_pk,
    CASE WHEN coalesce(skip_reason, 'no_market') = 'no_market' THEN event_id END AS event_id,
    CASE WHEN skip_reason IS NULL THEN point END AS over_under_total,
    CASE WHEN skip_reason IS NULL THEN {DECIMAL_PRICE} END AS odds, skip_reason
FROM judged"""

WEATHER_WINDOW_CTES = f"""{LOCAL_READINGS},
in_band AS (
    SELECT listing_id, r.*, count(*) OVER (PARTITION BY listing_id, weather_code) AS code_count
    FROM listings JOIN local_readings r USING (stadium_id)
    WHERE reading_ts BETWEEN start - INTERVAL 1 HOUR AND start + INTERVAL 1 HOUR),
band_means AS (
    SELECT listing_id, count(*)::INT AS readings, avg(temp_f) AS temp_f, avg(humidity) AS humidity,
        avg(wind_speed_mph) AS wind_speed_mph,
        avg(sin(radians(wind_direction))) AS y, avg(cos(radians(wind_direction))) AS x,
        first(weather_code ORDER BY code_count DESC, reading_ts) FILTER (weather_code IS NOT NULL)
            AS weather_code
    FROM in_band GROUP BY listing_id),
bands AS (
    SELECT listing_id, readings, temp_f, humidity, wind_speed_mph,
        CASE WHEN sqrt(x * x + y * y) >= 1e-9 THEN {relative_angle("round(degrees(atan2(y, x)), 6)", "0")} END
            AS wind_direction,
        weather_code
    FROM band_means)"""

WINDOW_WEATHER = f"WITH {LISTINGS}, {WEATHER_WINDOW_CTES} FROM bands"

VALIDATED_LISTINGS = f"""{STORED_MASTER}, {EVENTS}, {LISTINGS}, {PARKS}, {OUTCOMES}, {FIRST_MARKETS}, {WEATHER_WINDOW_CTES},
identified AS (
    SELECT listing_id, start, event_id FROM listings l JOIN events e ON {SAME_MATCHUP}
    QUALIFY row_number() OVER (
        PARTITION BY listing_id ORDER BY abs(epoch(commence_time) - epoch(start)), event_id) = 1),
{AMERICAN_ODDS},
screened AS (
    SELECT *, teams.home.score + teams.away.score AS total_runs,
        CASE WHEN parks.stadium_id IS NULL THEN 'unknown_stadium' WHEN total_runs IS NULL THEN 'no_score'
            WHEN start IS NULL THEN 'bad_date' WHEN event_id IS NULL THEN 'no_event'
            WHEN american.response_id IS NULL THEN 'no_snapshot' WHEN failed THEN 'no_data'
            WHEN is_full IS NULL THEN 'no_market' WHEN NOT is_full THEN 'incomplete_odds'
            WHEN readings IS NULL THEN 'no_weather' END AS reason
    FROM listings LEFT JOIN parks USING (stadium_id) LEFT JOIN identified USING (listing_id, start)
    LEFT JOIN american USING (listing_id) LEFT JOIN first_markets USING (response_id)
    LEFT JOIN bands USING (listing_id)
    WHERE game_type = 'R' AND season IN ('2022', '2023', '2024', '2025'))"""

STRICT_GAMES = f"""
WITH {VALIDATED_LISTINGS}
SELECT listing_id, game_pk, start AS game_date, stadium_id, compass_bearing, teams.away.score AS away_score,
    teams.home.score AS home_score, total_runs, last_point AS total_line, last_over AS odds_over,
    last_under AS odds_under, wind_direction, wind_speed_mph, temp_f, humidity,
    total_runs - last_point AS differential,
    CASE WHEN abs(round({relative_angle("wind_direction")}, 9) - 180) >= 135 THEN 'Yes' ELSE 'No' END AS wind_into
FROM screened WHERE reason IS NULL"""

REJECT_REASONS = f"""
WITH {VALIDATED_LISTINGS}
SELECT listing_id, game_pk,
    CASE WHEN reason NOT IN ('unknown_stadium', 'no_score', 'bad_date') THEN event_id END AS event_id, reason
FROM screened WHERE reason IS NOT NULL"""

REFETCH_RANGES = f"""
WITH {LISTINGS}, {PARKS}, {READINGS},
needed AS (
    SELECT listing_id, stadium_id, date_trunc('hour', start) + to_hours(unnest([0, 1, 2])) AS reading_ts
    FROM listings JOIN parks USING (stadium_id)
    WHERE start IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
missing AS (
    SELECT DISTINCT stadium_id, reading_ts FROM needed LEFT JOIN readings USING (stadium_id, reading_ts)
    WHERE temp_f IS NULL OR wind_speed_mph IS NULL OR wind_dir IS NULL),
runs AS (
    SELECT *, epoch(reading_ts) / 3600 - row_number() OVER (PARTITION BY stadium_id ORDER BY reading_ts) AS run
    FROM missing)
SELECT stadium_id, min(reading_ts) AS first_hour, max(reading_ts) AS last_hour,
    count(DISTINCT reading_ts) AS missing_hours, count(DISTINCT listing_id) AS listings
FROM runs JOIN needed USING (stadium_id, reading_ts) GROUP BY stadium_id, run"""
