"""DuckDB SQL equivalents of the season reports."""

from windrun.plans.ingest_sql import GAME_BOXSCORES, GAME_DETAILS, VENUE_CATALOG

REPORT_LISTINGS = f"""reported AS (
    FROM ({GAME_DETAILS}) WHERE listing_id IN (
        SELECT listing_id FROM schedule_games
        WHERE game_type IN ('R', 'F', 'D', 'L', 'W') AND season IS NOT NULL
            AND stadium_id IN (SELECT stadium_id FROM venue_feed)))"""

VENUES = f"""venues AS (
    FROM ({VENUE_CATALOG}) QUALIFY row_number() OVER (PARTITION BY stadium_id ORDER BY entry_id) = 1)"""

FULL_STATS = f"""
WITH {REPORT_LISTINGS}
SELECT r.*, b.* EXCLUDE (game_pk)
FROM reported r LEFT JOIN ({GAME_BOXSCORES}) b ON b.game_pk = CASE WHEN status_code = 'F' THEN r.game_pk END"""

FINAL_GAMES = f"""
WITH {REPORT_LISTINGS}
SELECT listing_id, stadium_id, season, game_pk, game_date, home_score, away_score,
    home_score + away_score AS total_runs, NULL::VARCHAR AS wind_direction, NULL::VARCHAR AS wind_speed,
    NULL::DOUBLE AS over_under_line, NULL::DOUBLE AS differential
FROM reported WHERE detailed_state = 'Final'"""

SEASON_SUMMARY = f"""
WITH figures AS (
    SELECT stadium_id, season, [
        count(*),
        CASE WHEN count(home_score) > 0 THEN count(*) FILTER (home_score > away_score) END,
        CASE WHEN count(home_score) > 0 THEN count(*) FILTER (away_score > home_score) END,
        avg(attendance),
        sum(home_score) + sum(away_score),
        (sum(home_score) + sum(away_score)) / count(*),
        sum(home_home_runs) + sum(away_home_runs),
        avg(game_duration),
        count(*) FILTER (day_night = 'day'),
        count(*) FILTER (day_night = 'night')]::DOUBLE[] AS figure
    FROM ({FULL_STATS}) GROUP BY stadium_id, season)
SELECT stadium_id, season, generate_subscripts(figure, 1)::INT AS metric_no,
    unnest(['Total Games', 'Home Team Wins', 'Away Team Wins', 'Average Attendance', 'Total Runs Scored',
        'Average Runs Per Game', 'Total Home Runs', 'Average Game Duration (minutes)', 'Day Games',
        'Night Games']) AS metric,
    unnest(figure) AS metric_value
FROM figures"""

VENUE_PROFILES = f"""
WITH {REPORT_LISTINGS}, {VENUES}
SELECT stadium_id, season, unnest(range(1, 10))::INT AS attribute_no,
    unnest(['Stadium ID', 'Stadium Name', 'City', 'State', 'Latitude', 'Longitude', 'Field Info', 'Season',
        'Games Analyzed']) AS attribute_name,
    unnest([stadium_id::VARCHAR, coalesce(stadium_name, ''), coalesce(city, ''), coalesce(state_name, ''),
        NULL, NULL, field_info, season, NULL]) AS text_value,
    unnest([NULL, NULL, NULL, NULL, latitude, longitude, NULL, NULL, games]) AS number_value
FROM (SELECT stadium_id, season, count(*) AS games FROM reported GROUP BY ALL) JOIN venues USING (stadium_id)"""

EXPORT_MANIFEST = f"""
WITH {VENUES}
SELECT stadium_id, season, coalesce(stadium_name, 'Stadium_' || stadium_id) AS stadium_name,
    count(*) AS full_rows, count(*) FILTER (detailed_state = 'Final') AS primary_rows,
    count(response_id) AS boxscore_rows, 10::BIGINT AS summary_rows, 9::BIGINT AS info_rows
FROM ({FULL_STATS}) JOIN venues USING (stadium_id) GROUP BY stadium_id, season, stadium_name"""

_FIGURES = f"""
SELECT listing_id, stadium_id, season, response_id IS NOT NULL AS boxed, row(*COLUMNS(* EXCLUDE (response_id))) AS cells
FROM ({FULL_STATS})"""
REFRESHED_SEASONS = f"""
WITH changes AS (
    SELECT a.stadium_id, a.season, count(*) FILTER (a.boxed AND NOT b.boxed) AS added_rows,
        count(*) FILTER (b.boxed AND a.cells IS DISTINCT FROM b.cells) AS corrected_rows
    FROM ({_FIGURES}) a JOIN (
        WITH boxscores AS (FROM main.boxscores WHERE landed_at < TIMESTAMP '2025-07-01') FROM ({_FIGURES})
    ) b USING (listing_id) GROUP BY ALL),
summed AS (
    SELECT stadium_id, season, max(metric_value) FILTER (metric = 'Average Attendance') AS average_attendance,
        max(metric_value) FILTER (metric = 'Total Home Runs') AS total_home_runs
    FROM ({SEASON_SUMMARY}) GROUP BY ALL)
SELECT stadium_id, season, full_rows, primary_rows, boxscore_rows, added_rows, corrected_rows,
    if(added_rows + corrected_rows > 0, 'updated', 'unchanged') AS refresh, average_attendance, total_home_runs
FROM ({EXPORT_MANIFEST}) JOIN changes USING (stadium_id, season) JOIN summed USING (stadium_id, season)"""

TEAM_TOTALS = rf"""
WITH played AS (
    FROM (
        FROM schedule_games WHERE game_type = 'R' AND game_status.status_code = 'F'
        QUALIFY row_number() OVER (PARTITION BY game_pk ORDER BY listing_id DESC) = 1
    ) JOIN ({GAME_BOXSCORES}) USING (game_pk)),
sides (sport_key, season, team, runs, allowed, hits, at_bats, homers, innings, earned) AS (
    SELECT sport_key, season, teams.home.team.name, home_runs, away_runs, home_hits, home_at_bats,
        home_home_runs, home_innings_pitched, home_earned_runs FROM played
    UNION ALL
    SELECT sport_key, season, teams.away.team.name, away_runs, home_runs, away_hits, away_at_bats,
        away_home_runs, away_innings_pitched, away_earned_runs FROM played)
SELECT sport_key, season, team, count(*) AS games, count(*) FILTER (runs > allowed) AS wins,
    sum(runs)::BIGINT AS runs, sum(allowed)::BIGINT AS runs_allowed, sum(hits)::BIGINT AS hits,
    sum(at_bats)::BIGINT AS at_bats, sum(homers)::BIGINT AS home_runs,
    sum(CASE WHEN regexp_full_match(innings, '\d+\.\d+')
        THEN 3 * split_part(innings, '.', 1)::BIGINT + split_part(innings, '.', 2)::BIGINT ELSE 0 END)::BIGINT
        AS outs,
    sum(hits) / nullif(sum(at_bats), 0) AS batting_average,
    27 * sum(earned) / nullif(outs, 0) AS earned_run_average
FROM sides WHERE team IS NOT NULL AND season IS NOT NULL GROUP BY sport_key, season, team"""
