"""DuckDB reference queries for the ingest jobs."""

from windrun.plans.inputs_sql import (
    BOXES,
    DECIMAL_PRICE,
    LISTINGS,
    LOCAL_READINGS,
    OUTCOMES,
    READINGS,
    parse_integer,
    format_each,
    extract_team_stat,
    parse_utc_timestamp,
    number,
    extract_team_count,
    normalize_team_name,
)

EVENT_ENTRIES = f"""
SELECT response_id, list_pos::INT AS list_pos, snapshot_ts, e.id AS event_id, e.sport_key, e.sport_title,
    e.home_team, e.away_team, {parse_utc_timestamp("e.commence_time")} AS commence_time,
    strftime(commence_time, '%Y-%m-%dT%H:%M:%SZ') AS commence_iso,
    commence_time::DATE AS start_date, year(commence_time)::INT AS season,
    {normalize_team_name("e.home_team")} AS home_norm, {normalize_team_name("e.away_team")} AS away_norm
FROM (
    SELECT response_id, snapshot_ts, unnest(event_list) AS e, generate_subscripts(event_list, 1) - 1 AS list_pos
    FROM (SELECT DISTINCT * FROM event_snapshots))"""

ODDS_OUTCOMES = f"""
WITH {OUTCOMES}
SELECT response_id, event_id, snapshot_ts, odds_format,
    {format_each("coalesce({0}, -1)::INT AS {0}", ("book_pos", "market_pos", "outcome_pos"))},
    sportbook, side, point, price,
    CASE odds_format WHEN 'decimal' THEN price WHEN 'american' THEN {DECIMAL_PRICE} END AS decimal_price
FROM responses LEFT JOIN outcomes USING (response_id)"""

SCHEDULE_RESULTS = f"""
WITH {LISTINGS}
SELECT listing_id, game_pk, stadium_id, season, start::DATE AS start_date, home AS home_norm,
    away AS away_norm, teams.home.score AS home_score, teams.away.score AS away_score,
    home_score + away_score AS total_runs,
    CASE WHEN start IS NOT NULL AND home IS NOT NULL AND away IS NOT NULL THEN row_number() OVER (
        PARTITION BY start::DATE, list_sort([home, away]) ORDER BY listing_id) END::INT AS meeting_no
FROM listings WHERE game_type = 'R'"""


def _side_stats_sql(side: str) -> str:
    return f"""
    {extract_team_count(side, "batting", "atBats")} AS {side}_at_bats,
    {extract_team_count(side, "batting", "runs")} AS {side}_runs,
    {extract_team_count(side, "batting", "hits")} AS {side}_hits,
    {extract_team_count(side, "batting", "rbi")} AS {side}_rbi,
    {extract_team_count(side, "batting", "baseOnBalls")} AS {side}_base_on_balls,
    {extract_team_count(side, "batting", "strikeOuts")} AS {side}_strike_outs,
    {extract_team_count(side, "batting", "stolenBases")} AS {side}_stolen_bases,
    {extract_team_count(side, "batting", "doubles")} AS {side}_doubles,
    {extract_team_count(side, "batting", "triples")} AS {side}_triples,
    {extract_team_count(side, "batting", "homeRuns")} AS {side}_home_runs,
    {extract_team_count(side, "pitching", "numberOfPitches")} AS {side}_pitches,
    {extract_team_count(side, "pitching", "strikes")} AS {side}_strikes,
    {extract_team_count(side, "pitching", "earnedRuns")} AS {side}_earned_runs,
    coalesce({extract_team_stat(side, "pitching", "inningsPitched")}, '') AS {side}_innings_pitched,
    {extract_team_count(side, "pitching", "hits")} AS {side}_pitching_hits,
    {extract_team_count(side, "pitching", "baseOnBalls")} AS {side}_pitching_walks,
    {extract_team_count(side, "pitching", "strikeOuts")} AS {side}_pitching_strikeouts"""


GAME_BOXSCORES = f"""
WITH {BOXES}
SELECT game_pk, response_id, {_side_stats_sql("away")}, {_side_stats_sql("home")},
    {parse_integer("json_extract_string(body, '$.gameInfo.attendance')")} AS attendance,
    {parse_integer("json_extract_string(body, '$.gameInfo.gameDurationMinutes')")} AS game_duration,
    {parse_utc_timestamp("json_extract_string(body, '$.gameInfo.firstPitch')")} AS first_pitch
FROM boxes"""

WEATHER_READINGS = f"WITH {READINGS} FROM readings"

LOCAL_WEATHER_READINGS = f"WITH {LOCAL_READINGS} FROM local_readings"

_SIDES = ("away", "home")
GAME_DETAILS = f"""
SELECT listing_id, stadium_id, game_pk, {parse_utc_timestamp("game_date")} AS game_date,
    {format_each("coalesce({0}, '') AS {0}", ("day_night", "game_type", "season", "series_description"))},
    series_game_number, coalesce(game_number, 1) AS game_number,
    coalesce(double_header, 'N') AS double_header, coalesce(scheduled_innings, 9) AS scheduled_innings,
    coalesce(teams.away.team.name, '') AS away_team,
    coalesce(teams.away.team.abbreviation, '') AS away_team_abbr,
    coalesce(teams.home.team.name, '') AS home_team,
    coalesce(teams.home.team.abbreviation, '') AS home_team_abbr,
    {format_each("coalesce(game_status.{0}, '') AS {0}", ("detailed_state", "status_code"))},
    linescore.current_inning, coalesce(linescore.inning_state, no_state) AS inning_state,
    {format_each("coalesce(linescore.teams.{0}.runs, no_count) AS {0}_score", _SIDES)},
    {format_each("coalesce(linescore.teams.{0}.hits, no_count) AS {0}_line_hits", _SIDES)},
    {format_each("coalesce(linescore.teams.{0}.errors, no_count) AS {0}_errors", _SIDES)},
    {format_each("coalesce(linescore.teams.{0}.left_on_base, no_count) AS {0}_left_on_base", _SIDES)},
    {format_each("coalesce(weather.{0}, no_weather) AS weather_{0}", ("temp", "condition"))},
    {format_each("coalesce(weather.{0}, no_weather) AS {0}", ("wind", "wind_speed", "wind_direction"))},
    coalesce(decisions.winner.full_name, no_pitcher) AS winning_pitcher,
    decisions.winner.id AS winning_pitcher_id,
    coalesce(decisions.loser.full_name, no_pitcher) AS losing_pitcher, decisions.loser.id AS losing_pitcher_id,
    coalesce(decisions.save.full_name, no_pitcher) AS save_pitcher, decisions.save.id AS save_pitcher_id
FROM (
    SELECT DISTINCT *,
        CASE WHEN linescore.current_inning IS NOT NULL OR linescore.inning_state IS NOT NULL
            OR linescore.teams IS NOT NULL THEN 0 END AS no_count,
        CASE WHEN no_count = 0 THEN '' END AS no_state,
        CASE WHEN coalesce(weather.temp, weather.condition, weather.wind, weather.wind_speed,
            weather.wind_direction) IS NOT NULL THEN '' END AS no_weather,
        CASE WHEN coalesce(decisions.winner, decisions.loser, decisions.save) IS NOT NULL
            THEN '' END AS no_pitcher
    FROM schedule_games)"""

VENUE_CATALOG = f"""
SELECT DISTINCT entry_id, stadium_id, venue_name AS stadium_name, venue_location.city,
    venue_location.state AS state_name,
    {format_each(number("venue_location.default_coordinates.{0}") + " AS {0}", ("latitude", "longitude"))},
    coalesce(field_info.description, '') AS field_info,
    coalesce(stadium_id IN (SELECT stadium_id FROM stadiums), false) AS in_stadiums
FROM venue_feed"""

VENUE_DIRECTORY = """
SELECT entry_id, row_number() OVER (ORDER BY coalesce(venue_name, ''), entry_id) AS list_no,
    coalesce(stadium_id::VARCHAR, 'N/A') AS stadium_label,
    CASE WHEN length(venue_name) > 34 THEN venue_name[1:31] || '...'
        ELSE coalesce(venue_name, 'Unknown') END AS stadium_name,
    CASE WHEN length(venue_location.city) > 19 THEN venue_location.city[1:16] || '...'
        ELSE coalesce(venue_location.city, 'Unknown') END AS city,
    coalesce(venue_location.state, 'N/A') AS state_name
FROM (SELECT DISTINCT * FROM venue_feed)"""
