"""DuckDB SQL fragments shared by the jobs' reference queries.

The queries favour the most direct implementation, with unnesting and plain range joins, so that they
validate the Spark plans independently. Most constants here are common table expressions (CTEs).
"""

from collections.abc import Iterable

WEATHER_SOURCE_FIELDS = {
    "temp_f": "temperature_2m",
    "pressure_msl": "pressure_msl",
    "rel_humidity": "relative_humidity_2m",
    "dew_point": "dew_point_2m",
    "apparent_temp": "apparent_temperature",
    "wind_speed_mph": "wind_speed_10m",
    "wind_dir": "wind_direction_10m",
    "wind_gusts_mph": "wind_gusts_10m",
    "precipitation": "precipitation",
}
WEATHER = ", ".join(WEATHER_SOURCE_FIELDS)
ODDS = "total_line, over_odds, under_odds, sportbook"


def format_each(template: str, names: Iterable[str]) -> str:
    """Substitute each name for `{0}` in the template and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def number(expr: str) -> str:
    """Return SQL that maps NaN to null. Compares as text, as DuckDB optimizes `isnan` away using Parquet statistics."""
    return f"CASE WHEN ({expr})::VARCHAR NOT LIKE '%nan' THEN {expr} END"


def snap_to_zero(expr: str) -> str:
    """Return SQL that replaces near-zero floating-point error with 0."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def parse_utc_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string ending in `Z` or an offset into a UTC timestamp."""
    offset_minutes = (
        f"try_cast({expr}[21:22] AS INT) * 60 + try_cast({expr}[24:25] AS INT)"
    )
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
        THEN try_strptime({expr}[1:19], '%Y-%m-%dT%H:%M:%S') - to_minutes(
            CASE {expr}[20] WHEN 'Z' THEN 0 WHEN '+' THEN {offset_minutes} ELSE -({offset_minutes}) END) END"""


def parse_hour_timestamp(expr: str) -> str:
    """Return SQL that parses a `YYYY-MM-DDTHH:MM` string into a timestamp."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d')
        THEN try_strptime({expr}, '%Y-%m-%dT%H:%M') END"""


def normalize_team_name(name: str) -> str:
    """Return SQL that lowercases a team name, strips punctuation and collapses whitespace."""
    whitespace = r"\s\x{0B}\x{85}\p{Z}"
    cleaned = (
        rf"regexp_replace(lower({name}), '[^\p{{L}}\p{{N}}_{whitespace}]', '', 'g')"
    )
    return f"trim(regexp_replace({cleaned}, '[{whitespace}]+', ' ', 'g'))"


def relative_angle(direction: str, bearing: str = "compass_bearing") -> str:
    """Return SQL for the angle of a direction relative to a bearing, in [0, 360)."""
    return f"((({direction} - {bearing}) % 360 + 360) % 360)"


def classify_wind_direction(direction: str) -> str:
    """Return SQL that classifies a wind direction as headwind, tailwind or crosswind."""
    angle = f"round({relative_angle(direction)}, 9)"
    return f"""CASE WHEN wind_speed_mph IS NULL OR {direction} IS NULL THEN NULL
        WHEN {angle} <= 50 OR {angle} >= 310 THEN 'Headwind'
        WHEN {angle} BETWEEN 130 AND 230 THEN 'Tailwind' ELSE 'Crosswind' END"""


def parse_integer(expr: str) -> str:
    """Return SQL that parses a string as a non-negative integer, ignoring commas."""
    cleaned = f"replace({expr}, ',', '')"
    return rf"CASE WHEN regexp_full_match({cleaned}, '\d+') THEN try_cast({cleaned} AS INT) END"


def extract_team_stat(side: str, stat_group: str, key: str) -> str:
    """Return SQL that extracts a team stat from the box score JSON as a string."""
    return f"json_extract_string(body, '$.teams.{side}.teamStats.{stat_group}.{key}')"


def extract_team_count(side: str, stat_group: str, key: str) -> str:
    """Return SQL that extracts a team stat from the box score JSON as an integer, defaulting to 0."""
    return f"coalesce(try_cast({extract_team_stat(side, stat_group, key)} AS INT), 0)"


WIND_CLASS = f"""{classify_wind_direction("wind_dir")} AS wind_category,
    {snap_to_zero(f"wind_speed_mph * cos(radians({relative_angle('wind_dir')}))")} AS wind_vector"""

SETTLEMENT = """
    CASE sign(total_runs - total_line) WHEN 1 THEN 'Over' WHEN -1 THEN 'Under' WHEN 0 THEN 'Push' END
        AS outcome,
    CASE sign(total_runs - total_line) WHEN 1 THEN 100 * coalesce(over_odds, 0)
        WHEN -1 THEN 0 WHEN 0 THEN 100 END AS over_payout,
    CASE sign(total_runs - total_line) WHEN -1 THEN 100 * coalesce(under_odds, 0)
        WHEN 1 THEN 0 WHEN 0 THEN 100 END AS under_payout,
    total_runs - total_line AS differential"""

OVER_MEASURES = """count(differential) AS diff_count, avg(differential) AS diff_mean,
    stddev_samp(differential) AS diff_std, avg(coalesce(outcome = 'Over', false)::INT) AS over_rate"""

SAME_MATCHUP = """e.commence_time::DATE = l.start::DATE
    AND (e.home = l.home AND e.away = l.away OR e.home = l.away AND e.away = l.home)"""

PARKS = f"""parks AS (
    SELECT *, CASE WHEN latitude IS NULL OR longitude IS NULL THEN NULL
        WHEN outdoor_only = 'Yes' THEN 'Main' WHEN outdoor_only = 'No' THEN 'IndoorExtras' END AS roof
    FROM (SELECT stadium_id, stadium_name, outdoor_only,
        {format_each(number("{0}") + " AS {0}", ("latitude", "longitude", "compass_bearing"))} FROM stadiums))"""

LISTINGS = f"""listings AS MATERIALIZED (
    SELECT *, {parse_utc_timestamp("game_date")} AS start,
        {normalize_team_name("teams.home.team.name")} AS home, {normalize_team_name("teams.away.team.name")} AS away
    FROM (SELECT DISTINCT * FROM schedule_games))"""

STORED_MASTER = "master AS (SELECT * FROM event_master)"

EVENTS = f"""events AS MATERIALIZED (
    SELECT * REPLACE ({parse_utc_timestamp("commence_time")} AS commence_time),
        {normalize_team_name("home_team")} AS home, {normalize_team_name("away_team")} AS away
    FROM master)"""

CANDIDATES = f"""{EVENTS}, {LISTINGS},
candidates AS (
    SELECT e.event_id, e.commence_time, e.home = l.home AS same_way, l.*
    FROM events e JOIN listings l ON {SAME_MATCHUP}
    WHERE game_type = 'R' AND season IN (SELECT year(commence_time)::VARCHAR FROM events))"""

MATCHED = f"""{CANDIDATES},
matched AS (
    SELECT e.*, game_pk, stadium_id, teams.home.score + teams.away.score AS total_runs,
        CASE WHEN same_way THEN teams.home.score ELSE teams.away.score END AS home_score,
        CASE WHEN same_way THEN teams.away.score ELSE teams.home.score END AS away_score,
        CASE WHEN game_pk IS NULL OR stadium_id IS NULL OR total_runs IS NULL
            THEN 'Extras' ELSE 'Main' END AS sheet
    FROM events e LEFT JOIN (
        FROM candidates QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listing_id) = 1
    ) c USING (event_id))"""

OUTCOMES = f"""responses AS MATERIALIZED (
    FROM odds_snapshots QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
books AS (
    SELECT response_id, unnest(bookmakers) AS book, generate_subscripts(bookmakers, 1) - 1 AS book_pos
    FROM responses),
markets AS MATERIALIZED (
    FROM (SELECT response_id, book_pos, book.key AS sportbook, unnest(book.markets) AS market,
        generate_subscripts(book.markets, 1) - 1 AS market_pos FROM books)
    WHERE market.key = 'totals'),
outcomes AS MATERIALIZED (
    SELECT * EXCLUDE (o), o.name AS side, {number("o.point")} AS point, {number("o.price")} AS price
    FROM (SELECT response_id, book_pos, market_pos, sportbook, unnest(market.outcomes) AS o,
        generate_subscripts(market.outcomes, 1) - 1 AS outcome_pos FROM markets))"""

QUOTES = f"""{OUTCOMES},
first_sides AS (
    FROM outcomes QUALIFY row_number() OVER (
        PARTITION BY response_id, book_pos, market_pos, side ORDER BY outcome_pos) = 1),
two_sided AS (
    SELECT response_id, book_pos, market_pos, o.sportbook,
        o.point AS total_line, o.price AS over_odds, u.price AS under_odds
    FROM first_sides o JOIN first_sides u USING (response_id, book_pos, market_pos)
    WHERE o.side = 'Over' AND u.side = 'Under'),
quotes AS (
    SELECT response_id, event_id, snapshot_ts, odds_format, {ODDS}
    FROM responses LEFT JOIN (
        FROM two_sided
        QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY book_pos, market_pos) = 1
    ) USING (response_id))"""

FIRST_OVERS = """first_overs AS (
    SELECT response_id, point, price FROM outcomes WHERE side = 'Over'
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY book_pos, market_pos, outcome_pos) = 1)"""

FIRST_MARKETS = """first_markets AS (
    SELECT response_id,
        arg_max_null(point, outcome_pos) FILTER (side IN ('Over', 'Under')) AS last_point,
        arg_max_null(price, outcome_pos) FILTER (side = 'Over') AS last_over,
        arg_max_null(price, outcome_pos) FILTER (side = 'Under') AS last_under,
        last_point + last_over + last_under IS NOT NULL AS is_full
    FROM (FROM markets QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY book_pos, market_pos) = 1)
    LEFT JOIN outcomes USING (response_id, book_pos, market_pos)
    GROUP BY response_id)"""

DECIMAL_PRICE = """round_even(
    CASE WHEN price > 0 THEN 100 + price WHEN price < 0 THEN 100 + 10000 / -price END, 0) / 100"""

_HOURLY_VALUE_EXPRS = ", ".join(
    f"{number(f'hourly.{source}[i]')} AS {name}"
    for name, source in WEATHER_SOURCE_FIELDS.items()
)
READINGS = f"""readings AS MATERIALIZED (
    SELECT stadium_id, {parse_hour_timestamp("hourly.time[i]")} AS reading_ts, response_id, {_HOURLY_VALUE_EXPRS}
    FROM (SELECT *, generate_subscripts(hourly.time, 1) AS i FROM weather_hourly)
    WHERE reading_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stadium_id, reading_ts ORDER BY response_id DESC, i DESC) = 1)"""

GAME_HOURS = "unnest([0, 1, 2]) AS hour_no, unnest([1, 1, 0.5]::DOUBLE[]) AS weight"
WEIGHTED_MEANS = format_each(
    "sum({0} * weight) / sum(weight) FILTER ({0} IS NOT NULL) AS {0}",
    WEATHER_SOURCE_FIELDS,
)

LOCAL_READINGS = f"""local_readings AS MATERIALIZED (
    SELECT stadium_id, {parse_hour_timestamp("hourly.time[i]")} - to_seconds(utc_offset_seconds) AS reading_ts,
        {number("hourly.temperature_2m[i]")} * 9 / 5 + 32 AS temp_f,
        {number("hourly.relativehumidity_2m[i]")} AS humidity,
        {number("hourly.wind_speed_10m[i]")} * 2.23694 AS wind_speed_mph,
        {number("hourly.wind_direction_10m[i]")} AS wind_direction,
        hourly.weathercode[i] AS weather_code
    FROM (SELECT *, generate_subscripts(hourly.time, 1) AS i FROM weather_local)
    WHERE reading_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stadium_id, reading_ts ORDER BY response_id DESC, i DESC) = 1)"""

BOXES = """boxes AS MATERIALIZED (
    SELECT game_pk, response_id, body FROM boxscores
    WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.teams') END = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY game_pk ORDER BY response_id DESC) = 1)"""

CLEAN_NUMBERS = format_each(
    number("{0}") + " AS {0}",
    ("total_line", "over_odds", "under_odds", *WEATHER_SOURCE_FIELDS),
)

SHEET = f"""{PARKS},
sheet AS (
    SELECT * REPLACE ({CLEAN_NUMBERS}), home_score + away_score AS total_runs FROM game_sheet),
finalized AS (
    SELECT *, coalesce(roof, 'Extras') AS segment, {SETTLEMENT}, {WIND_CLASS}
    FROM sheet LEFT JOIN parks USING (stadium_id)),
games AS (FROM finalized WHERE segment != 'Extras')"""

NON_PUSH_GAMES = f"""{SHEET},
unpushed AS (
    SELECT *, coalesce(outcome = 'Over', false)::INT AS binary_outcome
    FROM games WHERE outcome IS DISTINCT FROM 'Push')"""
