"""DuckDB reference queries for the audit jobs."""

from windrun.plans.inputs_sql import (
    BOXES,
    CANDIDATES,
    EVENTS,
    LISTINGS,
    ODDS,
    SHEET,
    STORED_MASTER,
    WEATHER,
    WEATHER_SOURCE_FIELDS,
    format_each,
    extract_team_stat,
    parse_utc_timestamp,
)
from windrun.plans.steps_sql import MIDNIGHT_SNAPSHOTS

DAY_COVERAGE = f"""
WITH {MIDNIGHT_SNAPSHOTS}
SELECT league AS sport_key, midnight::DATE AS utc_day, response_id,
    CASE WHEN response_id IS NULL THEN 'none' WHEN snapshot_ts <= midnight - INTERVAL 24 HOUR THEN 'stale'
        WHEN event_list IS NULL THEN 'failed' ELSE 'fresh' END AS coverage,
    coalesce(ids, 0) AS events_in_window
FROM midnights LEFT JOIN (SELECT league, midnight, count(DISTINCT e.id) AS ids FROM sightings GROUP BY ALL)
    USING (league, midnight)"""

START_HISTORY = f"""
WITH {STORED_MASTER}, {EVENTS},
entries AS (
    SELECT e.id AS event_id, snapshot_ts, {parse_utc_timestamp("e.commence_time")} AS start
    FROM (SELECT *, unnest(event_list) AS e, generate_subscripts(event_list, 1) AS list_pos FROM event_snapshots)
    WHERE event_id IS NOT NULL AND start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, snapshot_ts ORDER BY response_id DESC, list_pos) = 1),
flagged AS (
    SELECT *, start IS DISTINCT FROM lag(start) OVER (PARTITION BY event_id ORDER BY snapshot_ts) AS moved
    FROM entries),
versions AS (
    SELECT event_id, version_no, start, min(snapshot_ts) AS valid_from, count(*) AS snapshots
    FROM (SELECT *, sum(moved::INT) OVER (PARTITION BY event_id ORDER BY snapshot_ts)::INT AS version_no
        FROM flagged)
    GROUP BY ALL)
SELECT event_id, version_no, start AS commence_time, valid_from,
    lead(valid_from) OVER (PARTITION BY event_id ORDER BY version_no) AS valid_to, snapshots,
    coalesce(start = events.commence_time, false) AS matches_master
FROM versions LEFT JOIN events USING (event_id)"""

NEAREST_MATCHES = f"""
WITH {STORED_MASTER}, {CANDIDATES},
nearest AS (
    SELECT event_id, count(*) OVER per_event AS found, listing_id, game_pk,
        teams.home.score + teams.away.score AS total_runs,
        date_diff('second', commence_time, start) AS gap_seconds,
        listing_id != min(listing_id) OVER per_event AS differs_from_first
    FROM candidates WINDOW per_event AS (PARTITION BY event_id)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY abs(gap_seconds), listing_id) = 1)
SELECT event_id, coalesce(found, 0) AS candidates, listing_id, game_pk, total_runs, gap_seconds,
    differs_from_first
FROM events LEFT JOIN nearest USING (event_id)"""

_SCORE_MISMATCH_TEMPLATE = "len(list_distinct([schedule_{0}, line_{0}, box_{0}])) > 1"
SCORE_FINDINGS = f"""
WITH {LISTINGS}, {BOXES}
SELECT listing_id, game_pk, {format_each("teams.{0}.score AS schedule_{0}", ("home", "away"))},
    {format_each("linescore.teams.{0}.runs AS line_{0}", ("home", "away"))},
    try_cast({extract_team_stat("home", "batting", "runs")} AS INT) AS box_home,
    try_cast({extract_team_stat("away", "batting", "runs")} AS INT) AS box_away,
    CASE WHEN {_SCORE_MISMATCH_TEMPLATE.format("home")} OR {_SCORE_MISMATCH_TEMPLATE.format("away")} THEN 'mismatch'
        WHEN schedule_home + schedule_away + line_home + line_away + box_home + box_away IS NULL
        THEN 'incomplete' ELSE 'agreed' END AS finding
FROM listings LEFT JOIN boxes USING (game_pk) WHERE game_status.status_code = 'F'"""

COLUMN_COMPLETENESS = f"WITH {SHEET} " + " UNION ALL ".join(
    f"""SELECT stadium_id, '{column}' AS column_name, count(*) AS games, count({column}) AS filled,
        count(DISTINCT {column}) AS distinct_values, count({column}) = 0 AS all_null
    FROM finalized GROUP BY stadium_id"""
    for column in (*ODDS.split(", "), *WEATHER_SOURCE_FIELDS, "compass_bearing")
)

DUPLICATES = f"""{SHEET},
described AS (
    SELECT event_id, game_pk,
        [stadium_id, month(commence_time), isodow(commence_time) - 1, {WEATHER}, differential]::DOUBLE[]
            AS features,
        count(*) OVER (PARTITION BY features) AS group_size
    FROM games),
twins AS (
    SELECT a.event_id AS event_id_a, b.event_id AS event_id_b, a, b
    FROM described a JOIN described b ON a.features IS NOT DISTINCT FROM b.features AND a.event_id < b.event_id)"""

# The train/test split depends on a seeded hash, so the next two queries omit the split-related columns.
DUPLICATE_GROUPS = f"""
WITH {DUPLICATES}
SELECT min(event_id) AS group_id, count(*) AS group_size, count(DISTINCT game_pk) = 1 AS same_game
FROM described GROUP BY features HAVING count(*) > 1"""

DUPLICATE_PAIRS = f"""
WITH {DUPLICATES}
SELECT event_id_a, event_id_b, row_number() OVER (ORDER BY event_id_a, event_id_b) AS pair_no,
    a.group_size, a.game_pk = b.game_pk AS same_game
FROM twins"""

DUPLICATE_PAIR_VALUES = f"""
WITH {DUPLICATES}
SELECT event_id_a, event_id_b, generate_subscripts(a.features, 1)::INT AS feature_no,
    unnest(['stadium_id', 'month', 'weekday', {format_each("'{0}'", WEATHER_SOURCE_FIELDS)}, 'differential']) AS feature,
    unnest(a.features) AS value_a, unnest(b.features) AS value_b
FROM twins"""

DUPLICATE_MEMBERS = f"""
WITH {DUPLICATES}
SELECT event_id, min(event_id) OVER (PARTITION BY features) AS group_id, group_size,
    row_number() OVER (PARTITION BY features ORDER BY event_id) AS member_no, game_pk
FROM described WHERE group_size > 1"""

DUPLICATE_MEMBER_VALUES = f"""
WITH pair_values AS ({DUPLICATE_PAIR_VALUES})
SELECT event_id_a AS group_id, event_id_b AS event_id, feature_no, feature,
    value_a AS value_first, value_b AS value_member
FROM pair_values WHERE event_id_a NOT IN (SELECT event_id_b FROM pair_values)"""
