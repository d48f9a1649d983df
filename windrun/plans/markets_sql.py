"""DuckDB SQL equivalents of the market analysis jobs."""

from windrun.plans.inputs_sql import (
    EVENTS,
    FIRST_MARKETS,
    FIRST_OVERS,
    MATCHED,
    QUOTES,
    SHEET,
    STORED_MASTER,
    relative_angle,
)

LINES = f"""{QUOTES},
lines AS (
    FROM (FROM quotes QUALIFY row_number() OVER (PARTITION BY event_id, snapshot_ts ORDER BY response_id DESC) = 1)
    WHERE total_line IS NOT NULL)"""

LINE_MOVEMENT = f"""
WITH {STORED_MASTER}, {EVENTS}, {LINES},
held AS (
    SELECT event_id, snapshot_ts, total_line, lag(total_line) OVER in_time AS previous,
        epoch(coalesce(lead(snapshot_ts) OVER in_time, commence_time) - snapshot_ts) AS seconds
    FROM lines JOIN events USING (event_id) WHERE snapshot_ts <= commence_time
    WINDOW in_time AS (PARTITION BY event_id ORDER BY snapshot_ts))
SELECT event_id, count(*) AS snapshots, arg_min(total_line, snapshot_ts) AS opening_line,
    arg_max(total_line, snapshot_ts) AS last_line, min(total_line) AS low_line, max(total_line) AS high_line,
    count(*) FILTER (total_line != previous) AS moves,
    coalesce(sum(total_line * seconds) / nullif(sum(seconds), 0), last_line) AS time_weighted_line
FROM held GROUP BY event_id"""

LINE_HISTORY = f"""
WITH {QUOTES},
moments AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY snapshot_ts) AS place
    FROM (SELECT event_id, snapshot_ts, max(response_id) AS response_id FROM responses GROUP BY ALL)),
book_lines AS (
    FROM (
        FROM moments JOIN two_sided USING (response_id) WHERE sportbook IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY response_id, sportbook ORDER BY book_pos, market_pos) = 1)
    WHERE total_line IS NOT NULL),
stretches AS (
    SELECT event_id, sportbook, total_line, min(snapshot_ts) AS valid_from, count(*) AS snapshots,
        max(place) + 1 AS place
    FROM (SELECT *, place - row_number() OVER (PARTITION BY event_id, sportbook, total_line ORDER BY place) AS stretch
        FROM book_lines)
    GROUP BY event_id, sportbook, total_line, stretch)
SELECT event_id, sportbook, row_number() OVER (PARTITION BY event_id, sportbook ORDER BY valid_from)::INT AS version_no,
    s.total_line, valid_from, m.snapshot_ts AS valid_to, snapshots,
    CASE WHEN b.total_line IS NOT NULL THEN 'moved' WHEN valid_to IS NOT NULL THEN 'withdrawn' END AS ended_by
FROM stretches s LEFT JOIN moments m USING (event_id, place)
    LEFT JOIN book_lines b USING (event_id, place, sportbook)"""

CLOSING_BOOKS = f"""{QUOTES},
last_responses AS (
    SELECT event_id, response_id FROM events JOIN responses USING (event_id)
    WHERE odds_format = 'decimal' AND snapshot_ts <= commence_time
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY snapshot_ts DESC, response_id DESC) = 1),
closing_books AS (
    FROM (
        FROM last_responses JOIN two_sided USING (response_id) WHERE sportbook IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id, sportbook ORDER BY book_pos, market_pos) = 1)
    WHERE total_line IS NOT NULL AND over_odds > 1 AND under_odds > 1)"""

CLOSING_CONSENSUS = f"""
WITH {STORED_MASTER}, {EVENTS}, {CLOSING_BOOKS},
commonest AS (
    SELECT event_id, total_line AS consensus_line FROM closing_books GROUP BY event_id, total_line
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY count(*) DESC, total_line) = 1)
SELECT event_id, count(*) AS books, median(total_line) AS median_line,
    max(total_line) - min(total_line) AS line_spread, consensus_line,
    max(over_odds) FILTER (total_line = consensus_line) AS best_over_odds,
    first(sportbook ORDER BY over_odds DESC, sportbook) FILTER (total_line = consensus_line) AS best_over_book,
    max(under_odds) FILTER (total_line = consensus_line) AS best_under_odds,
    first(sportbook ORDER BY under_odds DESC, sportbook) FILTER (total_line = consensus_line)
        AS best_under_book
FROM closing_books JOIN commonest USING (event_id) GROUP BY event_id, consensus_line"""

BOOKMAKER_SCORECARD = f"""
WITH {STORED_MASTER}, {MATCHED}, {CLOSING_BOOKS}
SELECT sportbook, year(commence_time)::INT AS season, count(*) AS quotes,
    count(*) FILTER (total_runs > total_line) AS overs, count(*) FILTER (total_runs < total_line) AS unders,
    count(*) FILTER (total_runs = total_line) AS pushes, avg(total_runs - total_line) AS mean_differential,
    avg(abs(total_runs - total_line)) AS mean_abs_error, avg(1 / over_odds + 1 / under_odds - 1) AS mean_margin
FROM closing_books JOIN matched USING (event_id) WHERE total_runs IS NOT NULL GROUP BY ALL"""

EXACT_BOOKMAKER_COVERAGE = f"""
WITH {QUOTES}
SELECT sportbook, period, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
    count(DISTINCT event_id) AS events
FROM (
    SELECT *, unnest([strftime(snapshot_ts, '%Y-%m'), 'ALL']) AS period
    FROM two_sided JOIN responses USING (response_id) WHERE sportbook IS NOT NULL)
GROUP BY sportbook, period"""

QUOTE_RULES = f"""
WITH {QUOTES}, {FIRST_OVERS}, {FIRST_MARKETS}
SELECT response_id, event_id, total_line AS complete_line, over_odds AS complete_over,
    under_odds AS complete_under, sportbook AS complete_book, point AS first_over_line,
    price AS first_over_price, CASE WHEN is_full THEN last_point END AS strict_line,
    CASE WHEN is_full THEN last_over END AS strict_over, CASE WHEN is_full THEN last_under END AS strict_under,
    total_line IS NOT DISTINCT FROM point AND point IS NOT DISTINCT FROM strict_line AS lines_agree
FROM quotes LEFT JOIN first_overs USING (response_id) LEFT JOIN first_markets USING (response_id)"""

WIND_BACKTEST = f"""
WITH {SHEET},
bets AS (
    SELECT commence_time::DATE AS bet_date, outcome, over_odds, under_odds,
        unnest(['always_over', 'always_under', 'follow_wind']) AS strategy,
        unnest(['Over', 'Under', CASE WHEN wind_speed_mph > 10 AND d BETWEEN 130 AND 230 THEN 'Over'
            WHEN wind_speed_mph > 10 AND (d <= 50 OR d >= 310) THEN 'Under' END]) AS side
    FROM (SELECT *, {relative_angle("wind_dir")} AS d FROM games WHERE segment = 'Main' AND total_line IS NOT NULL)),
days AS (
    SELECT strategy, bet_date, count(*) AS bets, count(*) FILTER (outcome = side) AS wins,
        sum(CASE WHEN outcome = side THEN 100 * (odds - 1) WHEN outcome = 'Push' THEN 0 ELSE -100 END) AS earned
    FROM (SELECT *, CASE side WHEN 'Over' THEN over_odds WHEN 'Under' THEN under_odds END AS odds FROM bets)
    WHERE odds IS NOT NULL GROUP BY ALL)
SELECT strategy, bet_date, bets, wins, round(earned, 2) AS profit, round(so_far, 2) AS running_profit,
    round(greatest(max(so_far) OVER (PARTITION BY strategy ORDER BY bet_date), 0) - so_far, 2) AS drawdown
FROM (SELECT *, sum(earned) OVER (PARTITION BY strategy ORDER BY bet_date) AS so_far FROM days)"""
