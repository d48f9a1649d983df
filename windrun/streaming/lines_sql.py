"""DuckDB SQL for the expected output of the odds streams once all input has been processed."""

from windrun.plans.inputs_sql import EVENTS, QUOTES, STORED_MASTER
from windrun.plans.markets_sql import LINES
from windrun.plans.steps_sql import CLOSING_ODDS

LIVE_CLOSING_ODDS_SQL = (
    f"WITH {STORED_MASTER}, {EVENTS}, due AS (FROM events), {CLOSING_ODDS} FROM closing"
)

LIVE_LINE_WINDOWS_SQL = f"""
WITH {QUOTES}
SELECT event_id, date_trunc('hour', snapshot_ts) AS window_start, count(*) AS snapshots,
    first(total_line ORDER BY snapshot_ts, response_id) AS open_line,
    last(total_line ORDER BY snapshot_ts, response_id) AS close_line,
    min(total_line) AS low_line, max(total_line) AS high_line, avg(total_line) AS mean_line
FROM quotes WHERE total_line IS NOT NULL GROUP BY event_id, window_start"""

LIVE_LINE_ALERTS_SQL = f"""
WITH {LINES}
SELECT event_id, snapshot_ts, lag(snapshot_ts) OVER in_time AS previous_ts,
    lag(total_line) OVER in_time AS previous_line, total_line, total_line - previous_line AS line_change
FROM lines WINDOW in_time AS (PARTITION BY event_id ORDER BY snapshot_ts)
QUALIFY abs(line_change) >= 1"""
