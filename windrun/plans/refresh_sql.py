"""DuckDB SQL equivalent of an initial load and one incremental refresh, computed by comparing two full builds."""

from windrun.plans.chain_sql import GAME_TABLE
from windrun.plans.inputs_sql import format_each

_INITIAL_LOAD_FEEDS = format_each(
    "{0} AS (FROM main.{0} WHERE landed_at < TIMESTAMP '2025-07-01')",
    ("event_snapshots", "odds_snapshots", "weather_hourly"),
)
_SAME_TEXT = format_each(
    "a.{0} IS NOT DISTINCT FROM b.{0}", ("segment", "era", "outcome", "wind_category")
)
_SAME_NUMBERS = format_each(
    "coalesce(abs(a.{0} - b.{0}) <= 1e-9, a.{0} IS NULL AND b.{0} IS NULL)",
    ("total_runs", "total_line", "over_odds", "temp_f", "differential"),
)
REFRESHED_GAMES = f"""
SELECT event_id, a.segment, a.era, a.total_runs, a.total_line, a.over_odds, a.outcome, a.temp_f,
    a.wind_category, a.differential,
    CASE WHEN b.event_id IS NULL THEN 'inserted'
        WHEN least({_SAME_TEXT}, {_SAME_NUMBERS}) THEN 'unchanged' ELSE 'updated' END AS refresh
FROM ({GAME_TABLE}) a LEFT JOIN (WITH {_INITIAL_LOAD_FEEDS} FROM ({GAME_TABLE})) b USING (event_id)"""
