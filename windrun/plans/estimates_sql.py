"""DuckDB reference queries for the stadium-average baseline forecast and its metrics."""

from windrun.plans.inputs_sql import SHEET

FORECASTS = f"""{SHEET},
seasons AS (
    SELECT stadium_id, year(commence_time)::INT AS season, sum(total_runs) AS runs, count(*) AS played
    FROM games GROUP BY ALL),
means AS (
    SELECT stadium_id, now.season, sum(earlier.runs) / sum(earlier.played) AS prediction
    FROM seasons now JOIN seasons earlier USING (stadium_id) WHERE earlier.season < now.season GROUP BY ALL),
predicted AS (
    SELECT segment, season, total_runs, total_line, prediction
    FROM games JOIN means USING (stadium_id) WHERE season = year(commence_time)),
forecasts AS (
    SELECT *, round(prediction - total_line, 9) AS margin, margin > 0 AS picked,
        total_runs > total_line AS went_over, 1 / (1 + exp(-margin)) AS p
    FROM predicted)"""

LINED_FORECASTS = f"""
WITH {FORECASTS} SELECT segment, margin, went_over::INT AS went_over FROM forecasts WHERE margin IS NOT NULL"""

BASELINE_METRICS = f"""
WITH {FORECASTS},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY segment ORDER BY margin NULLS LAST)
        + (count(*) OVER (PARTITION BY segment, margin) - 1) / 2 AS mid_rank
    FROM forecasts)
SELECT segment, count(*) AS games, avg((prediction - total_runs) ** 2) AS mse,
    avg(abs(prediction - total_runs)) AS mae, count(total_line) AS lined_games,
    count(*) FILTER (picked AND went_over) AS tp, count(*) FILTER (picked AND NOT went_over) AS fp,
    count(*) FILTER (NOT picked AND went_over) AS fn, count(*) FILTER (NOT picked AND NOT went_over) AS tn,
    coalesce((tp + tn) / nullif(lined_games, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS over_precision, coalesce(tp / nullif(tp + fn, 0), 0) AS over_recall,
    coalesce(2 * over_precision * over_recall / nullif(over_precision + over_recall, 0), 0) AS f1,
    avg(p) AS mean_p_over, avg((p - went_over::INT) ** 2) AS brier,
    (sum(mid_rank) FILTER (went_over) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0)
        AS roc_auc
FROM ranked GROUP BY segment"""

BASELINE_CONFUSION = f"""
WITH {FORECASTS}
SELECT segment, season, actual,
    count(*) FILTER (went_over = (actual = 'Over') AND NOT picked) AS picked_under,
    count(*) FILTER (went_over = (actual = 'Over') AND picked) AS picked_over
FROM (SELECT *, unnest(['Under', 'Over']) AS actual FROM forecasts WHERE margin IS NOT NULL) GROUP BY ALL"""
