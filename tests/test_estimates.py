"""Check model fits, approximate aggregates and seeded sampling against direct computation."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.tables import make_sheet_game, stadium, table, write_tables
from windrun.models import metrics
from windrun.models.bootstrap import bootstrap_intervals
from windrun.models.calibration import calibrate
from windrun.models.effects import fit_team_and_stadium_effects
from windrun.operators.bounded import create_local_table
from windrun.plans import (
    audits,
    audits_sql,
    estimates,
    estimates_sql,
    markets,
    markets_sql,
    runs,
    weather,
)
from windrun.plans.inputs_sql import SHEET
from windrun.reports.markets import estimate_bookmaker_coverage


def create_forecasts_df(spark, *rows):
    schema = "g string, total_runs int, total_line double, predicted_runs double"
    return metrics.picks_against_line(create_local_table(spark, rows, schema))


def solve_ridge_effects(sheet_pdf):
    """Compute the closed-form ridge solution from the full design matrix."""
    team_games_pdf = pd.concat(
        pd.DataFrame(
            {
                "team": sheet_pdf[f"{side}_team"],
                "stadium": sheet_pdf.stadium_id,
                "runs": sheet_pdf[f"{side}_score"],
            }
        )
        for side in ("home", "away")
    )
    design_pdf = pd.get_dummies(
        team_games_pdf[["team", "stadium"]].astype(str), prefix_sep="=", dtype=float
    )
    matrix = design_pdf.to_numpy()
    mean = team_games_pdf.runs.mean()
    effects = np.linalg.solve(
        matrix.T @ matrix + 10 * np.eye(matrix.shape[1]),
        matrix.T @ (team_games_pdf.runs - mean),
    )
    return [
        (
            *name.split("=", 1),
            int(column.sum()),
            float(team_games_pdf.runs[column == 1].mean()),
            float(mean + effect),
        )
        for name, column, effect in zip(design_pdf.columns, matrix.T, effects)
    ]


def assert_minimizes_penalized_loss(fit, margins, went_over):
    p_over = 1 / (1 + np.exp(-(fit.intercept + fit.slope * margins)))
    gradient = [
        (p_over - went_over).sum() + fit.intercept,
        ((p_over - went_over) * margins).sum() + fit.slope,
    ]
    assert fit.games == len(margins) and gradient == pytest.approx([0, 0], abs=1e-7)
    assert fit.brier_fitted == pytest.approx(((p_over - went_over) ** 2).mean())
    assert fit.brier_fixed == pytest.approx(
        ((1 / (1 + np.exp(-margins)) - went_over) ** 2).mean()
    )


def test_push_counts_as_under_and_undefined_ratios_are_zero(spark):
    picks_df = create_forecasts_df(
        spark, ("pushed", 8, 8.0, 8.0), ("unlined", 8, None, 6.0)
    )
    metrics_df = metrics.forecast_metrics(picks_df, ["g"]).select(
        "g", "mse", "tn", "accuracy", "f1", "brier", "roc_auc"
    )
    expected = [
        ("pushed", 0.0, 1, 1.0, 0.0, 0.25, None),
        ("unlined", 4.0, 0, 0.0, 0.0, None, None),
    ]
    assert_same_rows(metrics_df.collect(), expected)


def test_roc_auc_matches_pairwise_computation(spark, unmerged):
    rng = np.random.default_rng(2)
    scores = np.append(rng.integers(-3, 4, 200), rng.normal(0, 0.002, 400))
    labels = (rng.random(600) < 1 / (1 + np.exp(-scores))).astype(int)
    scores_df = create_local_table(
        spark, list(zip(scores.tolist(), labels.tolist())), "score double, label int"
    )
    pairwise_signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    assert metrics.roc_auc(
        scores_df, "score", "label"
    ).first().roc_auc == pytest.approx((pairwise_signs.mean() + 1) / 2)


def test_calibration_minimizes_penalized_loss(spark, mixed_dir):
    forecasts_pdf = run_sql(mixed_dir, estimates_sql.LINED_FORECASTS).df()
    fits = estimates.over_probability_calibration(spark, mixed_dir).collect()
    assert {fit.segment for fit in fits} == set(forecasts_pdf.segment)
    for fit in fits:
        segment_pdf = forecasts_pdf[forecasts_pdf.segment == fit.segment]
        assert_minimizes_penalized_loss(fit, segment_pdf.margin, segment_pdf.went_over)


def test_calibration_stays_finite_with_single_class_or_perfect_separation(spark):
    margins = np.array([-30.0, -2.0, 0.5, 40.0])
    labels = {"one": np.ones(4), "separate": (margins > 0) * 1.0}
    rows = [
        (g, int(9 * y), 4.0, 4.0 + margin)
        for g in labels
        for margin, y in zip(margins.tolist(), labels[g])
    ]
    for fit in calibrate(create_forecasts_df(spark, *rows), "g").collect():
        assert_minimizes_penalized_loss(fit, margins, labels[fit.g])


def test_team_and_stadium_effects_match_exact_ridge_solution(spark, mixed_dir):
    sheet_pdf = pd.read_parquet(f"{mixed_dir}/game_sheet.parquet")
    assert_same_rows(
        estimates.team_park_run_effects(spark, mixed_dir).collect(),
        solve_ridge_effects(sheet_pdf),
    )


def test_effects_are_exact_for_many_stadiums_in_disjoint_leagues(spark):
    rng, games = np.random.default_rng(3), []
    for i, (league, park, home, away, base_runs) in enumerate(
        rng.integers(0, [40, 30, 5, 5, 9], (9000, 5)).tolist()
    ):
        teams = {"home_team": f"{league}-{home}", "away_team": f"{league}-{away}"}
        games.append(
            make_sheet_game(
                str(i),
                base_runs + league % 7 + park % 3,
                stadium_id=30 * league + park,
                **teams,
            )
        )
    assert len({game["stadium_id"] for game in games}) > 1000
    effects_df = fit_team_and_stadium_effects(table(spark, "game_sheet", *games))
    assert_same_rows(effects_df.collect(), solve_ridge_effects(pd.DataFrame(games)))


def test_bootstrap_intervals_match_normal_approximation_and_are_reproducible(
    spark, mixed_dir
):
    games_pdf = run_sql(
        mixed_dir, f"WITH {SHEET} FROM games WHERE outcome != 'Push'"
    ).df()
    groups = games_pdf.dropna(subset="wind_category").groupby(
        ["segment", "wind_category"]
    )
    intervals = estimates.bootstrap_wind_intervals(spark, mixed_dir).collect()
    assert len(intervals) == len(groups)
    for row in intervals:
        differentials = groups.get_group((row.segment, row.wind_category)).differential
        assert row.games == len(differentials)
        for values, (mean, low, high) in (
            (differentials, row[3:6]),
            (differentials > 0, row[6:9]),
        ):
            std_error = values.std(ddof=0) / len(values) ** 0.5
            assert mean == pytest.approx(values.mean())
            assert (low, high) == pytest.approx(
                (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.3 * std_error
            )
    assert sorted(
        estimates.bootstrap_wind_intervals(spark, mixed_dir).collect()
    ) == sorted(intervals)


def test_bootstrap_interval_has_zero_width_for_single_game(spark):
    game_df = create_local_table(spark, [("g", 0.1)], "g string, differential double")
    assert bootstrap_intervals(game_df, ["g"]).collect() == [
        ("g", 1, 0.1, 0.1, 0.1, 1.0, 1.0, 1.0)
    ]


def test_approx_quartiles_are_within_rank_error_bound(spark, large_dir):
    games_pdf = run_sql(large_dir, f"WITH {SHEET} FROM games").df()
    approx_quartiles = weather.approx_weather_quartiles(spark, large_dir).collect()
    assert len(approx_quartiles) == 18
    for row in approx_quartiles:
        values = games_pdf[games_pdf.segment == row.segment][row.variable_name].dropna()
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (
                (values < estimate).mean() - 0.001
                <= quantile
                <= (values <= estimate).mean() + 0.001
            )


def test_bookmaker_coverage_is_exact_at_low_cardinality(spark, mixed_dir):
    coverage_df = markets.approx_bookmaker_coverage(spark, mixed_dir).withColumnRenamed(
        "approx_events", "events"
    )
    assert_matches_sql(coverage_df, mixed_dir, markets_sql.EXACT_BOOKMAKER_COVERAGE)


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    outcomes_sql = "array(named_struct('name', 'Over'), named_struct('name', 'Under'))"
    odds_df = spark.range(0, 150_000, 1, 3).selectExpr(
        "string(id % 100000) AS event_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id div 2500) AS snapshot_ts",
        f"array(struct('book' AS key, array(struct('totals' AS key, {outcomes_sql} AS outcomes)) AS markets)) AS bookmakers",
    )
    coverage = estimate_bookmaker_coverage(odds_df).collect()
    exact_counts = {"2024-01": 77_500, "2024-02": 72_500, "ALL": 100_000}
    assert {row.period: row.approx_events for row in coverage} == pytest.approx(
        exact_counts, rel=0.05
    )
    assert_same_rows(
        estimate_bookmaker_coverage(odds_df.union(odds_df).repartition(7)).collect(),
        coverage,
    )


def test_duplicate_audits_find_duplicates_and_match_model_train_test_split(
    spark, mixed_dir
):
    pairs_df = audits.duplicate_row_audit(spark, mixed_dir)
    groups_df = audits.duplicate_group_audit(spark, mixed_dir)
    assert_matches_sql(
        pairs_df.drop("split_a", "split_b"), mixed_dir, audits_sql.DUPLICATE_PAIRS
    )
    assert_matches_sql(
        groups_df.drop("train_rows", "test_rows", "leaks"),
        mixed_dir,
        audits_sql.DUPLICATE_GROUPS,
    )

    splits = dict(
        runs.regression_feature_split(spark, mixed_dir)
        .select("event_id", "split")
        .collect()
    )
    pairs = pairs_df.collect()
    assert all(
        (pair.split_a, pair.split_b)
        == (splits[pair.event_id_a], splits[pair.event_id_b])
        for pair in pairs
    )
    leaking_ids = {pair.event_id_a for pair in pairs if pair.split_a != pair.split_b}
    assert leaking_ids and all(
        group.leaks == (group.group_id in leaking_ids) for group in groups_df.collect()
    )

    members_df = audits.duplicate_group_members(spark, mixed_dir)
    assert_matches_sql(
        members_df.drop("split"), mixed_dir, audits_sql.DUPLICATE_MEMBERS
    )
    assert all(
        member.split == splits[member.event_id] for member in members_df.collect()
    )


def test_duplicate_member_output_is_linear_in_group_size(spark, tmp_path, unmerged):
    duplicates = [make_sheet_game(f"{i:06d}") for i in range(1, 100_001)]
    data_dir = write_tables(tmp_path, game_sheet=duplicates, stadiums=[stadium()])
    members_df = audits.duplicate_group_members(spark, data_dir)
    assert (
        members_df.count()
        == members_df.where("member_no = int(event_id) AND group_size = 100000").count()
        == 100_000
    )
    assert audits.duplicate_members_side_by_side(spark, data_dir).count() == 13 * 99_999
