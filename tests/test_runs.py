"""Tests for the runs model: feature parity with pandas, early stopping and holdout performance."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector

from tests.compare import run_sql
from tests.tables import read_run_report
from windrun.models import boosting
from windrun.models.encoding import empty_encoding, fit_standardized
from windrun.models.features import RUNS_CATEGORIES, RUNS_NUMERIC
from windrun.operators.bounded import create_local_table
from windrun.operators.splits import is_sampled
from windrun.plans import runs, runs_sql


def test_features_are_imputed_and_scaled_with_train_statistics(spark, mixed_dir, out):
    actual_pdf = (
        runs.regression_feature_split(spark, mixed_dir, out)
        .toPandas()
        .set_index("event_id")
        .sort_index()
    )
    raw_pdf = (
        run_sql(mixed_dir, runs_sql.ENGINEERED_FEATURES)
        .df()
        .set_index("event_id")
        .sort_index()
    )
    numeric_cols = list(RUNS_NUMERIC)
    is_train = actual_pdf.split == "train"
    assert list(actual_pdf.index) == list(raw_pdf.index)
    assert abs((~is_train).sum() - len(actual_pdf) / 5) <= 2 * len(actual_pdf) ** 0.5

    imputed_pdf = raw_pdf[numeric_cols].fillna(raw_pdf[numeric_cols][is_train].median())
    expected_pdf = (imputed_pdf - imputed_pdf[is_train].mean()) / imputed_pdf[
        is_train
    ].std(ddof=0)
    np.testing.assert_allclose(actual_pdf[numeric_cols], expected_pdf, atol=1e-9)
    assert (
        actual_pdf[is_train][list(runs.BET_COLUMNS)].isna().all(axis=None)
        and actual_pdf.outcome.notna().any()
    )

    dummies_pdf = pd.get_dummies(
        raw_pdf[list(RUNS_CATEGORIES)].astype(str), dtype="int32"
    )
    assert [list(names) for names in actual_pdf.indicators] == [
        list(dummies_pdf.columns[row == 1]) for row in dummies_pdf.values
    ]
    for split, extra_cols in (("train", ()), ("test", runs.BET_COLUMNS)):
        written_pdf = (
            pd.read_parquet(f"{out}/{split}").set_index("event_id").sort_index()
        )
        assert list(written_pdf.columns) == [
            *numeric_cols,
            *dummies_pdf.columns,
            "total_runs",
            *extra_cols,
        ]
        assert written_pdf[dummies_pdf.columns].equals(
            dummies_pdf[actual_pdf.split == split]
        )
        assert read_run_report(out, "regression_feature_split")[f"{split}_rows"] == len(
            written_pdf
        )
    saved_encoding = json.loads(Path(out, runs.ENCODING_FILENAME).read_text())
    assert saved_encoding["fills"]["temp_f"] == pytest.approx(
        raw_pdf.temp_f[is_train].median()
    )


def test_differential_feature_is_included_when_requested(spark, small_dir):
    assert (
        "differential"
        in runs.regression_feature_split(
            spark, small_dir, with_differential=True
        ).columns
    )


def test_encoding_zeroes_constant_and_null_features_and_preserves_category_case(
    spark, out
):
    rows = [
        (0.1, None, value, book)
        for value, book in [(1.0, "a.b"), (2.0, "A.b"), (6.0, "a.b"), (None, None)]
    ]
    df = create_local_table(
        spark, rows, "flat double, void double, value double, book string"
    )
    encoding = fit_standardized(df, ["flat", "void", "value"], ["book"])
    assert encoding.fills == {"flat": 0.1, "void": 0.0, "value": 2.0}
    encoded_rows = encoding.vectorize(df).collect()
    assert {(row.flat, row.void) for row in encoded_rows} == {(0.0, 0.0)}
    assert [list(row.features.toArray()[3:]) for row in encoded_rows] == [
        [0, 1],
        [1, 0],
        [0, 1],
        [0, 0],
    ]
    df.select(*encoding.indicator_columns()).write.parquet(out)
    assert spark.read.parquet(out).columns == ["book_A.b", "book_a.b_"]


@pytest.mark.parametrize(
    "errors, best, last",
    [
        ([5, 4, 4, 6, 4], 2, 5),
        ([5, 6, 6, 4, 6, 6], 4, None),
        ([9, 8, 7, 6, 5, 4, 3, 2, 1], 9, 8),
    ],
)
def test_training_stops_at_patience_or_max_rounds(errors, best, last):
    curve = [(0.0, error) for error in errors]
    assert (
        boosting.find_best_round(curve),
        boosting.find_stopping_round(curve, patience=3, max_rounds=8),
    ) == (best, last)


def test_saved_model_matches_best_validation_round(spark, out, monkeypatch):
    monkeypatch.setattr(boosting, "ROUNDS_PER_LEG", 3)
    rng = np.random.default_rng(1)
    points = rng.uniform(-2, 2, (1500, 2))
    targets = (
        3 * points[:, 0] ** 2
        + 4 * np.sin(2 * points[:, 1])
        + rng.normal(0, 3, len(points))
    )
    rows = [
        (str(i), point.tolist(), target)
        for i, (point, target) in enumerate(zip(points, targets.tolist()))
    ]
    games_df = create_local_table(
        spark, rows, "event_id string, features array<double>, total_runs double"
    )
    games_df = games_df.withColumn("features", array_to_vector("features"))

    boosting.train_runs_model(
        games_df, empty_encoding(["x", "y"]), max_rounds=30, patience=2
    ).save(spark, out)
    model = boosting.RunsModel.load(spark, out)
    best_round = boosting.find_best_round(model.curve)
    assert 3 < best_round == model.trees.getNumTrees == len(model.curve) - 2
    is_validation = is_sampled(
        "event_id", boosting.VALIDATION_FRACTION, boosting.VALIDATION_SEED
    )
    errors = [
        model.predict(games_df.where(split_filter))
        .selectExpr("avg(pow(predicted_runs - total_runs, 2))")
        .first()[0]
        for split_filter in (~is_validation, is_validation)
    ]
    assert errors == pytest.approx(model.curve[best_round - 1])


def test_learning_curve_ends_five_rounds_after_best_round(spark, small_dir):
    curve = runs.regressor_early_stopping(spark, small_dir).collect()
    best = min(curve, key=lambda row: row.validation_mse)
    assert [row.round_no for row in curve] == list(range(1, best.round_no + 6))
    assert [row for row in curve if row.is_best] == [best]


def test_boosted_trees_use_job_hyperparameters(spark, small_dir, out):
    runs.regressor_early_stopping(
        spark, small_dir, out, max_depth=3, min_leaf=2, step=0.9
    )
    assert boosting.RunsModel.load(spark, out).trees.trees[0].depth == 3


def test_model_beats_mean_baseline_and_metrics_match_predictions(
    spark, medium_dir, tmp_path, out
):
    split_dir = str(tmp_path / "split")
    runs.regression_feature_split(spark, medium_dir, split_dir)
    metrics = runs.runs_regressor_evaluate(
        spark, medium_dir, out, split_dir=split_dir
    ).first()
    assert metrics.mse < metrics.baseline_mse

    games_pdf = runs.runs_regressor_predictions(spark, medium_dir).toPandas()
    train_pdf = games_pdf[games_pdf.split == "train"]
    test_pdf = games_pdf[games_pdf.split == "test"]
    with_line_pdf = test_pdf.dropna(subset="total_line")
    actual_over = with_line_pdf.total_runs > with_line_pdf.total_line
    predicted_over = with_line_pdf.predicted_runs > with_line_pdf.total_line
    p_over = 1 / (1 + np.exp(with_line_pdf.total_line - with_line_pdf.predicted_runs))
    pairwise_signs = np.sign(
        p_over[actual_over].values[:, None] - p_over[~actual_over].values
    )
    expected = {
        "games": len(games_pdf),
        "test_games": len(test_pdf),
        "mse": ((test_pdf.predicted_runs - test_pdf.total_runs) ** 2).mean(),
        "mae": (test_pdf.predicted_runs - test_pdf.total_runs).abs().mean(),
        "baseline_mse": (
            (train_pdf.total_runs.mean() - test_pdf.total_runs) ** 2
        ).mean(),
        "lined_games": len(with_line_pdf),
        "tp": (actual_over & predicted_over).sum(),
        "fp": (~actual_over & predicted_over).sum(),
        "fn": (actual_over & ~predicted_over).sum(),
        "tn": (~actual_over & ~predicted_over).sum(),
        "accuracy": (actual_over == predicted_over).mean(),
        "over_precision": actual_over[predicted_over].mean(),
        "over_recall": predicted_over[actual_over].mean(),
        "f1": 2
        / (
            1 / actual_over[predicted_over].mean()
            + 1 / predicted_over[actual_over].mean()
        ),
        "brier": ((p_over - actual_over) ** 2).mean(),
        "roc_auc": (pairwise_signs.mean() + 1) / 2,
    }
    assert metrics.asDict() == pytest.approx(expected)
    np.testing.assert_allclose(
        with_line_pdf[["actual_over", "predicted_over", "p_over"]].T,
        [actual_over, predicted_over, p_over],
    )
    assert read_run_report(out, "runs_regressor_evaluate")[
        "test_games_without_line"
    ] == len(test_pdf) - len(with_line_pdf)

    reloaded_pdf = (
        runs.runs_regressor_predictions(spark, medium_dir, out)
        .toPandas()
        .set_index("event_id")
    )
    np.testing.assert_allclose(
        reloaded_pdf.predicted_runs[games_pdf.event_id], games_pdf.predicted_runs
    )
