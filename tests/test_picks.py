"""Tests for the Over/Under random forests: train/test split, holdout performance, persistence and scoring."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from tests.compare import assert_same_rows, run_sql
from tests.tables import (
    parse_timestamp,
    append_table_file,
    read_run_report,
    make_sheet_game,
    stadium,
    write_tables,
)
from windrun.models import features, forest
from windrun.models.features import PICK_NUMERIC
from windrun.operators.bounded import create_local_table
from windrun.plans import picks, picks_sql
from windrun.plans.inputs import sheet_games
from windrun.sources.tables import read_table
from windrun.streaming.games import stream_score_upcoming


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("forests"))


@pytest.fixture(scope="module")
def evaluation(spark, large_dir, model_dir):
    return {
        row.segment: row
        for row in picks.forest_train_evaluate(spark, large_dir, model_dir).collect()
    }


def test_split_holds_out_ten_percent_of_decided_games_per_stratum(spark, mixed_dir):
    rows = picks.stratified_split(spark, mixed_dir).collect()
    decided_games = run_sql(mixed_dir, picks_sql.CLASSIFIER_FEATURES).fetchall()
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in decided_games])
    game_counts = Counter((row.segment, row.label) for row in rows)
    test_counts = Counter(
        (row.segment, row.label) for row in rows if row.split == "test"
    )
    for row in rows:
        stratum_size = game_counts[row.segment, row.label]
        assert (row.stratum_games, row.stratum_test_games) == (
            stratum_size,
            test_counts[row.segment, row.label],
        )
        assert row.stratum_test_games == (stratum_size + 5) // 10


def test_forests_beat_majority_baseline_on_test_set(evaluation):
    assert set(evaluation) == {"Main", "IndoorExtras"}
    for row in evaluation.values():
        assert row.test_accuracy > row.baseline_accuracy and row.brier < 0.25


def test_importances_cover_all_features_in_descending_order(
    spark, large_dir, model_dir, evaluation
):
    importances = (
        picks.forest_feature_importances(spark, large_dir, model_dir)
        .filter("segment = 'Main'")
        .collect()
    )
    assert [row.importance_rank for row in importances] == list(
        range(1, len(importances) + 1)
    )
    assert importances == sorted(
        importances, key=lambda row: (-row.importance, row.feature)
    )
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert (
        sum(row.importance for row in importances if row.feature in PICK_NUMERIC) > 0.5
    )
    assert all(
        row.feature.startswith((*PICK_NUMERIC, *features.PICK_CATEGORIES))
        for row in importances
    )
    reported_importances = read_run_report(model_dir, "forest_train_evaluate")[
        "importances"
    ]["Main"]
    assert list(reported_importances) == [row.feature for row in importances]


def test_streaming_picks_match_batch_picks(
    spark, mixed_dir, model_dir, evaluation, tmp_path, out
):
    batch_picks = picks.forest_score_upcoming(spark, mixed_dir, model_dir).collect()
    slate, stadiums = (
        pq.read_table(f"{mixed_dir}/{name}.parquet").to_pylist()
        for name in ("upcoming_games", "stadiums")
    )
    assert sorted(row.slate_row for row in batch_picks) == sorted(
        game["slate_row"] for game in slate
    )
    for row in batch_picks:
        assert (row.p_over is None) == (row.segment == "Extras")
        assert row.pick == (
            None if row.p_over is None else "Over" if row.p_over > 0.5 else "Under"
        )

    data_dir = write_tables(tmp_path, stadiums=stadiums)
    for micro_batch in (slate[:1], slate[1:]):
        append_table_file(tmp_path, "upcoming_games", *micro_batch)
        streamed_df = stream_score_upcoming(spark, data_dir, out, model_dir=model_dir)
    assert_same_rows(streamed_df.collect(), batch_picks)


def test_standalone_saved_pipeline_reproduces_job_scores(
    spark, mixed_dir, model_dir, evaluation
):
    scored_df = picks.forest_score_upcoming(spark, mixed_dir, model_dir).filter(
        "segment = 'Main'"
    )
    pipeline = PipelineModel.load(f"{model_dir}/forests/000001/Main")
    slate_df = features.build_slate_features(
        *(read_table(spark, mixed_dir, name) for name in ("upcoming_games", "stadiums"))
    )
    predictions = pipeline.transform(slate_df.filter("segment = 'Main'")).collect()
    assert all(
        type(stage).__module__.startswith("pyspark.ml") for stage in pipeline.stages
    )
    assert any(row.temp_f is None for row in predictions)
    expected = [(row.slate_row, float(row.probability[1])) for row in predictions]
    assert_same_rows(scored_df.select("slate_row", "p_over").collect(), expected)


def test_forest_scores_are_unaffected_by_test_rows_partitioning_and_reload(
    spark, small_dir, out
):
    games_df = features.build_labelled_games(sheet_games(spark, small_dir)).filter(
        "segment = 'Main'"
    )
    games_df = games_df.selectExpr(
        *forest.MODEL_INPUT_COLUMNS,
        "segment",
        "IF(event_id < '3', 'test', 'train') AS split",
    )
    perturbed_df = games_df.repartition(5).selectExpr(
        "* EXCEPT (label, temp_f, sportbook)",
        "IF(split = 'test', 1 - label, label) AS label",
        "IF(split = 'test', 999, temp_f) AS temp_f",
        "IF(split = 'test', 'unseen', sportbook) AS sportbook",
    )
    trained = forest.train_forests(
        games_df, "segment", removed=["latitude", "wind_category_Tailwind"]
    )
    forest.save_forests(
        spark,
        forest.train_forests(
            perturbed_df, "segment", ["latitude", "wind_category_Tailwind"]
        ),
        out,
    )
    loaded = forest.load_forests(spark, out)
    assert loaded["Main"].encoding == trained["Main"].encoding
    assert not {"latitude", "wind_category_Tailwind"} & set(
        loaded["Main"].encoding.feature_names
    )
    assert_same_rows(
        *(
            forest.score_games(games_df, models, "segment").collect()
            for models in (trained, loaded)
        )
    )


def test_retraining_replaces_forests_and_handles_single_class_labels(
    spark, tmp_path, small_dir, out
):
    picks.forest_train_evaluate(spark, small_dir, out)
    data_dir = write_tables(
        tmp_path,
        stadiums=[stadium(1), stadium(2, outdoor_only="No")],
        game_sheet=[make_sheet_game(str(i), runs=2) for i in range(12)]
        + [make_sheet_game("lone", stadium_id=2)],
        upcoming_games=[
            {"slate_row": stadium_id, "stadium_id": stadium_id} for stadium_id in (1, 2)
        ],
    )
    assert_same_rows(
        picks.forest_train_evaluate(spark, data_dir, out).collect(),
        [("Main", 11, 1, 0, 1.0, 1.0, 1.0, 0.0, 0.0)],
    )
    Path(data_dir, "game_sheet.parquet").write_text("scoring must not need the sheet")
    scored_rows = picks.forest_score_upcoming(spark, data_dir, out).collect()
    assert_same_rows(
        scored_rows,
        [(1, None, "Main", 0.0, "Under"), (2, None, "IndoorExtras", None, None)],
    )


def test_evaluation_uses_train_majority_baseline_and_computes_profit_from_odds(spark):
    rows = [
        ("train", 1, 0.9, "Over", 2.0, 2.0),
        ("train", 0, 0.9, "Over", 2.0, 2.0),
        ("test", 1, 0.8, "Over", 1.9, 1.8),
        ("test", 0, 0.3, "Under", 1.9, 1.8),
        ("test", 1, 0.4, "Under", 1.9, 1.8),
        ("test", 1, 0.9, "Over", 1.9, None),
    ]
    schema = "split string, label int, p_over double, pick string, over_odds double, under_odds double"
    metrics = forest.evaluate_picks(create_local_table(spark, rows, schema)).first()
    assert (
        metrics.majority_label,
        metrics.baseline_accuracy,
        metrics.train_accuracy,
    ) == (0, 0.25, 0.5)
    assert (metrics.test_accuracy, metrics.bets) == (0.75, 3)
    assert (metrics.brier, metrics.mean_p_over, metrics.profit) == pytest.approx(
        (0.125, 0.6, 70)
    )


def test_folds_train_only_on_earlier_seasons(spark):
    rows = [("Main", parse_timestamp(f"{year}-06-01")) for year in (2022, 2024)]
    games_df = create_local_table(
        spark, rows, "segment string, commence_time timestamp_ntz"
    )
    folds_df = forest.walk_forward_folds(games_df).selectExpr(
        "season", "year(commence_time)", "split"
    )
    assert_same_rows(
        folds_df.collect(),
        [(2022, 2022, "test"), (2024, 2022, "train"), (2024, 2024, "test")],
    )


def test_walk_forward_beats_majority_baseline_in_every_season(spark, large_dir):
    seasons = (
        picks.walk_forward_forest(spark, large_dir)
        .filter("segment = 'Main'")
        .orderBy("season")
        .collect()
    )
    assert [row.season for row in seasons] == [2024, 2025]
    assert seasons[1].train_games == seasons[0].train_games + seasons[0].test_games
    assert all(
        row.accuracy > row.baseline_accuracy and row.bets <= row.test_games
        for row in seasons
    )


def test_tuning_refits_and_saves_model_with_lowest_validation_error(
    spark, medium_dir, out
):
    trials = picks.forest_tuning(
        spark, medium_dir, out, max_depths=[1, 5], min_leaves=[1]
    ).collect()
    train_counts = Counter(
        row.segment
        for row in picks.stratified_split(spark, medium_dir)
        .filter("split = 'train'")
        .collect()
    )
    saved_models = forest.load_forests(spark, out)
    assert set(saved_models) == set(train_counts)
    for segment, game_count in train_counts.items():
        shallow, deep = (trial for trial in trials if trial.segment == segment)
        best, other = sorted((shallow, deep), key=lambda trial: trial.validation_brier)
        assert (best.fit_games, best.validation_games) == (
            game_count - game_count // 5,
            game_count // 5,
        )
        assert deep.fit_brier < shallow.fit_brier
        assert (
            best.is_best
            and 0 < best.test_brier < 0.3
            and not other.is_best
            and other.test_brier is None
        )
        assert saved_models[segment].shape == (best.max_depth, best.min_leaf)


def test_tuning_prefers_simplest_model_on_ties_and_skips_small_segments(
    spark, tmp_path
):
    sheet = [make_sheet_game(str(i), runs=2, stadium_id=1 + i // 12) for i in range(17)]
    data_dir = write_tables(
        tmp_path, stadiums=[stadium(1), stadium(2, outdoor_only="No")], game_sheet=sheet
    )
    trials = picks.forest_tuning(
        spark, data_dir, max_depths=[4, 2], min_leaves=[1, 3]
    ).collect()
    assert len(trials) == 4 and [trial[:5] for trial in trials if trial.is_best] == [
        ("Main", 2, 3, 9, 2)
    ]


def test_forests_use_job_hyperparameters_and_test_share(spark, small_dir, out):
    metrics = picks.forest_train_evaluate(
        spark, small_dir, out, test_share=0.5, max_depth=2, min_leaf=1
    ).collect()
    assert all(abs(row.train_games - row.test_games) <= 2 for row in metrics)
    assert {model.shape for model in forest.load_forests(spark, out).values()} == {
        (2, 1)
    }
    picks.forest_score_upcoming(spark, small_dir, out)
    assert {"home_team", "commence_time", "total_line", "pick"} < set(
        spark.read.parquet(f"{out}/scored_slate").columns
    )


def test_pick_sheet_preserves_slate_and_favours_over_in_tailwind(spark, large_dir, out):
    sheet_df = picks.feeds_to_pick_sheet(spark, large_dir, out)
    slate_df = read_table(spark, large_dir, "upcoming_games")
    assert_same_rows(sheet_df.select(*slate_df.columns).collect(), slate_df.collect())
    decided_df = spark.read.parquet(f"{out}/game_table").filter(
        "outcome IN ('Over', 'Under')"
    )
    history_counts = Counter(
        row.segment for row in decided_df.select("segment").collect()
    )
    rows = sheet_df.collect()
    assert all(
        row.history_games == history_counts[row.segment]
        and (row.pick is None) == (not row.history_games)
        for row in rows
    )
    p_over_by_wind = dict(
        sheet_df.filter("segment = 'Main'")
        .groupBy("wind_category")
        .avg("p_over")
        .collect()
    )
    assert p_over_by_wind["Tailwind"] > p_over_by_wind["Headwind"]
    report = read_run_report(out, "feeds_to_pick_sheet")
    assert {metrics["segment"] for metrics in report["forests"]} == set(
        history_counts
    ) and "events_outside_window" in report
