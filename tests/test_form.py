"""Check point-in-time pregame form features against hand-computed values and the reference SQL join."""

import random

from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import parse_timestamp, make_sheet_game, write_tables
from windrun.plans import runs, runs_sql


def test_form_uses_only_most_recent_games_from_prior_days(spark, tmp_path):
    history = [
        ("old", "2023-06-03T23:00", 30, 8.5),
        ("year", "2023-06-04T00:00", 20, 8.5),
        ("push", "2024-05-30T19:00", 8, 8.0),
        ("a", "2024-06-01T19:00", 2, 8.5),
        ("copy of a", "2024-06-01T19:00", 99, 8.5),
        ("same day", "2024-06-03T00:00", 50, 8.5),
    ]
    sheet_rows = [
        make_sheet_game(
            event_id, total_runs, line, commence_time=parse_timestamp(start)
        )
        for event_id, start, total_runs, line in history
    ]
    game = {
        "commence_time": parse_timestamp("2024-06-03T23:00"),
        "home_team": "Voles",
        "away_team": "owls",
        "stadium_id": 1,
    }
    upcoming_rows = [
        game | {"slate_row": 1},
        game | {"slate_row": 2, "commence_time": None},
    ]
    data_dir = write_tables(
        tmp_path, game_sheet=sheet_rows, upcoming_games=upcoming_rows
    )
    features_df = runs.pregame_form_features(spark, data_dir, recent_games=3).filter(
        "origin = 'slate' OR row_id = 'old'"
    )
    no_history = (0, None, None, None, None)
    assert_same_rows(
        features_df.collect(),
        [
            ("slate", "1", 3, 0.0, 10.0, 0.5, 2, *no_history, 3, 10.0),
            ("slate", "2", *no_history, *no_history, 0, None),
            ("sheet", "old", *no_history, *no_history, 0, None),
        ],
    )


def test_form_matches_reference_sql_with_skewed_teams_and_tied_start_times(
    spark, tmp_path, unmerged
):
    rng = random.Random(1)
    sheet_rows = [
        make_sheet_game(
            str(i),
            rng.randrange(12),
            rng.choice([None, 8.0, 8.5]),
            commence_time=parse_timestamp(
                f"2024-06-0{rng.choice([1, 2, 5, 9])}T{rng.choice([12, 19])}:00"
            ),
            game_pk=rng.randrange(30),
            home_team=rng.choice("AAAB"),
            away_team=rng.choice("ABCDEFGHIJKLMNOP"),
            stadium_id=rng.randrange(2),
        )
        for i in range(200)
    ]
    data_dir = write_tables(tmp_path, game_sheet=sheet_rows, upcoming_games=[])
    assert_matches_sql(
        runs.pregame_form_features(spark, data_dir), data_dir, runs_sql.PREGAME_FORM
    )
