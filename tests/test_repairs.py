"""Tests for game sheet repair, unmatched event recovery and bearing audits, using hand-computed examples."""

import random
import shutil

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    parse_timestamp,
    append_table_file,
    event,
    list_partition_files,
    listing,
    get_changed_partitions,
    read_run_report,
    make_sheet_game,
    stadium,
    stopping_at_note,
    make_weather_response,
    write_tables,
)
from windrun.plans import repairs, repairs_sql, steps

START = "2024-06-01T19:00:00Z"


def make_league_event(*fields):
    return event(*fields) | {"sport_key": "league"}


def test_repair_keeps_most_complete_row_backfills_weather_and_recovers_from_crash(
    spark, tmp_path, out
):
    july_start = {"commence_time": parse_timestamp("2024-07-01T19:05")}
    sheet = [
        make_sheet_game("a", line=float("nan"), temp_f=50.0),
        make_sheet_game("c", over_odds=2.0),
        make_sheet_game("b", under_odds=1.5),
        make_sheet_game("partial", game_pk=2, dew_point=40.0),
        make_sheet_game("resumed", **july_start),
    ]
    data_dir = write_tables(tmp_path, game_sheet=sheet, stadiums=[stadium()])
    path = f"{out}/game_sheet.parquet"
    hours = ["2024-06-01T19:00", "2024-06-01T21:00"]
    append_table_file(
        tmp_path,
        "weather_hourly",
        make_weather_response(1, hours, temperature_2m=[60.0, 90.0]),
    )
    expected = [
        ("a", "b", "removed", None),
        ("b", "b", "filled", 70.0),
        ("c", "b", "removed", None),
        ("partial", "partial", "kept", None),
    ]

    def run_repair():
        actual = [
            row[:4]
            for row in repairs.game_sheet_repair(spark, data_dir, out)
            .orderBy("event_id")
            .collect()
        ]
        return actual, read_run_report(out, "game_sheet_repair")

    still_missing_row = ("resumed", "resumed", "still_missing", None)
    assert run_repair() == (
        [*expected, still_missing_row],
        {"removed": 2, "filled": 1, "still_missing": 1},
    )
    files_before = list_partition_files(path)
    append_table_file(
        tmp_path,
        "weather_hourly",
        make_weather_response(2, ["2024-07-01T20:00"], temperature_2m=[80.0]),
    )
    with stopping_at_note("game_sheet.parquet"):
        run_repair()
    assert not get_changed_partitions(files_before, path)
    filled_row = ("resumed", "resumed", "filled", 80.0)
    assert run_repair() == (
        [*expected, filled_row],
        {"removed": 0, "filled": 1, "still_missing": 0},
    )
    assert get_changed_partitions(files_before, path) == {"period=20240701"}

    removed_games = pq.read_table(
        f"{out}/removed_games",
        columns=["event_id", "survivor_id", "temp_f", "over_odds"],
    )
    assert_same_rows(
        zip(*removed_games.to_pydict().values()),
        [("a", "b", 50.0, None), ("c", "b", None, 2.0)],
    )
    assert pq.read_table(path, filters=[("event_id", "=", "b")])[
        "over_odds"
    ].to_pylist() == [None]
    shutil.copyfile(f"{data_dir}/stadiums.parquet", f"{out}/stadiums.parquet")
    assert {row.event_id for row in steps.finalize_games(spark, out).collect()} == {
        "b",
        "partial",
        "resumed",
    }


def test_repair_refuses_to_overwrite_source_sheet(spark, small_dir):
    with pytest.raises(ValueError, match="would replace the sheet itself"):
        repairs.game_sheet_repair(spark, small_dir, f"{small_dir}/")


def test_extras_recovery_reports_first_reason_and_nearest_unmatched_listing(
    spark, tmp_path
):
    events = [
        make_league_event("matched", START, "Oak Owls", "Elm Voles"),
        make_league_event("shortened", START, "voles", "O.W.L.S"),
        make_league_event("accents", "2024-06-10T19:00:00Z", "Leon  Ibis", "Rams"),
        make_league_event("too_far", "2024-06-10T18:59:59Z", "Ibis", "Rams"),
        make_league_event("unplayed", "2024-06-20T19:00:00Z"),
        make_league_event("no_letters", START, "...", "Voles"),
        make_league_event("nameless", START, None),
        make_league_event("undated", "TBD", None),
        event("no_league", START),
    ]
    teams = {"home": "Oak Owls", "away": "Elm Voles"}
    listings = [
        listing(1, START, **teams),
        listing(3, "2024-06-01T17:00:00Z", **teams, game_type="W", score=(1, 1)),
        *[listing(4, "2024-06-01T21:00:00Z", **teams)] * 2,
        listing(5, START, **teams, game_type="S"),
        listing(6, "2024-06-11T12:00:00-07:00", "Ash Rams", "León Ibis"),
        listing(7, "2024-06-20T19:00:00Z", score=(None, None)),
    ]
    no_candidate = (0, None, None, None, None, None)
    assert_same_rows(
        repairs.extras_recovery(
            spark, write_tables(tmp_path, event_master=events, schedule_games=listings)
        ).collect(),
        [
            ("shortened", "no_match", 2, 3, 103, 1, 2, -7200),
            ("accents", "no_match", 1, 6, 106, 1, 8, 86400),
            ("too_far", "no_match", *no_candidate),
            ("unplayed", "incomplete_listing", *no_candidate),
            ("no_letters", "no_match", *no_candidate),
            ("nameless", "missing_team", *no_candidate),
            ("undated", "bad_start", *no_candidate),
            ("no_league", "no_match", *no_candidate),
        ],
    )


def test_extras_recovery_matches_sql_with_many_candidates_and_shared_name_suffixes(
    spark, tmp_path
):
    rng = random.Random(1)
    team_names = ["Sox", "Red Sox", "Bréd Sox", "x", "Owls"]

    def make_matchup():
        return (
            f"2024-06-0{rng.randint(1, 5)}T{rng.choice(['00', '12', '23'])}:00:00Z",
            *rng.choices(team_names, k=2),
        )

    events = [make_league_event(str(i), *make_matchup()) for i in range(150)]
    listings = [
        listing(i, *make_matchup(), game_type=rng.choice("RFF")) for i in range(150)
    ]
    data_dir = write_tables(
        tmp_path, event_master=events, schedule_games=listings + listings[:20]
    )
    assert_matches_sql(
        repairs.extras_recovery(spark, data_dir), data_dir, repairs_sql.EXTRAS_PROPOSALS
    )


def test_bearing_audit_uses_circular_mean_of_valid_wind_reports(spark, tmp_path):
    wind_reports = [
        (1, 19, "5 mph, blowing in"),
        (1, 20, "012 mph, left to right"),
        *(
            (1, 19, wind)
            for wind in (
                "0 mph, blowing out",
                "5 mph, Blowing Out",
                "5 mph, blowing out\n",
                None,
            )
        ),
        (1, 21, "5 mph, blowing out"),
        (2, 19, "5 mph, blowing in"),
        (2, 19, "5 mph, blowing out"),
    ]
    listings = [
        listing(
            i,
            f"2024-06-01T{hour}:59:00Z",
            stadium_id=stadium_id,
            weather={"wind": wind},
        )
        for i, (stadium_id, hour, wind) in enumerate(wind_reports)
    ]
    hours = [f"2024-06-01T{hour}:00" for hour in (19, 20, 21)]
    responses = [
        make_weather_response(
            stadium_id, hours, wind_direction_10m=[330.0, 120.0, None]
        )
        | {"stadium_id": stadium_id}
        for stadium_id in (1, 2)
    ]
    stadiums = [
        stadium(1, compass_bearing=350.0),
        stadium(2),
        stadium(3, compass_bearing=float("nan")),
    ]
    data_dir = write_tables(
        tmp_path,
        stadiums=stadiums,
        schedule_games=listings + listings[:1],
        weather_hourly=responses,
    )
    assert_same_rows(
        repairs.stadium_bearing_audit(spark, data_dir).collect(),
        [
            (1, 350.0, 2, 3**0.5 / 2, 0.0, 10.0),
            (2, 0.0, 2, 0.0, None, None),
            (3, None, 0, None, None, None),
        ],
    )
