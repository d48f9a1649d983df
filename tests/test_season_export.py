"""Tests for the persisted season export: reruns, incremental refreshes and crash recovery."""

import duckdb
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.tables import (
    make_box_score_body,
    boxscore,
    append_table_file,
    list_partition_files,
    listing,
    get_changed_partitions,
    stopping_at_note,
    write_tables,
)
from windrun.plans import seasons, seasons_sql
from windrun.reports.season_export import SeasonExport
from windrun.stages import boxscores

REFERENCE_QUERIES = {
    "Full_Stats": seasons_sql.FULL_STATS,
    "Primary": seasons_sql.FINAL_GAMES,
    "Summary": seasons_sql.SEASON_SUMMARY,
    "Stadium_Info": seasons_sql.VENUE_PROFILES,
}


@pytest.fixture
def data_dir(spark, tmp_path):
    """Write four games: 101 and 102 share a stadium and season, 103 is at another stadium, 104 in another season."""
    stadium_seasons = [(1, 2025), (1, 2025), (2, 2025), (1, 2024)]
    games = [
        listing(i, f"{year}-06-0{i}T19:00:00Z", stadium_id=stadium_id)
        for i, (stadium_id, year) in enumerate(stadium_seasons, 1)
    ]
    append_table_file(
        tmp_path,
        "boxscores",
        *(boxscore(10 + i, 100 + i, make_attendance_body(1000)) for i in (1, 3, 4)),
    )
    venues = [
        {"entry_id": stadium_id, "stadium_id": stadium_id} for stadium_id in (1, 2)
    ]
    return write_tables(tmp_path, schedule_games=games, venue_feed=venues, stadiums=[])


def make_attendance_body(attendance):
    return make_box_score_body(5, 3) | {"gameInfo": {"attendance": str(attendance)}}


def assert_matches_full_export(data_dir, output_dir):
    """Assert that each exported table, read with DuckDB, has exactly the rows of a fresh full export."""
    for name, query in REFERENCE_QUERIES.items():
        expected = run_sql(data_dir, query)
        columns = ", ".join(column[0] for column in expected.description)
        parquet_source = f"read_parquet('{output_dir}/venue_seasons/{name}/**/*.parquet', hive_types = {{'season': VARCHAR}})"
        assert_same_rows(
            duckdb.sql(f"SELECT {columns} FROM {parquet_source}").fetchall(),
            expected.fetchall(),
        )


def updated(spark, data_dir, output_dir):
    rows = (
        seasons.season_export_refresh(spark, data_dir, output_dir)
        .filter("refresh = 'updated'")
        .collect()
    )
    return {
        (row.stadium_id, row.season): (
            row.added_rows,
            row.corrected_rows,
            row.average_attendance,
        )
        for row in rows
    }


def test_refresh_parses_only_new_responses_and_rewrites_only_affected_partitions(
    spark, data_dir, tmp_path, out, monkeypatch
):
    seasons.venue_season_export(spark, data_dir, out)
    files_before = list_partition_files(f"{out}/venue_seasons")
    # Neither the synthetic error page nor a late-arriving response with a lower ID should overwrite existing data.
    late_responses = [
        (21, 101, make_attendance_body(2000)),
        (22, 102, make_attendance_body(4000)),
        (23, 103, "<html>busy</html>"),
        (1, 104, make_attendance_body(9)),
    ]
    append_table_file(
        tmp_path,
        "boxscores",
        *(boxscore(*response, landed="2025-08-01") for response in late_responses * 2),
    )
    original_parse = boxscores.parse_responses
    captured_dfs = []
    monkeypatch.setattr(
        boxscores,
        "parse_responses",
        lambda df, *args: captured_dfs.append(df) or original_parse(df, *args),
    )

    assert updated(spark, data_dir, out) == {(1, "2025"): (1, 1, 3000.0)}
    assert {row.response_id for df in captured_dfs for row in df.collect()} == {
        1,
        21,
        22,
        23,
    }
    changed_partitions = {
        partition
        for partition in get_changed_partitions(files_before, f"{out}/venue_seasons")
        if not partition.endswith(".staged")
    }
    assert changed_partitions == {
        "Full_Stats/season=2025/stadium_id=1",
        "Summary/season=2025",
    }
    assert_matches_full_export(data_dir, out)

    files_before = list_partition_files(out)
    assert updated(spark, data_dir, out) == {} and not get_changed_partitions(
        files_before, out
    )


def test_refresh_recovers_from_interruption_between_table_writes(
    spark, data_dir, tmp_path, out
):
    seasons.venue_season_export(spark, data_dir, out)
    append_table_file(
        tmp_path,
        "boxscores",
        boxscore(21, 103, make_attendance_body(2000), landed="2025-08-01"),
    )
    with stopping_at_note("Summary"):
        seasons.season_export_refresh(spark, data_dir, out)
    seasons.season_export_refresh(spark, data_dir, out)
    assert_matches_full_export(data_dir, out)


def test_single_stadium_reruns_do_not_add_files_or_scans(spark, data_dir, out, capsys):
    seasons.venue_season_export(spark, data_dir, out)
    path = f"{out}/venue_seasons/Full_Stats"
    files_before = list_partition_files(path)
    for stadium_id in (1, 2, 1):
        seasons.venue_season_export(
            spark, data_dir, out, stadium_id=stadium_id, season=2025
        )
    assert get_changed_partitions(files_before, path) == {
        "season=2025/stadium_id=1",
        "season=2025/stadium_id=2",
    }
    assert sum(map(len, list_partition_files(path).values())) <= 4
    assert_matches_full_export(data_dir, out)
    SeasonExport(spark, f"{out}/venue_seasons").read("Full_Stats").explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Union" not in plan
