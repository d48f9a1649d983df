"""Tests that streaming output matches batch output despite late data, duplicates and restarts."""

import itertools
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_rows import generate_edge_case_tables
from tests.tables import (
    make_box_score_body,
    boxscore,
    append_table_file,
    listing,
    odds_snapshot,
    read_stored_table,
    make_weather_response,
    write_tables,
)
from windrun.sources import files
from windrun.streaming import games, games_sql, lines, lines_sql

STREAMS = {
    games.stream_event_master: (games_sql.LIVE_EVENTS_SQL, ["event_snapshots"]),
    games.stream_game_weather: (games_sql.LIVE_GAME_WEATHER_SQL, ["weather_hourly"]),
    games.stream_wind_report: (games_sql.LIVE_WIND_REPORT_SQL, ["game_sheet"]),
    games.stream_final_boxscores: (
        games_sql.LIVE_FINAL_GAMES_SQL,
        ["schedule_games", "boxscores"],
    ),
    lines.stream_closing_odds: (lines_sql.LIVE_CLOSING_ODDS_SQL, ["odds_snapshots"]),
    lines.stream_line_windows: (lines_sql.LIVE_LINE_WINDOWS_SQL, ["odds_snapshots"]),
    lines.stream_line_moves: (lines_sql.LIVE_LINE_ALERTS_SQL, ["odds_snapshots"]),
}


def make_post_commit_failure():
    """Return a `write_note` wrapper that raises after a table commit, before the stream checkpoints its batch."""
    original_write_note = files.write_note

    def write_then_fail(spark, path, note):
        original_write_note(spark, path, note)
        if path.endswith((".staged/_table.json", "000002/_version.json")):
            raise InterruptedError("stopped for the test")

    return write_then_fail


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    spark, tmp_path, out, monkeypatch, job
):
    reference_sql, feeds = STREAMS[job]
    tables = generate_edge_case_tables(seed=11)
    data_dir = write_tables(
        tmp_path, **{name: rows for name, rows in tables.items() if name not in feeds}
    )
    for feed, offset in itertools.product(feeds, (0, 1)):
        append_table_file(tmp_path, feed, *tables[feed][offset::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(files, "write_note", make_post_commit_failure())
        job(spark, data_dir, out)

    for feed in feeds:
        append_table_file(tmp_path, feed, *tables[feed][2::3])
    assert_matches_sql(job(spark, data_dir, out), data_dir, reference_sql)


@pytest.mark.parametrize(
    "small_bytes", ["10m", "-1"], ids=["short history", "long history"]
)
def test_late_snapshots_retract_and_emit_alerts(
    spark, tmp_path, out, configure, small_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": small_bytes})

    def ingest_and_get_alerts(*snapshots):
        append_table_file(tmp_path, "odds_snapshots", *snapshots)
        alerts = lines.stream_line_moves(spark, str(tmp_path), out).collect()
        return [(row.previous_line, row.total_line) for row in alerts]

    opening = odds_snapshot(1, "e", "2024-06-01", 8.0)
    closing = odds_snapshot(2, "e", "2024-06-05", 9.0)
    assert ingest_and_get_alerts(opening, closing) == [(8.0, 9.0)]
    assert ingest_and_get_alerts(odds_snapshot(3, "e", "2024-06-03", 8.5)) == []
    assert ingest_and_get_alerts(odds_snapshot(4, "e", "2024-06-03", None)) == [
        (8.0, 9.0)
    ]


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path, out):
    append_table_file(
        tmp_path, "odds_snapshots", odds_snapshot(2, "e", "2024-06-01T10:30", 9.0)
    )
    lines.stream_line_windows(spark, str(tmp_path), out)
    append_table_file(
        tmp_path, "odds_snapshots", odds_snapshot(1, "e", "2024-06-01T10:00", 8.0)
    )
    os.utime(tmp_path / "odds_snapshots.parquet" / "part-1.parquet", (1e9, 1e9))
    (window,) = lines.stream_line_windows(spark, str(tmp_path), out).collect()
    assert (window.snapshots, window.open_line, window.close_line) == (2, 8.0, 9.0)


def test_box_score_joins_to_game_regardless_of_arrival_order(spark, tmp_path, out):
    append_table_file(tmp_path, "schedule_games", listing(1, "2024"))
    # The error page is synthetic test data.
    append_table_file(
        tmp_path,
        "boxscores",
        boxscore(1, 102, make_box_score_body(1, 1)),
        boxscore(2, 101, "<html>busy</html>"),
    )
    assert [
        row.total_runs
        for row in games.stream_final_boxscores(spark, str(tmp_path), out).collect()
    ] == [None]

    append_table_file(tmp_path, "schedule_games", listing(2, "2024"))
    append_table_file(
        tmp_path,
        "boxscores",
        boxscore(3, 101, make_box_score_body(5, 3)),
        boxscore(2, 101, "<html>busy</html>"),
    )
    joined_df = games.stream_final_boxscores(spark, str(tmp_path), out).select(
        "listing_id", "total_runs"
    )
    assert_same_rows(joined_df.collect(), [(1, 8), (2, 2)])
    assert [
        row.response_id
        for row in read_stored_table(
            spark, f"{out}/live_boxscores_quarantine"
        ).collect()
    ] == [2]


def test_late_listing_joins_to_all_previously_ingested_weather(spark, tmp_path, out):
    def collect_weather_by_listing():
        return {
            row.listing_id: row[1:3]
            for row in games.stream_game_weather(spark, str(tmp_path), out).collect()
        }

    hours = [f"2024-06-01T{hour}:00" for hour in (19, 20, 21)]
    append_table_file(tmp_path, "schedule_games", listing(1, "2024-05-01T19:00:00Z"))
    append_table_file(
        tmp_path,
        "weather_hourly",
        make_weather_response(1, hours, temperature_2m=[60.0, 70.0, 80.0]),
    )
    assert collect_weather_by_listing() == {}
    append_table_file(tmp_path, "schedule_games", listing(2, "2024-06-01T19:05:00Z"))
    assert collect_weather_by_listing() == {2: (3, 68.0)}
    append_table_file(
        tmp_path,
        "weather_hourly",
        make_weather_response(2, hours[1:2], temperature_2m=[85.0]),
    )
    assert collect_weather_by_listing() == {2: (3, 74.0)}


def test_single_file_is_replayed_once_in_multiple_batches(spark, tmp_path, out):
    tables = generate_edge_case_tables(seed=3)
    data_dir = write_tables(
        tmp_path, game_sheet=tables["game_sheet"], stadiums=tables["stadiums"]
    )
    for _ in range(2):
        assert_matches_sql(
            games.stream_wind_report(spark, data_dir, out),
            data_dir,
            games_sql.LIVE_WIND_REPORT_SQL,
        )
        assert len(list(Path(out, "live_wind_report").iterdir())) == 3

    write_tables(tmp_path, game_sheet=tables["game_sheet"][:5])
    with pytest.raises(ValueError, match="changed after it was replayed"):
        games.stream_wind_report(spark, data_dir, out)
