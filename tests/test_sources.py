"""Tests for reading input tables and landed feeds, and for writing tables safely."""

import json
import math
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows
from tests.tables import parse_timestamp, make_sheet_game, write_tables
from windrun import workspace
from windrun.operators.bounded import create_local_table
from windrun.sources import landing, tables, versions
from windrun.sources.output import JobOutput
from windrun.sources.schemas import EVENT_MASTER_SCHEMA, GAME_SHEET_SCHEMA, to_ddl

COLUMNS = {"key": "string", "rank": "int", "value": "string"}


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_table(spark, values, to_ddl(COLUMNS))


def test_nan_is_read_as_null(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, game_sheet=[make_sheet_game("a", line=math.nan, temp_f=math.nan)]
    )
    game = tables.read_table(spark, data_dir, "game_sheet").first()
    assert (game.total_line, game.temp_f) == (None, None)


def test_csv_sheet_is_read_by_header_and_preserves_string_ids(spark, tmp_path):
    (tmp_path / "game_sheet.csv").write_text(
        "temp_f,event_id,commence_time,home_team,home_score\n"
        'NaN,007,2024-03-09T19:30:00-07:00,"Owls, ""The""",4\n'
        "71.5,1e5,2024-03-10 02:30:00,Voles,\n"
    )
    sheet_df = tables.read_table(spark, str(tmp_path), "game_sheet")
    assert dict(sheet_df.dtypes) == GAME_SHEET_SCHEMA
    start = parse_timestamp("2024-03-10T02:30")
    assert_same_rows(
        sheet_df.select(
            "event_id", "commence_time", "home_team", "home_score", "temp_f"
        ).collect(),
        [("007", start, 'Owls, "The"', 4, None), ("1e5", start, "Voles", None, 71.5)],
    )


def test_missing_event_master_is_read_as_empty_with_schema(spark, tmp_path):
    master_df = tables.read_or_empty(spark, str(tmp_path), "event_master")
    assert dict(master_df.dtypes) == EVENT_MASTER_SCHEMA and master_df.isEmpty()


@pytest.mark.parametrize("name", landing.LINE_FORMATS)
def test_feed_round_trips_through_json_lines(spark, mixed_dir, out, name):
    source_df = tables.read_table(spark, mixed_dir, name)
    landing.write_landed(source_df, name, out)
    feed = landing.read_landed(spark, name, out)
    assert feed.rows.dtypes == source_df.dtypes
    # Schedule pages deduplicate listings that were delivered more than once.
    expected_df = source_df.distinct() if name == "schedule_games" else source_df
    assert sorted(map(repr, feed.rows.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_schedule_games_without_listing_ids_preserve_feed_order(spark, tmp_path):
    def make_game(game_pk):
        return {
            "gamePk": game_pk,
            "venue": {"id": 7},
            "status": {"detailedState": "Final"},
            "extra": [1],
        }

    pages = [
        {"page_no": 2, "dates": [{"games": [make_game(4)]}]},
        {
            "page_no": 1,
            "dates": [
                {"games": [make_game(9), make_game(3)]},
                {"games": None},
                {"games": [make_game(5)]},
            ],
        },
    ]
    (tmp_path / "pages.jsonl").write_text("\n".join(map(json.dumps, pages)))
    listings = (
        landing.read_landed(spark, "schedule_games", str(tmp_path))
        .rows.orderBy("listing_id")
        .collect()
    )
    assert [row.game_pk for row in listings] == [9, 3, 5, 4]
    assert {(row.stadium_id, row.game_status.detailed_state) for row in listings} == {
        (7, "Final")
    }


def test_overwrite_removes_stale_partitions(spark, rows, out, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    output = JobOutput(spark, out, "job")
    output.write(rows(("a", 1, "x"), ("b", 1, "x")), "table", ["key"])
    assert_same_rows(
        output.write(rows(("a", 2, "y")), "table", ["key"]).collect(), [("a", 2, "y")]
    )


def test_failed_publish_keeps_previous_version_current(spark, rows, out):
    assert versions.read_published_table(spark, out, COLUMNS).isEmpty()
    versions.publish_table(rows(("a", 1, "kept")), out)
    published_df = versions.read_published_table(spark, out, COLUMNS)
    with pytest.raises(PySparkException):
        versions.publish_table(
            published_df.selectExpr(
                "key", "rank", "string(raise_error(value)) AS value"
            ),
            out,
        )
    # Truncated version metadata simulates a writer that crashed mid-commit.
    Path(out, "000002").mkdir(exist_ok=True)
    Path(out, "000002", "_version.json").write_text('{"details": {')
    assert versions.read_published_table(spark, out, COLUMNS).collect() == [
        ("a", 1, "kept")
    ]

    versions.publish_table(published_df.union(rows(("b", 1, "added"))), out)
    assert_same_rows(
        versions.read_published_table(spark, out, COLUMNS).collect(),
        [("a", 1, "kept"), ("b", 1, "added")],
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    file_path = workspace.materialize(spark.range(3), "numbers").inputFiles()[0]
    assert spark.sparkContext.getCheckpointDir().removeprefix("file:") in file_path


def mock_cluster_session(settings):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    workspace.get_app_checkpoint_dir(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_app_checkpoint_dir(mock_cluster_session({}))
