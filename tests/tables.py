"""Helpers for building small input tables from dictionaries. Omitted fields default to null."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrun.sources import files
from windrun.sources.schemas import INPUT_SCHEMAS, to_ddl

parse_timestamp = datetime.fromisoformat


def to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_SCHEMAS[table_name]))),
    )


def table(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), to_ddl(INPUT_SCHEMAS[table_name])
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write each table as a single Parquet file and return the data directory."""
    for table_name, rows in tables.items():
        pq.write_table(
            to_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def append_table_file(folder: Path, table_name: str, *rows: dict) -> None:
    """Append one Parquet part file to a table stored as a directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_run_report(folder: str, job_name: str) -> dict:
    return json.loads(Path(folder, f"{job_name}.report.json").read_text())


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an updated table as plain Parquet, as an external reader would, and drop its partition columns."""
    return spark.read.parquet(path).drop("period", "id_range")


def list_partition_files(path: str) -> dict[str, set[str]]:
    """Return the data file names in each partition. Spark gives a rewritten file a new name."""
    files_by_partition: dict[str, set[str]] = {}
    for file in Path(path).rglob("part-*.parquet"):
        files_by_partition.setdefault(str(file.parent.relative_to(path)), set()).add(
            file.name
        )
    return files_by_partition


def get_changed_partitions(before: dict[str, set[str]], path: str) -> set[str]:
    """Return the partitions modified, added or removed since `list_partition_files` returned `before`."""
    after = list_partition_files(path)
    return {
        partition
        for partition in before.keys() | after.keys()
        if before.get(partition) != after.get(partition)
    }


@contextmanager
def stopping_at_note(place: str) -> Iterator[None]:
    """Inject and expect an `InterruptedError` just before writing a metadata file whose path contains `place`."""
    original_write_note = files.write_note

    def write_or_interrupt(spark: SparkSession, path: str, note: dict) -> None:
        if place in path:
            raise InterruptedError("stopped for the test")
        original_write_note(spark, path, note)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_note", write_or_interrupt)
        yield


def stadium(stadium_id=1, **overrides):
    defaults = {
        "latitude": 40.0,
        "longitude": -70.0,
        "compass_bearing": 0.0,
        "outdoor_only": "Yes",
    }
    return {
        "stadium_id": stadium_id,
        "stadium_name": f"Park {stadium_id}",
        **defaults,
        **overrides,
    }


def event(event_id, start, home="Owls", away="Voles"):
    """Build an event usable as either an `event_master` row or an `event_list` entry."""
    return {
        "event_id": event_id,
        "id": event_id,
        "commence_time": start,
        "home_team": home,
        "away_team": away,
    }


def event_snapshot(response_id, snapshot_time, *events, landed=None):
    timestamps = {
        "snapshot_ts": parse_timestamp(snapshot_time),
        "landed_at": parse_timestamp(landed or snapshot_time),
    }
    return {
        "response_id": response_id,
        "sport_key": "league",
        **timestamps,
        "event_list": list(events),
    }


def listing(listing_id, start, home="Owls", away="Voles", score=(5, 3), **overrides):
    sides = dict(zip(("home", "away"), zip((home, away), score)))
    return {
        "listing_id": listing_id,
        "sport_key": "league",
        "game_pk": 100 + listing_id,
        "game_date": start,
        "stadium_id": 1,
        "season": start[:4],
        "game_type": "R",
        "game_status": {"detailed_state": "Final", "status_code": "F"},
        "teams": {
            side: {"score": runs, "team": {"name": name}}
            for side, (name, runs) in sides.items()
        },
        "linescore": {
            "teams": {side: {"runs": runs} for side, (_, runs) in sides.items()}
        },
        **overrides,
    }


def make_bookmaker(key, *outcomes):
    """Build a bookmaker with one totals market from (name, price, point) outcomes."""
    outcome_records = [
        dict(zip(("name", "price", "point"), outcome)) for outcome in outcomes
    ]
    return {"key": key, "markets": [{"key": "totals", "outcomes": outcome_records}]}


def odds_snapshot(response_id, event_id, snapshot_time, line, landed=None, **overrides):
    """Build a decimal-odds snapshot with one two-sided quote at `line`, or no bookmakers if `line` is None."""
    bookmakers = (
        []
        if line is None
        else [make_bookmaker("first", ("Over", 2.0, line), ("Under", 1.5, line))]
    )
    timestamps = {
        "snapshot_ts": parse_timestamp(snapshot_time),
        "landed_at": parse_timestamp(landed or snapshot_time),
    }
    metadata = {
        "response_id": response_id,
        "event_id": event_id,
        "odds_format": "decimal",
    }
    return {**metadata, **timestamps, "bookmakers": bookmakers, **overrides}


def make_weather_response(response_id, hours, landed="2024-01-01", **hourly_values):
    metadata = {"response_id": response_id, "stadium_id": 1, "utc_offset_seconds": 0}
    return {
        **metadata,
        "landed_at": parse_timestamp(landed),
        "hourly": {"time": list(hours), **hourly_values},
    }


def boxscore(response_id, game_pk, body, landed="2024-01-01"):
    raw_body = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "response_id": response_id,
        "game_pk": game_pk,
        "landed_at": parse_timestamp(landed),
        "body": raw_body,
    }


def make_box_score_body(home_score, away_score):
    runs_by_side = {"home": home_score, "away": away_score}
    return {
        "teams": {
            side: {"teamStats": {"batting": {"runs": runs}}}
            for side, runs in runs_by_side.items()
        }
    }


def make_sheet_game(event_id, runs=9, line=8.5, **overrides):
    teams = {
        "home_team": "Owls",
        "away_team": "Voles",
        "home_score": runs,
        "away_score": 0,
    }
    game = {
        "event_id": event_id,
        "commence_time": parse_timestamp("2024-06-01T19:05"),
        "game_pk": 1,
        "stadium_id": 1,
    }
    return {**game, **teams, "total_line": line, **overrides}
