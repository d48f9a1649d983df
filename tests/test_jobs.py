"""Tests for batch job side effects: output tables, run reports, reruns and recovery."""

import json
import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    parse_timestamp,
    make_box_score_body,
    boxscore,
    append_table_file,
    event,
    event_snapshot,
    list_partition_files,
    listing,
    odds_snapshot,
    get_changed_partitions,
    read_run_report,
    make_sheet_game,
    stadium,
    stopping_at_note,
    read_stored_table,
    table,
    make_weather_response,
    write_tables,
)
from windrun import cli
from windrun.plans import (
    audits,
    chain,
    chain_sql,
    ingest,
    listings,
    seasons,
    steps,
    steps_sql,
    weather,
    weather_sql,
)
from windrun.plans.feeds import Feeds
from windrun.plans.refresh import game_table_refresh
from windrun.sources.schemas import (
    EVENT_MASTER_SCHEMA,
    GAME_SHEET_SCHEMA,
    MATCH_COLUMNS,
    ODDS_COLUMNS,
)
from windrun.sources.tables import MissingColumnsError
from windrun.stages import boxscores, games
from windrun.streaming.games import stream_final_boxscores

START = "2024-06-01T19:00:00Z"
HOUR = ["2024-06-01T19:00"]


@pytest.fixture
def feeds(spark, tmp_path):
    """Create feed directories with a stored event, a snapshot-only event and a historical event."""
    append_table_file(
        tmp_path,
        "event_master",
        event("stored", START),
        event("old", "2022-06-01T19:00:00Z"),
    )
    append_table_file(
        tmp_path,
        "event_snapshots",
        event_snapshot(1, "2024-06-01T20:00", event("found", "2024-06-02T19:00:00Z")),
    )
    append_table_file(
        tmp_path,
        "schedule_games",
        listing(1, START),
        listing(2, "2024-06-02T19:00:00Z"),
        listing(3, "2022-06-01T19:00:00Z"),
    )
    append_table_file(tmp_path, "stadiums", stadium())
    append_table_file(
        tmp_path, "odds_snapshots", odds_snapshot(1, "stored", "2024-06-01T10:00", 7.5)
    )
    append_table_file(
        tmp_path,
        "weather_hourly",
        make_weather_response(1, HOUR, temperature_2m=[60.0]),
    )
    return str(tmp_path)


def stop(*_arguments, **_options):
    raise InterruptedError("stopped for the test")


def list_partition_dirs(path):
    return sorted(
        str(file.parent.relative_to(path)) for file in Path(path).rglob("*.parquet")
    )


def test_event_backfill_starts_from_empty_and_is_idempotent(spark, tmp_path, out):
    entries = [
        event("a", START),
        event("a", START),
        event("too_late", "2024-06-05T19:00:00Z"),
    ]
    data_dir = write_tables(
        tmp_path, event_snapshots=[event_snapshot(1, "2024-05-31", *entries)]
    )
    for stored, new, dropped in [(0, 1, 1), (1, 0, 2)]:
        master_df = steps.event_backfill(
            spark, data_dir, out, first_season=2024, end_date=date(2024, 6, 4)
        )
        assert [row.event_id for row in master_df.collect()] == ["a"]
        counts = {
            "unique_events": 1,
            "stored_events": stored,
            "new_events": new,
            "duplicates_dropped": dropped,
        }
        assert read_run_report(out, "event_backfill") == counts | {
            "events_outside_window": 1
        }


def test_matched_games_are_partitioned_by_sheet_without_helper_columns(
    spark, feeds, out
):
    append_table_file(Path(feeds), "event_master", event("unmatched", "TBD"))
    steps.match_events_to_games(spark, feeds, out)
    assert spark.read.parquet(f"{out}/matched_games/sheet=Extras").columns == [
        *EVENT_MASTER_SCHEMA,
        *MATCH_COLUMNS,
    ]
    assert read_run_report(out, "match_events_to_games") == {
        "matched_complete": 2,
        "matched_incomplete": 1,
    }


def test_archived_and_priced_games_use_separate_partitions(spark, feeds, out):
    steps.price_games(spark, feeds, out)
    assert list_partition_dirs(f"{out}/priced_games") == [
        "segment=Main/era=new",
        "segment=Main/era=old",
    ]
    report = read_run_report(out, "price_games")
    assert (
        report["processed_Main"],
        report["archived_Main"],
        report["processed_IndoorExtras"],
    ) == (1, 1, 0)


def test_odds_backfill_skips_partially_filled_rows_and_is_idempotent(
    spark, tmp_path, out
):
    sheet = [
        make_sheet_game("bare", line=None, temp_f=70.0),
        make_sheet_game("partial", line=None, sportbook="own"),
    ]
    snapshots = [
        odds_snapshot(i, game["event_id"], "2024-06-01", 8.5)
        for i, game in enumerate(sheet)
    ]
    data_dir = write_tables(tmp_path, game_sheet=sheet, odds_snapshots=snapshots)
    for _ in range(2):
        steps.backfill_missing_odds(spark, data_dir, out)
        stored_df = read_stored_table(spark, f"{out}/priced_sheet").select(
            "backfill", "sportbook", "outcome", "temp_f"
        )
        assert_same_rows(
            stored_df.collect(),
            [("filled", "first", "Over", 70.0), ("kept", "own", None, None)],
        )
        assert read_run_report(out, "backfill_missing_odds") == {
            "lacked_odds": 1,
            "filled": 1,
        }

    path = f"{data_dir}/game_sheet.parquet"
    pq.write_table(pq.read_table(path).drop_columns(list(ODDS_COLUMNS)), path)
    assert [
        row.backfill
        for row in steps.backfill_missing_odds(spark, data_dir, out).collect()
    ] == ["filled"] * 2


def test_odds_backfill_writes_new_sheet_in_one_commit(spark, small_dir, out):
    assert (
        steps.backfill_missing_odds(spark, small_dir, out)
        .where("backfill = 'filled'")
        .count()
        > 0
    )
    assert json.loads(Path(out, "priced_sheet/_table.json").read_text())["number"] == 1


def test_odds_backfill_rewrites_only_changed_partitions_and_recovers_from_interruption(
    spark, tmp_path, out
):
    sheet = [
        make_sheet_game(
            f"e{month}", line=None, commence_time=parse_timestamp(f"2024-0{month}-09")
        )
        for month in (5, 6, 7)
    ]
    data_dir = write_tables(tmp_path, game_sheet=sheet)
    path = f"{out}/priced_sheet"
    append_table_file(
        tmp_path, "odds_snapshots", odds_snapshot(1, "e5", "2024-05-01", 8.5)
    )
    steps.backfill_missing_odds(spark, data_dir, out)
    files_before = list_partition_files(path)

    append_table_file(
        tmp_path, "odds_snapshots", odds_snapshot(2, "e6", "2024-06-01", 9.5)
    )
    with stopping_at_note("priced_sheet"):
        steps.backfill_missing_odds(spark, data_dir, out)
    assert not get_changed_partitions(files_before, path)
    steps.backfill_missing_odds(spark, data_dir, out)
    assert get_changed_partitions(files_before, path) == {"period=20240601"}
    assert pq.read_table(path)["total_line"].to_pylist() == [8.5, 9.5, None]


def test_build_resumes_after_interruption_and_restarts_when_feeds_change(
    spark, feeds, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(games, "enrich", stop)
        chain.game_table_build(spark, feeds, out)
    with monkeypatch.context() as patch:
        patch.setattr(Feeds, "merged_master", stop)
        patch.setattr(Feeds, "locate", stop)
        assert_matches_sql(
            chain.game_table_build(spark, feeds, out), feeds, chain_sql.GAME_TABLE
        )
    assert read_run_report(out, "game_table_build")["located_rows"] == 3

    append_table_file(Path(feeds), "event_master", event("added", START))
    assert_matches_sql(
        chain.game_table_build(spark, feeds, out), feeds, chain_sql.GAME_TABLE
    )


def test_build_reports_missing_feed_columns(spark, feeds, out):
    path = f"{feeds}/stadiums.parquet/part-0.parquet"
    pq.write_table(pq.read_table(path).drop_columns("compass_bearing"), path)
    with pytest.raises(
        MissingColumnsError,
        match="stadiums.parquet lacks required columns: compass_bearing",
    ):
        chain.game_table_build(spark, feeds, out)


def test_refresh_rebuilds_only_affected_events_and_matches_full_build(
    spark, feeds, out, monkeypatch
):
    live_path = f"{out}/live_game_table"

    def refresh_and_verify():
        statuses = {
            row.event_id: row.refresh
            for row in game_table_refresh(spark, feeds, out).collect()
        }
        assert_matches_sql(
            read_stored_table(spark, live_path), feeds, chain_sql.GAME_TABLE
        )
        return statuses, read_run_report(out, "game_table_refresh")["affected_events"]

    # This listing only becomes a match candidate once an event starts in its season year.
    append_table_file(
        Path(feeds),
        "schedule_games",
        listing(0, "2022-06-01T12:00:00Z", score=(1, 0), season="2025"),
    )
    assert refresh_and_verify() == (
        dict.fromkeys(["stored", "old", "found"], "unchanged"),
        0,
    )

    landed_at = "2025-08-01"
    new_events = event("next_year", "2025-05-01T19:00:00Z"), event(
        "outside", "2026-05-01T19:00:00Z"
    )
    superseding_snapshot = event_snapshot(
        2, "2024-06-01T23:00", *new_events, landed=landed_at
    )
    append_table_file(Path(feeds), "event_snapshots", superseding_snapshot)
    append_table_file(
        Path(feeds),
        "odds_snapshots",
        odds_snapshot(2, "stored", "2024-06-01T18:00", 9.5, landed=landed_at),
    )
    with stopping_at_note("live_game_table"):
        game_table_refresh(spark, feeds, out)
    assert {row.event_id for row in read_stored_table(spark, live_path).collect()} == {
        "stored",
        "old",
        "found",
    }
    assert refresh_and_verify() == (
        {"stored": "updated", "old": "updated", "next_year": "inserted"},
        4,
    )

    append_table_file(
        Path(feeds),
        "weather_hourly",
        make_weather_response(2, HOUR, "2025-09-01", temperature_2m=[65.0]),
    )
    files_before = list_partition_files(live_path)
    for event_read_method in ("count_outside", "merged_master"):
        monkeypatch.setattr(Feeds, event_read_method, stop)
    assert refresh_and_verify() == (
        {"stored": "updated", "old": "unchanged", "next_year": "unchanged"},
        1,
    )
    assert get_changed_partitions(files_before, live_path) == {"period=20240601"}
    assert read_run_report(out, "game_table_refresh")["events_outside_window"] == 1


def test_wind_report_from_exported_sheet_matches_report_from_feeds(
    spark, medium_dir, out
):
    chain.feeds_to_game_sheet(spark, medium_dir, out)
    shutil.copyfile(f"{medium_dir}/stadiums.parquet", f"{out}/stadiums.parquet")
    feed_report_df = chain.feeds_to_wind_report(spark, medium_dir).drop(
        "games", "decided_over_rate"
    )
    assert_same_rows(
        weather.stats_by_wind(spark, out).collect(), feed_report_df.collect()
    )


def test_finalize_games_gives_same_result_for_csv_and_parquet(
    spark, small_dir, tmp_path, out
):
    pq.read_table(f"{small_dir}/game_sheet.parquet").to_pandas().to_csv(
        tmp_path / "game_sheet.csv", index=False
    )
    shutil.copyfile(f"{small_dir}/stadiums.parquet", tmp_path / "stadiums.parquet")
    assert_matches_sql(
        steps.finalize_games(spark, str(tmp_path), out),
        small_dir,
        steps_sql.FINALIZED_GAMES,
    )
    assert set(GAME_SHEET_SCHEMA) < set(
        spark.read.parquet(f"{out}/final_games/segment=Extras").columns
    )


def test_rejected_listings_are_quarantined_and_counted_by_reason(spark, feeds, out):
    append_table_file(Path(feeds), "weather_local", make_weather_response(1, HOUR))
    listings.one_shot_reject_reasons(spark, feeds, out)
    assert list_partition_dirs(f"{out}/strict_games_quarantine") == [
        "reason=no_event",
        "reason=no_snapshot",
    ]
    report = read_run_report(out, "one_shot_reject_reasons")
    assert {reason: count for reason, count in report.items() if count} == {
        "no_event": 1,
        "no_snapshot": 2,
    }


def test_invalid_box_score_is_quarantined_once(spark, tmp_path, out):
    # The error page is synthetic.
    bad_response = boxscore(2, 101, "<html>busy</html>")
    data_dir = write_tables(
        tmp_path,
        boxscores=[
            boxscore(1, 101, make_box_score_body(5, 3)),
            bad_response,
            bad_response,
        ],
    )
    assert [
        row.home_runs for row in ingest.boxscore_ingest(spark, data_dir, out).collect()
    ] == [5]
    quarantined = spark.read.parquet(f"{out}/game_boxscores_quarantine").collect()
    assert quarantined == [(2, 101, "<html>busy</html>", "broken_json")]


# Synthetic payloads: malformed JSON that a lenient parser accepts, and unusual but valid JSON.
VALID_BODY = json.dumps(make_box_score_body(1, 1))
EDGE_CASE_BODIES = [
    '{"teams":{"home":{"teamStats":{"batting":{"runs":5,}}}}}',
    '{"teams":{},"gameInfo":{"attendance":"1",}}',
    *(
        f'{{"teams":{{"home":{{"teamStats":{{"batting":{{"runs":{value}}}}}}}}}}}'
        for value in ("''", "05", "NaN", '"\t"', "[1,]")
    ),
    *(
        VALID_BODY + suffix
        for suffix in (',"x":1', ",1", "}", '],"x":[1', VALID_BODY, " \n")
    ),
    '{"teams":{},"teams":{},"gameInfo":7}',
    f"[{VALID_BODY}]",
    "",
]


def is_valid_body(body):
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return False
    return isinstance(document, dict) and isinstance(document.get("teams"), dict)


def test_validation_matches_strict_parser_on_fuzzed_bodies(spark):
    # The corruption is synthetic: JSON fragments spliced in at random positions.
    rng = random.Random(1)
    fragments = [
        *'{}[],:" 0-.e\\',
        '"teams":{},',
        '"x":[1],',
        "null",
        '],"document":[',
        "",
    ]
    bodies = list(EDGE_CASE_BODIES)
    for _ in range(3000):
        body = rng.choice([VALID_BODY, VALID_BODY, rng.choice(bodies)])
        offset = rng.randint(0, len(body))
        bodies.append(
            body[:offset] + rng.choice(fragments) + body[offset + rng.randrange(3) :]
        )
    responses_df = table(
        spark, "boxscores", *(boxscore(i, 1, body) for i, body in enumerate(bodies))
    )
    parsed = boxscores.parse_responses(responses_df).orderBy("response_id").collect()
    assert [
        body
        for body, row in zip(bodies, parsed)
        if (row.reason is None) != is_valid_body(body)
    ] == []


def test_only_valid_box_scores_replace_earlier_versions(spark, tmp_path, out):
    indices = range(len(EDGE_CASE_BODIES))
    responses = [boxscore(i, 100 + i, make_box_score_body(5, 3)) for i in indices]
    responses += [boxscore(50 + i, 100 + i, EDGE_CASE_BODIES[i]) for i in indices]
    data_dir = write_tables(
        tmp_path,
        boxscores=responses,
        schedule_games=[listing(i, START) for i in indices],
    )
    expected_ids = [i + 50 * is_valid_body(EDGE_CASE_BODIES[i]) for i in indices]
    result_dfs = [
        job(spark, data_dir, out)
        for job in (ingest.boxscore_ingest, stream_final_boxscores)
    ]
    quarantine_dfs = spark.read.parquet(
        f"{out}/game_boxscores_quarantine"
    ), read_stored_table(spark, f"{out}/live_boxscores_quarantine")
    for result_df, quarantine_df in zip(result_dfs, quarantine_dfs):
        assert [
            row.response_id for row in result_df.orderBy("game_pk").collect()
        ] == expected_ids
        assert {row.response_id for row in quarantine_df.collect()} == {
            50 + i for i in expected_ids if i < 50
        }


def test_venue_catalog_filters_by_stadium(spark, tmp_path):
    entries = [{"entry_id": i, "stadium_id": i} for i in (1, 2)]
    data_dir = write_tables(tmp_path, venue_feed=entries, stadiums=[stadium(1)])
    assert [
        row.in_stadiums
        for row in ingest.venue_catalog(spark, data_dir, stadium_id=2).collect()
    ] == [False]


def test_strict_table_write_skips_empty_result_and_drops_all_null_columns(
    spark, feeds, out
):
    append_table_file(
        Path(feeds),
        "weather_local",
        make_weather_response(1, HOUR, temperature_2m=[20.0]),
    )
    assert listings.one_shot_game_table(spark, feeds, out).isEmpty()
    assert (
        "error" in read_run_report(out, "one_shot_game_table")
        and not Path(out, "strict_games").exists()
    )

    append_table_file(
        Path(feeds),
        "odds_snapshots",
        odds_snapshot(2, "stored", "2024-06-01", 7.5, odds_format="american"),
    )
    result_df = listings.one_shot_game_table(
        spark, feeds, out, seasons=[2024], stadium_ids=[1]
    )
    null_columns = ["wind_direction", "wind_speed_mph", "humidity"]
    assert (
        spark.read.parquet(f"{out}/strict_games").columns
        == result_df.drop(*null_columns).columns
    )
    counts = {
        "games_found": 2,
        "games_priced": 1,
        "games_skipped": 1,
        "games_enriched": 1,
    }
    assert read_run_report(out, "one_shot_game_table") == counts | {
        "listings_outside_seasons": 1,
        "columns_left_out": null_columns,
    }


def test_malformed_lines_are_quarantined(spark, tmp_path, out):
    timestamps = dict.fromkeys(["timestamp", "landed_at"], "2024-05-31T23:55:00Z")
    valid_record = {
        "response_id": 1,
        "sport_key": "league",
        **timestamps,
        "data": [event("a", START)],
    }
    # The malformed lines are synthetic.
    bad_lines = ['{"response_id": 2, "data": [', "<html>"]
    bad_lines += [
        json.dumps(valid_record | override)
        for override in ({"sport_key": None}, {"data": "none"})
    ]
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "day.jsonl").write_text(
        "\n".join([json.dumps(valid_record), "", *bad_lines])
    )
    entries_df = ingest.event_feed_ingest(
        spark, str(tmp_path), out, landing_dir=str(tmp_path / "lines")
    )
    assert [(row.event_id, row.commence_iso) for row in entries_df.collect()] == [
        ("a", START)
    ]
    assert_same_rows(
        spark.read.parquet(f"{out}/event_entries_unreadable").collect(), zip(bad_lines)
    )

    rejected_df = ingest.import_feed(
        spark,
        str(tmp_path),
        feed="event_snapshots",
        landing_dir=str(tmp_path / "lines"),
    )
    assert rejected_df.count() == 4
    assert [
        row.event_id for row in steps.event_backfill(spark, str(tmp_path)).collect()
    ] == ["a"]


def test_run_report_is_written_when_all_lines_are_malformed(spark, tmp_path, out):
    # The error pages are synthetic.
    (tmp_path / "day.jsonl").write_text("<html>\n<html>\n")
    assert ingest.schedule_feed_ingest(
        spark, str(tmp_path), out, landing_dir=str(tmp_path / "day.jsonl")
    ).isEmpty()
    assert read_run_report(out, "schedule_feed_ingest") == {
        "rows": 0,
        "unreadable_lines": 2,
    }


def test_schedule_ingest_filters_listings(spark, tmp_path, out):
    rows = [
        listing(1, START),
        listing(2, START, stadium_id=2),
        listing(3, START, score=(1, None)),
        listing(4, "2023"),
    ]
    data_dir = write_tables(tmp_path, schedule_games=rows)
    result_df = ingest.schedule_feed_ingest(
        spark, data_dir, out, seasons=[2024], stadium_ids=[1], scored_only=True
    )
    assert [row.listing_id for row in result_df.collect()] == [1]
    assert list_partition_dirs(f"{out}/schedule_results") == ["season_year=2024"]


def test_late_arriving_weather_batch_does_not_overwrite_newer_readings(
    spark, tmp_path, out
):
    newer_response = make_weather_response(
        5, [*HOUR, "n/a"], temperature_2m=[None, 1.0]
    )
    append_table_file(
        tmp_path,
        "weather_hourly",
        newer_response,
        newer_response,
        make_weather_response(6, []) | {"hourly": None},
    )
    initial_rows = ingest.weather_readings_upsert(spark, str(tmp_path), out).collect()
    assert read_run_report(out, "weather_readings_upsert") == {
        "failed_responses": 1,
        "unreadable_hours": 1,
    }
    (tmp_path / "late").mkdir()
    late_dir = write_tables(
        tmp_path / "late",
        weather_hourly=[make_weather_response(4, HOUR, temperature_2m=[70.0])],
    )
    assert (
        ingest.weather_readings_upsert(spark, late_dir, out).collect() == initial_rows
    )
    assert [(row.response_id, row.temp_f) for row in initial_rows] == [(5, None)]


def test_exporting_one_stadium_season_preserves_other_partitions(spark, tmp_path, out):
    other_listings = [
        listing(3, "2024-06-09T19:00:00Z", stadium_id=2),
        listing(4, START, stadium_id=2),
        listing(5, "2023"),
    ]
    data_dir = write_tables(
        tmp_path,
        venue_feed=[{"entry_id": 1, "stadium_id": 1}, {"entry_id": 2, "stadium_id": 2}],
        boxscores=[boxscore(1, 101, make_box_score_body(5, 3))],
        schedule_games=[listing(1, START), *other_listings],
    )
    seasons.venue_season_export(spark, data_dir, out)
    postponed = listing(2, START, game_status={"detailed_state": "Postponed"})
    write_tables(tmp_path, schedule_games=[postponed])
    manifest_df = seasons.venue_season_export(
        spark, data_dir, out, stadium_id="1", season=2024
    )
    assert_same_rows(manifest_df.collect(), [(1, "2024", "Stadium_1", 1, 0, 0, 10, 9)])

    def read_export(name):
        return pq.read_table(f"{out}/venue_seasons/{name}")

    assert set(read_export("Full_Stats")["listing_id"].to_pylist()) == {2, 3, 4, 5}
    assert read_export("Primary/season=2024")["listing_id"].to_pylist() == [4, 3]
    assert (len(read_export("Summary")), len(read_export("Stadium_Info"))) == (30, 27)


@pytest.mark.parametrize(
    "choice, complaint",
    [
        ({"stadium_id": "x1"}, "is a number"),
        ({"stadium_id": 1}, "no stadium 1"),
        ({"season": "24"}, "four-digit"),
    ],
)
def test_export_rejects_invalid_stadium_or_season(
    spark, small_dir, out, choice, complaint
):
    with pytest.raises(ValueError, match=complaint):
        seasons.venue_season_export(spark, small_dir, out, **choice)
    assert not Path(out).exists()


def test_report_bundle_round_trips_through_csv(spark, small_dir, out):
    bundle_df = weather.weather_report_bundle(spark, small_dir, out, file_format="csv")
    assert_matches_sql(bundle_df, small_dir, weather_sql.REPORT_BUNDLE)


def test_duplicate_pairs_are_written_only_when_found(spark, tmp_path, out):
    sheet = [
        make_sheet_game(event_id, temp_f=float(i)) for i, event_id in enumerate("abc")
    ]
    data_dir = write_tables(tmp_path, game_sheet=sheet, stadiums=[stadium()])
    assert audits.duplicate_row_audit(spark, data_dir, out).isEmpty()
    assert not Path(out, "duplicate_pairs").exists()
    assert (
        audits.duplicate_row_audit(
            spark, data_dir, out, compared=["stadium_id", "dew_point"]
        ).count()
        == 3
    )
    assert (
        read_run_report(out, "duplicate_row_audit")["pairs"] == 3
        and Path(out, "duplicate_pairs").exists()
    )


@pytest.mark.parametrize(
    "job, name",
    [
        (audits.duplicate_row_audit, "duplicate_pairs"),
        (audits.duplicate_group_members, "duplicate_members"),
        (audits.duplicate_members_side_by_side, "duplicate_member_values"),
    ],
)
def test_rerun_without_duplicates_clears_stale_output(spark, tmp_path, out, job, name):
    for runs in (9, 3):
        data_dir = write_tables(
            tmp_path,
            game_sheet=[make_sheet_game("a"), make_sheet_game("b", runs)],
            stadiums=[stadium()],
        )
        job(spark, data_dir, out)
        assert spark.read.parquet(f"{out}/{name}").isEmpty() == (runs == 3)


def test_cli_passes_options_and_saves_result(spark, small_dir, out):
    cli.main(["enrichment_cap", small_dir, "--cap", "3", "--save", out])
    assert spark.read.parquet(out).where("within_cap").count() == 6


def test_cli_parses_typed_options():
    parse = cli.build_parser().parse_args
    assert parse(
        ["event_backfill", "data", "--end-date", "2024-06-30"]
    ).end_date == date(2024, 6, 30)
    assert parse(
        ["one_shot_game_table", "data", "--seasons", "2024", "--stadium-ids", "3", "4"]
    ).stadium_ids == [3, 4]
    assert parse(["stats_by_wind", "data", "--decided-only"]).decided_only is True
    assert "bootstrap_wind_intervals" in cli.build_parser().format_help()


@pytest.mark.parametrize(
    "job",
    ["event_backfill", "game_table_refresh", "one_shot_game_table", "enrichment_cap"],
)
def test_cli_requires_explicit_window_or_cap(job, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([job, "data"])
    assert "required" in capsys.readouterr().err


def test_cli_exits_with_message_on_invalid_input(spark, small_dir):
    with pytest.raises(SystemExit, match="windrun: A season is a four-digit year"):
        cli.main(["venue_season_export", small_dir, "--season", "24"])
