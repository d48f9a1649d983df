"""Tests that each pipeline and report option has its documented effect."""

from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.tables import (
    event,
    event_snapshot,
    listing,
    odds_snapshot,
    read_run_report,
    make_sheet_game,
    stadium,
    make_weather_response,
    write_tables,
)
from windrun.parallel import map_concurrently
from windrun.plans import chain, steps, weather
from windrun.plans.refresh import game_table_refresh

NOON = "2024-06-01T12:00:00Z"
NIGHT = "2024-06-01T19:00:00Z"
STRICT_OPTIONS = {"nearest_start": True, "circular_wind": True, "require_bearing": True}


@pytest.fixture
def feeds(spark, tmp_path):
    """Write feeds for game two of a doubleheader with wind crossing north, plus a stadium with no bearing."""
    hours = ["2024-06-01T19:00", "2024-06-01T20:00"]
    response = make_weather_response(
        1, hours, wind_speed_10m=[9.0, 9.0], wind_direction_10m=[350.0, 10.0]
    )
    return write_tables(
        tmp_path,
        event_master=[event("late", NIGHT), event("unknown", NIGHT, "Elks", "Newts")],
        event_snapshots=[
            event_snapshot(1, "2026-06-01", event("future", "2026-06-01T19:00:00Z"))
        ],
        schedule_games=[
            listing(1, NOON),
            listing(2, NIGHT, score=(1, 0)),
            listing(3, NIGHT, "Elks", "Newts", stadium_id=2),
        ],
        stadiums=[stadium(1), stadium(2, compass_bearing=None)],
        odds_snapshots=[odds_snapshot(1, "late", "2024-06-01", 7.5)],
        weather_hourly=[response, response | {"response_id": 2, "stadium_id": 2}],
    )


@pytest.mark.parametrize(
    "job", [chain.game_table_build, game_table_refresh], ids=lambda job: job.__name__
)
def test_strict_options_apply_to_game_table(spark, feeds, out, job):
    strict_df = job(spark, feeds, out, **STRICT_OPTIONS).select(
        "event_id", "total_runs", "wind_category"
    )
    assert_same_rows(
        strict_df.collect(), [("late", 1, "Headwind"), ("unknown", 8, None)]
    )
    assert read_run_report(out, job.__name__)["events_outside_window"] == 1
    if job is game_table_refresh:
        with pytest.raises(ValueError, match="other rules"):
            job(spark, feeds, out)
    else:
        rebuilt_df = job(spark, feeds, out, end_date=date(2026, 12, 31)).select(
            "event_id", "total_runs", "wind_category"
        )
        assert_same_rows(
            rebuilt_df.collect(),
            [
                ("late", 8, "Tailwind"),
                ("unknown", 8, "Crosswind"),
                ("future", None, None),
            ],
        )


def test_sensitivity_report_shows_effect_of_each_rule(spark, feeds):
    report_df = chain.wind_report_sensitivity(spark, feeds).select(
        "rule_set", "wind_category", "diff_mean", "changed_games"
    )
    no_bearing_rows = [
        (name, "Crosswind", None, 0)
        for name in ("standard", "nearest_start", "circular_wind")
    ]
    late_game_rows = [
        ("standard", "Tailwind", 0.5, 0),
        ("nearest_start", "Tailwind", -6.5, 1),
        ("circular_wind", "Headwind", 0.5, 1),
        ("require_bearing", "Tailwind", 0.5, 0),
        ("all_three", "Headwind", -6.5, 1),
    ]
    assert_same_rows(report_df.collect(), no_bearing_rows + late_game_rows)


def test_each_rule_set_matches_pipeline_run_with_same_options(spark, mixed_dir):
    def run_rule_set(name):
        return chain.feeds_to_wind_report(
            spark, mixed_dir, **chain.RULE_SETS[name]._asdict()
        ).collect()

    expected = [
        (name, *row)
        for name, rows in map_concurrently(spark, run_rule_set, chain.RULE_SETS).items()
        for row in rows
    ]
    assert_same_rows(
        chain.wind_report_sensitivity(spark, mixed_dir).drop("changed_games").collect(),
        expected,
    )


def test_later_odds_cutoff_archives_more_games(spark, feeds):
    priced_df = steps.price_games(spark, feeds, odds_cutoff=datetime(2024, 7, 1))
    assert {(row.era, row.total_line) for row in priced_df.collect()} == {("old", None)}
    assert chain.feeds_to_game_sheet(
        spark, feeds, odds_cutoff=datetime(2024, 7, 1)
    ).isEmpty()


def test_reports_use_custom_thresholds(spark, tmp_path):
    sheet = [
        make_sheet_game(str(value), temp_f=value, wind_speed_mph=value, wind_dir=0.0)
        for value in (1.0, 2.0, 3.0, 4.0)
    ]
    data_dir = write_tables(tmp_path, game_sheet=sheet, stadiums=[stadium()])
    expected = {"Q1": 2, "Q2": 2, "Headwind_Weak": 3, "Headwind_Strong": 1}
    standalone_rows = [
        *weather.stats_by_temp_quartile(spark, data_dir, temp_bins=2)
        .select("temp_quartile", "diff_count")
        .collect(),
        *weather.stats_by_wind_strength(spark, data_dir, strong_wind_mph=3)
        .select("wind_strength", "diff_count")
        .collect(),
    ]
    bundle_df = weather.weather_report_bundle(
        spark, data_dir, temp_bins=2, strong_wind_mph=3
    ).filter("measure = 'diff_count'")
    assert dict(standalone_rows) == expected
    assert (
        expected.items()
        <= dict(bundle_df.select("group_label", "measure_value").collect()).items()
    )
