"""Unit tests for individual stages and their options, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.tables import (
    parse_timestamp,
    make_box_score_body,
    boxscore,
    event,
    event_snapshot,
    listing,
    odds_snapshot,
    make_sheet_game,
    stadium,
    table,
    make_weather_response,
)
from windrun.reports import weather as weather_reports
from windrun.stages import (
    boxscores,
    events,
    games,
    local_weather,
    matching,
    odds,
    schedule,
    weather,
)


def create_parsed_events_df(spark, *rows):
    return events.parse_start_times(table(spark, "event_master", *rows))


def test_backfill_keeps_stored_rows_and_never_falls_back_to_older_snapshot(spark):
    snapshots_df = table(
        spark,
        "event_snapshots",
        event_snapshot(
            1,
            "2024-05-30T12:00",
            event("stored", "2024-06-01T20:00:00Z"),
            event("at_midnight", "2024-06-02T00:00:00Z"),
            event("on_failed_day", "2024-06-03T18:00:00Z"),
        ),
        event_snapshot(2, "2024-06-03T00:00") | {"event_list": None},
    )
    merged_df = events.backfill_events(
        table(spark, "event_master", event("stored", "TBD")), snapshots_df
    )
    assert_same_rows(
        merged_df.select(
            "event_id", "commence_time", "found_on", "sightings"
        ).collect(),
        [
            ("stored", "TBD", None, 1),
            ("at_midnight", "2024-06-02T00:00:00Z", date(2024, 6, 1), 2),
        ],
    )


def test_backfill_rejects_end_date_before_first_season(spark):
    with pytest.raises(ValueError, match="before season 2024"):
        events.compute_daily_coverage(
            table(spark, "event_snapshots"), 2024, date(2023, 12, 31)
        )


@pytest.mark.parametrize(
    "nearest_start, late_game", [(False, (101, 3, 5)), (True, (102, 2, 0))]
)
def test_doubleheader_events_match_first_game_unless_nearest_start(
    spark, nearest_start, late_game
):
    events_df = create_parsed_events_df(
        spark,
        event("early", "2024-06-01T17:00:00Z"),
        event("late", "2024-06-01T22:00:00Z"),
    )
    listings_df = table(
        spark,
        "schedule_games",
        listing(1, "2024-06-01T17:05:00Z", home="VOLES.", away="owls", score=(5, 3)),
        listing(2, "2024-06-01T22:05:00Z", score=(2, 0)),
    )
    matched_df = matching.match_games(
        events_df, listings_df, nearest_start=nearest_start
    )
    actual = matched_df.select(
        "event_id", "game_pk", "home_score", "away_score"
    ).collect()
    assert_same_rows(actual, [("early", 101, 3, 5), ("late", *late_game)])


@pytest.mark.parametrize("same_teams, second", [(False, "first"), (True, "second")])
def test_simultaneous_games_share_event_unless_teams_must_match(
    spark, same_teams, second
):
    start = "2024-06-01T17:00:00Z"
    snapshot = event_snapshot(
        1, "2024-05-20", event("first", start), event("second", start, "Newts", "Hens")
    )
    listings_df = table(
        spark, "schedule_games", listing(1, start), listing(2, start, "Newts", "Hens")
    )
    matched_df = matching.attach_event_by_start(
        schedule.flatten_listings(listings_df),
        table(spark, "event_snapshots", snapshot),
        same_teams,
    )
    assert_same_rows(
        matched_df.select("listing_id", "event_id").collect(),
        [(1, "first"), (2, second)],
    )


def test_new_era_includes_cutoff_timestamp(spark):
    starts = {
        "old": "2023-05-03T05:29:59Z",
        "new": "2023-05-03T05:30:00Z",
        "unknown": "TBD",
    }
    result_df = odds.with_era(
        create_parsed_events_df(spark, *(event(*start) for start in starts.items()))
    )
    assert_same_rows(
        result_df.select("event_id", "era").collect(),
        [("old", "old"), ("new", "new"), ("unknown", None)],
    )


def test_withdrawn_market_is_not_filled_from_older_snapshot(spark):
    start = "2024-06-01T17:00:00Z"
    snapshots_df = table(
        spark,
        "odds_snapshots",
        odds_snapshot(1, "withdrawn", "2024-06-01T10:00", 8.0),
        odds_snapshot(2, "withdrawn", "2024-06-01T16:00", None),
        odds_snapshot(3, "tied", "2024-06-01T17:00", 7.0),
        odds_snapshot(4, "tied", "2024-06-01T17:00", 7.5),
        odds_snapshot(5, "tied", "2024-06-01T17:00", 6.0, odds_format="american"),
        odds_snapshot(6, "tied", "2024-06-01T17:00:01", 9.0),
    )
    closing_df = odds.get_closing_odds(
        create_parsed_events_df(spark, event("withdrawn", start), event("tied", start)),
        snapshots_df,
    )
    assert_same_rows(
        closing_df.select("event_id", "total_line").collect(),
        [("withdrawn", None), ("tied", 7.5)],
    )


@pytest.mark.parametrize(
    "circular_wind, wind", [(False, (180.0, "Tailwind")), (True, (0.0, "Headwind"))]
)
def test_game_weather_is_weighted_across_midnight_and_overwrites_existing_values(
    spark, circular_wind, wind
):
    response = make_weather_response(
        1,
        [
            "2024-06-01T22:00",
            "2024-06-01T23:00",
            "2024-06-02T00:00",
            "2024-06-02T01:00",
        ],
        temperature_2m=[0.0, 60.0, 80.0, 90.0],
        dew_point_2m=[0.0, 60.0, None, 90.0],
        wind_speed_10m=[5.0, 5.0],
        wind_direction_10m=[0.0, 350.0, 10.0],
    )
    sheet_df = table(
        spark,
        "game_sheet",
        make_sheet_game(
            "a", commence_time=parse_timestamp("2024-06-01T23:40"), precipitation=9.0
        ),
    )
    games_df = games.finalize_sheet(sheet_df, table(spark, "stadiums", stadium()))
    readings_df = weather.get_game_readings(
        games_df, weather.parse_hourly_entries(table(spark, "weather_hourly", response))
    )
    result_df = weather.add_weather(games_df, readings_df, circular_wind=circular_wind)
    columns = ("temp_f", "dew_point", "precipitation", "wind_dir", "wind_category")
    assert_same_rows(result_df.select(*columns).collect(), [(74.0, 70.0, None, *wind)])


def test_over_a_million_game_hours_excludes_other_readings_and_prunes_most_before_shuffle(
    spark, monkeypatch
):
    hour_template = "TIMESTAMP_NTZ '2020-01-01' + (id DIV 100) * INTERVAL {} HOUR"
    starts_df = spark.range(340_000).selectExpr(
        "id % 100 AS stadium_id", f"{hour_template.format(6)} AS commence_time"
    )
    entries_df = spark.range(6 * 340_000).selectExpr(
        "id % 100 AS stadium_id",
        f"{hour_template.format(1)} AS reading_ts",
        "1L AS response_id",
        "0 AS list_pos",
    )
    shuffle_inputs = []
    original_latest_readings = weather.latest_readings
    monkeypatch.setattr(
        weather,
        "latest_readings",
        lambda df: shuffle_inputs.append(df) or original_latest_readings(df),
    )
    count_exprs = [
        "count_if(hour(reading_ts) % 6 < 3)",
        "count_if(hour(reading_ts) % 6 >= 3)",
    ]
    assert weather.get_game_readings(starts_df, entries_df).selectExpr(
        *count_exprs
    ).first() == (1_020_000, 0)
    assert 0 < shuffle_inputs[0].selectExpr(*count_exprs).first()[1] < 5000


def test_weather_window_is_inclusive_and_breaks_code_ties_by_earliest_reading(spark):
    hours = [f"2024-06-01T{hour}:00" for hour in (18, 19, 20)]
    response = make_weather_response(
        1, hours, wind_direction_10m=[None, 350.0, 20.0], weathercode=[1, 3, 1]
    )
    listings_df = table(
        spark,
        "schedule_games",
        listing(1, "2024-06-01T19:00:00Z"),
        listing(2, "2024-06-01T19:05:00Z"),
    )
    result_df = local_weather.aggregate_weather_around_start(
        schedule.flatten_listings(listings_df), table(spark, "weather_local", response)
    )
    assert_same_rows(
        result_df.select("readings", "wind_direction", "weather_code").collect(),
        [(3, 5.0, 1), (2, 5.0, 3)],
    )


def test_defaults_apply_only_when_parent_struct_is_populated(spark):
    linescores = [None, {}, {"current_inning": 1}]
    rows = [
        listing(listing_id, "2024", linescore=linescore)
        for listing_id, linescore in enumerate(linescores)
    ]
    details_df = schedule.extract_listing_details(
        table(spark, "schedule_games", *rows), ["home_score", "game_number"]
    )
    assert_same_rows(details_df.collect(), [(0, None, 1), (1, None, 1), (2, 0, 1)])


def test_invalid_body_is_quarantined_once_and_never_replaces_valid_body(spark):
    # The malformed bodies are synthetic test data.
    bodies = [
        make_box_score_body(5, None),
        '{"teams": {}} and more',
        '{"teams": {"home"',
        '{"teams": 3}',
        None,
    ]
    rows = [boxscore(response_id, 100, body) for response_id, body in enumerate(bodies)]
    parsed_df = boxscores.parse_responses(
        table(spark, "boxscores", *rows, *rows), ["home_runs", "away_runs"]
    )
    assert_same_rows(
        boxscores.with_defaults(
            boxscores.get_latest_valid_responses(parsed_df)
        ).collect(),
        [(100, 0, 5, 0)],
    )
    reasons = ["broken_json", "broken_json", "no_teams", "no_body"]
    assert_same_rows(
        boxscores.get_invalid_responses(parsed_df).select("body", "reason").collect(),
        zip(bodies[1:], reasons),
    )


@pytest.mark.parametrize("decided_only, over_rate", [(False, 1 / 3), (True, 1 / 2)])
def test_game_without_line_counts_as_not_over_unless_decided_only(
    spark, decided_only, over_rate
):
    rows = [
        make_sheet_game(str(line), 8, line, wind_speed_mph=3.0, wind_dir=0.0)
        for line in (7.0, 8.0, 9.0, None)
    ]
    games_df = games.get_usable_games(
        table(spark, "game_sheet", *rows), table(spark, "stadiums", stadium())
    )
    report_df = weather_reports.summarize_by_wind(
        weather_reports.drop_pushes(games_df, decided_only)
    )
    assert_same_rows(
        report_df.collect(), [("Main", "Headwind", 2, 0.0, 2**0.5, over_rate)]
    )


def test_quartiles_are_right_closed_and_ties_get_lowest_quartile(spark):
    temperatures = [(1, float(degrees)) for degrees in range(1, 6)] + [
        (1, None),
        (2, 70.0),
        (2, 70.0),
    ]
    rows = [
        make_sheet_game(str(i), stadium_id=stadium_id, temp_f=degrees)
        for i, (stadium_id, degrees) in enumerate(temperatures)
    ]
    stadiums_df = table(spark, "stadiums", stadium(1), stadium(2, outdoor_only="No"))
    labelled_df = weather_reports.with_temp_quartile(
        games.get_usable_games(table(spark, "game_sheet", *rows), stadiums_df)
    )
    actual = [row.temp_quartile for row in labelled_df.orderBy("event_id").collect()]
    assert actual == ["Q1", "Q1", "Q2", "Q3", "Q4", None, "Q1", "Q1"]
