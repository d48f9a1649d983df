"""Check column functions on boundary cases against hand-computed values."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.tables import parse_timestamp, make_bookmaker, odds_snapshot, table
from windrun.functions import betting, numbers, quotes, text, times, weather, wind
from windrun.operators.bounded import create_local_table


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema, *rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in create_local_table(spark, rows, schema).select(column).collect()
        ]

    return evaluate_column


def test_normalize_name_cleans_case_punctuation_and_whitespace_but_keeps_accents(
    evaluate,
):
    names = (" St. Elm  Owls ", "Red-Caps", "SÃO Real\t", "a_b 9", "...", None)
    expected = ["st elm owls", "redcaps", "são real", "a_b 9", "", None]
    assert evaluate(text.normalize_name("x"), "x string", *names) == expected


def test_long_text_is_truncated_by_code_point(evaluate):
    assert evaluate(
        text.truncate_text("x", 5), "x string", "abcde", "🏟bcdef", None
    ) == ["abcde", "🏟b...", None]


def test_whole_number_accepts_only_digits_and_commas(evaluate):
    inputs = ("31,204", "007", "", "-5", "3:04", "12\n", "99999999999", None)
    assert evaluate(numbers.whole_number("x"), "x string", *inputs) == [
        31204,
        7,
        *[None] * 6,
    ]


def test_timestamp_strings_are_converted_to_utc(evaluate):
    inputs = (
        "2024-03-10T02:30:00Z",
        "2024-03-09T19:30:00-07:00",
        "2024-03-10T08:00:00+05:30",
    )
    assert (
        evaluate(times.parse_time_text("x"), "x string", *inputs)
        == [parse_timestamp("2024-03-10T02:30")] * 3
    )


def test_invalid_timestamp_strings_parse_to_null(evaluate):
    inputs = (
        "TBD",
        "",
        "2023-02-29T10:00:00Z",
        "2024-03-10T02:30:00",
        "2024-3-10T02:30:00Z",
        None,
    )
    assert evaluate(times.parse_time_text("x"), "x string", *inputs) == [None] * 6


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(evaluate):
    timestamp = parse_timestamp("2024-03-10T02:30:59.5")
    assert evaluate(times.floor_hour("x"), "x timestamp_ntz", timestamp) == [
        parse_timestamp("2024-03-10T02:00")
    ]
    assert evaluate(times.format_iso("x"), "x timestamp_ntz", timestamp) == [
        "2024-03-10T02:30:59Z"
    ]


def test_timezone_aware_literal_is_converted_to_utc(evaluate):
    noon = datetime(2024, 5, 1, 12, tzinfo=timezone(timedelta(hours=-7)))
    assert evaluate(F.expr(times.time_literal(noon)), "x int", 0) == [
        parse_timestamp("2024-05-01T19:00")
    ]


def test_cyclical_encodings_have_zero_phase_on_monday_in_december(evaluate):
    encodings = F.array(*times.calendar_cycles("x").values())
    assert evaluate(encodings, "x timestamp_ntz", parse_timestamp("2024-12-02")) == [
        [0.0, 1.0, 0.0, 1.0]
    ]


def test_american_to_decimal_rounds_half_to_even(evaluate):
    prices = (150.0, -110.0, -160.0, -800.0, 0.0, None)
    expected = [2.5, 1.91, 1.62, 1.12, None, None]
    assert evaluate(betting.american_to_decimal("x"), "x double", *prices) == expected


def test_settlement_requires_runs_and_line(evaluate):
    games = ((9, 8.0), (8, 8.0), (7, 8.0), (None, 8.0), (7, None))
    outcomes = evaluate(
        betting.settle_outcome("runs", "line"), "runs int, line double", *games
    )
    assert outcomes == ["Over", "Push", "Under", None, None]


def test_payouts_on_stake_of_100(evaluate):
    bets = (("Over", 2.0), ("Over", None), ("Push", None), ("Under", 2.0), (None, 2.0))
    payouts = evaluate(
        betting.payout("Over", "outcome", "odds"), "outcome string, odds double", *bets
    )
    assert payouts == [200.0, 0.0, 100.0, 0.0, None]


def test_wind_category_boundaries_are_inclusive(evaluate):
    angles = (50.0, 51.0, 129.0, 130.0, 230.0, 231.0, 310.0, -30.0)
    actual = evaluate(wind.wind_category("5", "x", "0"), "x double", *angles)
    assert [
        name.removesuffix("wind") for name in actual
    ] == "Head Cross Cross Tail Tail Cross Head Head".split()


def test_wind_category_tolerates_floating_point_error_at_boundary(evaluate):
    winds = [
        ((centidegrees + 13_000) / 100, centidegrees / 100)
        for centidegrees in range(1, 23_000, 7)
    ]
    assert any(direction - bearing < 130 for direction, bearing in winds)
    assert set(
        evaluate(wind.wind_category("5", "x", "y"), "x double, y double", *winds)
    ) == {"Tailwind"}


def test_missing_bearing_defaults_to_crosswind_unless_required(evaluate):
    winds = ((5.0, None), (None, 0.0))
    schema = "speed double, bearing double"
    assert evaluate(wind.wind_category("speed", "0", "bearing"), schema, *winds) == [
        "Crosswind",
        None,
    ]
    assert evaluate(
        wind.wind_category("speed", "0", "bearing", True), schema, *winds
    ) == [None, None]


def test_wind_into_uses_45_degree_threshold(evaluate):
    actual = evaluate(wind.wind_into("x", "360"), "x double", 45.0, 46.0, 315.0, None)
    assert actual == ["Yes", "No", "Yes", "No"]


def test_exactly_ten_mph_is_weak(evaluate):
    winds = (("Tailwind", 10.0), ("Tailwind", 10.1), (None, 20.0))
    actual = evaluate(
        wind.wind_strength("kind", "speed"), "kind string, speed double", *winds
    )
    assert actual == ["Tailwind_Weak", "Tailwind_Strong", None]


def test_perpendicular_wind_has_zero_along_field_component(evaluate):
    wind_args = ("10", "x", "0")
    components = F.array(
        wind.wind_along(*wind_args),
        wind.wind_across(*wind_args),
        wind.wind_across(*wind_args, True),
    )
    assert evaluate(components, "x double", 90.0) == [[0.0, 10.0, -10.0]]


def test_circular_mean_wraps_at_north_and_is_null_for_opposite_directions(evaluate):
    def mean_vector(*degrees):
        return tuple(
            sum(trig_fn(math.radians(angle)) for angle in degrees) / 2
            for trig_fn in (math.sin, math.cos)
        )

    vectors = (mean_vector(350, 20), mean_vector(350, 10), mean_vector(90, 270))
    assert evaluate(
        wind.circular_direction("y", "x"), "y double, x double", *vectors
    ) == [5.0, 0.0, None]


def test_weather_unit_conversions_and_labels(evaluate):
    assert evaluate(weather.celsius_to_fahrenheit("x"), "x double", 100.0, -40.0) == [
        212.0,
        -40.0,
    ]
    assert evaluate(weather.metres_per_second_to_mph("x"), "x double", 1.0) == [2.23694]
    assert evaluate(weather.precip_flag("x"), "x double", 0.1, 0.0, None) == [
        "Wet",
        "Dry",
        "Dry",
    ]
    assert evaluate(weather.condition_label("x"), "x int", 45, 4, None) == [
        "Fog",
        "Unknown",
        "Unknown",
    ]


@pytest.mark.parametrize(
    "rule, expected",
    [
        (quotes.first_complete_quote, (8.5, 1.8, 2.0, "second")),
        (quotes.first_over_quote, (8.0, 1.9, None, "first")),
        (quotes.first_market_quote, (7.5, 1.7, None, "first")),
    ],
)
def test_each_rule_selects_expected_quote(spark, rule, expected):
    bookmakers = [
        {"key": "no totals", "markets": None},
        make_bookmaker("first", ("Over", 1.9, 8.0), ("Over", 1.7, 7.5)),
        make_bookmaker(
            "second", ("Under", 2.0, 9.0), ("Over", 1.8, 8.5), ("Over", 1.1, 6.0)
        ),
    ]
    odds_df = table(
        spark,
        "odds_snapshots",
        odds_snapshot(1, "e", "2024-01-01", None, bookmakers=bookmakers),
    )
    assert tuple(odds_df.select(rule("bookmakers")).first()[0]) == expected
