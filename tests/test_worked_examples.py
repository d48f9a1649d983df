"""Job tests on small synthetic inputs, with expected results computed by hand or with pandas."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows
from tests.tables import (
    parse_timestamp,
    make_bookmaker,
    make_box_score_body,
    boxscore,
    event,
    event_snapshot,
    listing,
    odds_snapshot,
    make_sheet_game,
    stadium,
    make_weather_response,
    write_tables,
)
from windrun.plans import (
    audits,
    chain,
    estimates,
    ingest,
    listings,
    markets,
    picks,
    seasons,
    weather,
)
from windrun.reports.weather import CORRELATION_COLUMNS

DAY = "2024-06-01"
START = f"{DAY}T19:00:00Z"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables; `stadiums` defaults to one outdoor stadium."""

    def run_job(job, options=None, **tables):
        return job(
            spark,
            write_tables(tmp_path, **{"stadiums": [stadium()], **tables}),
            **(options or {}),
        )

    return run_job


def format_hour(number):
    return f"{DAY}T{number:02d}:00"


def make_quote(key, line, over=1.9, under=1.9):
    return make_bookmaker(key, ("Over", over, line), ("Under", under, line))


def make_odds_snapshot_at(number, *quotes, event_id="e", **fields):
    return odds_snapshot(
        number, event_id, format_hour(number), None, bookmakers=list(quotes), **fields
    )


def test_line_movement_weights_each_line_by_duration(run):
    lines = [
        (9, 8.0),
        (11, 99.0),
        (11, 9.0),
        (13, None),
        (15, 9.0),
        (17, 7.5),
        (20, 1.0),
    ]
    odds = [
        odds_snapshot(response_id, "e", format_hour(hour), line)
        for response_id, (hour, line) in enumerate(lines)
    ]
    movement_df = run(
        markets.line_movement, event_master=[event("e", START)], odds_snapshots=odds
    )
    assert_same_rows(
        movement_df.collect(),
        [("e", 4, 8.0, 7.5, 7.5, 9.0, 2, (2 * 8 + 6 * 9 + 2 * 7.5) / 10)],
    )


def test_bookmaker_history_distinguishes_moves_from_withdrawals(run):
    odds = [
        make_odds_snapshot_at(
            1,
            make_quote("a", 8.0),
            make_quote("a", 1.0),
            make_quote("b", 9.0),
            make_quote(None, 5.0),
        ),
        make_odds_snapshot_at(
            2,
            make_quote("a", 8.0, over=2.5),
            make_quote("b", None),
            make_quote("b", 9.0),
        ),
        make_odds_snapshot_at(3, make_quote("a", 8.5)),
        make_odds_snapshot_at(4),
        *(make_odds_snapshot_at(hour, make_quote("a", 8.5)) for hour in (5, 6, 6)),
    ]
    expected = [
        (
            "e",
            "a",
            1,
            8.0,
            parse_timestamp(format_hour(1)),
            parse_timestamp(format_hour(3)),
            2,
            "moved",
        ),
        (
            "e",
            "a",
            2,
            8.5,
            parse_timestamp(format_hour(3)),
            parse_timestamp(format_hour(4)),
            1,
            "withdrawn",
        ),
        ("e", "a", 3, 8.5, parse_timestamp(format_hour(5)), None, 2, None),
        (
            "e",
            "b",
            1,
            9.0,
            parse_timestamp(format_hour(1)),
            parse_timestamp(format_hour(2)),
            1,
            "withdrawn",
        ),
    ]
    assert_same_rows(
        run(markets.bookmaker_line_history, odds_snapshots=odds).collect(), expected
    )


def test_consensus_and_scorecard_use_closing_quote_per_bookmaker(run):
    closing_quotes = [
        make_quote("b", 8.0, 2.0, 1.6),
        make_quote("a", 8.0, 2.0, 1.25),
        make_quote("c", 9.5),
        make_quote("d", 9.5),
        make_quote("e", 7.0, 1.0),
    ]
    tables = {
        "event_master": [event("e", START)],
        "odds_snapshots": [
            make_odds_snapshot_at(1, make_quote("old", 3.0)),
            make_odds_snapshot_at(2, *closing_quotes),
            make_odds_snapshot_at(20, make_quote("live", 4.0)),
        ],
        "schedule_games": [listing(1, START)],
    }
    assert_same_rows(
        run(markets.closing_consensus, **tables).collect(),
        [("e", 4, 8.75, 1.5, 8.0, 2.0, "a", 1.6, "b")],
    )
    expected_unders = [(key, 2024, 1, 0, 1, 0, -1.5, 1.5, 2 / 1.9 - 1) for key in "cd"]
    expected_pushes = [
        ("a", 2024, 1, 0, 0, 1, 0.0, 0.0, 0.3),
        ("b", 2024, 1, 0, 0, 1, 0.0, 0.0, 0.125),
    ]
    assert_same_rows(
        run(markets.bookmaker_scorecard, **tables).collect(),
        expected_pushes + expected_unders,
    )


def test_follow_wind_backtest_tracks_wins_pushes_and_drawdown(run):
    game_specs = [
        (1, 9, 180.0, 11.0),
        (1, 9, 180.0, 10.0),
        (2, 8, 0.0, 11.0),
        (2, 9, 0.0, 11.0),
        (3, 2, 90.0, 30.0),
        (4, 2, 310.0, 11.0),
    ]
    prices = {"over_odds": 1.8, "under_odds": 1.5}
    sheet = [
        make_sheet_game(
            str(i),
            runs,
            8.0,
            commence_time=parse_timestamp(f"2024-06-0{day}"),
            wind_dir=angle,
            wind_speed_mph=speed,
            **prices,
        )
        for i, (day, runs, angle, speed) in enumerate(game_specs)
    ]
    daily_results = (
        run(markets.wind_strategy_backtest, game_sheet=sheet)
        .where("strategy = 'follow_wind'")
        .collect()
    )
    expected = [
        (1, 1, 1, 80.0, 80.0, 0.0),
        (2, 2, 0, -100.0, -20.0, 100.0),
        (4, 1, 1, 50.0, 30.0, 50.0),
    ]
    assert_same_rows([(row.bet_date.day, *row[2:]) for row in daily_results], expected)


def test_odds_ingest_preserves_positions_and_converts_american_prices(run):
    bookmaker = make_bookmaker(
        "a", ("Over", -160.0, 8.5), ("Under", 120.0, 8.5), ("Draw", 0.0, None)
    )
    bookmaker["markets"].insert(
        0, {"key": "spreads", "outcomes": [{"name": "Owls", "price": 100.0}]}
    )
    odds = [
        make_odds_snapshot_at(1, {"key": "none"}, bookmaker, odds_format="american")
    ] * 2 + [make_odds_snapshot_at(2)]
    outcomes_df = run(ingest.odds_feed_ingest, odds_snapshots=odds)
    assert_same_rows(
        outcomes_df.select(
            "response_id",
            "book_pos",
            "market_pos",
            "outcome_pos",
            "side",
            "decimal_price",
        ).collect(),
        [
            (1, 1, 1, 0, "Over", 1.62),
            (1, 1, 1, 1, "Under", 2.2),
            (1, 1, 1, 2, "Draw", None),
            (2, -1, -1, -1, None, None),
        ],
    )


def test_odds_by_start_time_reports_first_failure_reason(run):
    later_start = f"{DAY}T20:00:00Z"
    latest_start = f"{DAY}T21:00:00Z"
    result_df = run(
        listings.odds_by_start_time,
        schedule_games=[
            listing(1, START),
            listing(2, START, game_pk=None),
            listing(3, "TBD"),
            listing(4, latest_start),
            listing(5, later_start),
        ],
        event_snapshots=[
            event_snapshot(
                1,
                DAY,
                event("e", START, "Elks"),
                event("second", START),
                event("bare", later_start),
            )
        ],
        odds_snapshots=[
            make_odds_snapshot_at(
                1, make_bookmaker("a", ("Over", -110.0, 8.5)), odds_format="american"
            ),
            odds_snapshot(2, "bare", DAY, 7.0),
        ],
    )
    expected = [
        (1, 101, "e", 8.5, 1.91, None),
        (2, None, None, None, None, "missing_key"),
        (3, 103, None, None, None, "bad_date"),
        (4, 104, None, None, None, "no_event"),
        (5, 105, "bare", None, None, "no_market"),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_snapshot_coverage_classifies_days_as_missing_fresh_stale_or_failed(run):
    valid_snapshot = event_snapshot(
        1,
        format_hour(12),
        *[event("a", "2024-06-03T00:00:00Z")] * 2,
        event("b", "2024-06-02T19:00:00Z"),
    )
    failed_snapshot = event_snapshot(2, "2024-06-04") | {"event_list": None}
    date_range = {
        "first_season": 2024,
        "end_date": parse_timestamp("2024-06-05").date(),
    }
    days = (
        run(
            audits.snapshot_day_coverage,
            date_range,
            event_snapshots=[valid_snapshot, failed_snapshot],
        )
        .orderBy("utc_day")
        .collect()
    )
    assert len(days) == 157
    assert [day[2:] for day in days[-5:]] == [
        (None, "none", 0),
        (1, "fresh", 2),
        (1, "stale", 1),
        (2, "failed", 0),
        (2, "stale", 0),
    ]


def test_changed_then_reverted_start_time_has_three_versions(run):
    starts = [START, f"{DAY}T12:00:00-07:00", f"{DAY}T20:00:00Z", "TBD", START]
    snapshots = [
        event_snapshot(i, format_hour(i), event("e", start))
        for i, start in enumerate(starts)
    ]
    expected = [
        (
            "e",
            1,
            parse_timestamp(format_hour(19)),
            parse_timestamp(format_hour(0)),
            parse_timestamp(format_hour(2)),
            2,
            True,
        ),
        (
            "e",
            2,
            parse_timestamp(format_hour(20)),
            parse_timestamp(format_hour(2)),
            parse_timestamp(format_hour(4)),
            1,
            False,
        ),
        (
            "e",
            3,
            parse_timestamp(format_hour(19)),
            parse_timestamp(format_hour(4)),
            None,
            1,
            True,
        ),
    ]
    history_df = run(
        audits.event_start_history,
        event_snapshots=snapshots,
        event_master=[event("e", START)],
    )
    assert_same_rows(history_df.collect(), expected)


def test_nearest_start_matches_doubleheader_events_to_separate_games(run):
    events = [
        event(name, f"{format_hour(hour)}:00Z")
        for name, hour in (("early", 11), ("between", 16), ("late", 21))
    ]
    matched_df = run(
        audits.match_nearest_start,
        event_master=[*events, event("other", START, "Elks")],
        schedule_games=[
            listing(1, f"{format_hour(12)}:00Z"),
            listing(2, f"{format_hour(20)}:00Z", "VOLES", "owls!", (1, 1)),
        ],
    )
    expected = [
        ("early", 2, 1, 101, 8, 3600, False),
        ("between", 2, 1, 101, 8, -14400, False),
        ("late", 2, 2, 102, 2, -3600, True),
    ]
    assert_same_rows(matched_df.collect(), [*expected, ("other", 0, *[None] * 5)])


def test_score_reconciliation_reports_agreed_mismatch_or_incomplete(run):
    box_scores = [
        boxscore(1, 101, make_box_score_body(5, 3)),
        boxscore(2, 102, make_box_score_body(4, None)),
        boxscore(3, 103, make_box_score_body(5, None)),
    ]
    result_df = run(
        audits.score_reconciliation,
        schedule_games=[listing(listing_id, START) for listing_id in range(1, 5)],
        boxscores=box_scores,
    )
    assert [row.finding for row in result_df.orderBy("listing_id").collect()] == [
        "agreed",
        "mismatch",
        "incomplete",
        "incomplete",
    ]


def test_column_audit_counts_nan_as_null_and_empty_string_as_populated(run):
    sheet = [
        make_sheet_game("a", temp_f=0.0, sportbook=""),
        make_sheet_game("b", temp_f=-0.0, dew_point=np.nan),
        make_sheet_game("c", stadium_id=9),
    ]
    column_stats = {
        row[:2]: row[2:]
        for row in run(audits.empty_column_audit, game_sheet=sheet).collect()
    }
    assert len(column_stats) == 28 and column_stats[9, "compass_bearing"] == (
        1,
        0,
        0,
        True,
    )
    assert [column_stats[1, name] for name in ("temp_f", "sportbook", "dew_point")] == [
        (2, 2, 1, False),
        (2, 1, 1, False),
        (2, 0, 0, True),
    ]


def test_stage_audit_accounts_for_every_event(run):
    old_start = "2022-06-01T19:00:00Z"
    indoor_event = event("roofed", START, "Elks")
    counts_df = run(
        chain.stage_audit,
        event_master=[event("e", START), event("old", old_start), event("lost", "TBD")],
        event_snapshots=[
            event_snapshot(1, DAY, event("e", START), indoor_event, indoor_event)
        ],
        schedule_games=[
            listing(1, START),
            listing(2, old_start),
            listing(3, START, "Elks", stadium_id=2),
        ],
        stadiums=[stadium(1), stadium(2, outdoor_only="No")],
        odds_snapshots=[odds_snapshot(1, "e", DAY, 8.5)],
        weather_hourly=[],
    )
    backfill_counts = {
        "stored_events": 3,
        "new_events": 1,
        "duplicates_dropped": 2,
        "seasons": 2,
    }
    routing_counts = {
        "matched_complete": 3,
        "matched_incomplete": 1,
        "main": 2,
        "indoor_extras": 1,
        "extras": 1,
    }
    assert dict(counts_df.collect()) == backfill_counts | routing_counts | {
        "archived": 1,
        "missing_odds": 1,
        "missing_weather": 2,
    }


def test_duplicates_are_compared_by_pair_and_by_member(run):
    sheet = [make_sheet_game(name, temp_f=70.0) for name in "cab"] + [
        make_sheet_game("other", temp_f=71.0)
    ]
    values = [1.0, 6.0, 5.0, 70.0, *[None] * 8, 0.5]
    for job, pairs in (
        (audits.duplicate_pairs_side_by_side, ["ab", "ac", "bc"]),
        (audits.duplicate_members_side_by_side, ["ab", "ac"]),
    ):
        expected = [
            (*pair, position, value, value)
            for pair in pairs
            for position, value in enumerate(values, 1)
        ]
        assert_same_rows(run(job, game_sheet=sheet).drop("feature").collect(), expected)


def test_missing_hours_form_ranges_across_midnight(run):
    measures = dict.fromkeys(["temperature_2m", "wind_speed_10m"], [1.0, 1.0]) | {
        "wind_direction_10m": [1.0, None]
    }
    ranges_df = run(
        listings.weather_refetch_ranges,
        schedule_games=[listing(1, f"{DAY}T19:30:00Z"), listing(2, f"{DAY}T22:05:00Z")],
        weather_hourly=[
            make_weather_response(1, [format_hour(20), format_hour(21)], **measures)
        ],
    )
    assert_same_rows(
        ranges_df.collect(),
        [
            (
                1,
                parse_timestamp(format_hour(19)),
                parse_timestamp(format_hour(19)),
                1,
                1,
            ),
            (1, parse_timestamp(format_hour(21)), parse_timestamp("2024-06-02"), 4, 2),
        ],
    )


def test_correlations_and_outcome_statistics_match_pandas(run):
    rng = np.random.default_rng(1)
    games = pd.DataFrame(
        rng.normal(50, 9, (80, 8)), columns=CORRELATION_COLUMNS[2:]
    ).assign(line=8.0)
    games = games.mask(rng.random(games.shape) < 0.15).assign(
        runs=rng.integers(5, 12, 80)
    )
    sheet = [
        make_sheet_game(str(i), **game)
        for i, game in enumerate(games.to_dict("records"))
    ]
    games = games.assign(
        differential=games.runs - games.line,
        binary_outcome=(games.runs > games.line).astype(int),
    )
    games = games[games.differential != 0]

    matrix = games[CORRELATION_COLUMNS].corr().stack()
    assert_same_rows(
        run(weather.correlation_matrix, game_sheet=sheet).collect(),
        [("Main", *pair, r) for pair, r in matrix.items()],
    )
    aggregations = {
        name: ["mean", "std"] for name in ("temp_f", "wind_speed_mph", "precipitation")
    }
    outcome_stats = games.groupby("binary_outcome").agg(
        {"differential": ["count", "mean", "std"], **aggregations}
    )
    assert_same_rows(
        run(weather.stats_by_outcome).drop("segment").collect(),
        outcome_stats.itertuples(),
    )


def test_payout_cube_computes_cells_and_subtotals(run):
    prices = {"over_odds": 2.0, "under_odds": 1.5}
    sheet = [
        make_sheet_game("over", 9, 8.0, precipitation=1.0, **prices),
        make_sheet_game("unlined", line=None),
    ]
    sheet += [
        make_sheet_game("push", 8, 8.0, **prices),
        make_sheet_game("under", 7, 8.0, **prices),
    ]
    metrics_by_rain = {
        "Wet": (1, 0, 1.0, 200.0, 0.0),
        "Dry": (2, 1, 0.0, 50.0, 125.0),
        "ALL": (3, 1, 0.5, 100.0, 250 / 3),
    }
    expected = [
        (segment, season, wind, rain, *metrics)
        for segment in ("Main", "ALL")
        for season in ("2024", "ALL")
        for wind in ("Unknown", "ALL")
        for rain, metrics in metrics_by_rain.items()
    ]
    assert_same_rows(
        run(weather.weather_payout_cube, game_sheet=sheet).collect(), expected
    )


def test_season_is_aggregated_by_venue_and_team(run):
    def make_team_stats(runs, home_runs, innings):
        batting = {"runs": runs, "homeRuns": home_runs, "hits": 10, "atBats": 40}
        return {
            "teamStats": {
                "batting": batting,
                "pitching": {"inningsPitched": innings, "earnedRuns": 2},
            }
        }

    body = {
        "teams": {
            "home": make_team_stats(5, 2, "9.0"),
            "away": make_team_stats(3, 1, "8.2"),
        },
        "gameInfo": {"attendance": "31,204"},
    }
    unplayed_listing = listing(
        3, START, game_status={"status_code": "D"}, linescore=None, day_night="Day"
    )
    tables = {
        "schedule_games": [
            listing(1, START, day_night="day"),
            listing(2, START, score=(0, 4), day_night="night"),
            unplayed_listing,
        ],
        "boxscores": [
            boxscore(1, 101, body),
            boxscore(2, 102, make_box_score_body(0, 4)),
            boxscore(3, 103, body),
        ],
        "venue_feed": [
            {"entry_id": 1, "stadium_id": 1, "venue_name": "Old"},
            {"entry_id": 2, "stadium_id": 1, "venue_name": "New"},
        ],
    }
    summary = run(seasons.season_summary, **tables).orderBy("metric_no").collect()
    assert [row.metric_value for row in summary] == [
        3,
        1,
        1,
        31_204,
        12,
        4,
        3,
        None,
        1,
        1,
    ]
    profile = run(seasons.venue_season_profile).orderBy("attribute_no").collect()
    assert [row.text_value for row in profile] == [
        "1",
        "Old",
        "",
        "",
        None,
        None,
        "",
        "2024",
        None,
    ]
    assert [row.number_value for row in profile] == [*[None] * 8, 3]
    expected_totals = [
        ("Owls", 2, 1, 5, 7, 10, 40, 2, 27, 0.25, 2.0),
        ("Voles", 2, 1, 7, 5, 10, 40, 1, 26, 0.25, 54 / 26),
    ]
    assert_same_rows(
        [row[2:] for row in run(seasons.team_season_totals).collect()], expected_totals
    )


def test_upcoming_games_only_get_indicators_seen_in_training(run):
    sheet = [make_sheet_game(name, sportbook=name) for name in ("first", "second")]
    common_fields = {"stadium_id": 1, "wind_speed_mph": 10.0, "wind_dir": 90.0}
    slate = [
        {"slate_row": i, "sportbook": name, **common_fields}
        for i, name in enumerate(["first", "second", "unseen"])
    ]
    aligned_rows = (
        run(picks.align_upcoming_features, game_sheet=sheet, upcoming_games=slate)
        .orderBy("slate_row")
        .collect()
    )
    assert [row.indicators for row in aligned_rows] == [[], ["sportbook_second"], []]
    assert {
        (row.latitude, row.temp_f, row.wind_head, row.wind_cross, row.zero_filled)
        for row in aligned_rows
    } == {(40, 0, 0, 10, 8)}


def test_baseline_predicts_stadium_mean_from_prior_years(run):
    prior_games = [
        make_sheet_game(
            f"earlier {runs}", runs, commence_time=parse_timestamp("2023-06-01")
        )
        for runs in (6, 10)
    ]
    runs_and_lines = [(9, 7.0), (7, 7.0), (12, 9.0), (4, 8.0), (8, None)]
    sheet = prior_games + [
        make_sheet_game(str(i), *game) for i, game in enumerate(runs_and_lines)
    ]
    over_prob = 1 / (1 + np.exp(-1).item())
    brier = ((1 - over_prob) ** 2 + 2 * over_prob**2 + 0.25) / 4
    expected = (
        "Main",
        5,
        34 / 5,
        2.0,
        4,
        1,
        1,
        1,
        1,
        0.5,
        0.5,
        0.5,
        0.5,
        (over_prob + 1.5) / 4,
        brier,
        1.5 / 4,
    )
    assert_same_rows(
        run(estimates.baseline_pick_metrics, game_sheet=sheet).collect(), [expected]
    )
    matrix_df = run(estimates.baseline_confusion_matrix, game_sheet=sheet[:-2])
    assert_same_rows(
        matrix_df.collect(),
        [("Main", 2024, "Under", 0, 1), ("Main", 2024, "Over", 1, 1)],
    )
