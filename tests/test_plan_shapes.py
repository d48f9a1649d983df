"""Properties of the physical plans that decide whether the jobs hold up on large tables."""

import re

import pytest

from tests.tables import make_box_score_body, boxscore, listing, write_tables
from windrun.models import layout
from windrun.models.encoding import Encoding
from windrun.plans import (
    audits,
    ingest,
    inputs,
    listings,
    markets,
    repairs,
    runs,
    seasons,
    steps,
    weather,
)
from windrun.plans.feeds import Feeds
from windrun.sources.tables import read_table
from windrun.stages import boxscores, events

LAZY_JOBS = [
    audits.event_start_history,
    audits.match_nearest_start,
    audits.snapshot_day_coverage,
    ingest.venue_directory,
    listings.band_weather,
    listings.weather_refetch_ranges,
    markets.bookmaker_scorecard,
    markets.closing_consensus,
    markets.line_movement,
    repairs.stadium_bearing_audit,
    runs.pregame_form_features,
    seasons.season_summary,
    seasons.team_season_totals,
    steps.enrichment_cap,
    weather.correlation_matrix,
    weather.stats_by_temp_quartile,
]


@pytest.fixture
def plan_of(capsys, configure):
    """The plan that a table gets when it is too large for Spark to broadcast anything unasked."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )

    def explain(table):
        table.explain()
        return capsys.readouterr().out

    return explain


def whole_chain(spark, data_dir):
    feeds = Feeds.read(spark, data_dir, events.FIRST_SEASON, events.END_DATE)
    return feeds.enrich(feeds.locate(events.parse_start_times(feeds.merged_master())))


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize("job", [*LAZY_JOBS, whole_chain], ids=lambda job: job.__name__)
def test_no_plan_pairs_all_rows_funnels_them_into_one_task_or_leaves_the_jvm(
    spark, small_dir, plan_of, job
):
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|EvalPython",
        plan_of(job(spark, small_dir)),
    )


def test_a_report_reads_only_its_columns_and_shuffles_once(spark, small_dir, plan_of):
    plan = plan_of(weather.stats_by_precip(spark, small_dir))
    (scan,) = find_table_scans(plan, "game_sheet")
    columns = re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])
    assert columns == [
        "home_score",
        "away_score",
        "stadium_id",
        "total_line",
        "precipitation",
    ]
    assert plan.count("Exchange hashpartitioning") == 1


def test_matching_reads_only_the_events_seasons(spark, small_dir, plan_of):
    (scan,) = find_table_scans(
        plan_of(inputs.load_located_events(spark, small_dir)), "schedule_games"
    )
    assert (
        "In(season" in scan
        and "EqualTo(game_type,R)" in scan
        and "linescore" not in scan
    )


def test_bookmaker_lists_are_read_once_and_the_join_to_events_is_salted(
    spark, small_dir, plan_of
):
    plan = plan_of(markets.closing_consensus(spark, small_dir))
    assert (
        sum("bookmakers" in scan for scan in find_table_scans(plan, "odds_snapshots"))
        == 1
    )
    assert re.search(r"Exchange hashpartitioning\(event_id#\d+, _salt", plan)


def test_box_scores_are_parsed_once(spark, small_dir, plan_of):
    assert (
        plan_of(audits.score_reconciliation(spark, small_dir)).count("from_json(") == 1
    )


@pytest.mark.parametrize(
    "job, table, lists",
    [
        (markets.line_movement, "odds_snapshots", "bookmakers"),
        (audits.event_start_history, "event_snapshots", "event_list"),
    ],
)
def test_a_feeds_lists_are_scanned_once(spark, small_dir, plan_of, job, table, lists):
    assert (
        sum(
            lists in scan
            for scan in find_table_scans(plan_of(job(spark, small_dir)), table)
        )
        == 1
    )


def test_an_export_of_one_stadium_parses_only_its_own_box_scores(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        venue_feed=[{"entry_id": park, "stadium_id": park} for park in (1, 2)],
        schedule_games=[listing(park, "2024", stadium_id=park) for park in (1, 2)],
        boxscores=[
            boxscore(park, 100 + park, make_box_score_body(5, 3)) for park in (1, 2)
        ],
    )
    parse, parsed = boxscores.parse_responses, []
    monkeypatch.setattr(
        boxscores,
        "parse_responses",
        lambda responses, *rest: parsed.append(responses) or parse(responses, *rest),
    )
    seasons.venue_season_export(spark, data_dir, stadium_id=2)
    assert [row.game_pk for responses in parsed for row in responses.collect()] == [102]


@pytest.mark.parametrize(
    "job",
    [runs.regression_feature_split, runs.normalized_game_table],
    ids=lambda job: job.__name__,
)
def test_a_feature_job_reads_the_sheet_at_most_four_times(
    spark, medium_dir, monkeypatch, job
):
    games = inputs.sheet_games(spark, medium_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        runs, "sheet_games", lambda *_arguments: games.mapInArrow(counted, games.schema)
    )
    job(spark, medium_dir).collect()
    assert 0 < rows_read.value <= 4 * games.count()


def test_training_tasks_have_a_ceiling_of_rows():
    assert all(
        rows / layout.count_training_tasks(rows) <= layout.MAX_ROWS_PER_TASK
        for rows in (0, 10**5, 10**8, 10**11)
    )


def test_the_second_pass_reads_its_table_in_one_plain_scan(spark, small_dir, plan_of):
    plan = plan_of(steps.backfill_missing_odds(spark, small_dir))
    assert plan.count("FileScan") == 1 and not re.search(
        "Exchange|Union|Join|Filter ", plan
    )


def test_events_outside_the_window_are_found_from_two_fields_of_the_lists(
    spark, small_dir, plan_of
):
    outside = events.find_out_of_range_events(
        read_table(spark, small_dir, "event_snapshots"), 2022, events.END_DATE
    )
    (scan,) = find_table_scans(plan_of(outside), "event_snapshots")
    assert re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]) == [
        "event_list",
        "id",
        "commence_time",
    ]


def test_the_plans_of_an_encoding_do_not_grow_with_its_levels(
    spark, plan_of, configure
):
    configure({"spark.sql.debug.maxToStringFields": "100000"})
    rows = spark.range(3).selectExpr("1D AS value", "string(id * 1500) AS book")
    few, many = (
        Encoding({"value": 0.0}, {"book": list(map(str, range(levels)))})
        for levels in (2, 2000)
    )
    for step in (Encoding.apply, Encoding.vectorize):
        assert len(plan_of(step(many, rows))) < len(plan_of(step(few, rows))) + 100
    assert [row.indicators for row in many.apply(rows).collect()] == [
        ["book_0"],
        ["book_1500"],
        [],
    ]
