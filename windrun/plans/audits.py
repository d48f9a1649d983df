"""Data quality jobs that detect coverage gaps, inconsistencies and duplicates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from windrun.models.features import RUNS_TEST_FRACTION
from windrun.operators import duplicates
from windrun.operators.splits import random_split
from windrun.plans.inputs import sheet_games, stored_events
from windrun.reports import quality
from windrun.sources import files
from windrun.sources.output import JobOutput
from windrun.sources.schemas import WEATHER_COLUMNS
from windrun.sources.tables import read_table, read_tables
from windrun.stages import events, matching, venues
from windrun.workspace import materialize

# Source columns for a game's model features.
COMPARED_COLUMNS = ("stadium_id", "month", "weekday", *WEATHER_COLUMNS, "differential")


def snapshot_day_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    first_season: int = events.FIRST_SEASON,
    end_date: date = events.END_DATE,
) -> DataFrame:
    """Find the days on which the event backfill lacks a fresh, successful snapshot.

    Returns one row per league and day with the status of the latest snapshot as of midnight: `fresh`,
    `stale` (at least a day old), `failed` or `none`.
    """
    return events.compute_daily_coverage(
        read_table(spark, data_dir, "event_snapshots"), first_season, end_date
    )


def event_start_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track reschedules, which the event master omits because it keeps only each event's first version.

    Returns one row per event and run of consecutive snapshots with the same start time, flagging whether
    that time matches the master.
    """
    return events.build_start_time_history(
        *read_tables(spark, data_dir, "event_snapshots", "event_master")
    )


def match_nearest_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that feed-order matching assigns to the wrong game of a doubleheader.

    Returns one row per stored event with the candidate closest in start time, flagging whether it differs
    from the first listed candidate.
    """
    schedule = read_table(spark, data_dir, "schedule_games")
    return matching.compare_with_nearest(stored_events(spark, data_dir), schedule)


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile scores across sources before they are used to settle bets.

    Returns one row per finished listing with its schedule, linescore and box score runs, and a `finding`:
    `agreed`, `incomplete` or `mismatch`.
    """
    return quality.reconcile_scores(
        *read_tables(spark, data_dir, "schedule_games", "boxscores")
    )


def empty_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are entirely null or constant for a stadium.

    Returns non-null and distinct counts per stadium for each odds, weather and bearing column of the
    game sheet.
    """
    return quality.profile_column_completeness(
        venues.locate(*read_tables(spark, data_dir, "game_sheet", "stadiums"))
    )


def duplicate_group_audit(
    spark: SparkSession, data_dir: str, *, compared: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Find duplicate games in the runs model's input.

    Returns one row per group of rows with identical `compared` values. `leaks` flags groups that span train
    and test, which understates the test error. Unlike the pairwise audit, the output grows linearly with the
    number of games.
    """
    groups = duplicates.summarize_duplicate_groups(
        _load_model_rows(spark, data_dir, compared),
        "event_id",
        compared,
        same_game="min(game_pk) = max(game_pk)",
        train_rows="count_if(split = 'train')",
        test_rows="count_if(split = 'test')",
    )
    return groups.drop(*compared).selectExpr(
        "*", "train_rows > 0 AND test_rows > 0 AS leaks"
    )


def duplicate_group_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    compared: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """List the games in each `duplicate_group_audit` group so that duplicates can be traced and removed.

    Returns one row per member with its group, member number and split. Filter on `member_no = 1` to
    deduplicate. Writes `duplicate_members`.
    """
    output = JobOutput(spark, output_dir, "duplicate_group_members")
    members = duplicates.number_members(
        _materialize_duplicate_rows(output, data_dir, compared), "event_id"
    )
    output.report()
    columns = ("event_id", "group_id", "group_size", "member_no", "game_pk", "split")
    return output.write(members.select(*columns), "duplicate_members")


def duplicate_members_side_by_side(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    compared: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Show each duplicate's values alongside those of the first game in its group.

    Returns one row per duplicate and compared column, so the output grows linearly with the number of games.
    The `compared` columns must be numeric. Writes `duplicate_member_values`.
    """
    output = JobOutput(spark, output_dir, "duplicate_members_side_by_side")
    pairs = duplicates.pair_with_first(
        _materialize_duplicate_rows(output, data_dir, compared), "event_id"
    )
    unpivoted_pairs = duplicates.unpivot_pairs(pairs, compared).selectExpr(
        "a.group_id",
        "b.event_id",
        "feature_no",
        "feature",
        "value_a AS value_first",
        "value_b AS value_member",
    )
    output.report()
    return output.write(unpivoted_pairs, "duplicate_member_values")


def duplicate_row_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    compared: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """List every pair of games with identical `compared` values, along with their splits.

    A group of k duplicates produces k(k-1)/2 rows, so prefer `duplicate_group_members`. Writes
    `duplicate_pairs` if any pairs are found; otherwise empties the table if a previous run wrote it.
    """
    output = JobOutput(spark, output_dir, "duplicate_row_audit")
    members = _materialize_duplicate_rows(output, data_dir, compared)
    pairs = duplicates.enumerate_pairs(members, "event_id").selectExpr(
        "a.event_id AS event_id_a",
        "b.event_id AS event_id_b",
        "pair_no",
        "a.group_size",
        "a.game_pk = b.game_pk AS same_game",
        "a.split AS split_a",
        "b.split AS split_b",
    )
    if output.report()["pairs"] or files.exists(spark, output.path("duplicate_pairs")):
        return output.write(pairs, "duplicate_pairs")
    return pairs


def duplicate_pairs_side_by_side(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    compared: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Show the matching values of each duplicate pair side by side.

    Returns one row per pair and compared column. The `compared` columns must be numeric. Writes
    `duplicate_pair_values`.
    """
    output = JobOutput(spark, output_dir, "duplicate_pairs_side_by_side")
    pairs = duplicates.enumerate_pairs(
        _materialize_duplicate_rows(output, data_dir, compared), "event_id"
    )
    unpivoted_pairs = duplicates.unpivot_pairs(pairs, compared).selectExpr(
        "a.event_id AS event_id_a",
        "b.event_id AS event_id_b",
        "* EXCEPT (a, b, pair_no)",
    )
    output.report()
    return output.write(unpivoted_pairs, "duplicate_pair_values")


def _load_model_rows(
    spark: SparkSession, data_dir: str, compared: Sequence[str]
) -> DataFrame:
    games = random_split(sheet_games(spark, data_dir), "event_id", RUNS_TEST_FRACTION)
    games_with_date_parts = games.selectExpr(
        "*", "month(commence_time) AS month", "weekday(commence_time) AS weekday"
    )
    return games_with_date_parts.select(
        *dict.fromkeys(["event_id", "game_pk", "split", *compared])
    )


def _materialize_duplicate_rows(
    output: JobOutput, data_dir: str, compared: Sequence[str]
) -> DataFrame:
    model_rows = _load_model_rows(output.spark, data_dir, compared)
    members = duplicates.find_duplicate_rows(model_rows, "event_id", compared)
    metric_exprs = {
        "duplicate_rows": "count(*)",
        "pairs": "coalesce(sum(group_size - 1) div 2, 0)",
    }
    return materialize(output.measure(members, **metric_exprs), "duplicate-rows")
