"""Streaming jobs that process odds snapshots."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.functions.times import time_literal
from windrun.operators.bounded import is_small
from windrun.operators.dedupe import keep_latest
from windrun.operators.joins import lookup_join
from windrun.plans.inputs import stored_events
from windrun.reports import markets
from windrun.reports.markets import SNAPSHOT_KEY
from windrun.sources.output import JobOutput
from windrun.sources.partitioned import (
    DEFAULT_PERIOD,
    PartitionedTable,
    partition_by_period,
)
from windrun.sources.schemas import ODDS_COLUMNS, columns_of_type
from windrun.stages.odds import get_closing_odds
from windrun.streaming.deliveries import for_each_batch, read_table_stream
from windrun.workspace import materialize

LOOKBACK = timedelta(days=1)

_SNAPSHOT_KEY_COLUMNS = {"event_id": "string", "snapshot_ts": "timestamp_ntz"}
_WINDOW_KEY_COLUMNS = {"event_id": "string", "window_start": "timestamp_ntz"}
_LINES_SCHEMA = {
    **_SNAPSHOT_KEY_COLUMNS,
    "response_id": "bigint",
    "total_line": "double",
}
CLOSING_ODDS_SCHEMA = {
    "event_id": "string",
    "response_id": "bigint",
    **_SNAPSHOT_KEY_COLUMNS,
    **ODDS_COLUMNS,
}
LINE_WINDOWS_SCHEMA = {
    **_WINDOW_KEY_COLUMNS,
    "snapshots": "bigint",
    **columns_of_type(
        "double", "open_line", "close_line", "low_line", "high_line", "mean_line"
    ),
}
LINE_ALERTS_SCHEMA = {
    **_SNAPSHOT_KEY_COLUMNS,
    "previous_ts": "timestamp_ntz",
    **columns_of_type("double", "previous_line", "total_line", "line_change"),
}


def stream_closing_odds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Maintain the latest quote before each stored event's start time in `live_closing_odds`.

    Each micro-batch rewrites only the partitions containing its new closing odds or the rows they replace.
    The latest snapshot takes precedence regardless of arrival order, even if it has no quote.
    """
    output = JobOutput(spark, output_dir, "stream_closing_odds")
    order_columns = ["snapshot_ts", "response_id"]
    partitioning = partition_by_period("snapshot_ts", period)
    table = PartitionedTable(
        spark,
        output.path("live_closing_odds"),
        CLOSING_ODDS_SCHEMA,
        ["event_id"],
        partitioning,
    )
    events_df = stored_events(spark, data_dir)
    odds_stream = read_table_stream(output, data_dir, "odds_snapshots")
    for_each_batch(
        odds_stream,
        output,
        lambda batch_df: table.merge(
            get_closing_odds(events_df, batch_df), order_columns
        ),
    )
    return table.read()


def stream_line_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Maintain each event's hourly open, close, low, high and mean line in `live_line_windows`.

    Individual lines are also stored so that each micro-batch can re-aggregate only the affected windows.
    This includes late-arriving snapshots and avoids double-counting duplicates.
    """
    output = JobOutput(spark, output_dir, "stream_line_windows")
    line_key = [*_WINDOW_KEY_COLUMNS, "response_id"]
    partitioning = partition_by_period("window_start", period)
    lines_table = PartitionedTable(
        spark,
        output.path("window_lines"),
        _LINES_SCHEMA | _WINDOW_KEY_COLUMNS,
        line_key,
        partitioning,
    )
    windows_table = PartitionedTable(
        spark,
        output.path("live_line_windows"),
        LINE_WINDOWS_SCHEMA,
        list(_WINDOW_KEY_COLUMNS),
        partitioning,
    )

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = materialize(
            batch_df.filter("total_line IS NOT NULL").distinct(), "arrived-lines"
        )
        lines_table.upsert(incoming_df)
        affected_windows_df = incoming_df.select(*_WINDOW_KEY_COLUMNS).distinct()
        windows_table.upsert(
            markets.aggregate_hourly_lines(
                lookup_join(
                    lines_table.read_beside(incoming_df),
                    affected_windows_df,
                    _WINDOW_KEY_COLUMNS,
                    "left_semi",
                )
            )
        )

    lines_stream = markets.extract_snapshot_lines(
        read_table_stream(output, data_dir, "odds_snapshots")
    )
    for_each_batch(markets.with_window_start(lines_stream), output, process_batch)
    return windows_table.read()


def stream_line_moves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    runs: float = markets.ALERT_THRESHOLD_RUNS,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Maintain an alert in `live_line_alerts` for each line move of at least `runs`.

    A late-arriving snapshot can fall between two others or replace one. Each event's alerts are therefore
    recomputed from its earliest new snapshot onward, and stale alerts are deleted.
    """
    output = JobOutput(spark, output_dir, "stream_line_moves")
    partitioning = partition_by_period("snapshot_ts", period)
    lines_table = PartitionedTable(
        spark, output.path("snapshot_lines"), _LINES_SCHEMA, SNAPSHOT_KEY, partitioning
    )
    alerts_table = PartitionedTable(
        spark,
        output.path("live_line_alerts"),
        LINE_ALERTS_SCHEMA,
        SNAPSHOT_KEY,
        partitioning,
    )

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = materialize(
            keep_latest(batch_df, SNAPSHOT_KEY, ["response_id"]), "arrived-lines"
        )
        (earliest,) = incoming_df.selectExpr("min(snapshot_ts)").first()
        if earliest is None:
            return
        lines_table.merge(incoming_df, ["response_id"])
        affected_events_df = incoming_df.groupBy("event_id").agg(
            F.expr("min(snapshot_ts) AS since")
        )
        # Only the latest line before `since` is needed, as the previous value for the first new line.
        dedupe_key_expr = "IF(snapshot_ts >= since, snapshot_ts, NULL) AS place"
        history_df = _get_line_history(
            lines_table, affected_events_df, earliest
        ).selectExpr("*", dedupe_key_expr)
        recomputed_alerts_df = markets.detect_line_jumps(
            keep_latest(history_df, ["event_id", "place"], ["snapshot_ts"]), runs
        )

        alert_expr = "struct(previous_ts, previous_line, total_line)"
        stored_alerts_df = lookup_join(
            alerts_table.read_since(earliest), affected_events_df, ["event_id"], "inner"
        )
        affected_alerts_df = stored_alerts_df.filter("snapshot_ts >= since").selectExpr(
            *SNAPSHOT_KEY, f"{alert_expr} AS raised"
        )
        corrections_df = materialize(
            recomputed_alerts_df.join(affected_alerts_df, SNAPSHOT_KEY, "full").filter(
                f"NOT {alert_expr} <=> raised"
            ),
            "corrections",
        )
        alerts_table.upsert(
            corrections_df.filter("total_line IS NOT NULL"),
            removed=corrections_df.filter("total_line IS NULL"),
        )

    lines_stream = markets.extract_snapshot_lines(
        read_table_stream(output, data_dir, "odds_snapshots")
    )
    for_each_batch(lines_stream, output, process_batch)
    return alerts_table.read()


def _get_line_history(
    lines_table: PartitionedTable, affected_events_df: DataFrame, earliest: datetime
) -> DataFrame:
    """Return the affected events' lines, including at least one before `since` if any exists.

    For frequently polled events, that line is within the lookback window, which avoids reshuffling their full history.
    """

    def join_lines_to_events(lines_df: DataFrame, events_df: DataFrame) -> DataFrame:
        return lookup_join(
            lines_df.filter("total_line IS NOT NULL"), events_df, ["event_id"], "inner"
        )

    all_lines_df = lines_table.read()
    lookback_start = earliest - LOOKBACK
    if is_small(all_lines_df):
        return join_lines_to_events(all_lines_df, affected_events_df)
    recent_lines_df = join_lines_to_events(
        lines_table.read_since(lookback_start), affected_events_df
    )
    events_with_prior_line_df = (
        recent_lines_df.filter("snapshot_ts < since").select("event_id").distinct()
    )
    older_lines_df = all_lines_df.filter(
        f"snapshot_ts < {time_literal(lookback_start)}"
    )
    return recent_lines_df.unionByName(
        join_lines_to_events(
            older_lines_df,
            affected_events_df.join(events_with_prior_line_df, "event_id", "left_anti"),
        )
    )
