"""Build the event master table, with one row per betting event, from league snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrun.functions.text import normalize_name
from windrun.functions.times import format_iso, parse_time_text
from windrun.operators.columns import repartition_for_fanout, union_all
from windrun.operators.dedupe import keep_earliest, keep_latest
from windrun.operators.ordering import (
    with_previous,
    with_range_blocks,
    with_running_total,
)
from windrun.sources.schemas import EVENT_MASTER_SCHEMA, EVENT_TEXT_COLUMNS

# Default backfill date range. Jobs report the events that fall outside it.
FIRST_SEASON = 2021
END_DATE = date(2025, 12, 31)


def parse_start_times(events: DataFrame) -> DataFrame:
    """Parse `commence_time` as a UTC timestamp. Unparseable values become null."""
    return events.withColumn("commence_time", parse_time_text("commence_time"))


def explode_snapshot_entries(snapshots: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode `event_list` into one row per entry, with `keep_columns`, `list_pos` and the raw event fields."""
    return snapshots.selectExpr(
        *keep_columns, "posexplode(event_list) AS (list_pos, entry)"
    ).selectExpr(
        *keep_columns,
        "list_pos",
        "entry.id AS event_id",
        *(f"entry.{name}" for name in EVENT_TEXT_COLUMNS),
    )


def typed_entries(snapshots: DataFrame) -> DataFrame:
    """Deduplicate responses and return their entries with parsed start times and normalised team names."""
    responses = snapshots.dropDuplicates(["response_id"])
    entries = parse_start_times(
        explode_snapshot_entries(responses, "response_id", "snapshot_ts")
    )
    return entries.select(
        "response_id",
        "list_pos",
        "snapshot_ts",
        "event_id",
        "sport_key",
        "sport_title",
        "home_team",
        "away_team",
        "commence_time",
        format_iso("commence_time").alias("commence_iso"),
        F.expr("CAST(commence_time AS date) AS start_date"),
        F.expr("year(commence_time) AS season"),
        normalize_name("home_team").alias("home_norm"),
        normalize_name("away_team").alias("away_norm"),
    )


def build_date_spine(
    leagues: DataFrame, first_season: int, end_date: date
) -> DataFrame:
    """Expand each row to one row per `utc_day` from 1 January of `first_season` through `end_date`."""
    lower_bound, upper_bound = _build_date_bounds(first_season, end_date)
    return repartition_for_fanout(leagues, *leagues.columns).selectExpr(
        "*", f"explode(sequence({lower_bound}, {upper_bound})) AS utc_day"
    )


def get_midnight_snapshots(
    snapshots: DataFrame, first_season: int, end_date: date
) -> DataFrame:
    """Return the latest snapshot per `league` as of each midnight, valid from `first_day` through `last_day`.

    A single row covers a snapshot's whole date range, which avoids duplicating its event list for each day.
    """
    lower_bound, upper_bound = _build_date_bounds(first_season, end_date)
    next_midnight = "date_add(CAST(snapshot_ts - INTERVAL 1 MICROSECOND AS date), 1)"
    dated_snapshots = snapshots.selectExpr(
        "sport_key AS league",
        f"greatest({lower_bound}, {next_midnight}) AS first_day",
        "response_id",
        "snapshot_ts",
        "event_list",
    ).filter(f"first_day <= {upper_bound}")
    join_keys = ["league", "first_day"]
    # The window runs over one narrow row per league and day, so the event lists stay distributed across days.
    next_day = F.lead("first_day").over(
        Window.partitionBy("league").orderBy("first_day")
    )
    last_day = F.coalesce(F.date_sub(next_day, 1), F.expr(upper_bound))
    date_ranges = (
        dated_snapshots.select(*join_keys).distinct().withColumn("last_day", last_day)
    )
    return keep_latest(dated_snapshots, join_keys, ["snapshot_ts", "response_id"]).join(
        date_ranges, join_keys
    )


def get_daily_events(midnight_snapshots: DataFrame) -> DataFrame:
    """Return, for each day (`found_on`), the entries in its midnight snapshot that start on that day."""
    entries = explode_snapshot_entries(
        midnight_snapshots, "league", "response_id", "first_day", "last_day"
    )
    # Both day boundaries are inclusive, so an event starting at midnight also belongs to the previous day.
    days = "sequence(CAST(start - INTERVAL 1 SECOND AS date), CAST(start AS date))"
    return (
        entries.filter("event_id IS NOT NULL")
        .withColumn("start", parse_time_text("commence_time"))
        .selectExpr("*", f"explode({days}) AS found_on")
        .filter("found_on BETWEEN first_day AND last_day")
        .select(*EVENT_MASTER_SCHEMA, "league", "found_on", "response_id", "list_pos")
    )


def backfill_events(
    master: DataFrame,
    snapshots: DataFrame,
    first_season: int = FIRST_SEASON,
    end_date: date = END_DATE,
) -> DataFrame:
    """Merge daily events into the master table. Existing rows take precedence, then the earliest occurrence.

    Adds `found_on` (null for existing rows) and `sightings` (the event's entry count across all days).
    """
    daily_events = get_daily_events(
        get_midnight_snapshots(snapshots, first_season, end_date)
    ).drop("league")
    merged = keep_earliest(
        union_all([master.select(*EVENT_MASTER_SCHEMA), daily_events]),
        ["event_id"],
        ["found_on", "response_id", "list_pos"],
        F.expr("count(found_on) AS sightings"),
    )
    return merged.select(*EVENT_MASTER_SCHEMA, "found_on", "sightings")


def find_out_of_range_events(
    snapshots: DataFrame, first_season: int, end_date: date
) -> DataFrame:
    """Return the IDs of events with an announced start time outside the backfill date range."""
    lower_bound, upper_bound = _build_date_bounds(first_season, end_date)
    time_range = f"CAST({lower_bound} AS timestamp_ntz) AND CAST(date_add({upper_bound}, 1) AS timestamp_ntz)"
    # Spark prunes nested fields through an explode only when a single field is used, so project these two first.
    start_times = snapshots.selectExpr(
        "inline(arrays_zip(event_list.id, event_list.commence_time)) AS (id, commence_time)"
    )
    out_of_range = parse_start_times(start_times).filter(
        f"commence_time NOT BETWEEN {time_range}"
    )
    return out_of_range.filter("id IS NOT NULL").selectExpr("id AS event_id").distinct()


def compute_daily_coverage(
    snapshots: DataFrame, first_season: int = FIRST_SEASON, end_date: date = END_DATE
) -> DataFrame:
    """Return the snapshot a backfill would use for each league and day, with its coverage status and event count."""
    midnight_snapshots = get_midnight_snapshots(snapshots, first_season, end_date)
    daily_snapshots = midnight_snapshots.selectExpr(
        "league",
        "explode(sequence(first_day, last_day)) AS utc_day",
        "response_id",
        "snapshot_ts",
        "event_list IS NULL AS failed",
    )
    event_counts = (
        get_daily_events(midnight_snapshots)
        .groupBy("league", F.expr("found_on AS utc_day"))
        .agg(F.expr("count(DISTINCT event_id) AS events"))
    )
    date_spine = build_date_spine(
        snapshots.selectExpr("sport_key AS league").distinct(), first_season, end_date
    )
    join_keys = ["league", "utc_day"]
    return date_spine.join(
        daily_snapshots.join(event_counts, join_keys, "left"), join_keys, "left"
    ).selectExpr(
        "league AS sport_key",
        "utc_day",
        "response_id",
        """CASE WHEN response_id IS NULL THEN 'none'
                WHEN snapshot_ts <= CAST(date_sub(utc_day, 1) AS timestamp_ntz) THEN 'stale'
                WHEN failed THEN 'failed'
                ELSE 'fresh' END AS coverage""",
        "coalesce(events, 0) AS events_in_window",
    )


def build_start_time_history(snapshots: DataFrame, master: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per event and run of consecutive snapshots with the same start time."""
    entries = (
        parse_start_times(
            explode_snapshot_entries(snapshots, "response_id", "snapshot_ts")
        )
        .filter("event_id IS NOT NULL AND commence_time IS NOT NULL")
        .selectExpr(
            "event_id",
            "snapshot_ts",
            "commence_time",
            "response_id",
            "-list_pos AS ahead",
        )
    )
    deduplicated = keep_latest(
        entries, ["event_id", "snapshot_ts"], ["response_id", "ahead"]
    )

    window_args = (["event_id"], "block", ["snapshot_ts"])
    with_blocks = with_range_blocks(deduplicated, "block", ["event_id", "snapshot_ts"])
    lagged = with_previous(
        with_blocks, "previous", F.col("commence_time"), *window_args
    )
    with_change_flag = lagged.selectExpr("*", "NOT commence_time <=> previous AS opens")
    versioned = with_running_total(
        with_change_flag, "version", F.expr("int(opens)"), *window_args
    )

    # Also assign each version's first entry to the previous version, where it sets `valid_to`.
    versions = "sequence(IF(opens AND version > 1, version - 1, version), version)"
    same_version_filter = "FILTER (WHERE version = version_no)"
    history = (
        versioned.selectExpr(
            "*", f"explode(CAST({versions} AS array<int>)) AS version_no"
        )
        .groupBy("event_id", "version_no")
        .agg(
            F.expr(f"min(commence_time) {same_version_filter} AS commence_time"),
            F.expr("min(snapshot_ts) AS valid_from"),
            F.expr("min(snapshot_ts) FILTER (WHERE version > version_no) AS valid_to"),
            F.expr(f"count(*) {same_version_filter} AS snapshots"),
        )
    )
    # Both join sides come directly from a shuffle, so AQE can split partitions skewed by events with many versions.
    master_starts = parse_start_times(master).selectExpr(
        "event_id", "commence_time", "true AS stored"
    )
    joined = history.join(master_starts, ["event_id", "commence_time"], "left")
    return joined.selectExpr(*history.columns, "stored IS NOT NULL AS matches_master")


def _build_date_bounds(first_season: int, end_date: date) -> tuple[str, str]:
    first_day = date(first_season, 1, 1)
    if end_date < first_day:
        raise ValueError(f"The end date {end_date} lies before season {first_season}.")
    return f"DATE '{first_day}'", f"DATE '{end_date}'"
