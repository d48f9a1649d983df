"""Streaming jobs for events, weather, box scores and games."""

from pyspark.sql import DataFrame, SparkSession

from windrun.operators.columns import ensure_columns, union_all
from windrun.operators.dedupe import keep_earliest
from windrun.operators.joins import lookup_join
from windrun.parallel import run_concurrently
from windrun.plans.picks import load_or_train_forests, score_slate
from windrun.reports.weather import summarize_by_wind, drop_pushes
from windrun.sources.output import JobOutput
from windrun.sources.partitioned import (
    DEFAULT_PERIOD,
    PartitionedTable,
    partition_by_id_range,
    partition_by_period,
)
from windrun.sources.schemas import (
    EVENT_MASTER_SCHEMA,
    WEATHER_COLUMNS,
    columns_of_type,
)
from windrun.sources.tables import fingerprint_tables, read_or_empty, read_table
from windrun.sources.versions import publish_table, read_published_table
from windrun.stages import boxscores, events, games, schedule, weather
from windrun.streaming.deliveries import (
    run_until_caught_up,
    for_each_batch,
    read_table_stream,
)
from windrun.workspace import cached, materialize

MIN_STATE_STORES = 4
# Sort columns that select an event's earliest version. Existing master rows have nulls here, so they sort first.
_FIRST_SEEN_COLUMNS = {
    "first_seen": "timestamp_ntz",
    "response_id": "bigint",
    "list_pos": "int",
}
GAME_WEATHER_SCHEMA = {"listing_id": "bigint", "readings": "int", **WEATHER_COLUMNS}
_SLOT_WEATHER_SCHEMA = {
    "stadium_id": "bigint",
    "start_hour": "timestamp_ntz",
    "readings": "int",
    **WEATHER_COLUMNS,
}
WIND_REPORT_SCHEMA = {
    "segment": "string",
    "season": "int",
    "wind_category": "string",
    "diff_count": "bigint",
    **columns_of_type("double", "diff_mean", "diff_std", "over_rate"),
}
_FINISHED_GAMES_SCHEMA = columns_of_type(
    "bigint", "listing_id", "game_pk", "stadium_id"
)
_BOX_SCORE_TOTALS_SCHEMA = {
    **columns_of_type("bigint", "game_pk", "response_id"),
    **columns_of_type("int", "total_runs", "total_home_runs", "attendance"),
}


def stream_event_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Merge events into the master table as their snapshots arrive.

    `live_events` is seeded from the stored master, whose rows are never updated. Every other event keeps
    the values from its earliest snapshot, even if snapshots arrive out of order.
    """
    output = JobOutput(spark, output_dir, "stream_event_master")
    schema = {**EVENT_MASTER_SCHEMA, **_FIRST_SEEN_COLUMNS}
    keys = ["event_id"]
    order_by = list(_FIRST_SEEN_COLUMNS)
    master = PartitionedTable(
        spark,
        output.path("live_events"),
        schema,
        keys,
        partition_by_period("first_seen", period),
    )
    if not master.exists:
        master.replace(
            ensure_columns(read_or_empty(spark, data_dir, "event_master"), schema)
        )

    snapshots = read_table_stream(output, data_dir, "event_snapshots")
    with_first_seen = snapshots.withColumnRenamed("snapshot_ts", "first_seen")
    entries = events.explode_snapshot_entries(
        with_first_seen, "first_seen", "response_id"
    ).filter("event_id IS NOT NULL")
    for_each_batch(
        entries,
        output,
        lambda batch: master.merge(
            keep_earliest(batch, keys, order_by), order_by, earliest=True
        ),
    )
    return master.read().select(*EVENT_MASTER_SCHEMA, "first_seen")


def stream_game_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Update each listing's weighted mean weather as responses and revisions arrive.

    Each batch upserts only the affected listings into `live_game_weather`. State holds three readings per
    stadium and hour, so it is bounded by the date range. All hours are retained, even those no listing needs
    yet, so a listing added to the schedule later is fully backfilled on the next run.
    """
    output = JobOutput(spark, output_dir, "stream_game_weather")
    partitioning = partition_by_period("start_hour", period)
    schema = {**GAME_WEATHER_SCHEMA, "start_hour": "timestamp_ntz"}
    table = PartitionedTable(
        spark, output.path("live_game_weather"), schema, ["listing_id"], partitioning
    )
    slots = PartitionedTable(
        spark,
        output.path("slot_weather"),
        _SLOT_WEATHER_SCHEMA,
        weather.SLOT_KEY,
        partitioning,
    )
    starts = schedule.get_listing_starts(read_table(spark, data_dir, "schedule_games"))
    listings = materialize(
        weather.with_start_hour(starts, "game_date").drop("game_date"), "listings"
    )
    schedule_fingerprint = fingerprint_tables(spark, data_dir, ["schedule_games"])
    if slots.exists and table.details.get("listed") != schedule_fingerprint:
        missing_weather = listings.join(table.read(), "listing_id", "left_anti")
        table.upsert(
            lookup_join(
                missing_weather,
                slots.read_beside(missing_weather),
                weather.SLOT_KEY,
                "inner",
            ),
            listed=schedule_fingerprint,
        )

    def process_batch(batch: DataFrame) -> None:
        changed_slots = materialize(batch, "changed-slots")
        run_concurrently(
            spark,
            lambda: slots.upsert(changed_slots),
            lambda: table.upsert(
                lookup_join(listings, changed_slots, weather.SLOT_KEY, "inner"),
                listed=schedule_fingerprint,
            ),
        )

    slot_means = weather.slot_weather(
        weather.parse_hourly_entries(
            read_table_stream(output, data_dir, "weather_hourly")
        )
    )
    for_each_batch(
        slot_means,
        output,
        process_batch,
        "update",
        max(spark.sparkContext.defaultParallelism, MIN_STATE_STORES),
    )
    return table.read().select(*GAME_WEATHER_SCHEMA)


def stream_wind_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the per-season `summarize_by_wind` report as `live_wind_report` after each batch of games."""
    output = JobOutput(spark, output_dir, "stream_wind_report")
    path = output.path("live_wind_report")
    sheet = read_table_stream(output, data_dir, "game_sheet")
    non_push_games = drop_pushes(
        games.get_usable_games(sheet, read_table(spark, data_dir, "stadiums"))
    )
    report = summarize_by_wind(
        non_push_games.selectExpr("*", "year(commence_time) AS season"), "season"
    )
    for_each_batch(
        report,
        output,
        lambda batch: publish_table(batch, path),
        "complete",
        MIN_STATE_STORES,
    )
    return read_published_table(spark, path, WIND_REPORT_SCHEMA)


def stream_final_boxscores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join finished listings to their box-score totals, regardless of arrival order.

    Either side may arrive arbitrarily late, so both are buffered in tables instead of a stream-stream join.
    Results are written to `live_final_games` and invalid responses to `live_boxscores_quarantine`.
    """
    output = JobOutput(spark, output_dir, "stream_final_boxscores")
    game_partitioning = partition_by_id_range("game_pk")
    response_partitioning = partition_by_id_range("response_id")
    final_games = PartitionedTable(
        spark,
        output.path("live_final_games"),
        _FINISHED_GAMES_SCHEMA | _BOX_SCORE_TOTALS_SCHEMA,
        ["listing_id"],
        game_partitioning,
    )
    scores = PartitionedTable(
        spark,
        output.path("live_boxscores"),
        _BOX_SCORE_TOTALS_SCHEMA,
        ["game_pk"],
        game_partitioning,
    )
    quarantine = PartitionedTable(
        spark,
        output.path("live_boxscores_quarantine"),
        boxscores.QUARANTINE_SCHEMA,
        ["response_id"],
        response_partitioning,
    )

    def process_batch(batch: DataFrame) -> None:
        with cached(batch):
            responses = batch.filter("listing_id IS NULL").drop(
                "listing_id", "stadium_id"
            )
            run_concurrently(
                spark,
                lambda: scores.merge(
                    boxscores.get_latest_valid_responses(responses), ["response_id"]
                ),
                lambda: quarantine.upsert(boxscores.get_invalid_responses(responses)),
            )
            batch_game_ids = batch.select("game_pk").distinct()
            existing_listings = lookup_join(
                final_games.read_beside(batch_game_ids).select(*_FINISHED_GAMES_SCHEMA),
                batch_game_ids,
                ["game_pk"],
                "left_semi",
            )
            incoming_listings = batch.filter("listing_id IS NOT NULL").select(
                *_FINISHED_GAMES_SCHEMA
            )
            affected_listings = union_all(
                [existing_listings, incoming_listings]
            ).distinct()
            final_games.upsert(
                lookup_join(
                    affected_listings, scores.read_beside(batch_game_ids), ["game_pk"]
                )
            )

    listings = schedule.flatten_listings(
        read_table_stream(output, data_dir, "schedule_games")
    )
    finished_listings = listings.filter("status_code = 'F'").select(
        *_FINISHED_GAMES_SCHEMA
    )
    totals = _parse_box_score_totals(read_table_stream(output, data_dir, "boxscores"))
    for_each_batch(union_all([finished_listings, totals]), output, process_batch)
    return final_games.read()


def stream_score_upcoming(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Append a pick for each upcoming game to `picks` as slates arrive.

    The forest models are loaded from `model_dir` (default: the output directory) before the stream starts,
    or trained if no saved models exist there.
    """
    output = JobOutput(spark, output_dir, "stream_score_upcoming")
    forests = load_or_train_forests(spark, data_dir, model_dir or output.folder)
    picks = score_slate(
        read_table_stream(output, data_dir, "upcoming_games"), data_dir, forests
    )
    # The file sink records each batch's files in its commit log, which gives exactly-once appends.
    run_until_caught_up(
        picks.writeStream.format("parquet").option("path", output.path("picks")), output
    )
    return spark.read.schema(picks.schema).parquet(output.path("picks"))


def _parse_box_score_totals(responses: DataFrame) -> DataFrame:
    count_columns = ["away_runs", "home_runs", "away_home_runs", "home_home_runs"]
    parsed = boxscores.with_defaults(
        boxscores.parse_responses(responses, [*count_columns, "attendance"])
    )
    return parsed.selectExpr(
        f"* EXCEPT ({', '.join(count_columns)})",
        "away_runs + home_runs AS total_runs",
        "away_home_runs + home_home_runs AS total_home_runs",
    )
