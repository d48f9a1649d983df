"""Jobs that each run the game table pipeline up to one stage and write that stage's output."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from windrun.parallel import run_concurrently
from windrun.plans.inputs import (
    load_located_events,
    sheet_games,
    stored_events,
    load_games_with_weather,
)
from windrun.sources.output import JobOutput
from windrun.sources.partitioned import (
    DEFAULT_PERIOD,
    PartitionedTable,
    partition_by_period,
)
from windrun.sources.schemas import (
    EVENT_MASTER_SCHEMA,
    GAME_SHEET_SCHEMA,
    MATCH_COLUMNS,
    ODDS_COLUMNS,
    SETTLEMENT_COLUMNS,
    STADIUM_COLUMNS,
    WEATHER_COLUMNS,
)
from windrun.sources.tables import (
    fingerprint_tables,
    read_or_empty,
    read_table,
    read_tables,
)
from windrun.sources.versions import (
    get_latest_version,
    publish_table,
    read_published_table,
)
from windrun.stages import events, games, matching, odds, venues
from windrun.workspace import materialize

MASTER_TABLE_SCHEMA = {**EVENT_MASTER_SCHEMA, "found_on": "date"}
PRICED_SHEET_SCHEMA = {**GAME_SHEET_SCHEMA, **SETTLEMENT_COLUMNS, "backfill": "string"}
_WIND_COLUMNS = ("wind_category", "wind_vector")


def event_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_season: int = events.FIRST_SEASON,
    end_date: date = events.END_DATE,
    master_dir: str | None = None,
) -> DataFrame:
    """Backfill the event master table from the landed snapshots, day by day.

    For each league and UTC midnight, the latest snapshot supplies the events that start by the next
    midnight. A day whose snapshot failed adds no events. The first occurrence of each event is kept, so existing
    rows never change and reruns are idempotent. The run report counts the events outside the backfill window.

    The table is stored in `master_dir`, by default under the output directory. Its first version is seeded from
    `event_master` in `data_dir`, or starts empty if that table does not exist.
    """
    output = JobOutput(spark, output_dir, "event_backfill")
    path = master_dir or output.path("event_master")
    is_initial_load = get_latest_version(spark, path) is None
    existing = (
        read_or_empty(spark, data_dir, "event_master")
        if is_initial_load
        else read_published_table(spark, path, MASTER_TABLE_SCHEMA)
    )
    snapshots = read_table(spark, data_dir, "event_snapshots")
    merged = events.backfill_events(existing, snapshots, first_season, end_date)
    measured = output.measure(merged, unique_events="count(*)", **games.BACKFILL_COUNTS)
    _, out_of_range_count = run_concurrently(
        spark,
        lambda: publish_table(measured.select(*MASTER_TABLE_SCHEMA), path),
        events.find_out_of_range_events(snapshots, first_season, end_date).count,
    )
    output.report(events_outside_window=out_of_range_count)
    return read_published_table(spark, path, MASTER_TABLE_SCHEMA)


def match_events_to_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    nearest_start: bool = False,
) -> DataFrame:
    """Match each stored event to its scheduled game to add the scores and stadium.

    The join key is the UTC date and the two teams in either order. Scores are aligned to the event's home
    team. Writes `matched_games`, with complete rows under `sheet=Main` and the others under `sheet=Extras`.
    """
    output = JobOutput(spark, output_dir, "match_events_to_games")
    schedule = read_table(spark, data_dir, "schedule_games")
    matched = matching.match_games(
        stored_events(spark, data_dir), schedule, nearest_start=nearest_start
    )
    written = output.write(
        output.measure(matched, **games.MATCH_COUNTS), "matched_games", ["sheet"]
    )
    output.report()
    return written.select("event_id", "commence_time", *MATCH_COLUMNS, "sheet")


def locate_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify matched events into open-air, roofed and unusable segments.

    Weather affects roofed stadiums differently, so downstream stages run per segment. Returns one row per stored
    event, with its stadium's coordinates and bearing. Writes `located_games`, partitioned by segment.
    """
    output = JobOutput(spark, output_dir, "locate_games")
    located = load_located_events(spark, data_dir).drop("sheet", "era")
    written = output.write(
        output.measure(located, **games.SEGMENT_COUNTS), "located_games", ["segment"]
    )
    output.report()
    return written.select(
        "event_id",
        "commence_time",
        "game_pk",
        "total_runs",
        "stadium_id",
        *STADIUM_COLUMNS,
        "segment",
    )


def price_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    odds_cutoff: datetime = odds.ODDS_HISTORY_START,
) -> DataFrame:
    """Add the closing line and odds to each usable game, and settle the Over and Under bets.

    Uses the first two-sided quote in the last decimal-odds snapshot before the game starts. Writes `priced_games`,
    partitioned by segment and era. Games that predate the odds history are written to `era=old` without odds.
    """
    output = JobOutput(spark, output_dir, "price_games")
    usable = (
        load_located_events(spark, data_dir, games.Rules(odds_cutoff=odds_cutoff))
        .filter(venues.IS_USABLE)
        .drop("sheet")
    )
    # The odds lookup only needs each event's start time, so it can run in parallel with game matching.
    odds_era_events = odds.with_era(stored_events(spark, data_dir), odds_cutoff).filter(
        "era = 'new'"
    )
    closing_odds = odds.get_closing_odds(
        odds_era_events, read_table(spark, data_dir, "odds_snapshots")
    )
    count_exprs = {
        f"{state}_{segment}": f"count_if(segment = '{segment}' AND era = '{era}')"
        for segment in venues.SEGMENTS
        for state, era in (("processed", "new"), ("archived", "old"))
    }
    priced = output.measure(
        odds.attach_odds_and_settle(usable, closing_odds), **count_exprs
    )
    written = output.write(priced, "priced_games", ["segment", "era"])
    output.report()
    return written.select(
        "event_id", "segment", "era", "total_runs", *ODDS_COLUMNS, *SETTLEMENT_COLUMNS
    )


def add_game_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    circular_wind: bool = False,
    require_bearing: bool = False,
) -> DataFrame:
    """Enrich each usable game in the odds era with the weather during its first two and a half hours.

    Wind is also classified as headwind, tailwind or crosswind relative to the batter. Games without readings
    are kept with null weather columns. Writes `weather_games`, partitioned by segment.
    """
    output = JobOutput(spark, output_dir, "add_game_weather")
    measured = output.measure(
        load_games_with_weather(
            spark,
            data_dir,
            games.Rules(circular_wind=circular_wind, require_bearing=require_bearing),
        ),
        games="count(*)",
        missing_weather=games.ENRICHMENT_COUNTS["missing_weather"],
    )
    written = output.write(
        measured.drop("sheet", "era", "circular_dir"), "weather_games", ["segment"]
    )
    output.report()
    return written.select("event_id", "segment", *WEATHER_COLUMNS, *_WIND_COLUMNS)


def finalize_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the columns that reports and models need from the stored game sheet.

    Returns one row per game, with segment, differential, outcome, payouts on a stake of 100 and wind category. The
    sheet may be Parquet or CSV. Writes `final_games`, partitioned by segment.
    """
    output = JobOutput(spark, output_dir, "finalize_games")
    finalized = games.finalize_sheet(
        *read_tables(spark, data_dir, "game_sheet", "stadiums")
    )
    written = output.write(
        output.measure(finalized, **games.SEGMENT_COUNTS), "final_games", ["segment"]
    )
    output.report()
    return written.select(
        "event_id",
        "segment",
        "total_runs",
        "differential",
        *SETTLEMENT_COLUMNS,
        *_WIND_COLUMNS,
    )


def backfill_missing_odds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Retry the odds lookup for game sheet rows whose odds columns are all null.

    Rows with partial odds are left unchanged, since they may have been corrected manually. Writes `priced_sheet`, a
    copy of the sheet with each row's status in `backfill`. A new or changed sheet is copied in a single write that
    includes the retried rows. Otherwise, the retried rows are upserted into the existing copy, and only the period
    partitions with changed odds are rewritten.
    """
    output = JobOutput(spark, output_dir, "backfill_missing_odds")
    sheet = odds.mark_missing_odds(read_table(spark, data_dir, "game_sheet"))
    fingerprint = fingerprint_tables(spark, data_dir, ["game_sheet"])
    partitioning = partition_by_period("commence_time", period)
    table = PartitionedTable(
        spark,
        output.path("priced_sheet"),
        PRICED_SHEET_SCHEMA,
        ["event_id"],
        partitioning,
    )

    priced = odds.retry_missing_odds(
        sheet, read_table(spark, data_dir, "odds_snapshots")
    )
    count_exprs = {"lacked_odds": "count(*)", "filled": "count_if(backfill = 'filled')"}
    retried = materialize(
        output.measure(priced.select(*PRICED_SHEET_SCHEMA), **count_exprs), "retried"
    )
    if table.details.get("source") == fingerprint:
        table.upsert(retried.subtract(table.read().filter("backfill != 'kept'")))
    else:
        table.replace(
            sheet.filter("backfill = 'kept'")
            .select(*PRICED_SHEET_SCHEMA)
            .union(retried),
            source=fingerprint,
        )
    output.report()
    return table.read().select(
        "event_id", "backfill", *ODDS_COLUMNS, *SETTLEMENT_COLUMNS
    )


def enrichment_cap(
    spark: SparkSession, data_dir: str, *, cap: int = 10_000
) -> DataFrame:
    """Simulate limiting odds enrichment of the game sheet to `cap` games per segment.

    The earliest games get a queue position and keep their odds. Later games are kept with null odds.
    """
    capped = odds.cap_enrichment(sheet_games(spark, data_dir), cap)
    return capped.select("event_id", "segment", "within_cap", "queue_no", *ODDS_COLUMNS)
