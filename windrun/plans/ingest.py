"""Jobs that ingest landed feeds into typed tables.

The three `*_feed_ingest` jobs read JSON Lines from `landing_dir`. If it is not given, they first export
the feed stored in the data directory to JSON Lines.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from windrun.parallel import run_concurrently
from windrun.sources import landing
from windrun.sources.landing import LandedFeed
from windrun.sources.output import JobOutput
from windrun.sources.partitioned import (
    DEFAULT_PERIOD,
    PartitionedTable,
    partition_by_period,
)
from windrun.sources.schemas import WEATHER_COLUMNS
from windrun.sources.tables import read_table, read_tables
from windrun.stages import (
    boxscores,
    events,
    local_weather,
    odds,
    schedule,
    venues,
    weather,
)
from windrun.workspace import cached

READINGS_SCHEMA = {
    "stadium_id": "bigint",
    "reading_ts": "timestamp_ntz",
    "response_id": "bigint",
    **WEATHER_COLUMNS,
}


def event_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Flatten event responses into one typed row per list entry.

    Parses start times to UTC and normalizes team names for matching. Responses are deduplicated, and entries
    without an id are kept. Writes `event_entries`, and malformed lines to `event_entries_unreadable`.
    """
    output = JobOutput(spark, output_dir, "event_feed_ingest")
    feed = _load_landed_feed(output, data_dir, "event_snapshots", landing_dir)
    return _write_parsed(output, feed, events.typed_entries, "event_entries")


def odds_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Flatten odds responses into one row per outcome of a totals market.

    Rows keep their positions in the nested arrays, because feed order determines which quote is used.
    American prices are also converted to decimal odds. A response without totals produces one row with
    positions of -1, so that withdrawn markets can be detected. Writes `odds_outcomes`, and malformed lines
    to `odds_outcomes_unreadable`.
    """
    output = JobOutput(spark, output_dir, "odds_feed_ingest")
    feed = _load_landed_feed(output, data_dir, "odds_snapshots", landing_dir)
    return _write_parsed(output, feed, odds.outcomes_table, "odds_outcomes")


def schedule_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    seasons: Sequence[int] | None = None,
    stadium_ids: Sequence[int] | None = None,
    scored_only: bool = False,
) -> DataFrame:
    """Flatten schedule pages into one row per regular-season listing.

    `meeting_no` distinguishes the games of a double-header. Unplayed games are kept unless `scored_only` is set.
    Writes `schedule_results` partitioned by season, and malformed lines to `schedule_results_unreadable`.
    """
    output = JobOutput(spark, output_dir, "schedule_feed_ingest")
    feed = _load_landed_feed(output, data_dir, "schedule_games", landing_dir)

    def build_results(df: DataFrame) -> DataFrame:
        listings = schedule.filter_schedule(
            df, schedule.REGULAR_SEASON_GAME_TYPES, seasons, stadium_ids, scored_only
        )
        # Partition by a numeric copy of the season, because not every string round-trips through a partition path.
        return schedule.build_results_table(listings).selectExpr(
            "*", "try_cast(season AS smallint) AS season_year"
        )

    return _write_parsed(
        output, feed, build_results, "schedule_results", ["season_year"]
    ).drop("season_year")


def import_feed(
    spark: SparkSession, data_dir: str, *, feed: str, landing_dir: str
) -> DataFrame:
    """Append landed JSON Lines to a feed in the data directory, and return the malformed lines.

    Importing the same files twice is safe, because every job deduplicates responses.
    """
    if feed not in landing.LINE_FORMATS:
        raise ValueError(
            f"The feeds are {', '.join(landing.LINE_FORMATS)}, not {feed!r}."
        )
    landed = landing.read_landed(spark, feed, landing_dir)
    landed.rows.write.parquet(f"{data_dir}/{feed}.parquet", mode="append")
    return landed.unreadable


def boxscore_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw box scores into one row of batting, pitching and attendance stats per game.

    All values come from the game's latest valid response, so a later error page never overwrites valid stats.
    Writes `game_boxscores`, and each invalid response with its reason to `game_boxscores_quarantine`.
    """
    output = JobOutput(spark, output_dir, "boxscore_ingest")
    with cached(
        boxscores.parse_responses(read_table(spark, data_dir, "boxscores"))
    ) as parsed:
        games = boxscores.with_defaults(boxscores.get_latest_valid_responses(parsed))
        written = output.write(
            output.measure(games, games="count(*)"), "game_boxscores"
        )
        quarantined = output.measure(
            boxscores.get_invalid_responses(parsed), quarantined="count(*)"
        )
        output.write(quarantined, "game_boxscores_quarantine")
    output.report()
    return written


def weather_readings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Upsert weather readings into a table with one row per stadium and hour.

    Responses overlap and get revised; the entire row with the highest `response_id` is kept, regardless of
    load order. Responses are committed in `batches` id ranges, so an interruption loses at most one batch.
    Reports failed responses and unparseable hours.
    """
    output = JobOutput(spark, output_dir, "weather_readings_upsert")
    responses = read_table(spark, data_dir, "weather_hourly")
    table = readings_table(spark, output.folder, period)

    def upsert_batches() -> None:
        for batch in _split_by_id_range(responses, batches):
            upsert_readings(table, batch)

    _, error_counts = run_concurrently(
        spark, upsert_batches, weather.count_response_errors(responses).first
    )
    output.report(**error_counts.asDict())
    return table.read()


def readings_table(
    spark: SparkSession, output_dir: str, period: str = DEFAULT_PERIOD
) -> PartitionedTable:
    """Return the weather readings table, partitioned by the `period` of `reading_ts`."""
    path = f"{output_dir}/weather_readings"
    return PartitionedTable(
        spark,
        path,
        READINGS_SCHEMA,
        weather.READING_KEY,
        partition_by_period("reading_ts", period),
    )


def upsert_readings(table: PartitionedTable, responses: DataFrame) -> None:
    """Upsert readings from weather responses, keeping the highest `response_id` per key regardless of load order."""
    table.merge(
        weather.latest_readings(weather.parse_hourly_entries(responses)),
        ["response_id"],
    )


def local_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the metric, local-time weather feed to the main feed's units and time zone.

    One row per stadium and UTC timestamp, in Fahrenheit and mph, from the latest response that contains it.
    Responses without a UTC offset cannot be converted and are dropped.
    """
    return local_weather.get_local_readings(
        read_table(spark, data_dir, "weather_local")
    )


def game_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each listing's teams, status, linescore, weather and pitchers into one row.

    Missing fields get defaults only if their parent struct is present: a game without a linescore has
    null scores, not 0.
    """
    return schedule.extract_listing_details(
        read_table(spark, data_dir, "schedule_games")
    )


def venue_catalog(
    spark: SparkSession, data_dir: str, *, stadium_id: int | None = None
) -> DataFrame:
    """List the venue feed's entries, flagging those missing from the `stadiums` table.

    Games at such a venue have no bearing or roof data and are assigned to `Extras` until the venue is added.
    """
    feed, stadiums = read_tables(spark, data_dir, "venue_feed", "stadiums")
    if stadium_id is not None:
        feed = feed.filter(F.col("stadium_id") == stadium_id)
    return venues.catalog(feed, stadiums)


def venue_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the venues alphabetically, for looking up the stadium ids that other jobs take.

    One numbered row per feed entry, with placeholders for nulls and long names truncated for display.
    """
    return venues.build_venue_directory(read_table(spark, data_dir, "venue_feed"))


def _split_by_id_range(responses: DataFrame, count: int) -> list[DataFrame]:
    """Split the responses into at most `count` contiguous `response_id` ranges that cover every id."""
    min_id, max_id = responses.selectExpr(
        "min(response_id)", "max(response_id)"
    ).first()
    if min_id is None:
        return []
    range_size = (max_id - min_id) // count + 1
    id_ranges = [
        (start, min(start + range_size - 1, max_id))
        for start in range(min_id, max_id + 1, range_size)
    ]
    return [
        responses.filter(F.col("response_id").between(*bounds)) for bounds in id_ranges
    ]


def _load_landed_feed(
    output: JobOutput, data_dir: str, name: str, landing_dir: str | None
) -> LandedFeed:
    if landing_dir is None:
        landing_dir = output.path(f"landed/{name}")
        landing.write_landed(
            read_table(output.spark, data_dir, name), name, landing_dir
        )
    return landing.read_landed(output.spark, name, landing_dir)


def _write_parsed(
    output: JobOutput,
    feed: LandedFeed,
    transform: Callable[[DataFrame], DataFrame],
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Transform and write the feed's parsed rows, and write its malformed lines to a separate table.

    Malformed lines are counted during the first write, to avoid a second scan when there are none.
    """
    error_observation = Observation()
    observed_feed = replace(
        feed,
        parsed=feed.parsed.observe(error_observation, F.expr("count(line) AS lines")),
    )
    written = output.write(
        output.measure(transform(observed_feed.rows), rows="count(*)"),
        name,
        partition_by,
    )
    # Spark prunes empty subplans along with their observations, so check the row count first.
    all_parsed = output.report()["rows"] and not error_observation.get["lines"]
    malformed = feed.unreadable.limit(0) if all_parsed else feed.unreadable
    output.write(
        output.measure(malformed, unreadable_lines="count(*)"), f"{name}_unreadable"
    )
    output.report()
    return written
