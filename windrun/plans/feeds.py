"""Load and validate the six source tables used to build the game table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from windrun.parallel import map_concurrently, run_concurrently
from windrun.sources.output import JobOutput
from windrun.sources.tables import read_or_empty, read_table, require_columns
from windrun.stages import events, games, weather
from windrun.workspace import materialize

FEED_TABLES = (
    "event_snapshots",
    "event_master",
    "schedule_games",
    "stadiums",
    "odds_snapshots",
    "weather_hourly",
)


@dataclass(frozen=True)
class Feeds:
    """Source DataFrames, backfill date range and rules for building the game table."""

    event_snapshots: DataFrame
    event_master: DataFrame
    schedule_games: DataFrame
    stadiums: DataFrame
    odds_snapshots: DataFrame
    weather_hourly: DataFrame
    first_season: int
    end_date: date
    rules: games.Rules

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        first_season: int,
        end_date: date,
        rules: games.Rules = games.Rules(),
    ) -> "Feeds":
        """Read all feeds, raising if a required column is missing. Only the `event_master` table is optional."""

        def read_feed(table_name: str) -> DataFrame:
            require_columns(spark, data_dir, table_name)
            return (read_or_empty if table_name == "event_master" else read_table)(
                spark, data_dir, table_name
            )

        tables = map_concurrently(spark, read_feed, FEED_TABLES)
        return cls(**tables, first_season=first_season, end_date=end_date, rules=rules)

    def run_and_report(
        self, output: JobOutput, job_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Run `job_fn` and report its metrics along with the number of events outside the backfill range."""
        result, out_of_range_count = run_concurrently(
            output.spark, job_fn, self.count_outside
        )
        output.report(events_outside_window=out_of_range_count)
        return result

    def count_outside(self) -> int:
        """Count the events outside the backfill date range."""
        return events.find_out_of_range_events(
            self.event_snapshots, self.first_season, self.end_date
        ).count()

    def merged_master(self) -> DataFrame:
        """Return the stored event master with the snapshot events merged in."""
        return events.backfill_events(
            self.event_master, self.event_snapshots, self.first_season, self.end_date
        )

    def all_events(self) -> DataFrame:
        """Return `merged_master` with parsed start times, materialized for reuse by downstream steps."""
        return materialize(events.parse_start_times(self.merged_master()), "events")

    def locate(
        self, parsed_events: DataFrame, seasons: list[int] | None = None
    ) -> DataFrame:
        """Match events to scheduled games and join their stadiums."""
        return games.locate_events(
            parsed_events, self.schedule_games, self.stadiums, seasons, self.rules
        )

    def enrich(self, located_games: DataFrame) -> DataFrame:
        """Add odds and weather to `located_games`, which should already be materialized."""
        readings = weather.get_game_readings(
            located_games.filter(games.IS_ENRICHED),
            weather.parse_hourly_entries(self.weather_hourly),
        )
        return games.enrich(located_games, self.odds_snapshots, readings, self.rules)

    def game_rows(self) -> DataFrame:
        """Build all game table rows, including each event's backfill metadata."""
        return self.enrich(materialize(self.locate(self.all_events()), "located"))
