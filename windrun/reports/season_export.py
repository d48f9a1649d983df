"""Write and incrementally update the four season report tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.functions.names import join_quoted_names
from windrun.operators.joins import lookup_join
from windrun.parallel import map_concurrently
from windrun.reports import seasons
from windrun.reports.seasons import VENUE_SEASON_KEY
from windrun.sources.partitioned import (
    PartitionSpec,
    PartitionedTable,
    partition_by_value,
)
from windrun.sources.schemas import (
    BOXSCORES_SCHEMA,
    SCHEDULE_GAMES_SCHEMA,
    VENUE_FEED_SCHEMA,
)
from windrun.sources.tables import create_empty_table
from windrun.stages.boxscores import STAT_COLUMNS, game_boxscores
from windrun.workspace import materialize


class SeasonExport:
    """The season report tables, partitioned by season and sorted by stadium, with games in start time order.

    `Full_Stats`, the wide table that receives box score updates, is also partitioned by stadium.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schedule, venue_feed, boxscores = (
            create_empty_table(spark, schema)
            for schema in (SCHEDULE_GAMES_SCHEMA, VENUE_FEED_SCHEMA, BOXSCORES_SCHEMA)
        )
        empty_reports = _build_report_tables(
            seasons.build_full_stats(
                seasons.get_season_listings(schedule, venue_feed), boxscores
            ),
            venue_feed,
        )

        def define_table(
            name: str,
            keys: list[str],
            *subpartitions: PartitionSpec,
            sort_by: Sequence = (),
        ) -> PartitionedTable:
            path = f"{folder}/{name}"
            columns = dict(empty_reports[name].dtypes)
            return PartitionedTable(
                spark,
                path,
                columns,
                keys,
                partition_by_value("season"),
                *subpartitions,
                sort_by=sort_by,
            )

        start_time_order = [F.asc_nulls_last("game_date"), "listing_id"]
        self.spark = spark
        self._tables = {
            "Full_Stats": define_table(
                "Full_Stats",
                ["listing_id"],
                partition_by_value("stadium_id"),
                sort_by=start_time_order,
            ),
            "Primary": define_table(
                "Primary", ["listing_id"], sort_by=["stadium_id", *start_time_order]
            ),
            "Summary": define_table("Summary", [*VENUE_SEASON_KEY, "metric_no"]),
            "Stadium_Info": define_table(
                "Stadium_Info", [*VENUE_SEASON_KEY, "attribute_no"]
            ),
        }

    @property
    def exists(self) -> bool:
        """Whether all four tables have been written."""
        return all(table.exists for table in self._tables.values())

    @property
    def read_before(self) -> datetime:
        """The watermark: all box scores that landed before this time have been applied to the tables."""
        watermarks = (
            self._tables[name].details.get("read_before")
            for name in ("Full_Stats", "Summary")
        )
        return min(
            datetime.fromisoformat(watermark) if watermark else datetime.min
            for watermark in watermarks
        )

    def read(self, name: str) -> DataFrame:
        """Read a report table by name."""
        return self._tables[name].read()

    def store(
        self,
        schedule: DataFrame,
        venue_feed: DataFrame,
        boxscores: DataFrame,
        replace_where: Column | None = None,
        read_before: datetime | None = None,
    ) -> None:
        """Build the report and overwrite all rows, or only the stadiums and seasons matching `replace_where`."""
        stats = materialize(
            seasons.build_full_stats(
                seasons.get_season_listings(schedule, venue_feed), boxscores
            ),
            "full-stats",
        )
        reports = _build_report_tables(stats, venue_feed)
        metadata = {"read_before": read_before.isoformat()} if read_before else {}
        map_concurrently(
            self.spark,
            lambda name: self._tables[name].replace(
                reports[name], replace_where, **metadata
            ),
            reports,
        )

    def apply_boxscores(self, responses: DataFrame, read_before: datetime) -> DataFrame:
        """Upsert valid box scores for finished games and recompute the affected season summaries.

        A stored box score is only replaced by one with a higher `response_id`. Returns the stadium seasons
        that changed, with counts of the rows whose box score was `added` or `corrected`.
        """
        stats_table = self._tables["Full_Stats"]
        summary_table = self._tables["Summary"]
        watermark = read_before.isoformat()
        incoming = materialize(game_boxscores(responses), "new-boxscores")
        finished_games = stats_table.read().filter("status_code = 'F'")
        existing = finished_games.selectExpr(
            "listing_id", *VENUE_SEASON_KEY, "game_pk", "response_id AS held"
        )
        # Include responses that are already stored: an interrupted run may not have updated the summary.
        matched = lookup_join(
            existing, incoming.select("game_pk", "response_id"), ["game_pk"], "inner"
        )
        affected_keys = materialize(
            matched.filter("held IS NULL OR held <= response_id"), "concerned"
        )

        stale_keys = affected_keys.filter("NOT held <=> response_id")
        stats_struct = f"struct({join_quoted_names(STAT_COLUMNS)})"
        stale_rows = stats_table.read_beside(stale_keys).join(
            stale_keys, "listing_id", "left_semi"
        )
        with_old_stats = stale_rows.withColumn(
            "earlier", F.expr(f"IF(response_id IS NULL, NULL, {stats_struct})")
        )
        updates = materialize(
            lookup_join(
                with_old_stats.drop("response_id", *STAT_COLUMNS), incoming, ["game_pk"]
            ),
            "revised",
        )
        stats_table.upsert(updates, read_before=watermark)
        summary_table.upsert(
            seasons.summarize_seasons(stats_table.read_beside(affected_keys)),
            read_before=watermark,
        )

        grouped_changes = updates.filter(f"NOT earlier <=> {stats_struct}").groupBy(
            *VENUE_SEASON_KEY
        )
        return grouped_changes.agg(
            F.expr("count_if(earlier IS NULL) AS added"),
            F.expr("count(earlier) AS corrected"),
        )


def _build_report_tables(
    stats: DataFrame, venue_feed: DataFrame
) -> dict[str, DataFrame]:
    return {
        "Full_Stats": stats,
        "Primary": seasons.get_final_games(stats),
        "Summary": seasons.summarize_seasons(stats),
        "Stadium_Info": seasons.build_venue_profiles(stats, venue_feed),
    }
