"""Tables that support in-place updates while remaining plain partitioned Parquet, readable by any tool.

Updates use dynamic partition overwrite to rewrite only the affected partitions. Their new contents are first staged in
`<table>.staged`, where writing a metadata file commits the change. A failure before the commit leaves the table
unchanged. After the commit, the next writer completes an interrupted update, so no data is lost even if the failure
occurs while Spark is swapping partition directories. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.functions.names import join_quoted_names
from windrun.functions.times import time_literal
from windrun.operators.bounded import collect_bounded
from windrun.operators.columns import union_all
from windrun.sources import files
from windrun.sources.schemas import Columns, to_ddl
from windrun.sources.tables import create_empty_table
from windrun.workspace import cached

PERIODS = ("year", "quarter", "month", "week", "day")
DEFAULT_PERIOD = "month"
# Maximum number of partitions per update; enough for two centuries of daily partitions.
MAX_PARTITIONS = 100_000
_IDS_PER_RANGE = 4096
_ID_PARTITIONS = 256


class PartitionSpec(NamedTuple):
    """A non-null partition column, derived from the `source` column by the SQL `template`."""

    name: str
    source: str
    template: str

    @property
    def value(self) -> str:
        """The SQL expression that computes the partition value."""
        return self.template.format(self.source)


def partition_by_period(ts_col: str, period: str = DEFAULT_PERIOD) -> PartitionSpec:
    """`period=20240601`: the first day of the period that holds the time, or 0 without one."""
    if period not in PERIODS:
        raise ValueError(f"A period is one of {', '.join(PERIODS)}, not {period!r}.")
    start = "date({0})" if period == "day" else f"trunc(date({{0}}), '{period}')"
    return PartitionSpec(
        "period",
        ts_col,
        f"coalesce(10000L * year({start}) + 100 * month({start}) + day({start}), 0)",
    )


def partition_by_id_range(number: str) -> PartitionSpec:
    """Map ranges of the ID column `number` to a fixed set of partitions, co-locating consecutive IDs."""
    return PartitionSpec(
        "id_range",
        number,
        f"coalesce(pmod({{0}} DIV {_IDS_PER_RANGE}, {_ID_PARTITIONS}), 0)",
    )


def partition_by_value(column: str) -> PartitionSpec:
    """Partition by the values of an existing column."""
    return PartitionSpec(column, column, "{0}")


class PartitionedTable:
    """Writer for a partitioned table with one row per key. Files are sorted by `sort_by` (default: the keys)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        *partitions: PartitionSpec,
        sort_by: Sequence[Column | str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self.keys = list(keys)
        self._partitions = partitions
        self._names = [partition.name for partition in partitions]
        self._stored = {
            **columns,
            **{name: "bigint" for name in self._names if name not in columns},
        }
        self._order = [*self._names, *(sort_by or keys)]
        self._staged = f"{path}.staged"
        self._listed: DataFrame | None = None
        self._note = files.read_json_metadata(spark, f"{path}/_table.json")
        last_commit = (
            files.read_json_metadata(spark, f"{self._staged}/_table.json") or self._note
        )
        if last_commit and last_commit["partitions"] != [
            partition.value for partition in partitions
        ]:
            raise ValueError(
                f"{path} is partitioned in another way: {', '.join(last_commit['partitions'])}"
            )
        if last_commit != self._note:
            self._publish(last_commit)

    @property
    def exists(self) -> bool:
        """Whether at least one write has completed."""
        return self._note is not None

    @property
    def details(self) -> dict[str, Any]:
        """Custom metadata committed with the data, such as a feed's read offset."""
        return self._note["details"] if self.exists else {}

    def read(self) -> DataFrame:
        """Return the current rows. Materialize any results that depend on them before the next write."""
        return self._scan().select(*self.columns)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Return the existing rows in the partitions that `rows` map to."""
        return (
            self._scan()
            .filter(self._among(self._touched(self._placed(rows))))
            .select(*self.columns)
        )

    def read_since(self, start_time: datetime) -> DataFrame:
        """Return rows at or after `start_time` from a period-partitioned table, pruning earlier partitions."""
        (period,), start = self._partitions, time_literal(start_time)
        predicate = f"{period.name} >= {period.template.format(start)} AND {period.source} >= {start}"
        return self._scan().filter(predicate).select(*self.columns)

    def replace(
        self, rows: DataFrame, where: Column | None = None, **details: Any
    ) -> None:
        """Overwrite the table with `rows`, or replace only the rows matching `where` if it is given."""
        output = self._placed(rows.select(*self.columns))
        existing = self._scan()
        affected = (
            self._touched(existing if where is None else existing.filter(where))
            if self.exists
            else set()
        )
        if where is not None:
            unchanged = existing.filter(
                self._among(affected | self._touched(output)) & ~where.eqNullSafe(True)
            )
            output = output.unionByName(unchanged)
        self._write(output, affected, details)

    def upsert(
        self, rows: DataFrame, removed: DataFrame | None = None, **details: Any
    ) -> None:
        """Delete the existing rows in `removed` and upsert `rows` (one per key) in a single commit.

        Keys are only replaced within their own partition. To move a key, also pass its existing row in `removed`.
        """
        change_dfs = [
            rows.selectExpr(*self.columns, "true AS _stays"),
            *([] if removed is None else [removed]),
        ]
        with cached(
            self._placed(union_all(change_dfs)).select(*self._stored, "_stays")
        ) as changes:
            affected = self._touched(changes)
            if self.exists and not affected and self.details | details == self.details:
                return
            unchanged = (
                self._scan()
                .filter(self._among(affected))
                .join(changes, self.keys, "left_anti")
            )
            output = unchanged.unionByName(changes.filter("_stays").drop("_stays"))
            self._write(output, set() if removed is None else affected, details)

    def merge(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        earliest: bool = False,
        **details: Any,
    ) -> None:
        """Upsert rows (one per key) that are new or sort after the existing row by `order_by` (before, if `earliest`).

        Changes may arrive out of order, and replays rewrite nothing. The table must be partitioned by its keys or by an
        `order_by` column. In the latter case, these columns are scanned across all partitions to locate each key.
        """
        sources = {partition.source for partition in self._partitions}
        rank = f"struct({join_quoted_names(order_by)})"
        if not sources <= {*self.keys, *order_by}:
            raise ValueError(
                "A table that is merged by order is partitioned by its keys or by that order."
            )
        by_key = sources <= set(self.keys)
        with cached(rows.select(*self.columns)) as incoming:
            target = (self.read_beside(incoming) if by_key else self.read()).selectExpr(
                *self.keys, f"{rank} AS _held"
            )
            should_upsert = f"_held IS NULL OR {rank} {'<' if earliest else '>'} _held"
            with cached(
                incoming.join(target, self.keys, "left").filter(should_upsert)
            ) as upserts:
                superseded = (
                    None
                    if by_key
                    else upserts.filter("_held IS NOT NULL").select(
                        *self.keys, "_held.*"
                    )
                )
                self.upsert(upserts, superseded, **details)

    def _scan(self) -> DataFrame:
        """Return all rows with their partition columns. The file listing is cached until the next write."""
        if not self.exists:
            return create_empty_table(self.spark, self._stored)
        if self._listed is None:
            self._listed = self._rows_in(self.path)
        # Partition directory names do not distinguish empty strings from nulls.
        return self._listed.fillna("", self._names)

    def _rows_in(self, folder: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(self._stored)).parquet(folder)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {partition.name: F.expr(partition.value) for partition in self._partitions}
        )

    def _touched(self, df: DataFrame) -> set[tuple]:
        return set(
            map(
                tuple,
                collect_bounded(
                    df.select(*self._names).distinct(), MAX_PARTITIONS, "partitions"
                ),
            )
        )

    def _among(self, partitions: set[tuple]) -> Column:
        """Build a predicate on only the partition columns, so Spark can apply partition pruning."""
        return F.concat_ws("/", *self._names).isin(
            ["/".join(map(str, values)) for values in partitions]
        )

    def _write(
        self, df: DataFrame, truncate_candidates: set[tuple], details: dict[str, Any]
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any `truncate_candidates` that receive no rows."""
        metadata = {
            "number": self._note["number"] + 1 if self.exists else 1,
            "partitions": [partition.value for partition in self._partitions],
            "details": self.details | details,
        }
        if not self.exists:
            self._overwrite(df, "static")
            self._record(metadata)
            return
        df.write.parquet(self._staged, "overwrite")
        empty_partitions = truncate_candidates and truncate_candidates - self._touched(
            self._rows_in(self._staged)
        )
        metadata["emptied"] = sorted(map(list, empty_partitions))
        files.write_note(self.spark, f"{self._staged}/_table.json", metadata)
        self._publish(metadata)

    def _publish(self, metadata: dict[str, Any]) -> None:
        """Apply a committed change from the staging directory to the table. This is idempotent."""
        staged = self._rows_in(self._staged)
        self._overwrite(staged, "dynamic")
        for values in metadata["emptied"]:
            self._overwrite_with_nothing(dict(zip(self._names, values)))
        self._record(metadata)
        staged.limit(0).write.parquet(self._staged, "overwrite")

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        # Unlike hashing on the partition columns, range partitioning spreads a skewed partition across tasks.
        num_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        sorted_df = df.repartitionByRange(num_tasks, *self._order).sortWithinPartitions(
            *self._order
        )
        sorted_df.write.option("partitionOverwriteMode", mode).parquet(
            self.path, "overwrite", self._names
        )

    def _overwrite_with_nothing(self, partition: dict[str, Any]) -> None:
        """Truncate a partition explicitly, since dynamic overwrite skips partitions with no incoming rows."""
        table = self._rows_in(self.path)
        view = f"table_{uuid4().hex}"
        if table.inputFiles():
            spec_sql = ", ".join(f"{name} = :{name}" for name in partition)
            table.createTempView(view)
            empty_df = create_empty_table(self.spark, self._stored).drop(*partition)
            self.spark.sql(
                f"INSERT OVERWRITE {view} PARTITION ({spec_sql}) TABLE {{rows}}",
                partition,
                rows=empty_df,
            )
            self.spark.catalog.dropTempView(view)

    def _record(self, metadata: dict[str, Any]) -> None:
        files.write_note(self.spark, f"{self.path}/_table.json", metadata)
        self._note, self._listed = metadata, None
