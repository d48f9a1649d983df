"""Tests for in-place table updates: visibility to external readers, partition rewrites and crash recovery."""

import random
import shutil
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tables import (
    parse_timestamp,
    list_partition_files,
    get_changed_partitions,
    stopping_at_note,
)
from windrun.operators.bounded import create_local_table
from windrun.sources.partitioned import (
    PartitionedTable,
    partition_by_period,
    partition_by_value,
)
from windrun.sources.schemas import to_ddl

COLUMNS = {"key": "string", "seen": "timestamp_ntz", "value": "string"}
MAY = parse_timestamp("2024-05-31T23:59")
JUNE = parse_timestamp("2024-06-01")
JULY = parse_timestamp("2024-07-15")


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_table(spark, values, to_ddl(COLUMNS))


@pytest.fixture
def table(spark, out):
    """Return a factory that reopens the table on each call, as a later run would."""
    return lambda: PartitionedTable(
        spark, out, COLUMNS, ["key"], partition_by_period("seen")
    )


def assert_table_rows(path, *expected):
    assert_same_rows(
        duckdb.sql(f"SELECT key, seen, value FROM '{path}/**/*.parquet'").fetchall(),
        expected,
    )


def test_upsert_rewrites_only_affected_partitions_and_can_empty_one(table, rows, out):
    assert not table().exists and table().read().isEmpty()
    table().replace(
        rows(
            ("a", MAY, "old"),
            ("b", JUNE, "old"),
            ("c", JUNE, "old"),
            ("d", JULY, "old"),
        ),
        source="x",
    )
    files_before = list_partition_files(out)
    table().upsert(
        rows(("b", JUNE, None), ("e", None, "new")),
        removed=rows(("d", JULY, "old")),
        read_to=5,
    )
    assert_table_rows(
        out,
        ("a", MAY, "old"),
        ("b", JUNE, None),
        ("c", JUNE, "old"),
        ("e", None, "new"),
    )
    assert get_changed_partitions(files_before, out) == {
        "period=0",
        "period=20240601",
        "period=20240701",
    }
    assert table().details == {"source": "x", "read_to": 5}


def test_unaffected_partitions_are_not_read(table, rows, out):
    table().replace(rows(("a", MAY, "old"), ("b", JUNE, "old"), ("c", JULY, "old")))
    # Corrupt the May partition so that any attempt to read it fails.
    for file in Path(out, "period=20240501").glob("*.parquet"):
        file.write_text("spoiled")
    table().upsert(rows(("b", JUNE, "new")))
    assert table().read_beside(rows(("x", JUNE, None))).collect() == [
        ("b", JUNE, "new")
    ]
    assert table().read_since(parse_timestamp("2024-06-02")).collect() == [
        ("c", JULY, "old")
    ]


@pytest.mark.parametrize("earliest", [False, True], ids=["latest", "earliest"])
def test_merge_is_order_independent_and_idempotent_across_partitions(
    table, rows, out, earliest
):
    rng = random.Random(1)
    batches = [
        [
            (key, rng.choice([MAY, JUNE, JULY]), f"batch {i}")
            for key in rng.sample("abcdefgh", 5)
        ]
        for i in range(3)
    ]
    for batch in batches:
        table().merge(rows(*batch), ["seen", "value"], earliest)
    files_before = list_partition_files(out)
    table().merge(rows(*batches[1]), ["seen", "value"], earliest)
    expected_by_key = {
        row[0]: row
        for row in sorted((row for batch in batches for row in batch), reverse=earliest)
    }
    assert_table_rows(out, *expected_by_key.values())
    assert not get_changed_partitions(files_before, out)


def test_write_interrupted_before_commit_leaves_table_unchanged(table, rows, out):
    table().replace(rows(("a", MAY, "kept")), read_to=1)
    with pytest.raises(PySparkException):
        table().replace(
            table().read().withColumn("value", F.raise_error("value").cast("string")),
            read_to=2,
        )
    with stopping_at_note(".staged"):
        table().upsert(rows(("a", MAY, "lost")), read_to=3)
    # Write a truncated metadata file to simulate a writer crashing mid-commit.
    Path(f"{out}.staged", "_table.json").write_text('{"number": 2, "partit')
    assert table().details == {"read_to": 1}
    assert_table_rows(out, ("a", MAY, "kept"))


def test_next_writer_completes_interrupted_partition_swap(table, rows, out):
    table().replace(
        rows(
            ("a", MAY, "old"), ("b", MAY, "old"), ("c", JUNE, "old"), ("d", JULY, "old")
        ),
        read_to=1,
    )
    with stopping_at_note(f"{out}/_table.json"):
        table().upsert(
            rows(("a", MAY, "new")), removed=rows(("c", JUNE, "old")), read_to=2
        )
    # Spark deletes a partition just before it moves the new one in.
    shutil.rmtree(f"{out}/period=20240501")
    assert table().details == {"read_to": 2}
    assert_table_rows(out, ("a", MAY, "new"), ("b", MAY, "old"), ("d", JULY, "old"))


def test_partial_replace_handles_special_characters_in_partition_values(
    spark, rows, out
):
    partition_values = ["", "a/b", "..", "it's {x} :y", "50%"]
    table = PartitionedTable(spark, out, COLUMNS, ["key"], partition_by_value("value"))
    table.replace(
        rows(
            *(
                (f"{prefix} {value}", MAY, value)
                for value in partition_values
                for prefix in "xy"
            ),
            ("x", MAY, "other"),
        )
    )
    table.replace(rows(("z", JUNE, "")), F.expr("value != 'other' AND key != 'y a/b'"))
    assert_same_rows(
        table.read().collect(),
        [("x", MAY, "other"), ("y a/b", MAY, "a/b"), ("z", JUNE, "")],
    )
    table.replace(rows())
    assert table.exists and table.read().isEmpty()


def test_repeated_overwrites_preserve_other_partitions_and_single_scan(
    spark, rows, out, configure, capsys
):
    configure(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )
    table = PartitionedTable(spark, out, COLUMNS, ["key"], partition_by_value("key"))
    table.replace(rows(*((key, MAY, "first") for key in "abc")))
    files_before = list_partition_files(out)
    for i, key in enumerate("ab" * 25):
        table.replace(rows((key, MAY, str(i))), F.col("key") == key)
    assert_table_rows(out, ("a", MAY, "48"), ("b", MAY, "49"), ("c", MAY, "first"))
    assert (
        get_changed_partitions(files_before, out) == {"key=a", "key=b"}
        and len(table.read().inputFiles()) == 3
    )
    table.read().explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_large_partition_is_written_by_multiple_tasks(spark, table, out):
    skewed_df = spark.range(9000).selectExpr(
        "string(id) AS key", "TIMESTAMP_NTZ '2024-06-09' AS seen", "'' AS value"
    )
    table().replace(skewed_df)
    assert len(list_partition_files(out)["period=20240601"]) == 8


def test_rejects_mismatched_or_invalid_partition_period(spark, table, rows, out):
    table().replace(rows())
    with pytest.raises(ValueError, match="partitioned in another way"):
        PartitionedTable(
            spark, out, COLUMNS, ["key"], partition_by_period("seen", "day")
        )
    with pytest.raises(ValueError, match="A period is one of"):
        partition_by_period("seen", "inning")
