"""Helpers for building small text tables in tests. All text is synthetic."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from windrun.llm.corpus import TABLE_SCHEMAS
from windrun.llm.tasks import arrow_schema
from windrun.operators.bounded import create_local_table

SYLLABLES = "ka lo mi ren tu vés or ßa ing 東 pa".split()
STOP_WORDS = "the of and to in".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two\u00a0words ÀB",
    "\n\nx\n\n",
    "nul\x00byte \x1f 😀 \x85 İ",
    "a " * 70,
]


def generate_prose(seed, num_words):
    """Generate a list of pseudo-language words that is deterministic and distinct for each seed."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.2
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def text(seed, num_words):
    return " ".join(generate_prose(seed, num_words))


def words(doc_text):
    return [word.decode() for word in (doc_text or "").encode().split()]


def create_documents_df(spark, rows, num_partitions=3):
    return create_local_table(
        spark, list(rows), "doc_id bigint, text string"
    ).repartition(num_partitions)


def with_conflicting_columns(df, *names):
    """Add literal columns with the given names, plus two whose names test quoting and collision handling."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*names, "a.b c", "_carried_0"))
    )


def write_text_tables(folder, **tables):
    for name, rows in tables.items():
        schema = arrow_schema(TABLE_SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def assert_matches_sql(actual_df, data_dir, query):
    """Assert that the DataFrame's leading columns match the query result in names and values."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda value: zlib.crc32(value.encode()), [str], int
    )
    for name in TABLE_SCHEMAS:
        if Path(data_dir, f"{name}.parquet").exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
    expected = connection.execute(query)
    columns = [column[0] for column in expected.description]
    assert actual_df.columns[: len(columns)] == columns
    assert_same_rows(actual_df.select(*columns).collect(), expected.fetchall())
