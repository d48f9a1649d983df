"""Shared data directory fixtures for the text processing tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, text, write_text_tables
from windrun.llm.corpus import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def text_dir(spark, small_dir, tmp_path_factory):
    """Write the small dataset plus synthetic rows: edge-case and very long texts, and pages near the revisit limit."""
    tables = {
        name: list(
            zip(*pq.read_table(f"{small_dir}/{name}.parquet").to_pydict().values())
        )
        for name in TABLE_SCHEMAS
    }
    bullet_list = "\n".join(f"- {text(line, 9)}..." for line in range(9))
    extra_texts = [
        *EDGE_CASE_TEXTS,
        bullet_list,
        text(1, 30_000),
        f"{text(2, 40)}\n{text(1, 700)}",
    ]
    tables["documents"] += [
        (1000 + i, doc_text) for i, doc_text in enumerate(extra_texts)
    ]
    bodies = [None, "", "é" * 500, "x" * 999, "\r\n\r\nWARC/1.1\r\n" * 90] * 3
    tables["pages"] += [(1000 + i, None, body) for i, body in enumerate(bodies)]
    return write_text_tables(tmp_path_factory.mktemp("text"), **tables)


@pytest.fixture(scope="session")
def empty_text_dir(spark, tmp_path_factory):
    return write_text_tables(
        tmp_path_factory.mktemp("no-text"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )
