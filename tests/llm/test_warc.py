"""Test WARC archives with an independent reader, and the capture index against a plain sort. Pages are synthetic."""

import gzip
import random
import re
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.samples import text, with_conflicting_columns
from windrun.llm import capture_index, warc
from windrun.operators.bounded import create_local_table

NOON = datetime(2024, 3, 10, 12)
BODY = "<p>é\r\n\r\nWARC/1.1</p>" * 60
PAGES_SCHEMA = "page_id bigint, url string, html string, fetched_at timestamp_ntz"


def to_local_path(archive_uri):
    return Path(unquote(urlparse(archive_uri).path))


def read_records_sequentially(archive_uri):
    """Yield each record's headers and body, reading the file as one gzip stream without using member offsets."""
    remaining = gzip.decompress(to_local_path(archive_uri).read_bytes())
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        fields = dict(re.findall(r"\r\n([\w-]+): (.*?)(?=\r\n|$)", header.decode()))
        size = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and remaining[size : size + 4] == b"\r\n\r\n"
        )
        yield fields, remaining[:size].split(b"\r\n\r\n", 1)[1].decode()
        remaining = remaining[size + 4 :]


def test_pages_round_trip_and_payloads_are_deduplicated(spark, out):
    long_text = text(1, 400_000)
    rows = [
        (
            1,
            "http://a.example/é x\r\nForged: 1",
            BODY,
            datetime(2024, 3, 10, 2, 30, 0, 5),
        ),
        (None, None, BODY, None),
    ]
    rows += [(3, "http://b.example/", BODY, None)] * 2 + [
        (4, "", None, None),
        (5, "u", "", None),
        (-6, "u", long_text, None),
    ]
    pages_df = with_conflicting_columns(
        create_local_table(spark, rows, PAGES_SCHEMA), "payload", "digest"
    ).repartition(2)
    archives_df = warc.write_archives(pages_df, out, NOON, archive_bytes=700)
    stored = [
        record
        for row in archives_df.collect()
        for record in read_records_sequentially(row.archive)
    ]
    assert archives_df.count() > 2 and sorted(body for _, body in stored) == sorted(
        ["", "", "", "", BODY, BODY, long_text]
    )
    (revisit,) = (fields for fields, _ in stored if fields.get("WARC-Page-ID") == "1")
    assert revisit["WARC-Target-URI"] == "http://a.example/%C3%A9%20x%0D%0AForged:%201"
    assert (revisit["WARC-Date"], revisit["WARC-Refers-To-Date"]) == (
        "2024-03-10T02:30:00Z",
        "2024-03-10T12:00:00Z",
    )

    records = warc.resolve_revisits(
        warc.read_archives(archives_df, with_payload=True)
    ).collect()
    size = len(BODY.encode())
    expected = [
        (1, "revisit", size, 3),
        (None, "revisit", size, 3),
        *[(3, "response", size, None)] * 2,
    ]
    expected += [
        (4, "response", 0, None),
        (5, "response", 0, None),
        (-6, "response", len(long_text.encode()), None),
    ]
    assert_same_rows(
        [
            (row.page_id, row.record_type, row.payload_bytes, row.refers_to)
            for row in records
        ],
        expected,
    )
    for row in records:
        fields, payload = warc.read_record(row.archive, row.offset, row.length)
        assert (fields["warc-record-id"], payload) == (
            row.record_id,
            row.payload or b"",
        )


def test_revisits_match_reference_with_conflicting_columns(spark, out):
    rng = random.Random(1)
    bodies = [None, "", "x" * 999, "x" * 1000, "é" * 499, "é" * 500, BODY, f"{BODY} "]
    rows = [
        (page_id, "u", rng.choice(bodies), None)
        for page_id in rng.sample(range(-99, 99), 60)
    ]
    expected = []
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        max_page_id = max(row[0] for row in rows if (row[2] or "").encode() == payload)
        is_revisit = len(payload) >= 1000 and page_id < max_page_id
        expected.append(
            (
                page_id,
                len(payload),
                *(("revisit", max_page_id) if is_revisit else ("response", None)),
            )
        )

    archives_df = warc.write_archives(
        create_local_table(spark, rows, PAGES_SCHEMA).repartition(3),
        f"{out}/déjà vu",
        NOON,
    )
    resolved_df = warc.resolve_revisits(
        with_conflicting_columns(
            warc.read_archives(archives_df), "refers_to", "full_bytes"
        )
    )
    assert_same_rows(
        resolved_df.select(
            "page_id", "payload_bytes", "record_type", "refers_to"
        ).collect(),
        expected,
    )
    assert (
        resolved_df.first().full_bytes == "full_bytes"
        and len(list(Path(out, "déjà vu").iterdir())) == 3
    )


def test_path_without_scheme_resolves_to_default_filesystem(spark, out, monkeypatch):
    resolved_paths = []
    qualify_path = warc.files.qualified
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def qualify_with_hdfs_default(session, folder):
        # The NameNode address is a placeholder, and nothing connects to it.
        hadoop_conf.set("fs.defaultFS", "hdfs://localhost:1")
        try:
            resolved_paths.append(qualify_path(session, folder))
        finally:
            hadoop_conf.set("fs.defaultFS", "file:///")
        return qualify_path(session, out)

    monkeypatch.setattr(warc.files, "qualified", qualify_with_hdfs_default)
    (archive,) = warc.write_archives(
        create_local_table(spark, [(1, "u", "x", None)], PAGES_SCHEMA), "/crawl", NOON
    ).collect()
    assert resolved_paths == ["hdfs://localhost:1/crawl"] and to_local_path(
        archive.archive
    ).parent == Path(out)


def test_truncated_archive_raises_and_timestamps_are_written_in_utc(spark, out):
    page_df = spark.range(1).selectExpr(
        "id AS page_id",
        "'u' AS url",
        "'x' AS html",
        "timestamp_seconds(90) AS fetched_at",
    )
    archives_df = warc.write_archives(page_df, out, NOON)
    assert warc.read_archives(archives_df).first().captured_at == "1970-01-01T00:01:30Z"
    # Simulate corruption by truncating the archive.
    archive_path = to_local_path(archives_df.first().archive)
    archive_path.write_bytes(archive_path.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends inside the record"):
        warc.read_archives(archives_df).collect()


@given(st.lists(st.lists(st.integers(-5, 5)).map(sorted), max_size=19))
@settings(deadline=None, database=None)
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(capture_index.merge_sorted(runs)) == sorted(sum(runs, []))


def test_equivalent_urls_normalize_to_same_key(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.org:443/Page/?b=2&a=1#top": "org,example)/page?a=1&b=2",
        "http://example.org./page?a=1&b=2": "org,example)/page?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "": ")/",
    }
    df = create_local_table(spark, list(zip(expected_keys)), "url string")
    assert (
        dict(df.select("url", capture_index.url_key(F.col("url"))).collect())
        == expected_keys
    )


def test_index_is_globally_sorted_and_hot_key_history_spans_shards(spark, unmerged):
    rng = random.Random(1)
    hosts = ["hot"] * 15 + ["é", "\U0001f600", "\uffee", *map(str, range(27))]
    rows = [
        (
            f"http://{rng.choice(hosts)}.example/",
            f"2024-01-{rng.randint(10, 20)}",
            str(i % 7),
            "a",
            i,
            rng.choice("xy"),
        )
        for i in range(900)
    ]
    schema = "url string, captured_at string, record_id string, archive string, offset bigint, payload_digest string"
    records_df = with_conflicting_columns(
        create_local_table(spark, [*rows, *rows[:9], [None] * 6], schema), "shard"
    ).repartition(5)
    index = (
        capture_index.add_capture_history(capture_index.build_index(records_df, 100))
        .orderBy("shard", "position")
        .collect()
    )
    keys = [(row.url_key, row.captured_at, row.record_id, row.offset) for row in index]
    assert len(keys) == 910 and keys == sorted(keys)
    assert len({row.shard for row in index if "hot" in row.url_key}) >= 3
    for previous, row in zip([None, *index], index):
        is_same_url = previous is not None and previous.url_key == row.url_key
        assert row.capture_no == (previous.capture_no + 1 if is_same_url else 1)
        assert row.changed == (
            not is_same_url or previous.payload_digest != row.payload_digest
        )
