"""Read and write WARC 1.1 archives, using revisit records to deduplicate payloads.

Each record is a separate gzip member, so it can be indexed by offset. Tasks read and write the archives directly,
in any directory that PyArrow can access from all executors. Each task attempt writes to unique file names, and the
archive manifest that Spark commits determines which files are valid, so losing an executor cannot corrupt the output.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrun.llm.corpus import PassthroughColumns, text_or_empty
from windrun.llm.tasks import arrow_schema, chunks, rows_to_batches
from windrun.operators.batches import Batches, map_batches
from windrun.operators.joins import lookup_join
from windrun.sources import files
from windrun.workspace import materialize

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
COMPRESSION_LEVEL = 1

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
_RECORDS_SCHEMA = (
    "archive string, offset bigint, length bigint, record_id string, record_type string, url string, "
    "captured_at string, page_id bigint, refers_to_id string, payload_digest string, payload_bytes bigint"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return a manifest of `archive`, `records` and `bytes`.

    Among identical payloads of at least `min_revisit_bytes`, the largest `page_id` is written as a response and the
    rest as revisits. Record dates come from the `fetched_at` timestamp column, falling back to `captured_at` (UTC).
    A `folder` without a URI scheme resolves against the session's default file system, like any other Spark output.

    Null HTML becomes an empty payload. A null or empty URL is written as `about:blank`, and invalid URL characters
    are percent-encoded. A null `page_id` sorts first. Duplicate rows each produce a record, with the same type and
    id. Other columns are ignored regardless of name. Empty input writes no archives.
    """
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(
            F.nullif(text_or_empty("url"), F.lit("")), F.lit("about:blank")
        ).alias("url"),
        F.coalesce(
            _format_fetch_time(pages), F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
        ).alias("date"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).selectExpr(
        "struct(page_id, date, url) AS capture",
        "payload",
        "unhex(sha1(payload)) AS digest",
    )
    originals = (
        payloads.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.expr("max(capture) AS original"), F.expr("count(*) AS copies"))
    )
    duplicate_digests = materialize(
        originals.filter("copies > 1").drop("copies"), "repeated-payloads"
    )
    records = lookup_join(payloads, duplicate_digests, ["digest"]).selectExpr(
        "capture",
        "digest",
        "payload",
        "IF(capture < original, original, NULL) AS original",
    )
    write_fn = partial(
        _write,
        folder=files.qualified(pages.sparkSession, folder),
        archive_bytes=archive_bytes,
    )
    return materialize(
        map_batches(records, write_fn, "archive string, records bigint, bytes bigint"),
        "archives",
    )


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read the response and revisit records from the files in the `archive` column, streaming each file.

    `offset` and `length` locate a record for `read_record`. A response's `payload_digest` (hexadecimal SHA-1) is
    computed from its payload. A revisit uses the digest in its header, and its `payload_bytes` is null until filled
    in by `resolve_revisits`. A corrupt or truncated archive fails the job.
    """
    schema = _RECORDS_SCHEMA + (", payload binary" if with_payload else "")
    paths = archives.select("archive").dropna()
    read_fn = partial(_read_archive_batches, schema=arrow_schema(schema))
    return map_batches(
        paths.repartitionByRange(max(paths.count(), 1), "archive"), read_fn, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's `payload_bytes` from the referenced response, and add its `page_id` as `refers_to`.

    Both stay null if the response is missing. An existing `refers_to` is overwritten; all other columns pass through.
    `records` is scanned twice.
    """
    passthrough = PassthroughColumns(
        records, "record_id", "record_type", "page_id", "refers_to_id", "payload_bytes"
    )
    responses = (
        passthrough.table.filter("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(
            F.expr("max(page_id) AS refers_to"),
            F.expr("max(payload_bytes) AS full_bytes"),
        )
    )
    resolved = lookup_join(passthrough.table, responses, ["refers_to_id"])
    with_sizes = resolved.withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "full_bytes")
    )
    return passthrough.restore(with_sizes, "refers_to")


def read_record(archive: str, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Read the record at `offset` and return its headers, keyed by lowercase name, and its payload."""
    filesystem, path = fs.FileSystem.from_uri(archive)
    with filesystem.open_input_file(path) as file:
        return _parse_record(zlib.decompress(file.read_at(length, offset), _GZIP_WBITS))


def _format_fetch_time(pages: DataFrame) -> Column:
    """Format `fetched_at` in UTC regardless of the session time zone; null if there is no such timestamp column."""
    utc_expr_by_type = {
        "timestamp_ntz": "fetched_at",
        "timestamp": "timestampadd(SECOND, unix_seconds(fetched_at), TIMESTAMP_NTZ '1970')",
    }
    utc_expr = utc_expr_by_type.get(dict(pages.dtypes).get("fetched_at"), "NULL")
    return F.expr(f"replace(left(string({utc_expr}), 19), ' ', 'T') || 'Z'")


def _write(batches: Batches, folder: str, archive_bytes: int) -> Batches:
    rows = (
        row
        for batch in batches
        for chunk in chunks(batch["payload"])
        for row in batch[chunk].to_pylist()
    )
    members = (_build_page_member(**row) for row in rows)
    for first_member in members:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        filesystem, path = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{filename}.open", buffer_size=1 << 20
        ) as file:
            for member in chain([first_member], members):
                file.write(member)
                n_records += 1
                if (size := file.tell()) >= archive_bytes:
                    break
        filesystem.move(f"{path}/{filename}.open", f"{path}/{filename}")
        yield pa.record_batch(
            {
                "archive": [f"{folder}/{filename}"],
                "records": [n_records],
                "bytes": [size],
            }
        )


def _build_page_member(
    capture: dict, digest: bytes, payload: bytes, original: dict | None
) -> bytes:
    """Serialize a page as a gzipped WARC record. A revisit keeps the HTTP headers and omits the body."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, digest)
        headers["WARC-Refers-To-Target-URI"] = quote(original["url"], _URL_SAFE_CHARS)
        headers["WARC-Refers-To-Date"] = original["date"]
    else:
        block += payload
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{header_text}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, COMPRESSION_LEVEL, _GZIP_WBITS)


def _record_id(capture: dict, digest: bytes) -> str:
    """Derive a deterministic id from the capture, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '{page_id} {date} {url} '.format(**capture).encode() + digest).urn}>"


def _read_archive_batches(batches: Batches, schema: pa.Schema) -> Batches:
    for archive in (
        archive for batch in batches for archive in batch["archive"].to_pylist()
    ):
        filesystem, path = fs.FileSystem.from_uri(archive)
        with filesystem.open_input_stream(
            path, compression=None, buffer_size=1 << 20
        ) as file:
            yield from rows_to_batches(_iter_captures(archive, file), schema, "payload")


def _iter_captures(archive: str, file: BinaryIO) -> Iterator[dict]:
    for offset, length, record in _iter_gzip_members(file):
        headers, payload = _parse_record(record)
        if (record_type := headers["warc-type"]) in ("response", "revisit"):
            is_response = record_type == "response"
            page_id = headers.get("warc-page-id", "")
            yield {
                "archive": archive,
                "offset": offset,
                "length": length,
                "record_id": headers["warc-record-id"],
                "record_type": record_type,
                "url": headers["warc-target-uri"],
                "captured_at": headers["warc-date"],
                "page_id": (
                    int(page_id) if page_id.removeprefix("-").isdecimal() else None
                ),
                "refers_to_id": headers.get("warc-refers-to"),
                "payload_digest": (
                    hashlib.sha1(payload).hexdigest()
                    if is_response
                    else _parse_payload_digest(headers)
                ),
                "payload_bytes": len(payload) if is_response else None,
                "payload": payload if is_response else None,
            }


def _parse_payload_digest(headers: dict[str, str]) -> str | None:
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if algorithm != "sha1":
        return None
    return (
        digest.lower()
        if len(digest) == 40
        else base64.b32decode(digest, casefold=True).hex()
    )


def _iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := file.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at byte {offset}."
                )
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(parts)
        offset += length - len(buffer)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or body[int(headers.get("content-length", 0)) :] != _BLANK_LINE
    ):
        raise ValueError("A gzip member does not hold exactly one WARC record.")
    return headers, body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]
