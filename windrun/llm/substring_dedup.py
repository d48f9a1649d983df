"""Substring deduplication: remove passages that appear in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences produce every residue. For any
two start positions, some shift smaller than the period moves both onto cover positions. Only the short anchors at
those positions (about a fifth) need to be hashed, and two equal windows are guaranteed to share an aligned anchor.

Each repeated anchor is then extended left and right into every full window that contains it. Windows are grouped
by a 96-bit hash, so even a passage with a million copies needs no pairwise comparisons.

Exact duplicate texts are processed once. Both the anchor and the window stage resolve what they can within each
task, like a map-side combine, so a frequent passage shuffles only about one row per task under its hash. The
texts themselves are shuffled only by id.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrun.llm.corpus import PassthroughColumns, text_version
from windrun.llm.tasks import chunks, iter_chunks, make_text_udf
from windrun.llm.words import (
    HASH_BASES,
    coverage_mask,
    to_python_values,
    rolling_hashes,
    split_words,
)
from windrun.operators.batches import Batches, map_batches
from windrun.operators.joins import salted_join
from windrun.workspace import materialize

WINDOW_WORDS = 50

_EDIT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
# Each task caches about 130,000 hashes in under 3 MB.
_SLOT_BITS = 17
_NO_DOC_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues modulo `period` whose pairwise differences produce every residue."""

    period: int
    residues: tuple[int, ...]

    def __post_init__(self) -> None:
        if (
            len(
                {
                    (left - right) % self.period
                    for left in self.residues
                    for right in self.residues
                }
            )
            < self.period
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}."
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions that are in the cover."""
        return np.isin(np.arange(self.period), np.mod(self.residues, self.period))[
            positions % self.period
        ]


# A perfect difference set: no smaller cover of this period exists.
COVER = DifferenceCover(31, (0, 1, 3, 8, 12, 18))


class RecentHashCache:
    """A per-task cache that maps each emitted hash to the id of one document containing it.

    The cache is fixed-size and direct-mapped. A new hash evicts the entry in its slot unless the last `recall` hit
    that entry, so frequent hashes stay cached. An eviction only costs one extra row shuffled under that hash.
    """

    def __init__(self, slot_bits: int = _SLOT_BITS) -> None:
        self._shift = np.uint64(64 - slot_bits)
        self._hashes = np.zeros(1 << slot_bits, np.int64)
        self._checks = np.zeros(1 << slot_bits, np.int32)
        self._holders = np.full(1 << slot_bits, _NO_DOC_ID)
        self._in_use = np.zeros(1 << slot_bits, bool)

    def recall(self, hashes: np.ndarray, checks: np.ndarray | int = 0) -> np.ndarray:
        """Return the cached document id for each hash, or the maximum int64 on a cache miss."""
        slots = hashes.view(np.uint64) >> self._shift
        is_hit = (self._hashes[slots] == hashes) & (self._checks[slots] == checks)
        self._in_use.fill(False)
        self._in_use[slots[is_hit]] = True
        return np.where(is_hit, self._holders[slots], _NO_DOC_ID)

    def remember(
        self, doc_ids: np.ndarray, hashes: np.ndarray, checks: np.ndarray | int = 0
    ) -> None:
        """Cache the document id for each hash. If several hashes map to the same slot, keep the first."""
        slots, first_indices = np.unique(
            hashes.view(np.uint64) >> self._shift, return_index=True
        )
        is_evictable = ~self._in_use[slots]
        slots = slots[is_evictable]
        first_indices = first_indices[is_evictable]
        self._hashes[slots], self._holders[slots] = (
            hashes[first_indices],
            doc_ids[first_indices],
        )
        self._checks[slots] = np.broadcast_to(checks, hashes.shape)[first_indices]


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, cover: DifferenceCover = COVER
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also appears in a document with a smaller `doc_id`.

    Matching uses the input texts and ignores whitespace between words. Each span is removed with its trailing
    whitespace; the rest of the text is unchanged. Adds `n_words` (before removal), `n_removed` and
    `removed_spans` (half-open ranges of zero-based word indices). Anchors have `window - cover.period + 1` words.

    All rows are returned. A null text stays null and has zero words. Rows with a null `doc_id` are unchanged and do
    not affect other rows. Rows with the same `doc_id` are evaluated separately, never against each other. The added
    columns overwrite any with the same name, and all others pass through. Empty input produces empty output.
    """
    if window < cover.period:
        raise ValueError(
            f"A window of {window} words needs a cover whose period is no longer."
        )
    passthrough = PassthroughColumns(documents, "doc_id", "text")
    # Use the text hash as the join key for rows with a null id, to spread them across tasks.
    keyed = passthrough.table.withColumn(
        "key", F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    )
    # When there are no extra columns, the three passes below reuse a single shuffle of the texts.
    texts = keyed.join(
        _find_exact_duplicates(keyed.filter("doc_id IS NOT NULL")).hint("merge"),
        "key",
        "left",
    )
    is_copy = F.array_contains("copies", text_version())
    deduped = texts.filter(~F.coalesce(is_copy, F.isnull("doc_id"))).selectExpr(
        "key AS doc_id", "text"
    )

    with_anchors = deduped.join(
        _find_shared_anchors(deduped, window, cover), "doc_id"
    ).withColumn("version", text_version())
    with_repeats = texts.join(
        _find_repeated_windows(with_anchors, window, cover).toDF("key", "repeats"),
        "key",
        "left",
    )
    remove_udf = make_text_udf(
        documents.sparkSession, partial(_remove_windows, window=window), _EDIT_SCHEMA
    )
    edited = with_repeats.withColumn(
        "edit",
        remove_udf(
            "text", text_version(), "repeats", F.coalesce(is_copy, F.lit(False))
        ),
    )
    return passthrough.restore(
        edited.drop("text").select("*", "edit.*"),
        "n_words",
        "n_removed",
        "removed_spans",
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """For each `key`, collect as `copies` the text versions that exactly duplicate an earlier document."""
    hashed = texts.select(
        "key", text_version().alias("version"), F.xxhash64("text").alias("digest")
    )
    digests = materialize(hashed, "digests")
    key_ranges = digests.groupBy("digest", "version").agg(
        F.min("key").alias("first"), F.max("key").alias("last")
    )
    duplicates = salted_join(
        digests, key_ranges.filter("first < last"), ["digest", "version"], "inner"
    ).filter("key > first")
    return materialize(
        duplicates.groupBy("key").agg(F.collect_set("version").alias("copies")),
        "copies",
    )


def _find_shared_anchors(
    texts: DataFrame, window: int, cover: DifferenceCover
) -> DataFrame:
    """For each document, collect the positions of the `anchors` that occur more than once in the corpus."""
    hash_fn = partial(_hash_anchors, width=window - cover.period + 1, cover=cover)
    anchors = map_batches(
        texts, hash_fn, "hash bigint, doc_id bigint, position int, settled boolean"
    )
    hash_count = F.count("*").over(Window.partitionBy("hash"))
    shared = anchors.withColumn("meeting", hash_count).filter("settled OR meeting > 1")
    # A document's rows are scattered across partitions, so partial aggregation before the shuffle would not help.
    by_document = shared.select("doc_id", "position").repartition("doc_id")
    return by_document.groupBy("doc_id").agg(
        F.collect_list("position").alias("anchors")
    )


def _find_repeated_windows(
    with_anchors: DataFrame, window: int, cover: DifferenceCover
) -> DataFrame:
    """For each document, collect as `repeats` the first position of each window also found in an earlier document."""
    schema = "hash bigint, check int, doc_id bigint, version int, position int, settled boolean"
    windows = map_batches(
        with_anchors,
        partial(_extend_anchors, window=window, reach=cover.period - 1),
        schema,
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("hash", "check"))
    duplicates = windows.withColumn("earliest", min_doc_id).filter(
        "settled OR doc_id > earliest"
    )
    by_document = duplicates.select("doc_id", "version", "position").repartition(
        "doc_id"
    )
    return by_document.groupBy("doc_id").agg(
        F.collect_list(F.struct("version", "position")).alias("repeats")
    )


def _hash_anchors(batches: Batches, width: int, cover: DifferenceCover) -> Batches:
    """Hash anchors. Once an anchor repeats in a batch, flag it as shared (`settled`) and salt its later occurrences."""

    def extract_anchors(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = split_words(chunk["text"])
        rows, positions = words.windows(width)
        in_cover = cover.holds(positions)
        rows = rows[in_cover]
        positions = positions[in_cover]
        hashes = rolling_hashes(words.hashes(), width)[words.bounds[rows] + positions]
        return (
            hashes.view(np.int64),
            chunk["doc_id"].to_numpy()[rows],
            positions.astype(np.int32),
        )

    cache = RecentHashCache()
    for batch in batches:
        hashes, doc_ids, positions = _apply_in_chunks(batch, extract_anchors)
        order = np.argsort(hashes, kind="stable")
        duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
        is_shared, is_repeat = np.zeros((2, len(hashes)), bool)
        is_shared[order[duplicate_indices]] = is_repeat[
            order[duplicate_indices + 1]
        ] = True
        is_repeat |= cache.recall(hashes) < _NO_DOC_ID
        cache.remember(doc_ids[is_shared & ~is_repeat], hashes[is_shared & ~is_repeat])
        columns = [
            _salt_keys(hashes, is_repeat, doc_ids, positions),
            doc_ids,
            positions,
            is_shared | is_repeat,
        ]
        yield pa.record_batch(columns, ["hash", "doc_id", "position", "settled"])


def _extend_anchors(batches: Batches, window: int, reach: int) -> Batches:
    """Emit each text's distinct windows around shared anchors, `settled` if the task saw them in an earlier document."""
    cache = RecentHashCache()
    for chunk in iter_chunks(batches, "text"):
        words = split_words(chunk["text"])
        anchor_rows, anchors = _flatten(chunk["anchors"])
        n_windows = np.maximum(words.counts[anchor_rows] - window + 1, 0)
        starts, stops = (
            words.bounds[anchor_rows] + np.clip(end, 0, n_windows)
            for end in (anchors - reach, anchors + 1)
        )
        word_indices = np.flatnonzero(coverage_mask(starts, stops, words.bounds[-1]))
        rows = np.searchsorted(words.bounds, word_indices, side="right") - 1
        word_hashes = words.hashes()
        hashes, checks = (
            rolling_hashes(word_hashes, window, base)[word_indices].view(np.int64)
            for base in HASH_BASES
        )
        checks = (checks >> 32).astype(np.int32)
        doc_ids = chunk["doc_id"].to_numpy()[rows]
        positions = (word_indices - words.bounds[rows]).astype(np.int32)

        order = np.lexsort((doc_ids, checks, hashes))
        is_run_start = _run_start_mask(hashes[order]) | _run_start_mask(checks[order])
        is_repeat, is_first_in_text = np.zeros((2, len(order)), bool)
        is_repeat[order] = (
            doc_ids[order] > doc_ids[order[is_run_start]][np.cumsum(is_run_start) - 1]
        )
        is_first_in_text[order] = is_run_start | _run_start_mask(rows[order])
        is_repeat |= doc_ids > cache.recall(hashes, checks)
        cache.remember(doc_ids[~is_repeat], hashes[~is_repeat], checks[~is_repeat])
        # Emit rows in input order so that the document ids compress well.
        columns = {
            "hash": _salt_keys(hashes, is_repeat, doc_ids, positions),
            "check": np.where(is_repeat, 0, checks),
            "doc_id": doc_ids,
            "version": chunk["version"].to_numpy()[rows],
            "position": positions,
            "settled": is_repeat,
        }
        yield pa.record_batch(columns).filter(is_first_in_text)


def _remove_windows(
    texts: pa.Array,
    versions: pa.Array,
    repeats: pa.Array,
    is_copy: pa.Array,
    window: int,
) -> pa.Array:
    """Remove every occurrence of the `repeats` for each text's version, or all windows if it is an exact duplicate."""
    words = split_words(texts)
    cleaned = to_python_values(texts.cast(pa.large_binary()))
    spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        np.logical_or(is_copy, pc.list_value_length(repeats).fill_null(0))
    ):
        row_words = split_words(texts[row : row + 1])
        repeat_starts = row_words.windows(window)[1]
        if not is_copy[row].as_py():
            hashes = rolling_hashes(row_words.hashes(), window)
            repeat_versions, starts = (
                field.to_numpy() for field in repeats[row].values.flatten()
            )
            repeat_starts = repeat_starts[
                np.isin(
                    hashes, hashes[starts[repeat_versions == versions[row].as_py()]]
                )
            ]
        is_removed = coverage_mask(
            repeat_starts, repeat_starts + window, len(row_words.starts)
        )
        span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        spans[row] = list(zip(span_bounds[0::2].tolist(), span_bounds[1::2].tolist()))
        # `data` is the text padded with one space on each side.
        offsets = [
            1,
            *np.append(row_words.starts, len(row_words.data) - 1)[span_bounds],
            len(row_words.data) - 1,
        ]
        cleaned[row] = b"".join(
            row_words.data[begin:end]
            for begin, end in zip(offsets[0::2], offsets[1::2])
        )
    n_removed = pa.array(
        [sum(stop - start for start, stop in row_spans) for row_spans in spans],
        pa.int64(),
    )
    columns = [
        pa.array(cleaned, pa.binary()).view(pa.string()),
        words.counts,
        n_removed,
        pa.array(spans, _SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "removed_spans"]
    )


def _salt_keys(
    hashes: np.ndarray,
    salt_mask: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Replace the hashes selected by `salt_mask` with per-row keys, so frequent passages do not cause skew."""
    return np.where(salt_mask, (doc_ids << 24) + positions, hashes)


def _apply_in_chunks(
    batch: pa.RecordBatch, func: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]
) -> list[np.ndarray]:
    return [
        np.concatenate(parts)
        for parts in zip(*(func(batch[rows]) for rows in chunks(batch["text"])))
    ]


def _flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()),
        lists.flatten().to_numpy(),
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )
