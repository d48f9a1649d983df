"""Detect benchmark items in documents using greedy string tiling with Karp-Rabin hashes (Wise, 1993).

Documents and items are joined on seeds: hashes of their n-grams of `min_match` tokens. Each candidate pair is tiled by
repeatedly marking the longest match of unmarked tokens in both texts. Tiles may occur in any order, so detection is
robust to reordered sentences and small edits.

Documents are tokenized once, regardless of benchmark size. A size-capped Bloom filter keeps only fragments that may
match an item, and text is never shuffled. Items are joined only on their rarer seeds: the frequent ones cannot reach
the coverage threshold alone, so every match also shares a rare one. This prunes common phrases without losing matches.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.llm.corpus import (
    PassthroughColumns,
    measure_texts,
    text_or_empty,
    text_version,
)
from windrun.llm.tasks import iter_chunks
from windrun.llm.words import (
    Words,
    to_binary_array,
    coverage_mask,
    rolling_hashes,
    split_words,
)
from windrun.operators.batches import Batches, map_batches
from windrun.operators.columns import repartition_for_fanout
from windrun.operators.joins import lookup_join, salted_join
from windrun.workspace import materialize

# Approximate Bloom filter bits per seed, up to 2**MAX_SIEVE_BITS (32 MB). A fuller filter only adds false positives.
BITS_PER_SEED = 256
MAX_SIEVE_BITS = 28

_ASCII_PUNCTUATION_TO_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)
# In scripts written without spaces, each character becomes a token. Non-ASCII punctuation and symbols become spaces.
_UNSPACED_OR_PUNCTUATION_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])|[^\x00-\x7F\pL\pM\pN]"
_ITEMS_SCHEMA = "item_id bigint, item_tokens bigint, needed bigint, width bigint, item_hashes binary, seeds array<bigint>"
_FRAGMENTS_SCHEMA = (
    "doc_id bigint, version int, hashes binary, places binary, seeds array<bigint>"
)
_OVERLAPS_SCHEMA = (
    "doc_id bigint, version int, item_id bigint, item_tokens bigint, covered_tokens bigint, "
    "tiles array<struct<item_start: int, doc_start: int, length: int>>"
)


class Thresholds(NamedTuple):
    """Match thresholds: tiles of at least `min_match` tokens must cover `min_coverage` of a benchmark item.

    They must also cover `min_tokens`, or all of a shorter item, because two common phrases can make up half of a short
    item. An item with fewer than `min_match` tokens must match contiguously.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_tokens: int = 11

    def needed(self, item_tokens: np.ndarray) -> np.ndarray:
        """Return the number of tokens that must be covered for each item to match."""
        coverage_tokens = np.ceil(np.round(item_tokens * self.min_coverage, 9)).astype(
            np.int64
        )
        return np.maximum(
            coverage_tokens, np.minimum(item_tokens, max(self.min_tokens, 1))
        )


THRESHOLDS = Thresholds()


class Tile(NamedTuple):
    """A span of matching tokens, with its start offsets in the item and the document."""

    item_start: int
    doc_start: int
    length: int


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return one row per matching document and benchmark item, with its `coverage` and `tiles`.

    `documents` has `doc_id` and `text`, `benchmark` has `item_id` and `text`; other columns are ignored. Tokens are
    lowercased alphanumeric sequences, or single characters in scripts without spaces. `version` distinguishes
    different texts with the same `doc_id`. Matches in `originals` are attributed to the edited documents.

    Items of any length can match, so exclude trivial ones such as `yes`. Null and empty texts never match, and empty
    input returns no rows. Null ids are preserved. Duplicate rows in either input count once. Ties between matches of
    equal length are broken by the earliest position in the item, then in the document.
    """
    if thresholds.min_match < 1:
        raise ValueError("A tile has at least one token.")
    item_texts = PassthroughColumns(benchmark, "item_id", "text").table.select(
        F.col("item_id").cast("bigint"), "text"
    )
    tokenized = map_batches(
        item_texts.withColumn("text", text_or_empty()),
        partial(_hash_benchmark_items, thresholds=thresholds),
        _ITEMS_SCHEMA,
    )
    items = materialize(
        tokenized.withColumn("item", F.monotonically_increasing_id()), "benchmark-items"
    )
    item_seeds = items.selectExpr(
        "item", "needed", "width", "posexplode(seeds) AS (start, seed)"
    )

    bloom_filter = documents.sparkSession.sparkContext.broadcast(_Sieve.of(item_seeds))
    extract_fragments = partial(_extract_candidate_fragments, sieve=bloom_filter)
    candidate_fragments = measure_texts(
        documents,
        lambda texts: map_batches(texts, extract_fragments, _FRAGMENTS_SCHEMA),
        originals,
    )
    fragments = materialize(
        candidate_fragments.withColumn("row", F.monotonically_increasing_id()),
        "fragments",
    )
    candidate_pairs = materialize(
        _join_on_rare_seeds(
            fragments.selectExpr("row", "explode(seeds) AS seed"), item_seeds
        ),
        "pairs",
    )

    pairs_with_items = repartition_for_fanout(
        lookup_join(candidate_pairs, items.drop("seeds"), ["item"], "inner"), "row"
    )
    overlaps = map_batches(
        pairs_with_items.join(fragments.drop("seeds"), "row"),
        _tile_pairs,
        _OVERLAPS_SCHEMA,
    )
    return overlaps.distinct().withColumn(
        "coverage", F.expr("covered_tokens / item_tokens")
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Add `contaminated`, `item_ids` and `max_coverage` columns summarizing each row's matches from `find_overlaps`.

    Clean rows have no items and coverage 0. Rows with null or duplicate ids are evaluated on their own text. Existing
    columns with these names are replaced, and all others pass through. With an empty benchmark, every row is clean.
    """
    join_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), "version"
    ).alias("identity")
    summaries = (
        find_overlaps(documents, benchmark, thresholds, originals)
        .groupBy(join_key)
        .agg(
            F.expr("sort_array(collect_set(item_id)) AS items"),
            F.expr("max(coverage) AS coverage"),
        )
    )
    passthrough = PassthroughColumns(documents, "doc_id", "text")
    keyed_documents = passthrough.table.withColumn("version", text_version()).select(
        "*", join_key
    )
    flagged = keyed_documents.join(
        materialize(summaries, "contaminated"), "identity", "left"
    ).selectExpr(
        "*",
        "coverage IS NOT NULL AS contaminated",
        "coalesce(items, array()) AS item_ids",
        "coalesce(coverage, 0) AS max_coverage",
    )
    return passthrough.restore(flagged, "contaminated", "item_ids", "max_coverage")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows flagged by `flag_contaminated`, preserving the input schema."""
    passthrough = PassthroughColumns(documents, "doc_id", "text")
    return passthrough.restore(
        flag_contaminated(passthrough.table, benchmark, thresholds, originals).filter(
            "NOT contaminated"
        )
    )


def greedy_tiles(item: np.ndarray, document: np.ndarray, min_match: int) -> list[Tile]:
    """Run greedy string tiling on two arrays of token hashes and return the tiles, longest first."""
    item_seeds = rolling_hashes(item, min_match)
    doc_seeds = rolling_hashes(document, min_match)
    item_unmarked = _UnmarkedTokens(
        item, np.flatnonzero(np.isin(item_seeds, doc_seeds)), min_match
    )
    doc_unmarked = _UnmarkedTokens(
        document, np.flatnonzero(np.isin(doc_seeds, item_seeds)), min_match
    )
    tiles, max_length = [], len(item)
    while length := _longest_match(item_unmarked, doc_unmarked, min_match, max_length):
        doc_starts_by_hash: dict[int, list[int]] = {}
        for window_hash, start in reversed(doc_unmarked.windows(length)):
            doc_starts_by_hash.setdefault(window_hash, []).append(start)
        for window_hash, start in item_unmarked.windows(length):
            doc_starts = doc_starts_by_hash.get(window_hash, [])
            while doc_starts and item_unmarked.is_free(start, length):
                doc_start = doc_starts.pop()
                is_match = np.array_equal(
                    item[start : start + length],
                    document[doc_start : doc_start + length],
                )
                if is_match and doc_unmarked.is_free(doc_start, length):
                    item_unmarked.mark(start, length)
                    doc_unmarked.mark(doc_start, length)
                    tiles.append(Tile(start, doc_start, length))
        max_length = length - 1
    return tiles


class _UnmarkedTokens:
    """Tracks the tokens of a text that belong to a shared seed and are not yet covered by a tile."""

    def __init__(
        self, tokens: np.ndarray, seed_starts: np.ndarray, seed_length: int
    ) -> None:
        self.tokens = tokens
        self.free = coverage_mask(seed_starts, seed_starts + seed_length, len(tokens))

    def windows(self, length: int) -> list[tuple[int, int]]:
        """Return the hash and start offset of every contiguous window of `length` unmarked tokens, in order."""
        positions = np.flatnonzero(self.free)
        hashes = rolling_hashes(self.tokens[positions], length)
        starts = positions[: len(hashes)]
        is_contiguous = positions[length - 1 :] - starts == length - 1
        return list(zip(hashes[is_contiguous].tolist(), starts[is_contiguous].tolist()))

    def is_free(self, start: int, length: int) -> bool:
        return self.free[start : start + length].all()

    def mark(self, start: int, length: int) -> None:
        self.free[start : start + length] = False


def _longest_match(
    item: _UnmarkedTokens, document: _UnmarkedTokens, min_length: int, max_length: int
) -> int:
    """Binary search for the longest unmarked match length, or 0. Try the maximum first to find exact copies quickly."""
    best_length = 0
    length = max_length = int(min(max_length, item.free.sum(), document.free.sum()))
    while min_length <= max_length:
        if dict(item.windows(length)).keys().isdisjoint(dict(document.windows(length))):
            max_length = length - 1
        else:
            best_length, min_length = length, length + 1
        length = (min_length + max_length) // 2
    return best_length


class _Sieve(NamedTuple):
    """A Bloom filter of 2**`bits` bits over the benchmark seeds, whose n-gram sizes are listed in `widths`.

    Each seed sets two bits, indexed by the high bits of its two 32-bit halves.
    """

    words: np.ndarray
    bits: int
    widths: list[int]

    @classmethod
    def of(cls, item_seeds: DataFrame) -> "_Sieve":
        num_seeds, widths = item_seeds.selectExpr(
            "count(*)", "collect_set(width)"
        ).first()
        bits = min((BITS_PER_SEED * num_seeds + 64).bit_length(), MAX_SIEVE_BITS)
        position_exprs = ", ".join(
            f"shiftrightunsigned(shiftleft(seed, {shift}), {64 - bits})"
            for shift in (0, 32)
        )
        bit_positions = item_seeds.selectExpr(
            f"explode(array({position_exprs})) AS place"
        )
        nonzero_words = (
            bit_positions.groupBy(F.expr("place DIV 64"))
            .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))"))
            .toArrow()
        )
        words = np.zeros(1 << bits - 6, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words.view(np.uint64), bits, widths)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may occur in a benchmark item."""
        indices = np.flatnonzero(self._is_set(seeds))
        return indices[self._is_set(seeds[indices] << 32)]

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        bit_positions = hashes >> 64 - self.bits
        return (
            self.words[(bit_positions >> 6).view(np.int64)] >> (bit_positions & 63) & 1
        ).astype(bool)


def _tokenize(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNSPACED_OR_PUNCTUATION_PATTERN, r" \1 "
    )
    return split_words(normalized, _ASCII_PUNCTUATION_TO_SPACES)


def _hash_benchmark_items(batches: Batches, thresholds: Thresholds) -> Batches:
    for chunk in iter_chunks(batches, "text"):
        words = _tokenize(chunk["text"])
        hashes, widths = words.hashes(), np.clip(words.counts, 1, thresholds.min_match)
        seeds = [
            rolling_hashes(*item).view(np.int64)
            for item in zip(np.split(hashes, words.bounds[1:-1]), widths)
        ]
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"],
                "item_tokens": words.counts,
                "needed": thresholds.needed(words.counts),
                "width": widths,
                "item_hashes": to_binary_array(hashes, words.bounds).cast(pa.binary()),
                "seeds": pa.array(seeds, pa.list_(pa.int64())),
            }
        )


def _extract_candidate_fragments(batches: Batches, sieve: Broadcast) -> Batches:
    """For each text with Bloom filter hits, yield the matching seeds and the hashes and positions of their tokens."""
    for chunk in iter_chunks(batches, "text") if sieve.value.widths else ():
        words = _tokenize(chunk["text"])
        hits_by_width = []
        hashes = words.hashes()
        for width in sieve.value.widths:
            seeds = rolling_hashes(hashes, width)
            starts = sieve.value.passing(seeds)
            starts = starts[
                starts + width
                <= words.bounds[np.searchsorted(words.bounds, starts, side="right")]
            ]
            hits_by_width.append(
                np.stack([starts, starts + width, seeds[starts].view(np.int64)])
            )
        hits = np.hstack(hits_by_width)
        starts, stops, seeds = hits[:, np.argsort(hits[0])]
        covered_indices = np.flatnonzero(coverage_mask(starts, stops, len(hashes)))
        bounds = np.searchsorted(covered_indices, words.bounds)
        positions = (
            covered_indices - np.repeat(words.bounds[:-1], np.diff(bounds))
        ).astype(np.int32)
        columns = {
            "doc_id": chunk["doc_id"],
            "version": chunk["version"],
            "hashes": to_binary_array(hashes[covered_indices], bounds).cast(
                pa.binary()
            ),
            "places": to_binary_array(positions, bounds).cast(pa.binary()),
            "seeds": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.bounds), seeds
            ),
        }
        yield pa.record_batch(columns).filter(np.diff(bounds) > 0)


def _join_on_rare_seeds(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Return the (`row`, `item`) pairs that share a seed whose frequency is at most the item's `cutoff`.

    An item's tokens are ranked by their most frequent seed, descending, and the cutoff is the count at rank `needed`.
    Any sufficient tiling thus covers a token whose seeds are all within the cutoff. Items lacking that rank cannot match.
    """
    shared_seeds = lookup_join(
        item_seeds, doc_seeds.groupBy("seed").count(), ["seed"], "inner"
    )
    shared_seeds = materialize(shared_seeds, "shared-seeds")
    cutoffs = (
        shared_seeds.selectExpr(
            "item",
            "needed",
            "count",
            "explode(sequence(start, start + width - 1)) AS token",
        )
        .groupBy("item", "needed", "token")
        .agg(F.max("count").alias("count"))
        .groupBy("item", "needed")
        .agg(
            F.expr(
                "get(sort_array(collect_list(count), false), int(needed) - 1) AS cutoff"
            )
        )
    )
    rare_seeds = (
        shared_seeds.join(cutoffs, "item")
        .filter("count <= cutoff")
        .select("seed", "item")
        .distinct()
    )
    return (
        salted_join(doc_seeds, rare_seeds, ["seed"], "inner")
        .select("row", "item")
        .distinct()
    )


def _tile_pairs(batches: Batches) -> Batches:
    tiles_type = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))
    for chunk in iter_chunks(batches, "hashes"):
        pairs = chunk.select(["item_hashes", "width", "hashes", "places"]).to_pylist()
        tilings = [_tile_fragments(**pair) for pair in pairs]
        covered_tokens = pa.array(
            [sum(tile.length for tile in tiles) for tiles in tilings], pa.int64()
        )
        overlaps = chunk.select(
            ["doc_id", "version", "item_id", "item_tokens"]
        ).append_column("covered_tokens", covered_tokens)
        meets_threshold = pc.greater_equal(covered_tokens, chunk["needed"])
        yield overlaps.append_column("tiles", pa.array(tilings, tiles_type)).filter(
            meets_threshold
        )


def _tile_fragments(
    item_hashes: bytes, width: int, hashes: bytes, places: bytes
) -> list[Tile]:
    """Tile an item against a document's fragments, inserting a sentinel hash at each gap so that no tile spans it."""
    positions = np.frombuffer(places, np.int32)
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    document, positions = np.insert(
        np.frombuffer(hashes, np.uint64), gaps, 0
    ), np.insert(positions, gaps, -1)
    tiles = greedy_tiles(np.frombuffer(item_hashes, np.uint64), document, width)
    return [tile._replace(doc_start=int(positions[tile.doc_start])) for tile in tiles]
