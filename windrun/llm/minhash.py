"""Find near-duplicates with b-bit MinHash (Li and König, 2010) and a multi-index Hamming join (Norouzi et al., 2012).

1. Compute each text's signature from the low bits of the MinHash values of its shingles. Deduplicate identical sets.
2. Split each signature into chunks (LSH bands). If two signatures differ in fewer than `chunks * (chunk_errors + 1)`
   positions, then by the pigeonhole principle some chunk differs in at most `chunk_errors`. Indexing each chunk once
   for every way of omitting that many positions therefore guarantees that every such pair shares a bucket.
3. Within each bucket, link the signatures within that Hamming distance. Connected components form candidate groups.
4. Within each candidate group, verify the links on the full shingle sets. Only these texts are read a second time.

Steps 3 and 4 both use `linking`, so no single task has to process a skewed bucket or a large group of duplicates.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from windrun.llm.components import connected_components
from windrun.llm.corpus import PassthroughColumns, text_or_empty
from windrun.llm.linking import TILE_SIZE, SimilarityPredicate, link_within_groups
from windrun.llm.tasks import iter_chunks
from windrun.llm.words import HASH_BASES, sizes_to_bounds, ragged_range, split_words
from windrun.operators.batches import Batches, map_batches
from windrun.operators.bloom import apply_bloom_filter
from windrun.operators.columns import repartition_for_fanout
from windrun.operators.joins import salted_join
from windrun.workspace import materialize

# Number of signatures, and number of shingles, compared at a time within a tile.
_STRIP_SIZE = 16
_MAX_SHINGLES_PER_CHUNK = 4096


class Settings(NamedTuple):
    """MinHash settings. Texts are linked if the Jaccard similarity of their shingle sets is at least `min_percent`.

    A shingle is `shingle_words` consecutive words. A signature has `chunks * chunk_size` values of `bits` bits each.
    """

    shingle_words: int = 5
    min_percent: int = 85
    chunks: int = 20
    chunk_size: int = 6
    chunk_errors: int = 1
    bits: int = 12
    seed: int = 42

    @property
    def places(self) -> int:
        """The number of MinHash values in a signature."""
        return self.chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which a pair of signatures is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at `min_percent` exceeds `max_distance`: 4 in 10 million by default."""
        p_mismatch = (1 - self.min_percent / 100) * (1 - 0.5**self.bits)
        return sum(
            math.comb(self.places, distance)
            * p_mismatch**distance
            * (1 - p_mismatch) ** (self.places - distance)
            for distance in range(self.max_distance + 1, self.places + 1)
        )


def group_similar(
    documents: DataFrame, settings: Settings = Settings(), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Group near-duplicate documents, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Texts are ASCII-lowercased, and a text with fewer than `shingle_words` words is a single shingle. Shingles are
    compared by 64-bit hash, and `n_shingles` is the number of distinct shingles in the full text. `component_id` is
    the smallest `doc_id` in the connected component, and `kept` marks the rows with that id.

    A text that is null or has no words has an empty shingle set and matches nothing. Duplicate rows are all returned,
    with identical results; different texts with the same id are evaluated independently. A row with a null `doc_id`
    is matched like any other but is never `kept`, and a component with only null ids has a null `component_id`. Other
    columns are ignored. Empty input produces an empty result.
    """
    _validate_settings(settings)
    texts = PassthroughColumns(documents, "doc_id", "text").table.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )
    schema = "doc_id bigint, text_hash bigint, digest binary, n_shingles bigint, signature array<smallint>"
    signatures = materialize(
        map_batches(
            texts, partial(_compute_signature_batches, settings=settings), schema
        ),
        "signatures",
    )
    deduplicated = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("first_id"), F.min("text_hash").alias("text_hash"))
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id()),
        "distinct-sets",
    )

    candidates = find_candidate_groups(
        nodes.select("node", "signature"), settings, tile_size
    )
    roots = _verify_components(
        candidates.join(nodes.drop("signature"), "node"), texts, settings, tile_size
    )
    with_roots = nodes.join(roots, "node", "left").selectExpr(
        "digest", "first_id", "coalesce(root, node) AS root"
    )
    with_roots = materialize(with_roots, "rooted-sets")
    min_doc_ids = with_roots.groupBy("root").agg(F.min("first_id").alias("smallest"))
    labels = salted_join(with_roots, min_doc_ids, ["root"], "inner").select(
        "digest", "smallest"
    )
    labelled = salted_join(
        signatures.select("doc_id", "digest", "n_shingles"), labels, ["digest"], "left"
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "IF(n_shingles > 0, smallest, doc_id) AS component_id"
    ).withColumn("kept", F.expr("coalesce(doc_id = component_id, false)"))


def find_candidate_groups(
    signatures: DataFrame, settings: Settings = Settings(), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each `node` whose `signature` is within `max_distance` of another, with its `group` and `weight`.

    `group` is the smallest node in its connected component. `weight` is the total size of its shared buckets, which
    favors originals: an original shares more buckets than any of its modified copies.
    """
    # Each signature explodes into many rows, so even a few input files are worth spreading across all tasks.
    entries = _assign_lsh_buckets(repartition_for_fanout(signatures, "node"), settings)
    shared_buckets = (
        entries.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )
    shared_buckets = materialize(shared_buckets, "shared-buckets")
    filtered_entries = materialize(
        apply_bloom_filter(entries, shared_buckets.select("group")), "sifted-entries"
    )
    by_node = salted_join(filtered_entries, shared_buckets, ["group"], "inner").groupBy(
        "node"
    )
    weighted = materialize(
        by_node.agg(
            F.expr("sum(size) AS weight"), F.expr("collect_list(group) AS own")
        ),
        "buckets",
    )

    members = weighted.selectExpr(
        "explode(own) AS group", "node", "weight", f"{settings.places} AS items"
    )
    payloads = signatures.selectExpr("node", "signature AS payload")
    payloads = materialize(
        apply_bloom_filter(payloads, weighted.select("node")), "sharing-signatures"
    )
    hamming_sql = "aggregate(zip_with(own, other, (one, two) -> int(one != two)), 0, (sum, differs) -> sum + differs)"
    matrix_fn = partial(_within_distance, max_distance=settings.max_distance)
    predicate = SimilarityPredicate(
        f"{hamming_sql} <= {settings.max_distance}", matrix_fn
    )
    roots = connected_components(
        link_within_groups(members, payloads, predicate, tile_size)
    )
    groups = roots.union(
        roots.selectExpr("root AS node", "root").distinct()
    ).withColumnRenamed("root", "group")
    return groups.join(weighted.select("node", "weight"), "node")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text bounds."""
    words = split_words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    rows, positions = ragged_range(counts)
    starts = words.bounds[rows] + positions
    shingle_widths = widths[rows]
    word_hashes = words.hashes()
    hashes = np.zeros(len(rows), np.uint64)
    for offset in range(shingle_words):
        hashes += word_hashes.take(starts + offset, mode="clip") * (
            offset < shingle_widths
        )
        hashes *= np.uint64(HASH_BASES[0])
        hashes ^= hashes >> 32

    for start, stop in pairwise(sizes_to_bounds(counts).tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = (positions == 0) | (hashes != np.roll(hashes, 1))
    return hashes[is_first_occurrence], sizes_to_bounds(
        np.bincount(rows[is_first_occurrence], minlength=len(texts))
    )


def compute_signatures(
    hashes: np.ndarray, bounds: np.ndarray, settings: Settings
) -> np.ndarray:
    """Return one signature per set: the low bits of its minimum hash under each permutation, or zeros if empty."""
    min_hashes = np.zeros((settings.places, len(bounds) - 1), np.uint64)
    non_empty = np.flatnonzero(np.diff(bounds))
    permuted = np.empty_like(hashes)
    for position, row in enumerate(min_hashes):
        multiplier = np.uint64(xxh3_64_intdigest(str(position), settings.seed) | 1)
        row[non_empty] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), bounds[non_empty]
        )
    return (min_hashes.T & np.uint64((1 << settings.bits) - 1)).astype(np.int16)


def _validate_settings(settings: Settings) -> None:
    if settings.shingle_words < 1 or not 0 < settings.min_percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the similarity is from 1 to 100 percent."
        )
    if (
        settings.chunks < 1
        or not 0 <= settings.chunk_errors < settings.chunk_size
        or not 1 <= settings.bits <= 16
    ):
        raise ValueError(
            "A signature has at least one chunk, of more places than errors, and 1 to 16 bits a place."
        )


def _assign_lsh_buckets(signatures: DataFrame, settings: Settings) -> DataFrame:
    """Assign each node to one bucket (`group`) per chunk and per combination of its positions that must match."""
    n_matching = settings.chunk_size - settings.chunk_errors
    combinations_sql = ", ".join(
        f"array({', '.join(map(str, positions))})"
        for start in range(0, settings.places, settings.chunk_size)
        for positions in combinations(
            range(start, start + settings.chunk_size), n_matching
        )
    )
    values_sql = ", ".join(f"signature[places[{i}]]" for i in range(n_matching))
    exploded = signatures.selectExpr(
        "node", "signature", f"explode(array({combinations_sql})) AS places"
    )
    return exploded.selectExpr(f"xxhash64(places, {values_sql}) AS group", "node")


def _verify_components(
    candidates: DataFrame, texts: DataFrame, settings: Settings, tile_size: int
) -> DataFrame:
    """Link the nodes in each candidate group by exact Jaccard similarity and return each node's component `root`."""
    candidates = materialize(candidates, "neighbourhoods")
    candidate_texts = apply_bloom_filter(
        texts.drop("doc_id"), candidates.select("text_hash")
    ).select("text")
    shingle_fn = partial(_shingle_batches, shingle_words=settings.shingle_words)
    shingles = map_batches(
        candidate_texts, shingle_fn, "digest binary, payload array<bigint>"
    ).dropDuplicates(["digest"])
    payloads = materialize(
        shingles.join(candidates, "digest").select("node", "payload"), "shingle-sets"
    )

    percent = settings.min_percent
    condition = f"{100 + percent}L * size(array_intersect(own, other)) >= {percent}L * (size(own) + size(other))"
    predicate = SimilarityPredicate(
        condition, partial(_meets_jaccard_threshold, min_percent=percent)
    )
    members = candidates.selectExpr("group", "node", "weight", "n_shingles AS items")
    return connected_components(
        link_within_groups(members, payloads, predicate, tile_size)
    )


def _compute_signature_batches(batches: Batches, settings: Settings) -> Batches:
    for chunk in iter_chunks(batches, "text"):
        hashes, bounds = shingle_sets(chunk["text"], settings.shingle_words)
        signatures = compute_signatures(hashes, bounds, settings).ravel()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "digest": _hash_shingle_sets(hashes, bounds),
                "n_shingles": np.diff(bounds),
                "signature": pa.ListArray.from_arrays(
                    np.arange(len(bounds)) * settings.places, signatures
                ),
            }
        )


def _shingle_batches(batches: Batches, shingle_words: int) -> Batches:
    for chunk in iter_chunks(batches, "text"):
        hashes, bounds = shingle_sets(chunk["text"], shingle_words)
        payloads = pa.ListArray.from_arrays(bounds, hashes.view(np.int64))
        yield pa.record_batch(
            {"digest": _hash_shingle_sets(hashes, bounds), "payload": payloads}
        )


def _hash_shingle_sets(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [
            xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(bounds.tolist())
        ],
        pa.binary(),
    )


def _within_distance(
    own: pa.ListArray, other: pa.ListArray, max_distance: int
) -> np.ndarray:
    own, other = (
        side.flatten().to_numpy().reshape(len(side), -1).T.copy()
        for side in (own, other)
    )
    strips = (
        own[:, i : i + _STRIP_SIZE, None] != other[:, None]
        for i in range(0, own.shape[1], _STRIP_SIZE)
    )
    count_dtype = np.min_scalar_type(len(own))
    return np.vstack(
        [
            mismatches.view(np.uint8).sum(axis=0, dtype=count_dtype) <= max_distance
            for mismatches in strips
        ]
    )


def _meets_jaccard_threshold(
    own: pa.ListArray, other: pa.ListArray, min_percent: int
) -> np.ndarray:
    """Return a boolean matrix marking the pairs whose Jaccard similarity is at least `min_percent`.

    All intersection sizes are computed at once by multiplying both sides' incidence matrices over the shared shingles.
    """
    shingles = [side.flatten().to_numpy() for side in (own, other)]
    sizes = [side.value_lengths().to_numpy().astype(np.int64) for side in (own, other)]
    shared_shingles = np.intersect1d(*shingles)
    intersection_sizes = np.zeros((len(own), len(other)), np.int64)
    for left, right in zip(
        *(
            _incidence_matrix_blocks(*side, shared_shingles)
            for side in zip(shingles, sizes)
        )
    ):
        intersection_sizes += (left @ right.T).astype(np.int64)
    return 100 * intersection_sizes >= min_percent * (
        np.add.outer(*sizes) - intersection_sizes
    )


def _incidence_matrix_blocks(
    shingles: np.ndarray, sizes: np.ndarray, shared_shingles: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of sets (rows) by shared shingles (columns), one block of columns at a time."""
    columns = np.searchsorted(shared_shingles, shingles)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    for start in range(0, len(shared_shingles), _MAX_SHINGLES_PER_CHUNK):
        block = np.zeros(
            (len(sizes), min(_MAX_SHINGLES_PER_CHUNK, len(shared_shingles) - start)),
            np.float32,
        )
        in_block = np.flatnonzero(
            (columns >= start) & (columns < start + block.shape[1])
        )
        matches = in_block[shared_shingles[columns[in_block]] == shingles[in_block]]
        block[rows[matches], columns[matches] - start] = 1
        yield block
