"""Near-duplicate detection with SimHash (Charikar, 2002), using an exact, tiled comparison of fingerprints.

Fingerprints are deduplicated first. The distinct values are bucketed into tiles by popcount, and each pair of
tiles is compared with a vectorized XOR and bit count. Flipping one bit changes the popcount by one, so tiles
whose popcounts differ by more than the Hamming radius cannot contain a match and are never paired.

The same bound applies to the summed popcount differences over several bit fields, and prunes much more: at
radius 3, one field leaves 46% of all comparisons, four leave 4%, eight 0.1% and sixteen 0.0003%. We use as many
fields as possible while keeping the tiles well filled. This affects only performance, never the result.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from windrun.llm.components import EDGES_SCHEMA, connected_components, star_edges
from windrun.llm.corpus import PassthroughColumns, measure_texts, text_version
from windrun.llm.tasks import make_text_udf
from windrun.llm.words import sizes_to_bounds, flatten_values, ragged_range, split_words
from windrun.operators.batches import Batches, map_batches
from windrun.operators.columns import repartition_for_fanout
from windrun.operators.joins import salted_join
from windrun.workspace import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
SEED = 42
TILE_SIZE = 1024

_MAX_FIELDS = 16
_MAX_NEIGHBOURS = 8000
# Number of tile rows compared at a time, small enough for the distance matrix to fit in the CPU cache.
_STRIP_SIZE = 64


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` of `text`, and `component_id` for each row.

    Texts are lowercased (ASCII only) and split into shingles of `shingle_words` words; a shorter text is one shingle.
    A fingerprint bit is set if it is set in the XXH64 hash of more than half the shingles. Fingerprints within
    Hamming distance `radius` are linked, and `component_id` is the smallest `doc_id` in the connected component.

    Null texts and texts with no words get fingerprint 0 and are linked as usual. Duplicate rows are preserved. Rows
    with a null `doc_id` are also linked; a component with only null ids gets a null `component_id`. Other columns
    are ignored regardless of name. Empty input produces empty output.
    """
    return _assign_components(documents, shingle_words, radius, tile_size).selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group: the one with the smallest `doc_id`, with all columns.

    Null ids sort last. Duplicate rows collapse to one, and ties on `doc_id` are broken by hashes of the text and
    of the other columns. If the `originals` of edited documents are provided, they are grouped as well, and an
    edited document is kept only if it ranks first for both its original and its edited text.
    """
    passthrough = PassthroughColumns(documents, "doc_id", "text")
    groups = _assign_components(
        passthrough.table, shingle_words, radius, TILE_SIZE, originals
    )
    canonical = (
        groups.groupBy("identity")
        .agg(F.min("first").alias("first"))
        .filter("identity = first")
        .select("identity")
    )
    # Cast to the exact stored type so the window below reuses the join's partitioning and texts are shuffled only once.
    sort_key = _document_sort_key(text_version()).cast(
        canonical.schema["identity"].dataType
    )
    retained = passthrough.table.withColumn("identity", sort_key).join(
        canonical, "identity", "left_semi"
    )
    tiebreaker = F.struct(
        *(name for name in passthrough.table.columns if name != "text")
    ).cast("string")
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(F.xxhash64(tiebreaker))
    )
    return passthrough.restore(
        retained.withColumn("copy", row_number).filter("copy = 1")
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges with the same connected components as linking all distinct `fingerprint` pairs within `radius`."""
    if not 0 <= radius <= 64:
        raise ValueError("The radius is a number of bits from 0 to 64.")
    widths = _field_widths(fingerprints.count(), radius, tile_size)
    radix = max(widths) + radius + 1
    bucketed = fingerprints.select(
        "fingerprint", _grid_cell_id(widths, radix).alias("cell")
    )
    cells = materialize(
        bucketed.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias("tiles")),
        "cells",
    )
    tiles = (
        salted_join(bucketed, cells, ["cell"], "inner")
        .groupBy(
            F.expr("struct(cell, pmod(xxhash64(fingerprint), tiles) AS part) AS tile")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    # Pair tiles by id and join their members afterwards, so the pairs of a skewed cell are spread across tasks.
    tile_ids = cells.selectExpr(
        "cell",
        "explode(transform(sequence(0, tiles - 1), part -> struct(cell, part))) AS tile",
    )
    offsets_sql = ", ".join(
        f"{step}L"
        for step in _neighbour_cell_offsets(len(widths), radius, radix)
        if step >= 0
    )
    tile_offsets = tile_ids.selectExpr(
        "tile AS own", f"explode(array({offsets_sql})) AS step"
    )
    pairs = (
        tile_offsets.selectExpr("own", "own.cell + step AS cell")
        .join(tile_ids, "cell")
        .filter("own <= tile")
    )
    candidates = repartition_for_fanout(
        pairs.join(tiles.toDF("own", "own_members"), "own"), "tile"
    ).join(tiles, "tile")
    return map_batches(
        candidates.select("own_members", "members"),
        partial(_compare_tiles, radius=radius),
        EDGES_SCHEMA,
    )


def fingerprint_texts(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    words = split_words(pc.ascii_lower(texts))
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    delimited, offsets = flatten_values(
        pc.binary_join_element_wise(words.values(), empty, space)
    )
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    rows, positions = ragged_range(shingle_counts)
    starts = words.bounds[rows] + positions
    data = delimited.tobytes()
    spans = zip(offsets[starts].tolist(), (offsets[starts + widths[rows]] - 1).tolist())
    hashes = np.fromiter(
        (xxh64_intdigest(data[begin:end], SEED) for begin, end in spans),
        np.uint64,
        len(rows),
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    has_words = shingle_counts > 0
    text_starts = sizes_to_bounds(shingle_counts)[:-1][has_words]
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat((hashes >> bit) & np.uint64(1), text_starts)
        fingerprints[has_words] |= (2 * votes > shingle_counts[has_words]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _document_sort_key(version: Column) -> Column:
    """Build a key that sorts by `doc_id`, nulls last, and distinguishes different texts with the same id."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", version.alias("version")
    )


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    radius: int,
    tile_size: int,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `identity` and `fingerprint`, plus its component's minimum identity as `first`."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    simhash_fn = partial(fingerprint_texts, shingle_words=shingle_words)
    fingerprint = make_text_udf(documents.sparkSession, simhash_fn, "bigint")(
        "text"
    ).alias("fingerprint")
    hashed = measure_texts(
        documents,
        lambda texts: texts.select("doc_id", "version", fingerprint),
        originals,
    )
    sort_key = _document_sort_key(F.col("version")).alias("identity")
    fingerprints = materialize(
        hashed.select("doc_id", sort_key, "fingerprint"), "fingerprints"
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first")),
        "distinct-fingerprints",
    )

    roots = connected_components(link_fingerprints(distinct, radius, tile_size)).toDF(
        "fingerprint", "root"
    )
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_roots = materialize(with_roots, "rooted-fingerprints")
    canonical = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    labels = salted_join(with_roots.drop("first"), canonical, ["root"], "inner").drop(
        "root"
    )
    return salted_join(fingerprints, labels, ["fingerprint"], "inner")


def _field_widths(count: int, radius: int, tile_size: int) -> list[int]:
    """Choose the finest split of 64 bits for which a typical fingerprint's cell still fills a quarter of a tile."""
    widths = [64]
    for n_fields in range(2, _MAX_FIELDS + 1):
        candidate_widths = [(64 + field) // n_fields for field in range(n_fields)]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in candidate_widths
        )
        n_neighbours = sum(
            2**k * math.comb(n_fields, k) * math.comb(radius, k)
            for k in range(n_fields + 1)
        )
        if count * collision_prob < tile_size / 4 or n_neighbours > _MAX_NEIGHBOURS:
            break
        widths = candidate_widths
    return widths


def _grid_cell_id(widths: list[int], radix: int) -> Column:
    """Encode the popcounts of the bit fields as the digits of a base-`radix` cell id."""
    terms = [
        f"bit_count(shiftrightunsigned(shiftleft(fingerprint, {bit_offset}), {64 - width})) * {radix**field}L"
        for field, (bit_offset, width) in enumerate(
            zip(sizes_to_bounds(np.array(widths)), widths)
        )
    ]
    return F.expr(" + ".join(terms))


def _neighbour_cell_offsets(n_fields: int, radius: int, radix: int) -> Iterator[int]:
    """Yield the id offset from a cell to every cell whose popcounts are within L1 distance `radius`."""
    if not n_fields:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        yield from (
            radix * rest + delta
            for rest in _neighbour_cell_offsets(
                n_fields - 1, radius - abs(delta), radix
            )
        )


def _compare_tiles(batches: Batches, radius: int) -> Batches:
    """Find matches in each tile pair and reduce them to star edges, so dense pairs yield fewer edges than members."""
    for batch in batches:
        edges = []
        for left, right in zip(batch["own_members"], batch["members"]):
            left, right = left.values.to_numpy(), right.values.to_numpy()
            matches = [
                np.flatnonzero(
                    np.bitwise_count(
                        (left[start : start + _STRIP_SIZE, None] ^ right).view(
                            np.uint64
                        )
                    )
                    <= radius
                )
                + start * len(right)
                for start in range(0, len(left), _STRIP_SIZE)
            ]
            left_indices, right_indices = np.divmod(np.concatenate(matches), len(right))
            if len(left_indices):
                edges.append(star_edges(left[left_indices], right[right_indices]))
        if edges:
            yield pa.record_batch(
                list(star_edges(*map(np.concatenate, zip(*edges)))), ["node", "parent"]
            )
