"""Pack documents into training sequences with the minimum bin slack heuristic (Gupta and Ho, 1999).

Only documents longer than a sequence are split. Each sequence starts with the longest remaining piece, and a
subset-sum search over the available lengths fills as much of the remaining capacity as possible.

Pieces of equal length are interchangeable, so the search needs only a histogram of lengths, and each packing
pattern is repeated while enough pieces remain. The sizes of the histogram and the plan are bounded by the capacity,
regardless of corpus size. The pieces stay on the executors and are assigned to slots by their rank within each length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.llm.corpus import PassthroughColumns, text_or_empty
from windrun.llm.subwords import broadcast_tokenizer, load_encoder
from windrun.llm.tasks import iter_chunks
from windrun.llm.words import to_binary_array, sizes_to_bounds, ragged_range
from windrun.operators.batches import Batches, map_batches
from windrun.operators.bounded import broadcast_rows, collect_bounded
from windrun.operators.ordering import number_rows
from windrun.workspace import materialize

CAPACITY = 4096
EOS_TOKEN_ID = 1

_SLOTS_SCHEMA = "length bigint, first_rank bigint, per_sequence bigint, sequences bigint, first_id bigint, first_offset bigint"


class PackingPattern(NamedTuple):
    """A sequence layout, repeated `sequences` times. `pieces` maps each piece length to its count, longest first."""

    pieces: dict[int, int]
    sequences: int


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` as
    little-endian unsigned 32-bit integers. A null or empty text produces only `end_id`. Each row is treated as a
    separate document, even if its `doc_id` is null or duplicated. Other columns are ignored. Empty input produces
    an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    tokenize_fn = partial(
        _tokenize_and_split_batches,
        tokenizer=tokenizer,
        capacity=capacity,
        end_id=end_id,
    )
    return map_batches(
        texts,
        tokenize_fn,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises `ValueError`.
    Pieces of equal length are assigned to slots in `doc_id` and `piece` order, and duplicate rows each get their own
    slot. The added columns overwrite existing columns of the same name, and all others pass through. Empty input
    produces an empty result.
    """
    passthrough = PassthroughColumns(pieces, "doc_id", "piece", "length")
    with_row_ids = materialize(
        passthrough.table.withColumn("row", F.monotonically_increasing_id()), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(
        collect_bounded(
            with_row_ids.groupBy(valid_length).count(), capacity + 1, "lengths"
        )
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}."
        )
    slots = broadcast_rows(
        pieces.sparkSession,
        list(_generate_slot_rows(plan_sequences(length_counts, capacity))),
        _SLOTS_SCHEMA,
    )

    sort_columns = ["doc_id", "piece", "row"]
    ranked = number_rows(
        with_row_ids.select("length", *sort_columns), "rank", sort_columns, ["length"]
    )
    assignments = (
        ranked.join(slots, "length")
        .withColumn("turn", F.expr("rank - first_rank"))
        .filter("turn >= 0 AND turn < per_sequence * sequences")
        .selectExpr(
            "row",
            "first_id + turn DIV per_sequence AS sequence_id",
            "first_offset + turn % per_sequence * length AS offset",
        )
    )
    return passthrough.restore(
        with_row_ids.join(assignments.hint("shuffle_hash"), "row"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output into one row per sequence, with its `length`, `ids`, `doc_ids` and `offsets`."""
    aggregated = packed.groupBy("sequence_id").agg(
        F.expr("sum(length) AS length"),
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
    )
    return aggregated.selectExpr(
        "sequence_id",
        "length",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that pack all pieces in `length_counts`. Each exhausts a length or more than halves its count."""
    remaining = {
        length: count
        for length, count in sorted(length_counts.items(), reverse=True)
        if count
    }
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        piece_counts = Counter(
            [longest, *find_best_subset_sum(remaining, capacity - longest)]
        )
        remaining[longest] += 1
        n_sequences = min(
            remaining[length] // count for length, count in piece_counts.items()
        )
        for length, count in piece_counts.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(dict(piece_counts), n_sequences)


def find_best_subset_sum(length_counts: Mapping[int, int], target: int) -> list[int]:
    """Return the lengths with the largest sum not exceeding `target`. `length_counts` must be ordered longest first.

    `reachable` is a bitset in which bit s is set if some subset sums to s. The search stops at the first exact fit,
    which saves the short pieces for the sequences that are hard to fill.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for length, count in length_counts.items():
        if reachable >> target:
            break
        if length > target:
            continue
        for _ in range(min(count, target // length)):
            next_reachable = (reachable | reachable << length) & mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _generate_slot_rows(
    patterns: Iterator[PackingPattern],
) -> Iterator[tuple[int, ...]]:
    """Yield one `_SLOTS_SCHEMA` row per pattern and length, mapping a range of ranks to sequence ids and offsets."""
    assigned_counts, first_id = Counter(), 0
    for piece_counts, n_sequences in patterns:
        offset = 0
        for length, count in piece_counts.items():
            yield length, assigned_counts[
                length
            ] + 1, count, n_sequences, first_id, offset
            assigned_counts[length] += count * n_sequences
            offset += count * length
        first_id += n_sequences


def _tokenize_and_split_batches(
    batches: Batches, tokenizer: Broadcast, capacity: int, end_id: int
) -> Batches:
    for chunk in iter_chunks(batches, "text"):
        ids, bounds = load_encoder(tokenizer.value).encode(chunk["text"])
        doc_lengths = np.diff(bounds) + 1
        rows, piece_indices = ragged_range(-(-doc_lengths // capacity))
        piece_lengths = np.minimum(
            doc_lengths[rows] - piece_indices * capacity, capacity
        )
        ids_with_eos = np.insert(ids.astype("<u4"), bounds[1:], end_id)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids": to_binary_array(
                    ids_with_eos, sizes_to_bounds(piece_lengths)
                ).cast(pa.binary()),
            }
        )
