"""Test sequence packing: subset sums against exhaustive search, and round trips of the documents' token IDs."""

import zlib
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    text,
    with_conflicting_columns,
)
from windrun.llm import jobs, packing
from windrun.llm.subwords import read_tokenizer_definition
from windrun.operators.bounded import create_local_table


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, doc_text in rows:
        token_ids = [*tokenizer.encode(doc_text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def assert_gapless(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = {}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences.setdefault(piece.sequence_id, []).append(piece)
    for sequence_pieces in sequences.values():
        *offsets, size = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and size <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 40), max_size=9), st.integers(0, 90))
@settings(deadline=None, database=None)
def test_best_subset_sum_is_optimal(lengths, capacity):
    selected = packing.find_best_subset_sum(
        Counter(sorted(lengths, reverse=True)), capacity
    )
    sums = {
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    }
    assert Counter(selected) <= Counter(lengths) and sum(selected) == max(
        total for total in sums if total <= capacity
    )


def test_minimum_slack_needs_fewer_sequences_than_first_fit_decreasing():
    # First-fit decreasing would pack 5 + 4, then 4 + 3 + 2, and need a third sequence for the last 2.
    patterns = packing.plan_sequences(Counter([5, 4, 4, 3, 2, 2]), 10)
    assert list(patterns) == [({5: 1, 3: 1, 2: 1}, 1), ({4: 2, 2: 1}, 1)]


def test_plan_for_a_trillion_pieces_is_compact_and_near_optimal():
    length_counts = {
        length: int(1e9 * np.exp(-length / 900)) + length for length in range(1, 4097)
    }
    patterns = list(packing.plan_sequences(length_counts, 4096))
    packed_counts = Counter()
    for pieces, num_sequences in patterns:
        packed_counts.update(
            {length: count * num_sequences for length, count in pieces.items()}
        )
    total_tokens = sum(length * count for length, count in length_counts.items())
    assert packed_counts == length_counts and len(patterns) < 20_000
    assert sum(pattern.sequences for pattern in patterns) < 1.001 * total_tokens / 4096


def test_job_packs_all_pieces_into_minimum_number_of_sequences(
    spark, text_dir, unmerged
):
    pieces = jobs.packed_pieces(spark, text_dir).collect()
    rows = (
        spark.read.parquet(f"{text_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        [piece[:5] for piece in pieces],
        [(*row[:4], zlib.crc32(row[4])) for row in expected_pieces(rows, 4096)],
    )
    assert assert_gapless(pieces, 4096) == -(
        -sum(piece.length for piece in pieces) // 4096
    )


def test_sequences_preserve_token_ids_of_edge_case_and_duplicate_rows(spark, unmerged):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(20, "a " * 15)] * 40,
        (21, "a " * 16),
        (22, text(1, 90)),
    ]
    pieces_df = packing.tokenize_and_split(
        with_conflicting_columns(create_documents_df(spark, rows), "ids", "length"),
        capacity=16,
    )
    packed_df = packing.pack_pieces(
        with_conflicting_columns(pieces_df, "row", "offset", "rank"), 16
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert assert_gapless(packed_rows, 16) == len(sequences)
    unpacked = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_rows
    ]
    assert_same_rows(unpacked, expected_pieces(rows, 16))


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = create_local_table(
        spark,
        [(1, 0, 17), (2, 0, None), (3, 0, 4)],
        "doc_id bigint, piece int, length bigint",
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(pieces_df, 16)
