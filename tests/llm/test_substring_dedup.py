"""Test substring deduplication against a brute-force index of all word windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    text,
    with_conflicting_columns,
    words,
)
from windrun.llm import substring_dedup
from windrun.llm.substring_dedup import (
    COVER,
    DifferenceCover,
    RecentHashCache,
    remove_repeated_passages,
)

SMALL_COVER = DifferenceCover(7, (0, 1, 3))


def brute_force(rows, width):
    def get_windows(tokens):
        return [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    min_doc_ids = {}
    for doc_id, doc_text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_windows(words(doc_text)), doc_id))
    for doc_id, doc_text in rows:
        tokens = words(doc_text)
        starts = [
            i
            for i, window in enumerate(get_windows(tokens))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed = {pos for start in starts for pos in range(start, start + width)}
        yield doc_id, len(tokens), len(removed), [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]


def assert_equals_brute_force(spark, rows, width, *cover, partitions=3):
    actual = remove_repeated_passages(
        create_documents_df(spark, rows, partitions), width, *cover
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.n_words, row.n_removed, words(row.text)) for row in actual],
        brute_force(rows, width),
    )
    return actual


def test_removes_50_word_but_not_49_word_duplicates_at_every_alignment(spark, unmerged):
    rows = []
    for first_offset in range(31):
        for size in (49, 50):
            passage = text(f"{first_offset} {size}", size)
            for offset in (first_offset, *range(31)):
                doc_id = len(rows)
                rows.append(
                    (
                        doc_id,
                        " ".join(
                            [
                                *[f"before{doc_id}"] * offset,
                                passage,
                                *[f"after{doc_id}"] * (doc_id % 3),
                            ]
                        ),
                    )
                )
    assert (
        sum(row.n_removed for row in assert_equals_brute_force(spark, rows, 50))
        == 31 * 31 * 50
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_dense_overlaps_match_brute_force(spark, unmerged, partitions):
    rng = random.Random(partitions)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(45))))
        for doc_id in rng.sample(range(-500, 500), 200)
    ]
    assert_equals_brute_force(spark, rows, 11, SMALL_COVER, partitions=partitions)


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_caching_hashes_across_batches_does_not_change_results(
    spark, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rng = random.Random(batch_rows)
    doc_ids = [*rng.choices(range(-90, 90), k=200), 2**63 - 1, -(2**63)]
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(45)))) for doc_id in doc_ids
    ]
    assert_equals_brute_force(spark, rows, 11, SMALL_COVER)


def test_passage_repeated_across_batches_is_emitted_once_per_task():
    def create_batch(doc_ids):
        texts = [f"{text(1, 60)} own{doc_id}" for doc_id in doc_ids]
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "text": texts,
                "version": [0, 0],
                "anchors": [[12], [12]],
            }
        )

    batches = [create_batch([first_id, first_id + 1]) for first_id in range(0, 100, 2)]
    anchors = substring_dedup._hash_anchors(iter(batches), 20, COVER)
    windows = substring_dedup._extend_anchors(iter(batches), 50, 30)
    for output_batches in (anchors, windows):
        hash_counts = Counter(
            key for batch in output_batches for key in batch["hash"].to_pylist()
        )
        assert len(hash_counts) > 500 and max(hash_counts.values()) == 1


def test_full_cache_evicts_hashes_without_false_hits():
    cache = RecentHashCache(slot_bits=4)
    doc_ids = np.arange(1000)
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 1000)
    cache.remember(doc_ids, hashes, doc_ids % 7)
    cached_ids = cache.recall(hashes, doc_ids % 7)
    assert (cached_ids == doc_ids).sum() == (cached_ids < 1000).sum() == 16
    assert (cache.recall(hashes, 7) >= 1000).all()


def test_hash_accessed_in_every_batch_is_never_evicted():
    cache = RecentHashCache(slot_bits=4)
    hot_hash = np.array([12345])
    rng = np.random.default_rng(0)
    cache.remember(np.array([-1]), hot_hash)
    for _ in range(20):
        assert cache.recall(hot_hash).tolist() == [-1]
        cache.remember(np.arange(1000), rng.integers(-(2**63), 2**63, 1000))


def test_handles_edge_case_rows_and_heavily_duplicated_passage(spark):
    passage, long_text = text(1, 60), text(2, 300_000)
    rows = [
        (None, passage),
        (None, None),
        (5, passage),
        (5, passage),
        (7, f"x {passage}"),
        (7, text(3, 61)),
        (7, "short"),
    ]
    rows += [
        (2**62, "a " * 200),
        (8, long_text),
        (9, f"x {long_text[:9000]}"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    rows += [
        (doc_id, passage if doc_id % 3 == 0 else text(doc_id, 60))
        for doc_id in range(100, 700)
    ]
    assert_equals_brute_force(spark, rows, 50)


def test_preserves_surrounding_text_and_other_columns(spark):
    shared = "a b c d e f g h"
    rows = [
        (1, shared),
        (2, f" Start\there\n{shared.replace(' ', '  ')}\n\nend.\n"),
        (3, None),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, rows), "N_WORDS", "version", "edit", "repeats"
    )
    actual = remove_repeated_passages(df, 8, SMALL_COVER).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [shared, " Start\there\nend.\n", None]
    assert actual[1][2:] == (
        "version",
        "edit",
        "repeats",
        "a.b c",
        "_carried_0",
        11,
        8,
        [(2, 10)],
    )


def test_rejects_invalid_difference_cover_and_window_shorter_than_period(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(create_documents_df(spark, []), 30)
