"""Tests for greedy string tiling against the textbook algorithm, and for contamination detection on synthetic data."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    text,
    with_conflicting_columns,
)
from windrun.llm import decontamination
from windrun.llm.decontamination import Thresholds
from windrun.operators.bounded import create_local_table

TOKENS = st.lists(st.integers(0, 2), max_size=30)
HASHES = np.random.default_rng(1).integers(0, 2**64, 3, np.uint64)


def brute_force(item, document, min_match):
    item, document, tiles = list(item), list(document), []

    def match_at(item_start, doc_start):
        pairs = [*zip(item[item_start:], document[doc_start:]), (None, None)]
        return (
            item_start,
            doc_start,
            next(
                i
                for i, (left, right) in enumerate(pairs)
                if left is None or left != right
            ),
        )

    while True:
        matches = [
            match_at(item_start, doc_start)
            for item_start in range(len(item))
            for doc_start in range(len(document))
        ]
        item_start, doc_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_match:
            return tiles
        item[item_start : item_start + length] = document[
            doc_start : doc_start + length
        ] = [None] * length
        tiles.append((item_start, doc_start, length))


def create_benchmark_df(spark, rows):
    return create_local_table(spark, list(rows), "item_id bigint, text string")


@given(TOKENS, TOKENS, st.integers(1, 4))
@settings(deadline=None, database=None, max_examples=300)
def test_greedy_tiles_match_brute_force(item, document, min_match):
    assert decontamination.greedy_tiles(
        HASHES[item], HASHES[document], min_match
    ) == brute_force(item, document, min_match)


@pytest.mark.parametrize("sieve_bits", [28, 6], ids=["roomy sieve", "overfull sieve"])
def test_finds_all_overlaps_in_one_scan_regardless_of_prefilter_saturation(
    spark, monkeypatch, sieve_bits
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(2)
    items = [rng.choices("abcd", k=rng.randrange(1, 14)) for _ in range(40)]
    texts = [rng.choices("abcd", k=rng.randrange(1, 40)) for _ in range(60)]
    expected = [
        (doc_id, item_id, tiles)
        for doc_id, document in enumerate(texts)
        for item_id, item in enumerate(items)
        if (tiles := brute_force(item, document, min(3, len(item))))
        and 2 * sum(tile[2] for tile in tiles) >= len(item)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    input_dfs = docs_df.mapInArrow(count_rows, docs_df.schema), create_benchmark_df(
        spark, enumerate(map(" ".join, items))
    )
    actual = decontamination.find_overlaps(*input_dfs, Thresholds(3, 0.5, 0)).collect()
    assert len(expected) > 300 and rows_read.value == len(texts)
    assert_same_rows(
        [(row.doc_id, row.item_id, list(map(tuple, row.tiles))) for row in actual],
        expected,
    )


def test_flags_verbatim_reordered_and_reformatted_items_but_not_shared_phrase(spark):
    item = generate_prose("item", 40)
    reordered = [
        word
        for start in (30, 10, 20, 0)
        for word in (*item[start : start + 10], "filler")
    ]
    reformatted = [f"“{word.capitalize().replace('Ss', 'ß')}”," for word in item]
    leaks = [item, reordered, reformatted, [*generate_prose(1, 200_000), *item]]
    clean_texts = [f"{text(2, 80)} {' '.join(item[:12])}", *EDGE_CASE_TEXTS]
    texts = [
        f"{text(3, 30)} {' '.join(leak)} {text(4, 30)}" for leak in leaks
    ] + clean_texts
    benchmark_df = create_benchmark_df(
        spark, [(7, " ".join(item))] * 2 + [(8, None), (9, ""), (10, "none")]
    )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)),
        "contaminated",
        "coverage",
        "items",
    )
    actual = (
        decontamination.flag_contaminated(
            docs_df, with_conflicting_columns(benchmark_df, "block")
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row[-3:] for row in actual] == [(True, [7], 1.0)] * len(leaks) + [
        (False, [], 0.0)
    ] * len(clean_texts)


def test_rows_with_null_or_duplicate_ids_are_evaluated_independently(spark):
    leak, clean = text(1, 30), text(2, 30)
    docs_df = create_documents_df(
        spark,
        [(None, leak), (None, clean), (1, leak), (1, clean), (1, clean), (2, None)],
    )
    filtered_df = decontamination.drop_contaminated(
        docs_df, create_benchmark_df(spark, [(None, leak)])
    )
    assert_same_rows(
        filtered_df.collect(), [(None, clean), (1, clean), (1, clean), (2, None)]
    )
    assert (
        decontamination.drop_contaminated(
            docs_df, create_benchmark_df(spark, [])
        ).count()
        == 6
    )


def test_flags_short_items_and_text_without_spaces(spark):
    sentence = "日本で一番高い山は何ですか"
    benchmark_df = create_benchmark_df(
        spark, [(1, "Who wrote Hamlet?"), (2, f"{sentence}？"), (3, "Xanadu")]
    )
    cases = [
        (f"{text(1, 50)} who wrote “Hamlet” {text(2, 50)}", [1]),
        ("Who wrote it? Hamlet.", []),
        (f"今日の問題は{sentence}という質問です。", [2]),
        ("日本で一番長い川を見に行きました。", []),
        ("In Xanadu", [3]),
    ]
    flagged_df = decontamination.flag_contaminated(
        create_documents_df(spark, enumerate(doc_text for doc_text, _ in cases)),
        benchmark_df,
    )
    assert [row.item_ids for row in flagged_df.orderBy("doc_id").collect()] == [
        expected_ids for _, expected_ids in cases
    ]


def test_shared_boilerplate_generates_no_candidate_pairs(spark, monkeypatch):
    boilerplate = "which of the following is true"
    materialized = {}
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda *args: materialized.setdefault(args[1], original_materialize(*args)),
    )
    items = [f"{boilerplate} {text(f'item {i}', 15)}" for i in range(200)]
    texts = [f"{boilerplate} {text(i, 30)}" for i in range(200)] + [items[7]]
    overlaps_df = decontamination.find_overlaps(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
    )
    assert (
        overlaps_df.select("doc_id", "item_id").collect() == [(200, 7)]
        and materialized["pairs"].count() == 1
    )
