"""Test MinHash groups against all-pairs Jaccard similarity, and the candidate join against signature distances."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    text,
    with_conflicting_columns,
)
from windrun.llm import linking, minhash
from windrun.llm.minhash import Settings
from windrun.operators import joins
from windrun.operators.bounded import create_local_table


def shingles(doc_text, width=5):
    words = (doc_text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_component_labels(items, is_linked):
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and is_linked(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force(texts):
    shingle_sets = [shingles(doc_text) for doc_text in texts]
    labels = reference_component_labels(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= 85 * len(a | b)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return words


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_candidate_join_links_exactly_the_signatures_within_max_distance(spark, errors):
    rng = random.Random(errors)
    settings = Settings(chunks=3, chunk_size=6, chunk_errors=errors, bits=3)
    signatures = []
    for _ in range(60):
        original = [rng.randrange(8) for _ in range(18)]
        signatures.append(original)
        # Spread mismatches as evenly as possible, so at max_distance only one chunk is within the error tolerance.
        for distance in rng.choices(
            [settings.max_distance, settings.max_distance + 1], k=3
        ):
            chunk_positions = [
                rng.sample(range(start, start + 6), 6)
                for start in rng.sample([0, 6, 12], 3)
            ]
            changed = [pos for positions in zip(*chunk_positions) for pos in positions][
                :distance
            ]
            signatures.append(
                [
                    (x + rng.randint(1, 7) * (pos in changed)) % 8
                    for pos, x in enumerate(original)
                ]
            )
    labels = reference_component_labels(
        signatures, lambda a, b: np.not_equal(a, b).sum() <= settings.max_distance
    )
    df = create_local_table(
        spark, list(enumerate(signatures)), "node bigint, signature array<smallint>"
    )
    actual = (
        minhash.find_candidate_groups(df, settings, tile_size=2)
        .select("node", "group")
        .collect()
    )
    assert_same_rows(
        actual,
        [(node, label) for node, label in enumerate(labels) if labels.count(label) > 1],
    )
    assert 60 < len(set(labels)) < 200


def test_groups_match_brute_force_near_threshold_with_chains_and_small_tiles(
    spark, unmerged, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    rng = random.Random(3)
    chain = [generate_prose("chain", 90)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], rng, 1))
    clusters = [
        apply_random_edits(generate_prose(seed, 80), rng, rng.randrange(3))
        for seed in range(12)
        for _ in range(seed + 1)
    ]
    without_original = [
        apply_random_edits(generate_prose("absent", 70), rng, 1) for _ in range(60)
    ]
    with_boilerplate = [
        generate_prose("footer", 40) + generate_prose(f"own {seed}", 15)
        for seed in range(30)
    ]
    # 17 of 20 shingles are exactly 85%, and 16 of 19 are just under.
    boundary_docs = [
        generate_prose("at", 24),
        generate_prose("at", 21),
        generate_prose("under", 23),
        generate_prose("under", 20),
    ]
    long_docs = [
        generate_prose("long", 30_000),
        generate_prose("long", 26_000),
        generate_prose("long", 22_000),
        generate_prose("long", 19_000),
    ]
    texts = [
        " ".join(words)
        for words in (
            *chain,
            *clusters,
            *without_original,
            *with_boilerplate,
            *boundary_docs,
            *long_docs,
        )
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words Àb",
        "two words àb",
        "a a a a a",
        "a a a a",
    ]
    rng.shuffle(texts)
    result_df = minhash.group_similar(
        create_documents_df(spark, enumerate(texts)), tile_size=8
    )
    assert_same_rows(result_df.collect(), brute_force(texts))


def test_large_near_duplicate_group_is_linked_via_original_without_tiling(
    spark, monkeypatch
):
    original = generate_prose(1, 70)
    tile_counts = []
    original_materialize = linking.materialize

    def materialize_spy(df, label):
        materialized_df = original_materialize(df, label)
        tile_counts.extend([materialized_df.count()] * (label == "tiles"))
        return materialized_df

    monkeypatch.setattr(linking, "materialize", materialize_spy)
    near_duplicates = [
        [*original[: i % 70], f"w{i}", *original[i % 70 + 1 :]] for i in range(1500)
    ]
    result_df = minhash.group_similar(
        create_documents_df(
            spark, enumerate(map(" ".join, [*near_duplicates, original]))
        )
    )
    assert result_df.groupBy("component_id").count().collect() == [
        (0, 1501)
    ] and tile_counts == [0, 0]


def test_signature_agreement_estimates_jaccard_similarity():
    texts = [
        f"{text(seed, 174)} {text(f'{seed} {side}', 15)}"
        for seed in range(400)
        for side in "ab"
    ]
    signatures = minhash.compute_signatures(
        *minhash.shingle_sets(pa.array(texts), 5), Settings()
    )
    distances = (signatures[0::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(120 * 0.15, rel=0.04)
    assert (
        distances.var() == pytest.approx(120 * 0.15 * 0.85, rel=0.25)
        and Settings().miss_probability < 1e-6
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    text_a = text(1, 30)
    text_b = text(2, 30)
    text_c = text(3, 30)
    rows = [
        (None, text_a),
        (4, text_a),
        (4, text_a),
        (4, text_b),
        (2, text_b),
        (None, text_c),
        (None, None),
        (7, ""),
        (8, ""),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, rows), "node", "digest", "kept", "text_hash"
    )
    expected = [
        (4, False),
        (4, True),
        (4, True),
        (2, False),
        (2, True),
        *[(None, False)] * 2,
        (7, True),
        (8, True),
    ]
    actual = minhash.group_similar(df).collect()
    assert_same_rows(
        actual,
        [(row[0], len(shingles(row[1])), *rest) for row, rest in zip(rows, expected)],
    )


@pytest.mark.parametrize(
    "chosen", [Settings(shingle_words=0), Settings(chunk_errors=6), Settings(bits=17)]
)
def test_rejects_invalid_settings(spark, chosen):
    with pytest.raises(ValueError):
        minhash.group_similar(create_documents_df(spark, []), chosen)
