"""Test SimHash groups against reference fingerprints computed bit by bit and an all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    text,
    with_conflicting_columns,
)
from windrun.llm import simhash
from windrun.llm.components import connected_components
from windrun.operators.bounded import create_local_table


def fingerprint(value):
    tokens = (
        re.sub("[A-Z]", lambda match: match[0].lower(), value or "").encode().split()
    )
    shingles = [
        tokens[start : start + 3]
        for start in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_component_labels(fingerprints, labels, radius=3):
    bits = np.array(fingerprints, np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def test_fingerprints_and_groups_match_brute_force(spark, unmerged):
    edited_words = generate_prose(1, 400)
    texts = [*EDGE_CASE_TEXTS, "TWO\u00a0WORDS\n\nÀb", "a b c d", text(2, 40_000)]
    for step in range(40):
        edited_words[step * 9] = f"edit{step}"
        texts += [" ".join(edited_words), text(step + 3, 30), "the same copy again"]
    doc_ids = random.Random(1).sample(range(-999, 999), len(texts))
    expected = list(map(fingerprint, texts))
    components = reference_component_labels(expected, doc_ids)
    assert len(set(components)) < len(set(expected)) - 5
    actual = simhash.group_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, zip(doc_ids, texts)), "fingerprint", "first"
        )
    ).collect()
    assert_same_rows(
        [(row[0], row[1] % 2**64, row[2]) for row in actual],
        zip(doc_ids, expected, components),
    )


@pytest.mark.parametrize(
    "radius, tile_size, fields",
    [(3, 1024, 16), (3, 2, None), (5, 16, None), (0, 64, None)],
)
def test_tile_pruning_preserves_connected_components(
    spark, monkeypatch, radius, tile_size, fields
):
    if fields:
        monkeypatch.setattr(
            simhash, "_field_widths", lambda *_args: [64 // fields] * fields
        )
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    while len(fingerprints) < 2000:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2)))
        )
    signed = np.unique(np.array(fingerprints, np.uint64)).view(np.int64)
    df = create_local_table(spark, list(zip(signed.tolist())), "fingerprint bigint")
    roots = dict(
        connected_components(simhash.link_fingerprints(df, radius, tile_size)).collect()
    )
    assert [
        roots.get(value, value) for value in signed.tolist()
    ] == reference_component_labels(signed.view(np.uint64), signed, radius)


def test_connected_components_merges_chain_and_star_graphs_across_tasks(spark):
    chain = random.Random(1).sample(range(1, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, leaf) for leaf in range(1000, 1300)),
        (0, 0),
    ]
    result_df = connected_components(
        create_local_table(spark, edges, "a bigint, b bigint"), edges_per_task=150
    )
    expected = [(node, min(chain)) for node in sorted(chain)[1:]] + [
        (node, 1000) for node in (*range(1001, 1300), 9999)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (text(seed, 50) for seed in range(4))
    rows = [
        (None, text_a),
        (4, text_a),
        (4, text_a),
        (6, text_a),
        (4, text_b),
        (None, text_c),
        (None, text_c),
        (6, text_d),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows), "identity", "copy")
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "identity",
        "copy",
        "a.b c",
        "_carried_0",
    ]
    assert_same_rows(
        [row[:2] for row in deduplicated_df.collect()],
        [(4, text_a), (4, text_b), (None, text_c), (6, text_d), (8, None)],
    )


def test_deduplication_does_not_shuffle_texts_twice(
    spark, small_dir, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    simhash.drop_near_duplicates(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).explain()
    assert "Exchange" not in capsys.readouterr().out.partition("LeftSemi")[0]
