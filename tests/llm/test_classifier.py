"""Tests for the subword classifier: feature extraction, held-out accuracy and invariance properties."""

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    text,
    with_conflicting_columns,
    words,
)
from windrun.llm import classifier, jobs
from windrun.llm.words import HASH_BASES
from windrun.operators.bounded import create_local_table

SETTINGS = classifier.Settings(classes=3, bucket_bits=14, shard_rows=100)
SUFFIXES = ["xq", "zzy", "wob"]


def generate_class_text(seed, label):
    """Generate synthetic text whose class is indicated only by its word suffixes."""
    return " ".join(word + SUFFIXES[label] for word in generate_prose(seed, 12))


def reference_probabilities(doc_text, weights, config):
    """Compute class probabilities one word and character n-gram at a time, without precomputation."""
    doc_words, tokens, hashes = words(doc_text), [], []
    for pos, word in enumerate(doc_words):
        is_repeated = any(
            doc_words[start : start + 3] == doc_words[pos - 2 : pos + 1]
            for start in range(pos - 2)
        )
        tokens += [word, *["<repeated>"] * is_repeated]
    for token in tokens:
        ngrams = [
            f" {token} "[i : i + size]
            for size in config.gram_sizes
            for i in range(len(token) + 3 - size)
        ]
        hashes.append(xxh3_64_intdigest(token))
        hashes += [
            reduce(
                lambda acc, char: (acc + ord(char)) * HASH_BASES[0] % 2**64, ngram, 1
            )
            for ngram in ngrams
        ]
    embeddings, output_weights, bias = config.layers(weights)
    mean_embedding = embeddings[
        [hash_value >> 64 - config.bucket_bits for hash_value in hashes]
    ].sum(axis=0) / max(len(hashes), 1)
    exp_logits = np.exp(output_weights @ mean_embedding + bias)
    return exp_logits / exp_logits.sum()


def test_scores_match_reference_softmax_of_mean_embeddings(spark):
    weights = (
        np.random.default_rng(1)
        .normal(size=len(SETTINGS.initial_weights()))
        .astype(np.float32)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(text(size, size) for size in range(1, 40, 3)),
        f"{text(1, 6)} and {text(1, 6)}",
    ]
    scored_df = (
        classifier.Classifier(SETTINGS, weights)
        .score(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
    )
    expected = [
        reference_probabilities(doc_text, weights, SETTINGS)[1] for doc_text in texts
    ]
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-5
    )


def test_training_step_matches_finite_difference_gradient(spark, monkeypatch):
    config = classifier.Settings(
        classes=3, bucket_bits=5, dimensions=3, rounds=1, epochs=1, learning_rate=1.0
    )
    initial_weights = np.random.default_rng(1).normal(
        size=len(config.initial_weights())
    )
    doc_text = "a b c a b c words"
    monkeypatch.setattr(
        classifier.Settings,
        "initial_weights",
        lambda _: initial_weights.astype(np.float32),
    )
    model = classifier.train_classifier(
        create_local_table(spark, [(doc_text, 2)], "text string, label int"), config
    )

    def loss(weights):
        return -np.log(reference_probabilities(doc_text, weights, config)[2])

    gradient = [
        (loss(initial_weights + step) - loss(initial_weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(initial_weights))
    ]
    assert initial_weights - model.weights == pytest.approx(gradient, abs=1e-5)


def test_word_and_ngram_features_are_independent_of_context():
    def count_features(*tokens):
        word_indices, buckets = classifier.word_features(
            pa.array([word.encode() for word in tokens]), classifier.Settings()
        )
        return [
            Counter(buckets[word_indices == i].tolist()) for i in range(len(tokens))
        ]

    short, first, second = count_features("é", "where", "here")
    assert [counts.total() for counts in (short, first, second)] == [2, 10, 8]
    assert (first & second).total() == len(["her", "ere", "re ", "here", "ere "])
    assert count_features("here", "é") == [second, short]


def test_held_out_recall_is_high_for_both_classes(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out = (
        jobs.quality_scores(spark, large_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    recall = (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    assert recall[1] > 0.98 and recall[0] > 0.9


def test_classifies_unseen_words_by_suffix_regardless_of_partitioning(spark, out):
    rows = [(generate_class_text(seed, seed % 3), seed % 3) for seed in range(240)] + [
        (None, 1),
        ("x", None),
        ("x", 7),
    ]
    train_df = create_local_table(spark, rows + rows[:9], "text string, label int")
    model, repartitioned_model = (
        classifier.train_classifier(train_df.repartition(num_partitions), SETTINGS)
        for num_partitions in (1, 4)
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    repartitioned_model.save(spark, out)
    model = classifier.Classifier.load(spark, out)

    texts = [f"novel{suffix} other{suffix}" for suffix in SUFFIXES] + [
        *EDGE_CASE_TEXTS,
        text(1, 400_000),
    ]
    scored_df = model.score(
        with_conflicting_columns(create_documents_df(spark, enumerate(texts)), "score"),
        label=2,
    ).orderBy("doc_id")
    scores = [row.score for row in scored_df.collect()]
    assert max(scores[:2]) < 0.2 and scores[2] > 0.6
    assert scores[3] == scores[4] == scores[5] and all(
        0 <= score <= 1 for score in scores
    )


def test_sample_respects_size_limit_and_deduplicates_ids(spark):
    docs_df = create_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d"), (5, "e")]
    )
    labels_df = create_local_table(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)], "doc_id bigint, good int"
    )
    assert_same_rows(
        classifier.sample_labelled_documents(
            with_conflicting_columns(docs_df, "label"), labels_df, "good"
        ).collect(),
        [("a", 1), ("", 0)],
    )
    assert (
        classifier.sample_labelled_documents(docs_df, labels_df, "good", size=1).count()
        == 1
    )


def test_empty_training_set_gives_uniform_probabilities(spark):
    model = classifier.train_classifier(
        create_local_table(spark, [], "text string, label int"), SETTINGS
    )
    assert model.score(
        create_documents_df(spark, [(1, "any text")])
    ).first().score == pytest.approx(1 / 3)
