"""Test the attention model against a per-token reference and numerical gradients, and evaluate it on held-out texts."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    text,
    with_conflicting_columns,
)
from windrun.llm import lm_scoring
from windrun.llm.attention import Network, ModelShape

SHAPE = ModelShape(context=6, stride=4, width=4, classes=4, embedded=6)
COUNTS = np.array([40, 3, 0, 25, 9, 9, 1, 14, 5.0])
EOS_ID = len(COUNTS) - 1
NETWORK = Network.from_counts(COUNTS, SHAPE)
WEIGHTS = np.random.default_rng(1).normal(0, 0.6, len(NETWORK.initial_weights(0)))


def next_token_probabilities(window):
    """Return the next-token distribution for a window prefix. Later token IDs are never passed in."""
    layers = NETWORK.layers(WEIGHTS)
    inputs = layers.embedding[NETWORK.rows[window]] + layers.position[: len(window)]
    attention = np.exp(inputs @ (inputs[-1] @ layers.query))
    hidden = inputs[-1] + attention / attention.sum() @ (inputs @ layers.value)
    class_scores = NETWORK.priors * np.exp(layers.output @ np.tanh(hidden))
    return (class_scores / class_scores.sum())[NETWORK.classes] * np.exp(
        NETWORK.log_shares
    )


def brute_force(token_ids):
    pad_length = SHAPE.context - SHAPE.stride + 1
    log_prob = 0.0
    padded = [*[EOS_ID] * pad_length, *token_ids]
    for pos, token in enumerate([*token_ids, EOS_ID]):
        probabilities = next_token_probabilities(
            padded[pos - pos % SHAPE.stride : pos + pad_length]
        )
        assert probabilities.sum() == pytest.approx(1)
        log_prob += math.log(probabilities[token])
    return log_prob


def test_batched_scoring_matches_causal_per_token_reference():
    texts = [
        np.random.default_rng(size).integers(0, EOS_ID, size)
        for size in (0, 1, 3, 4, 5, 8, 3000, 0)
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    actual = NETWORK.log_probabilities(WEIGHTS, np.concatenate(texts), offsets)
    assert actual == pytest.approx(
        [brute_force(token_ids.tolist()) for token_ids in texts]
    )


def test_gradient_matches_finite_differences():
    token_ids = np.array([0, 3, 3, 2, 7, 1, 0, 4, 6])
    offsets = np.array([0, 9])
    gradient = np.zeros(len(WEIGHTS))
    windows = NETWORK.windows(token_ids, offsets)
    ((_, *batch),) = NETWORK.batches(windows, np.arange(len(windows.starts)))
    NETWORK.differentiate(NETWORK.layers(WEIGHTS), NETWORK.layers(gradient), *batch)

    def loss(weights):
        return -NETWORK.log_probabilities(weights, token_ids, offsets)[0] / 10

    numerical_gradient = [
        (loss(WEIGHTS + step) - loss(WEIGHTS - step)) / 2e-6
        for step in 1e-6 * np.eye(len(WEIGHTS))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("tokens, epochs", [(7, 1), (7, 3), (90_000, 1), (90_000, 3)])
def test_every_token_is_a_target_once_per_epoch(monkeypatch, tokens, epochs):
    target_counts = []
    monkeypatch.setattr(
        Network, "differentiate", lambda *args: target_counts.append(args[-1].sum())
    )
    NETWORK.train(
        WEIGHTS.copy(), np.zeros(tokens, int), np.array([0, tokens]), 0.01, 1, epochs
    )
    assert sum(target_counts) == epochs * (tokens + 1)


def test_scores_full_texts_with_custom_tokenizer(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = ["the cat sat.", " a\n\nb  c", text(1, 30_000)]
    model, scored_df = lm_scoring.train_and_score(
        create_documents_df(spark, enumerate(texts)), F.lit(False), tokenizer_file=path
    )
    for row, encoding in zip(
        scored_df.orderBy("doc_id").collect(),
        Tokenizer.from_file(path).encode_batch(texts),
    ):
        (log_prob,) = model.network.log_probabilities(
            model.weights, encoding.ids, np.array([0, len(encoding)])
        )
        assert (row.n_subwords, row.score) == (
            len(encoding) + 1,
            pytest.approx(log_prob / math.log(10)),
        )


def test_model_learns_long_range_dependency_and_ignores_held_out_rows(spark):
    # Synthetic sentences in which the last word depends on the word four positions earlier.
    pairs = [("cat", "milk"), ("dog", "bone"), ("bird", "seed"), ("cow", "grass")]
    rng = random.Random(1)

    def generate_document(shift):
        return " ".join(
            f"{pairs[n][0]} wants some more {pairs[(n + shift) % 4][1]}"
            for n in rng.choices(range(4), k=400)
        )

    train_rows = [(doc_id, generate_document(0)) for doc_id in range(2, 1200)]
    eval_rows = [(0, generate_document(0)), (1, generate_document(1))]
    settings = lm_scoring.Settings(common_words=3)

    def train_and_evaluate(rows, partitions):
        model, scored_df = lm_scoring.train_and_score(
            create_documents_df(spark, rows, partitions), F.col("doc_id") < 2, settings
        )
        return model, scored_df.filter("doc_id IN (0, 1)").orderBy("doc_id").collect()

    model, (matched, mismatched) = train_and_evaluate(train_rows + eval_rows, 2)
    assert (
        matched.score > -400 * math.log10(4) * 1.3
        and mismatched.score < 2 * matched.score
    )
    assert (
        mismatched.base_score == pytest.approx(matched.base_score, rel=0.01)
        and matched.n_known == matched.n_tokens == 2001
    )
    _, perturbed = train_and_evaluate(
        [(-doc_id, generate_document(2)) for doc_id in range(1, 50)]
        + eval_rows
        + train_rows,
        5,
    )
    for rescored in (
        perturbed,
        model.score(create_documents_df(spark, eval_rows)).orderBy("doc_id").collect(),
    ):
        assert [row.score for row in rescored] == pytest.approx(
            [matched.score, mismatched.score], rel=1e-5
        )


def test_duplicate_rows_are_distributed_across_shards(spark, monkeypatch):
    shard_sizes = []

    def record_shard_sizes(df, _shards, weights, _trainer):
        shard_sizes.extend(size for _, size in df.groupBy("shard").count().collect())
        return weights

    monkeypatch.setattr(lm_scoring, "train_round", record_shard_sizes)
    duplicates_df = create_documents_df(spark, [(1, "the cat sat")] * 3000)
    lm_scoring.train_and_score(
        duplicates_df, F.lit(False), lm_scoring.Settings(shard_tokens=2000)
    )
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 600


def test_edge_case_rows_get_uniform_scores_without_training_data(spark):
    rows = [(None, doc_text) for doc_text in [*EDGE_CASE_TEXTS * 2, text(1, 300_000)]]
    df = with_conflicting_columns(
        create_documents_df(spark, rows), "held_out", "score", "row"
    )
    scored = lm_scoring.train_and_score(df, F.col("doc_id") > 0)[1].collect()
    assert len(scored) == len(rows) and {row[1:2] + row[3:6] for row in scored} == {
        (True, 0, 0, 0.0)
    }
    assert [row.score for row in scored] == pytest.approx(
        [-row.n_subwords * math.log10(49_409) for row in scored]
    )
