"""Text classifier based on subword embeddings (Joulin et al., 2016), trained with stochastic gradient descent in NumPy.

Each word and each of its character n-grams is hashed to a learned embedding. A text is represented by its mean
embedding, which a softmax layer maps to class probabilities. Averaging cannot capture repetition, so a marker token
with its own embeddings is inserted after each word n-gram that already occurred in the same text.
"""

import json
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.llm.corpus import PassthroughColumns, text_or_empty
from windrun.llm.tasks import chunks, make_text_udf
from windrun.llm.words import (
    HASH_BASES,
    sizes_to_bounds,
    hash_values,
    to_python_values,
    ragged_range,
    rolling_hashes,
    split_words,
)
from windrun.operators.averaging import train_round
from windrun.operators.bounded import create_local_table
from windrun.operators.splits import is_sampled
from windrun.workspace import materialize

SAMPLE_SIZE = 16_000

_REPEAT_WORDS = 3
_REPEAT_MARKER = pa.array([b"<repeated>"], pa.large_binary())


class Settings(NamedTuple):
    """Model and training hyperparameters. Each of the `rounds` runs `epochs` passes over shards of `shard_rows`."""

    classes: int = 2
    bucket_bits: int = 17
    dimensions: int = 8
    gram_sizes: tuple[int, ...] = (3, 4)
    rounds: int = 3
    epochs: int = 3
    shard_rows: int = 1500
    learning_rate: float = 2.0
    seed: int = 42

    def initial_weights(self) -> np.ndarray:
        """Return flat weights with small random embeddings and a zero-initialized output layer."""
        embeddings = (
            np.random.default_rng(self.seed).uniform(
                -1, 1, self.dimensions << self.bucket_bits
            )
            / self.dimensions
        )
        return np.append(
            embeddings, np.zeros(self.classes * (self.dimensions + 1))
        ).astype(np.float32)

    def layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the flat weights into views of the embeddings, output weights and output bias."""
        matrix = weights[: -self.classes].reshape(-1, self.dimensions)
        return (
            matrix[: -self.classes],
            matrix[-self.classes :],
            weights[-self.classes :],
        )


@dataclass(frozen=True)
class Classifier:
    """A trained model whose size depends only on its settings."""

    settings: Settings
    weights: np.ndarray

    def score(self, documents: DataFrame, label: int = 1) -> DataFrame:
        """Add a `score` column with the probability of `label`, based only on each row's full `text`.

        Requires no shuffle. Null texts and texts without words are scored from the output bias alone. An existing
        `score` is replaced, and all other columns pass through. Empty input produces empty output.
        """
        embeddings, output_weights, bias = self.settings.layers(self.weights)
        # Averaging and the output layer are both linear, so the logits can be precomputed per bucket.
        bucket_logits = documents.sparkSession.sparkContext.broadcast(
            output_weights @ embeddings.T
        )
        predict = partial(
            _predict_probabilities,
            settings=self.settings,
            bucket_logits=bucket_logits,
            bias=bias.copy(),
            label=label,
        )
        passthrough = PassthroughColumns(documents, "text")
        score = make_text_udf(documents.sparkSession, predict, "double")(
            text_or_empty()
        )
        return passthrough.restore(
            passthrough.table.withColumn("score", score), "score"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row."""
        row = json.dumps(self.settings._asdict()), self.weights.tobytes()
        create_local_table(
            spark, [row], "settings string, weights binary"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a model written by `save`."""
        settings, weights = spark.read.parquet(path).first()
        return cls(Settings(**json.loads(settings)), np.frombuffer(weights, np.float32))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Sample up to `size` rows of `text` and `label` by `doc_id` hash. `label` names the label column in `labels`.

    Rows with a null id or label are dropped. Ids are deduplicated, keeping the highest label and the first text in
    sort order. The sampled ids are few enough to broadcast, so selecting their texts requires no shuffle.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label).cast("int").alias("label")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    # Oversample first, so that the exact selection sorts at most a few times `size` rows.
    candidates = doc_labels.where(
        is_sampled("doc_id", (2 * size + 100) / max(doc_labels.count(), 1))
    )
    sampled_labels = candidates.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )


def train_classifier(
    examples: DataFrame, settings: Settings = Settings()
) -> Classifier:
    """Train a classifier on all rows of `text` and `label`, where labels are zero-based class indices.

    Rows with a null or out-of-range label are dropped, and null text is treated as empty. Duplicate rows all count.
    With no examples, all classes are equally likely. The result is independent of row order and partitioning.
    """
    valid_examples = examples.where(F.col("label").between(0, settings.classes - 1))
    training_data = materialize(
        valid_examples.select(
            text_or_empty().alias("text"), F.col("label").cast("int")
        ),
        "examples",
    )
    num_shards = max(1, -(-training_data.count() // settings.shard_rows))
    weights = settings.initial_weights()
    for round_index in range(settings.rounds):
        row_hash = F.xxhash64(F.lit(settings.seed + round_index), "text", "label")
        sharded = training_data.select(
            "*",
            row_hash.alias("draw"),
            F.pmod(row_hash, F.lit(num_shards)).alias("shard"),
        )
        weights = train_round(
            sharded,
            num_shards,
            weights,
            partial(_run_sgd, settings=settings, number=round_index),
        )
    return Classifier(settings, weights)


def word_features(words: pa.Array, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash bucket. Features are words and their space-padded character n-grams."""
    padded_text = b" ".join([b"", *to_python_values(words), b""]).decode(
        errors="replace"
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    char_to_word = np.cumsum(code_points == 0x20) - 1
    word_indices = [np.arange(len(words))]
    hashes = [hash_values(words)]
    ngram_hashes = np.ones(len(code_points) + 1, np.uint64)
    for size in range(1, max(settings.gram_sizes, default=0) + 1):
        ngram_hashes = (ngram_hashes[:-1] + code_points[size - 1 :]) * np.uint64(
            HASH_BASES[0]
        )
        if size in settings.gram_sizes:
            start_word = char_to_word[: len(ngram_hashes)]
            end_word = char_to_word[max(size - 2, 0) :][: len(ngram_hashes)]
            within_word = (start_word == end_word) & (start_word < len(words))
            word_indices.append(start_word[within_word])
            hashes.append(ngram_hashes[within_word])
    return np.concatenate(word_indices), (
        np.concatenate(hashes) >> np.uint64(64 - settings.bucket_bits)
    ).astype(np.int32)


def _tokenize_with_markers(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, token ids and token count per text, all including repeat markers."""
    words = split_words(texts)
    vocabulary, token_ids = words.distinct()
    row_indices, positions = words.windows(_REPEAT_WORDS)
    starts = words.bounds[row_indices] + positions
    ngram_hashes = rolling_hashes(hash_values(vocabulary)[token_ids], _REPEAT_WORDS)[
        starts
    ]
    is_repeat = (
        pd.Series(ngram_hashes + row_indices.astype(np.uint64)).duplicated().to_numpy()
    )
    marked_token_ids = np.insert(
        token_ids, starts[is_repeat] + _REPEAT_WORDS, len(vocabulary)
    )
    token_counts = words.counts + np.bincount(
        row_indices[is_repeat], minlength=len(texts)
    )
    return (
        pa.concat_arrays([vocabulary, _REPEAT_MARKER]),
        marked_token_ids,
        token_counts,
    )


def _text_features(
    texts: pa.Array, settings: Settings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    vocabulary, token_ids, token_counts = _tokenize_with_markers(texts)
    word_indices, buckets = word_features(vocabulary, settings)
    buckets = buckets[np.argsort(word_indices, kind="stable")]
    feature_counts = np.bincount(word_indices, minlength=len(vocabulary))
    starts = sizes_to_bounds(feature_counts)
    features = []
    for text_token_ids in np.split(token_ids, sizes_to_bounds(token_counts)[1:-1]):
        token_indices, offsets = ragged_range(feature_counts[text_token_ids])
        unique_buckets, counts = np.unique(
            buckets[starts[text_token_ids[token_indices]] + offsets], return_counts=True
        )
        features.append(
            (unique_buckets, (counts / max(len(token_indices), 1)).astype(np.float32))
        )
    return features


def _run_sgd(
    weights: np.ndarray, rows: pa.Table, settings: Settings, number: int
) -> float:
    """Update `weights` in place with per-example SGD, decaying the learning rate linearly to zero over all rounds."""
    embeddings, output_weights, bias = settings.layers(weights)
    sorted_rows = rows.sort_by("draw")
    texts = sorted_rows["text"].combine_chunks()
    labels = sorted_rows["label"].to_pylist()
    features = [
        text_features
        for chunk in chunks(texts)
        for text_features in _text_features(texts[chunk], settings)
    ]
    rng = np.random.default_rng([settings.seed, number])
    example_order = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(settings.epochs)]
    ).tolist()
    for step, row_index in enumerate(example_order):
        buckets, frequencies = features[row_index]
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ bucket_embeddings
        error = _softmax(output_weights @ mean_embedding + bias)
        error[labels[row_index]] -= 1
        error *= settings.learning_rate * (
            1 - (number + step / len(example_order)) / settings.rounds
        )
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, error @ output_weights
        )
        output_weights -= np.outer(error, mean_embedding)
        bias -= error / len(example_order) ** 0.5
    return len(labels)


def _predict_probabilities(
    texts: pa.Array,
    settings: Settings,
    bucket_logits: Broadcast,
    bias: np.ndarray,
    label: int,
) -> pa.Array:
    vocabulary, token_ids, token_counts = _tokenize_with_markers(texts)
    word_indices, buckets = word_features(vocabulary, settings)
    row_indices = np.repeat(np.arange(len(texts)), token_counts)

    def sum_per_text(feature_values: np.ndarray | None) -> np.ndarray:
        return np.bincount(
            row_indices,
            np.bincount(word_indices, feature_values, len(vocabulary))[token_ids],
            len(texts),
        )

    mean_logits = np.array(
        [sum_per_text(logits[buckets]) for logits in bucket_logits.value]
    ) / np.maximum(sum_per_text(None), 1)
    return pa.array(_softmax(mean_logits + bias[:, None])[label])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
