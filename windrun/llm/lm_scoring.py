"""Score documents with a self-attention language model trained on the corpus, and with a unigram baseline.

Word counts, subword counts and gradient descent all use every training document, with no sampling.
The first round trains on a single shard, and each later round averages about eight times as many shards, so the
number of rounds is logarithmic in the corpus size.

The word vocabulary grows with the corpus, so it stays in a DataFrame. A bounded number of the most frequent words
are broadcast, which removes the hot keys from the join that looks up the counts of the remaining words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrun.llm.attention import Network, ModelShape
from windrun.llm.corpus import PassthroughColumns, text_or_empty
from windrun.llm.subwords import Encoder, broadcast_tokenizer, load_encoder
from windrun.llm.tasks import CHUNK_BYTES, iter_chunks, make_text_udf
from windrun.llm.words import (
    WordIndex,
    to_binary_array,
    sizes_to_bounds,
    flatten_values,
    split_words,
)
from windrun.operators.averaging import train_round
from windrun.operators.batches import Batches, map_batches
from windrun.operators.joins import lookup_join
from windrun.session import changed_settings
from windrun.workspace import materialize

_COMMON_WORD_BYTES = 32
_ROUND_GROWTH = 8
# Keep Arrow batches small: several off-heap copies of each are held while it is transferred to Python.
_SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES)
}
# Number of chunks whose word counts a task pre-aggregates before the shuffle.
_CHUNKS_PER_COUNT = 16
_ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, n_words bigint, common_words bigint, common_sum double, "
    "rare_words array<binary>, ids binary"
)


class Settings(NamedTuple):
    """Training settings. Each task makes `epochs` passes over about `shard_tokens` subwords.

    At most `common_words` word counts are broadcast. The model needs about a million subwords to learn useful
    attention patterns, so use more epochs for a smaller corpus.
    """

    shape: ModelShape = ModelShape()
    epochs: int = 1
    learning_rate: float = 0.012
    shard_tokens: int = 2_000_000
    common_words: int = 400_000
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A trained attention model and its tokenizer, for scoring new documents."""

    tokenizer: str
    network: Network
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` column computed from `text` as in `train_and_score`. Requires no shuffle."""
        spark = documents.sparkSession
        passthrough = PassthroughColumns(documents, "text")
        score_udf = make_text_udf(
            spark,
            partial(_score_texts, model=spark.sparkContext.broadcast(self)),
            "double",
        )
        return passthrough.restore(
            passthrough.table.withColumn("score", score_udf(text_or_empty())), "score"
        )


class _UnigramStats(NamedTuple):
    """Training set word `counts`, a lookup of the `common` words, and the total and distinct number of words."""

    counts: DataFrame
    common: tuple[WordIndex, np.ndarray]
    words: int
    distinct: int


def train_and_score(
    documents: DataFrame,
    held_out: Column,
    settings: Settings = Settings(),
    tokenizer_file: str | None = None,
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where `held_out` is false and score the full `text` of every row, tokenizing only once.

    Texts are ASCII-lowercased. A text's tokens are its words plus one end-of-sequence (EOS) token. The scores
    DataFrame has `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two log10
    probabilities of the text: `base_score` from a unigram model with add-one smoothing, and `score` from the
    attention model over its `n_subwords` subwords.

    A null or empty text consists of just the EOS token. A null `held_out` is treated as true. Every row is used and
    returned, even if its `doc_id` is null or duplicated. Without training rows, all subword ids are equally likely.
    Other columns are ignored regardless of their names. Empty input produces no scores.
    """
    spark = documents.sparkSession
    is_held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), is_held_out, text_or_empty().alias("text")
    )
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    encoder = Encoder(tokenizer.value)
    vocab_size = encoder.size
    id_type = encoder.id_type
    with changed_settings(spark, _SMALL_BATCH_CONFIG):
        unigrams = _count_words(
            texts.filter("NOT held_out").select("text"), settings.common_words
        )
        encode_fn = partial(
            _encode,
            tokenizer=tokenizer,
            common=spark.sparkContext.broadcast(unigrams.common),
        )
        with_row_ids = map_batches(texts, encode_fn, _ENCODED_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
        encoded = materialize(with_row_ids, "encoded")

    train_df = encoded.filter("NOT held_out")
    counts = _count_subwords(train_df, vocab_size, id_type)
    network = Network.from_counts(counts, settings.shape)
    weights = spark.sparkContext.broadcast(
        _fit(train_df, network, int(counts.sum()), id_type, settings)
    )
    score_udf = make_text_udf(
        spark,
        partial(_score, network=network, weights=weights, id_type=id_type),
        "double",
    )
    scored = encoded.withColumns(
        {
            "score": score_udf("ids"),
            "n_subwords": F.expr(f"octet_length(ids) DIV {id_type.itemsize} + 1"),
        }
    )

    n_eos = int(counts[-1])
    n_train_tokens = unigrams.words + n_eos
    n_distinct = unigrams.distinct + (n_eos > 0)
    log_count_sum = (
        F.col("common_sum") + F.coalesce("rare_sum", F.lit(0)) + math.log10(n_eos + 1)
    )
    scores = scored.join(
        _rare_word_sums(encoded, unigrams.counts), "row", "left"
    ).select(
        "doc_id",
        "held_out",
        F.expr("n_words + 1 AS n_tokens"),
        F.expr(f"common_words + coalesce(rare_known, 0) + {int(n_eos > 0)} AS n_known"),
        F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        (
            log_count_sum
            - (F.col("n_words") + 1) * math.log10(n_train_tokens + n_distinct + 1)
        ).alias("base_score"),
        "score",
        "n_subwords",
    )
    return LanguageModel(tokenizer.value, network, weights.value), scores


def _count_words(texts: DataFrame, common_words: int) -> _UnigramStats:
    partial_counts = map_batches(texts, _count_batches, "word binary, count bigint")
    # Batches are already pre-aggregated, so Spark's own partial aggregation would have little to merge.
    total_counts = (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    counts = materialize(total_counts, "word-counts")
    histogram = (
        counts.groupBy(F.floor(4 * F.log2("count")))
        .agg(F.min("count"), F.count("*"), F.sum("count"))
        .collect()
    )
    n_words, n_distinct, cutoff = 0, 0, None
    for _, min_count, bin_distinct, bin_total in sorted(histogram, reverse=True):
        n_words = n_words + bin_total
        n_distinct = n_distinct + bin_distinct
        if n_distinct <= common_words:
            cutoff = min_count
    common = counts.filter(
        (F.col("count") >= F.lit(cutoff))
        & (F.octet_length("word") <= _COMMON_WORD_BYTES)
    )
    return _UnigramStats(
        counts, _index_log_counts(common.toArrow()), n_words, n_distinct
    )


def _index_log_counts(counts: pa.Table) -> tuple[WordIndex, np.ndarray]:
    """Return a word index and log10(count + 1) by word id, with a trailing 0 for words not in the index."""
    word_index = WordIndex()
    word_index.add(counts["word"].combine_chunks())
    return word_index, np.log10(np.append(counts["count"].to_numpy(), 0) + 1)


def _rare_word_sums(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Count each row's rare words that were seen in training, and sum their log10(count + 1).

    Both join sides come directly from a shuffle, so AQE can handle skew from a word that is hot only in held-out rows.
    """
    known = encoded.select("row", F.explode("rare_words").alias("word")).join(
        counts.hint("shuffle_hash"), "word"
    )
    return known.groupBy("row").agg(
        F.expr("count(*) AS rare_known"), F.expr("sum(log10(count + 1)) AS rare_sum")
    )


def _count_subwords(
    encoded: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    """Return the count of each subword id, followed by the EOS count."""

    def count_ids(batches: Batches) -> Batches:
        totals = np.zeros(vocab_size + 1, np.int64)
        for chunk in iter_chunks(batches, "ids"):
            totals += np.append(
                np.bincount(
                    flatten_values(chunk["ids"], id_type)[0], minlength=vocab_size
                ),
                len(chunk),
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    counts = (
        map_batches(encoded.select("ids"), count_ids, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    return np.bincount(counts[0].to_numpy(), counts[1].to_numpy(), vocab_size + 1)


def _fit(
    train_df: DataFrame,
    network: Network,
    tokens: int,
    id_type: np.dtype,
    settings: Settings,
) -> np.ndarray:
    """Train the network and return its weights. Each row belongs to one shard, and each shard to one round."""
    n_shards = -(-tokens // settings.shard_tokens)
    sharded = _assign_shards(train_df, max(n_shards, 1), settings)
    weights = network.initial_weights(settings.seed)
    for start, stop in _round_shard_ranges(n_shards):
        round_df = sharded.filter(F.col("shard").between(start, stop - 1)).withColumn(
            "shard", F.col("shard") - start
        )
        # Halve the learning rate after the first round so the model replicas stay close enough to be averaged.
        rate = settings.learning_rate / (2 if start else 1)
        train_fn = partial(
            _train_shard, network=network, id_type=id_type, rate=rate, settings=settings
        )
        weights = train_round(round_df, stop - start, weights, train_fn)
    return weights


def _assign_shards(train_df: DataFrame, n_shards: int, settings: Settings) -> DataFrame:
    """Assign rows to shards by a hash of `doc_id` and word count, independent of the input partitioning.

    Only duplicates that would skew a shard are hashed by row id instead.
    """
    hashed = train_df.selectExpr(
        "*", f"xxhash64({settings.seed}, doc_id, n_words) AS draw"
    )
    is_hot_key = F.expr(
        f"count(*) > 1 AND sum(n_words + 1) > {settings.shard_tokens // 4} AS crowded"
    )
    hot_keys = materialize(
        hashed.groupBy("draw").agg(is_hot_key).filter("crowded"), "repeated-rows"
    )
    shard_expr = f"pmod(IF(crowded, xxhash64(row), draw), {n_shards}) AS shard"
    return lookup_join(hashed, hot_keys, ["draw"]).selectExpr(
        "doc_id", "ids", shard_expr
    )


def _round_shard_ranges(n_shards: int) -> Iterator[tuple[int, int]]:
    start = 0
    while start < n_shards:
        stop = min(max(start * _ROUND_GROWTH, 1), n_shards)
        yield start, stop
        start = stop


def _count_batches(batches: Batches) -> Batches:
    lowercased = (
        pc.ascii_lower(chunk["text"]) for chunk in iter_chunks(batches, "text")
    )
    chunk_counts = (split_words(texts).values().value_counts() for texts in lowercased)
    for counts in map(pa.concat_arrays, batched(chunk_counts, _CHUNKS_PER_COUNT)):
        words = counts.field("values").dictionary_encode()
        totals = np.bincount(words.indices, counts.field("counts")).astype(np.int64)
        yield pa.record_batch(
            {"word": words.dictionary.cast(pa.binary()), "count": totals}
        )


def _encode(batches: Batches, tokenizer: Broadcast, common: Broadcast) -> Batches:
    """Yield each text's subword ids, the sum of log10(count + 1) over its common words, and its rare words."""
    common_index, common_log_counts = common.value
    for chunk in iter_chunks(batches, "text"):
        words = split_words(lowercased := pc.ascii_lower(chunk["text"]))
        vocab, word_ids = words.distinct()
        ids, bounds = load_encoder(tokenizer.value).encode(lowercased, words)
        log_counts = common_log_counts[common_index.find(vocab)][word_ids]
        rows = np.repeat(np.arange(len(chunk)), words.counts)
        rare_indices = np.flatnonzero(log_counts == 0)
        rare_counts = np.bincount(rows[rare_indices], minlength=len(chunk))
        rare_words = vocab.take(word_ids[rare_indices]).cast(pa.binary())
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_words": words.counts,
                "common_words": words.counts - rare_counts,
                "common_sum": np.bincount(rows, log_counts, len(chunk)).astype(float),
                "rare_words": pa.ListArray.from_arrays(
                    sizes_to_bounds(rare_counts), rare_words
                ),
                "ids": to_binary_array(ids, bounds).cast(pa.binary()),
            }
        )


def _train_shard(
    weights: np.ndarray,
    rows: pa.Table,
    network: Network,
    id_type: np.dtype,
    rate: float,
    settings: Settings,
) -> float:
    sorted_rows = rows.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    ids, bounds = flatten_values(sorted_rows["ids"].combine_chunks(), id_type)
    network.train(weights, ids, bounds, rate, settings.seed, settings.epochs)
    return len(ids) + len(rows)


def _score(
    encoded: pa.Array, network: Network, weights: Broadcast, id_type: np.dtype
) -> pa.Array:
    return pa.array(
        network.log_probabilities(weights.value, *flatten_values(encoded, id_type))
        / math.log(10)
    )


def _score_texts(texts: pa.Array, model: Broadcast) -> pa.Array:
    ids, bounds = load_encoder(model.value.tokenizer).encode(pc.ascii_lower(texts))
    return pa.array(
        model.value.network.log_probabilities(model.value.weights, ids, bounds)
        / math.log(10)
    )
