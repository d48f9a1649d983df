"""Batch encoding of texts into subword token ids, using a `tokenizers` file."""

import json
import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from windrun.llm.words import (
    WordIndex,
    Words,
    to_binary_array,
    flatten_values,
    to_python_values,
    split_words,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# A worker clears its cache of pre-tokens and their token ids when it exceeds this size.
CACHE_BYTES = 40 << 20

_ENCODE_BATCH_SIZE = 1024
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?)"#$%&*'))
# Covers each character class next to each kind of whitespace.
_PROBE_TEXT = " It's  1984,\tsaid\n\nÉlodie: \r\n'll 12 34 ... !! \x0b(x)\x0cΟΔΟΣ ́a 東京 <|endoftext|> end.a?! "


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to `DEFAULT_TOKENIZER` in the `TOKENIZER_DIR` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass a tokenizer file, or name its folder in TOKENIZER_DIR.")
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the tokenizer definition so executors do not need the file. Its size scales with the vocabulary."""
    return spark.sparkContext.broadcast(read_tokenizer_definition(path))


class Encoder:
    """Encodes whole texts, without special tokens, truncation or padding.

    If a tokenizer marks word ends, drops whitespace and splits letters from punctuation, a text's token ids are the
    concatenated ids of its pre-tokens. In that case only pre-tokens missing from the worker's cache are tokenized,
    which is several times faster. A probe text determines whether this fast path applies.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self.id_type = np.min_scalar_type(self.size)
        self._forget()
        probe = split_words(pa.array([_PROBE_TEXT]))
        encodings_match = np.array_equal(
            self._encode_words(probe)[0], self._ask([_PROBE_TEXT.encode()])[0]
        )
        self._by_words = encodings_match and bool(
            json.loads(definition)["model"].get("end_of_word_suffix")
        )

    def encode(
        self, texts: pa.Array, words: Words | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, as `id_type`, and each text's offsets. Null texts produce no tokens.

        Pass `words` if the texts have already been split, to avoid splitting them again.
        """
        if self._by_words:
            return self._encode_words(words or split_words(texts))
        return self._ask(to_python_values(texts.cast(pa.large_binary()).fill_null(b"")))

    def _encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        distinct_words, word_indices = words.distinct()
        data, offsets = flatten_values(distinct_words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[:-1] >= ord("a"))
            & (data[:-1] <= ord("z"))
            & _IS_PUNCTUATION[data[1:]]
        )
        is_boundary[offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        pretokens = to_binary_array(data, split_offsets).dictionary_encode()
        ids, bounds = flatten_values(
            self._look_up(pretokens.dictionary).take(pretokens.indices), self.id_type
        )
        ids_per_word = to_binary_array(
            ids, bounds[np.searchsorted(split_offsets, offsets)]
        )
        ids, bounds = flatten_values(ids_per_word.take(word_indices), self.id_type)
        return ids, bounds[words.bounds]

    def _forget(self) -> None:
        self._known, self._known_ids = WordIndex(), pa.array([], pa.binary())

    def _look_up(self, pretokens: pa.Array) -> pa.Array:
        if self._known.words.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            self._forget()
        cache_indices = self._known.find(pretokens)
        cache_misses = pretokens.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_ids) + np.arange(
            len(cache_misses)
        )
        new_ids = to_binary_array(*self._ask(to_python_values(cache_misses))).cast(
            pa.binary()
        )
        self._known.add(cache_misses)
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)

    def _ask(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = array("I"), [0]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            decoded = [
                text.decode(errors="replace")
                for text in texts[start : start + _ENCODE_BATCH_SIZE]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                bounds.append(len(ids))
        return np.array(ids, self.id_type), np.array(bounds)


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Return the encoder for a tokenizer definition, cached per process and reused across tasks."""
    return Encoder(definition)
