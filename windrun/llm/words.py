"""Vectorized word tokenization into flat NumPy arrays, with word and n-gram hashing."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Odd 64-bit multipliers. Each gives an independent polynomial hash.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word i is `data[starts[i]:ends[i]]`, and text j spans words `bounds[j]:bounds[j + 1]`."""

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def values(self) -> pa.Array:
        """Return all words in order as a binary array."""
        if not len(self.edges):
            return pa.array([], pa.large_binary())
        words_and_separators = to_binary_array(self.data, self.edges)
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the dictionary of distinct words and each word's index into it."""
        return self._encoded.dictionary, self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, indices = self.distinct()
        return hash_values(vocabulary)[indices]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position within that text for every n-gram of `width` words."""
        return ragged_range(np.maximum(self.counts - width + 1, 0))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values().dictionary_encode()


class WordIndex:
    """Maps words to IDs in insertion order, using a fifth of the memory of a dict."""

    def __init__(self) -> None:
        self.words = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.uint64)
        self._numbers = np.empty(0, np.int32)

    def add(self, words: pa.Array) -> None:
        """Add words to the index. Pass only words for which `find` returns -1."""
        hashes = hash_values(words)
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._numbers = np.insert(
            self._numbers, insert_positions, order + len(self.words)
        )
        self.words = pa.concat_arrays([self.words, words.cast(pa.binary())])

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's ID, or -1 if not found. A hash collision causes a miss, never a wrong ID."""
        if not len(self.words):
            return np.full(len(words), -1)
        hashes = hash_values(words)
        word_ids = np.empty(len(words), np.int32)
        order = np.argsort(hashes)
        word_ids[order] = self._numbers.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        return np.where(
            pc.equal(self.words.take(word_ids), words.cast(pa.binary())), word_ids, -1
        )


def split_words(texts: pa.Array, translation: bytes | None = None) -> Words:
    """Apply the optional byte `translation` table, then split on ASCII whitespace. Null texts yield no words."""
    space = pa.scalar(b" ", pa.large_binary())
    empty = pa.scalar(b"", pa.large_binary())
    padded = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    data, offsets = flatten_values(padded)
    if translation is not None:
        data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    return Words(data, edges, np.searchsorted(edges, offsets) // 2)


def to_python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a list. Going through NumPy is many times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxh3_64_intdigest, to_python_values(values)), np.uint64, len(values)
    )


def rolling_hashes(
    hashes: np.ndarray, width: int, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Compute the Karp-Rabin hash, modulo 2**64, of each sliding window of `width` values."""
    num_windows = len(hashes) - width + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), base, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * np.full(
        num_windows, pow(base, -1, 1 << 64), np.uint64
    ).cumprod()


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def ragged_range(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and position in that list, for flattened lists of the given sizes."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_bounds(sizes)[parent_indices],
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_values(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as a flat array of `dtype`, along with the offsets of each value."""
    _, offset_buffer, data_buffer = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat data and offsets. This is the inverse of `flatten_values`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
