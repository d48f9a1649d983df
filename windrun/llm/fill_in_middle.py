"""Fill-in-the-middle (FIM) transformation for training infilling models (Bavarian et al., 2022).

Split points are found at unit boundaries without tokenizing the text. The UTF-8 bytes are read eight at a time as
64-bit words, and SWAR arithmetic sets the high bit of each byte that ends a unit. A binary search over the cumulative
popcounts finds the word containing the k-th boundary, and a multiplication finds the byte within that word.

The Python UDF returns only unit counts and segment lengths. Spark reorders the segments, and no shuffle is needed.
"""

from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrun.llm.corpus import PassthroughColumns, text_or_empty
from windrun.llm.tasks import make_text_udf
from windrun.llm.words import sizes_to_bounds, flatten_values

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_LOW_BIT_MASK = np.uint64(0x0101010101010101)
_TOPS = _LOW_BIT_MASK * 0x80
_LOWS = _LOW_BIT_MASK * 0x7F
_SPLIT_FIELDS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of each FIM segment."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class Settings(NamedTuple):
    """FIM settings: `percent` of the texts are transformed, and `suffix_first_percent` of those use SPM order.

    `unit` is `line` (including its line feed), `word` (including trailing ASCII whitespace) or `character`.
    """

    unit: str = "line"
    percent: int = 100
    suffix_first_percent: int = 50
    seed: int = 7
    sentinels: Sentinels = Sentinels()


def apply_fim(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Apply document-level FIM: split each `text` at two random unit boundaries and move the middle to the end.

    Adds `n_units`, `form`, and the code point lengths `prefix_chars` and `middle_chars`. Form `psm` is prefix, suffix,
    middle, each preceded by its sentinel; `spm` puts the suffix first. Any segment may be empty. A text that is not
    sampled, is empty or contains a sentinel stays `plain`, with null lengths.

    Random draws are derived from the SHA-256 of the seed and `doc_id`, so results are deterministic across duplicate
    rows and task retries. All rows with a null id share the same draws. A null text becomes empty. No rows are dropped,
    and empty input gives empty output. Other columns pass through unless an added column overwrites them.
    """
    _validate_settings(settings)
    passthrough = PassthroughColumns(documents, "doc_id", "text")
    sentinels = settings.sentinels
    digest = F.sha2(F.concat(F.lit(f"{settings.seed}:"), text_or_empty("doc_id")), 256)
    draws = [
        F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("bigint")
        for i in range(4)
    ]
    split_schema = ", ".join(f"{name} bigint" for name in _SPLIT_FIELDS)
    split_udf = make_text_udf(
        documents.sparkSession, partial(find_cuts, unit=settings.unit), split_schema
    )
    with_digest = passthrough.table.withColumns(
        {"text": text_or_empty(), "digest": digest}
    )
    with_splits = with_digest.withColumn(
        "cuts", split_udf(F.col("text").cast("binary"), *draws[:2])
    )

    skip_fim = (F.col("text") == "") | (draws[2] % 100 >= settings.percent)
    for sentinel in sentinels:
        skip_fim |= F.col("text").contains(sentinel)
    form = F.when(skip_fim, PLAIN).when(
        draws[3] % 100 < settings.suffix_first_percent, SUFFIX_FIRST
    )
    with_form = with_splits.withColumn("form", form.otherwise(PREFIX_FIRST))
    lengths = {
        name: F.when(F.col("form") != PLAIN, F.col(f"cuts.{name}"))
        for name in ("prefix_chars", "middle_chars")
    }
    result = with_form.withColumns(
        {
            "text": _build_fim_text(sentinels),
            "n_units": F.col("cuts.n_units"),
            **lengths,
        }
    )
    return passthrough.restore(result, "n_units", "form", *lengths)


def restore(text: Column, form: Column, sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text from the `text` and `form` columns produced by `apply_fim`."""

    def substring_after(column: Column, sentinel: str) -> Column:
        return F.substring_index(column, sentinel, -1)

    context = F.substring_index(text, sentinels.middle, 1)
    prefix = F.substring_index(
        substring_after(context, sentinels.prefix), sentinels.suffix, 1
    )
    suffix = F.substring_index(
        substring_after(context, sentinels.suffix), sentinels.prefix, 1
    )
    return F.when(form == PLAIN, text).otherwise(
        F.concat(prefix, substring_after(text, sentinels.middle), suffix)
    )


def find_cuts(
    texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array, unit: str
) -> pa.Array:
    """Return each text's unit count and prefix and middle lengths, splitting at each draw modulo `n_units + 1`."""
    data, offsets = flatten_values(texts)
    words = np.zeros(len(data) // 8 + 1, "<u8")
    words.view(np.uint8)[: len(data)] = data
    end_mask = _UNIT_END_MASKS[unit](words)
    last_bytes = offsets[offsets > 0].astype(np.uint64) - 1
    np.bitwise_or.at(end_mask, last_bytes >> 3, np.uint64(0x80) << 8 * (last_bytes & 7))
    end_index = _RankSelectIndex(end_mask)
    char_index = _RankSelectIndex(_character_start_mask(words))

    starts = offsets[:-1]
    unit_offsets = end_index.rank(offsets)
    n_units = np.diff(unit_offsets)
    split_units = np.sort(
        np.stack([first_draws.to_numpy(), second_draws.to_numpy()]) % (n_units + 1),
        axis=0,
    )
    split_offsets = np.stack([starts, starts])
    split_offsets[split_units > 0] = (
        end_index.select((unit_offsets[:-1] + split_units - 1)[split_units > 0]) + 1
    )
    bounds = np.vstack([starts, split_offsets])
    lengths = [*np.diff(bounds, axis=0), *np.diff(char_index.rank(bounds), axis=0)]
    return pa.StructArray.from_arrays([n_units, *lengths], _SPLIT_FIELDS)


class _RankSelectIndex:
    """Rank/select index over a packed byte mask. Marked bytes have the high bit set; all other bits must be zero."""

    def __init__(self, mask: np.ndarray) -> None:
        self._marks = mask
        self._before = sizes_to_bounds(np.bitwise_count(mask))

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of marked bytes before each byte offset."""
        word_idx = offsets >> 3
        lower_mask = (np.uint64(1) << 8 * (offsets & 7).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(
            self._marks[word_idx] & lower_mask
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the offsets of the marked bytes with the given zero-based ranks."""
        word_idx = np.searchsorted(self._before, ranks, side="right") - 1
        local_ranks = (ranks - self._before[word_idx]).astype(np.uint64) * _LOW_BIT_MASK
        # Each byte holds an inclusive prefix sum of the mask. Bytes with a sum <= the local rank precede the target.
        prefix_sums = (self._marks[word_idx] >> 7) * _LOW_BIT_MASK
        return 8 * word_idx + np.bitwise_count(
            ((local_ranks | _TOPS) - prefix_sums) & _TOPS
        )


def _byte_range_mask(words: np.ndarray, low: int, high: int) -> np.ndarray:
    """Mark the ASCII bytes from `low` to `high` inclusive. Sums of 7-bit values never carry into the next byte."""
    low_bits = words & _LOWS
    return (
        (low_bits + _LOW_BIT_MASK * (0x80 - low))
        & ~(low_bits + _LOW_BIT_MASK * (0x7F - high))
        & ~words
        & _TOPS
    )


def _character_start_mask(words: np.ndarray) -> np.ndarray:
    """Mark all bytes except UTF-8 continuation bytes (10xxxxxx)."""
    return (~words | words << 1) & _TOPS


def _shift_mask_back(mask: np.ndarray) -> np.ndarray:
    return mask >> 8 | np.append(mask[1:], np.uint64(0)) << 56


def _word_end_mask(words: np.ndarray) -> np.ndarray:
    whitespace_mask = _byte_range_mask(words, 0x09, 0x0D) | _byte_range_mask(
        words, 0x20, 0x20
    )
    return whitespace_mask & ~_shift_mask_back(whitespace_mask)


_UNIT_END_MASKS = {
    "line": partial(_byte_range_mask, low=0x0A, high=0x0A),
    "word": _word_end_mask,
    "character": lambda words: _shift_mask_back(_character_start_mask(words)),
}


def _build_fim_text(sentinels: Sentinels) -> Column:
    def build_segment(sentinel: str, substring_args: str) -> Column:
        return F.concat(
            F.lit(sentinel),
            F.expr(f"string(substring(binary(text), {substring_args}))"),
        )

    prefix = build_segment(sentinels.prefix, "1, cuts.prefix_bytes")
    middle = build_segment(sentinels.middle, "1 + cuts.prefix_bytes, cuts.middle_bytes")
    suffix = build_segment(
        sentinels.suffix, "1 + cuts.prefix_bytes + cuts.middle_bytes"
    )
    return (
        F.when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix, middle))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
    )


def _validate_settings(settings: Settings) -> None:
    if settings.unit not in _UNIT_END_MASKS:
        raise ValueError(
            f"A unit is one of {', '.join(_UNIT_END_MASKS)}, not {settings.unit!r}."
        )
    for (i, left), (j, right) in product(enumerate(settings.sentinels), repeat=2):
        overlaps = any(left.endswith(right[:length]) for length in range(1, len(right)))
        if overlaps or (i != j and left in right):
            raise ValueError(
                f"The sentinels {left!r} and {right!r} can overlap, so a text could not be restored."
            )
