"""Splitting, hashing and encoding inside a task."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, text
from windrun.llm import subwords
from windrun.llm.tasks import chunks
from windrun.llm.words import rolling_hashes, split_words

TEXTS = st.lists(
    st.none() | st.text(" \t\n\r\x0b\x0c\x1c\x85\u00a0aB'sé\u0301Σ1.<|>") | st.text(),
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_are_split_at_ascii_white_space_only(texts):
    words = split_words(pa.array(["not this", *texts], pa.string())[1:])
    expected = [(value or "").encode().split() for value in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.values().to_pylist() == sum(expected, [])


def test_windows_share_a_hash_exactly_when_they_are_equal():
    tokens = np.random.default_rng(1).choice(["a", "b"], 5000).tolist()
    hashes = rolling_hashes(
        split_words(pa.array([" ".join(tokens)])).hashes(), 12
    ).tolist()
    windows = [tuple(tokens[start : start + 12]) for start in range(len(tokens) - 11)]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_chunks_hold_every_row_once_and_cut_no_text():
    assert chunks(pa.array(["abc", None, "x" * 25, "", "abc"]), 10) == [
        slice(0, 3),
        slice(3, 5),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_the_encoder_gives_the_tokenizers_own_ids_also_when_it_forgets(
    name, monkeypatch
):
    monkeypatch.setattr(subwords, "CACHE_BYTES", 3000)
    definition = subwords.read_tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    encoder = subwords.Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)

    @given(TEXTS)
    @settings(deadline=None, database=None)
    def compare(texts):
        texts = [
            *texts,
            *EDGE_CASE_TEXTS,
            text(len(texts), 30),
            "a<|endoftext|>. <|ENDOFTEXT|>,",
        ]
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(value or "", add_special_tokens=False).ids
            for value in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected

    compare()
