"""Tests for fill-in-the-middle (FIM): splits match a regex reference and round-trip exactly."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    text,
    with_conflicting_columns,
)
from windrun.llm import fill_in_middle
from windrun.llm.fill_in_middle import Sentinels, Settings

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^ \t-\r]*[ \t-\r]+|[^ \t-\r]+",
    "character": r"(?s).",
}
# Byte values adjacent to unit delimiters, and code points of every UTF-8 length with delimiter-like continuation bytes.
CHARACTERS = "ab \t\n\n\x08\x0b\x0e\x00\x1f!\x7f\x8a\xa0é東😀"
DRAWS = st.integers(0, 2**32 - 1)


def split_fim_parts(doc_text, first_draw, second_draw, unit):
    units = re.findall(UNIT_PATTERNS[unit], doc_text)
    start, end = sorted(draw % (len(units) + 1) for draw in (first_draw, second_draw))
    return (
        len(units),
        "".join(units[:start]),
        "".join(units[start:end]),
        "".join(units[end:]),
    )


def brute_force(doc_id, doc_text, config):
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws, doc_text, sentinels = (
        [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)],
        doc_text or "",
        config.sentinels,
    )
    n_units, prefix, middle, suffix = split_fim_parts(doc_text, *draws[:2], config.unit)
    if (
        not doc_text
        or any(sentinel in doc_text for sentinel in sentinels)
        or draws[2] % 100 >= config.percent
    ):
        return doc_id, doc_text, n_units, "plain", None, None, doc_text
    context = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    form = "psm"
    if draws[3] % 100 < config.suffix_first_percent:
        context, form = context[::-1], "spm"
    return (
        doc_id,
        "".join([*context, sentinels.middle, middle]),
        n_units,
        form,
        len(prefix),
        len(middle),
        doc_text,
    )


@given(
    st.lists(st.tuples(st.text(CHARACTERS, max_size=40), DRAWS, DRAWS), min_size=2),
    st.sampled_from(list(UNIT_PATTERNS)),
)
@settings(deadline=None, database=None, max_examples=400)
def test_split_points_match_regex_reference(rows, unit):
    actual = fill_in_middle.find_cuts(
        *(pa.array(column)[1:] for column in zip(*rows)), unit
    )
    for row, splits in zip(rows[1:], actual.to_pylist(), strict=True):
        n_units, prefix, middle, _ = split_fim_parts(*row, unit)
        assert list(splits.values()) == [
            n_units,
            len(prefix.encode()),
            len(middle.encode()),
            len(prefix),
            len(middle),
        ]


@pytest.mark.parametrize(
    "chosen",
    [
        Settings(),
        Settings("word", 70, 20, 1),
        Settings("character", sentinels=Sentinels("«a»", "«b»", "<|mid|>")),
    ],
    ids=lambda config: config.unit,
)
def test_output_matches_brute_force_and_round_trips(spark, chosen):
    rng = random.Random(1)
    fragments = [*CHARACTERS, "<", "P>", "<S", ">", "«", "»"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    long_text = "\n".join(text(line, 12) for line in range(20_000))
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, long_text, "has <M> and «a»\nalready"], -5)
    )
    rows += [*rows[:3], (None, "no\nid\nhere"), (None, None)]
    fim_df = fill_in_middle.apply_fim(create_documents_df(spark, rows), chosen)
    restored_df = fim_df.withColumn(
        "restored",
        fill_in_middle.restore(F.col("text"), F.col("form"), chosen.sentinels),
    )
    expected = [brute_force(*row, chosen) for row in rows]
    assert_same_rows(restored_df.collect(), expected)
    assert {row[3] for row in expected} == {"plain", "psm", "spm"}


def test_preserves_extra_columns_and_overwrites_existing_output_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "a\nb")]), "digest", "cuts", "form"
    )
    (row,) = fill_in_middle.apply_fim(docs_df).collect()
    assert (row.digest, row.cuts, row["a.b c"], row.n_units) == (
        "digest",
        "cuts",
        "a.b c",
        2,
    )
    assert (
        row.form in ("psm", "spm")
        and fill_in_middle.apply_fim(docs_df.limit(0)).collect() == []
    )


@pytest.mark.parametrize(
    "chosen",
    [
        Settings("page"),
        *(
            Settings(sentinels=Sentinels(prefix))
            for prefix in ("", "<S>", "##", ">x", "[<M>]")
        ),
    ],
)
def test_rejects_unknown_units_and_ambiguous_sentinels(spark, chosen):
    with pytest.raises(ValueError):
        fill_in_middle.apply_fim(create_documents_df(spark, []), chosen)
