"""Test line deduplication against a brute-force reference that tracks all earlier runs of lines."""

import random
import re
from itertools import combinations, pairwise

import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    text,
    with_conflicting_columns,
    words,
)
from windrun.llm import line_dedup

# The footer and all other lines are synthetic test data.
FOOTER = "All rights reserved."
PASSAGE = text("passage", 60)


def brute_force(rows, min_words):
    seen = set()
    for doc_id, doc_text in sorted(rows):
        lines, removed = (doc_text or "").split("\n"), set()
        nonblank = [i for i, line in enumerate(lines) if words(line)]
        for start, stop in combinations(range(len(nonblank) + 1), 2):
            run = tuple(lines[i] for i in nonblank[start:stop])
            if (
                run in seen
                and sum(len(re.findall(r"\w{1,12}", line)) or 0.25 for line in run)
                >= min_words
            ):
                removed.update(nonblank[start:stop])
            seen.add(run)
        removed.update(
            *(range(*pair) for pair in pairwise(nonblank) if removed.issuperset(pair))
        )
        yield doc_id, doc_text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), sorted(removed)


def assert_deduplicated_texts(spark, cases, *settings):
    result_df = line_dedup.remove_repeated_runs(
        create_documents_df(spark, enumerate(source for source, _ in cases)), *settings
    )
    assert_same_rows(
        result_df.select("doc_id", "text").collect(),
        enumerate(expected for _, expected in cases),
    )


@pytest.mark.parametrize("min_words, choices", [(1, 60), (3, 5), (8, 1)])
def test_removed_lines_match_brute_force(spark, unmerged, min_words, choices):
    rng, lines = random.Random(min_words), ["", " \r", "}", "}"]
    lines += [f"line{i} " * size for i in range(choices) for size in (1, 2, 4)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(16))) for _ in range(150)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "-\n" * 40], -20))
    result_df = line_dedup.remove_repeated_runs(
        create_documents_df(spark, rows), min_words
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "removed_lines").collect(),
        brute_force(rows, min_words),
    )


def test_defaults_remove_repeated_boilerplate_but_preserve_code_braces(spark):
    code = "int one() {\n  return 1;\n}\nint also_one() {\n  return 1;\n}"
    unspaced = "この文章には空白がありませんが同じ行として繰り返されています"
    first_doc = f"{PASSAGE}\nHome\nAbout\nContact\n{FOOTER}\n{unspaced}\n{code}"
    cases = [
        (first_doc, first_doc),
        (PASSAGE, ""),
        (f"above\n{PASSAGE}\nHome\nbelow\n{unspaced}", "above\nbelow"),
        ("Home\n\nAbout\nContact\nend", "end"),
        ("Home\nAbout\nend", "Home\nAbout\nend"),
        tuple(
            "\n".join(f"row {i % 15_000}" for i in range(count))
            for count in (40_000, 15_000)
        ),
        *((f"page {i}\n{FOOTER}", f"page {i}") for i in range(30)),
    ]
    assert_deduplicated_texts(spark, cases)


def test_one_word_window_keeps_only_first_occurrence_of_each_line(spark, unmerged):
    rng = random.Random(0)
    lines = ["", " \r"] * 10 + [f"line{i}" for i in range(60)]
    rows = list(
        enumerate(
            [
                *(
                    "\n".join(rng.choices(lines, k=rng.randrange(16)))
                    for _ in range(150)
                ),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    actual = sorted(
        line_dedup.remove_repeated_runs(
            create_documents_df(spark, rows), min_words=1
        ).collect()
    )

    def get_nonblank_lines(texts):
        return [
            line
            for doc_text in texts
            for line in (doc_text or "").split("\n")
            if words(line)
        ]

    assert get_nonblank_lines(row.text for row in actual) == list(
        dict.fromkeys(get_nonblank_lines(doc_text for _, doc_text in rows))
    )


def test_removes_nothing_without_fingerprints(spark, monkeypatch):
    original_winnow = line_dedup.winnow
    monkeypatch.setattr(
        line_dedup, "winnow", lambda *args: original_winnow(*args).limit(0)
    )
    assert_deduplicated_texts(spark, [(f"{PASSAGE}\n{FOOTER}",) * 2] * 3)


def test_winnowing_selects_few_lines_but_covers_every_window(spark):
    df = create_documents_df(spark, [(1, "\n".join(map(str, range(2000))))]).selectExpr(
        "*", "0 AS version"
    )
    positions = sorted({row.position for row in line_dedup.winnow(df, 9).collect()})
    assert len(positions) < 500 and all(
        current - previous <= 9
        for previous, current in pairwise([-1, *positions, 2000])
    )


def test_handles_null_and_duplicate_ids_emptied_texts_and_extra_columns(spark):
    run = "a\nb\nc"
    rows = [
        (None, run),
        (1, run),
        (1, run),
        (2, run),
        (2, "x\ny\nz"),
        (3, f"{run}\nmore"),
        (4, None),
        (5, ""),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, rows), "n_removed", "starts", "spans", "version"
    )
    df = df.selectExpr("*", "99L AS n_chars")
    deduplicated_df = line_dedup.drop_repeated_runs(df)
    assert deduplicated_df.dtypes == df.dtypes
    expected = [(*row, 99) for row in rows if row not in ((2, run), rows[5])] + [
        (3, "more", 4)
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_chars").collect(), expected
    )
