"""Test the quality rules on synthetic texts that each violate one rule, and on labelled documents."""

import random
from collections import Counter

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    text,
    with_conflicting_columns,
    words,
)
from windrun.llm import jobs
from windrun.llm.quality_rules import (
    COUNT_COLUMNS,
    RULES,
    STOP_WORDS,
    Rule,
    apply_rules,
    drop_rejected,
)

REPEATED_TEXT = f"{text(2, 15)} x {text(2, 15)}"
CASES = [
    (text(1, 20), []),
    (text(1, 19), ["too_short"]),
    (None, ["too_short"]),
    (f"{REPEATED_TEXT} {text(3, 69)}", []),
    (f"{REPEATED_TEXT} {text(3, 68)}", ["repeated_words"]),
    (" ".join(word * 4 for word in generate_prose(1, 30)), ["word_length"]),
    (f"{text(1, 29)} <|>", []),
    (f"{text(1, 28)} <|>", ["symbols"]),
    (" ".join(f"word{i}" for i in range(50)), ["stop_words"]),
    (f"{text(1, 60)}\n\n \nok\nok\nok\nok", ["repeated_lines"]),
    ("\n".join(f" • {text(line, 9)}" for line in range(9)), ["bullet_lines"]),
    (f"{text(1, 30)}… \r\n{text(2, 30)}", ["ellipsis_lines"]),
    ("the spam " * 100_000, ["repeated_words"]),
]


def brute_force(value):
    tokens = words(value)
    lines = [line for line in (value or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    stop_word_forms = {
        form for word in STOP_WORDS for form in (word, word.capitalize(), word.upper())
    }
    counts = {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in value or ""),
        "n_stop_words": sum(word in stop_word_forms for word in tokens),
        "n_repeat_words": len(
            {
                i + j
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for j in range(8)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_bullet_lines": sum(
            line.lstrip(" ").startswith(("- ", "* ", "• ")) for line in lines
        ),
        "n_ellipsis_lines": sum(
            line.rstrip(" \r").endswith(("...", "…")) for line in lines
        ),
    }
    failed = []
    for rule in RULES:
        if (divisor := counts.get(rule.per, 1)) and len(tokens) >= rule.from_words:
            ratio = counts[rule.count] / divisor
            failed += [rule.name] * (
                ratio < (rule.least or 0) or ratio > (rule.most or ratio)
            )
    return *(counts[name] for name in COUNT_COLUMNS), failed, not failed


def test_counts_and_rule_results_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        text(1, 9),
        text(2, 5),
        "The",
        "tHE",
        "FÜR",
        "#",
        "<a>",
        "\n",
        "\n- ",
        "...\r\n",
        "…\n",
        "\x0b",
        "\xa0",
    ]
    texts = [
        " ".join(
            rng.choice([text(rng.random(), 4), *rng.choices(fragments, k=noise)])
            for _ in range(size)
        )
        for noise in (1, 2, 9)
        for size in range(70)
    ]
    texts += [*EDGE_CASE_TEXTS, *(value for value, _ in CASES)]
    actual = (
        apply_rules(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[2:] for row in actual] == list(map(brute_force, texts))


def test_each_rule_rejects_just_beyond_its_threshold(spark):
    actual = (
        apply_rules(create_documents_df(spark, enumerate(value for value, _ in CASES)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in actual] == [
        (failed, not failed) for _, failed in CASES
    ]
    assert [actual[2][name] for name in COUNT_COLUMNS] == [0] * len(COUNT_COLUMNS)


def test_supports_custom_rules_and_stop_words(spark):
    rules = [
        Rule("long", "n_words", most=3),
        Rule("dutch", "n_stop_words", "n_words", least=0.5),
    ]
    result_df = apply_rules(
        create_documents_df(spark, [(1, "Het huis"), (2, "the big old house")]),
        rules,
        {"het"},
    )
    assert [row.failed_rules for row in result_df.orderBy("doc_id").collect()] == [
        [],
        ["long", "dutch"],
    ]
    with pytest.raises(ValueError, match="n_vowels"):
        apply_rules(result_df, [Rule("vowels", "n_vowels")])


def test_filtering_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    df = with_conflicting_columns(
        create_documents_df(spark, [(None, text(1, 30))] * 2 + [(1, "short")]),
        "kept",
        "n_words",
    )
    assert drop_rejected(df).collect() == df.filter("doc_id IS NULL").collect()


def test_rules_agree_with_labels_excluding_short_texts(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    result_df = (
        jobs.quality_verdicts(spark, medium_dir)
        .filter("n_words >= 20")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        result_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
