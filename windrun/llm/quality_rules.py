"""Rule-based quality filtering: a table of thresholds compiled into a single projection of built-in functions.

Requires no shuffle and runs no Python on the executors. The cost per text is linear, except for sorting the word
windows of texts that contain repeated windows.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrun.llm.corpus import (
    PassthroughColumns,
    has_word,
    let,
    text_to_lines,
    text_or_empty,
    text_to_words,
)
from windrun.operators.columns import expand_struct

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this from are have not but
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les des en un une du que qui est pour dans par sur pas avec au il ce
    de la que el en y los las del se un una por con no su para es al lo como
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of `COUNT_COLUMNS`, optionally divided by the count named in `per`.

    The rule passes if the denominator is zero or the text has fewer than `from_words` words.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def fails(self, counts: Column) -> Column:
        """Return whether the `counts` struct violates the rule."""
        value = (
            counts[self.count]
            if self.per is None
            else F.try_divide(counts[self.count], counts[self.per])
        )
        out_of_bounds = (value < F.lit(self.least)) | (value > F.lit(self.most))
        return F.coalesce(out_of_bounds, F.lit(False)) & (
            counts["n_words"] >= self.from_words
        )


BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repeated_words", "n_repeat_words", "n_words", most=0.3),
)
# Based on Rae et al. (2021). Some rules exempt short texts, which may lack stop words or be one list item by chance.
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=3, most=12),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.03, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9, from_words=50),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3, from_words=50),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the rules on each row's `text`, adding `COUNT_COLUMNS`, `failed_rules` and `kept` (true if all pass).

    Lines are split on line feeds and counted only if they contain a word; a duplicate line equals an earlier one.
    Repeated words are those inside an eight-word window that occurs at least twice in the text. Pass `stop_words`
    for languages other than English, German, French and Spanish.

    Each row is evaluated independently on its full text, so duplicate rows get identical results and ids are not used.
    A null text is treated as empty: all counts are 0, and the default rules reject it as too short. The added columns
    overwrite existing columns of the same name, and all others pass through. Empty input produces an empty result.
    """
    passthrough = PassthroughColumns(documents, "text")
    evaluated = passthrough.table.select(
        "*", expand_struct(evaluate_rules(rules, stop_words))
    )
    return passthrough.restore(evaluated, *COUNT_COLUMNS, "failed_rules", "kept")


def evaluate_rules(
    rules: Sequence[Rule] = RULES, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return the columns that `apply_rules` adds as a single struct computed from `text`."""
    unknown = {
        name for rule in rules for name in (rule.count, rule.per) if name is not None
    } - set(COUNT_COLUMNS)
    if unknown:
        raise ValueError(f"Rules name unknown counts: {', '.join(sorted(unknown))}")

    def add_rule_results(counts: Column) -> Column:
        names = F.array(
            *(F.when(rule.fails(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = F.array_compact(names)
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return let(_compute_text_counts(text_or_empty(), stop_words), add_rule_results)


def drop_rejected(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass all rules, with exactly the input columns."""
    passthrough = PassthroughColumns(documents, "text")
    return passthrough.restore(apply_rules(passthrough.table, rules).filter("kept"))


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    # Enumerating the case variants is cheaper than lowercasing every word.
    case_variants = sorted(
        {
            form
            for word in stop_words
            for form in (word.lower(), word.capitalize(), word.upper())
        }
    )
    without_symbols = reduce(
        lambda acc, symbol: F.replace(acc, F.lit(symbol)), SYMBOLS, text
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.octet_length(text) - F.octet_length(without_symbols),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(case_variants))
            ),
            "n_repeat_words": F.when(
                _has_duplicate_window_hash(words), _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines,
                    lambda line: F.ltrim(line).substr(1, 2).isin("- ", "* ", "• "),
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS)
        )

    non_blank_lines = F.filter(text_to_lines(text), has_word)
    return let(
        text_to_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _window_starts(words: Column) -> Column:
    return F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)


def _window_hashes(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Hash each sliding window of `width` words by combining the hashes of its halves. `width` must be a power of two.

    A few passes over the whole array are cheaper than one slice per word.
    """
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    half = width // 2

    def combine_halves(hashes: Column) -> Column:
        left_hashes, right_hashes = (
            F.slice(hashes, start, F.size(hashes) - half) for start in (1, half + 1)
        )
        return F.zip_with(
            left_hashes,
            right_hashes,
            lambda left, right: F.shiftleft(left, half).bitwiseXOR(right),
        )

    return let(_window_hashes(words, half), combine_halves)


def _has_duplicate_window_hash(words: Column) -> Column:
    """Return whether any two windows have the same hash. Most texts have no such pair and can skip the exact count."""
    n_distinct = F.size(F.array_distinct(_window_hashes(words)))
    return F.when(
        F.size(words) > REPEAT_WINDOW, n_distinct <= F.size(words) - REPEAT_WINDOW
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes equal windows adjacent. Each duplicate then adds only the words not covered by the previous one.
    """

    def window_at(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                F.get(windows, index - 1)["words"], F.get(windows, index + 1)["words"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda total, gap: total + F.least(gap, F.lit(REPEAT_WINDOW)),
        )

    return let(
        let(
            F.sort_array(F.transform(_window_starts(words), window_at)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )
