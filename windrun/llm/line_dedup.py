"""Deleting later copies of runs of lines, found by winnowing (Schleimer et al., 2003). Built-in functions only.

A window is the fewest lines, from any line forwards or backwards, that hold `min_words` words. A footer or a passage
is thus a window of its own, while a closing brace counts only together with its neighbours.

1. Every window selects its minimum line hash as a fingerprint. Equal windows select the same line, so every repeated
   run of `min_words` is certain to share a fingerprint with its first copy. That is the method's guarantee.
2. Each position of a fingerprint is joined to the earliest one: one partner each, however common the line.
3. The match is extended backwards and forwards. A window inside it is a later copy, and the windows of neighbouring
   fingerprints add up to the whole run.
4. A window that the match does not span differs from the earliest position, so it can only equal another such
   window. These few are compared among themselves, which makes the result exact.

Only hashes move until the last step, which brings the numbers of the deleted lines to their texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrun.llm.corpus import (
    PassthroughColumns,
    has_word,
    let,
    text_to_lines,
    text_or_empty,
    text_version,
)
from windrun.operators.columns import expand_struct
from windrun.operators.joins import salted_join
from windrun.workspace import materialize

MIN_WORDS = 3
# What counts as a word here. A longer run of letters is several, so that text without spaces has words too.
WORD_LETTERS = 12
LETTERS = r"\p{L}\p{M}\p{N}"
# A line of marks alone weighs 1 and a word this much. That bounds the lines of a window.
WORD_WEIGHT = 4

_POSITION_KEY = "struct(doc_id, version, position)"


def remove_repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete from `text` every run of one or more lines that has `min_words` and also stands at an earlier place.

    Earlier means in a document with a smaller `doc_id`, or higher up in the same text; runs are judged on the
    input. Lines are split at line feeds and compared exactly. Blank lines neither count in a run nor break it,
    and go if they lie between deleted lines. Adds `n_lines` (before, blank ones included), `n_removed` and
    `removed_lines` (numbered from 0), in place of any columns of those names; all others pass through.

    Every row is returned, and an empty table stays empty. A null text stays null and, like an empty one, has 0 lines.
    A row without a `doc_id` is unchanged and affects no other. Repeated rows are one place and get equal results;
    different texts under one `doc_id` are ordered by their hash.
    """
    if min_words < 1:
        raise ValueError("A run has at least one word.")
    carried = PassthroughColumns(documents, "doc_id", "text")
    texts = carried.table.withColumn("version", text_version())
    fingerprints = materialize(
        winnow(texts.filter("doc_id IS NOT NULL"), min_words), "line-fingerprints"
    )
    windows = materialize(_extend_matches(fingerprints), "line-windows")
    copies = windows.filter("matched").unionByName(
        _find_duplicate_windows(windows.filter("NOT matched"))
    )
    spans = copies.groupBy("doc_id", "version").agg(
        F.expr("collect_set(struct(position, last)) AS spans")
    )
    edited = texts.join(spans, ["doc_id", "version"], "left").select(
        "*", expand_struct(_delete_spans())
    )
    result = edited.withColumns(
        {
            "text": F.col("kept_text"),
            "n_removed": F.size("removed_lines").cast("bigint"),
        }
    )
    return carried.restore(result, "n_lines", "n_removed", "removed_lines")


def drop_repeated_runs(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    worth_keeping: Column | None = None,
) -> DataFrame:
    """The documents after `remove_repeated_runs`, with exactly the input's columns.

    A shortened document goes unless its `text` is still `worth_keeping`, by default if it is not blank. `n_chars`, if
    there is such a column, follows a changed text.
    """
    carried = PassthroughColumns(documents, "doc_id", "text", "n_chars")
    untouched = F.col("n_removed") == 0
    stays = has_word(F.col("text")) if worth_keeping is None else worth_keeping
    left = remove_repeated_runs(carried.table, min_words).filter(untouched | stays)
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        left = left.withColumn(
            "n_chars", F.when(untouched, F.col("n_chars")).otherwise(length)
        )
    return carried.restore(left)


def winnow(texts: DataFrame, min_words: int) -> DataFrame:
    """One row per window, with the `position` of its first minimum line hash, the `fingerprint`.

    `before` and `after` hold the hashes of the window's other lines, nearest first.
    """

    def selected(lines: Column, hashes: Column) -> Column:
        def described(first: Column, seen: Column) -> Column:
            lead = (F.array_position(seen, F.array_min(seen)) - 1).cast("int")
            return F.struct(
                (first + lead).alias("position"),
                F.array_min(seen).alias("fingerprint"),
                F.reverse(F.slice(seen, 1, lead)).alias("before"),
                F.slice(seen, lead + 2, F.size(seen)).alias("after"),
            )

        def of_window(window: Column) -> Column:
            seen = F.slice(hashes, window["first"] + 1, window["length"])
            return let(seen, lambda bound: described(window["first"], bound))

        weights = F.transform(lines, lambda line: _line_weight(line, min_words))
        return F.transform(
            let(weights, lambda bound: _build_windows(bound, min_words * WORD_WEIGHT)),
            of_window,
        )

    def hashed(lines: Column) -> Column:
        return let(
            F.transform(lines, lambda line: F.xxhash64(line)),
            lambda hashes: selected(lines, hashes),
        )

    return texts.select(
        "doc_id",
        "version",
        F.inline(let(F.filter(text_to_lines(text_or_empty()), has_word), hashed)),
    )


def _line_weight(line: Column, min_words: int) -> Column:
    """A line's words are counted only if a look at its start does not find enough for a whole window."""
    word = f"[{LETTERS}]{{1,{WORD_LETTERS}}}+"
    has_enough = line.rlike(f"^(?:[^{LETTERS}]*+{word}){{{min_words}}}")
    words = F.when(has_enough, min_words).otherwise(F.regexp_count(line, F.lit(word)))
    return F.greatest(words * WORD_WEIGHT, F.lit(1))


def _build_windows(weights: Column, needed: int) -> Column:
    """The `first` line and the `length` of every window. Each is one number at first: structs are slow to compare."""
    radix = needed + 1

    def lines_needed(ahead: Column) -> Column:
        def add(so_far: Column, weight: Column) -> Column:
            return F.when(
                so_far[0] < needed, F.array(so_far[0] + weight, so_far[1] + 1)
            ).otherwise(so_far)

        return F.aggregate(
            ahead, F.lit([0, 0]), add, lambda end: F.when(end[0] >= needed, end[1])
        )

    def around(weight: Column, line: Column) -> Column:
        forwards = lines_needed(F.slice(weights, line + 1, needed))
        reach = F.least(line + 1, F.lit(needed))
        backwards = lines_needed(F.reverse(F.slice(weights, line + 2 - reach, reach)))
        start = line.cast("bigint") * radix
        both_ways = F.array(start + forwards, start + radix - backwards * (radix - 1))
        return F.when(weight >= needed, F.array(start + 1)).otherwise(
            F.array_compact(both_ways)
        )

    def spelled_out(number: Column) -> Column:
        return F.struct(
            (number / radix).cast("int").alias("first"),
            (number % radix).cast("int").alias("length"),
        )

    return F.transform(
        F.array_distinct(F.flatten(F.transform(weights, around))), spelled_out
    )


def _extend_matches(fingerprints: DataFrame) -> DataFrame:
    """The windows of each repeated fingerprint, from `position` to `last`: `matched`, or else with their `lines`."""
    widest_first = (
        f"struct({_POSITION_KEY} AS place, -size(before) - size(after), before, after)"
    )
    earliest = (
        fingerprints.groupBy("fingerprint")
        .agg(F.expr(f"min({widest_first}) AS earliest"), F.expr("count(*) AS windows"))
        .filter("windows > 1")
    )
    extended = salted_join(fingerprints, earliest, ["fingerprint"], "inner").select(
        "*",
        F.expr(f"{_POSITION_KEY} > earliest.place AS is_later"),
        _common_prefix_length(F.col("before"), F.col("earliest.before")).alias(
            "backwards"
        ),
        _common_prefix_length(F.col("after"), F.col("earliest.after")).alias(
            "forwards"
        ),
    )
    return extended.selectExpr(
        "doc_id",
        "version",
        "position - size(before) AS position",
        "position + size(after) AS last",
        "is_later AND backwards = size(before) AND forwards = size(after) AS matched",
        "IF(matched, NULL, concat(reverse(before), array(fingerprint), after)) AS lines",
    )


def _common_prefix_length(own: Column, other: Column) -> Column:
    agreement = F.zip_with(
        own, other, lambda left, right: F.coalesce(left == right, F.lit(False))
    )
    return F.array_position(F.array_append(agreement, False), False) - 1


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """The windows whose `lines` also stand at an earlier place."""
    firsts = windows.groupBy("lines").agg(
        F.expr(f"min({_POSITION_KEY}) AS first"),
        F.expr(f"max({_POSITION_KEY}) AS final"),
    )
    joined = salted_join(windows, firsts.filter("first < final"), ["lines"], "inner")
    return joined.filter(f"{_POSITION_KEY} > first").select(*windows.columns)


def _delete_spans() -> Column:
    """`text` without the `spans`, which number only the lines that are not blank, and the blank lines between them."""

    def edited(lines: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.size(lines) - 1)

        def spanned(filled: Column) -> Column:
            def with_blanks(gone: Column) -> Column:
                followed = F.array_intersect(
                    gone, F.transform(gone, lambda place: place - 1)
                )
                between = F.transform(
                    followed, lambda place: F.sequence(filled[place], filled[place + 1])
                )
                return F.sort_array(
                    F.array_union(
                        F.transform(gone, lambda place: filled[place]),
                        F.flatten(between),
                    )
                )

            spans = F.transform(
                "spans", lambda span: F.sequence(span["position"], span["last"])
            )
            return let(F.flatten(spans), with_blanks)

        def outcome(kept_text: Column, removed: Column) -> Column:
            n_lines = (
                F.when(text_or_empty() == "", 0).otherwise(F.size(lines)).cast("bigint")
            )
            return F.struct(
                kept_text.alias("kept_text"),
                n_lines.alias("n_lines"),
                removed.alias("removed_lines"),
            )

        def without(removed: Column) -> Column:
            kept = F.transform(
                F.array_except(numbers, removed), lambda number: lines[number]
            )
            return outcome(F.array_join(kept, "\n"), removed)

        removed_lines = let(
            F.filter(numbers, lambda number: has_word(lines[number])), spanned
        )
        unchanged = outcome(F.col("text"), F.array().cast("array<int>"))
        return F.when(F.isnull("spans"), unchanged).otherwise(
            let(removed_lines, without)
        )

    return let(text_to_lines(text_or_empty()), edited)
