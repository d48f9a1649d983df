"""Format conversations for fine-tuning as windows that fit a token budget.

Windows contain whole turns, selected using prefix sums of token counts. Each subsequent window starts with the system
turn and some recent history. Repeated turns are context only, so each assistant message is a target exactly once.

A turn is serialized as `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline. To prevent marker
injection, roles and texts are escaped by doubling backslashes and inserting a backslash into `<|`.

Long conversations are split into sections across tasks, without changing the resulting windows. Each section first
maps every possible entry turn to the turn at which its windows would exit. Chaining these mappings, one small row per
section, resolves the actual entry turns, so all sections can then be formatted in parallel.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrun.llm.corpus import text_or_empty
from windrun.llm.subwords import broadcast_tokenizer, load_encoder
from windrun.llm.tasks import arrow_schema, iter_chunks, rows_to_batches, make_text_udf
from windrun.operators.batches import Batches, map_batches
from windrun.operators.joins import lookup_join
from windrun.operators.ordering import with_range_blocks, with_running_total
from windrun.workspace import materialize

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, ASSISTANT = "system", "assistant"

_MARKER_TOKENS = 2
_WINDOWS_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_turns int, n_repeated int, n_tokens bigint, oversize boolean, "
    "text string, loss_spans array<struct<start: int, stop: int>>"
)
_EXITS_SCHEMA = "conversation struct<id: bigint>, section bigint, first bigint, stop bigint, exits array<bigint>"
_ROUTES_SCHEMA = "conversation struct<id: bigint>, section bigint, route array<bigint>"
_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)
_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_SECTION_KEYS = ["conversation", "section"]
_TURN_PATTERN = re.compile(
    f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL
)


class TokenBudget(NamedTuple):
    """Per-window limits: `tokens` in total, with repeated history capped by `history_turns` and `history_tokens`."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


class PartitionSettings(NamedTuple):
    """Conversations over `turns` turns are split into sections of `tokens` tokens. This never affects the output."""

    turns: int = 256
    tokens: int = 16_384


class _WindowPlanner:
    """Plans windows over consecutive turns. If `has_turn_zero`, the first item is the conversation's first turn."""

    def __init__(
        self,
        roles: Sequence[str],
        tokens: Sequence[int],
        has_turn_zero: bool,
        budget: TokenBudget,
    ) -> None:
        self.roles = roles
        self.sums = [0, *accumulate(tokens)]
        self.budget = budget
        self.has_system = has_turn_zero and roles[0] == SYSTEM

    def window_from(self, start: int) -> tuple[list[int], int]:
        """Return the indices of the window's repeated turns and the exclusive end index of its new turns."""
        sums = self.sums
        budget = self.budget
        n_system = int(self.has_system and start > 0)
        available_tokens = budget.tokens - sums[n_system]
        max_history = min(
            budget.history_tokens, available_tokens - (sums[start + 1] - sums[start])
        )
        history_start = min(
            start,
            max(
                n_system,
                start - budget.history_turns,
                bisect_left(sums, sums[start] - max_history),
            ),
        )
        stop = max(
            start + 1, bisect_right(sums, sums[history_start] + available_tokens) - 1
        )
        if stop < len(self.roles):
            # End on an assistant turn if possible, so a prompt stays in the same window as its response.
            stop = next(
                (
                    end
                    for end in range(stop, start, -1)
                    if self.roles[end - 1] == ASSISTANT
                ),
                stop,
            )
        return [*range(n_system), *range(history_start, start)], stop


def format_conversations(
    conversations: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokenizer_file: str | None = None,
    sharing: PartitionSettings = PartitionSettings(),
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into one row per conversation window.

    A window's `text` contains `n_repeated` context turns followed by `n_turns` new turns, starting at the 0-based
    turn index `first_turn`. `loss_spans` are the half-open code point ranges of the new assistant messages.
    A conversation's first turn is its system turn if it has that role. Nothing is truncated: a turn that does not
    fit alongside the system turn gets a window flagged `oversize`. Unless a conversation is flagged `scattered`,
    its windows are contiguous and in order within one partition.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Null roles and texts become empty
    strings. Rows are not deduplicated, and rows with a null `conv_id` form one conversation. Other columns are
    ignored regardless of name, and empty input produces empty output.
    """
    if min(budget.tokens, *sharing) < 1 or min(budget) < 0:
        raise ValueError(
            "Windows and sections hold at least one token, and the history is not negative."
        )
    tokenizer = broadcast_tokenizer(conversations.sparkSession, tokenizer_file)
    turns = conversations.select(
        F.struct(F.col("conv_id").cast("bigint").alias("id")).alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    length_flags = turns.groupBy("conversation").agg(
        F.expr(f"count(*) > {sharing.turns} AS is_long")
    )
    long_conversations = materialize(
        length_flags.filter("is_long"), "long-conversations"
    )
    flagged = lookup_join(turns, long_conversations, ["conversation"])

    def format_sections(sections: DataFrame, scattered: bool) -> DataFrame:
        ordered = sections.repartition(*_SECTION_KEYS).sortWithinPartitions(
            *_SECTION_KEYS, "number", *_SORT_COLUMNS
        )
        task = partial(
            _format_batches,
            budget=budget,
            tokenizer=tokenizer,
            schema=arrow_schema(_WINDOWS_SCHEMA),
        )
        escaped = ordered.select(
            F.col("conversation.id").alias("conv_id"),
            "section",
            "number",
            "route",
            *_escape_role_and_text(),
        )
        return map_batches(escaped, task, _WINDOWS_SCHEMA).withColumn(
            "scattered", F.lit(scattered)
        )

    single_section_exprs = (
        "0L AS section",
        "0L AS number",
        f"array(0L, {sharing.turns}L) AS route",
    )
    windows = format_sections(
        flagged.filter("is_long IS NULL").selectExpr("*", *single_section_exprs),
        scattered=False,
    )
    if long_conversations.isEmpty():
        return windows
    return windows.union(
        format_sections(
            _assign_sections(
                flagged.filter("is_long"), budget, sharing.tokens, tokenizer
            ),
            True,
        )
    )


def digest_windows(windows: DataFrame, as_formatted: bool = False) -> DataFrame:
    """Parse windows and compute per-conversation digests of the turns and of the text within the loss spans.

    Compare these with digests of the input to verify that nothing was lost, injected or used as a target twice.
    SHA-256 is sequential, so each conversation's windows stream through one task without being accumulated. Set
    `as_formatted` if the windows come directly from `format_conversations`, so only `scattered` windows are shuffled.
    """
    compute_digests = partial(
        map_batches,
        task=partial(_digest_batches, schema=arrow_schema(_DIGESTS_SCHEMA)),
        schema=_DIGESTS_SCHEMA,
    )
    needs_shuffle = F.col("scattered") if as_formatted else F.lit(True)
    repartitioned = (
        windows.filter(needs_shuffle)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return compute_digests(windows.filter(~needs_shuffle)).union(
        compute_digests(repartitioned)
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted window back into (role, text) pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def unescape(text: str) -> str:
    """Restore an escaped role or text to its original value."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def _escape_role_and_text() -> tuple[Column, Column]:
    def escape(name: str) -> Column:
        return F.replace(
            F.replace(name, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|")
        )

    return F.replace(escape("role"), F.lit("\n"), F.lit("\\n")).alias("role"), escape(
        "text"
    ).alias("text")


def _count_tokens(texts: pa.Array, roles: pa.Array, tokenizer: Broadcast) -> pa.Array:
    _, bounds = load_encoder(tokenizer.value).encode(pa.concat_arrays([roles, texts]))
    return pa.array(np.diff(bounds).reshape(2, -1).sum(axis=0) + _MARKER_TOKENS)


def _assign_sections(
    turns: DataFrame, budget: TokenBudget, section_tokens: int, tokenizer: Broadcast
) -> DataFrame:
    """Assign each turn a `number` and replicate it to every `section` whose windows may include it.

    A section's `route` holds the start turn of its first window and the exclusive end turn of its last window.
    """
    token_count_udf = make_text_udf(
        turns.sparkSession, partial(_count_tokens, tokenizer=tokenizer), "bigint"
    )
    partitioned = with_range_blocks(
        turns, "block", ["conversation", *_SORT_COLUMNS]
    ).sortWithinPartitions("conversation", *_SORT_COLUMNS)
    derived_columns = {
        "place": F.monotonically_increasing_id(),
        "tokens": token_count_udf(*reversed(_escape_role_and_text())),
    }
    materialized_turns = materialize(
        partitioned.withColumns(derived_columns), "long-turns"
    )

    window_args = (["conversation"], "block", ["place"])
    metadata = materialized_turns.select(
        "conversation", "block", "place", "role", "tokens"
    )
    totals = with_running_total(
        with_running_total(metadata, "count", F.lit(1), *window_args),
        "total",
        F.col("tokens"),
        *window_args,
    )
    numbered = materialize(
        totals.selectExpr("*", "count - 1 AS number", "total - tokens AS before"),
        "turn-sums",
    )
    exploded = numbered.selectExpr(
        "*",
        f"""explode(sequence(greatest(before - {budget.tokens}, 0) DIV {section_tokens},
                             (before + {budget.history_tokens}) DIV {section_tokens})) AS section""",
    )
    is_system = f"number = 0 AND role = '{SYSTEM}'"
    system_turns = numbered.filter(is_system).join(
        exploded.select(*_SECTION_KEYS).distinct(), "conversation"
    )
    section_turns = exploded.filter(f"NOT ({is_system})").unionByName(system_turns)

    is_owned = f"before DIV {section_tokens} = section AS own"
    sections = section_turns.groupBy(*_SECTION_KEYS).agg(
        F.expr(f"collect_list(struct(number, role, tokens, {is_owned})) AS turns")
    )
    exits = map_batches(
        sections,
        partial(_find_exits, budget=budget, schema=arrow_schema(_EXITS_SCHEMA)),
        _EXITS_SCHEMA,
    )
    sorted_exits = exits.repartition("conversation").sortWithinPartitions(
        *_SECTION_KEYS
    )
    routes = materialize(
        map_batches(
            sorted_exits,
            partial(_resolve_routes, schema=arrow_schema(_ROUTES_SCHEMA)),
            _ROUTES_SCHEMA,
        ),
        "routes",
    )
    assignments = materialize(
        section_turns.join(routes, _SECTION_KEYS).select(
            "place", "section", "number", "route"
        ),
        "section-turns",
    )
    return assignments.join(materialized_turns, "place")


def _find_exits(batches: Batches, budget: TokenBudget, schema: pa.Schema) -> Batches:
    def compute_exits(section: dict) -> Iterator[dict]:
        numbers, roles, tokens, owned_flags = zip(
            *sorted(tuple(turn.values()) for turn in section["turns"])
        )
        if owned := [index for index, is_owned in enumerate(owned_flags) if is_owned]:
            planner = _WindowPlanner(roles, tokens, numbers[0] == 0, budget)
            exits = {}
            for start in reversed(owned):
                stop = planner.window_from(start)[1]
                exits[start] = exits.get(stop, numbers[start] + stop - start)
            entries = [
                start
                for start in owned
                if planner.sums[start] <= planner.sums[owned[0]] + budget.tokens
            ]
            bounds = {"first": numbers[owned[0]], "stop": numbers[owned[-1]] + 1}
            yield section | bounds | {
                "exits": [exits[start] for start in entries],
                "turns": None,
            }

    sections = (
        row
        for batch in batches
        for index in range(len(batch))
        for row in batch.slice(index, 1).to_pylist()
    )
    return rows_to_batches(
        (row for section in sections for row in compute_exits(section)), schema, "exits"
    )


def _resolve_routes(batches: Batches, schema: pa.Schema) -> Batches:
    def add_routes(sections: Iterable[dict]) -> Iterator[dict]:
        next_turn = 0
        for section in sections:
            if next_turn < section["stop"]:
                entry_turn = next_turn
                next_turn = section["exits"][next_turn - section["first"]]
                yield section | {"route": [entry_turn, next_turn]}

    conversations = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("conversation"),
    )
    return rows_to_batches(
        (row for _, sections in conversations for row in add_routes(sections)),
        schema,
        "route",
    )


def _format_batches(
    batches: Batches, budget: TokenBudget, tokenizer: Broadcast, schema: pa.Schema
) -> Batches:
    chunks = (
        chunk.append_column(
            "tokens", _count_tokens(chunk["text"], chunk["role"], tokenizer)
        )
        for chunk in iter_chunks(batches, "text")
    )
    sections = groupby(
        (turn for chunk in chunks for turn in chunk.to_pylist()),
        itemgetter("conv_id", "section"),
    )
    windows = (
        window
        for _, turns in sections
        for window in _build_windows(list(turns), budget)
    )
    return rows_to_batches(windows, schema, "text")


def _build_windows(turns: list[dict], budget: TokenBudget) -> Iterator[dict]:
    numbers, roles, tokens = (
        [turn[name] for turn in turns] for name in ("number", "role", "tokens")
    )
    planner, (first_turn, end_turn) = (
        _WindowPlanner(roles, tokens, numbers[0] == 0, budget),
        turns[0]["route"],
    )
    start = numbers.index(first_turn)
    while start < len(turns) and first_turn < end_turn:
        context_indices, stop = planner.window_from(start)
        text, loss_spans, turn_indices = "", [], [*context_indices, *range(start, stop)]
        for index in turn_indices:
            text += f"{START}{roles[index]}\n"
            if roles[index] == ASSISTANT and index >= start:
                loss_spans.append((len(text), len(text) + len(turns[index]["text"])))
            text += f"{turns[index]['text']}{END}\n"
        n_tokens = sum(tokens[index] for index in turn_indices)
        yield {
            "conv_id": turns[0]["conv_id"],
            "first_turn": first_turn,
            "n_turns": stop - start,
            "n_repeated": len(context_indices),
            "n_tokens": n_tokens,
            "oversize": n_tokens > budget.tokens,
            "text": text,
            "loss_spans": loss_spans,
        }
        first_turn = first_turn + stop - start
        start = stop


def _digest_batches(batches: Batches, schema: pa.Schema) -> Batches:
    windows = (
        window for chunk in iter_chunks(batches, "text") for window in chunk.to_pylist()
    )
    rows = (
        _digest_conversation(*conversation)
        for conversation in groupby(windows, itemgetter("conv_id"))
    )
    return rows_to_batches(rows, schema, "turns_sha256")


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["stop"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
