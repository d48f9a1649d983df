"""Build a globally sorted index of archived captures with an external merge sort.

Each task sorts its input into runs. Range partitioning on sampled boundaries splits the runs into partitions of bounded
size, and each partition is merged with a loser tree (Knuth, The Art of Computer Programming, 5.4.1).
The partition key includes the capture time and record location, so even a single URL's history can span many tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrun.llm.corpus import PassthroughColumns, text_or_empty
from windrun.operators.batches import Batches, map_batches
from windrun.operators.ordering import with_previous, with_running_total
from windrun.workspace import materialize

Key = TypeVar("Key")

SHARD_CAPTURES = 100_000

_SORT_COLUMNS = ["url_key", "captured_at", "record_id", "archive", "offset"]
# Extracts the host, port, path and query. Ignores the scheme, user info, leading www and fragment.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)\.?(?::(\d+))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
)


def url_key(url: Column) -> Column:
    """A URL's sort key: lower case, the host reversed, the query sorted, as in `org,example)/page?a=1&b=2`."""
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port)),
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def build_index(
    records: DataFrame, captures_per_shard: int = SHARD_CAPTURES
) -> DataFrame:
    """Add `url_key` to records from `warc.read_archives` and materialize them sorted by that key and `captured_at`.

    `shard` and `position` give the global sort order. Ties are broken by record id, then by archive and offset.
    Duplicates are kept. Null URLs and dates are treated as empty. Each shard holds about `captures_per_shard` records.
    """
    passthrough = PassthroughColumns(records, "url", *_SORT_COLUMNS[1:])
    filled = {
        name: text_or_empty(name) for name in ("captured_at", "record_id", "archive")
    }
    keyed = passthrough.table.withColumns(
        {**filled, "url_key": url_key(text_or_empty("url"))}
    ).fillna(0, "offset")
    schema = keyed.schema.toNullable().toDDL()
    runs = materialize(map_batches(keyed, _sort_runs, schema), "capture-runs")
    shards = runs.repartitionByRange(
        max(1, -(-runs.count() // captures_per_shard)), *_SORT_COLUMNS
    )
    merged = map_batches(shards, _merge_runs, f"{schema}, position bigint").withColumn(
        "shard", F.spark_partition_id()
    )
    return passthrough.restore(
        materialize(merged, "capture-index"), "url_key", "shard", "position"
    )


def add_capture_history(index: DataFrame) -> DataFrame:
    """Add `capture_no` (1-based per URL key) and `changed` (whether the payload differs from the previous capture).

    A URL's first capture counts as changed.
    """
    window_args = (["url_key"], "shard", ["shard", "position"])
    numbered = with_running_total(index, "capture_no", F.lit(1), *window_args)
    lagged = with_previous(numbered, "_previous", F.col("payload_digest"), *window_args)
    changed = F.expr("capture_no = 1 OR NOT payload_digest <=> _previous")
    return lagged.withColumn("changed", changed).drop("_previous")


def merge_sorted(runs: Sequence[Iterable[Key]]) -> Iterator[Key]:
    """Perform a k-way merge of sorted runs with a loser tree, using one comparison per tree level for each key.

    Run r is leaf `len(runs) + r`, the parent of node n is n // 2, and each internal node stores the losing run.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)
    if not n_runs:
        return
    heads = [next(iterator, None) for iterator in iterators]

    def has_smaller_head(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * n_runs
    winners = [*[0] * n_runs, *range(n_runs)]
    for node in range(n_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if has_smaller_head(right, left) else (left, right)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = n_runs + winner
        while node := node // 2:
            if has_smaller_head(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _sort_runs(batches: Batches) -> Batches:
    for batch in batches:
        yield batch.sort_by([(name, "ascending") for name in _SORT_COLUMNS])


def _merge_runs(batches: Batches) -> Batches:
    """Merge a partition's concatenated runs. A new run starts wherever the key decreases, so any input order works."""
    if buffered := list(batches):
        captures = pa.Table.from_batches(buffered)
        keys = list(
            zip(
                *(captures[name].to_pylist() for name in _SORT_COLUMNS),
                range(len(captures)),
            )
        )
        run_bounds = [
            0,
            *(row for row in range(1, len(keys)) if keys[row] < keys[row - 1]),
            len(keys),
        ]
        order = [
            key[-1]
            for key in merge_sorted(
                [keys[start:stop] for start, stop in pairwise(run_bounds)]
            )
        ]
        yield from captures.take(order).append_column(
            "position", [np.arange(len(order))]
        ).to_batches()
