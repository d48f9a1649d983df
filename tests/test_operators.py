"""Tests comparing skew-resistant operators with brute-force results on data with a hot key."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tables import parse_timestamp
from windrun.operators import (
    bloom,
    bounded,
    columns,
    dedupe,
    duplicates,
    joins,
    ordering,
    quantiles,
    splits,
)
from windrun.operators.averaging import train_round
from windrun.operators.bounded import create_local_table
from windrun.operators.regression import fit_linear_regressions

KEYS = ["hot"] * 6 + ["a", "b", "c", None]


@pytest.fixture
def series(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), step, step // 7, rng.choice([None, None, None, 1, 5]))
        for step in range(300)
    ]
    return create_local_table(
        spark, rows, "key string, step int, block int, value int"
    ).repartition(5)


def generate_timestamped_rows(seed, num_rows):
    rng = random.Random(seed)
    timestamps = [
        None,
        *(
            parse_timestamp("2024-03-09") + timedelta(hours=5 * step)
            for step in range(30)
        ),
    ]
    return [
        (rng.choice(KEYS), rng.choice(timestamps), row_id) for row_id in range(num_rows)
    ]


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = create_local_table(
        spark,
        [("k", 1, "old"), ("k", 2, None), ("j", 1, "only")],
        "key string, at int, v string",
    )
    assert_same_rows(
        dedupe.keep_latest(df, ["key"], ["at"]).collect(),
        [("k", 2, None), ("j", 1, "only")],
    )
    assert_same_rows(
        dedupe.keep_earliest(df, ["key"], ["at"]).collect(),
        [("k", 1, "old"), ("j", 1, "only")],
    )
    with pytest.raises(dedupe.DuplicateKeyError, match="'k' occurs 2 times"):
        dedupe.require_unique(df, "key")


@pytest.mark.parametrize(
    "blocked, value, plain",
    [
        (ordering.with_previous, "value", "lag(value)"),
        (ordering.with_running_total, "coalesce(value, 0)", "sum(coalesce(value, 0))"),
        (ordering.with_last_known, "value", "last(value, true)"),
    ],
)
def test_blocked_windows_match_native_windows(series, blocked, value, plain):
    expected_df = series.withColumn(
        "result", F.expr(plain).over(Window.partitionBy("key").orderBy("step"))
    )
    actual_df = blocked(series, "result", F.expr(value), ["key"], "block", ["step"])
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rows_are_numbered_across_range_blocks(series, unmerged, keys):
    assert (
        ordering.with_range_blocks(series, "range", ["step"])
        .select("range")
        .distinct()
        .count()
        > 1
    )
    expected_df = series.withColumn(
        "no", F.row_number().over(Window.partitionBy(*keys).orderBy("step"))
    )
    assert_same_rows(
        ordering.number_rows(series, "no", ["step"], keys).collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, series, how):
    lookup_df = create_local_table(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "key string, found int"
    )
    salted_df = joins.salted_join(series, lookup_df, ["key"], how, rows_per_salt=10)
    assert_same_rows(salted_df.collect(), series.join(lookup_df, "key", how).collect())


def test_salting_distributes_identical_rows_across_partitions(
    spark, configure, unmerged
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(0, 400_000, 1, 16).selectExpr(
        "IF(id < 0, 'cold', 'hot') AS key"
    )
    joined_df = joins.lookup_join(
        skewed_df,
        create_local_table(spark, [("hot", 1)], "key string, found int"),
        ["key"],
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) <= 400_000 / 3


def test_key_prefilter_returns_same_rows_above_broadcast_limit(spark, series):
    keys_df = create_local_table(spark, [("a",), ("a",), ("b",)], "key string")
    assert {
        row.key
        for row in joins.prefilter_by_keys(series, keys_df, max_keys=2).collect()
    } == {"a", "b"}
    assert_same_rows(
        *(
            joins.prefilter_by_keys(series, keys_df, max_keys).collect()
            for max_keys in (1, 2)
        )
    )


@pytest.mark.parametrize(
    "max_blocks, passing_share",
    [(1 << 20, 0.005), (1000, 0.3)],
    ids=["roomy", "overfull"],
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_blocks, passing_share
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    df = spark.range(400_000).selectExpr(
        "id AS number", "IF(id % 8 = 0, NULL, 'x') AS name", "id % 4 = 0 AS wanted"
    )
    filtered_df = bloom.apply_bloom_filter(
        df, df.filter("wanted").selectExpr("int(number) AS number", "name")
    )
    counts = dict(filtered_df.groupBy("wanted").count().collect())
    assert (
        filtered_df.columns == df.columns
        and counts[True] == 100_000
        and counts[False] < passing_share * 300_000
    )


@pytest.mark.parametrize(
    "join, allowed, preference",
    [
        (
            joins.as_of_join,
            lambda gap: gap <= timedelta(0),
            lambda gap, row_id: (-gap, -row_id),
        ),
        (joins.nearest_join, lambda gap: True, lambda gap, row_id: (abs(gap), row_id)),
    ],
)
def test_temporal_joins_match_brute_force(spark, unmerged, join, allowed, preference):
    left = generate_timestamped_rows(2, 150)
    right = generate_timestamped_rows(3, 60)

    def find_match(key, left_time):
        candidates = [
            row[1:]
            for row in right
            if None not in (key, left_time, row[1]) and row[0] == key
        ]
        eligible = [
            candidate for candidate in candidates if allowed(candidate[0] - left_time)
        ]
        return min(
            eligible,
            key=lambda candidate: preference(candidate[0] - left_time, candidate[1]),
            default=(None, None),
        )

    actual_df = join(
        create_local_table(spark, left, "key string, asked timestamp_ntz, left_no int"),
        create_local_table(
            spark, right + right[:9], "key string, offered timestamp_ntz, right_no int"
        ),
        ["key"],
        "asked",
        "offered",
        "right_no",
    )
    assert_same_rows(
        actual_df.collect(), [(*row, *find_match(*row[:2])) for row in left]
    )


def test_as_of_join_prunes_timeline_to_candidate_matches(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    timelines = []
    monkeypatch.setattr(
        joins,
        "with_range_blocks",
        lambda df, *args: timelines.append(df) or ordering.with_range_blocks(df, *args),
    )
    right_df = spark.range(0, 90_000, 1, 6).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "id AS offered", "0 AS tie"
    )
    left_df = create_local_table(
        spark, [(-1, 60_001), (-1, 60_007), (7, 5000)], "key bigint, asked bigint"
    )
    actual_df = joins.as_of_join(left_df, right_df, ["key"], "asked", "offered", "tie")
    assert sorted(row.offered for row in actual_df.collect()) == [4007, 60_000, 60_006]
    assert sorted(row.asked for row in timelines[0].collect()) == [
        5000,
        60_001,
        60_003,
        60_006,
        60_007,
    ]


def test_lookup_join_counts_underestimated_lookup_before_broadcasting(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_CELLS", 100)
    monkeypatch.setattr(joins, "salted_join", lambda *_args, **_kwargs: "salted")
    facts_df = spark.range(10**9).toDF("key")
    for size, is_salted in ((100, False), (101, True)):
        lookup_df = spark.range(1).selectExpr(f"explode(sequence(1L, {size}L)) AS key")
        assert (
            isinstance(joins.lookup_join(facts_df, lookup_df, ["key"]), str)
            == is_salted
        )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_get_latest_as_of_gives_same_result_with_broadcast_and_shuffle(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    versions = generate_timestamped_rows(4, 200)
    cutoffs = {
        "hot": parse_timestamp("2024-03-11T02:00"),
        "a": parse_timestamp("2020-01-01"),
    }
    actual_df = joins.get_latest_as_of(
        create_local_table(spark, versions, "key string, at timestamp_ntz, no int"),
        create_local_table(
            spark, list(cutoffs.items()), "key string, deadline timestamp_ntz"
        ),
        "at",
        "no",
        F.expr("-no AS payload"),
    )
    latest_row = max(
        row
        for row in versions
        if row[0] == "hot" and row[1] and row[1] <= cutoffs["hot"]
    )
    assert_same_rows(actual_df.collect(), [(*latest_row, -latest_row[2])])


def test_quantiles_are_exact_on_dense_tied_and_extreme_values(spark, monkeypatch):
    # A low bin count forces this small dataset through the many passes that billions of rows would need.
    monkeypatch.setattr(quantiles, "BINS_PER_PASS", 8)
    rng = np.random.default_rng(5)
    groups = {
        "dense": 1000 + rng.normal(0, 1e-6, 1500),
        "tied": np.append(np.zeros(900), rng.normal(0, 0.01, 600)),
        "wide": rng.choice([-1, 1], 501) * 10.0 ** rng.uniform(-300, 300, 501),
        None: np.array([4.0]),
    }
    rows = [
        (group, float(value)) for group, values in groups.items() for value in values
    ]
    df = create_local_table(
        spark,
        [*rows, ("dense", None), ("tied", math.nan), ("void", None)],
        "g string, v double",
    )
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    actual = quantiles.exact_quantiles(df, ["v"], probabilities, "g")
    assert set(actual) == {(group, "v") for group in groups}
    for group, values in groups.items():
        assert actual[group, "v"] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-14, abs=0
        )


def test_median_interpolates_even_count_and_infinities_only_affect_rank(spark):
    df = create_local_table(
        spark, [(value,) for value in (-math.inf, 2.0, 3.0, math.inf, None)], "v double"
    )
    assert quantiles.exact_quantiles(df, ["v"], [0.5]) == {(None, "v"): [2.5]}


def test_random_split_approximates_fraction_and_is_independent_of_partitioning(spark):
    df = spark.range(0, 10_000, 1, 3).selectExpr("string(id) AS id")
    test_sets = [
        set(splits.random_split(input_df, "id", 0.2).filter("split = 'test'").collect())
        for input_df in (df, df.repartition(7))
    ]
    assert test_sets[0] == test_sets[1] and abs(len(test_sets[0]) - 2000) <= 200


def test_stratified_split_takes_exact_fractions_rounded_half_up(spark):
    sizes = {"one": 1, "four": 4, "five": 5, "fifteen": 15, "many": 3004}
    rows = [
        (stratum, f"{stratum}-{i}")
        for stratum, size in sizes.items()
        for i in range(size)
    ]
    df = create_local_table(spark, rows, "stratum string, id string")
    split_rows, repartitioned_rows = (
        splits.stratified_split(input_df, "id", ["stratum"], 0.1).collect()
        for input_df in (df, df.repartition(3))
    )
    assert_same_rows(split_rows, repartitioned_rows)
    assert Counter(row.stratum for row in split_rows) == sizes
    assert Counter(row.stratum for row in split_rows if row.split == "test") == {
        "five": 1,
        "fifteen": 2,
        "many": 300,
    }


def test_number_first_rows_ranks_top_n_per_group_and_keeps_all_rows(spark, unmerged):
    rows = [row for row in generate_timestamped_rows(6, 200) if row[0]]
    df = create_local_table(spark, rows, "key string, at timestamp_ntz, no int")
    expected = []
    for row in rows:
        rank = (
            sum(
                other[0] == row[0] and other[1] is not None and other <= row
                for other in rows
            )
            if row[1]
            else 0
        )
        expected.append((*row, rank if 1 <= rank <= 25 else None))
    assert_same_rows(
        ordering.number_first_rows(df, "place", ["key"], "at", "no", 25).collect(),
        expected,
    )


def test_duplicate_pairs_match_brute_force(spark, unmerged):
    rng = random.Random(7)
    rows = [
        (f"{i:03}", rng.choice([None, None, 0.0, -0.0, i / 7]), rng.choice(KEYS))
        for i in range(90)
    ]
    duplicates_df = duplicates.find_duplicate_rows(
        create_local_table(spark, rows, "id string, x double, y string"),
        "id",
        ["x", "y"],
    )
    actual_df = duplicates.enumerate_pairs(duplicates_df, "id", tile_rows=4).select(
        "a.id", "b.id", "pair_no"
    )
    expected_pairs = [(a[0], b[0]) for a, b in combinations(rows, 2) if a[1:] == b[1:]]
    assert_same_rows(
        actual_df.collect(),
        [(*pair, pair_no) for pair_no, pair in enumerate(expected_pairs, start=1)],
    )


def test_pairs_of_large_group_are_distributed_across_partitions(spark):
    duplicates_df = duplicates.find_duplicate_rows(
        spark.range(600).selectExpr("id", "0 AS x"), "id", ["x"]
    )
    pairs_df = duplicates.enumerate_pairs(duplicates_df, "id", tile_rows=50)
    partition_sizes = [
        row[1] for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 600 * 599 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_regression_handles_constant_columns_across_partitions(spark):
    points_df = spark.range(0, 999, 1, 7).selectExpr(
        "stack(3, 'line', id * 0.1D, 2 + id * 0.3D, 'flat_x', 0.1D, id * 1D, 'flat_y', id * 1D, 0.1D) AS (g, x, y)"
    )
    expected = [
        ("line", 999, 3.0, 2.0, 1.0),
        ("flat_x", 999, None, None, None),
        ("flat_y", 999, 0.0, 0.1, None),
    ]
    assert_same_rows(
        fit_linear_regressions(points_df, ["g"], "x", "y").collect(), expected
    )


def test_added_and_reset_columns_are_detected_as_all_null(spark):
    df = create_local_table(spark, [(1, None)], "a int, b int")
    schema = {"a": "int", "c": "string"}
    assert columns.find_all_null_columns(columns.ensure_columns(df, schema)) == [
        "b",
        "c",
    ]
    assert columns.find_all_null_columns(
        columns.ensure_columns(df, schema, reset=True)
    ) == ["a", "b", "c"]


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(bounded.collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(bounded.TooLargeError, match="more than 4 rows"):
        bounded.collect_bounded(spark.range(5), 4, "rows")


def test_train_round_computes_weighted_average_across_aggregation_levels(spark):
    def train_shard(weights, rows):
        weights += rows["id"].to_numpy().mean()
        return len(rows)

    df = spark.range(49).selectExpr("id", "int(sqrt(id)) AS shard")
    assert train_round(
        df, 8, np.ones(2, np.float32), train_shard, fan_in=2
    ) == pytest.approx([25, 25])
