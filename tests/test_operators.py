"""Compare the generic operators with brute-force reference implementations on skewed inputs."""

import random
from collections import Counter
from datetime import timedelta
from functools import partial
from itertools import combinations, combinations_with_replacement

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, collect_sorted_rows
from walletlake.functions.times import (
    epoch_seconds,
    floor_to_hour,
    from_epoch_seconds,
    time_slot,
)
from walletlake.operators import baskets
from walletlake.operators.asof import asof_join
from walletlake.operators.components import connected_components
from walletlake.operators.numbering import assign_batches
from walletlake.operators.skew import (
    build_hot_key_splitter,
    find_hot_values,
    salted_join,
)
from walletlake.operators.split_window import (
    next_value,
    key_total,
    previous_non_null,
    split_window,
    sum_before,
)

EPOCH = at("1970-01-01")


@pytest.mark.parametrize(
    "piece", ["id DIV 7", "id", "if(key = 0, id DIV 50, NULL)", "int(NULL)"]
)
def test_split_window_matches_native_window(spark, piece):
    df = spark.range(400).selectExpr(
        "id", "greatest(hash(id) % 4, 0) AS key", "if(id % 31 < 3, id, NULL) AS value"
    )
    value, position = F.col("value"), F.col("id")
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {
            "before": F.zeroifnull(F.sum(value).over(preceding_window)),
            "last": F.last(value, ignorenulls=True).over(preceding_window),
            "next": F.lead(position).over(window),
            "all": F.sum(value).over(Window.partitionBy("key")),
        }
    )
    window_functions = {
        "before": sum_before(value),
        "last": previous_non_null(value),
        "next": next_value(position),
        "all": key_total(value),
    }
    assert_rows_equal(
        split_window(df, ["key"], F.expr(piece), ["id"], **window_functions),
        expected_df,
    )


def test_hot_key_is_split_into_small_buckets(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -9223372036854775808L, id) AS user_id",
        "timestampadd(SECOND, id * 10, TIMESTAMP_NTZ '2021-11-01 00:00:00') AS time",
    )
    bucket_sizes_df = df.groupBy(
        "user_id", build_hot_key_splitter(df, "user_id", "time")(F.col("time"))
    ).count()
    assert bucket_sizes_df.agg(F.max("count")).first()[0] == 20


def test_burst_within_one_time_slot_is_split_into_ordered_buckets(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -7, id) AS user_id",
        "timestampadd(MILLISECOND, id, TIMESTAMP_NTZ '2021-11-01 00:00:00') AS time",
    )
    bucket_col = build_hot_key_splitter(df, "user_id", "time")(F.col("time"))
    buckets = collect_sorted_rows(
        df.filter("user_id = -7")
        .groupBy(bucket_col)
        .agg(F.min("time"), F.max("time"), F.count("*"))
    )
    assert max(size for *_, size in buckets) < 300_000 / 32
    assert all(
        previous[2] < current[1] for previous, current in zip(buckets, buckets[1:])
    )


def test_salted_join_matches_unsalted_join(spark):
    left_df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    right_df = spark.range(1, 30_000, 2).selectExpr("id AS key", "-id AS detail")
    assert find_hot_values(left_df, "key", "id") == [[7], []]
    assert_rows_equal(
        salted_join(left_df, right_df, ["key"], spread_by="id"),
        left_df.join(right_df, "key", "left"),
    )


@pytest.mark.parametrize("tolerance", [None, timedelta(0), timedelta(seconds=40)])
def test_asof_join_matches_latest_record_at_or_before_timestamp(spark, tolerance):
    rng = random.Random(4)

    def generate_events(count):
        return [
            (
                rng.choice([1, 1, 1, 2, 3]),
                EPOCH + timedelta(seconds=rng.randrange(-2000, 2000, 10)),
            )
            for _ in range(count)
        ]

    left_rows = [*generate_events(300), (None, EPOCH), (1, None)]
    right_values = {event: rng.choice([1, 2, None]) for event in generate_events(150)}
    expected = []
    for key, time in left_rows:
        candidates = [
            ts
            for right_key, ts in right_values
            if right_key == key and time is not None and ts <= time
        ]
        latest_ts = max(
            (ts for ts in candidates if tolerance is None or time - ts <= tolerance),
            default=None,
        )
        expected.append((key, time, latest_ts, right_values.get((key, latest_ts))))

    left_df = spark.createDataFrame(left_rows, "key int, time timestamp_ntz")
    rows_with_nulls = [(1, None, 9), (None, EPOCH, 9)]
    right_df = spark.createDataFrame(
        [*((*event, value) for event, value in right_values.items()), *rows_with_nulls],
        "key int, since timestamp_ntz, value int",
    )
    joined_df = asof_join(
        left_df,
        right_df,
        "key",
        "time",
        "since",
        partial(time_slot, length=timedelta(seconds=30)),
        tolerance,
    )
    assert Counter(
        collect_sorted_rows(joined_df.select("key", "time", "fact.*"))
    ) == Counter(expected)


def test_pre_epoch_timestamps_are_floored(spark):
    time = F.expr("TIMESTAMP_NTZ '1969-12-31 23:59:59.25'")
    floored_to_second = from_epoch_seconds(epoch_seconds(time))
    floored_df = spark.range(1).select(
        floored_to_second, floor_to_hour(time), time_slot(time, timedelta(minutes=30))
    )
    assert collect_sorted_rows(floored_df) == [
        (at("1969-12-31 23:59:59"), at("1969-12-31 23:00"), -1)
    ]


def test_keys_are_numbered_consecutively_across_bigint_range(spark):
    rng = random.Random(6)
    keys = sorted(
        {
            -(2**63),
            *range(2**63 - 20, 2**63),
            *range(-50, 50),
            *(rng.getrandbits(62) for _ in range(200)),
        }
    )
    df = spark.createDataFrame(
        [(key,) for key in [*keys, *[7] * 300, None]], "key bigint"
    ).repartition(5)
    assert collect_sorted_rows(assign_batches(df, "key", 25)) == [
        (key, n + 1, n // 25 + 1) for n, key in enumerate(keys)
    ]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = range(300)
    star = range(1000, 1200)
    cycle = [-1, -2, -3]
    edges = [
        *zip(path, path[1:]),
        *((leaf, 1100) for leaf in star),
        *combinations(cycle, 2),
        (-1, -2),
        (5000, 5000),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "source bigint, target bigint")
    )
    members_df = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert collect_sorted_rows(members_df) == [
        (sorted(cycle),),
        (list(path),),
        (list(star),),
    ]


@pytest.fixture
def held():
    rng = random.Random(8)
    return [sorted(rng.sample(range(-2, 9), rng.randrange(7))) for _ in range(120)] + [
        list(range(-2, 25)),
        [],
    ]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(baskets, "_BLOCK_CELLS", 200)


def create_basket_df(spark, item_lists):
    rows = [(owner, items, items[:2] or None) for owner, items in enumerate(item_lists)]
    return spark.createDataFrame(
        rows, "owner bigint, items array<bigint>, barred array<bigint>"
    ).repartition(3)


def test_pair_counts_match_brute_force(spark, held, small_blocks):
    expected = Counter(
        pair for items in held for pair in combinations_with_replacement(items, 2)
    )
    assert {
        (a, b): count
        for a, b, count in collect_sorted_rows(
            baskets.count_pairs(create_basket_df(spark, held))
        )
    } == expected


def test_frequent_itemsets_match_brute_force(spark, held, small_blocks):
    counts = Counter(
        itemset
        for items in held
        for size in (2, 3, 4)
        for itemset in combinations(items, size)
    )
    expected = sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 4
    )
    assert any(len(itemset) == 4 for itemset, _ in expected)
    assert (
        collect_sorted_rows(
            baskets.find_frequent_itemsets(create_basket_df(spark, held), 4)
        )
        == expected
    )


@pytest.mark.parametrize("limit", [3, None])
def test_target_scores_and_ranks_match_brute_force(spark, held, small_blocks, limit):
    rng = random.Random(9)
    weights = {
        (item, target): rng.randrange(-2, 3) for item in range(6) for target in range(4)
    }
    scores = [
        (owner, target, sum(weights.get((item, target), 0) for item in items))
        for owner, items in enumerate(held)
        for target in range(4)
        if target not in items[:2] and set(items) & set(range(6))
    ]
    ranks, expected = Counter(), []
    for owner, target, score in sorted(scores, key=lambda row: (-row[2], row[1])):
        ranks[owner] += 1
        expected += (
            [(owner, target, score, ranks[owner])]
            if limit is None or ranks[owner] <= limit
            else []
        )
    weight_rows = [(*key, value) for key, value in weights.items()]
    weights_df = spark.createDataFrame(
        weight_rows, "item long, target long, weight long"
    )
    ranked_df = baskets.score_targets(create_basket_df(spark, held), weights_df, limit)
    assert collect_sorted_rows(ranked_df) == sorted(expected)
