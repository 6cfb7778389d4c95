"""Test DataFrame operators against brute-force results and check partition balance under key skew."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, combinations
from random import Random
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators import sizes
from starmart.operators.components import connected_components
from starmart.operators.joins import (
    find_new_rows,
    lookup_join,
    prefilter_by_keys,
    with_child_aggregates,
)
from starmart.operators.ordering import number_rows, with_running_total
from starmart.operators.pairs import frequent_pairs
from starmart.operators.rollups import rollup_with_distinct
from starmart.operators.series import fill_gaps
from starmart.operators.versions import (
    as_of_join,
    build_full_history,
    has_long_history,
    get_latest_records,
    rebuild_periods,
)
from starmart.session import create_literal_df
from starmart.storage.scratch import materialize
from tests.support import (
    collect_multiset,
    broadcast_limit,
    get_executed_plan,
    collect_tuples,
)


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    counts = Counter(
        partition for (partition,) in collect_tuples(df.select(F.spark_partition_id()))
    )
    return max(counts.values()) / counts.total()


def make_skewed_df(spark):
    """Build 30,000 rows: a third with one hot key, a third with null keys, and the rest evenly distributed."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7L WHEN 1 THEN id % 1000 END AS key"
    return spark.range(0, 30_000, numPartitions=16).selectExpr(key_expr, "id AS line")


def test_small_lookup_table_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(make_skewed_df(spark), spark.range(500).toDF("key"), "key")
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_keys(
    spark, no_broadcast, many_partitions, how
):
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup_join(
        make_skewed_df(spark), lookup_df, "key", how, spread_by=["line"]
    )
    assert collect_multiset(joined_df) == collect_multiset(
        make_skewed_df(spark).join(lookup_df, "key", how)
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert get_max_partition_share(joined_df) < 0.2


def test_salted_lookup_distributes_duplicate_rows(spark, no_broadcast, many_partitions):
    joined_df = lookup_join(
        make_skewed_df(spark).drop("line").filter("key = 7"),
        spark.range(500).toDF("key"),
        "key",
    )
    assert get_max_partition_share(joined_df) < 1 / 3


@pytest.mark.parametrize(
    ("task_bytes", "join"), [(1 << 20, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_sort_merge_join_is_used_only_if_lookup_is_too_large_to_hash(
    spark, no_broadcast, monkeypatch, task_bytes, join
):
    monkeypatch.setattr(sizes, "HASH_TABLE_BYTES", task_bytes)
    assert join in get_executed_plan(
        lookup_join(make_skewed_df(spark), spark.range(500).toDF("key"), "key")
    )


def test_lookup_table_small_on_disk_but_large_in_memory_is_not_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 100_000)
    lookup_df = materialize(
        spark.range(0, 500, numPartitions=1).selectExpr(
            "id AS key", "repeat('x', 500) AS note"
        )
    )
    assert (
        sizes.estimate_size_bytes(lookup_df)
        < 100_000
        < sizes.measure_in_memory_bytes(lookup_df)
    )
    assert "Broadcast" not in get_executed_plan(
        lookup_join(make_skewed_df(spark), lookup_df, "key")
    )
    assert sizes.fits_broadcast(lookup_df.select("key"))


@pytest.mark.parametrize(
    ("master", "settings", "megabytes"),
    [
        ("local[8]", {}, 64),
        ("local[8]", {"spark.driver.memory": "32G"}, 512),
        ("yarn", {"spark.driver.memory": "32g"}, 64),
        ("yarn", {"spark.driver.memory": "32gb", "spark.executor.memory": "4096"}, 256),
    ],
)
def test_broadcast_memory_is_limited_by_smallest_heap(master, settings, megabytes):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master), conf=settings
    )
    assert sizes.broadcast_memory(session) == megabytes << 20


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_large_lookup_table_is_prefiltered_by_small_batch_keys(spark, how):
    lookup_df = spark.range(50_000).selectExpr("id AS key", "id * 2 AS value")
    batch_df = create_literal_df(
        spark, [(7, 1), (7, 2), (9, 3), (-1, 4), (None, 5)], "key bigint, line int"
    )
    with broadcast_limit(spark, 1000):
        assert collect_multiset(
            lookup_join(batch_df, lookup_df, "key", how)
        ) == collect_multiset(batch_df.join(lookup_df, "key", how))
        assert "_salt" not in get_executed_plan(
            lookup_join(batch_df, lookup_df, "key", how)
        )
        assert prefilter_by_keys(lookup_df, batch_df.select("key")).count() == 2
        assert collect_multiset(find_new_rows(batch_df, lookup_df, ["key"])) == Counter(
            [(-1, 4), (None, 5)]
        )


def test_large_table_is_sampled_from_subset_of_files(spark, monkeypatch):
    materialized_df = materialize(make_skewed_df(spark).repartition(64)).selectExpr(
        "key + 1 AS key"
    )
    monkeypatch.setattr(
        sizes, "SAMPLED_FILE_BYTES", sizes.estimate_size_bytes(materialized_df) // 3
    )
    sample_df = sizes.sample_for_planning(materialized_df)
    assert (
        Counter(row.key for row in sample_df.collect() if row.key).most_common(1)[0][0]
        == 8
    )
    scan = sample_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() < 48
    assert sizes.sample_for_planning(make_skewed_df(spark)).count() == 30_000


def test_lookup_rejects_key_type_mismatch_and_full_join(spark):
    # Salting would give incorrect results in both cases.
    with pytest.raises(TypeError):
        lookup_join(
            make_skewed_df(spark), spark.range(5).selectExpr("int(id) AS key"), "key"
        )
    with pytest.raises(ValueError):
        lookup_join(make_skewed_df(spark), spark.range(5).toDF("key"), "key", "full")


def test_parents_without_children_have_zero_count(spark):
    children_df = create_literal_df(
        spark, [(1, 5), (1, 9), (None, 3)], "id bigint, size int"
    )
    aggregated_df = with_child_aggregates(
        spark.range(2),
        children_df,
        "id",
        {"children": F.count("*"), "largest": F.max("size")},
    )
    assert sorted(collect_tuples(aggregated_df)) == [(0, 0, None), (1, 2, 9)]


@pytest.mark.parametrize(
    ("partitions", "shuffled"), [(1, True), (13, True), (13, False)]
)
def test_row_numbers_are_independent_of_partitioning(
    spark, request, partitions, shuffled
):
    if shuffled:
        request.getfixturevalue("many_partitions")
    values = Random(1).sample(range(100_000), 3000)
    df = create_literal_df(
        spark, [[value] for value in values], "value int"
    ).repartition(partitions)
    numbered_df = number_rows(df, [F.desc("value")], "position", start=10)
    assert collect_tuples(numbered_df) == [
        (value, position)
        for position, value in enumerate(sorted(values, reverse=True), start=10)
    ]


def test_row_numbering_distributes_ties_across_partitions(spark, many_partitions):
    numbered_df = number_rows(make_skewed_df(spark).drop("line"), ["key"], "position")
    keys, positions = zip(*collect_tuples(numbered_df.fillna(-1)))
    assert list(positions) == list(range(1, 30_001)) and list(keys) == sorted(keys)
    assert get_max_partition_share(numbered_df) < 0.25


def test_running_total_is_exact_across_range_partitions(spark, many_partitions):
    cents = [10**31 + step for step in range(500)]
    amounts = [(step, Decimal(f"{amount}E-2")) for step, amount in enumerate(cents)]
    totals_df = with_running_total(
        create_literal_df(spark, amounts, "step int, amount decimal(38,2)"),
        ["step"],
        "amount",
        "sum",
    )
    expected = [
        (position, Decimal(f"{total}E-2"))
        for position, total in enumerate(accumulate(cents), start=1)
    ]
    assert sorted(collect_tuples(totals_df.select("position", "sum"))) == expected


def test_latest_records_keep_whole_row_and_treat_null_as_oldest(spark):
    versions = [
        ("a", None, 9, "undated"),
        ("a", 1, 1, "old"),
        ("a", 1, 2, None),
        ("b", None, 3, "only"),
    ]
    df = create_literal_df(
        spark, versions * 2, "key string, saved int, record int, name string"
    )
    assert collect_multiset(
        get_latest_records(df, ["key"], ["saved", "record"])
    ) == Counter(versions[2:])


def test_as_of_join_matches_brute_force(spark, either_join):
    rng = Random(2)
    days = [date(2001, 1, 1) + timedelta(offset) for offset in range(0, 10_000, 7)]
    start_dates = {
        "long": rng.sample(days, 400),
        "short": rng.sample(days, 3),
        "unpriced": [],
    }
    versions = [
        (key, start, rng.choice([None, 1, 2, 3]))
        for key in start_dates
        for start in start_dates[key]
    ]
    sales = [
        (key, day)
        for key in [*start_dates, "unknown", None]
        for day in [None, date.min, date.max, *days[::5]]
    ] * 2

    def get_expected_row(key, day):
        candidates = [
            version[1:]
            for version in versions
            if version[0] == key and day and version[1] <= day
        ]
        return (
            key,
            day,
            *max(candidates, default=(None, None)),
            key in start_dates or None,
        )

    periods_df = rebuild_periods(
        create_literal_df(spark, versions, "key string, start_date date, cost int"),
        "key",
    )
    dimension_df = create_literal_df(
        spark, [(key, True) for key in start_dates], "key string, known boolean"
    )
    history_df = materialize(build_full_history(dimension_df, periods_df, "key"))
    joined_df = as_of_join(
        create_literal_df(spark, sales, "key string, day date"),
        history_df,
        "key",
        "day",
    )
    assert collect_multiset(
        joined_df.select("key", "day", "start_date", "cost", "known")
    ) == Counter(get_expected_row(*sale) for sale in sales)


def test_has_long_history_flags_all_long_histories_with_few_false_positives(spark):
    is_long = has_long_history(
        spark.range(3000 * 64).selectExpr("id % 3000 AS key"), "key"
    )
    flagged_df = spark.range(6000).toDF("key").filter(is_long)
    assert 3000 == flagged_df.filter("key < 3000").count() <= flagged_df.count() < 3050


def test_fill_gaps_uses_same_date_range_for_all_keys(spark):
    rows = [("a", date(2023, 12, 1), 1), ("b", date(2024, 2, 1), 2)]
    totals_df = create_literal_df(spark, rows, "key string, month date, n int")
    filled_df = fill_gaps(totals_df, "key", "month", "month").orderBy("key", "month")
    assert [n for _, _, n in collect_tuples(filled_df)] == [
        1,
        None,
        None,
        None,
        None,
        2,
    ]


def test_rollup_matches_builtin_rollup_with_nulls_and_hot_key(spark):
    df = make_skewed_df(spark).selectExpr(
        "key", "nullif(line % 4, 0) AS a", "nullif(line % 35, 0) AS b", "line"
    )
    depth = 2 - F.grouping("a") - F.grouping("b")
    expected_df = df.rollup("a", "b").agg(
        depth.alias("depth"), F.count_distinct("key"), F.sum("line")
    )
    rollup_df = rollup_with_distinct(df, ["a", "b"], "key", {"total": F.sum("line")})
    assert collect_multiset(
        rollup_df.select("a", "b", "depth", "distinct", "total")
    ) == collect_multiset(expected_df)


def compute_expected_components(edges) -> Counter:
    component_by_node = defaultdict(set)
    for edge in edges:
        merged = set(edge).union(*(component_by_node[node] for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    return Counter(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    edges=st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=20, max_size=40
    )
)
@example(edges=[])
@example(
    edges=[(node, node + 1) for node in range(300)]
    + [(1000, leaf) for leaf in range(500, 900)]
)
def test_connected_components_match_brute_force(spark, edges):
    assert collect_multiset(
        connected_components(create_literal_df(spark, edges, "a int, b int"))
    ) == compute_expected_components(edges)


@pytest.mark.parametrize(
    ("min_baskets", "block_items"), [(1, 4), (3, 4), (4, 8), (3, 100)]
)
def test_frequent_pairs_match_brute_force(spark, min_baskets, block_items):
    rng = Random(3)
    baskets = [
        rng.sample(range(60), size)
        for size in [60, 50, 40, 30, 30, 9, 5] + [4, 3, 2, 1] * 40
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = frequent_pairs(
        create_literal_df(spark, rows, "basket int, item int"), min_baskets, block_items
    )
    assert collect_multiset(pairs_df) == Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_frequent_pairs_exclude_pairs_below_min_percent(spark):
    rows = [
        (basket, item)
        for item, basket_count in enumerate([3, 30, 31])
        for basket in range(basket_count)
    ]
    pairs_df = frequent_pairs(
        create_literal_df(spark, rows, "basket int, item int"), 3, min_percent=10
    )
    assert sorted(collect_tuples(pairs_df)) == [(0, 1, 3), (1, 2, 30)]


def test_frequent_pairs_count_large_baskets_without_enumerating_all_pairs(spark):
    large_baskets_df = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    small_baskets_df = create_literal_df(
        spark, [(2, 5), (2, 6), (3, 5), (3, -1)], "basket bigint, item bigint"
    )
    assert collect_tuples(
        frequent_pairs(large_baskets_df.union(small_baskets_df), 3)
    ) == [(5, 6, 3)]
