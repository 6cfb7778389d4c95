"""Tests that bucketing large tables preserves their rows and layout without shuffling the sales lines."""

import shutil
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.loads.appends import append_sales_batches
from starmart.loads.quarantine import REJECTED_SALES
from starmart.loads.rebuild import resume_rebuild
from starmart.loads.removals import archive_orders, merge_duplicate_customers
from starmart.loads.summaries import (
    SALES_SUMMARY,
    refresh_sales_summary,
    summarize_changed_months,
)
from starmart.loads.tables import load_fact_sales
from starmart.model import ARCHIVED_SALES, FACT_SALES
from starmart.operators.joins import lookup_join
from starmart.operators.pairs import frequent_pairs
from starmart.operators.sizes import get_task_memory_bytes
from starmart.plans.marts import StoredMart
from starmart.reports.adhoc import publish_gold_tables, query_warehouse
from starmart.reports.lookups import (
    lookup_sales_by_date_range,
    lookup_sales_by_key,
    trace_orders,
    write_clustered_sales,
)
from starmart.reports.standard import sales_detail, stored_sales_detail
from starmart.storage import buckets, layout
from starmart.storage.layout import write_clustered
from starmart.storage.scratch import materialize
from starmart.storage.store import Store
from starmart.streaming.ingest import stream_load_sales
from tests.support import (
    assert_df_equal,
    collect_multiset,
    get_executed_plan,
    run_reference_sql,
    collect_tuples,
)

# Each join buckets both of its sides.
BUSINESS_KEY_COLUMNS = ["customer_key"] * 2 + ["product_key"] * 2
SURROGATE_KEY_COLUMNS = ["customer_id"] * 2 + ["product_id"] * 2 + ["location_id"] * 2
LOAD_BUCKET_COLUMNS = [*BUSINESS_KEY_COLUMNS, "_label"]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_bucketed_lookup_join_avoids_shuffle(spark, no_broadcast, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7L WHEN 1 THEN id % 1000 END AS key"
    fact_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        key_expr, "id div 6 AS line"
    )
    dim_df = spark.range(500).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup_join(fact_df, dim_df, "key", how, spread_by=["line"], buckets=12)
    assert collect_multiset(joined_df) == collect_multiset(
        fact_df.join(dim_df, "key", how)
    )
    assert "Exchange" not in get_executed_plan(joined_df)
    partition_sizes = [
        count
        for _, count in collect_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 12 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


def test_bucketing_leaves_session_config_and_catalog_unchanged(spark):
    before = spark.catalog.listTables(), spark.conf.getAll
    assert buckets.materialize_bucketed(spark.range(10), ["id"], 3).count() == 10
    assert (spark.catalog.listTables(), spark.conf.getAll) == before


def test_bucket_count_respects_task_memory_and_limits(spark):
    rows_per_task = get_task_memory_bytes(spark) // buckets.MEMORY_ROW_BYTES
    assert buckets.compute_bucket_count(spark, buckets.MIN_BUCKETED_ROWS - 1) == 0
    assert 100 <= buckets.compute_bucket_count(spark, 100 * rows_per_task) < 110
    assert (
        buckets.compute_bucket_count(spark, (buckets.MAX_BUCKETS + 1) * rows_per_task)
        == 0
    )


def test_skewed_month_is_written_as_balanced_sorted_ranges(spark, in_buckets, root):
    sales_df = spark.range(0, 40_000, numPartitions=16).selectExpr(
        "string(id) AS order_id",
        "1 AS product_id",
        "20240101 AS order_date_id",
        "int(if(id % 2 = 0, 2, id % 5)) AS location_id",
        "int(if(id % 2 = 0, 7, id % 997)) AS customer_id",
    )
    write_clustered(sales_df, FACT_SALES, root)
    assert in_buckets == ["_label"]
    assert collect_multiset(
        spark.read.parquet(root).select(*sales_df.columns)
    ) == collect_multiset(sales_df)
    sort_columns = list(FACT_SALES.sort_by)
    keys_per_file = sorted(
        collect_tuples(pq.read_table(path, columns=sort_columns))
        for path in Path(root).glob("*/*.parquet")
    )
    assert len(keys_per_file) == 8 and all(
        keys == sorted(keys) and len(keys) < 8_000 for keys in keys_per_file
    )
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(keys_per_file))


@pytest.fixture
def loaded(warehouse, root) -> str:
    """Copy the warehouse and return the root path of the copy."""
    return shutil.copytree(warehouse, root)


def test_surrogate_keys_are_dropped_after_join_unless_requested(spark, warehouse):
    mart = StoredMart(Store(spark, warehouse))
    ids_df = mart.lines().select("customer_id", "product_id")
    requested_columns = {"customer_key", "product_key", "product_id"}
    assert (
        set(mart.with_members(ids_df, requested_columns).columns) == requested_columns
    )


@pytest.fixture
def ranged_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame passed to ``sorted_buckets``, which reads it several times."""
    plans = []
    original_sorted_buckets = layout.sorted_buckets

    def capture_plan(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_sorted_buckets(df, *args)

    monkeypatch.setattr(layout, "sorted_buckets", capture_plan)
    return plans


def test_star_join_buckets_stored_sales_by_surrogate_keys(
    spark, awkward, warehouse, in_buckets
):
    assert_df_equal(
        stored_sales_detail(spark, warehouse),
        run_reference_sql(awkward, "stored_sales_detail"),
    )
    assert in_buckets == SURROGATE_KEY_COLUMNS


def test_restarted_stream_buckets_each_micro_batch(
    spark, awkward, dimensions, in_buckets
):
    result_df = stream_load_sales(spark, awkward, dimensions.root, drill=True)
    assert_df_equal(result_df, run_reference_sql(awkward, "stream_load_sales"))
    assert (
        in_buckets.count("_label") > 1
        and in_buckets
        == LOAD_BUCKET_COLUMNS * in_buckets.count("_label") + SURROGATE_KEY_COLUMNS
    )


def test_bucketed_load_writes_same_fact_and_quarantine_tables(
    spark, awkward, warehouse, dimensions, in_buckets
):
    load_fact_sales(spark, awkward, dimensions.root)
    assert in_buckets == [*LOAD_BUCKET_COLUMNS, *SURROGATE_KEY_COLUMNS]
    for table in (FACT_SALES, REJECTED_SALES):
        assert collect_multiset(dimensions.read(table)) == collect_multiset(
            Store(spark, warehouse).read(table)
        )


def test_bucketed_frequent_pairs_match_self_join(spark, in_buckets):
    items_df = spark.range(900).selectExpr(
        "if(id < 600, id div 4, id % 5) AS basket", "pmod(hash(id), 40) AS item"
    )
    items_df = materialize(items_df.distinct())
    pairs_df = (
        items_df.toDF("basket", "a")
        .join(items_df.toDF("basket", "b"), "basket")
        .filter("a < b")
    )
    assert collect_multiset(
        frequent_pairs(items_df, 3, block_items=8)
    ) == collect_multiset(pairs_df.groupBy("a", "b").count().filter("count >= 3"))
    assert in_buckets == ["basket"]


def test_bucketed_archival_moves_expired_orders(spark, loaded, in_buckets):
    store = Store(spark, loaded)
    fact_df = store.read(FACT_SALES)
    last_day = F.expr(
        "max(greatest(order_date_id, ship_date_id)) OVER (PARTITION BY order_id)"
    )
    expired_rows = collect_multiset(
        fact_df.withColumn("last_day", last_day)
        .filter("last_day < 20251201")
        .drop("last_day")
    )
    archive_orders(store, date(2025, 12, 1))
    assert expired_rows and collect_multiset(store.read(ARCHIVED_SALES)) == expired_rows
    assert (
        collect_multiset(store.read(FACT_SALES))
        == collect_multiset(fact_df) - expired_rows
    )
    assert in_buckets == ["order_id"] * 2 + ["_label"] * 2


def test_sales_detail_from_extracts_buckets_once_per_business_key(
    spark, awkward, in_buckets
):
    assert_df_equal(
        sales_detail(spark, awkward), run_reference_sql(awkward, "sales_detail")
    )
    assert in_buckets == BUSINESS_KEY_COLUMNS


def test_bucketed_batch_append_recovers_from_interruption(
    spark, awkward, dimensions, in_buckets
):
    result_df = append_sales_batches(spark, awkward, dimensions.root, drill=True)
    assert_df_equal(result_df, run_reference_sql(awkward, "append_sales_batches"))
    assert in_buckets == LOAD_BUCKET_COLUMNS * 4


def test_customer_deduplication_remaps_sales_without_shuffle(
    spark, awkward, loaded, in_buckets, ranged_plans
):
    assert_df_equal(
        merge_duplicate_customers(spark, awkward, loaded),
        run_reference_sql(awkward, "merge_duplicate_customers"),
    )
    assert in_buckets == ["customer_id"] * 4 + ["_label"]
    assert not any("Exchange" in plan for plan in ranged_plans)


def test_summary_aggregation_and_write_share_buckets(
    spark, awkward, loaded, in_buckets
):
    assert_df_equal(
        refresh_sales_summary(spark, awkward, loaded),
        run_reference_sql(awkward, "refresh_sales_summary"),
    )
    assert in_buckets == ["order_month_id", *SURROGATE_KEY_COLUMNS[2:]]


def test_skewed_group_is_aggregated_once_alongside_bucketed_groups(
    spark, dimensions, in_buckets
):
    sales_df = spark.range(0, 6_000, numPartitions=4).selectExpr(
        "string(id) AS order_id",
        "int(if(id % 2 = 0, 1, id % 5 + 1)) AS product_id",
        "int(if(id % 2 = 0, 20240101, 20030101 + id % 23 * 10000)) AS order_date_id",
        *(f"20250101 AS {column}" for column in ("ship_date_id", "due_date_id")),
        *(
            f"1 AS {column}"
            for column in (
                "customer_id",
                "location_id",
                "quantity",
                "sales_amount",
                "unit_price",
            )
        ),
    )
    dimensions.replace(FACT_SALES, sales_df)
    summarize_changed_months(dimensions)
    summary_df = dimensions.read(SALES_SUMMARY).selectExpr(
        "year(order_month)", "product_id", "line_count"
    )
    assert collect_multiset(summary_df) == collect_multiset(
        sales_df.groupBy(F.expr("order_date_id div 10000"), "product_id").count()
    )
    assert in_buckets == ["_label", "order_month_id"]


def test_large_order_lookup_uses_bucketed_join(spark, awkward, warehouse, in_buckets):
    assert_df_equal(
        lookup_sales_by_key(spark, warehouse),
        run_reference_sql(awkward, "lookup_sales_by_key"),
    )
    assert in_buckets == ["order_id"] * 2 + SURROGATE_KEY_COLUMNS


def test_monthly_distinct_counts_avoid_expand(spark, awkward, warehouse):
    monthly_df = write_clustered_sales(spark, warehouse)
    assert_df_equal(monthly_df, run_reference_sql(awkward, "write_clustered_sales"))
    assert "Expand" not in get_executed_plan(monthly_df)


def test_date_range_lookup_is_materialized_with_zstd(spark, warehouse):
    scratch_files = [
        path
        for path in lookup_sales_by_date_range(spark, warehouse).inputFiles()
        if warehouse not in path
    ]
    footers = [
        footer for footer in map(pq.read_metadata, scratch_files) if footer.num_rows
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_readers_see_only_completed_bucketed_loads(spark, awkward, root, in_buckets):
    try:
        result_df = publish_gold_tables(spark, awkward, root, database="bucketed_gold")
        assert_df_equal(result_df, run_reference_sql(awkward, "publish_gold_tables"))
    finally:
        spark.sql("DROP DATABASE IF EXISTS bucketed_gold CASCADE")
    assert in_buckets == LOAD_BUCKET_COLUMNS * 2


def test_sql_reads_fact_table_after_bucketed_load(
    spark, awkward, dimensions, in_buckets
):
    assert_df_equal(
        query_warehouse(spark, awkward, dimensions.root),
        run_reference_sql(awkward, "query_warehouse"),
    )
    assert in_buckets == LOAD_BUCKET_COLUMNS


def test_trace_orders_prunes_unused_columns_before_bucketing(
    spark, awkward, warehouse, in_buckets
):
    traced_df = trace_orders(spark, warehouse)
    assert_df_equal(traced_df, run_reference_sql(awkward, "trace_orders"))
    assert in_buckets == ["order_id"] * 4
    bucket_file_columns = {
        column
        for path in traced_df.inputFiles()
        for column in pq.read_schema(path).names
    }
    assert bucket_file_columns == {"order_id", "sales_amount", "reasons", "_salt"}
