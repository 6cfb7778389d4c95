"""Test report and lookup results, and check that queries prune tables, partitions and columns."""

from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest

from starmart.model import DIM_CUSTOMER, FACT_SALES, ORDER_MONTH, WAREHOUSE_TABLES
from starmart.plans.costs import cost_as_of
from starmart.plans.marts import StoredMart
from starmart.reports import adhoc, lookups, standard
from starmart.storage.layout import write_clustered
from starmart.storage.store import Store
from tests.awkward import HOT_ORDER
from tests.support import (
    assert_df_equal,
    collect_multiset,
    get_executed_plan,
    run_reference_sql,
    collect_tuples,
)

REPORTS = [
    standard.sales_detail,
    standard.price_history,
    standard.profit_analysis,
    standard.delivery_performance,
]


def get_input_tables(df) -> set[str]:
    return {file.split("/gold/")[1].split("/")[0] for file in df.inputFiles()}


def count_scanned_partitions(df) -> int:
    """Return the number of partitions selected by the only partition-filtered scan in the plan of ``df``."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    leaves = (scans.apply(index) for index in range(scans.size()))
    (scan,) = (leaf for leaf in leaves if leaf.partitionFilters().nonEmpty())
    return scan.selectedPartitions().partitionCount()


def count_partitions_read_in_plan(plan) -> int:
    """Return the number of month partitions read by the scans of an already executed physical ``plan``."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return count_partitions_read_in_plan(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_partitions_read_in_plan(plan.plan())
    if (
        node_type == "FileSourceScanExec"
        and ORDER_MONTH in plan.relation().partitionSchema().toDDL()
    ):
        return plan.metrics().apply("numPartitions").value()
    return sum(
        count_partitions_read_in_plan(plan.children().apply(index))
        for index in range(plan.children().size())
    )


@pytest.mark.parametrize("report", [*REPORTS, cost_as_of])
def test_report_from_extracts_matches_reference_sql(spark, awkward, sample, report):
    for source in (awkward, sample):
        assert_df_equal(
            report(spark, source), run_reference_sql(source, report.__name__)
        )


@pytest.mark.parametrize(
    "report",
    [
        *REPORTS,
        standard.stored_sales_detail,
        adhoc.query_warehouse,
        lookups.write_clustered_sales,
        lookups.current_prices,
        lookups.lookup_sales_by_key,
        lookups.lookup_sales_by_date_range,
        lookups.trace_orders,
    ],
)
def test_report_from_warehouse_matches_reference_sql(spark, awkward, warehouse, report):
    assert_df_equal(
        report(spark, warehouse), run_reference_sql(awkward, report.__name__)
    )


def test_sales_detail_matches_reference_sql_without_broadcast(
    spark, awkward, warehouse, no_broadcast
):
    for source in (awkward, warehouse):
        assert_df_equal(
            standard.sales_detail(spark, source),
            run_reference_sql(awkward, "sales_detail"),
        )


def test_published_views_expose_stored_tables_to_other_sessions(
    spark, warehouse, dimensions
):
    count_df = adhoc.query_warehouse(
        spark, warehouse, sql="SELECT count(*) FROM gold.DIM_TIME", database="gold"
    )
    assert collect_tuples(count_df) == [(8401,)]
    other_session = spark.newSession()
    for table in WAREHOUSE_TABLES:
        assert_df_equal(
            other_session.table(f"gold.{table.name}")[table.columns],
            Store(spark, warehouse).read(table).toArrow(),
        )

    dimensions.replace(FACT_SALES, other_session.table("gold.fact_sales").limit(0))
    adhoc.register_warehouse_views(dimensions, "gold")
    assert_df_equal(
        other_session.table("gold.fact_sales"),
        dimensions.read(FACT_SALES, ORDER_MONTH).toArrow(),
    )


@pytest.mark.parametrize("database", [None, "pruned"])
def test_single_month_query_reads_one_partition(spark, warehouse, database):
    store = Store(spark, warehouse)
    prefix = f"{database}." if database else ""
    adhoc.register_warehouse_views(store, database)
    expected_count = (
        store.read(FACT_SALES).where("order_date_id div 100 = 202403").count()
    )
    for filter_clause in (
        "WHERE order_month_id = 202403",
        "WHERE order_date_id BETWEEN 20240301 AND 20240331",
        f"JOIN {prefix}dim_time ON date_id = order_date_id AND month_id = order_month_id AND year = 2024 AND month = 3",
    ):
        march_df = spark.sql(f"SELECT order_id FROM {prefix}fact_sales {filter_clause}")
        assert len(march_df.collect()) == expected_count > 0
        assert (
            count_partitions_read_in_plan(march_df._jdf.queryExecution().executedPlan())
            == 1
        )


def test_append_is_visible_to_other_sessions_only_after_commit(spark, awkward, root):
    assert_df_equal(
        adhoc.publish_gold_tables(spark, awkward, root),
        run_reference_sql(awkward, "publish_gold_tables"),
    )


def test_key_and_order_lookups_normalize_case_and_whitespace(spark, warehouse):
    order_ids = [f" {HOT_ORDER.lower()}", HOT_ORDER, " "]
    matched_df = lookups.lookup_sales_by_key(
        spark, warehouse, None, ["kd000000001 "], [], [], order_ids
    )
    sales_pdf = (
        StoredMart(Store(spark, warehouse))
        .sales("customer_key", "order_id")
        .toArrow()
        .to_pandas()
    )
    expected = {
        "customer": (sales_pdf.customer_key == "KD000000001").sum(),
        "order": (sales_pdf.order_id == HOT_ORDER).sum(),
    }
    assert dict(collect_tuples(matched_df.groupBy("lookup").count())) == expected
    assert not any("fact_sales" in file for file in matched_df.inputFiles())
    (status_row,) = collect_tuples(
        lookups.get_order_status(Store(spark, warehouse), order_ids)
    )
    assert status_row[:3] == (HOT_ORDER, "partial", expected["order"])


def test_delivery_report_is_sorted(spark, warehouse):
    report_rows = collect_tuples(standard.delivery_performance(spark, warehouse))
    sort_keys = [(year, category, region) for category, region, year, *_ in report_rows]
    assert sort_keys == sorted(sort_keys)


def test_reports_read_only_required_tables_and_columns(spark, warehouse, either_join):
    assert "fact_product_price" not in get_input_tables(
        standard.profit_analysis(spark, warehouse)
    )
    delivery_df = standard.delivery_performance(spark, warehouse)
    assert get_input_tables(delivery_df) == {
        "fact_sales",
        "dim_product",
        "dim_category",
        "dim_location",
        "dim_time",
    }
    assert "sales_amount" not in get_executed_plan(delivery_df)


def test_date_lookups_prune_month_partitions(spark, warehouse, either_join):
    store = Store(spark, warehouse)
    assert (
        count_scanned_partitions(
            StoredMart(store).sales(
                *lookups.DISPLAY_COLUMNS, ordered=lookups.DEFAULT_DAYS
            )
        )
        == 4
    )
    assert (
        count_scanned_partitions(
            lookups.get_sales_by_calendar(store, lookups.DEFAULT_CALENDAR_CONDITION)
        )
        == 3
    )
    assert lookups.get_sales_by_calendar(store, "year = 1800").isEmpty()


def test_current_prices_scan_only_current_partition(spark, warehouse, either_join):
    assert count_scanned_partitions(lookups.current_prices(spark, warehouse)) == 1


def test_key_lookups_push_down_filters_and_ignore_duplicate_or_unknown_keys(
    spark, warehouse
):
    store = Store(spark, warehouse)
    customer_sales_df = lookups.get_sales_by_dimension_keys(
        store, DIM_CUSTOMER, ["KD000000001", "KD000000001", "NOBODY"]
    )
    assert (
        customer_sales_df.count()
        == lookups.get_sales_by_dimension_keys(
            store, DIM_CUSTOMER, ["KD000000001"]
        ).count()
        > 0
    )
    assert "EqualTo(customer_id," in get_executed_plan(customer_sales_df)
    assert lookups.get_sales_by_dimension_keys(
        store, DIM_CUSTOMER, ["NOBODY"]
    ).isEmpty()
    order_sales_df = lookups.get_sales_by_orders(store, [HOT_ORDER])
    assert collect_multiset(
        lookups.get_sales_by_orders(store, order_sales_df)
    ) == collect_multiset(order_sales_df)


def test_fact_files_have_declared_columns_and_sort_order(spark, warehouse):
    for file in Store(spark, warehouse).read(FACT_SALES).inputFiles():
        arrow_table = pq.ParquetFile(urlparse(file).path).read()
        assert arrow_table.column_names == FACT_SALES.columns
        assert collect_tuples(arrow_table.select(FACT_SALES.sort_by)) == sorted(
            collect_tuples(arrow_table.select(FACT_SALES.sort_by))
        )


def test_large_partition_is_written_by_multiple_tasks_with_bloom_filters(
    spark, many_partitions, root
):
    constant_exprs = [
        "20240101 AS order_date_id",
        "1 AS customer_id",
        "1 AS product_id",
        "1 AS location_id",
    ]
    sales_df = spark.range(0, 80_000, numPartitions=16).selectExpr(
        "string(id) AS order_id", *constant_exprs
    )
    write_clustered(sales_df, FACT_SALES, root)
    files = [str(file) for file in Path(root).rglob("*.parquet")]
    probe_query = f"SELECT count_if(bloom_filter_excludes) FROM parquet_bloom_probe({files}, 'order_id', '12345')"
    assert len(files) > 4 and duckdb.sql(probe_query).fetchall()[0][0] >= len(files) - 2


def test_bloom_filters_stay_selective_in_large_file(spark, root):
    constant_exprs = [
        "20240101 AS order_date_id",
        "1 AS customer_id",
        "1 AS product_id",
        "1 AS location_id",
    ]
    sales_df = spark.range(0, 1_600_000, numPartitions=1).selectExpr(
        "string(id) AS order_id", *constant_exprs
    )
    write_clustered(sales_df, FACT_SALES, root, in_order=True)
    (file,) = Path(root).rglob("*.parquet")
    probe_queries = (
        f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{file}', 'order_id', 'x{n}')"
        for n in range(50)
    )
    exclusions = [
        is_excluded
        for query in probe_queries
        for (is_excluded,) in duckdb.sql(query).fetchall()
    ]
    assert len(exclusions) == 100 and sum(exclusions) >= 95
