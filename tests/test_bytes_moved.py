"""Tests that large loads and reports reduce file and shuffle sizes without changing their results."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.loads import tables
from starmart.loads.provenance import APPLIED_COSTS
from starmart.loads.quarantine import REJECTED_SALES
from starmart.model import DIM_CUSTOMER, FACT_SALES, WAREHOUSE_TABLES
from starmart.operators.joins import lookup_join
from starmart.operators.offsets import decode_offsets, encode_offsets
from starmart.plans.marts import StoredMart
from starmart.plans.sales import SalesLookups
from starmart.reports.adhoc import publish_gold_tables
from starmart.reports.standard import sales_detail
from starmart.schema import Field, Table
from starmart.sources.extracts import Extracts
from starmart.storage import buckets, layout
from starmart.storage.scratch import materialize
from starmart.storage.store import Store
from starmart.streaming.runner import read_extract_stream
from tests.support import (
    assert_df_equal,
    collect_multiset,
    broadcast_limit,
    get_executed_plan,
    run_reference_sql,
    collect_tuples,
)


def read_column_chunks(paths) -> list[pq.ColumnChunkMetaData]:
    """Return the metadata of every column chunk in the given Parquet files."""
    row_groups = [
        footer.row_group(i)
        for footer in map(pq.read_metadata, paths)
        for i in range(footer.num_row_groups)
    ]
    return [
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ]


def get_dictionary_encoded_columns(paths) -> set[str]:
    return {
        chunk.path_in_schema
        for chunk in read_column_chunks(paths)
        if chunk.has_dictionary_page
    }


def test_bucket_files_dictionary_encode_only_measures_and_attributes(spark):
    sales_df = spark.range(0, 5_000, numPartitions=1).selectExpr(
        "string(id div 3) AS order_id",
        "date_from_unix_date(int(id % 900)) AS order_date",
        "CAST(id % 7 AS decimal(18,2)) AS unit_price",
        "if(id % 2 = 0, 'Single', 'Married') AS marital_status",
    )
    bucketed_df = buckets.materialize_bucketed(sales_df, ["order_id"], 2)
    assert collect_multiset(bucketed_df) == collect_multiset(sales_df)
    assert get_dictionary_encoded_columns(bucketed_df.inputFiles()) == {
        "unit_price",
        "marital_status",
    }


def get_input_columns(df) -> set[str]:
    return {chunk.path_in_schema for chunk in read_column_chunks(df.inputFiles())}


def assert_clustered_by_product(report_df) -> None:
    """Assert that each product's rows are contiguous within each partition."""
    keys = collect_tuples(report_df.select(F.spark_partition_id(), "product_key"))
    runs = [key for key, previous in zip(keys, [None, *keys]) if key != previous]
    assert len(set(keys)) == len(runs) < len(keys)


@pytest.fixture
def unsalted(monkeypatch) -> None:
    """Disable key salting, since most keys of a large table are not salted."""
    monkeypatch.setattr("starmart.operators.joins.SALTED_KEYS", 0)


def test_offset_encoding_round_trips_extreme_inconsistent_and_null_values(spark):
    df = spark.range(1)
    for column in ("order_date_id", "ship_date_id", "days_to_ship"):
        df = df.withColumn(
            column,
            F.expr("explode(array(NULL, int(-2147483648), -1, 20240131, 2147483647))"),
        )
    df = df.withColumns(
        {
            date_col: F.date_from_unix_date(f"{date_col}_id")
            for date_col in ("order_date", "ship_date")
        }
    )
    bases = FACT_SALES.bases | {"ship_date": ["order_date"]}
    encoded_df = encode_offsets(df, bases)
    assert not {"ship_date_id", "ship_date"} & set(encoded_df.columns)
    assert decode_offsets(encoded_df, bases).toArrow().equals(df.toArrow())


def test_star_join_offset_encodes_dates_and_clusters_by_product(
    spark, warehouse, in_buckets, unsalted
):
    report_df = StoredMart(Store(spark, warehouse)).sales(
        *FACT_SALES.columns, "customer_key", "product_key"
    )
    assert not {"ship_date_id", "due_date_id"} & get_input_columns(report_df)
    assert_clustered_by_product(report_df)


def test_stream_replay_lands_all_rows_without_dictionary_encoding_keys(
    spark, awkward, root
):
    extracts = Extracts(spark, awkward)
    read_extract_stream(extracts, "crm_sales", Store(spark, root), None)
    landing_df = spark.read.parquet(
        f"{root}/landing/crm_sales", recursiveFileLookup=True
    )
    assert collect_multiset(landing_df) == collect_multiset(extracts["crm_sales"])
    encoded_columns = get_dictionary_encoded_columns(landing_df.inputFiles())
    assert "quantity" in encoded_columns and not encoded_columns & {
        "sls_ord_num",
        "customer_key",
        "product_key",
    }


def spy_on_results(monkeypatch, module, name: str) -> list:
    """Patch the function ``name`` of ``module`` and return a list that records its return values."""
    results, original = [], getattr(module, name)

    def record_result(*args, **kwargs):
        result = original(*args, **kwargs)
        results.append(result)
        return result

    monkeypatch.setattr(module, name, record_result)
    return results


def test_clustered_fact_write_offset_encodes_dates_in_sorted_buckets(
    spark, warehouse, root, in_buckets, monkeypatch
):
    bucketed_dfs = spy_on_results(monkeypatch, layout, "sorted_buckets")
    fact_df = Store(spark, warehouse).read(FACT_SALES)
    layout.write_clustered(fact_df, FACT_SALES, root)
    assert not {"ship_date_id", "due_date_id"} & get_input_columns(*bucketed_dfs)
    written_df = spark.read.parquet(root).drop(FACT_SALES.partition.name)
    assert written_df.dtypes == fact_df.dtypes and collect_multiset(
        written_df
    ) == collect_multiset(fact_df)


def test_sales_detail_from_extracts_offset_encodes_dates_and_clusters_by_product(
    spark, awkward, in_buckets, unsalted, monkeypatch
):
    # Raise the threshold because a long version history would be joined, and therefore clustered, by month.
    monkeypatch.setattr("starmart.operators.versions.LONG_HISTORY_PERIODS", 1_000_000)
    report_df = sales_detail(spark, awkward)
    assert not {"ship_date", "due_date"} & get_input_columns(report_df)
    assert_clustered_by_product(report_df)


def test_dimension_rows_count_towards_bucketing_threshold(
    spark, awkward, warehouse, in_buckets, monkeypatch
):
    context = tables.Load.open(spark, awkward, warehouse)
    lookups = tables.get_sales_lookups(context)
    sales_df = context.extracts["crm_sales"]
    monkeypatch.setattr(buckets, "MIN_BUCKETED_ROWS", 1_000_000_000)
    unbucketed_rows = collect_multiset(lookups.screen(sales_df))
    monkeypatch.setattr(buckets, "MIN_BUCKETED_ROWS", sales_df.count() + 1)
    assert collect_multiset(lookups.screen(sales_df)) == unbucketed_rows
    assert in_buckets == ["customer_key"] * 2 + ["product_key"] * 2


def test_prefiltered_dimension_joins_bucketed_rows_without_shuffle(spark):
    fact_df = materialize(
        spark.range(0, 300, numPartitions=1).selectExpr(
            "nullif(id % 100, 5) * 3000 AS key"
        )
    )
    dim_df = materialize(
        spark.range(200_000).selectExpr("id AS key", "hash(id) AS value")
    )
    with broadcast_limit(spark, 50_000):
        joined_df = lookup_join(fact_df, dim_df, "key", buckets=4)
        assert "Exchange" not in get_executed_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        fact_df.join(dim_df, "key", "left")
    )


def test_surrogate_key_assignment_carries_only_stored_columns(
    spark, awkward, monkeypatch
):
    numbered_dfs = spy_on_results(monkeypatch, tables, "number_rows")
    assert_df_equal(
        tables.load_dim_customer(spark, awkward),
        run_reference_sql(awkward, "load_dim_customer"),
    )
    assert [set(df.columns) for df in numbered_dfs] == [set(DIM_CUSTOMER.columns)]


def test_append_after_rebuild_reuses_lookups(spark, awkward, root, monkeypatch):
    prepared_lookups = spy_on_results(monkeypatch, SalesLookups, "prepare")
    try:
        result_df = publish_gold_tables(spark, awkward, root, database="appended_gold")
        assert_df_equal(result_df, run_reference_sql(awkward, "publish_gold_tables"))
    finally:
        spark.sql("DROP DATABASE IF EXISTS appended_gold CASCADE")
    assert len(prepared_lookups) == 1


def test_fact_dimension_and_auxiliary_tables_use_zstd(spark, warehouse):
    store = Store(spark, warehouse)
    files = [
        path
        for table in (*WAREHOUSE_TABLES, REJECTED_SALES, APPLIED_COSTS)
        for path in store.read(table).inputFiles()
    ]
    assert {chunk.compression for chunk in read_column_chunks(files)} == {"ZSTD"}


def test_small_batch_writes_small_bloom_filter(spark, root):
    store = Store(spark, root)
    table = Table("staging", "keys", (Field("key"),), bloom_filters=("key",))
    store.append(
        table, spark.range(0, 10, numPartitions=1).selectExpr("string(id) AS key")
    )
    assert 1024 < store.folder.size(table.path) < 4096
