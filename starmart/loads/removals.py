"""Jobs that remove rows from the warehouse: archiving old sales and merging duplicate customers.

Each job is a single commit that rewrites only the affected month partitions, after checking that no
sales line would be orphaned from its customer. ``source`` is a folder of extracts, used first to load
any tables missing from ``root``. Afterwards, months can't be reloaded from the extract until the next
rebuild, which restores any removed rows that are still in the extracts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.analytics.customers import duplicate_customer_groups
from starmart.functions.dates import date_id
from starmart.functions.measures import money_or_zero, or_zero
from starmart.loads.merges import delete_members
from starmart.loads.provenance import mark_diverged_from_extract
from starmart.loads.tables import Load, ensure_tables
from starmart.model import (
    ARCHIVED_CUSTOMERS,
    ARCHIVED_SALES,
    DIM_CUSTOMER,
    FACT_SALES,
    MERGED_CUSTOMERS,
    ORDER_MONTH,
    WAREHOUSE_TABLES,
)
from starmart.operators.joins import lookup_join, union_all
from starmart.operators.versions import get_latest_records
from starmart.plans.dimensions import clean_customer_versions, latest_customers
from starmart.session import run_concurrently
from starmart.storage.buckets import get_bucket_count
from starmart.storage.scratch import ZSTD_OPTIONS, materialize
from starmart.storage.store import Store

DEFAULT_RETENTION_CUTOFF = date(2020, 1, 1)


def archive_old_sales(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    retention: date = DEFAULT_RETENTION_CUTOFF,
) -> DataFrame:
    """Archive orders whose lines were all ordered and shipped before ``retention``, and customers left without sales.

    Returns one row per customer with archived lines: their archived and live totals, and whether
    they were ``removed`` from the dimension.
    """
    load = Load.open(spark, source, root)
    ensure_tables(load, *WAREHOUSE_TABLES)
    archive_orders(load.store, retention)

    store = load.store.snapshot()
    customers = union_all(
        store.read_or_empty(table).select(
            "customer_id", "customer_key", F.lit(table != DIM_CUSTOMER).alias("removed")
        )
        for table in (DIM_CUSTOMER, ARCHIVED_CUSTOMERS, MERGED_CUSTOMERS)
    )
    archived_totals = _aggregate_customer_totals(
        store.read_or_empty(ARCHIVED_SALES), "archived"
    )
    live_totals = _aggregate_customer_totals(store.read(FACT_SALES), "live")
    return (
        archived_totals.join(live_totals, "customer_id", "left")
        .join(customers, "customer_id")
        .select(
            "customer_key",
            *_totals_report_columns("{side}_{total}", "archived", "live"),
            "removed",
        )
    )


def archive_orders(store: Store, retention: date) -> None:
    """Move all lines of expired orders to the archive unchanged, along with customers who have no other orders."""
    fact = store.read(FACT_SALES, ORDER_MONTH)
    cutoff_date_id = date_id(retention)
    with store.transaction() as transaction:
        orders = fact.groupBy("order_id").agg(
            F.max(F.greatest("order_date_id", "ship_date_id")).alias("last_day")
        )
        expired_orders = materialize(
            orders.filter(F.col("last_day") < cutoff_date_id).selectExpr(
                "order_id", "true AS expired"
            )
        )
        candidate_lines = fact.filter(F.col(ORDER_MONTH) <= cutoff_date_id // 100)
        flagged_lines = materialize(
            lookup_join(
                candidate_lines,
                expired_orders,
                "order_id",
                buckets=get_bucket_count(candidate_lines),
            ),
            **ZSTD_OPTIONS,
        )
        expired_lines = flagged_lines.filter("expired")
        if not (months := _collect_order_months(expired_lines)):
            return
        retained_lines = flagged_lines.filter(
            F.isnull("expired") & F.col(ORDER_MONTH).isin(months)
        )
        run_concurrently(
            store.spark,
            lambda: transaction.append(ARCHIVED_SALES, expired_lines),
            lambda: transaction.replace_partitions(FACT_SALES, months, retained_lines),
        )
        archived_ids, live_ids = (
            lines.select("customer_id").distinct()
            for lines in (expired_lines, transaction.read(FACT_SALES))
        )
        inactive_ids = materialize(archived_ids.join(live_ids, "customer_id", "anti"))
        transaction.append(
            ARCHIVED_CUSTOMERS,
            lookup_join(store.read(DIM_CUSTOMER), inactive_ids, "customer_id", "semi"),
        )
        delete_members(transaction, DIM_CUSTOMER, inactive_ids)
        mark_diverged_from_extract(transaction, "the archiving of old sales")


def merge_duplicate_customers(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Merge each group of duplicate customers into the one last updated in the CRM, and reassign their sales to it.

    Returns every customer key in those groups with its sales totals before and after the merge.
    Later loads assign the sales of a merged key to its survivor.
    """
    load = Load.open(spark, source, root)
    _, duplicate_groups = run_concurrently(
        spark,
        lambda: ensure_tables(load, *WAREHOUSE_TABLES),
        lambda: duplicate_customer_groups(spark, source),
    )
    before = load.store.snapshot()
    latest_crm_records = latest_customers(
        clean_customer_versions(load.extracts["crm_customers"])
    )
    members = _with_survivors(
        duplicate_groups, before.read(DIM_CUSTOMER), latest_crm_records
    )
    is_merged = F.col("customer_id") != F.col("survivor_id")
    apply_customer_merges(load.store, members.filter(is_merged))

    action = F.when(is_merged, "merged").otherwise("survived").alias("action")
    return (
        members.join(
            _aggregate_customer_totals(before.read(FACT_SALES), "before"),
            "customer_id",
            "left",
        )
        .join(
            _aggregate_customer_totals(load.store.read(FACT_SALES), "after"),
            "customer_id",
            "left",
        )
        .select(
            "customer_key",
            "survivor_key",
            action,
            *_totals_report_columns("{total}_{side}", "before", "after"),
        )
    )


def apply_customer_merges(store: Store, merged_customers: DataFrame) -> None:
    """Reassign the sales of ``merged_customers`` to their survivors and delete the merged customers.

    ``merged_customers`` must be materialized and have the ``MERGED_CUSTOMERS`` schema.
    """
    if merged_customers.isEmpty():
        return
    fact = store.read(FACT_SALES, ORDER_MONTH)
    id_mapping = merged_customers.select("customer_id", "survivor_id")
    with store.transaction() as transaction:
        customer_months = fact.select("customer_id", ORDER_MONTH)
        months = _collect_order_months(
            lookup_join(
                customer_months,
                id_mapping,
                "customer_id",
                "semi",
                buckets=get_bucket_count(customer_months),
            )
        )
        affected_lines = fact.filter(F.col(ORDER_MONTH).isin(months)).drop(ORDER_MONTH)
        lines = lookup_join(
            affected_lines,
            id_mapping,
            "customer_id",
            spread_by=["order_id"],
            buckets=get_bucket_count(affected_lines),
        )
        remapped_lines = lines.withColumn(
            "customer_id", F.coalesce("survivor_id", "customer_id")
        )
        transaction.replace_partitions(FACT_SALES, months, remapped_lines)
        delete_members(transaction, DIM_CUSTOMER, merged_customers)

        # A previous survivor may itself be merged now, so repoint its merged keys to the new survivor.
        new_survivors = merged_customers.selectExpr(
            "customer_id AS survivor_id",
            "survivor_key AS next_key",
            "survivor_id AS next_id",
        )
        previous_merges = lookup_join(
            transaction.read(MERGED_CUSTOMERS), new_survivors, "survivor_id"
        ).withColumns(
            {
                f"survivor_{suffix}": F.coalesce(f"next_{suffix}", f"survivor_{suffix}")
                for suffix in ("key", "id")
            }
        )
        transaction.replace(
            MERGED_CUSTOMERS, union_all([previous_merges, merged_customers])
        )
        mark_diverged_from_extract(transaction, "the merging of customers")


def _with_survivors(
    duplicate_groups: DataFrame, customers: DataFrame, latest_crm_records: DataFrame
) -> DataFrame:
    """Return the stored customers of each group that has more than one, with ``survivor_key`` and ``survivor_id``."""
    members = materialize(
        duplicate_groups.join(
            customers.select("customer_key", "customer_id"), "customer_key"
        ).join(
            latest_crm_records.select("customer_key", "updated_on", "cst_id"),
            "customer_key",
        )
    )
    multi_member_groups = members.groupBy("group_key").count().filter("count > 1")
    latest = get_latest_records(members, ["group_key"], ["updated_on", "cst_id"]).join(
        multi_member_groups, "group_key", "semi"
    )
    survivors = latest.selectExpr(
        "group_key", "customer_key AS survivor_key", "customer_id AS survivor_id"
    )
    return materialize(
        lookup_join(members, materialize(survivors), "group_key", "inner").select(
            *MERGED_CUSTOMERS.columns
        )
    )


def _collect_order_months(lines: DataFrame) -> list[int]:
    return [month for (month,) in lines.select(ORDER_MONTH).distinct().collect()]


def _aggregate_customer_totals(lines: DataFrame, struct_name: str) -> DataFrame:
    totals = F.struct(
        F.count("*").alias("lines"), F.sum("sales_amount").alias("amount")
    )
    return lines.groupBy("customer_id").agg(totals.alias(struct_name))


def _totals_report_columns(alias_template: str, *struct_names: str) -> list[Column]:
    """Flatten ``_aggregate_customer_totals`` structs into line counts followed by amounts, replacing nulls with 0."""
    return [
        fill_zero(f"{struct_name}.{metric}").alias(
            alias_template.format(side=struct_name, total=metric)
        )
        for metric, fill_zero in (("lines", or_zero), ("amount", money_or_zero))
        for struct_name in struct_names
    ]
