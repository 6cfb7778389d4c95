"""Monthly aggregate of the sales fact, so dashboards can avoid a full table scan."""

from __future__ import annotations

import json
from hashlib import sha256
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_from_key
from starmart.functions.measures import gross_margin, on_time_flag
from starmart.loads.tables import Load, ensure_tables
from starmart.model import FACT_SALES, MARTS, ORDER_MONTH
from starmart.operators.joins import count_top_keys
from starmart.operators.sizes import sample_for_planning
from starmart.plans.marts import StoredMart
from starmart.schema import MONEY_TOTAL_TYPE, Field, Partition, Table
from starmart.storage.buckets import (
    materialize_bucketed,
    compute_bucket_count,
    count_if_large,
)
from starmart.storage.store import Store

_TOTAL_FIELDS = (
    Field("line_count", "bigint"),
    Field("on_time_lines", "bigint"),
    Field("quantity", "bigint"),
    Field("sales_amount", MONEY_TOTAL_TYPE),
    Field("costed_amount", MONEY_TOTAL_TYPE),
    Field("costed_margin", MONEY_TOTAL_TYPE),
)
SALES_SUMMARY = Table(
    MARTS,
    "monthly_sales_summary",
    (
        Field("order_month", "date"),
        Field("product_id", "int"),
        Field("location_id", "int"),
        *_TOTAL_FIELDS,
    ),
    partition=Partition(
        ORDER_MONTH, "int", "year(order_month) * 100 + month(order_month)"
    ),
)

# Task memory used by one summary row while it is aggregated and written.
SUMMARY_ROW_BYTES = 600
# Target number of month splits per bucket, since hashing distributes them unevenly. Each split becomes a file.
PIECES_PER_BUCKET = 16

_GRAIN = (ORDER_MONTH, "product_id", "location_id")
_MEASURE_COLUMNS = (
    "quantity",
    "sales_amount",
    "unit_cost",
    "days_to_ship",
    "days_to_due",
)
_SUMMARIZED_MONTHS_KEY = "sales_summary/months"


def refresh_sales_summary(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Incrementally refresh and return the sales totals by order month, product and country.

    Reads only the months that changed since the last run, regardless of which job changed them. All
    measures are additive. ``costed_amount`` and ``costed_margin`` include only lines that have a cost.
    """
    load = Load.open(spark, source, root)
    ensure_tables(load, FACT_SALES)
    summarize_changed_months(load.store)
    summary = load.store.read(SALES_SUMMARY)
    enriched = StoredMart(load.store).with_members(summary, ["product_key", "country"])
    return enriched.select(
        "order_month",
        "product_key",
        "country",
        *(field.name for field in _TOTAL_FIELDS),
    )


def summarize_changed_months(store: Store) -> list[int]:
    """Recompute the summary for months whose fact partition gained or lost a folder, and return them as yyyyMM."""
    snapshot = store.snapshot()
    # Folders are immutable, so a hash of their names identifies a month's content.
    current_hashes = {
        str(month): sha256(" ".join(folders).encode()).hexdigest()[:16]
        for month, folders in snapshot.partitions(FACT_SALES).items()
    }
    previous_hashes = json.loads(snapshot.mark(_SUMMARIZED_MONTHS_KEY) or "{}")
    changed_months = sorted(
        {int(month) for month, _ in current_hashes.items() ^ previous_hashes.items()}
    )
    if changed_months or not snapshot.has(SALES_SUMMARY):
        lines = snapshot.read(FACT_SALES, ORDER_MONTH).filter(
            F.col(ORDER_MONTH).isin(changed_months)
        )
        with store.transaction() as transaction:
            num_buckets = compute_bucket_count(
                store.spark, count_if_large(lines), SUMMARY_ROW_BYTES
            )
            totals = (
                _aggregate_bucketed_totals(lines, num_buckets)
                if num_buckets
                else _aggregate_monthly_totals(lines)
            )
            transaction.replace_partitions(
                SALES_SUMMARY, changed_months, totals, in_order=bool(num_buckets)
            )
            transaction.mark(_SUMMARIZED_MONTHS_KEY, json.dumps(current_hashes))
    return changed_months


def _aggregate_bucketed_totals(lines: DataFrame, num_buckets: int) -> DataFrame:
    """Compute ``_aggregate_monthly_totals`` for a large input, with the result already partitioned for writing.

    Summary rows are wider than sales lines and nearly as numerous, so the lines are shuffled once, by
    month and split, and their totals need no further shuffle. Only hot keys that would fill a split
    on their own skip bucketing and use map-side aggregation.
    """
    num_splits = PIECES_PER_BUCKET * num_buckets
    top_key_counts, sample_size = count_top_keys(
        sample_for_planning(lines.select(*_GRAIN)), _GRAIN, num_splits
    )
    is_hot_key = F.xxhash64(*_GRAIN).isin(
        [
            key_hash
            for key_hash, count in top_key_counts.items()
            if num_splits * count > sample_size
        ]
    )
    month_counts = dict(lines.groupBy(ORDER_MONTH).count().collect())
    splits_per_month_sql = ", ".join(
        f"{month}, {ceil(num_splits * count / sum(month_counts.values()))}"
        for month, count in month_counts.items()
    )
    split_id = F.pmod(
        F.xxhash64(*_GRAIN), F.expr(f"map({splits_per_month_sql})[{ORDER_MONTH}]")
    )
    split_lines = lines.filter(~is_hot_key).select(
        *_GRAIN, *_MEASURE_COLUMNS, split_id.alias("_piece")
    )
    totals = _aggregate_monthly_totals(
        materialize_bucketed(split_lines, [ORDER_MONTH, "_piece"], num_buckets),
        "_piece",
    )
    return totals.union(_aggregate_monthly_totals(lines.filter(is_hot_key)))


def _aggregate_monthly_totals(lines: DataFrame, *extra_group_cols: str) -> DataFrame:
    totals = lines.groupBy(*_GRAIN, *extra_group_cols).agg(
        F.count("*").alias("line_count"),
        F.sum(on_time_flag()).alias("on_time_lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").alias("sales_amount"),
        F.sum(F.when(F.isnotnull("unit_cost"), F.col("sales_amount"))).alias(
            "costed_amount"
        ),
        F.sum(gross_margin()).alias("costed_margin"),
    )
    return totals.withColumn("order_month", month_from_key(ORDER_MONTH)).select(
        *SALES_SUMMARY.columns
    )
