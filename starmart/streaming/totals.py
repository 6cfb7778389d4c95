"""Streaming sales reports that are updated incrementally.

Neither report uses a watermark: a sales line updates the totals for its order date however late it
arrives. ``landing`` and ``drill`` have the same meaning as in the streaming loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR, DateRange
from starmart.functions.measures import money_or_zero, or_zero
from starmart.model import CONTROL, MARTS
from starmart.operators.joins import lookup_join, build_pushdown_filter, union_all
from starmart.plans.marts import ExtractMart
from starmart.reports.standard import (
    DELIVERY_GROUP_COLUMNS,
    build_delivery_report,
    build_delivery_aggregates,
)
from starmart.schema import MONEY_TOTAL_TYPE, Field, Partition, Table
from starmart.session import run_concurrently, shuffle_partitions
from starmart.sources.extracts import Extracts
from starmart.storage.drills import is_drill
from starmart.storage.scratch import materialize
from starmart.storage.store import Store, Transaction
from starmart.streaming.runner import Stream, read_extract_stream

LATE_AFTER_DAYS = 30
# The state has one row per calendar day at any scale, and each state partition writes files in every batch.
DAILY_STATE_PARTITIONS = 8

DAILY_SALES = Table(
    MARTS,
    "daily_sales",
    (
        Field("order_date", "date"),
        Field("line_count", "bigint"),
        Field("quantity", "bigint"),
        Field("sales_amount", MONEY_TOTAL_TYPE),
        Field("late_lines", "bigint"),
        Field("late_amount", MONEY_TOTAL_TYPE),
        Field("last_extracted_on", "date"),
    ),
)

_GROUP_FIELDS = (Field("category"), Field("region"), Field("year", "int"))
_COUNTER_COLUMNS = (
    "total_orders",
    "lines",
    "on_time_lines",
    "ship_days",
    "ship_lines",
    "due_days",
    "due_lines",
)

DELIVERY_TOTALS = Table(
    MARTS,
    "delivery_totals",
    (*_GROUP_FIELDS, *(Field(counter, "bigint") for counter in _COUNTER_COLUMNS)),
)
COUNTED_ORDERS = Table(
    CONTROL,
    "delivery_orders",
    (*_GROUP_FIELDS, Field("order_id")),
    partition=Partition("year", "int", "year"),
    sort_by=("order_id",),
    bloom_filters=("order_id",),
)


def stream_daily_sales(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    landing: str | None = None,
    drill: bool | None = None,
    calendar: DateRange = CALENDAR,
) -> DataFrame:
    """Maintain sales totals per order date, with subtotals for lines that arrived more than 30 days later."""
    store = Store(spark, root)
    sales_df = read_extract_stream(Extracts(spark, source), "crm_sales", store, landing)
    with shuffle_partitions(spark, DAILY_STATE_PARTITIONS):
        build_daily_sales_stream(sales_df, calendar).catch_up(
            store, is_drill(drill, root)
        )
    return store.read_or_empty(DAILY_SALES)


def stream_delivery_performance(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    landing: str | None = None,
    drill: bool | None = None,
) -> DataFrame:
    """Update the delivery report incrementally. Distinct order counts are exact, even when an order spans batches."""
    store = Store(spark, root)
    extracts = Extracts(spark, source)
    lookups, sales_df = run_concurrently(
        spark,
        lambda: ExtractMart(extracts).lookups("category", "region"),
        lambda: read_extract_stream(extracts, "crm_sales", store, landing),
    )

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        update_delivery_totals(
            transaction,
            lookups.sound_lines(batch_df).withColumn("year", F.year("order_date")),
        )

    Stream(
        "delivery_performance", sales_df, apply_batch, appended={COUNTED_ORDERS: None}
    ).catch_up(store, is_drill(drill, root))
    return build_delivery_report(store.read_or_empty(DELIVERY_TOTALS))


def build_daily_sales_stream(
    sales_df: DataFrame, calendar: DateRange = CALENDAR
) -> Stream:
    """Build a stateful aggregation of sales by order date that overwrites ``DAILY_SALES`` after every batch."""
    is_late = F.datediff("extracted_on", "order_date") > LATE_AFTER_DAYS
    totals_df = (
        sales_df.filter(calendar.holds("order_date"))
        .groupBy("order_date")
        .agg(
            F.count("*").alias("line_count"),
            or_zero(F.sum("quantity")).alias("quantity"),
            money_or_zero(F.sum("sales_amount")).alias("sales_amount"),
            F.count_if(is_late).alias("late_lines"),
            money_or_zero(F.sum(F.when(is_late, F.col("sales_amount")))).alias(
                "late_amount"
            ),
            F.max("extracted_on").alias("last_extracted_on"),
        )
    )
    return Stream(
        "daily_sales",
        totals_df,
        lambda transaction, batch_df: transaction.replace(DAILY_SALES, batch_df),
        "complete",
    )


def update_delivery_totals(transaction: Transaction, lines_df: DataFrame) -> None:
    """Add valid sales lines to the delivery totals, counting only orders that are new to their group.

    The set of counted orders is unbounded, so it is stored in a table rather than in streaming state. A batch
    reads only the year partitions it touches, and within those only the row groups that may contain its orders.
    """
    key_columns = COUNTED_ORDERS.columns
    orders_df = materialize(
        lines_df.groupBy(*key_columns).agg(
            *(agg.alias(name) for name, agg in build_delivery_aggregates().items())
        )
    )
    years = [row["year"] for row in orders_df.select("year").distinct().collect()]
    candidates_df = transaction.read(COUNTED_ORDERS).filter(
        F.col("year").isin(years) & build_pushdown_filter(orders_df, "order_id")
    )
    counted_df = materialize(
        lookup_join(candidates_df, orders_df.select(*key_columns), key_columns, "semi")
    )
    new_orders_df = lookup_join(
        orders_df.select(*key_columns), counted_df, key_columns, "anti"
    )

    combined_df = union_all(
        [
            transaction.read(DELIVERY_TOTALS),
            orders_df,
            new_orders_df.withColumn("total_orders", F.lit(1)),
        ]
    )
    totals_df = combined_df.groupBy(*DELIVERY_GROUP_COLUMNS).agg(
        *(F.sum(counter).alias(counter) for counter in _COUNTER_COLUMNS)
    )
    run_concurrently(
        lines_df.sparkSession,
        lambda: transaction.replace(DELIVERY_TOTALS, totals_df),
        lambda: transaction.append(COUNTED_ORDERS, new_orders_df),
    )
