"""Fact table lookups that use partition pruning and data skipping to avoid full scans.

``source`` is the root of a stored warehouse, or a folder of extracts from which any tables
missing from ``root`` are loaded first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import DateRange, month_from_key
from starmart.functions.measures import money_or_zero, money_sum, or_zero
from starmart.functions.text import clean_text, join_true_condition_names, normalize_key
from starmart.loads.quarantine import REJECTED_SALES
from starmart.loads.rebuild import get_or_build_warehouse
from starmart.model import (
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_TIME,
    FACT_PRODUCT_PRICE,
    FACT_SALES,
    ORDER_MONTH,
)
from starmart.operators.constraints import REASONS
from starmart.operators.joins import lookup_join, build_pushdown_filter, union_all
from starmart.operators.sizes import broadcast_if_small, fits_broadcast
from starmart.plans.marts import StoredMart
from starmart.plans.sales import REJECT_REASON_ORDER
from starmart.schema import Table
from starmart.session import create_literal_df
from starmart.storage.buckets import get_bucket_count
from starmart.storage.scratch import ZSTD_OPTIONS, materialize
from starmart.storage.store import Store

DISPLAY_COLUMNS = (
    "order_id",
    "customer_key",
    "product_key",
    "country",
    "order_date",
    "quantity",
    "sales_amount",
)

DEFAULT_DAYS = DateRange(date(2023, 11, 15), date(2024, 2, 29))
DEFAULT_CALENDAR_CONDITION = (
    "year = 2024 AND quarter = 1 AND day_name IN ('Saturday', 'Sunday')"
)


def write_clustered_sales(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Write the fact and its dimensions clustered for lookups, and summarize each order month partition."""
    fact = get_or_build_warehouse(spark, source, root, FACT_SALES).read(
        FACT_SALES, ORDER_MONTH
    )
    distinct_counts = {
        "order_count": fact.groupBy(ORDER_MONTH).agg(F.count_distinct("order_id")),
        **{
            f"{dimension}_count": _count_distinct_ids_per_month(fact, f"{dimension}_id")
            for dimension in ("customer", "product", "location")
        },
    }
    aggregates = F.count("*").alias("line_count"), money_sum("sales_amount").alias(
        "sales_amount"
    )
    monthly_df = fact.groupBy(ORDER_MONTH).agg(*aggregates)
    # Join the counts separately: in a single aggregation, Spark would expand every row once per distinct count.
    for name, count_df in distinct_counts.items():
        monthly_df = monthly_df.join(count_df.toDF(ORDER_MONTH, name), ORDER_MONTH)
    return monthly_df.select(
        month_from_key(ORDER_MONTH).alias("order_month"),
        "line_count",
        *distinct_counts,
        "sales_amount",
    )


def current_prices(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Return the current cost of every product. Closed periods are in a separate partition and aren't read."""
    periods = StoredMart(
        get_or_build_warehouse(spark, source, root, FACT_PRODUCT_PRICE)
    ).costs(only_current=True)
    return periods.select("product_key", "product_name", "cost", "price_start_date")


def lookup_sales_by_key(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    customers: Sequence[str] = ("KD000000001",),
    products: Sequence[str] = ("RG-RO-B0000002", "WE-HT-C0000003"),
    countries: Sequence[str] = ("Ponurua",),
    orders: Sequence[str] = (),
    orders_with: str = "quantity < 0",
) -> DataFrame:
    """Look up sales by customer, by product, by country and by order.

    The order lookup uses the IDs in ``orders`` or, if empty, all orders with a line matching
    ``orders_with`` (returns, by default). Keys are matched ignoring case and padding. The ``lookup``
    column identifies which of the four lookups matched each line.
    """
    store = get_or_build_warehouse(spark, source, root, FACT_SALES)
    lookup_results = {
        "customer": get_sales_by_dimension_keys(store, DIM_CUSTOMER, customers),
        "product": get_sales_by_dimension_keys(store, DIM_PRODUCT, products),
        "location": get_sales_by_dimension_keys(store, DIM_LOCATION, countries),
        "order": get_sales_by_orders(
            store, orders or store.read(FACT_SALES).filter(orders_with)
        ),
    }
    return _build_display_rows(store, lookup_results)


def lookup_sales_by_date_range(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    days: DateRange = DEFAULT_DAYS,
    condition: str = DEFAULT_CALENDAR_CONDITION,
) -> DataFrame:
    """Look up sales ordered within ``days``, and sales whose order date matches ``condition`` on ``dim_time``."""
    store = get_or_build_warehouse(spark, source, root, FACT_SALES)
    return _build_display_rows(
        store,
        {
            "range": StoredMart(store).lines(days),
            "calendar": get_sales_by_calendar(store, condition),
        },
    )


def trace_orders(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    orders: Sequence[str] = (" on0000000007 ", "ON-NONE"),
    quarantined: bool = True,
) -> DataFrame:
    """Report whether orders are loaded, rejected, partially loaded or unknown, with any rejection reasons.

    Covers the IDs in ``orders`` after normalization and, if ``quarantined``, every order with a rejected line.
    """
    store = get_or_build_warehouse(spark, source, root, FACT_SALES)
    requested_orders = create_literal_df(
        spark, [[order_id] for order_id in orders], "order_id string"
    )
    return get_order_status(
        store,
        (
            requested_orders.union(store.read(REJECTED_SALES).select("sls_ord_num"))
            if quarantined
            else requested_orders
        ),
    )


def get_sales_by_dimension_keys(
    store: Store, dimension: Table, keys: Sequence[str]
) -> DataFrame:
    """Return the fact rows for the given business keys of ``dimension``.

    The surrogate keys (at most one per business key) are collected first, because only literals can
    be pushed down to file statistics and Bloom filters.
    """
    normalize = clean_text if dimension == DIM_LOCATION else normalize_key
    matched_df = store.read(dimension).filter(
        F.col(dimension.business_key[0]).isin([*map(normalize, map(F.lit, keys))])
    )
    surrogate_keys = [
        row[0] for row in matched_df.select(dimension.primary_key).collect()
    ]
    return store.read(FACT_SALES).filter(
        F.col(dimension.primary_key).isin(surrogate_keys)
    )


def get_sales_by_orders(store: Store, orders: DataFrame | Sequence[str]) -> DataFrame:
    """Return all fact rows for ``orders``, a short list of IDs or a DataFrame of any size with ``order_id``."""
    return _filter_by_orders(
        store.read(FACT_SALES), _normalize_order_ids(store.spark, orders)
    )


def get_order_status(store: Store, orders: DataFrame | Sequence[str]) -> DataFrame:
    """Return the load status of ``orders``, a short list of IDs or a DataFrame of any size with ``order_id``."""
    order_ids = _normalize_order_ids(store.spark, orders)

    def aggregate_by_order(
        lines: DataFrame, prefix: str, *extra_aggregates: Column
    ) -> DataFrame:
        aggregates = F.count("*").alias(f"{prefix}_lines"), F.sum("sales_amount").alias(
            f"{prefix}_amount"
        )
        return (
            _filter_by_orders(lines, order_ids)
            .groupBy("order_id")
            .agg(*aggregates, *extra_aggregates)
        )

    reason_flags = {
        reason: F.bool_or(F.array_contains(F.split(REASONS, ","), reason))
        for reason in REJECT_REASON_ORDER
    }
    loaded_df = store.read(FACT_SALES).select("order_id", "sales_amount")
    normalized_order_id = normalize_key("sls_ord_num").alias("order_id")
    rejected_df = store.read(REJECTED_SALES).select(
        normalized_order_id, "sales_amount", REASONS
    )
    has_loaded = F.isnotnull("loaded_lines")
    has_rejected = F.isnotnull("rejected_lines")
    status = (
        F.when(has_loaded & has_rejected, "partial")
        .when(has_loaded, "loaded")
        .when(has_rejected, "rejected")
        .otherwise("unknown")
    )
    return (
        order_ids.join(aggregate_by_order(loaded_df, "loaded"), "order_id", "left")
        .join(
            aggregate_by_order(
                rejected_df,
                "rejected",
                join_true_condition_names(reason_flags).alias(REASONS),
            ),
            "order_id",
            "left",
        )
        .select(
            "order_id",
            status.alias("status"),
            *(or_zero(name).alias(name) for name in ("loaded_lines", "rejected_lines")),
            *(
                money_or_zero(name).alias(name)
                for name in ("loaded_amount", "rejected_amount")
            ),
            REASONS,
        )
    )


def get_sales_by_calendar(store: Store, condition: Column | str) -> DataFrame:
    """Return the fact rows whose order date matches ``condition`` on ``dim_time``, pruning other months."""
    date_ids = (
        store.read(DIM_TIME).filter(condition).selectExpr("date_id AS order_date_id")
    )
    months = [
        row[0]
        for row in date_ids.selectExpr(FACT_SALES.partition.expression)
        .distinct()
        .collect()
    ]
    candidates = (
        store.read(FACT_SALES, ORDER_MONTH)
        .filter(F.col(ORDER_MONTH).isin(months))
        .drop(ORDER_MONTH)
    )
    return candidates.join(broadcast_if_small(date_ids), "order_date_id", "semi")


def _count_distinct_ids_per_month(fact: DataFrame, column: str) -> DataFrame:
    """Return the exact distinct count of ``column`` per month. IDs are shuffled as 64-bit bitmaps."""
    bitmap = F.expr(f"bit_or(shiftleft(1L, {column} & 63))")
    bitmaps_df = fact.groupBy(ORDER_MONTH, F.shiftright(column, 6)).agg(
        bitmap.alias("bits")
    )
    return bitmaps_df.groupBy(ORDER_MONTH).agg(or_zero(F.sum(F.bit_count("bits"))))


def _normalize_order_ids(
    spark: SparkSession, orders: DataFrame | Sequence[str]
) -> DataFrame:
    if not isinstance(orders, DataFrame):
        orders = create_literal_df(
            spark, [[order_id] for order_id in orders], "order_id string"
        )
    return materialize(
        orders.select(normalize_key("order_id").alias("order_id")).dropna().distinct()
    )


def _filter_by_orders(lines: DataFrame, order_ids: DataFrame) -> DataFrame:
    candidates = lines.filter(build_pushdown_filter(order_ids, "order_id"))
    num_buckets = 0 if fits_broadcast(order_ids) else get_bucket_count(candidates)
    return lookup_join(candidates, order_ids, "order_id", "semi", buckets=num_buckets)


def _build_display_rows(
    store: Store, lookup_results: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the lookup results and add their dimension attributes.

    The results are materialized first, so each lookup runs once and the dimensions can be filtered
    to the referenced rows.
    """
    id_columns = ("customer_id", "product_id", "location_id", "order_date_id")
    lines = union_all(
        df.withColumn("lookup", F.lit(name)) for name, df in lookup_results.items()
    )
    projected_df = lines.select(
        "lookup",
        *id_columns,
        *(column for column in DISPLAY_COLUMNS if column in lines.columns),
    )
    return StoredMart(store).describe(
        materialize(projected_df, **ZSTD_OPTIONS), "lookup", *DISPLAY_COLUMNS
    )
