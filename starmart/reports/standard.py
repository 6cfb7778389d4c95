"""The four standard reports. ``source`` is the root of a stored warehouse or a folder of extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import integer_average, on_time_flag, percent
from starmart.functions.text import full_name
from starmart.loads.rebuild import get_or_build_warehouse
from starmart.model import FACT_SALES
from starmart.plans.marts import (
    CATEGORY_COLUMNS,
    CUSTOMER_COLUMNS,
    DATE_ROLES,
    LOCATION_COLUMNS,
    PRODUCT_COLUMNS,
    StoredMart,
    open_mart,
)

DETAIL_COLUMNS = (
    "order_id",
    *CUSTOMER_COLUMNS,
    *PRODUCT_COLUMNS,
    *CATEGORY_COLUMNS,
    *(name for role in DATE_ROLES.values() for name in role.values()),
    *LOCATION_COLUMNS,
    "quantity",
    "sales_amount",
    "unit_price",
    "unit_cost",
    "gross_margin",
    "days_to_ship",
    "days_to_due",
)

DELIVERY_GROUP_COLUMNS = ("category", "region", "year")


def sales_detail(spark: SparkSession, source: str) -> DataFrame:
    """Report every sales line with its dimension attributes, order, ship and due dates, and gross margin."""
    return open_mart(spark, source).sales(*DETAIL_COLUMNS)


def stored_sales_detail(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Load any tables missing from ``root``, then report the sales detail using a full star join on surrogate keys."""
    return StoredMart(get_or_build_warehouse(spark, source, root, FACT_SALES)).sales(
        *DETAIL_COLUMNS
    )


def price_history(spark: SparkSession, source: str) -> DataFrame:
    """Report every cost period with its product and category. An open period has no end date."""
    return open_mart(spark, source).costs()


def profit_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Report the margin of every sales line, using the ``unit_cost`` snapshot in the fact table."""
    leading_columns = ("order_id", "product_name", "category", "order_date")
    trailing_columns = (
        *LOCATION_COLUMNS,
        "quantity",
        "unit_price",
        "sales_amount",
        "unit_cost",
        "gross_margin",
    )
    lines = open_mart(spark, source).sales(
        *leading_columns, "first_name", "last_name", *trailing_columns
    )
    return lines.select(
        *leading_columns,
        full_name("first_name", "last_name").alias("customer_name"),
        *trailing_columns,
    )


def delivery_performance(spark: SparkSession, source: str) -> DataFrame:
    """Report order counts, average lead times and the on-time rate by category, region and order year.

    An order is counted in every group in which it has a line. Averages and the rate are computed over lines.
    """
    columns = (
        "category",
        "region",
        "order_year",
        "order_id",
        "days_to_ship",
        "days_to_due",
    )
    return summarize_deliveries(
        open_mart(spark, source).sales(*columns).withColumnRenamed("order_year", "year")
    )


def summarize_deliveries(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines`` into the delivery report, sorted by year, category and region."""
    aggregates = [
        aggregate.alias(name) for name, aggregate in build_delivery_aggregates().items()
    ]
    totals = lines.groupBy(*DELIVERY_GROUP_COLUMNS).agg(
        F.count_distinct("order_id").alias("total_orders"), *aggregates
    )
    return build_delivery_report(totals).orderBy("year", "category", "region")


def build_delivery_aggregates() -> dict[str, Column]:
    """Return the additive aggregates used to compute the report's averages and on-time rate."""
    return {
        "lines": F.count("*"),
        "on_time_lines": F.sum(on_time_flag()),
        "ship_days": F.sum("days_to_ship"),
        "ship_lines": F.count("days_to_ship"),
        "due_days": F.sum("days_to_due"),
        "due_lines": F.count("days_to_due"),
    }


def build_delivery_report(totals: DataFrame) -> DataFrame:
    """Derive the report from each group's ``total_orders`` and ``build_delivery_aggregates`` columns."""
    return totals.select(
        *DELIVERY_GROUP_COLUMNS,
        "total_orders",
        integer_average(F.col("ship_days"), F.col("ship_lines")).alias(
            "avg_days_to_ship"
        ),
        integer_average(F.col("due_days"), F.col("due_lines")).alias("avg_days_to_due"),
        percent(F.col("on_time_lines"), F.col("lines")).alias("on_time_pct"),
    )
