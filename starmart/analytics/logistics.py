"""Logistics analytics: weekly activity, order fulfilment, backlog and shipping lead times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR, DateRange
from starmart.functions.measures import money_or_zero, money_sum, or_zero
from starmart.model import MARTS
from starmart.operators.ordering import number_rows
from starmart.operators.series import fill_gaps
from starmart.plans.dimensions import dim_time
from starmart.plans.marts import open_mart
from starmart.plans.sales import DATE_COLUMNS
from starmart.schema import MONEY_TOTAL_TYPE, Field, Table
from starmart.sources.extracts import Extracts, read_sales_lines
from starmart.storage.store import Store

ORDER_FULFILMENT = Table(
    MARTS,
    "order_fulfilment",
    (
        Field("order_id"),
        Field("line_count", "bigint"),
        Field("sales_amount", MONEY_TOTAL_TYPE),
        Field("order_date", "date"),
        Field("last_ship_date", "date"),
        Field("shipment_count", "bigint"),
        Field("late_lines", "bigint"),
        Field("days_to_complete", "int"),
        Field("on_time", "boolean"),
    ),
)

PERCENTILES = (50, 90, 99)


def weekly_activity_by_role(
    spark: SparkSession, source: str, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Aggregate the lines ordered, shipped and due per calendar week, including weeks with no activity.

    A date that is null or outside the calendar excludes the line from that date role only.
    """
    daily = (
        Extracts(spark, source)["crm_sales"]
        .unpivot(["sales_amount"], list(DATE_COLUMNS), "role", "full_date")
        .groupBy("full_date")
        .pivot("role", list(DATE_COLUMNS))
        .agg(F.count("role").alias("lines"), F.sum("sales_amount").alias("amount"))
    )
    return (
        dim_time(spark, calendar)
        .join(daily, "full_date", "left")
        .groupBy("year", "week_of_year")
        .agg(
            F.min("full_date").alias("week_start"),
            F.count("*").cast("int").alias("day_count"),
            or_zero(F.sum("order_date_lines")).alias("ordered_lines"),
            or_zero(F.sum("ship_date_lines")).alias("shipped_lines"),
            or_zero(F.sum("due_date_lines")).alias("due_lines"),
            money_or_zero(F.sum("order_date_amount")).alias("ordered_amount"),
            money_or_zero(F.sum("ship_date_amount")).alias("shipped_amount"),
        )
    )


def surrogate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Assign orders gapless, deterministic surrogate keys, sorted by first order date (nulls last), then order id."""
    lines = read_sales_lines(spark, source).filter("order_id IS NOT NULL")
    orders = lines.groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    numbered = number_rows(
        orders, [F.asc_nulls_last("order_date"), "order_id"], "order_key"
    )
    return numbered.select("order_key", *orders.columns)


def order_fulfilment(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Write one row per order with its sales amount, shipment count, days to complete and on-time flag.

    An order is incomplete if any line is unshipped, and not on time if any ship or due date is null.
    """
    lines = read_sales_lines(spark, source).filter("order_id IS NOT NULL")
    ship_date = F.col("ship_date")
    due_date = F.col("due_date")
    all_shipped = F.bool_and(ship_date.isNotNull())
    orders = lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        money_sum("sales_amount").alias("sales_amount"),
        F.min("order_date").alias("order_date"),
        F.max(ship_date).alias("last_ship_date"),
        F.count_distinct(ship_date).alias("shipment_count"),
        F.count_if(ship_date > due_date).alias("late_lines"),
        F.when(all_shipped, F.datediff(F.max(ship_date), F.min("order_date"))).alias(
            "days_to_complete"
        ),
        F.bool_and(F.coalesce(ship_date <= due_date, F.lit(False))).alias("on_time"),
    )
    return Store(spark, root).replace(ORDER_FULFILMENT, orders)


def daily_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Compute the open line count, open amount and overdue line count per day and region.

    Each line emits three delta events: ordered, due and shipped. A running sum of the deltas avoids
    a range join between each line and every day it is open.
    """
    lines = open_mart(spark, source).sales("region", *DATE_COLUMNS, "sales_amount")
    order_date = F.col("order_date")
    ship_date = F.col("ship_date")
    amount = F.col("sales_amount")
    effective_due_date = F.greatest(order_date, "due_date")
    open_flag = (ship_date > order_date).cast("int")
    overdue_flag = (ship_date > effective_due_date).cast("int")

    def make_event(
        event_date: Column,
        open_delta: Column,
        overdue_delta: Column,
        is_order: bool = False,
    ) -> Column:
        fields = {
            "opened": open_delta,
            "overdue": overdue_delta,
            "amount": open_delta * amount,
            "is_order": F.lit(is_order),
        }
        return F.struct(
            event_date.alias("backlog_date"),
            *(value.alias(name) for name, value in fields.items()),
        )

    events = F.array(
        make_event(order_date, open_flag, F.lit(0), is_order=True),
        make_event(effective_due_date, F.lit(0), overdue_flag),
        make_event(ship_date, -open_flag, -overdue_flag),
    )
    delta_sums = [
        F.sum(column).alias(column) for column in ("opened", "overdue", "amount")
    ]
    daily = (
        lines.select("region", F.inline(events))
        .groupBy("region", "backlog_date")
        .agg(*delta_sums, F.bool_or("is_order").alias("has_orders"))
    )
    running_window = Window.partitionBy("region").orderBy("backlog_date")
    return fill_gaps(
        daily, "region", "backlog_date", "day", spanned_by="has_orders"
    ).select(
        "region",
        "backlog_date",
        or_zero(F.sum("opened").over(running_window)).alias("open_lines"),
        or_zero(F.sum("overdue").over(running_window)).alias("overdue_lines"),
        money_or_zero(F.sum("amount").over(running_window)).alias("open_amount"),
    )


def approx_lead_time_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute median and tail percentiles of shipping lead time by category, region and year.

    Percentiles expose delays that a mean hides. Lead times are whole days bounded by the calendar,
    so each group's histogram is as compact as a sketch and gives exact quantiles.
    """
    group_cols = ("category", "region", "order_year")
    histogram = (
        open_mart(spark, source)
        .sales(*group_cols, "days_to_ship")
        .groupBy(*group_cols, "days_to_ship")
        .count()
    )
    group_window = Window.partitionBy(*group_cols)
    ranked = histogram.withColumns(
        {
            "rank": F.sum("count").over(group_window.orderBy("days_to_ship")),
            "lines": F.sum("count").over(group_window),
        }
    )
    days = F.col("days_to_ship")
    return ranked.groupBy(*group_cols).agg(
        F.sum("count").alias("line_count"),
        F.min(days).alias("min_days"),
        *(
            F.min(F.when(F.col("rank") * 100 >= F.col("lines") * p, days)).alias(
                f"p{p}_days"
            )
            for p in PERCENTILES
        ),
        F.max(days).alias("max_days"),
    )
