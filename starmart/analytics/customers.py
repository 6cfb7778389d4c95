"""Customer analytics: RFM scoring, cohort retention and duplicate detection."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR, DateRange, month_index, month_start
from starmart.functions.measures import money_or_zero, money_sum, integer_divide
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import with_running_total
from starmart.plans.dimensions import clean_customer_versions, get_latest_demographics
from starmart.schema import MONEY_TOTAL_TYPE
from starmart.sources.extracts import Extracts, read_sales_lines
from starmart.storage.scratch import materialize

# 1900-01-01 is the ERP's placeholder for an unknown birth date.
VALID_BIRTH_DATE_RANGE = DateRange(date(1900, 1, 2), CALENDAR.last)


def customer_value_scores(
    spark: SparkSession, source: str, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and lifetime spend (RFM)."""
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("sales_amount"),
    }
    return with_quantile_scores(
        materialize(
            summarize_customer_purchases(read_sales_lines(spark, source), calendar)
        ),
        measures,
    )


def cohort_retention(
    spark: SparkSession, source: str, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts, defined by month of first order.

    Lines are first aggregated to one row per customer and month, so the partitions of both windows
    are bounded by the number of months in the calendar.
    """
    lines = read_sales_lines(spark, source).filter(
        F.isnotnull("customer_key") & calendar.holds("order_date")
    )
    activity = (
        lines.groupBy("customer_key", month_start("order_date").alias("month"))
        .agg(F.sum("sales_amount").alias("sales_amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            money_or_zero(F.sum("sales_amount")).alias("sales_amount"),
        )
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "sales_amount",
    )


def duplicate_customer_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customer keys that belong to the same person, matching transitively across name changes.

    Two keys match if they have the same birth date and ever had the same first and last name. Each
    key is linked only to the smallest matching key, which yields the same connected components as
    linking every pair.
    """
    extracts = Extracts(spark, source)
    names = clean_customer_versions(extracts["crm_customers"]).select(
        "customer_key", "first_name", "last_name"
    )
    birth_dates = get_latest_demographics(extracts["erp_customers"]).filter(
        VALID_BIRTH_DATE_RANGE.holds("birth_date")
    )
    match_cols = ["first_name", "last_name", "birth_date"]
    customers = lookup_join(
        names.dropna(),
        birth_dates.select("customer_key", "birth_date"),
        "customer_key",
        "inner",
    )
    identities = materialize(customers.distinct())
    groups = identities.groupBy(*match_cols).agg(
        F.min("customer_key").alias("least_key"), F.count("*").alias("keys")
    )
    edges = lookup_join(
        identities, groups.filter("keys > 1"), match_cols, "inner"
    ).filter("customer_key != least_key")
    return connected_components(edges.select("customer_key", "least_key")).toDF(
        "customer_key", "group_key", "group_size"
    )


def summarize_customer_purchases(
    lines: DataFrame, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Return each customer's first and last order dates, recency as of the calendar's end, order count and spend."""
    valid_lines = lines.dropna(
        subset=["customer_key", "order_id", "sales_amount"]
    ).filter(calendar.holds("order_date"))
    return valid_lines.groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.datediff(
            F.lit(calendar.last.isoformat()).cast("date"), F.max("order_date")
        ).alias("recency_days"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("sales_amount").alias("sales_amount"),
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_quantiles: int = 5
) -> DataFrame:
    """Add a score from 1 to ``num_quantiles`` per measure, based on the fraction of rows with a smaller value.

    Ties get the same score. Only the lower bound of each score is needed, so the distinct values of
    all measures are sorted once and the input rows are never shuffled.
    """
    value_cols = {
        name: measure.cast(MONEY_TOTAL_TYPE) for name, measure in measures.items()
    }
    unpivoted = df.select(
        F.posexplode(F.array(*value_cols.values())).alias("measure", "value")
    )
    cumulative = with_running_total(
        unpivoted.groupBy("measure", "value").count(),
        ["measure", "value"],
        "count",
        "through",
    )
    row_count = F.lit(df.count()).cast("bigint")
    num_smaller = F.col("through") - F.col("count") - F.col("measure") * row_count
    quantile = integer_divide(num_smaller * num_quantiles, row_count) + 1
    lower_bounds = sorted(
        cumulative.groupBy("measure", quantile.alias("score"))
        .agg(F.min("value"))
        .collect()
    )

    scores = dict.fromkeys(value_cols, F.lit(1))
    for measure_index, score, lower_bound in lower_bounds:
        name = list(value_cols)[measure_index]
        scores[name] = F.when(value_cols[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return df.withColumns(scores)
