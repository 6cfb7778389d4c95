"""Sales and margin by category, time, region and customer demographics.

``source`` is a warehouse root or a directory of extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import age_on, month_start
from starmart.functions.measures import money_or_zero, money_sum, ratio
from starmart.model import UNKNOWN
from starmart.operators.rollups import rollup_with_distinct
from starmart.operators.series import fill_gaps
from starmart.plans.marts import open_mart

# Exclusive upper bound of each age band. Ages beyond the last band come from placeholder birth dates.
AGE_BANDS = {"under 30": 30, "30-44": 45, "45-59": 60, "60+": 111}


def margin_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up sales and margin by category, subcategory and year, including the grand total.

    Only sums are additive across levels. Distinct orders are recounted at each level, and unit prices
    and margin rates are ratios of sums, not averages. The margin rate excludes lines with no cost.
    """
    levels = ("category", "subcategory", "order_year")
    lines = open_mart(spark, source).sales(
        *levels, "order_id", "quantity", "sales_amount", "gross_margin"
    )
    additive_aggs = {
        "line_count": F.count("*"),
        "quantity": F.sum("quantity"),
        "sales_amount": F.sum("sales_amount"),
        "uncosted_lines": F.count_if(F.isnull("gross_margin")),
        "gross_margin": F.sum("gross_margin"),
        "costed_amount": F.sum(
            F.when(F.isnotnull("gross_margin"), F.col("sales_amount"))
        ),
    }
    return rollup_with_distinct(lines, levels, "order_id", additive_aggs).select(
        F.get(F.lit(["total", "category", "subcategory", "year"]), "depth").alias(
            "level"
        ),
        *levels,
        "line_count",
        F.col("distinct").alias("order_count"),
        "quantity",
        "sales_amount",
        "uncosted_lines",
        "gross_margin",
        (100 * ratio(F.col("gross_margin"), F.col("costed_amount"))).alias(
            "margin_pct"
        ),
        ratio(F.col("sales_amount"), F.col("quantity")).alias("avg_unit_price"),
    )


def monthly_sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly sales per category, with year-to-date totals and year-over-year growth."""
    lines = open_mart(spark, source).sales("category", "order_date", "sales_amount")
    monthly = lines.groupBy(
        "category", month_start("order_date").alias("order_month")
    ).agg(F.sum("sales_amount").alias("sales_amount"))
    category_window = Window.partitionBy("category").orderBy("order_month")
    ytd_window = Window.partitionBy("category", F.year("order_month")).orderBy(
        "order_month"
    )
    amount = F.col("sales_amount")
    prior_amount = F.col("prior_year_amount")
    return (
        fill_gaps(monthly, "category", "order_month", "month")
        .withColumn("sales_amount", money_or_zero(amount))
        .withColumn("year_to_date", F.sum(amount).over(ytd_window))
        .withColumn("prior_year_amount", F.lag(amount, 12).over(category_window))
        .withColumn(
            "growth_pct",
            F.when(prior_amount > 0, 100 * ratio(amount - prior_amount, prior_amount)),
        )
    )


def top_products_by_region(
    spark: SparkSession, source: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` products by gross margin for each region and year.

    Spark applies the top-N limit within each task before the window shuffle, so large regions don't cause skew.
    """
    group_cols = ("region", "order_year")
    product_cols = ("product_key", "product_name")
    measures = ("quantity", "sales_amount", "gross_margin")
    lines = (
        open_mart(spark, source)
        .sales(*group_cols, *product_cols, *measures)
        .filter("gross_margin IS NOT NULL")
    )
    totals = lines.groupBy(*group_cols, *product_cols).agg(
        F.sum("quantity").alias("quantity"),
        money_sum("sales_amount").alias("sales_amount"),
        money_sum("gross_margin").alias("gross_margin"),
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("gross_margin"), "product_key")
    )
    return totals.select(
        *group_cols, rank.alias("position"), *product_cols, *measures
    ).filter(F.col("position") <= places)


def sales_by_demographics(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales by category, gender, marital status and the customer's age band on the order date."""
    customer_cols = ("customer_key", "gender", "marital_status", "birth_date")
    lines = open_mart(spark, source).sales(
        "category",
        *customer_cols,
        "order_id",
        "order_date",
        "sales_amount",
        "gross_margin",
    )
    age_band = F.when(F.col("age") < 0, UNKNOWN)
    for label, upper_bound in AGE_BANDS.items():
        age_band = age_band.when(F.col("age") < upper_bound, label)
    return (
        lines.withColumn("age", age_on("order_date", "birth_date"))
        .fillna(UNKNOWN, ["marital_status"])
        .groupBy(
            "category",
            "gender",
            "marital_status",
            age_band.otherwise(UNKNOWN).alias("age_band"),
        )
        .agg(
            F.count_distinct("customer_key").alias("customer_count"),
            F.count_distinct("order_id").alias("order_count"),
            money_sum("sales_amount").alias("sales_amount"),
            money_sum("gross_margin").alias("gross_margin"),
        )
    )
