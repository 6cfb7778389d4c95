"""Product analytics: ABC classification and cost change impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.measures import money_or_zero, money_sum, or_zero, ratio
from starmart.operators.ordering import with_running_total
from starmart.plans.marts import open_mart
from starmart.session import run_concurrently
from starmart.sources.extracts import read_sales_lines
from starmart.storage.scratch import materialize


def product_abc_classes(
    spark: SparkSession, source: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive sales as A, B or C by the cumulative sales share of higher-ranked products."""
    lines = read_sales_lines(spark, source).filter("product_key IS NOT NULL")
    totals = lines.groupBy("product_key").agg(
        money_sum("sales_amount").alias("sales_amount")
    )
    products = materialize(totals.filter("sales_amount > 0"))
    ranked = with_running_total(
        products, [F.desc("sales_amount"), "product_key"], "sales_amount", "through"
    )
    total = F.col("total")
    preceding_x100 = (F.col("through") - F.col("sales_amount")) * 100
    abc_class = (
        F.when(preceding_x100 < total * a_percent, "A")
        .when(preceding_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn(
        "total", products.agg(F.sum("sales_amount")).scalar()
    ).select(
        "product_key",
        "sales_amount",
        "position",
        ratio(F.col("through"), total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def cost_change_impact(
    spark: SparkSession, source: str, span_days: int = 90
) -> DataFrame:
    """Compare each product's volume, sales and margin in the ``span_days`` before and after each cost change.

    ``source`` is a warehouse root or a directory of extracts.
    """
    mart = open_mart(spark, source)
    changes, lines = run_concurrently(
        spark,
        lambda: materialize(find_cost_changes(mart.costs())),
        lambda: mart.sales(
            "product_key", "order_date", "quantity", "sales_amount", "gross_margin"
        ),
    )
    return aggregate_sales_around_changes(changes, lines, span_days)


def find_cost_changes(cost_periods: DataFrame) -> DataFrame:
    """Return the periods whose cost differs from the previous period's, where both costs are non-null."""
    previous_cost = F.lag("cost").over(
        Window.partitionBy("product_key").orderBy("price_start_date")
    )
    lagged = cost_periods.select(
        "product_key", "price_start_date", previous_cost, "cost"
    )
    return lagged.toDF("product_key", "change_date", "old_cost", "new_cost").filter(
        "old_cost != new_cost"
    )


def aggregate_sales_around_changes(
    changes: DataFrame, lines: DataFrame, span_days: int
) -> DataFrame:
    """Add to ``changes`` the product's totals for the ``span_days`` before and starting on ``change_date``.

    Lines are pre-aggregated by product and day. The range join uses bins of ``span_days``, so each day
    joins only to changes in the same or an adjacent bin instead of every change for its product.
    """

    def date_bin(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / span_days)

    measures = {
        "quantity": "quantity",
        "amount": "sales_amount",
        "margin": "gross_margin",
    }
    binned_lines = lines.withColumn("block", date_bin("order_date"))
    daily = binned_lines.groupBy("product_key", "block", "order_date").agg(
        *(F.sum(column).alias(name) for name, column in measures.items())
    )
    candidate_bins = F.explode(
        F.sequence(date_bin("change_date") - 1, date_bin("change_date") + 1)
    )
    day_offset = F.datediff("order_date", "change_date")
    binned_changes = changes.select(
        "product_key", "change_date", candidate_bins.alias("block")
    )
    matched = daily.join(binned_changes, ["product_key", "block"]).filter(
        day_offset.between(-span_days, span_days - 1)
    )
    sums = {
        f"{name}_{period}": F.sum(F.when(in_period, F.col(name)))
        for name in measures
        for period, in_period in {
            "before": day_offset < 0,
            "after": day_offset >= 0,
        }.items()
    }
    totals = matched.groupBy("product_key", "change_date").agg(
        *(total.alias(name) for name, total in sums.items())
    )
    zero_filled_cols = {
        name: or_zero(name) if name.startswith("quantity") else money_or_zero(name)
        for name in sums
    }
    return changes.join(totals, ["product_key", "change_date"], "left").withColumns(
        zero_filled_cols
    )
