"""Year-over-year gross margin bridge by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import money_sum, or_zero, ratio
from starmart.plans.marts import open_mart
from starmart.storage.scratch import materialize


def margin_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each category's year-over-year margin change into volume, price, cost and assortment effects.

    ``source`` is a warehouse root or a directory of extracts.
    """
    columns = (
        "category",
        "product_key",
        "order_year",
        "quantity",
        "sales_amount",
        "gross_margin",
    )
    return compute_margin_bridge(open_mart(spark, source).sales(*columns))


def compute_margin_bridge(lines: DataFrame) -> DataFrame:
    """Return one row per category and year after the first, ignoring lines with a null margin.

    Products with a positive net quantity in both years contribute to the volume effect (change in
    units at the prior unit margin), the price effect (change in average price) and the cost effect
    (change in average cost). All other products contribute to the assortment effect. The four effects
    sum to ``gross_margin`` minus ``prior_margin``; the first three involve division and are not rounded.
    """
    measures = {"units": "quantity", "amount": "sales_amount", "margin": "gross_margin"}
    yearly = materialize(
        lines.filter("gross_margin IS NOT NULL")
        .groupBy("category", "product_key", "order_year")
        .agg(*(F.sum(column).alias(name) for name, column in measures.items()))
    )
    prior = yearly.withColumn("order_year", F.col("order_year") + 1)
    prior = prior.withColumnsRenamed({name: f"prior_{name}" for name in measures})
    min_year, max_year = (
        yearly.agg(agg_func("order_year")).scalar() for agg_func in (F.min, F.max)
    )

    margin = or_zero("margin")
    prior_margin = or_zero("prior_margin")
    amount = F.col("amount")
    prior_amount = F.col("prior_amount")
    units_ratio = F.when(
        (F.col("units") > 0) & (F.col("prior_units") > 0),
        ratio(F.col("units"), F.col("prior_units")),
    )
    effects = {
        "volume_effect": (units_ratio - 1) * prior_margin,
        "price_effect": amount - units_ratio * prior_amount,
        "cost_effect": units_ratio * (prior_amount - prior_margin) - (amount - margin),
        "assortment_effect": F.when(units_ratio.isNull(), margin - prior_margin),
    }
    return (
        yearly.join(prior, ["category", "product_key", "order_year"], "full")
        .filter(F.col("order_year").between(min_year + 1, max_year))
        .groupBy("category", "order_year")
        .agg(
            money_sum(prior_margin).alias("prior_margin"),
            *(or_zero(F.sum(effect)).alias(name) for name, effect in effects.items()),
            money_sum(margin).alias("gross_margin"),
        )
    )
