"""Monthly demand forecasting per category, one year ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index
from starmart.functions.measures import or_zero
from starmart.plans.marts import open_mart

# Trend weights decay hyperbolically: to a half at this age, and to a tenth at nine times this age.
HALF_LIFE_MONTHS = 12
# Units sold at which a category's own seasonality and the global seasonality are weighted equally.
SEASON_PRIOR_UNITS = 50_000
MIN_SEASONAL_FACTOR = 0.05
TREND_DAMPING = 0.5


def forecast_monthly_demand(
    spark: SparkSession, source: str, year: int = 2025
) -> DataFrame:
    """Forecast each category's monthly quantity for ``year`` from the sales lines ordered before it.

    The output includes the actual quantity and a flat baseline (the prior year's monthly average) for comparison.
    """
    return forecast(
        open_mart(spark, source).sales("category", "order_date", "quantity"), year
    )


def forecast(sales_df: DataFrame, year: int) -> DataFrame:
    """Fit a damped linear trend to the full seasonally adjusted history, then apply each month's seasonal factor."""
    step, past_quantity = F.col("step"), F.col("past")
    category_window = Window.partitionBy("category")
    month_of_year = F.pmod(step, F.lit(12))
    month_window = Window.partitionBy(month_of_year)
    category_month_window = Window.partitionBy("category", month_of_year)

    category_factor = F.try_divide(
        F.avg(past_quantity).over(category_month_window), "mean"
    )
    global_factor = F.try_divide(
        F.sum(past_quantity).over(month_window),
        F.sum(F.when(step < 0, F.col("mean"))).over(month_window),
    )
    category_weight = F.col("volume") / (F.col("volume") + SEASON_PRIOR_UNITS)
    seasonal_factor = F.greatest(
        F.coalesce(
            category_weight * category_factor + (1 - category_weight) * global_factor,
            global_factor,
            F.lit(1.0),
        ),
        F.lit(MIN_SEASONAL_FACTOR),
    )

    recency_weight = F.when(step < 0, 1 / (HALF_LIFE_MONTHS - step))

    def weighted_mean(value: Column) -> Column:
        return F.sum(recency_weight * value).over(category_window) / F.sum(
            recency_weight
        ).over(category_window)

    deseasonalized = past_quantity / F.col("season")
    centered_step = step - F.col("centre")
    has_trend = F.count(past_quantity).over(category_window) > 1
    slope = F.when(
        has_trend,
        weighted_mean(centered_step * deseasonalized) / weighted_mean(centered_step**2),
    ).otherwise(0.0)
    trend = weighted_mean(deseasonalized) + slope * (
        TREND_DAMPING * step - F.col("centre")
    )
    return (
        _build_monthly_series(sales_df, year)
        .withColumn("past", F.when(step < 0, F.greatest("quantity", F.lit(0))))
        .withColumns(
            {
                "mean": F.avg(past_quantity).over(category_window),
                "volume": F.sum(past_quantity).over(category_window),
            }
        )
        .withColumns({"season": seasonal_factor, "centre": weighted_mean(step)})
        .select(
            "category",
            F.add_months(F.expr(f"DATE '{year}-01-01'"), step).alias("order_month"),
            F.col("quantity").alias("actual_quantity"),
            (
                F.sum(F.when(step.between(-12, -1), F.col("quantity"))).over(
                    category_window
                )
                / 12
            ).alias("baseline_quantity"),
            F.greatest(F.col("season") * trend, F.lit(0.0)).alias("forecast_quantity"),
        )
        .filter(F.year("order_month") == year)
    )


def _build_monthly_series(sales_df: DataFrame, year: int) -> DataFrame:
    """Build a zero-filled ``quantity`` series per category through December of ``year``, with January as ``step`` 0."""
    step = month_index("order_date") - (year * 12 + 1)
    monthly_df = sales_df.groupBy("category", step.alias("step")).agg(
        F.sum("quantity").alias("quantity")
    )
    series_df = monthly_df.groupBy("category").agg(
        F.min("step").alias("first"),
        F.map_from_entries(F.collect_list(F.struct("step", "quantity"))).alias("sold"),
    )
    steps = F.explode(F.sequence("first", F.lit(11)))
    return (
        series_df.filter("first < 0")
        .withColumn("step", steps)
        .select(
            "category",
            "step",
            or_zero(F.try_element_at("sold", "step")).alias("quantity"),
        )
    )
