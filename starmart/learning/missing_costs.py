"""Imputation of missing costs for product versions."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR, DateRange
from starmart.functions.measures import or_zero
from starmart.functions.text import category_code
from starmart.operators.joins import lookup_join
from starmart.plans.costs import get_valid_versions
from starmart.sources.extracts import Extracts
from starmart.storage.scratch import materialize

# Weight of the parent level, as a pseudo-count of versions. Costs vary far less within a product than a category.
CATEGORY_PRIOR = 1.0
PRODUCT_PRIOR = 0.1
# Estimates are clamped to the range of a money column.
LEAST_COST, GREATEST_COST = 0.01, 1e16


def estimate_missing_costs(
    spark: SparkSession,
    source: str,
    holdout_year: int = 2024,
    calendar: DateRange = CALENDAR,
) -> DataFrame:
    """Impute missing product version costs so that their margins can be approximated.

    Known costs from ``holdout_year`` onwards are excluded from training. They are also estimated, with
    the role ``holdout``, so that accuracy can be evaluated.
    """
    versions_df = get_valid_versions(Extracts(spark, source)["crm_products"], calendar)
    has_cost = F.col("cost") > 0
    is_holdout = F.year("start_date") >= holdout_year
    role = F.when(F.isnull("cost"), "missing").when(has_cost & is_holdout, "holdout")
    target_df = versions_df.withColumn("role", role).filter("role IS NOT NULL")
    return estimate_costs(versions_df.filter(has_cost & ~is_holdout), target_df).select(
        "prd_id",
        "product_key",
        "role",
        F.col("cost").alias("prd_cost"),
        "estimated_cost",
    )


def estimate_costs(training_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add ``estimated_cost`` to ``target_df``, fitted on ``training_df``, whose costs must be positive.

    Log cost is modelled as a yearly drift plus a level. Each product's level is shrunk towards its category
    code's level, which is shrunk towards the global level. Fewer observations mean stronger shrinkage.
    """
    history_df = _with_features(training_df).withColumn("log_cost", F.log("cost"))
    sum_aggs = [
        F.count("*").alias("n"),
        F.sum("log_cost").alias("log_costs"),
        F.sum("years").alias("all_years"),
    ]
    regression_aggs = [
        F.regr_sxy("log_cost", "years").alias("sxy"),
        F.regr_sxx("log_cost", "years").alias("sxx"),
    ]
    category_stats_df = materialize(
        history_df.groupBy("code").agg(*sum_aggs, *regression_aggs)
    )
    global_stats = category_stats_df.agg(
        *(
            or_zero(F.sum(column)).alias(column)
            for column in category_stats_df.columns[1:]
        )
    ).first()
    drift = global_stats["sxy"] / (global_stats["sxx"] + 1)
    global_level = (
        global_stats["log_costs"] - drift * global_stats["all_years"]
    ) / max(global_stats["n"], 1)

    target_features_df = _with_features(target_df)
    estimates_df = target_features_df.withColumn("level", F.lit(global_level))
    product_stats_df = history_df.groupBy("product_key").agg(*sum_aggs)
    for key, stats_df, prior_weight in (
        ("code", category_stats_df, CATEGORY_PRIOR),
        ("product_key", product_stats_df, PRODUCT_PRIOR),
    ):
        detrended_df = stats_df.select(
            key, "n", (F.col("log_costs") - drift * F.col("all_years")).alias("levels")
        )
        level = (or_zero("levels") + prior_weight * F.col("level")) / (
            or_zero("n") + prior_weight
        )
        estimates_df = (
            lookup_join(estimates_df, detrended_df, key, keys_from=target_features_df)
            .withColumn("level", level)
            .drop("n", "levels")
        )
    log_cost = F.col("level") + drift * F.col("years")
    clamped_log_cost = F.least(
        F.greatest(log_cost, F.lit(log(LEAST_COST))), F.lit(log(GREATEST_COST))
    )
    return estimates_df.select(
        *target_df.columns, F.exp(clamped_log_cost).alias("estimated_cost")
    )


def _with_features(versions_df: DataFrame) -> DataFrame:
    return versions_df.withColumns(
        {
            "code": category_code("product_key"),
            "years": F.unix_date("start_date") / 365.25,
        }
    )
