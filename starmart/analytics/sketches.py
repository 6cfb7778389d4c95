"""Sketch-based approximate aggregations, for queries whose exact result would require shuffling every key."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR, DateRange, month_start
from starmart.model import MARTS
from starmart.schema import Field, Table
from starmart.sources.extracts import read_sales_lines
from starmart.storage.store import Store

# 2^14 registers give a standard error of 0.8% in 16 kB.
HLL_PRECISION = 14
# The frequent-items sketch has a maximum error of 3.5 / 16384 of the total line count, about 0.02%.
MAX_TRACKED_KEYS = 10_000
# Sketches are pre-merged in this many groups so that no single task receives a sketch from every other task.
NUM_MERGE_GROUPS = 256

MONTHLY_SKETCHES = Table(
    MARTS,
    "monthly_sketches",
    (
        Field("order_month", "date"),
        Field("line_count", "bigint"),
        Field("orders", "binary"),
        Field("customers", "binary"),
    ),
)


def approx_distinct_orders(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    calendar: DateRange = CALENDAR,
) -> DataFrame:
    """Estimate distinct order and customer counts per month, per year and overall (period ``all``).

    Distinct counts are not additive, but HyperLogLog sketches are mergeable. Monthly sketches are
    stored and then merged to estimate longer periods.
    """
    lines = _with_merge_group(
        read_sales_lines(spark, source).filter(calendar.holds("order_date"))
    )
    partial_sketches = lines.groupBy(
        month_start("order_date").alias("order_month"), "merge_group"
    ).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("order_id", HLL_PRECISION).alias("orders"),
        F.hll_sketch_agg("customer_key", HLL_PRECISION).alias("customers"),
    )
    union_aggs = (
        F.hll_union_agg(column).alias(column) for column in ("orders", "customers")
    )
    monthly = partial_sketches.groupBy("order_month").agg(
        F.sum("line_count").alias("line_count"), *union_aggs
    )
    return estimate_distinct_counts(
        Store(spark, root).replace(MONTHLY_SKETCHES, monthly)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall from the stored monthly ``sketches``."""
    month = F.col("order_month").cast("string")
    periods = F.explode(
        F.array(F.substring(month, 1, 7), F.substring(month, 1, 4), F.lit("all"))
    )
    return (
        sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def approx_heavy_keys(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: customers and products that account for at least ``min_share`` of all sales lines.

    The threshold is lowered by 10% so that sketch error cannot cause false negatives. A few keys just
    below ``min_share`` may also be returned.
    """
    if not 0.0025 <= min_share <= 1:
        raise ValueError(
            f"the sketch resolves shares from 0.0025 to 1, not {min_share}"
        )
    threshold = 0.9 * min_share
    keys = (
        read_sales_lines(spark, source)
        .selectExpr("customer_key AS customer", "product_key AS product")
        .transform(_with_merge_group)
        .unpivot(["merge_group"], ["customer", "product"], "key_type", "key")
        .filter("key IS NOT NULL")
    )
    partial_sketches = keys.groupBy("key_type", "merge_group").agg(
        F.expr(f"approx_top_k_accumulate(key, {MAX_TRACKED_KEYS})").alias("sketch"),
        F.count("*").alias("lines"),
    )
    merged = partial_sketches.groupBy("key_type").agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS})").alias("sketch"),
        F.sum("lines").alias("total_lines"),
    )
    return (
        merged.selectExpr(
            "key_type",
            "total_lines",
            f"inline(approx_top_k_estimate(sketch, {ceil(2 / threshold)}))",
        )
        .filter(F.col("count") >= F.col("total_lines") * threshold)
        .selectExpr(
            "key_type", "item AS business_key", "count AS approx_lines", "total_lines"
        )
    )


def _with_merge_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn("merge_group", F.spark_partition_id() % NUM_MERGE_GROUPS)
