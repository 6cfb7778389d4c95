"""Build the product cost history from product versions.

The source end dates are unusable: most precede their start date, and others overlap or leave gaps.
The history is therefore rebuilt from the start dates alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR, DateRange, date_key
from starmart.functions.text import normalize_key
from starmart.operators.constraints import any_check_failed
from starmart.operators.versions import as_of_join, get_latest_records, rebuild_periods
from starmart.sources.extracts import Extracts, normalize_sales
from starmart.storage.scratch import materialize


def extract_cost_versions(crm_products_df: DataFrame) -> DataFrame:
    """Project every source row to ``product_key``, ``start_date``, ``end_date``, ``cost`` and ``prd_id``."""
    return crm_products_df.select(
        normalize_key("prd_key").alias("product_key"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"),
        F.col("prd_cost").alias("cost"),
        "prd_id",
    )


def build_version_checks(calendar: DateRange = CALENDAR) -> dict[str, Column]:
    """Build the checks that exclude a version from any stored history."""
    return {
        "product_key_missing": F.isnull("product_key"),
        "start_date_invalid": ~calendar.holds("start_date"),
    }


def get_valid_versions(
    crm_products_df: DataFrame, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Return the versions that have a product key and a start date within the calendar."""
    return extract_cost_versions(crm_products_df).filter(
        ~any_check_failed(build_version_checks(calendar))
    )


def apply_corrections(versions_df: DataFrame) -> DataFrame:
    """Deduplicate by product and start date, keeping the highest ``prd_id``: later records correct earlier ones."""
    return get_latest_records(versions_df, ["product_key", "start_date"], ["prd_id"])


def build_cost_periods(versions_df: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping cost periods for each product, marking the last one as current.

    Null costs are preserved, and adjacent periods with the same cost are not merged.
    """
    return rebuild_periods(
        apply_corrections(versions_df.drop("end_date", "is_current")), "product_key"
    )


def with_period_ids(periods_df: DataFrame) -> DataFrame:
    """Add ``start_date_id`` and ``end_date_id``."""
    return periods_df.withColumns(
        {"start_date_id": date_key("start_date"), "end_date_id": date_key("end_date")}
    )


def get_dated_versions(crm_products_df: DataFrame) -> DataFrame:
    """Return the versions that have a product key and a start date, even one outside the calendar."""
    return extract_cost_versions(crm_products_df).dropna(
        subset=["product_key", "start_date"]
    )


def materialize_cost_periods(crm_products_df: DataFrame) -> DataFrame:
    """Build and materialize the cost periods of all dated versions."""
    return materialize(
        build_cost_periods(get_dated_versions(crm_products_df)).drop("is_current")
    )


def attach_costs(lines_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Add ``prd_id``, ``cost_start_date`` and ``unit_cost`` to each normalised sales line, as of its order date."""
    costed_df = as_of_join(lines_df, periods_df, "product_key", "order_date")
    return costed_df.withColumnsRenamed(
        {"start_date": "cost_start_date", "cost": "unit_cost"}
    ).drop("end_date")


def cost_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return every sales line with the unit cost effective on its order date.

    No line is dropped or duplicated. The cost is null before a product's first version and when the
    effective version has no cost: earlier costs are never forward-filled.
    """
    extracts = Extracts(spark, source)
    lines_df = normalize_sales(extracts["crm_sales"])
    line_columns = ["order_id", "product_key", "order_date", "quantity", "sales_amount"]
    costed_df = attach_costs(
        lines_df.select(*line_columns),
        materialize_cost_periods(extracts["crm_products"]),
    )
    return costed_df.select(*line_columns, "prd_id", "cost_start_date", "unit_cost")
