"""Master data views for the data stewards who maintain customers, products and mapping tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import normalize_key
from starmart.model import UNKNOWN
from starmart.operators.joins import with_child_aggregates
from starmart.operators.versions import get_latest_records
from starmart.plans import dimensions
from starmart.sources.extracts import Extracts, read_sales_lines


def reconcile_customer_sources(spark: SparkSession, source: str) -> DataFrame:
    """Find customers that are missing from any of the three extracts, or whose CRM and ERP genders conflict."""
    extracts = Extracts(spark, source)
    crm_df = dimensions.latest_customers(
        dimensions.clean_customer_versions(extracts["crm_customers"])
    )
    erp_df = dimensions.get_latest_demographics(extracts["erp_customers"])
    location_keys = (
        dimensions.normalize_location_records(extracts["erp_locations"])
        .select("customer_key")
        .distinct()
    )
    presence_flags = ["in_crm", "in_erp", "in_locations"]
    return (
        crm_df.selectExpr("customer_key", "true AS in_crm", "gender AS crm_gender")
        .join(erp_df.withColumn("in_erp", F.lit(True)), "customer_key", "full")
        .join(
            location_keys.withColumn("in_locations", F.lit(True)),
            "customer_key",
            "full",
        )
        .withColumn("gender_conflict", F.col("crm_gender") != F.col("erp_gender"))
        .select(
            "customer_key",
            *presence_flags,
            "crm_gender",
            "erp_gender",
            "gender_conflict",
        )
        .fillna(False)
        .filter("gender_conflict OR NOT (in_crm AND in_erp AND in_locations)")
    )


def category_link(spark: SparkSession, source: str) -> DataFrame:
    """Report how each product key resolves to a category: ``direct``, through an ``alias``, or ``none``."""
    extracts = Extracts(spark, source)
    products = _get_product_keys(extracts).distinct()
    categories = dimensions.build_category_members(
        extracts["erp_categories"]
    ).withColumn("found", F.lit(True))
    link_type = (
        F.when(F.isnull("found"), "none")
        .when(F.col("aliased"), "alias")
        .otherwise("direct")
    )
    return (
        dimensions.resolve_category_codes(products, extracts["category_aliases"])
        .join(F.broadcast(categories), "category_code", "left")
        .select(
            "product_key",
            "source_code",
            "category_code",
            link_type.alias("link"),
            "category",
            "subcategory",
        )
    )


def customer_locations(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's latest standardized country and region, showing unmapped spellings and country changes."""
    extracts = Extracts(spark, source)
    records = dimensions.normalize_location_records(
        extracts["erp_locations"]
    ).withColumn("raw_country", F.col("country"))
    standardized_df = dimensions.standardize_country(
        records, extracts["country_synonyms"]
    )
    customers = (
        get_latest_records(standardized_df, ["customer_key", "country"], ["loc_id"])
        .groupBy("customer_key")
        .agg(
            F.max_by(F.struct("raw_country", "country", "mapped"), "loc_id").alias(
                "newest"
            ),
            F.count_if(F.col("country") != UNKNOWN).alias("country_count"),
        )
        .select("customer_key", "newest.*", "country_count")
    )
    with_region_df = dimensions.derive_region(customers, extracts["country_regions"])
    return with_region_df.select(
        "customer_key", "raw_country", "country", "mapped", "region", "country_count"
    )


def child_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each product's versions, sales lines and orders, with zeros for products that never sold."""
    products = (
        _get_product_keys(Extracts(spark, source))
        .groupBy("product_key")
        .agg(F.count("*").alias("version_count"))
    )
    aggregates = {
        "line_count": F.count("*"),
        "order_count": F.count_distinct("order_id"),
        "last_order_date": F.max("order_date"),
    }
    return with_child_aggregates(
        products, read_sales_lines(spark, source), "product_key", aggregates
    )


def _get_product_keys(extracts: Extracts) -> DataFrame:
    return (
        extracts["crm_products"]
        .select(normalize_key("prd_key").alias("product_key"))
        .dropna()
    )
