"""Transformations that build dimension members from the source extracts.

The ``build_*_members`` functions return every candidate row with its reject ``reasons`` and no surrogate
key. Loads assign keys to the valid rows, store them and quarantine the rest.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR, DateRange, calendar_columns, day_literal
from starmart.functions.text import (
    category_code,
    clean_text,
    normalize_key,
    standardize_gender,
    standardize_marital,
)
from starmart.model import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    UNKNOWN,
)
from starmart.operators.constraints import (
    REASONS,
    any_check_failed,
    build_field_checks,
    screen,
)
from starmart.operators.versions import get_latest_records
from starmart.session import create_literal_df
from starmart.sources.extracts import Extracts


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one ``full_date`` row for ``start_date`` and for each later day through ``end_date``."""
    offsets = spark.range(0, max((end_date - start_date).days, 0) + 1, numPartitions=1)
    return offsets.select(
        F.date_add(day_literal(start_date), F.col("id").cast("int")).alias("full_date")
    )


def with_calendar_attributes(dates_df: DataFrame) -> DataFrame:
    """Derive the calendar attributes for each ``full_date``."""
    return dates_df.select(
        *(column.alias(name) for name, column in calendar_columns("full_date").items())
    )


def dim_time(spark: SparkSession, calendar: DateRange = CALENDAR) -> DataFrame:
    """Build the calendar dimension."""
    return with_calendar_attributes(
        build_date_spine(spark, calendar.first, calendar.last)
    )


def build_category_members(categories: DataFrame) -> DataFrame:
    """Build one candidate row per category code. The maintenance flag stays a string regardless of its value."""
    members = categories.select(
        F.col("id").alias("category_code"),
        clean_text("cat").alias("category"),
        clean_text("subcat").alias("subcategory"),
        clean_text("maintenance").alias("maintenance_flag"),
    )
    return screen(members, build_field_checks(DIM_CATEGORY, members.columns))


def clean_customer_versions(crm_customers: DataFrame) -> DataFrame:
    """Clean and standardize every CRM customer row. ``gender`` is null when it is unknown in the CRM."""
    return crm_customers.select(
        normalize_key("cst_key").alias("customer_key"),
        clean_text("cst_firstname").alias("first_name"),
        clean_text("cst_lastname").alias("last_name"),
        standardize_gender("gender").alias("gender"),
        standardize_marital("marital_status").alias("marital_status"),
        "updated_on",
        "cst_id",
    )


def latest_customers(versions: DataFrame) -> DataFrame:
    """Return the latest version of each customer by ``updated_on``, breaking ties by arrival order (``cst_id``)."""
    return get_latest_records(
        versions.filter("customer_key IS NOT NULL"),
        ["customer_key"],
        ["updated_on", "cst_id"],
    )


def get_latest_demographics(erp_customers: DataFrame) -> DataFrame:
    """Return ``birth_date`` and ``erp_gender`` from each customer's latest ERP record."""
    records = erp_customers.select(
        normalize_key("customer_key").alias("customer_key"),
        F.col("bdate").alias("birth_date"),
        standardize_gender("gender").alias("erp_gender"),
        "erp_id",
    )
    return get_latest_records(
        records.filter("customer_key IS NOT NULL"), ["customer_key"], ["erp_id"]
    ).drop("erp_id")


def build_customer_members(
    crm_customers: DataFrame, erp_customers: DataFrame
) -> DataFrame:
    """Build one candidate row per CRM key, plus one rejected row per CRM row with a null key.

    The CRM is the system of record: it defines the set of customers and takes precedence in conflicts.
    The ERP supplies the birth date and the fallback for an unknown gender.
    """
    versions = clean_customer_versions(crm_customers)
    # Only CRM values can fail validation. Validating before the join lets Spark prune the ERP side when it is unused.
    members = (
        screen(
            latest_customers(versions),
            build_field_checks(DIM_CUSTOMER, versions.columns),
        )
        .join(get_latest_demographics(erp_customers), "customer_key", "left")
        .withColumn("gender", F.coalesce("gender", "erp_gender", F.lit(UNKNOWN)))
        .drop("erp_gender")
    )
    return _append_null_key_rows(members, versions, "customer_key")


def standardize_country(df: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Standardize the spelling of ``country`` and add ``mapped``, which is true if a synonym matched.

    An unmapped country keeps its trimmed value; a missing one becomes ``Unknown``.
    """
    synonym_lookup = F.broadcast(synonyms.selectExpr("spelling", "country AS standard"))
    return (
        df.join(synonym_lookup, normalize_key("country") == F.col("spelling"), "left")
        .withColumn(
            "country", F.coalesce("standard", clean_text("country"), F.lit(UNKNOWN))
        )
        .withColumn("mapped", F.isnotnull("standard"))
        .drop("spelling", "standard")
    )


def derive_region(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Look up the ``region`` of each standardized ``country``, defaulting to ``Unknown``."""
    region_lookup = F.broadcast(regions.selectExpr("country", "region_name AS region"))
    return df.join(region_lookup, "country", "left").fillna(UNKNOWN, ["region"])


def build_location_members(extracts: Extracts) -> DataFrame:
    """Build one candidate row per standardized country in any location record, always including ``Unknown``."""
    standardized_df = standardize_country(
        extracts["erp_locations"].select("country"), extracts["country_synonyms"]
    )
    countries = standardized_df.select("country").union(
        create_literal_df(extracts.spark, [[UNKNOWN]], "country string")
    )
    members = derive_region(countries.distinct(), extracts["country_regions"])
    return screen(members, build_field_checks(DIM_LOCATION, members.columns))


def normalize_location_records(erp_locations: DataFrame) -> DataFrame:
    """Normalize ``customer_key`` for joining and drop the location records where it is null."""
    return erp_locations.withColumn(
        "customer_key", normalize_key("customer_key")
    ).filter("customer_key IS NOT NULL")


def with_customer_location(customers: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``country`` and ``region`` from each customer's latest location record.

    The country is ``Unknown`` if there is no record or it fails the location dimension's validation.
    """
    regions = extracts["country_regions"]
    latest_df = get_latest_records(
        normalize_location_records(extracts["erp_locations"]),
        ["customer_key"],
        ["loc_id"],
    )
    locations = derive_region(
        standardize_country(latest_df, extracts["country_synonyms"]), regions
    )
    valid_df = locations.filter(
        ~any_check_failed(build_field_checks(DIM_LOCATION, locations.columns))
    ).select("customer_key", "country")
    return derive_region(
        customers.join(valid_df, "customer_key", "left").fillna(UNKNOWN, ["country"]),
        regions,
    )


def resolve_category_codes(products: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the ``source_code`` parsed from ``product_key``, its resolved ``category_code`` and an ``aliased`` flag.

    Aliases are not resolved recursively, and take precedence over a category with the same code.
    """
    alias_lookup = F.broadcast(
        aliases.selectExpr("alias_code AS source_code", "category_code AS target")
    )
    return (
        products.withColumn("source_code", category_code("product_key"))
        .join(alias_lookup, "source_code", "left")
        .withColumns(
            {
                "category_code": F.coalesce("target", "source_code"),
                "aliased": F.isnotnull("target"),
            }
        )
        .drop("target")
    )


def build_product_members(
    crm_products: DataFrame, categories: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Build one candidate row per product key from its latest version, plus rejected rows for null keys.

    ``categories`` has one row per valid ``category_code``; its other columns are added to the members.
    Versions are ranked by start date. End dates are ignored because many products have no open version.
    """
    versions = crm_products.select(
        normalize_key("prd_key").alias("product_key"),
        clean_text("prd_nm").alias("product_name"),
        clean_text("prd_line").alias("product_line"),
        "prd_start_dt",
        "prd_id",
    )
    latest_df = get_latest_records(
        versions.filter("product_key IS NOT NULL"),
        ["product_key"],
        ["prd_start_dt", "prd_id"],
    )
    category_lookup = F.broadcast(categories.withColumn("category_found", F.lit(True)))
    members = resolve_category_codes(latest_df, aliases).join(
        category_lookup, "category_code", "left"
    )
    checks = build_field_checks(DIM_PRODUCT, versions.columns) | {
        "category_unknown": F.isnull("category_found")
    }
    return _append_null_key_rows(
        screen(members, checks).drop("category_found"), versions, "product_key"
    )


def _append_null_key_rows(
    members: DataFrame, versions: DataFrame, key: str
) -> DataFrame:
    null_key_df = versions.filter(F.isnull(key)).withColumn(
        REASONS, F.lit(f"{key}_missing")
    )
    return members.unionByName(null_key_df, allowMissingColumns=True)
