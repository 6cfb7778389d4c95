"""Data quality checks on the sales extract for issues that the declared constraints don't cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import or_zero
from starmart.functions.text import join_true_condition_names
from starmart.operators.joins import lookup_join
from starmart.session import create_literal_df
from starmart.sources.extracts import Extracts, read_sales_lines
from starmart.storage.scratch import materialize


def check_sales_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Flag sales lines that fail row-level or order-level consistency checks."""
    return find_inconsistent_lines(read_sales_lines(spark, source))


def repeated_sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate sales lines, distinguishing duplicates within a delivery from resent lines."""
    return find_duplicate_lines(read_sales_lines(spark, source))


def profile_sales_extract(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of the raw sales extract: null count, distinct count, min, max and mode."""
    return profile_columns(Extracts(spark, source)["crm_sales"])


def find_inconsistent_lines(lines: DataFrame) -> DataFrame:
    """Return the normalized ``lines`` that fail a check, with the failed checks listed in ``problems``.

    If an order has multiple customers, all of its lines are flagged.
    """
    order_customers = lines.select("order_id", "customer_key").dropna().distinct()
    multi_customer_orders = materialize(
        order_customers.groupBy("order_id")
        .agg(F.count("*").alias("buyers"))
        .filter("buyers > 1")
    )
    failure_conditions = {
        "amount": F.col("sales_amount") != F.col("quantity") * F.col("unit_price"),
        "price": F.col("unit_price") <= 0,
        "ship_date": F.col("ship_date") < F.col("order_date"),
        "due_date": F.col("due_date") < F.col("order_date"),
        "mixed_order": F.isnotnull("buyers"),
    }
    output_columns = [
        "order_id",
        "customer_key",
        "product_key",
        "order_date",
        "quantity",
        "unit_price",
        "sales_amount",
    ]
    checked_df = lookup_join(lines, multi_customer_orders, "order_id").select(
        *output_columns, join_true_condition_names(failure_conditions).alias("problems")
    )
    return checked_df.filter("problems != ''")


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return one row per group of duplicate lines, comparing all columns except ``extracted_on``.

    Only lines with a duplicate hash are compared in full, so most of the table is shuffled as
    eight bytes per line.
    """
    compare_columns = [column for column in lines.columns if column != "extracted_on"]
    hashed_df = lines.withColumn("fingerprint", F.xxhash64(*compare_columns))
    duplicate_hashes = materialize(
        hashed_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    delivery_counts = (
        lookup_join(hashed_df, duplicate_hashes, "fingerprint", "semi")
        .groupBy(*compare_columns, "extracted_on")
        .count()
    )
    groups = delivery_counts.groupBy(*compare_columns).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("deliveries"),
        F.min("extracted_on").alias("first_extracted_on"),
        F.max("extracted_on").alias("last_extracted_on"),
        (F.sum("count") - F.min_by("count", "extracted_on")).alias("resent_copies"),
    )
    return groups.filter("copies > 1")


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile ``df`` in a single scan, returning one row per column with values cast to strings.

    The input is unpivoted into one slot column per data type, so values are compared in their
    native type rather than as strings.
    """
    slot_by_type = {
        data_type: f"slot_{index}"
        for index, data_type in enumerate(dict.fromkeys(dict(df.dtypes).values()))
    }

    def build_cell_struct(column: str, column_type: str) -> Column:
        slot_values = (
            (
                F.col(column)
                if data_type == column_type
                else F.lit(None).cast(data_type)
            ).alias(slot)
            for data_type, slot in slot_by_type.items()
        )
        return F.struct(F.lit(df.columns.index(column)).alias("ordinal"), *slot_values)

    def coalesce_as_string(prefix: str) -> Column:
        return F.coalesce(
            *(F.col(prefix + slot).cast("string") for slot in slot_by_type.values())
        )

    unpivoted_df = df.select(
        F.inline(F.array(*(build_cell_struct(*column) for column in df.dtypes)))
    )
    is_not_null = coalesce_as_string("").isNotNull()
    value = F.when(is_not_null, F.struct(*slot_by_type.values()))
    frequency = F.col("count")
    stats_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("ordinal")
        .agg(
            F.sum(frequency).alias("rows"),
            F.sum(F.when(~is_not_null, frequency)).alias("nulls"),
            F.count_if(is_not_null).alias("distinct"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            F.min(
                F.when(
                    is_not_null,
                    F.struct((-frequency).alias("rarity"), *slot_by_type.values()),
                )
            ).alias("top"),
        )
    )
    column_names_df = create_literal_df(
        df.sparkSession, list(enumerate(df.columns)), "ordinal int, column_name string"
    )
    return column_names_df.join(stats_df, "ordinal", "left").select(
        "column_name",
        or_zero("rows").alias("row_count"),
        or_zero("nulls").alias("null_count"),
        or_zero("distinct").alias("distinct_count"),
        coalesce_as_string("least.").alias("min_value"),
        coalesce_as_string("greatest.").alias("max_value"),
        coalesce_as_string("top.").alias("top_value"),
        or_zero(-F.col("top.rarity")).alias("top_count"),
    )
