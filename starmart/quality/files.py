"""Data quality checks on raw CSV lines, before they are parsed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parsing import (
    TYPE_PATTERNS,
    matches_type_pattern,
    split_fields,
    strict_cast,
    strip_carriage_return,
)
from starmart.schema import names
from starmart.session import create_literal_df
from starmart.sources.extracts import Extracts
from starmart.sources.feeds import LAYOUTS, Layout


def audit_extract_files(spark: SparkSession, source: str) -> DataFrame:
    """Check each source file's header, line endings and field counts."""
    return audit_lines(Extracts(spark, source)["extract_lines"])


def check_type_fit(spark: SparkSession, source: str) -> DataFrame:
    """Find every raw value that is ``unparsable`` as its declared type, or ``out_of_range`` for it."""
    return find_unparseable_values(Extracts(spark, source)["extract_lines"])


def audit_lines(lines: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS) -> DataFrame:
    """Return one audit row per file for the feeds in ``layouts``. Headers are compared case-insensitively."""
    layout_rows = [
        (feed, len(layout), ",".join(names(layout)).lower())
        for feed, layout in layouts.items()
    ]
    expected_df = create_literal_df(
        lines.sparkSession, layout_rows, "feed string, width int, header string"
    )
    is_header = F.col("line_no") == 1
    is_empty = F.col("line") == ""
    field_count_diff = F.when(
        ~is_header & ~is_empty, F.size(split_fields("line")) - F.col("width")
    )
    return (
        lines.join(F.broadcast(expected_df), "feed")
        .withColumn("line", strip_carriage_return(F.col("line_text")))
        .withColumn("surplus", field_count_diff)
        .groupBy("feed", "file_name")
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if(F.col("line_text").endswith("\r")).alias("crlf_lines"),
            F.bool_or(is_header & (F.lower("line") == F.col("header"))).alias(
                "header_ok"
            ),
            F.count_if(~is_header & is_empty).alias("empty_lines"),
            F.count_if(F.col("surplus") < 0).alias("short_lines"),
            F.count_if(F.col("surplus") > 0).alias("long_lines"),
        )
    )


def find_unparseable_values(
    lines: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Find non-empty numeric and date fields that fail to cast. Lines with the wrong field count are skipped."""
    typed_fields = [
        (feed, len(layout), position, field.name, field.type)
        for feed, layout in layouts.items()
        for position, field in enumerate(layout)
        if field.type in TYPE_PATTERNS
    ]
    schema = "feed string, width int, position int, column_name string, type string"
    raw_value = F.col("raw_value")
    cast_errors = [
        F.when(
            (F.col("type") == data_type)
            & (raw_value != "")
            & strict_cast(raw_value, data_type).isNull(),
            F.when(
                matches_type_pattern(raw_value, data_type), "out_of_range"
            ).otherwise("unparsable"),
        )
        for data_type in TYPE_PATTERNS
    ]
    return (
        lines.filter("line_no != 1")
        .withColumn("fields", split_fields(strip_carriage_return(F.col("line_text"))))
        .withColumn("width", F.size("fields"))
        .join(
            F.broadcast(create_literal_df(lines.sparkSession, typed_fields, schema)),
            ["feed", "width"],
        )
        .withColumn("raw_value", F.get("fields", "position"))
        .select(
            "line_id",
            "feed",
            "column_name",
            "raw_value",
            F.coalesce(*cast_errors).alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )
