"""CSV feeds: layouts, writing files to a landing folder, and strict parsing.

Fields are mapped by position, regardless of the header. Every comma is a delimiter and quotes are
literal characters. A line with the wrong number of fields, or a value that can't be cast to its
declared type, is preserved in ``malformed_line`` with all its fields set to null.

Each job reads the files in ``folder``. If none is given, it first lands the raw files captured in
the extracts in ``source``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.parsing import split_fields, strict_cast
from starmart.operators.joins import union_all
from starmart.schema import Field, names
from starmart.session import run_concurrently
from starmart.sources.extracts import EXTRACTED_ON, SCHEMAS, Extracts
from starmart.sources.lines import read_lines
from starmart.storage.files import Folder
from starmart.storage.scratch import new_scratch_path

Layout = tuple[Field, ...]

# Each feed has the schema of its typed extract, without the extracted_on column.
FEED_EXTRACTS = {
    "products": "crm_products",
    "categories": "erp_categories",
    "customers": "crm_customers",
    "demographics": "erp_customers",
    "locations": "erp_locations",
    "sales": "crm_sales",
}
LAYOUTS: dict[str, Layout] = {
    feed: tuple(field for field in SCHEMAS[extract] if field != EXTRACTED_ON)
    for feed, extract in FEED_EXTRACTS.items()
}
ERP_RENAMES = {
    "demographics": {"erp_id": "record_id", "bdate": "birth_date"},
    "locations": {"loc_id": "record_id"},
}

LINES_PER_PART = 500_000


def read_product_files(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Read the delivered product files, keeping malformed lines."""
    return _read_feed(spark, source, folder, "products")


def read_category_files(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Read the delivered category files, keeping malformed lines."""
    return _read_feed(spark, source, folder, "categories")


def read_customer_files(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Read the delivered CRM customer files, keeping malformed lines."""
    return _read_feed(spark, source, folder, "customers")


def read_sales_files(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Read the delivered sales files, keeping malformed lines."""
    return _read_feed(spark, source, folder, "sales")


def read_erp_files(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    layouts: Mapping[str, Layout] = LAYOUTS,
    renames: Mapping[str, Mapping[str, str]] = ERP_RENAMES,
) -> DataFrame:
    """Read each ERP feed from its own subfolder and union them under common column names.

    Every feed in ``renames`` is parsed with its entry in ``layouts``. Columns missing from a feed are null.
    """

    def read_erp_feed(feed: str) -> DataFrame:
        path = (
            f"{folder}/{feed}"
            if folder
            else land_captured_feed(Extracts(spark, source), feed)
        )
        return read_extract(spark, path, layouts[feed], renames[feed]).withColumn(
            "feed", F.lit(feed)
        )

    combined_df = union_all(
        run_concurrently(spark, *(partial(read_erp_feed, feed) for feed in renames))
    )
    data_columns = [
        column
        for column in combined_df.columns
        if column not in ("feed", "file_name", "malformed_line")
    ]
    return combined_df.select("feed", *data_columns, "malformed_line")


def read_extract(
    spark: SparkSession,
    path: str,
    layout: Layout,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the CSV files at ``path`` into a relative ``file_name``, the ``layout`` fields and ``malformed_line``."""
    lines = read_lines(spark.read, path, Folder(spark, path).uri)
    return parse_lines(lines, layout).withColumnsRenamed(dict(rename or {}))


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each ``line`` into the typed fields of ``layout``. Empty fields become null; strings aren't trimmed."""
    raw_values = [F.get("_fields", index) for index in range(len(layout))]
    typed_df = lines.withColumn("_fields", split_fields("line")).withColumns(
        {
            field.name: strict_cast(raw_value, field.type)
            for field, raw_value in zip(layout, raw_values)
        }
    )
    well_formed_condition = F.size("_fields") == len(layout)
    for field, raw_value in zip(layout, raw_values):
        if field.type != "string":
            well_formed_condition &= F.isnotnull(field.name) | (raw_value == "")
    is_well_formed = F.col("_sound")
    return typed_df.withColumn("_sound", well_formed_condition).select(
        "file_name",
        *(F.when(is_well_formed, F.col(name)).alias(name) for name in names(layout)),
        F.when(~is_well_formed, F.col("line")).alias("malformed_line"),
    )


def land_feed(
    extract_lines: DataFrame,
    feed: str,
    folder: str,
    lines_per_part: int = LINES_PER_PART,
) -> str:
    """Write the captured lines of ``feed`` as CSV files to a new ``folder``, and return its path.

    Each delivered file becomes the partition directory ``file_name=<name>``. It is split into parts
    that each repeat the header, so large files are written by multiple tasks.
    """
    lines = extract_lines.filter(F.col("feed") == feed).select(
        "file_name",
        F.floor(F.col("line_no") / lines_per_part).alias("part"),
        F.nullif("line_no", F.lit(1)).alias("position"),
        "line_text",
    )
    header_text = F.max(F.when(F.isnull("position"), F.col("line_text")))
    headers_df = (
        lines.groupBy("file_name", "part")
        .agg(header_text.alias("line_text"))
        .withColumn(
            "line_text",
            F.coalesce(
                F.max("line_text").over(Window.partitionBy("file_name")), F.lit("")
            ),
        )
    )
    (
        lines.filter("position IS NOT NULL")
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", F.asc_nulls_first("position"))
        .drop("position")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_name", "part")
        .text(folder, lineSep="\n")
    )
    return folder


def land_captured_feed(extracts: Extracts, feed: str) -> str:
    """Write the files of ``feed`` captured in ``extracts`` to a scratch folder, and return its path."""
    return land_feed(
        extracts["extract_lines"], feed, new_scratch_path(extracts.spark, feed)
    )


def _read_feed(
    spark: SparkSession, source: str, folder: str | None, feed: str
) -> DataFrame:
    return read_extract(
        spark,
        folder or land_captured_feed(Extracts(spark, source), feed),
        LAYOUTS[feed],
    ).drop("file_name")
