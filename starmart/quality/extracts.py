"""Pre-load data quality checks of the typed extracts against the warehouse constraints.

Each check consists of a list of rules and a function that applies one rule to any DataFrame. A check
returns its violations, so valid data produces an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR, DateRange
from starmart.functions.text import clean_text, join_true_condition_names, normalize_key
from starmart.operators.constraints import any_check_failed
from starmart.operators.joins import lookup_join, union_all
from starmart.plans.sales import DATE_COLUMNS, MEASURE_COLUMNS
from starmart.sources.extracts import Extracts
from starmart.storage.scratch import materialize

UNIQUE_KEYS = (
    ("crm_customers", ("cst_id",)),
    ("crm_customers", ("cst_key",)),
    ("erp_customers", ("customer_key",)),
    ("erp_locations", ("loc_id",)),
    ("erp_locations", ("customer_key",)),
    ("crm_products", ("prd_key", "prd_start_dt")),
)

# Maps each child (table, column) to the parent (table, column) it references.
FOREIGN_KEYS = {
    ("crm_sales", "customer_key"): ("crm_customers", "cst_key"),
    ("erp_customers", "customer_key"): ("crm_customers", "cst_key"),
    ("erp_locations", "customer_key"): ("crm_customers", "cst_key"),
    ("crm_sales", "product_key"): ("crm_products", "prd_key"),
}
CALENDAR_DATE_COLUMNS = {
    "crm_sales": DATE_COLUMNS,
    "crm_products": ("prd_start_dt", "prd_end_dt"),
}

REQUIRED_COLUMNS = {
    "crm_sales": (
        "sls_ord_num",
        "customer_key",
        "product_key",
        *DATE_COLUMNS,
        *MEASURE_COLUMNS,
    ),
    "crm_customers": ("cst_key",),
    "crm_products": ("prd_key", "prd_nm", "prd_start_dt"),
    "erp_categories": ("cat", "subcat", "maintenance"),
}

# Maximum lengths of the warehouse columns that these source columns are loaded into.
MAX_LENGTHS = {
    "crm_sales": {"sls_ord_num": 20},
    "crm_customers": {"cst_key": 50, "cst_firstname": 100, "cst_lastname": 100},
    "crm_products": {"prd_key": 50, "prd_nm": 200, "prd_line": 50},
    "erp_locations": {"country": 100},
    "erp_categories": {"cat": 100, "subcat": 100, "maintenance": 3},
}

# The documented values of each coded column, in upper case.
GENDER_CODES = ("M", "F", "MALE", "FEMALE", "UNKNOWN")
ALLOWED_VALUES = {
    "crm_customers": {
        "gender": GENDER_CODES,
        "marital_status": ("S", "M", "SINGLE", "MARRIED"),
    },
    "erp_customers": {"gender": GENDER_CODES},
    "crm_products": {"prd_line": ("R", "M", "S", "T")},
    "erp_categories": {"maintenance": ("YES", "NO")},
    "country_regions": {"region_name": ("NORTH AMERICA", "EUROPE", "PACIFIC")},
}


def check_primary_key(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate and null keys in the master data extracts."""
    extracts = Extracts(spark, source)
    return union_all(
        _with_table_name(table, find_key_violations(extracts[table], key))
        for table, key in UNIQUE_KEYS
    )


def check_foreign_key(
    spark: SparkSession, source: str, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Find orphan foreign keys and dates outside the calendar range. Nulls are ignored."""
    extracts = Extracts(spark, source)
    violations = [
        (
            table,
            find_orphan_keys(extracts[table], column, extracts[parent], parent_column),
        )
        for (table, column), (parent, parent_column) in FOREIGN_KEYS.items()
    ]
    violations += [
        (table, find_out_of_range_dates(extracts[table], date_cols, calendar))
        for table, date_cols in CALENDAR_DATE_COLUMNS.items()
    ]
    return union_all(
        _with_table_name(table, df, "from_table") for table, df in violations
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """List the source rows that lack a required value, with all their missing columns."""
    extracts = Extracts(spark, source)
    return union_all(
        _with_table_name(table, find_missing_values(extracts[table], rule))
        for table, rule in REQUIRED_COLUMNS.items()
    )


def check_text_length(spark: SparkSession, source: str) -> DataFrame:
    """List the source values that are too long for their warehouse column."""
    extracts = Extracts(spark, source)
    return union_all(
        _with_table_name(table, find_overlong_values(extracts[table], rule))
        for table, rule in MAX_LENGTHS.items()
    )


def check_domain(spark: SparkSession, source: str) -> DataFrame:
    """Count the coded values that are not among their column's allowed values."""
    extracts = Extracts(spark, source)
    return union_all(
        _with_table_name(table, find_domain_violations(extracts[table], rule))
        for table, rule in ALLOWED_VALUES.items()
    )


def check_periods(spark: SparkSession, source: str) -> DataFrame:
    """Find inverted, overlapping and incorrectly open or closed validity periods in the product versions."""
    return find_period_issues(Extracts(spark, source)["crm_products"])


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per duplicate ``key`` value, plus a single row counting all records with a null key column."""
    key_parts = [
        (
            normalize_key(column)
            if _is_string_column(df, column)
            else F.col(column).cast("string")
        )
        for column in key
    ]
    key_value = F.concat(
        key_parts[0], *(F.concat(F.lit("|"), part) for part in key_parts[1:])
    )
    key_counts = df.groupBy(key_value.alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    return key_counts.filter("key_value IS NULL OR row_count > 1").select(
        F.lit(",".join(key)).alias("key_name"),
        "key_value",
        F.when(F.isnull("key_value"), "null").otherwise("duplicate").alias("problem"),
        "row_count",
    )


def find_orphan_keys(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Find normalized keys in ``column`` with no match in the parent. Both sides are aggregated before the anti join."""
    child_keys = child_df.groupBy(normalize_key(column).alias("orphan_value")).agg(
        F.count("*").alias("row_count")
    )
    parent_keys = parent_df.select(
        normalize_key(parent_column).alias("orphan_value")
    ).distinct()
    orphans = child_keys.filter("orphan_value IS NOT NULL").join(
        parent_keys, "orphan_value", "anti"
    )
    return orphans.select(F.lit(column).alias("from_column"), "*")


def find_out_of_range_dates(
    df: DataFrame, columns: Sequence[str], calendar: DateRange
) -> DataFrame:
    """Count the dates in ``columns`` that fall outside ``calendar``, by column and date."""
    out_of_range_df = df.unpivot([], list(columns), "from_column", "day").filter(
        F.isnotnull("day") & ~calendar.holds("day")
    )
    return out_of_range_df.groupBy(
        "from_column", F.col("day").cast("string").alias("orphan_value")
    ).agg(F.count("*").alias("row_count"))


def find_missing_values(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Find the rows in which a ``required`` column is null or blank."""
    null_checks = {
        column: F.isnull(
            clean_text(column) if _is_string_column(df, column) else column
        )
        for column in required
    }
    return df.filter(any_check_failed(null_checks)).select(
        _row_ref(df), join_true_condition_names(null_checks).alias("missing_columns")
    )


def find_overlong_values(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Find the values whose trimmed length, in code points, exceeds their column's limit."""
    length_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(limit).alias("max_length"),
            F.length(F.trim(column)).alias("actual_length"),
        )
        for column, limit in max_lengths.items()
    ]
    return df.select(_row_ref(df), F.inline(F.array(*length_structs))).filter(
        "actual_length > max_length"
    )


def find_domain_violations(
    df: DataFrame, domains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the normalized values outside their column's domain. Nulls and blanks are ignored."""
    codes = {column: normalize_key(column) for column in domains}
    masked_df = df.withColumns(
        {
            column: F.when(~code.isin(*domains[column]), code)
            for column, code in codes.items()
        }
    )
    invalid_df = masked_df.unpivot(
        [], list(domains), "column_name", "stray_value"
    ).filter("stray_value IS NOT NULL")
    return invalid_df.groupBy("column_name", "stray_value").agg(
        F.count("*").alias("row_count")
    )


def find_period_issues(crm_products: DataFrame) -> DataFrame:
    """Return one row per dated version and problem, ordering each product's versions by start date and ``prd_id``.

    A product may have any number of versions, even on the same day. Versions are aggregated by start date,
    the window functions run over those aggregates, and each version is then checked against its date's summary.
    """
    versions = crm_products.select(
        "prd_id",
        normalize_key("prd_key").alias("product_key"),
        "prd_start_dt",
        "prd_end_dt",
    ).dropna(subset=["product_key", "prd_start_dt"])
    record_id = F.col("prd_id")
    start = F.col("prd_start_dt")
    end = F.col("prd_end_dt")
    is_open = end.isNull()

    daily_df = versions.groupBy("product_key", "prd_start_dt").agg(
        F.max(end).alias("last_end"),
        F.count_if(is_open).alias("open"),
        F.min(F.when(is_open | (end >= start), record_id)).alias("first_to_cover_day"),
        F.max(record_id).alias("last_of_day"),
    )
    product_window = Window.partitionBy("product_key")
    preceding_window = product_window.orderBy(start).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary_df = daily_df.select(
        "product_key",
        "prd_start_dt",
        "first_to_cover_day",
        (
            (F.sum("open").over(preceding_window) > 0)
            | (F.max("last_end").over(preceding_window) >= start)
        ).alias("covered_earlier"),
        F.sum("open").over(product_window).alias("open_versions"),
        F.when(start == F.max(start).over(product_window), F.col("last_of_day")).alias(
            "last_version"
        ),
    )

    is_latest = record_id.eqNullSafe(F.col("last_version"))
    checks = {
        "inverted": end < start,
        "overlap": F.col("covered_earlier") | (F.col("first_to_cover_day") < record_id),
        "several_open": is_open & (F.col("open_versions") > 1),
        "stale_open": is_open & ~is_latest,
        "none_open": is_latest & (F.col("open_versions") == 0),
    }
    problem = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    joined_df = lookup_join(
        versions, materialize(summary_df), ["product_key", "prd_start_dt"], "inner"
    )
    return joined_df.select(*versions.columns, problem.alias("problem")).filter(
        "problem IS NOT NULL"
    )


def _is_string_column(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "string"


def _row_ref(df: DataFrame) -> Column:
    """Return the first column as ``row_ref``. In every extract, it is the identifier data owners use to look up a row."""
    return F.col(df.columns[0]).cast("string").alias("row_ref")


def _with_table_name(
    table: str, violations: DataFrame, column: str = "table_name"
) -> DataFrame:
    return violations.select(F.lit(table).alias(column), "*")
