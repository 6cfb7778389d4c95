"""Cost histories by product key, for use without the product dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR, DateRange, month_index
from starmart.loads.merges import DEFAULT_SINCE
from starmart.loads.quarantine import COST_VERSION_FIELDS, quarantine_table
from starmart.model import MARTS, STAGING
from starmart.operators.constraints import (
    get_valid_rows,
    raise_if_rejected,
    get_rejected_rows,
    screen,
)
from starmart.operators.joins import lookup_join
from starmart.operators.sizes import get_shuffle_partitions
from starmart.operators.upsert import label_changes
from starmart.operators.versions import get_latest_records
from starmart.plans.costs import (
    apply_corrections,
    build_cost_periods,
    extract_cost_versions,
    get_valid_versions,
    build_version_checks,
    with_period_ids,
)
from starmart.schema import MONEY_TYPE, Field, Table
from starmart.sources.extracts import Extracts, arrived_since_condition
from starmart.storage.scratch import materialize
from starmart.storage.store import Store

# Each period keeps its source record ID to distinguish a correction from the record it supersedes.
COST_HISTORY = Table(
    STAGING, "cost_history", (*COST_VERSION_FIELDS, Field("is_current", "boolean"))
)

SOURCE_PERIODS = Table(
    STAGING,
    "source_cost_periods",
    (
        Field("product_key", required=True),
        Field("start_date_id", "int", required=True),
        Field("end_date_id", "int"),
        Field("cost", MONEY_TYPE),
        Field("is_current", "boolean", required=True, default=False),
    ),
)
REJECTED_SOURCE_PERIODS = quarantine_table("source_cost_periods", *COST_VERSION_FIELDS)

MONTHLY_COSTS = Table(
    MARTS,
    "monthly_cost_snapshot",
    (
        Field("product_key"),
        Field("month_end", "date"),
        Field("cost", MONEY_TYPE),
        Field("cost_start_date", "date"),
        Field("cost_change", "decimal(19,2)"),
    ),
)


def merge_cost_history(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    since: date = DEFAULT_SINCE,
    calendar: DateRange = CALENDAR,
) -> DataFrame:
    """Merge the cost versions that arrived on or after ``since`` and return each period with its merge action.

    If ``root`` has no history table yet, it is first initialized from the earlier rows.
    """
    store = Store(spark, root)
    products_df = Extracts(spark, source)["crm_products"]
    if not store.has(COST_HISTORY):
        store.replace(
            COST_HISTORY,
            build_cost_periods(
                get_valid_versions(
                    products_df.filter(~arrived_since_condition(since)), calendar
                )
            ),
        )
    existing_df = store.read(COST_HISTORY)
    with store.transaction() as transaction:
        new_versions_df = get_valid_versions(
            products_df.filter(arrived_since_condition(since)), calendar
        )
        transaction.replace(COST_HISTORY, merge_periods(existing_df, new_versions_df))
        raise_if_rejected(
            validate_periods(transaction.read(COST_HISTORY)), COST_HISTORY
        )
    changes_df = label_changes(
        existing_df,
        store.read(COST_HISTORY),
        ["product_key", "start_date"],
        ["cost", "end_date"],
    )
    return changes_df.select(
        "product_key", "start_date", "end_date", "cost", "is_current", "action"
    )


def conform_source_periods(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    calendar: DateRange = CALENDAR,
) -> DataFrame:
    """Store the cost history with the source's end dates, even if periods are inverted or overlapping.

    A period is current if its end date is null, so a product may have zero or multiple current periods.
    """
    has_invalid_end = F.isnotnull("end_date") & ~calendar.holds("end_date")
    versions_df = extract_cost_versions(Extracts(spark, source)["crm_products"])
    validated_df = screen(
        versions_df,
        build_version_checks(calendar) | {"end_date_invalid": has_invalid_end},
    )
    periods_df = with_period_ids(
        apply_corrections(get_valid_rows(validated_df))
    ).withColumn("is_current", F.isnull("end_date"))
    store = Store(spark, root)
    with store.transaction() as transaction:
        transaction.replace(SOURCE_PERIODS, periods_df)
        transaction.replace(REJECTED_SOURCE_PERIODS, get_rejected_rows(validated_df))
    return store.read(SOURCE_PERIODS)


def monthly_cost_snapshot(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    calendar: DateRange = CALENDAR,
) -> DataFrame:
    """Store each product's cost at every month end, from its first version to the end of the calendar."""
    versions_df = get_valid_versions(Extracts(spark, source)["crm_products"], calendar)
    return Store(spark, root).replace(
        MONTHLY_COSTS, build_month_end_costs(versions_df, calendar.last)
    )


def merge_periods(history_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Merge new cost versions into ``history_df``, closing, splitting or correcting its periods.

    Only the products in ``versions_df`` are rebuilt.
    """
    changed_keys_df = materialize(versions_df.select("product_key").distinct())
    affected_df = lookup_join(
        history_df, changed_keys_df, "product_key", "semi"
    ).unionByName(versions_df, allowMissingColumns=True)
    return lookup_join(history_df, changed_keys_df, "product_key", "anti").unionByName(
        build_cost_periods(affected_df)
    )


def validate_periods(history_df: DataFrame) -> DataFrame:
    """Add ``reasons`` to a repaired history, checking that periods are contiguous and only the last is current."""
    next_start = F.lead("start_date").over(
        Window.partitionBy("product_key").orderBy("start_date")
    )
    checks = {
        "gap_or_overlap": ~F.date_add("end_date", 1).eqNullSafe(F.col("next_start")),
        "wrong_current_flag": F.col("is_current") != F.isnull("next_start"),
    }
    return screen(history_df.withColumn("next_start", next_start), checks).drop(
        "next_start"
    )


def build_month_end_costs(versions_df: DataFrame, end_date: date) -> DataFrame:
    """Return each product's month-end cost and month-over-month change, through the month of ``end_date``.

    Changes are computed on the small set of versions. Months are forward-filled last, without a shuffle.
    """
    with_month_df = versions_df.drop("end_date").withColumn(
        "month", month_index("start_date")
    )
    month_end_df = get_latest_records(
        with_month_df, ["product_key", "month"], ["start_date", "prd_id"]
    )
    # Each version explodes into dozens of rows. A fixed partition count stops AQE from coalescing by input size.
    month_end_df = month_end_df.repartition(
        get_shuffle_partitions(month_end_df), "product_key"
    )
    product_window = Window.partitionBy("product_key").orderBy("month")
    next_month = F.lead("month", default=end_date.year * 12 + end_date.month + 1).over(
        product_window
    )
    periods_df = month_end_df.withColumns(
        {
            "months": next_month - F.col("month"),
            "previous": F.lag("cost").over(product_window),
        }
    )
    prev_month_cost = F.when(F.col("offset") == 0, F.col("previous")).otherwise(
        F.col("cost")
    )
    return periods_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("months") - 1))
    ).select(
        "product_key",
        F.last_day(F.add_months("start_date", "offset")).alias("month_end"),
        "cost",
        F.col("start_date").alias("cost_start_date"),
        (F.col("cost") - prev_month_cost).alias("cost_change"),
    )
