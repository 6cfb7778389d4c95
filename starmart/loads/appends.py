"""Append sales deliveries exactly once.

Duplicate sales lines are valid, so a redelivery can't be detected by comparing rows. Instead, each
day of a typed delivery and each file is recorded with its size, in the same commit as its lines. A
resubmitted day or file is skipped if its size matches and raises an error otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR, DateRange
from starmart.functions.measures import gross_margin, money_or_zero, or_zero
from starmart.functions.text import clean_text, join_true_condition_names
from starmart.loads.provenance import register_source, mark_diverged_from_extract
from starmart.loads.quarantine import MALFORMED_SALES, REJECTED_SALES
from starmart.loads.tables import Load, OnViolation, get_sales_lookups, write_sales
from starmart.model import CONTROL, FACT_SALES, LOADED_DAYS, LOADED_FILES, STAGING
from starmart.operators.constraints import REASONS, any_check_failed, build_field_checks
from starmart.operators.joins import lookup_join, union_all
from starmart.plans.sales import DATE_COLUMNS, SalesLookups
from starmart.schema import MONEY_TYPE, Field, Table
from starmart.session import run_concurrently, create_literal_df
from starmart.sources.extracts import Extracts, arrived_since_condition
from starmart.sources.feeds import LAYOUTS, land_captured_feed, parse_lines
from starmart.sources.lines import list_deliveries, read_lines, to_spark_path
from starmart.storage.compaction import compact
from starmart.storage.drills import is_drill, stopping
from starmart.storage.files import Folder
from starmart.storage.scratch import materialize
from starmart.storage.store import Manifest, Store, Transaction

DEFAULT_BATCH_STARTS = (date(2024, 1, 1), date(2025, 1, 1))
LATEST_BATCH = "sales/latest_batch"

STRICT_SALES = Table(
    STAGING,
    "strict_sales",
    (
        Field("sls_ord_num", required=True, max_length=20),
        Field("customer_key", required=True, max_length=50),
        Field("product_key", required=True, max_length=50),
        *(Field(date_col, "date", required=True) for date_col in DATE_COLUMNS),
        Field("quantity", "int", required=True),
        Field("sales_amount", MONEY_TYPE, required=True),
        Field("unit_price", MONEY_TYPE, required=True),
        Field("extracted_on", "date"),
    ),
)
DELIVERY_STATUSES = Table(
    CONTROL,
    "delivery_verdicts",
    (
        Field("extracted_on", "date"),
        Field("source_lines", "bigint"),
        Field("violating_lines", "bigint"),
        Field("status"),
        Field("broken_rules"),
    ),
)


def append_sales_batches(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    starts: Sequence[date] = DEFAULT_BATCH_STARTS,
    delivery: str | None = None,
    drill: bool | None = None,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Append the sales extract in batches and return a per-batch reconciliation of the stored data.

    Each arrival date in ``starts`` begins a new batch. Lines are tracked by arrival date and
    ``delivery`` name, which defaults to the source folder, so a later run loads only new dates. With
    ``drill``, a failure is injected during the last batch and the run restarts, resubmitting every
    batch.
    """
    ctx = Load.open(spark, source, root, on_violation=on_violation)
    delivery = delivery or ctx.extracts.uri
    lookups = get_sales_lookups(ctx)
    if is_drill(drill, root):
        last_batch = str(len(set(starts)) + 1)
        with stopping(
            ctx.store, lambda changes: changes.marks.get(LATEST_BATCH) == last_batch
        ) as failing_store:
            append_batches(replace(ctx, store=failing_store), lookups, starts, delivery)
    return _summarize_batches(
        ctx.store, append_batches(ctx, lookups, starts, delivery), starts
    )


def append_batches(
    ctx: Load, lookups: SalesLookups, starts: Sequence[date], delivery: str
) -> DataFrame:
    """Append the extract's days that aren't loaded yet, one commit per batch. Return line counts for all its days."""
    sales_df = ctx.extracts["crm_sales"]
    batch_no = _batch_number(starts)
    daily_counts_df = materialize(sales_df.groupBy("extracted_on").count()).withColumn(
        "delivery", F.lit(delivery)
    )
    comparison_df = daily_counts_df.join(
        ctx.store.read_or_empty(LOADED_DAYS), ["delivery", "extracted_on"], "left"
    )
    pending_days = (
        comparison_df.filter("count IS DISTINCT FROM source_lines")
        .withColumn("batch_no", batch_no)
        .collect()
    )
    if any(day.extracted_on is None for day in pending_days):
        raise ValueError(f"{delivery} has lines without a day of arrival")
    if changed_dates := sorted(
        str(day.extracted_on) for day in pending_days if day.source_lines is not None
    ):
        raise ValueError(
            f"{delivery} has other lines than were loaded for {', '.join(changed_dates)}"
        )

    for batch_id in sorted({day.batch_no for day in pending_days}):
        date_literals = ", ".join(
            f"DATE '{day.extracted_on}'"
            for day in pending_days
            if day.batch_no == batch_id
        )
        with ctx.store.transaction() as transaction:
            stage_delivery(
                ctx,
                transaction,
                lookups.screen(sales_df.filter(f"extracted_on IN ({date_literals})")),
                delivery,
            )
            transaction.mark(LATEST_BATCH, str(batch_id))
    if not ctx.store.has(FACT_SALES):
        ctx.store.commit(Manifest({FACT_SALES.path: [], REJECTED_SALES.path: []}))
    compact(ctx.store, LOADED_DAYS)
    return daily_counts_df


def stage_delivery(
    ctx: Load, transaction: Transaction, validated_df: DataFrame, delivery: str
) -> None:
    """Write the validated lines for complete days of a ``delivery`` and record those days as loaded."""
    is_valid = F.col(REASONS) == ""
    daily_stats_df = validated_df.groupBy("extracted_on").agg(
        F.lit(delivery).alias("delivery"),
        F.count("*").alias("source_lines"),
        F.count_if(is_valid).alias("loaded_lines"),
        F.count_if(~is_valid).alias("rejected_lines"),
        F.sum(F.when(is_valid, F.col("sales_amount"))).alias("sales_amount"),
        F.min(F.when(is_valid, F.col("order_date"))).alias("first_order_date"),
        F.max(F.when(is_valid, F.col("order_date"))).alias("last_order_date"),
    )
    register_source(transaction, delivery, "appending batches")
    mark_diverged_from_extract(transaction, "the lines loaded from appended deliveries")
    run_concurrently(
        ctx.spark,
        lambda: write_sales(ctx, transaction, validated_df),
        lambda: transaction.append(LOADED_DAYS, daily_stats_df),
    )


def load_sales_files(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    folder: str | None = None,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Load the sales CSV files in ``folder`` into the fact table and return a per-file reconciliation.

    Files are identified by their path relative to ``folder``. If no folder is given, the files
    captured in the extracts are landed and loaded.
    """
    ctx = Load.open(spark, source, root, on_violation=on_violation)
    append_files(ctx, folder or land_captured_feed(ctx.extracts, "sales"))
    return ctx.store.read_or_empty(LOADED_FILES).drop("file_bytes")


def append_files(ctx: Load, folder: str) -> None:
    """Append the new sales files in ``folder`` without opening those already loaded."""
    parts_df = materialize(list_deliveries(ctx.spark, folder))
    loaded_files_df = ctx.store.read_or_empty(LOADED_FILES).selectExpr(
        "file_name", "file_bytes AS loaded_bytes"
    )
    source_files_df = parts_df.groupBy("file_name").agg(
        F.sum("file_bytes").alias("file_bytes")
    )
    if (
        changed_file := source_files_df.join(loaded_files_df, "file_name")
        .filter("file_bytes != loaded_bytes")
        .first()
    ):
        raise ValueError(
            f"{changed_file.file_name} had {changed_file.loaded_bytes} bytes when it was loaded, and has changed"
        )
    # Spark's reader needs its paths on the driver, so collect the paths of the new files.
    paths = [
        to_spark_path(part.uri)
        for part in parts_df.join(loaded_files_df, "file_name", "anti")
        .select("uri")
        .collect()
    ]
    if not paths:
        return

    new_files_df = source_files_df.join(loaded_files_df, "file_name", "anti")
    parsed_df = parse_lines(
        read_lines(ctx.spark.read, paths, Folder(ctx.spark, folder).uri),
        LAYOUTS["sales"],
    )
    lookups, lines_df = run_concurrently(
        ctx.spark, lambda: get_sales_lookups(ctx), lambda: materialize(parsed_df)
    )
    malformed_df = lines_df.filter("malformed_line IS NOT NULL").withColumn(
        REASONS, F.lit("malformed")
    )
    ctx.admit(malformed_df, FACT_SALES)
    with ctx.store.transaction() as transaction:
        validated_df = lookups.screen(lines_df.filter("malformed_line IS NULL"))
        run_concurrently(
            ctx.spark,
            lambda: write_sales(ctx, transaction, validated_df),
            lambda: transaction.append(MALFORMED_SALES, malformed_df),
            lambda: transaction.append(
                LOADED_FILES,
                _summarize_files(union_all([validated_df, malformed_df, new_files_df])),
            ),
        )
        mark_diverged_from_extract(transaction, "the lines loaded from CSV files")
    compact(ctx.store, LOADED_FILES)


def insert_sales_strict(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    calendar: DateRange = CALENDAR,
) -> DataFrame:
    """Stage each daily delivery atomically: a single invalid line rejects the entire day.

    A rejected delivery's failed checks are stored with its status, and it can be resubmitted once
    fixed. Deliveries that are already stored are skipped.
    """
    store = Store(spark, root)
    insert_deliveries(store, Extracts(spark, source)["crm_sales"], calendar)
    aggregations = [
        F.count("*").alias("stored_lines"),
        F.sum("sales_amount").alias("stored_amount"),
    ]
    stored_totals_df = (
        store.read(STRICT_SALES).groupBy("extracted_on").agg(*aggregations)
    )
    return (
        store.read(DELIVERY_STATUSES)
        .drop("broken_rules")
        .join(stored_totals_df, "extracted_on", "left")
        .withColumns(
            {
                "stored_lines": or_zero("stored_lines"),
                "stored_amount": money_or_zero("stored_amount"),
            }
        )
    )


def insert_deliveries(
    store: Store, sales_df: DataFrame, calendar: DateRange = CALENDAR
) -> None:
    """Validate each new delivery in ``sales_df``, then append the valid ones with their keys trimmed."""
    previous_statuses_df = store.read_or_empty(DELIVERY_STATUSES)
    trimmed_keys = {
        field.name: clean_text(field.name)
        for field in STRICT_SALES.fields
        if field.type == "string"
    }
    pending_df = lookup_join(
        sales_df.withColumns(trimmed_keys),
        _get_inserted_days(previous_statuses_df),
        "extracted_on",
        "anti",
    )

    checks = build_field_checks(STRICT_SALES, STRICT_SALES.columns)
    checks |= {
        f"{date_col}_outside_calendar": F.isnotnull(date_col)
        & ~calendar.holds(date_col)
        for date_col in DATE_COLUMNS
    }
    statuses_df = materialize(
        pending_df.groupBy("extracted_on")
        .agg(
            F.count("*").alias("source_lines"),
            F.count_if(any_check_failed(checks)).alias("violating_lines"),
            join_true_condition_names(
                {name: F.bool_or(failed) for name, failed in checks.items()}
            ).alias("broken_rules"),
        )
        .withColumn(
            "status",
            F.when(F.col("violating_lines") == 0, "inserted").otherwise("refused"),
        )
    )
    with store.transaction() as transaction:
        transaction.append(
            STRICT_SALES,
            lookup_join(
                pending_df, _get_inserted_days(statuses_df), "extracted_on", "semi"
            ),
        )
        transaction.replace(
            DELIVERY_STATUSES,
            previous_statuses_df.join(statuses_df, "extracted_on", "anti").unionByName(
                statuses_df
            ),
        )


def _get_inserted_days(statuses_df: DataFrame) -> DataFrame:
    return statuses_df.filter("status = 'inserted'").select("extracted_on")


def _batch_number(starts: Sequence[date]) -> Column:
    return sum(
        (arrived_since_condition(start).cast("int") for start in set(starts)), F.lit(1)
    )


def _summarize_batches(
    store: Store, daily_counts_df: DataFrame, starts: Sequence[date]
) -> DataFrame:
    """Aggregate daily source counts and load stats by batch. Placeholder rows keep empty batches in the result."""
    daily_stats_df = daily_counts_df.join(
        store.read_or_empty(LOADED_DAYS), ["delivery", "extracted_on"], "left"
    )
    batch_numbers_df = create_literal_df(
        store.spark,
        [[index + 1] for index in range(len(set(starts)) + 1)],
        "batch_no int",
    )
    return (
        union_all(
            [
                daily_stats_df.withColumn("batch_no", _batch_number(starts)),
                batch_numbers_df,
            ]
        )
        .groupBy("batch_no")
        .agg(
            or_zero(F.sum("count")).alias("source_lines"),
            or_zero(F.sum("loaded_lines")).alias("loaded_lines"),
            or_zero(F.sum("rejected_lines")).alias("rejected_lines"),
            money_or_zero(F.sum("sales_amount")).alias("sales_amount"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )
    )


def _summarize_files(lines_df: DataFrame) -> DataFrame:
    """Aggregate validated lines by file. Rows with null ``reasons`` are file metadata, so empty files still appear."""

    def sum_loaded(amount: Column) -> Column:
        return money_or_zero(F.sum(F.when(is_valid, amount)))

    is_valid = F.col(REASONS) == ""
    return lines_df.groupBy("file_name").agg(
        F.count(REASONS).alias("data_lines"),
        F.count("malformed_line").alias("malformed_lines"),
        F.count_if(~is_valid & F.isnull("malformed_line")).alias("rejected_lines"),
        F.count_if(is_valid).alias("loaded_lines"),
        sum_loaded(F.col("sales_amount")).alias("sales_amount"),
        sum_loaded(gross_margin()).alias("gross_margin"),
        F.max("file_bytes").alias("file_bytes"),
    )
