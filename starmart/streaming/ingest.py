"""Streaming ingestion of sales and customers.

Each job processes new files in ``landing``, or replays the extract in ``source`` if no landing folder
is given. With ``drill`` enabled (the default for a dry run), the job stops once partway through and
restarts to test recovery.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.measures import money_sum
from starmart.loads.provenance import (
    register_source,
    mark_diverged_from_extract,
    get_fact_generation,
)
from starmart.loads.quarantine import REJECTED_SALES
from starmart.loads.tables import Load, OnViolation, get_sales_lookups, write_sales
from starmart.model import FACT_SALES, QUARANTINE, STAGING, UNKNOWN
from starmart.operators.joins import prefilter_by_keys, build_pushdown_filter, union_all
from starmart.operators.ordering import number_rows
from starmart.plans.dimensions import clean_customer_versions, latest_customers
from starmart.plans.marts import DATE_ROLES, StoredMart
from starmart.plans.sales import MEASURE_COLUMNS
from starmart.schema import Field, Table
from starmart.session import run_concurrently
from starmart.sources.extracts import Extracts
from starmart.sources.feeds import LAYOUTS, land_feed, parse_lines
from starmart.sources.lines import read_lines
from starmart.storage.drills import is_drill
from starmart.storage.files import Folder
from starmart.storage.scratch import materialize
from starmart.storage.store import ConcurrentModificationError, Store, Transaction
from starmart.streaming.runner import LandingZone, Stream, read_extract_stream

STAGED_SALES = Table(STAGING, "sales_lines", (Field("file_name"), *LAYOUTS["sales"]))
MALFORMED_SALES = Table(
    QUARANTINE, "unstaged_sales_lines", (Field("file_name"), Field("malformed_line"))
)

_CUSTOMER_VERSION_FIELDS = (
    Field("first_name"),
    Field("last_name"),
    Field("gender"),
    Field("marital_status"),
    Field("updated_on", "date"),
    Field("cst_id", "bigint"),
)
# Append-only: each customer's latest row is the current version, and compaction drops the older ones.
CUSTOMER_CHANGES = Table(
    STAGING,
    "current_customers",
    (
        Field("customer_id", "int", required=True),
        Field("customer_key", required=True),
        *_CUSTOMER_VERSION_FIELDS,
    ),
    sort_by=("customer_key",),
    bloom_filters=("customer_key",),
)
NULL_KEY_CUSTOMERS = Table(QUARANTINE, "keyless_customers", _CUSTOMER_VERSION_FIELDS)

_CUSTOMER_COUNT_KEY = "current_customers/count"


def stream_load_sales(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    landing: str | None = None,
    drill: bool | None = None,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Stream sales into the fact table using the same rules as the batch load, and return the stored table."""
    context = Load.open(spark, source, root, on_violation=on_violation)
    sales_df = read_extract_stream(
        context.extracts, "crm_sales", context.store, landing
    )
    build_sales_stream(
        context, sales_df, _get_source_name(context.extracts, landing)
    ).catch_up(context.store, is_drill(drill, root))
    keys = ("order_id", "customer_key", "product_key", "country", *DATE_ROLES)
    fact_df = context.store.read_or_empty(FACT_SALES)
    return StoredMart(context.store).describe(
        fact_df, *keys, *MEASURE_COLUMNS, "unit_cost", "days_to_ship", "days_to_due"
    )


def stream_sales_files(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    landing: str | None = None,
    drill: bool | None = None,
) -> DataFrame:
    """Stage each incoming sales CSV file exactly once, and return monthly totals for staged and malformed lines."""
    store = Store(spark, root)
    if landing:
        landing_zone = LandingZone(landing)
        base_uri = Folder(spark, landing).uri
    else:
        landing_zone = LandingZone.replay(
            store, Extracts(spark, source), "extract_lines", _land_sales_files
        )
        base_uri = ""
    lines_df = parse_lines(
        read_lines(landing_zone.reader(spark), landing_zone.folder, base_uri),
        LAYOUTS["sales"],
    )
    stream = Stream(
        "sales_files",
        lines_df,
        stage_lines,
        appended=dict.fromkeys([STAGED_SALES, MALFORMED_SALES]),
    )
    stream.catch_up(store, is_drill(drill, root))

    tables = {"staged": STAGED_SALES, "malformed": MALFORMED_SALES}
    stored_df = union_all(
        store.read_or_empty(table).withColumn("status", F.lit(status))
        for status, table in tables.items()
    )
    return stored_df.groupBy(
        "status", month_start("order_date").alias("order_month")
    ).agg(
        F.count("*").alias("line_count"),
        money_sum("sales_amount").alias("sales_amount"),
    )


def stream_upsert_customers(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    landing: str | None = None,
    drill: bool | None = None,
) -> DataFrame:
    """Upsert CRM changes into a customer table, handling late, duplicate and out-of-order records."""
    store = Store(spark, root)
    versions = clean_customer_versions(
        read_extract_stream(Extracts(spark, source), "crm_customers", store, landing)
    )
    appended_tables = {CUSTOMER_CHANGES: latest_customers, NULL_KEY_CUSTOMERS: None}
    stream = Stream(
        "customers",
        versions.fillna(UNKNOWN, ["gender"]),
        merge_customer_versions,
        appended=appended_tables,
    )
    stream.catch_up(store, is_drill(drill, root))
    return current_customers(store)


def current_customers(store: Store) -> DataFrame:
    """Return the latest version of each streamed customer."""
    return latest_customers(store.read_or_empty(CUSTOMER_CHANGES)).select(
        *CUSTOMER_CHANGES.columns
    )


def build_sales_stream(context: Load, sales_df: DataFrame, source_name: str) -> Stream:
    """Build a stream that appends ``sales_df`` to the fact table, using a snapshot of the current dimensions.

    Progress is tied to the fact table's generation, so the stream starts from the beginning after a rebuild.
    """
    with context.store.transaction() as registration_txn:
        register_source(registration_txn, source_name, "a stream")
    lookups = get_sales_lookups(context)
    generation = get_fact_generation(context.store)

    def append_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        if get_fact_generation(transaction.store) != generation:
            raise ConcurrentModificationError(
                "the warehouse was rebuilt while the stream ran; start it again"
            )
        mark_diverged_from_extract(transaction, "the lines loaded from a stream")
        write_sales(context, transaction, lookups.screen(batch_df))

    return Stream(
        f"sales{generation}",
        sales_df,
        append_batch,
        appended=dict.fromkeys([FACT_SALES, REJECTED_SALES]),
    )


def stage_lines(transaction: Transaction, lines: DataFrame) -> None:
    """Append parsed ``lines`` to the staging table and quarantine the malformed ones."""
    parsed_df = materialize(lines)
    transaction.append(STAGED_SALES, parsed_df.filter("malformed_line IS NULL"))
    transaction.append(MALFORMED_SALES, parsed_df.filter("malformed_line IS NOT NULL"))


def merge_customer_versions(transaction: Transaction, versions: DataFrame) -> None:
    """Append the ``versions`` that are newer than the stored ones, and assign surrogate keys to new customers.

    Only the keys in this batch are read, and no existing files are rewritten.
    """
    version_order = F.struct("updated_on", "cst_id")

    def merge() -> None:
        incoming_df = materialize(latest_customers(versions))
        stored_df = transaction.read(CUSTOMER_CHANGES)
        candidates_df = prefilter_by_keys(
            stored_df.filter(build_pushdown_filter(incoming_df, "customer_key")),
            incoming_df.select("customer_key"),
        )
        latest_stored_df = candidates_df.groupBy("customer_key", "customer_id").agg(
            F.max(version_order).alias("held")
        )
        changes_df = materialize(
            incoming_df.join(latest_stored_df, "customer_key", "left").filter(
                F.isnull("held") | (version_order > F.col("held"))
            )
        )
        max_customer_id = int(
            transaction.base.marks.get(_CUSTOMER_COUNT_KEY)
            or stored_df.agg(F.max("customer_id")).first()[0]
            or 0
        )
        unmatched_df = changes_df.filter("customer_id IS NULL")
        new_customers_df = number_rows(
            unmatched_df, ["customer_key"], "customer_id", start=max_customer_id + 1
        )
        transaction.append(
            CUSTOMER_CHANGES,
            changes_df.filter("customer_id IS NOT NULL").unionByName(new_customers_df),
        )
        transaction.mark(
            _CUSTOMER_COUNT_KEY, str(max_customer_id + unmatched_df.count())
        )

    quarantine_null_keys = partial(
        transaction.append, NULL_KEY_CUSTOMERS, versions.filter("customer_key IS NULL")
    )
    run_concurrently(versions.sparkSession, merge, quarantine_null_keys)


def _get_source_name(extracts: Extracts, landing: str | None) -> str:
    """Return a sales stream's source name. The extract has the same name whether replayed or read in place."""
    extract_sales_uri = Folder(extracts.spark, extracts.path("crm_sales")).uri
    input_uri = Folder(extracts.spark, landing).uri if landing else extract_sales_uri
    return extracts.uri if input_uri == extract_sales_uri else input_uri


def _land_sales_files(extract_lines: DataFrame, folder: str) -> None:
    land_feed(extract_lines, "sales", folder)
