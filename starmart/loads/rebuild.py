"""Full refresh: build and validate all seven tables in a draft, then publish them atomically."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR, DateRange
from starmart.functions.measures import money_sum
from starmart.loads.provenance import mark_diverged_from_extract, clear_sources
from starmart.loads.quarantine import MALFORMED_LINES
from starmart.loads.tables import Load, OnViolation, ensure_tables
from starmart.model import DIM_TIME, FACT_PRODUCT_PRICE, FACT_SALES, WAREHOUSE_TABLES
from starmart.operators.constraints import REASONS
from starmart.operators.joins import union_all
from starmart.operators.versions import get_latest_records
from starmart.schema import Table, names
from starmart.session import run_concurrently
from starmart.sources.extracts import SCHEMAS, Extracts
from starmart.sources.feeds import (
    FEED_EXTRACTS,
    LAYOUTS,
    land_captured_feed,
    read_extract,
)
from starmart.storage.drills import is_drill, stopping
from starmart.storage.scratch import materialize
from starmart.storage.store import Manifest, Store, Transaction

# The date id and amount columns that ``summarize_tables`` aggregates for each table.
_DATE_ID_COLUMNS = {
    DIM_TIME: "date_id",
    FACT_PRODUCT_PRICE: "start_date_id",
    FACT_SALES: "order_date_id",
}
_AMOUNT_COLUMNS = {FACT_PRODUCT_PRICE: "cost", FACT_SALES: "sales_amount"}

_RUN, _INPUTS = "rebuild/run", "rebuild/inputs"


def rebuild_warehouse(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    calendar: DateRange = CALENDAR,
    on_violation: OnViolation = "quarantine",
    resume: bool = False,
) -> DataFrame:
    """Rebuild all seven tables under ``root`` from the extracts and return a summary of each table.

    The rebuild is deterministic: the same extracts produce the same rows and ids. With
    ``on_violation='fail'``, any invalid row aborts the refresh. ``resume`` continues an interrupted refresh.
    """
    load = Load.open(spark, source, root, calendar, on_violation)
    rebuild(load, resume)
    return summarize_tables(load.store)


def rebuild_from_files(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    folder: str | None = None,
    calendar: DateRange = CALENDAR,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Rebuild the warehouse with sales from CSV files and return a summary of each table.

    ``folder`` has one subfolder per feed; if omitted, the files captured in the extracts are landed.
    Master data from the files is unioned with any typed master extracts in ``source``. For duplicate
    category codes, the last file by name takes precedence. Malformed lines are quarantined in the same commit.
    """
    load = Load.open(spark, source, root, calendar, on_violation)

    def read_feed(feed: str) -> DataFrame:
        path = f"{folder}/{feed}" if folder else land_captured_feed(load.extracts, feed)
        return materialize(read_extract(spark, path, LAYOUTS[feed])).withColumn(
            "feed", F.lit(feed)
        )

    parsed = dict(
        zip(
            FEED_EXTRACTS.values(),
            run_concurrently(
                spark, *(partial(read_feed, feed) for feed in FEED_EXTRACTS)
            ),
        )
    )
    malformed = union_all(parsed.values()).filter("malformed_line IS NOT NULL")
    load.admit(malformed.withColumn(REASONS, F.lit("malformed")), MALFORMED_LINES)

    def finalize_draft(transaction: Transaction) -> None:
        transaction.replace(MALFORMED_LINES, malformed)
        clear_sources(transaction)
        mark_diverged_from_extract(transaction, "the lines loaded from CSV files")

    feed_extracts = {
        name: _feed_to_extract(load.extracts, name, lines)
        for name, lines in parsed.items()
    }
    rebuild(
        replace(load, extracts=load.extracts.replace(**feed_extracts)),
        finish=finalize_draft,
    )
    return summarize_tables(load.store)


def resume_rebuild(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    calendar: DateRange = CALENDAR,
    on_violation: OnViolation = "quarantine",
    drill: bool | None = None,
) -> DataFrame:
    """Resume an interrupted refresh and report whether each table was ``kept`` or ``built``.

    Tables are reused only if the extracts and options match those of the interrupted run. With ``drill``,
    the job first starts a refresh and injects a failure while the sales fact is being written.
    """
    load = Load.open(spark, source, root, calendar, on_violation)
    if is_drill(drill, root):
        with stopping(
            load.store, lambda changes: FACT_SALES.path in changes.tables
        ) as failing_store:
            rebuild(replace(load, store=failing_store), resume=True)

    resumed_load = replace(load, store=Store(spark, load.store.root))
    built_names = [table.name for table in rebuild(resumed_load, resume=True)]
    action = F.when(F.col("table_name").isin(built_names), "built").otherwise("kept")
    return summarize_tables(resumed_load.store).select(
        "table_name", action.alias("action"), "row_count", "total_amount"
    )


def rebuild(
    load: Load,
    resume: bool = False,
    finish: Callable[[Transaction], None] | None = None,
) -> set[Table]:
    """Refresh the warehouse and return the tables built by this call.

    Each completed table is recorded in a draft. Readers keep seeing the previous warehouse, whose
    ids differ, until the draft is complete. ``resume`` reuses the draft's tables unless the extracts
    or options have changed. ``finish`` is a callback that writes to the draft before it is published.
    """
    draft = load.store.draft("rebuild")
    input_signature = (
        f"{load.extracts.signature()}; calendar {load.calendar}; {load.on_violation}"
    )
    if not resume or draft.mark(_INPUTS) != input_signature:
        draft.start_over(Manifest(marks={_RUN: uuid4().hex, _INPUTS: input_signature}))
    built_tables = ensure_tables(replace(load, store=draft), *WAREHOUSE_TABLES)
    if finish:
        with draft.transaction() as transaction:
            finish(transaction)
    if load.store.mark(_RUN) != draft.mark(_RUN):
        load.store.commit(draft.manifest())
    return built_tables


def get_or_build_warehouse(
    spark: SparkSession, source: str, root: str | None, *tables: Table
) -> Store:
    """Return a snapshot of ``source`` if it is a warehouse; otherwise of ``root``, after loading any missing ``tables``."""
    store = Store(spark, source)
    if not store.manifest().tables:
        load = Load.open(spark, source, root)
        ensure_tables(load, *tables)
        store = load.store
    return store.snapshot()


def summarize_tables(store: Store) -> DataFrame:
    """Return each stored table's row count and, where applicable, its date id range and total amount."""

    def summarize_table(table: Table) -> DataFrame:
        date_id_col = _DATE_ID_COLUMNS.get(table, F.lit(None).cast("int"))
        return store.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(date_id_col).alias("first_date_id"),
            F.max(date_id_col).alias("last_date_id"),
            money_sum(_AMOUNT_COLUMNS.get(table, F.lit(None))).alias("total_amount"),
        )

    return union_all(
        summarize_table(table) for table in WAREHOUSE_TABLES if store.has(table)
    )


def _feed_to_extract(extracts: Extracts, name: str, lines: DataFrame) -> DataFrame:
    """Return a feed's well-formed ``lines``, with a null ``extracted_on``, unioned with any typed master data."""
    rows = lines.filter("malformed_line IS NULL").withColumn(
        "extracted_on", F.lit(None).cast("date")
    )
    if name != "crm_sales" and name in extracts:
        rows = union_all([rows, extracts[name]])
    if name == "erp_categories":
        rows = get_latest_records(
            rows.filter("id IS NOT NULL"),
            ["id"],
            ["file_name", "cat", "subcat", "maintenance"],
        )
    return rows.select(*names(SCHEMAS[name]))
