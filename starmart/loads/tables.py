"""Full loads of the individual warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import (
    CALENDAR,
    DateRange,
    ExtendedDateRange,
    date_from_key,
)
from starmart.loads.calendars import record_calendar, read_calendar
from starmart.loads.provenance import (
    register_source,
    get_fact_generation,
    reset_fact,
    save_applied_lookups,
    record_lookup_consistency,
)
from starmart.loads.quarantine import (
    REJECTED_CATEGORIES,
    REJECTED_COSTS,
    REJECTED_CUSTOMERS,
    REJECTED_LOCATIONS,
    REJECTED_PRODUCTS,
    REJECTED_SALES,
)
from starmart.model import (
    CATEGORY_CODES,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_TIME,
    FACT_PRODUCT_PRICE,
    FACT_SALES,
    MERGED_CUSTOMERS,
    UNKNOWN,
    WAREHOUSE_TABLES,
)
from starmart.operators.constraints import (
    REASONS,
    get_valid_rows,
    raise_if_rejected,
    get_rejected_rows,
    screen,
)
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import number_rows
from starmart.operators.versions import build_full_history
from starmart.plans import dimensions
from starmart.plans.costs import (
    build_cost_periods,
    extract_cost_versions,
    build_version_checks,
    with_period_ids,
)
from starmart.plans.marts import ExtractMart, StoredMart
from starmart.plans.sales import SalesLookups, build_fact_rows, build_quarantine_rows
from starmart.schema import Table
from starmart.session import run_concurrently
from starmart.sources.extracts import Extracts
from starmart.storage.scratch import ZSTD_OPTIONS, materialize
from starmart.storage.store import Store, Transaction

OnViolation = Literal["quarantine", "fail"]

FULL_LOAD = "a rebuild or refresh"


@dataclass(frozen=True)
class Load:
    """The source extracts, target store and policy for invalid rows (quarantine or fail) of a load."""

    extracts: Extracts
    store: Store
    calendar: DateRange = CALENDAR
    on_violation: OnViolation = "quarantine"
    # Cache of the lookups used to load the fact, keyed by ``get_fact_generation``. Shared by copies of this context.
    used_lookups: dict[str, SalesLookups] = field(
        default_factory=dict, compare=False, repr=False
    )

    def __post_init__(self) -> None:
        if self.on_violation not in ("quarantine", "fail"):
            raise ValueError(
                f"on_violation is 'quarantine' or 'fail', not {self.on_violation!r}"
            )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: str,
        root: str | None,
        calendar: DateRange = CALENDAR,
        on_violation: OnViolation = "quarantine",
    ) -> Load:
        return cls(Extracts(spark, source), Store(spark, root), calendar, on_violation)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    @property
    def days(self) -> ExtendedDateRange:
        """The dates that facts may reference: the stored calendar, or ``calendar`` if none is stored yet."""
        return read_calendar(self.store, self.calendar)

    def admit(self, validated_df: DataFrame, table: Table) -> None:
        """Raise ``ConstraintViolation`` if ``on_violation`` is ``'fail'`` and ``validated_df`` has a rejected row."""
        if self.on_violation == "fail":
            raise_if_rejected(validated_df, table)


def load_dim_category(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Load the category dimension and return it with each member's source ``category_code``."""
    load = Load.open(spark, source, root, on_violation=on_violation)
    return _with_category_code(load, load_table(load, DIM_CATEGORY))


def load_dim_customer(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Load the customer dimension from each customer's latest CRM and ERP records."""
    return load_table(
        Load.open(spark, source, root, on_violation=on_violation), DIM_CUSTOMER
    )


def load_dim_location(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Load the location dimension: one row per standardized country name, with its region."""
    return load_table(
        Load.open(spark, source, root, on_violation=on_violation), DIM_LOCATION
    )


def load_dim_product(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Load the product dimension from each product's latest version and return it with ``category_code``."""
    load = Load.open(spark, source, root, on_violation=on_violation)
    return _with_category_code(load, load_table(load, DIM_PRODUCT))


def load_fact_product_price(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    calendar: DateRange = CALENDAR,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Load the cost history with corrected validity periods and return it with ``product_key``."""
    load = Load.open(spark, source, root, calendar, on_violation)
    periods = load_table(load, FACT_PRODUCT_PRICE)
    product_keys = load.store.read(DIM_PRODUCT).select("product_id", "product_key")
    return lookup_join(periods, product_keys, "product_id", "inner").select(
        *periods.columns, "product_key"
    )


def load_fact_sales(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    calendar: DateRange = CALENDAR,
    on_violation: OnViolation = "quarantine",
) -> DataFrame:
    """Load the sales fact and return it joined with ``customer_key``, ``product_key`` and ``country``.

    Each line stores the cost effective on its order date and both lead times, so reports don't need
    to join the cost history or compute date differences.
    """
    load = Load.open(spark, source, root, calendar, on_violation)
    load_table(load, FACT_SALES)
    return StoredMart(load.store).sales(
        *FACT_SALES.columns, "customer_key", "product_key", "country"
    )


def quarantine_sales(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    calendar: DateRange = CALENDAR,
) -> DataFrame:
    """Return the rejected sales lines with their original values and all rejection reasons.

    If ``root`` has a sales fact, its existing quarantine table is read. Otherwise this is a dry run
    that writes only the quarantine table, so the lines can be fixed before anything is loaded.
    """
    load = Load.open(spark, source, root, calendar)
    if not load.store.has(FACT_SALES):
        lookups = ExtractMart(load.extracts, load.days).lookups()
        load.store.replace(
            REJECTED_SALES, lookups.faulty_lines(load.extracts["crm_sales"])
        )
    return load.store.read(REJECTED_SALES).drop("file_name")


def load_table(load: Load, table: Table) -> DataFrame:
    """Run a full load of ``table``, loading any missing parent tables first, and return the stored result."""
    children = [
        other.name
        for other in WAREHOUSE_TABLES
        if table in other.parents and load.store.has(other)
    ]
    if children:
        raise ValueError(
            f"reloading {table.name} would change ids used by {', '.join(children)}; merge or rebuild"
        )
    _LOADERS[table](load)
    return load.store.read(table)


def ensure_tables(load: Load, *tables: Table) -> set[Table]:
    """Load any of ``tables`` and their ancestors that are missing from the store, and return the tables loaded."""
    before = load.store.snapshot()
    # Start with child tables, because each one loads its missing parents concurrently.
    for table in reversed(WAREHOUSE_TABLES):
        if table in tables and not load.store.has(table):
            _LOADERS[table](load)
    after = load.store.snapshot()
    return {
        table
        for table in WAREHOUSE_TABLES
        if after.has(table) and not before.has(table)
    }


def get_sales_lookups(load: Load) -> SalesLookups:
    """Build the surrogate key and cost lookups for a sales load from the stored tables, loading any that are missing."""

    def build_customer_lookup() -> DataFrame:
        _ensure_tables_concurrently(load, DIM_CUSTOMER, DIM_LOCATION)
        locations = load.store.read(DIM_LOCATION).select("country", "location_id")
        unknown_id = (
            locations.filter(F.col("country") == UNKNOWN).select("location_id").scalar()
        )
        merged = load.store.read_or_empty(MERGED_CUSTOMERS).select(
            "customer_key", "survivor_id"
        )
        members = load.store.read(DIM_CUSTOMER).select("customer_key", "customer_id")
        members = members.union(
            merged.join(members, F.col("survivor_id") == F.col("customer_id"), "semi")
        )
        with_location = lookup_join(
            dimensions.with_customer_location(members, load.extracts),
            locations,
            "country",
        )
        return with_location.select(
            *members.columns, F.coalesce("location_id", unknown_id).alias("location_id")
        )

    def build_product_lookup() -> DataFrame:
        ensure_tables(load, FACT_PRODUCT_PRICE)
        members = load.store.read(DIM_PRODUCT).select("product_id", "product_key")
        return build_full_history(members, read_cost_periods(load.store), "product_id")

    return SalesLookups.prepare(
        load.spark, build_customer_lookup, build_product_lookup, load.days
    )


def get_cached_sales_lookups(load: Load) -> SalesLookups:
    """Return the lookups cached when this load populated the fact, falling back to ``get_sales_lookups``.

    Only valid for loads that don't merge dimension members.
    """
    return load.used_lookups.get(get_fact_generation(load.store)) or get_sales_lookups(
        load
    )


def read_cost_periods(store: Store) -> DataFrame:
    """Read the stored cost history as ``product_id``, ``start_date``, ``end_date`` and ``cost``."""
    date_cols = (
        date_from_key(f"{col_name}_id").alias(col_name)
        for col_name in ("start_date", "end_date")
    )
    return store.read(FACT_PRODUCT_PRICE).select("product_id", *date_cols, "cost")


def write_sales(load: Load, transaction: Transaction, validated_df: DataFrame) -> None:
    """Append valid lines to the sales fact and rejected lines to the quarantine table."""
    load.admit(validated_df, FACT_SALES)
    run_concurrently(
        load.spark,
        lambda: transaction.append(FACT_SALES, build_fact_rows(validated_df)),
        lambda: transaction.append(REJECTED_SALES, build_quarantine_rows(validated_df)),
    )
    record_lookup_consistency(transaction, False)


def validate_costs(
    load: Load, crm_products: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the cost periods of the stored ``products`` with their ids, plus the rejected versions with reasons."""
    versions = lookup_join(
        extract_cost_versions(crm_products),
        products.select("product_key", "product_id"),
        "product_key",
    )
    is_unknown_product = F.isnotnull("product_key") & F.isnull("product_id")
    validated_df = screen(
        versions,
        build_version_checks(load.days) | {"product_unknown": is_unknown_product},
    )
    periods = with_period_ids(
        build_cost_periods(get_valid_rows(validated_df))
    ).withColumn(REASONS, F.lit(""))
    return periods.unionByName(
        get_rejected_rows(validated_df), allowMissingColumns=True
    )


def _ensure_tables_concurrently(load: Load, *independent_tables: Table) -> None:
    run_concurrently(
        load.spark,
        *(partial(ensure_tables, load, table) for table in independent_tables),
    )


def _publish(
    load: Load,
    validated_df: DataFrame,
    order: Sequence[str],
    quarantine_table: Table,
    *tables: Table,
) -> None:
    """Write valid rows to ``tables`` with surrogate keys numbered from 1 by ``order``, and quarantine the rest."""
    with load.store.transaction() as transaction:
        materialized_df = materialize(validated_df, **ZSTD_OPTIONS)
        load.admit(materialized_df, tables[0])

        def write_valid_rows() -> None:
            # Drop unused columns first, because number_rows shuffles and checkpoints every input column.
            unused_cols = set(materialized_df.columns).difference(
                order, *(table.columns for table in tables)
            )
            numbered_df = number_rows(
                get_valid_rows(materialized_df).drop(*unused_cols),
                order,
                tables[0].primary_key,
            )
            writes = (
                partial(transaction.replace, table, numbered_df, in_order=True)
                for table in tables
            )
            run_concurrently(load.spark, *writes)

        run_concurrently(
            load.spark,
            write_valid_rows,
            lambda: transaction.replace(
                quarantine_table, get_rejected_rows(materialized_df)
            ),
        )


def _load_calendar(load: Load) -> None:
    with load.store.transaction() as transaction:
        transaction.replace(DIM_TIME, dimensions.dim_time(load.spark, load.calendar))
        record_calendar(
            transaction, ExtendedDateRange(load.calendar.first, load.calendar.last)
        )


def _load_categories(load: Load) -> None:
    members = dimensions.build_category_members(load.extracts["erp_categories"])
    _publish(
        load,
        members,
        ["category_code"],
        REJECTED_CATEGORIES,
        DIM_CATEGORY,
        CATEGORY_CODES,
    )


def _load_customers(load: Load) -> None:
    members = dimensions.build_customer_members(
        load.extracts["crm_customers"], load.extracts["erp_customers"]
    )
    _publish(load, members, DIM_CUSTOMER.business_key, REJECTED_CUSTOMERS, DIM_CUSTOMER)


def _load_locations(load: Load) -> None:
    members = dimensions.build_location_members(load.extracts)
    _publish(load, members, DIM_LOCATION.business_key, REJECTED_LOCATIONS, DIM_LOCATION)


def _load_products(load: Load) -> None:
    ensure_tables(load, DIM_CATEGORY)
    codes = load.store.read(CATEGORY_CODES)
    members = dimensions.build_product_members(
        load.extracts["crm_products"], codes, load.extracts["category_aliases"]
    )
    _publish(load, members, DIM_PRODUCT.business_key, REJECTED_PRODUCTS, DIM_PRODUCT)


def _load_costs(load: Load) -> None:
    _ensure_tables_concurrently(load, *FACT_PRODUCT_PRICE.parents)
    periods = validate_costs(
        load, load.extracts["crm_products"], load.store.read(DIM_PRODUCT)
    )
    _publish(
        load,
        periods,
        FACT_PRODUCT_PRICE.business_key,
        REJECTED_COSTS,
        FACT_PRODUCT_PRICE,
    )


def _load_sales(load: Load) -> None:
    lookups = get_sales_lookups(load)
    with load.store.transaction() as transaction:
        reset_fact(transaction)
        register_source(transaction, load.extracts.uri, FULL_LOAD)
        run_concurrently(
            load.spark,
            lambda: write_sales(
                load, transaction, lookups.screen(load.extracts["crm_sales"])
            ),
            lambda: save_applied_lookups(transaction, lookups),
        )
        record_lookup_consistency(transaction, True)
    load.used_lookups[get_fact_generation(load.store)] = lookups


def _with_category_code(load: Load, df: DataFrame) -> DataFrame:
    codes = F.broadcast(load.store.read(CATEGORY_CODES))
    return df.join(codes, "category_id").select(*df.columns, "category_code")


_LOADERS: dict[Table, Callable[[Load], None]] = {
    DIM_TIME: _load_calendar,
    DIM_CATEGORY: _load_categories,
    DIM_CUSTOMER: _load_customers,
    DIM_LOCATION: _load_locations,
    DIM_PRODUCT: _load_products,
    FACT_PRODUCT_PRICE: _load_costs,
    FACT_SALES: _load_sales,
}
