"""Track the sources of the stored sales and the dimension members and costs applied to them.

Duplicate sales lines are valid, so the fact table alone can't show whether a job would duplicate or
lose rows. Each job that modifies it checks this metadata first and updates it in the same commit. A
full refresh of the fact table resets all of this metadata.
"""

from __future__ import annotations

import json

from starmart.loads.quarantine import MALFORMED_SALES, REJECTED_SALES
from starmart.model import (
    ARCHIVED_CUSTOMERS,
    ARCHIVED_SALES,
    CONTROL,
    FACT_SALES,
    LOADED_DAYS,
    LOADED_FILES,
    MERGED_CUSTOMERS,
)
from starmart.plans.sales import SalesLookups
from starmart.schema import MONEY_TYPE, Field, Table
from starmart.storage.store import Store, Transaction

APPLIED_LOCATIONS = Table(
    CONTROL,
    "applied_locations",
    (Field("customer_id", "int"), Field("location_id", "int")),
)
APPLIED_COSTS = Table(
    CONTROL,
    "applied_costs",
    (
        Field("product_id", "int"),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("cost", MONEY_TYPE),
    ),
)

_GENERATION = "sales/generation"
_WAYS = "sales/ways"
_DEPARTURE = "sales/other_source"
_APPLIED = "sales/applied"


def reset_fact(transaction: Transaction) -> None:
    """Truncate the fact table and its related tables, and reset its provenance metadata."""
    related_tables = (
        LOADED_DAYS,
        LOADED_FILES,
        ARCHIVED_SALES,
        ARCHIVED_CUSTOMERS,
        MERGED_CUSTOMERS,
    )
    for table in (FACT_SALES, REJECTED_SALES, MALFORMED_SALES, *related_tables):
        transaction.clear(table)
    transaction.mark(_GENERATION, transaction.write_id)
    transaction.mark(_DEPARTURE, "")
    clear_sources(transaction)


def get_fact_generation(store: Store) -> str:
    """Return the ID of the fact table's last full refresh, which streams use to scope their progress."""
    return store.mark(_GENERATION) or ""


def register_source(transaction: Transaction, source: str, load_method: str) -> None:
    """Record the ``load_method`` for ``source``, raising if its sales were already loaded by another method."""
    load_methods = json.loads(
        (transaction.base.marks | transaction.changes.marks).get(_WAYS, "{}")
    )
    if load_methods.setdefault(source, load_method) != load_method:
        raise ValueError(
            f"the sales of {source} were loaded by {load_methods[source]}, so {load_method} would load them twice"
        )
    transaction.mark(_WAYS, json.dumps(load_methods))


def clear_sources(transaction: Transaction) -> None:
    """Record that the fact table contains no lines from any typed extract."""
    transaction.mark(_WAYS, "{}")


def mark_diverged_from_extract(transaction: Transaction, description: str) -> None:
    """Record a ``description`` of the fact data that would be lost by overwriting months from the sales extract."""
    transaction.mark(_DEPARTURE, description)


def require_extract_only(store: Store) -> None:
    """Raise ``ValueError`` if the fact table has diverged from the sales extract."""
    if divergence := store.mark(_DEPARTURE):
        raise ValueError(f"replacing months from the extract would lose {divergence}")


def save_applied_lookups(transaction: Transaction, lookups: SalesLookups) -> None:
    """Snapshot the locations and costs in ``lookups`` for later change detection."""
    transaction.replace(APPLIED_LOCATIONS, lookups.customers)
    transaction.replace(APPLIED_COSTS, lookups.products)


def record_lookup_consistency(transaction: Transaction, is_consistent: bool) -> None:
    """Record whether every fact row is known to be consistent with the stored lookups."""
    transaction.mark(_APPLIED, "all" if is_consistent else "")


def is_consistent_with_lookups(store: Store) -> bool:
    """Return whether every fact row is known to be consistent with the stored lookups."""
    return bool(store.mark(_APPLIED))
