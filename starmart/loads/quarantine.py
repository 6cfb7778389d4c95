"""Quarantine tables for rows rejected by a load. ``reasons`` lists all of a row's failed checks, comma-separated."""

from starmart.model import QUARANTINE
from starmart.operators.constraints import REASONS
from starmart.schema import MONEY_TYPE, Field, Table
from starmart.sources.extracts import SCHEMAS


def quarantine_table(name: str, *fields: Field) -> Table:
    """Define a quarantine table with the given ``fields`` plus a ``reasons`` column."""
    return Table(QUARANTINE, name, (*fields, Field(REASONS)))


COST_VERSION_FIELDS = (
    Field("prd_id", "bigint"),
    Field("product_key"),
    Field("start_date", "date"),
    Field("end_date", "date"),
    Field("cost", MONEY_TYPE),
)

REJECTED_CATEGORIES = quarantine_table(
    "categories",
    Field("category_code"),
    Field("category"),
    Field("subcategory"),
    Field("maintenance_flag"),
)
REJECTED_CUSTOMERS = quarantine_table(
    "customers",
    Field("cst_id", "bigint"),
    Field("customer_key"),
    Field("first_name"),
    Field("last_name"),
)
REJECTED_LOCATIONS = quarantine_table("locations", Field("country"), Field("region"))
REJECTED_PRODUCTS = quarantine_table(
    "products",
    Field("prd_id", "bigint"),
    Field("product_key"),
    Field("product_name"),
    Field("product_line"),
    Field("category_code"),
)
REJECTED_COSTS = quarantine_table("cost_versions", *COST_VERSION_FIELDS)

# Rejected lines keep their source values. ``file_name`` is null for lines that didn't come from a CSV file.
REJECTED_SALES = quarantine_table("sales", *SCHEMAS["crm_sales"], Field("file_name"))
MALFORMED_SALES = Table(
    QUARANTINE, "malformed_sales", (Field("file_name"), Field("malformed_line"))
)
MALFORMED_LINES = Table(
    QUARANTINE, "malformed_lines", (Field("feed"), *MALFORMED_SALES.fields)
)
