"""Denormalized sales and cost rows for reports, from a stored warehouse or directly from the extracts.

A report lists the columns it needs, and only the dimensions that supply them are joined, because Spark
can't use foreign keys to eliminate redundant joins. Both marts return the same rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR, DateRange, calendar_columns, date_id
from starmart.functions.measures import gross_margin
from starmart.model import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_TIME,
    FACT_PRODUCT_PRICE,
    FACT_SALES,
    ORDER_MONTH,
)
from starmart.operators.constraints import get_valid_rows
from starmart.operators.joins import lookup_join, project_dimension_role
from starmart.operators.offsets import decode_offsets, encode_offsets
from starmart.operators.sizes import broadcast_if_small
from starmart.operators.versions import build_full_history
from starmart.plans.costs import build_cost_periods, get_valid_versions
from starmart.plans.dimensions import (
    build_category_members,
    build_customer_members,
    with_customer_location,
    build_product_members,
)
from starmart.plans.sales import PASSTHROUGH_COLUMNS, SalesLookups
from starmart.sources.extracts import Extracts
from starmart.storage.buckets import get_bucket_count
from starmart.storage.store import Store

CUSTOMER_COLUMNS = (
    "customer_key",
    "first_name",
    "last_name",
    "gender",
    "marital_status",
    "birth_date",
)
PRODUCT_COLUMNS = ("product_key", "product_name", "product_line")
CATEGORY_COLUMNS = ("category", "subcategory", "maintenance_flag")
LOCATION_COLUMNS = ("country", "region")

# Role-playing date dimension: maps each date id of the sales fact to its calendar column aliases.
DATE_ROLES = {
    "order_date_id": {
        "full_date": "order_date",
        "year": "order_year",
        "quarter": "order_quarter",
        "month_name": "order_month",
        "day_name": "order_day_name",
    },
    "ship_date_id": {"full_date": "ship_date"},
    "due_date_id": {"full_date": "due_date"},
}

COST_COLUMNS = (
    *PRODUCT_COLUMNS,
    "category",
    "subcategory",
    "cost",
    "is_current",
    "price_start_date",
    "price_end_date",
)


class StoredMart:
    """Mart that joins the stored fact tables to their dimensions."""

    def __init__(self, store: Store) -> None:
        self.store = store

    def sales(self, *columns: str, ordered: DateRange | None = None) -> DataFrame:
        """Return one row per sales line. ``columns`` may be fact columns, dimension attributes or ``gross_margin``."""
        return self.describe(self.lines(ordered), *columns)

    def lines(self, ordered: DateRange | None = None) -> DataFrame:
        """Read the sales fact, optionally filtered to the order date range ``ordered`` with month partition pruning."""
        fact_df = self.store.read(FACT_SALES, ORDER_MONTH)
        if ordered:
            start_id = date_id(ordered.first)
            end_id = date_id(ordered.last)
            fact_df = fact_df.filter(
                F.col(ORDER_MONTH).between(start_id // 100, end_id // 100)
            )
            fact_df = fact_df.filter(F.col("order_date_id").between(start_id, end_id))
        return fact_df.drop(ORDER_MONTH)

    def describe(self, fact_df: DataFrame, *columns: str) -> DataFrame:
        """Denormalize the given fact rows and select ``columns``, as ``sales`` does."""
        join_keys = {
            "customer_id",
            "product_id",
            "location_id",
            "order_date_id",
            *_get_missing_date_roles(fact_df, columns),
        }
        fact_df = fact_df.select(
            *_filter_columns(
                fact_df.columns, join_keys | _get_required_columns(columns)
            )
        )
        df = self.with_members(fact_df, columns, spread_by=["order_date_id"])
        for key, aliases in _get_missing_date_roles(df, columns).items():
            df = join_calendar(df, self._calendar, key, aliases)
        return _select_columns(df, columns)

    def with_members(
        self,
        fact_df: DataFrame,
        columns: Collection[str],
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join the customer, product, category and location attributes listed in ``columns`` by surrogate key.

        A key that isn't in ``columns`` is dropped after its join, so the next join doesn't shuffle it.
        Bucketed joins encode dates as offsets and cluster the output by product when adding long product strings.
        """
        needs_category = bool(_filter_columns(CATEGORY_COLUMNS, columns))
        join_options = {
            "spread_by": spread_by,
            "keys_from": fact_df,
            "buckets": get_bucket_count(fact_df),
        }
        df = (
            encode_offsets(fact_df, FACT_SALES.bases)
            if join_options["buckets"]
            else fact_df
        )
        for table, attributes in (
            (DIM_CUSTOMER, _filter_columns(CUSTOMER_COLUMNS, columns)),
            (
                DIM_PRODUCT,
                _filter_columns(PRODUCT_COLUMNS, columns)
                + (["category_id"] if needs_category else []),
            ),
            (DIM_LOCATION, _filter_columns(LOCATION_COLUMNS, columns)),
        ):
            if attributes:
                dim_df = self.store.read(table).select(table.primary_key, *attributes)
                clustered = bool(
                    _filter_columns(("product_key", "product_name"), attributes)
                )
                df = lookup_join(
                    df,
                    dim_df,
                    table.primary_key,
                    "inner",
                    clustered=clustered,
                    **join_options,
                )
                df = df if table.primary_key in columns else df.drop(table.primary_key)
        df = decode_offsets(df, FACT_SALES.bases)
        return self._with_category(df) if needs_category else df

    def costs(self, only_current: bool = False) -> DataFrame:
        """Return one row per cost period, with its product, category and validity dates."""
        calendar_df = self._calendar
        periods = self.store.read(FACT_PRODUCT_PRICE)
        if only_current:
            periods = periods.filter("is_current")
        df = lookup_join(periods, self.store.read(DIM_PRODUCT), "product_id", "inner")
        df = join_calendar(
            self._with_category(df),
            calendar_df,
            "start_date_id",
            {"full_date": "price_start_date"},
        )
        df = join_calendar(
            df, calendar_df, "end_date_id", {"full_date": "price_end_date"}, "left"
        )
        return df.select(*COST_COLUMNS)

    @cached_property
    def _calendar(self) -> DataFrame:
        return broadcast_if_small(self.store.read(DIM_TIME))

    def _with_category(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.store.read(DIM_CATEGORY)), "category_id")


class ExtractMart:
    """Mart that computes its rows directly from ``extracts``, without persisting a warehouse.

    It applies the same rules as the load, but attaches dimension attributes instead of surrogate keys.
    That avoids generating the keys and joining the sales lines to the dimensions a second time.
    """

    def __init__(self, extracts: Extracts, calendar: DateRange = CALENDAR) -> None:
        self.extracts = extracts
        self.calendar = calendar
        self._prepared: dict[tuple[str, ...], SalesLookups] = {}

    def sales(self, *columns: str, ordered: DateRange | None = None) -> DataFrame:
        """Return one row per sales line, like ``StoredMart.sales`` but without the members' surrogate keys."""
        if columns not in self._prepared:
            self._prepared[columns] = self.lookups(*columns)
        sales = self.extracts["crm_sales"]
        sales = sales.filter(ordered.holds("order_date")) if ordered else sales
        df = self._prepared[columns].sound_lines(
            sales, without=set(PASSTHROUGH_COLUMNS) - _get_required_columns(columns)
        )
        for key, aliases in _get_missing_date_roles(df, columns).items():
            calendar_exprs = calendar_columns(DATE_ROLES[key]["full_date"])
            df = df.withColumns(
                {alias: calendar_exprs[column] for column, alias in aliases.items()}
            )
        return _select_columns(df, columns)

    def lookups(self, *columns: str) -> SalesLookups:
        """Build lookups of the valid customers and products, with only the attributes needed for ``columns``."""

        def build_customers() -> DataFrame:
            members = get_valid_rows(
                build_customer_members(
                    self.extracts["crm_customers"], self.extracts["erp_customers"]
                )
            )
            if _filter_columns(LOCATION_COLUMNS, columns):
                members = with_customer_location(members, self.extracts)
            return members.select(
                *_filter_columns(
                    CUSTOMER_COLUMNS + LOCATION_COLUMNS, {"customer_key", *columns}
                )
            )

        def build_products() -> DataFrame:
            members = self._products().select(
                *_filter_columns(
                    PRODUCT_COLUMNS + CATEGORY_COLUMNS, {"product_key", *columns}
                )
            )
            if _filter_columns(("unit_cost", "gross_margin"), columns):
                return build_full_history(
                    members, self._periods().drop("prd_id", "is_current"), "product_key"
                )
            return members

        return SalesLookups.prepare(
            self.extracts.spark, build_customers, build_products, self.calendar
        )

    def costs(self) -> DataFrame:
        """Return one row per cost period, like ``StoredMart.costs``."""
        periods = self._periods().withColumnsRenamed(
            {"start_date": "price_start_date", "end_date": "price_end_date"}
        )
        return (
            periods.drop("prd_id")
            .join(self._products(), "product_key")
            .select(*COST_COLUMNS)
        )

    def _products(self) -> DataFrame:
        categories = get_valid_rows(
            build_category_members(self.extracts["erp_categories"])
        )
        return get_valid_rows(
            build_product_members(
                self.extracts["crm_products"],
                categories,
                self.extracts["category_aliases"],
            )
        )

    def _periods(self) -> DataFrame:
        return build_cost_periods(
            get_valid_versions(self.extracts["crm_products"], self.calendar)
        )


def open_mart(spark: SparkSession, source: str) -> StoredMart | ExtractMart:
    """Return the mart for ``source``, which is either a stored warehouse root or a directory of extracts."""
    store = Store(spark, source)
    return (
        StoredMart(store.snapshot())
        if store.manifest().tables
        else ExtractMart(Extracts(spark, source))
    )


def join_calendar(
    df: DataFrame,
    calendar_df: DataFrame,
    key: str,
    aliases: dict[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join the calendar dimension on the date id column ``key``, adding the columns selected and renamed by ``aliases``."""
    return df.join(
        project_dimension_role(calendar_df, {"date_id": key, **aliases}), key, how
    )


def _filter_columns(candidates: Iterable[str], columns: Collection[str]) -> list[str]:
    return [candidate for candidate in candidates if candidate in columns]


def _get_required_columns(columns: Collection[str]) -> set[str]:
    """Return ``columns``, plus the inputs of ``gross_margin`` if it is requested."""
    return {
        *columns,
        *(
            ("quantity", "sales_amount", "unit_cost")
            if "gross_margin" in columns
            else ()
        ),
    }


def _get_missing_date_roles(
    df: DataFrame, columns: Collection[str]
) -> dict[str, dict[str, str]]:
    missing_columns = set(columns) - set(df.columns)
    roles = {
        key: {
            column: alias
            for column, alias in aliases.items()
            if alias in missing_columns
        }
        for key, aliases in DATE_ROLES.items()
    }
    return {key: aliases for key, aliases in roles.items() if aliases}


def _select_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    return df.select(
        *(
            gross_margin().alias(name) if name == "gross_margin" else name
            for name in columns
        )
    )
