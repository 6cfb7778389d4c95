"""Transformations from sales lines to fact rows, shared by batch loads, file loads, replays and streams."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import DateRange, date_key, lead_times
from starmart.functions.text import normalize_key
from starmart.model import FACT_SALES
from starmart.operators.constraints import (
    REASONS,
    get_valid_rows,
    any_check_failed,
    build_field_checks,
    get_rejected_rows,
    screen,
)
from starmart.operators.joins import PREFILTER_SIZE_RATIO, lookup_join
from starmart.operators.offsets import decode_offsets, encode_offsets
from starmart.operators.sizes import fits_broadcast
from starmart.operators.versions import as_of_join, has_long_history
from starmart.session import run_concurrently
from starmart.storage.buckets import compute_bucket_count, count_if_large
from starmart.storage.scratch import ZSTD_OPTIONS, materialize

DATE_COLUMNS = ("order_date", "ship_date", "due_date")
MEASURE_COLUMNS = ("quantity", "sales_amount", "unit_price")
PASSTHROUGH_COLUMNS = ("order_id", *MEASURE_COLUMNS, "extracted_on")
REJECT_REASON_ORDER = (
    "order_id",
    "customer",
    "product",
    *DATE_COLUMNS,
    *MEASURE_COLUMNS,
)

_SOURCE_KEY_RENAMES = {
    "customer_key": "source_customer_key",
    "product_key": "source_product_key",
}
_KEY_SOURCE_COLUMNS = {"order_id": "sls_ord_num", **_SOURCE_KEY_RENAMES}
_MATCH_FLAG_COLUMNS = {"customer": "customer_found", "product": "product_found"}
_DATE_OFFSET_BASES = {"ship_date": ["order_date"], "due_date": ["order_date"]}


@dataclass(frozen=True)
class SalesLookups:
    """Customer and product lookup tables used to validate and enrich sales lines.

    ``customers`` has one row per ``customer_key``. ``products`` has one row per ``product_key`` or, when
    it supplies costs, one per period as returned by ``build_full_history``. All other attributes are
    pre-joined into these two tables, so the sales lines need only two joins.
    """

    customers: DataFrame
    products: DataFrame
    calendar: DateRange

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        build_customers: Callable[[], DataFrame],
        build_products: Callable[[], DataFrame],
        calendar: DateRange,
    ) -> SalesLookups:
        """Materialize both lookups concurrently. This also gives the joins the sizes they need to choose a broadcast."""
        return cls(
            *run_concurrently(
                spark,
                lambda: materialize(build_customers()),
                lambda: materialize(build_products()),
            ),
            calendar,
        )

    def screen(self, sales: DataFrame, *keys: str) -> DataFrame:
        """Return every sales line with its lookup columns, the requested normalized ``keys`` and its reject ``reasons``.

        The result is materialized in scratch storage, so the joins run once for both the fact and the quarantine.
        Only rejected lines keep their source keys, which make up most of a row's size. Bucketed join
        output is already in scratch storage and isn't written again.
        """
        num_buckets = self._buckets(sales)
        validated_df = self._judge(sales, num_buckets).drop(
            *_MATCH_FLAG_COLUMNS.values(), *(_SOURCE_KEY_RENAMES.keys() - set(keys))
        )
        return (
            validated_df if num_buckets else materialize(validated_df, **ZSTD_OPTIONS)
        )

    def faulty_lines(self, sales: DataFrame) -> DataFrame:
        """Return the lines that fail validation, as quarantine rows."""
        return build_quarantine_rows(self._judge(sales, self._buckets(sales)))

    def sound_lines(self, sales: DataFrame, without: Collection[str] = ()) -> DataFrame:
        """Return the lines that pass validation. Row-level checks are applied at the scan, before the joins.

        ``without`` lists the ``PASSTHROUGH_COLUMNS`` to drop after those checks and before the joins.
        """
        normalized_df = _with_normalized_keys(sales)
        valid_df = normalized_df.filter(~any_check_failed(self._line_faults())).drop(
            *_KEY_SOURCE_COLUMNS.values(), *without
        )
        joined_df = self._with_members(valid_df, normalized_df, self._buckets(sales))
        return _with_fact_columns(
            joined_df.filter(~any_check_failed(_build_lookup_checks()))
        )

    def _buckets(self, sales: DataFrame) -> int:
        """Return the ``compute_bucket_count`` result for shuffle joins, or 0 if both lookups can be broadcast.

        Lookup rows are shuffled with every batch, so they count too, capped at the threshold for prefiltering them.
        """
        spark = sales.sparkSession
        line_count = count_if_large(sales)
        num_buckets = compute_bucket_count(spark, line_count)
        if line_count and not num_buckets:
            num_buckets = compute_bucket_count(
                spark,
                line_count + min(self._member_count, PREFILTER_SIZE_RATIO * line_count),
            )
        return (
            0
            if num_buckets
            and fits_broadcast(self.customers)
            and fits_broadcast(self.products)
            else num_buckets
        )

    def _judge(self, sales: DataFrame, num_buckets: int) -> DataFrame:
        # To reduce shuffle size, keep a source key only where it differs from its normalized form, which is rare.
        sparse_keys = {
            source: F.nullif(source, key) for key, source in _KEY_SOURCE_COLUMNS.items()
        }
        is_rejected = F.col(REASONS) != ""
        restored_keys = {
            source: F.when(is_rejected, F.coalesce(source, key))
            for key, source in _KEY_SOURCE_COLUMNS.items()
        }
        normalized_df = _with_normalized_keys(sales)
        joined_df = self._with_members(
            normalized_df.withColumns(sparse_keys), normalized_df, num_buckets
        )
        checks = self._line_faults() | _build_lookup_checks()
        return screen(
            joined_df, {reason: checks[reason] for reason in REJECT_REASON_ORDER}
        ).withColumns(restored_keys)

    def _with_members(
        self, df: DataFrame, all_lines: DataFrame, num_buckets: int
    ) -> DataFrame:
        """Join ``df``, which holds some or all rows of ``all_lines``, to the customer and product lookups.

        Bucketed joins encode dates as offsets and cluster the output by product when adding ``product_name``.
        """
        customers = self.customers.withColumn(
            _MATCH_FLAG_COLUMNS["customer"], F.lit(True)
        )
        products = self.products.withColumn(_MATCH_FLAG_COLUMNS["product"], F.lit(True))
        join_options = {"keys_from": all_lines, "buckets": num_buckets}
        df = encode_offsets(df, _DATE_OFFSET_BASES) if num_buckets else df
        joined_df = lookup_join(
            df, customers, "customer_key", spread_by=["product_key"], **join_options
        )
        join_options |= {"clustered": "product_name" in products.columns}
        if "cost" not in products.columns:
            joined_df = lookup_join(
                joined_df,
                products,
                "product_key",
                spread_by=["order_date"],
                **join_options,
            )
            return decode_offsets(joined_df, _DATE_OFFSET_BASES)
        join_options |= {"calendar": self.calendar, "is_long": self._has_long_history}
        with_cost_df = decode_offsets(
            as_of_join(
                joined_df, products, "product_key", "order_date", **join_options
            ),
            _DATE_OFFSET_BASES,
        )
        return with_cost_df.withColumnRenamed("cost", "unit_cost").drop(
            "start_date", "end_date"
        )

    @cached_property
    def _member_count(self) -> int:
        return self.customers.count() + self.products.count()

    @cached_property
    def _has_long_history(self) -> Column:
        return has_long_history(self.products, "product_key")

    def _line_faults(self) -> dict[str, Column]:
        """Build the row-level checks. Missing costs or locations and negative or inconsistent measures are allowed."""
        return {
            "order_id": any_check_failed(build_field_checks(FACT_SALES, ["order_id"])),
            **{date_col: ~self.calendar.holds(date_col) for date_col in DATE_COLUMNS},
            **{measure: F.isnull(measure) for measure in MEASURE_COLUMNS},
        }


def build_fact_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines with date ids and lead times added."""
    return _with_fact_columns(get_valid_rows(validated_df))


def build_quarantine_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their original source keys, so they can be corrected and replayed."""
    return get_rejected_rows(validated_df).withColumns(
        {key: F.col(source) for key, source in _SOURCE_KEY_RENAMES.items()}
    )


def _with_normalized_keys(sales: DataFrame) -> DataFrame:
    normalized_keys = {
        key: normalize_key(source) for key, source in _KEY_SOURCE_COLUMNS.items()
    }
    return sales.withColumnsRenamed(_SOURCE_KEY_RENAMES).withColumns(normalized_keys)


def _build_lookup_checks() -> dict[str, Column]:
    return {
        dimension: F.isnull(flag_col)
        for dimension, flag_col in _MATCH_FLAG_COLUMNS.items()
    }


def _with_fact_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            **{f"{date_col}_id": date_key(date_col) for date_col in DATE_COLUMNS},
            **lead_times(*DATE_COLUMNS),
        }
    )
