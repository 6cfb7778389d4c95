"""Exports and samples of the sales extract for downstream systems and development."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import normalize_key
from starmart.model import MARTS
from starmart.operators.ordering import number_rows
from starmart.schema import MONEY_TYPE, Field, Table
from starmart.sources.extracts import Extracts, read_sales_lines
from starmart.storage.scratch import new_scratch_path
from starmart.storage.store import Store

# RFC 4180 quoting with no whitespace trimming, so that any string round-trips unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

ORDER_SAMPLE = Table(
    MARTS,
    "order_sample",
    (
        Field("order_id"),
        Field("customer_key"),
        Field("product_key"),
        Field("order_date", "date"),
        Field("quantity", "int"),
        Field("sales_amount", MONEY_TYPE),
    ),
)

_SAMPLE_HASH_BUCKETS = 1_000_000_000


def export_sorted_sales(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Export all sales lines to a new ``folder`` as globally sorted CSV with row numbers, and read them back."""
    sort_columns = ["order_date", "order_id", "product_key", "quantity", "sales_amount"]
    return export_sorted(
        read_sales_lines(spark, source).select(*sort_columns),
        sort_columns,
        folder or new_scratch_path(spark, "export"),
    )


def sample_orders(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    rate: float = 0.05,
    seed: int = 1,
) -> DataFrame:
    """Write a deterministic sample of complete orders.

    Sampling is based on a hash of the order ID, so it needs no shuffle, never splits an order, and
    is stable when other orders are added or removed.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the rate must lie between 0 and 1, not {rate}")
    lines = Extracts(spark, source)["crm_sales"].withColumn(
        "order_id", normalize_key("sls_ord_num")
    )
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "order_id"), F.lit(_SAMPLE_HASH_BUCKETS)
    )
    return Store(spark, root).replace(
        ORDER_SAMPLE,
        lines.filter(
            F.isnotnull("order_id") & (hash_bucket < rate * _SAMPLE_HASH_BUCKETS)
        ),
    )


def export_sorted(df: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """Write ``df`` as CSV sorted by ``order``, with a ``position`` row number, and read it back.

    Each range partition is written to one file, so positions increase with the part file number.
    """
    numbered_df = number_rows(df, order, "position").select("position", *df.columns)
    numbered_df.write.options(**CSV_OPTIONS).csv(folder)
    return (
        df.sparkSession.read.schema(numbered_df.schema)
        .options(**CSV_OPTIONS)
        .csv(folder, multiLine=True, mode="FAILFAST")
    )
