"""Schemas and readers for the CRM and ERP extracts and the manually maintained mapping tables."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import day_literal
from starmart.functions.text import normalize_key
from starmart.schema import MONEY_TYPE, Field, to_ddl
from starmart.storage.files import Folder

EXTRACTED_ON = Field("extracted_on", "date")

SCHEMAS = {
    "crm_sales": (
        Field("sls_ord_num"),
        Field("customer_key"),
        Field("product_key"),
        Field("order_date", "date"),
        Field("ship_date", "date"),
        Field("due_date", "date"),
        Field("quantity", "int"),
        Field("sales_amount", MONEY_TYPE),
        Field("unit_price", MONEY_TYPE),
        EXTRACTED_ON,
    ),
    "crm_products": (
        Field("prd_id", "bigint"),
        Field("prd_key"),
        Field("prd_nm"),
        Field("prd_cost", MONEY_TYPE),
        Field("prd_line"),
        Field("prd_start_dt", "date"),
        Field("prd_end_dt", "date"),
        EXTRACTED_ON,
    ),
    "crm_customers": (
        Field("cst_id", "bigint"),
        Field("cst_key"),
        Field("cst_firstname"),
        Field("cst_lastname"),
        Field("gender"),
        Field("marital_status"),
        Field("updated_on", "date"),
        EXTRACTED_ON,
    ),
    "erp_customers": (
        Field("erp_id", "bigint"),
        Field("customer_key"),
        Field("bdate", "date"),
        Field("gender"),
    ),
    "erp_locations": (
        Field("loc_id", "bigint"),
        Field("customer_key"),
        Field("country"),
    ),
    "extract_lines": (
        Field("line_id", "bigint"),
        Field("feed"),
        Field("file_name"),
        Field("line_no", "int"),
        Field("line_text"),
    ),
    # These four are manually maintained lookup tables of a few dozen rows. They don't grow with
    # data volume, so joins broadcast them without a size check.
    "erp_categories": (
        Field("id"),
        Field("cat"),
        Field("subcat"),
        Field("maintenance"),
    ),
    "category_aliases": (Field("alias_code"), Field("category_code")),
    "country_synonyms": (Field("spelling"), Field("country")),
    "country_regions": (Field("country"), Field("region_name")),
}


class Extracts:
    """Reader for the extracts in ``folder``, each a Parquet file or directory named ``<extract>.parquet``.

    ``extracts["crm_sales"]`` reads an extract on demand with its declared schema, so only those a job
    uses need to exist. DataFrames passed as keyword arguments override the corresponding files.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._given = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        return self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(self.path(name))

    def __contains__(self, name: str) -> bool:
        return (
            name in self._given
            or bool(self.folder)
            and Folder(self.spark, self.folder).exists(f"{name}.parquet")
        )

    @property
    def uri(self) -> str:
        """The URI that loads record to identify these extracts."""
        return Folder(self.spark, self.folder).uri if self.folder else ""

    def path(self, name: str) -> str:
        """Return the path of the named extract."""
        return f"{self.folder}/{name}.parquet"

    def replace(self, **overrides: DataFrame) -> Extracts:
        """Return a copy with the named extracts overridden by the given DataFrames."""
        return Extracts(self.spark, self.folder, **(self._given | overrides))

    def before(self, day: date, *names: str) -> Extracts:
        """Return a copy with the named CRM extracts filtered to rows extracted before ``day``."""
        return self.replace(
            **{name: self[name].filter(~arrived_since_condition(day)) for name in names}
        )

    def signature(self) -> str:
        """Return a fingerprint that changes whenever the files do.

        DataFrame overrides can't be fingerprinted, so a random value is returned if there are any.
        """
        if self._given:
            return uuid4().hex
        folder = Folder(self.spark, self.folder)
        files = [f"{name}.parquet" for name in SCHEMAS]
        return "; ".join(
            [
                folder.path,
                *(
                    f"{file}: {folder.signature(file)}"
                    for file in files
                    if folder.exists(file)
                ),
            ]
        )


def arrived_since_condition(day: date) -> Column:
    """Return a predicate matching CRM rows that reached the landing area on or after ``day``."""
    return F.col("extracted_on") >= day_literal(day)


def normalize_sales(sales: DataFrame) -> DataFrame:
    """Rename ``sls_ord_num`` to ``order_id`` and normalize the order, customer and product join keys."""
    normalized_keys = {
        key: normalize_key(key) for key in ("order_id", "customer_key", "product_key")
    }
    return sales.withColumnRenamed("sls_ord_num", "order_id").withColumns(
        normalized_keys
    )


def read_sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the sales extract in ``source`` with normalized keys, including invalid lines."""
    return normalize_sales(Extracts(spark, source)["crm_sales"])
