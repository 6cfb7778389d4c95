"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import plain_sql
from starmart.session import create_literal_df

SYLLABLES = {
    "en": "the ing and er th st ou wh ly".split(),
    "de": "sch ung ein über keit ß ver ich".split(),
    "fr": "eau é que ment ç oi aux lle".split(),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "row key count digest content score serial shard slot size fingerprint length start blocked lists".split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate deterministic pseudo-text from the syllables of ``language``."""
    random = Random(seed)
    return " ".join(
        "".join(random.choices(SYLLABLES[language], k=random.randint(1, 4)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 400_000)
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "One"),
    (905, "ÉCOLE İstanbul ΟΔΟΣ straße é 日本語 😀\x00 no break wide\x1cfile"),
    (906, "a row that came twice"),
    (906, "a row that came twice"),
    (907, "one id"),
    (907, "with two texts"),
    (None, "a text without an id"),
    (-5, "12 345 ... !!!"),
]


def make_documents_df(
    spark: SparkSession,
    rows: Sequence[Sequence],
    extra_schema: str = "",
    partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame from ``rows`` of ID, text and any ``extra_schema`` columns, plus the conflicting columns."""
    df = create_literal_df(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
    )
    return with_conflicting_columns(df).repartition(partitions, "doc_id")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS`` that ``df`` lacks."""
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def to_ascii_lower_bytes(text: str | None) -> bytes:
    """Encode ``text`` as UTF-8 and lowercase only ASCII letters, treating null as empty."""
    return (text or "").encode().lower()


def run_reference_sql(source: str, name: str) -> pa.Table:
    """Run the reference SQL statement ``name`` in DuckDB against the corpus tables in ``source``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        return connection.sql(plain_sql.build_statement(name)).to_arrow_table()
