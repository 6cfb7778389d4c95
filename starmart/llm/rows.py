"""Shared input and output conventions for document operators.

An operator reads ``doc_id`` and ``text``, ignores other columns, and returns ``doc_id``, any requested
passthrough columns, and its result columns. Passthrough columns are packed into one struct during
processing, so they can't collide with intermediate columns; a result column replaces a passthrough
column of the same name. Ids may be duplicated or null: every input row gets its own result. Null text
is treated as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm.bitmap import filter_possible_matches, filter_definite_non_matches
from starmart.operators.joins import lookup_join
from starmart.operators.sizes import fits_broadcast
from starmart.storage.scratch import materialize

ROW = "row"
ROW_KEY = "row_key"


def quoted(name: str) -> Column:
    """Return the column ``name``, backtick-quoted so that it may contain special characters."""
    return F.col(f"`{name.replace('`', '``')}`")


def pack_row(names: Iterable[str]) -> Column:
    """Pack the named columns into the ``row`` struct."""
    return F.struct(*map(quoted, dict.fromkeys(names))).alias(ROW)


def select_row_and_text(
    docs: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the ``row`` struct and ``text``, replacing null text with an empty string."""
    return docs.select(
        pack_row(["doc_id", *passthrough_cols]),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def unpack_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Select the fields of ``row`` as top-level columns, followed by ``results``."""
    fields = (
        F.col(ROW)[name].alias(name)
        for name in df.schema[ROW].dataType.names
        if name.lower() not in results
    )
    return df.select(*fields, *(value.alias(name) for name, value in results.items()))


def columns(*names: str) -> dict[str, Column]:
    """Map each name to the column of that name, for use as ``results`` in ``unpack_row``."""
    return {name: F.col(name) for name in names}


def row_schema_with(df: DataFrame, extra_ddl: str) -> StructType:
    """Build a schema from the ``row`` field of ``df`` and the columns declared in ``extra_ddl``."""
    return StructType([df.schema[ROW], *StructType.fromDDL(extra_ddl)])


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so the optimizer can't inline it into every downstream filter."""
    return F.explode_outer(F.array(expr))


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A to Z in ``text``, with a fast path for pure ASCII strings."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, built from the id and a text hash, to distinguish documents with duplicate or null ids."""
    return docs.withColumn(ROW_KEY, _row_key())


def filter_documents(
    docs: DataFrame, results: DataFrame, keep_condition: Column
) -> DataFrame:
    """Keep the ``docs`` for which ``keep_condition`` holds in ``results``, an operator's output with ``row_key``.

    Rows with the same id and text are deduplicated. Only rejected and duplicate keys are joined to the
    documents. If they are too large to broadcast, a bitmap prefilter lets the other documents skip the shuffle.
    """
    key_stats = results.groupBy(ROW_KEY).agg(
        F.bool_or(keep_condition).alias("stays"), F.count("*").alias("repeats")
    )
    flagged = materialize(key_stats.filter("NOT stays OR repeats > 1").drop("repeats"))
    keyed_docs = docs.select(pack_row(docs.columns), _row_key().alias(ROW_KEY))
    flagged_keys = flagged.select(ROW_KEY)
    candidates = filter_possible_matches(keyed_docs, flagged_keys, ROW_KEY)
    if fits_broadcast(flagged_keys):
        retained = keyed_docs.join(F.broadcast(flagged_keys), ROW_KEY, "anti")
    else:
        false_positives = lookup_join(
            candidates, flagged_keys, ROW_KEY, "anti", keys_from=keyed_docs
        )
        retained = filter_definite_non_matches(
            keyed_docs, flagged_keys, ROW_KEY
        ).unionByName(false_positives)
    duplicate_keys = flagged.filter("stays").select(ROW_KEY)
    if not duplicate_keys.isEmpty():
        retained = retained.unionByName(
            lookup_join(candidates, duplicate_keys, ROW_KEY, "semi").dropDuplicates(
                [ROW_KEY]
            )
        )
    return unpack_row(retained, {})


def _row_key() -> Column:
    return F.concat_ws(
        ":",
        F.col("doc_id").cast("string"),
        F.hex(F.xxhash64(F.coalesce("text", F.lit("")))),
    )
