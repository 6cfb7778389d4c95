"""Delta encoding of columns as offsets from other columns in the same row.

A ship date has thousands of distinct values, but its offset from the order date has few, so it
compresses much better. The encoding is lossless for offsets of any size and preserves nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each int or date column to the base columns whose sum approximates it. The first base must have its type.
OffsetBases = Mapping[str, Sequence[str]]


def encode_offsets(df: DataFrame, bases: OffsetBases) -> DataFrame:
    """Replace each column in ``bases`` with its offset, if ``df`` has both the column and all its base columns."""
    dtypes = dict(df.dtypes)
    for column, base_columns in bases.items():
        if (
            {column, *base_columns} <= dtypes.keys()
            and dtypes[column] == dtypes[base_columns[0]]
            and dtypes[column] in ("int", "date")
        ):
            offset = _to_bigint(column, dtypes) - _sum_columns(base_columns, dtypes)
            df = df.withColumn(column, offset).withColumnRenamed(
                column, _offset_name(column)
            )
    return df


def decode_offsets(df: DataFrame, bases: OffsetBases) -> DataFrame:
    """Reverse ``encode_offsets``. The base columns must be unchanged since encoding."""
    dtypes = dict(df.dtypes)
    for column, base_columns in bases.items():
        if (offset_column := _offset_name(column)) in dtypes:
            int_value = (
                F.col(offset_column) + _sum_columns(base_columns, dtypes)
            ).cast("int")
            value = (
                F.date_from_unix_date(int_value)
                if dtypes[base_columns[0]] == "date"
                else int_value
            )
            df = df.withColumn(offset_column, value).withColumnRenamed(
                offset_column, column
            )
    return df


def _offset_name(column: str) -> str:
    return f"_{column}_offset"


def _to_bigint(column: str, dtypes: Mapping[str, str]) -> Column:
    return (F.unix_date(column) if dtypes[column] == "date" else F.col(column)).cast(
        "bigint"
    )


def _sum_columns(columns: Sequence[str], dtypes: Mapping[str, str]) -> Column:
    return sum(F.coalesce(_to_bigint(column, dtypes), F.lit(0)) for column in columns)
