"""Strict parsing of raw source text.

Spark's casts are lenient: they trim spaces, drop a third decimal, and accept ``1e3`` or ``2024-1``.
To avoid silent coercion during a load, each value must match its type's pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schema import MONEY_TYPE

TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    MONEY_TYPE: r"-?[0-9]+(\.[0-9]{1,2})?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def matches_type_pattern(text: Column, data_type: str) -> Column:
    """Check whether ``text`` matches the format of ``data_type``, without checking its range."""
    return text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z")


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is empty, malformed, out of range or an invalid date."""
    if data_type == "string":
        return F.when(text != "", text)
    is_valid = matches_type_pattern(text, data_type)
    if data_type == "date":
        is_valid &= ~text.startswith("0000")
    return F.when(is_valid, text.try_cast(data_type))


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column | str) -> Column:
    """Split a line on every comma, treating quotes as literal characters."""
    return F.split(line, ",", -1)
