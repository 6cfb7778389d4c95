"""Cleaning of free text, keys and codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each standard value maps to the upper-case source codes that represent it.
GENDERS = {"Male": ("M", "MALE"), "Female": ("F", "FEMALE")}
MARITAL_STATUSES = {"Single": ("S", "SINGLE"), "Married": ("M", "MARRIED")}


def clean_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    # Making the branch value non-nullable lets the optimizer reduce a null check to the comparison,
    # so filters pushed down to the scan don't upper-case every key a second time.
    trimmed = F.trim(F.coalesce(text, F.lit("")))
    return F.when(trimmed != "", trimmed)


def normalize_key(key: Column | str) -> Column:
    """Trim and upper-case a key or code for matching, returning null if it is blank."""
    return F.upper(clean_text(key))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last name with a space, returning null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def standardize_gender(code: Column | str) -> Column:
    """Map a code to ``Male`` or ``Female``. Unknown codes become null so callers can fall back to another source."""
    return _standardize(code, GENDERS)


def standardize_marital(code: Column | str) -> Column:
    """Map a code to ``Single`` or ``Married``. Unknown codes become null."""
    return _standardize(code, MARITAL_STATUSES)


def category_code(product_key: Column | str) -> Column:
    """Extract the category code from a normalised product key, e.g. ``AB_CD`` from ``AB-CD-123``."""
    return F.replace(F.substring(product_key, 1, 5), F.lit("-"), F.lit("_"))


def join_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true ``conditions`` in order, or an empty string if none is true."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def _standardize(
    code: Column | str, codes_by_value: Mapping[str, tuple[str, ...]]
) -> Column:
    normalized = normalize_key(code)
    return F.coalesce(
        *(
            F.when(normalized.isin(*codes), value)
            for value, codes in codes_by_value.items()
        )
    )
