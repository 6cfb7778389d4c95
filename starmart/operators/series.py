"""Gap filling for time series."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.storage.scratch import materialize


def fill_gaps(
    totals_df: DataFrame,
    key: str,
    date_column: str,
    step: Literal["day", "month"],
    spanned_by: str = "true",
) -> DataFrame:
    """Return a row for every ``key`` at every ``step`` of a common date range, with nulls in the added rows.

    ``totals_df`` has one row per key and date. The range runs from the earliest to the latest row
    matching the ``spanned_by`` predicate, and rows outside it are dropped.
    """
    totals_df = materialize(totals_df)
    date_sequence = F.sequence(
        F.min(date_column), F.max(date_column), F.expr(f"INTERVAL 1 {step}")
    )
    dates = totals_df.filter(spanned_by).agg(date_sequence).scalar()
    date_spine_df = (
        totals_df.select(key)
        .distinct()
        .withColumn(date_column, dates)
        .withColumn(date_column, F.explode(date_column))
    )
    return date_spine_df.join(totals_df, [key, date_column], "left")
