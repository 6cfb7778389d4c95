"""Operators for versioned records: latest-record deduplication, SCD Type 2 validity periods and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR, DateRange, month_index
from starmart.operators.joins import lookup_join

# Keys with at least this many periods are joined on month as well as on key.
LONG_HISTORY_PERIODS = 64
# Keys with long histories are tracked by a hash of this many bits, which bounds the size of the IN list.
HISTORY_HASH_BITS = 20


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by ``order``, treating null as the oldest value.

    This uses an aggregate rather than a window, so each task shuffles one row per key however many
    versions the key has.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order))
    return df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def rebuild_periods(versions_df: DataFrame, key: str) -> DataFrame:
    """Set ``end_date`` to the day before the key's next ``start_date``; the last period stays open-ended.

    ``versions_df`` has one row per key and day, which bounds each window partition by the number of days.
    """
    next_start = F.lead("start_date").over(
        Window.partitionBy(key).orderBy("start_date")
    )
    return versions_df.withColumn("end_date", F.date_sub(next_start, 1)).withColumn(
        "is_current", F.isnull("end_date")
    )


def build_full_history(
    dimension_df: DataFrame, periods_df: DataFrame, key: str
) -> DataFrame:
    """Join each dimension member to its periods, adding a null placeholder period for all time before its first.

    Every date then matches exactly one row of a known member, so a single ``as_of_join`` fetches both
    the member and its effective version, and the large side is shuffled once instead of twice.
    """
    value_columns = [
        column for column in periods_df.columns if column not in (key, "end_date")
    ]
    is_first = F.col("start_date") == F.min("start_date").over(Window.partitionBy(key))
    real_period_flags = F.when(F.col("_first"), F.lit([False, True])).otherwise(
        F.lit([True])
    )
    is_real_period = F.col("_real")
    return (
        dimension_df.join(periods_df, key, "left")
        .withColumn("_first", is_first)
        .withColumn("_real", F.explode(real_period_flags))
        .withColumn(
            "end_date",
            F.when(is_real_period, F.col("end_date")).otherwise(
                F.date_sub("start_date", 1)
            ),
        )
        .withColumns(
            {column: F.when(is_real_period, F.col(column)) for column in value_columns}
        )
        .drop("_first", "_real")
    )


def has_long_history(periods_df: DataFrame, key: str) -> Column:
    """Return a predicate matching every ``key`` with many periods, plus a few false positives from hash collisions."""
    hash_expr = f"pmod(hash(`{key}`), {1 << HISTORY_HASH_BITS})"
    long_histories_df = (
        periods_df.groupBy(key).count().filter(F.col("count") >= LONG_HISTORY_PERIODS)
    )
    hash_values = ", ".join(
        str(row[0])
        for row in long_histories_df.selectExpr(hash_expr).distinct().collect()
    )
    return F.expr(f"{hash_expr} IN ({hash_values or -1})")


def as_of_join(
    df: DataFrame,
    periods_df: DataFrame,
    key: str,
    day: str,
    *,
    calendar: DateRange = CALENDAR,
    keys_from: DataFrame | None = None,
    is_long: Column | None = None,
    buckets: int = 0,
    clustered: bool = False,
) -> DataFrame:
    """Left-join each row to the period of its ``key`` that contains its ``day``, with nulls if there is none.

    Periods run from ``start_date`` to ``end_date`` inclusive and don't overlap, so no row is dropped
    or duplicated. A null start or end is unbounded; a null day matches only a null start.

    Each row is compared with every period of its key. For long histories the month is added to the
    join key, leaving at most 31 comparisons. Dates outside ``calendar`` are clamped to its first or last
    month, so the calendar affects only performance. To join the same periods repeatedly, pass the result of
    ``has_long_history`` as ``is_long``. See ``lookup_join`` for ``keys_from``, ``buckets`` and ``clustered``.
    """
    is_long = has_long_history(periods_df, key) if is_long is None else is_long
    first_month, last_month = (
        F.lit(bound.year * 12 + bound.month)
        for bound in (calendar.first, calendar.last)
    )

    def build_month_key(column: str, default: Column) -> Column:
        clamped = F.least(
            F.greatest(F.coalesce(month_index(column), default), first_month),
            last_month,
        )
        return F.when(is_long, clamped).otherwise(0)

    monthly_periods_df = periods_df.withColumn(
        "_month",
        F.explode(
            F.sequence(
                build_month_key("start_date", first_month),
                build_month_key("end_date", last_month),
            )
        ),
    )
    has_started = F.isnull("start_date") | (F.col("start_date") <= F.col(day))
    has_not_ended = (
        F.isnull("end_date") | F.isnull(day) | (F.col(day) <= F.col("end_date"))
    )
    keyed_df, keys_df = (
        input_df.withColumn("_month", build_month_key(day, first_month))
        for input_df in (df, keys_from or df)
    )
    join_options = {
        "spread_by": [day],
        "keys_from": keys_df,
        "buckets": buckets,
        "clustered": clustered,
    }
    return lookup_join(
        keyed_df,
        monthly_periods_df,
        [key, "_month"],
        where=has_started & has_not_ended,
        **join_options,
    ).drop("_month")
