"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned and sorted. Each partition is numbered or summed independently and then
offset by the totals of the preceding partitions, which requires one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starmart.storage.buckets import materialize_bucketed
from starmart.storage.scratch import checkpoint_reliably

SortOrder = Sequence[Column | str]

SAMPLES_PER_RANGE = 200


def range_partition(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition ``rows`` by ``order``.

    The input partition ID breaks ties, so a very large group of equal rows spans several partitions.
    Unlike a random number, it is stable across task retries.
    """
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .drop("_origin")
    )


def sorted_buckets(
    rows: DataFrame, order: Sequence[str], buckets: int, row_count: int
) -> DataFrame:
    """Like ``range_partition``, but each range is a sorted bucket, and the buckets are in no particular order.

    Create and read the result inside ``sortable_scans``, where each task reads one bucket.
    """
    keyed_df = rows.withColumn(
        "_key", F.struct(*order, F.spark_partition_id().alias("_origin"))
    )
    sample_df = keyed_df.sample(
        fraction=min(SAMPLES_PER_RANGE * buckets / row_count, 1.0), seed=0
    )
    bounds = _compute_range_bounds(sample_df, "_key", buckets)
    ranged_df = keyed_df.withColumn("_range", F.lit(0))
    for step in (1 << bit for bit in reversed(range((buckets - 1).bit_length()))):
        is_at_or_above_bound = F.col("_key") >= F.get(
            bounds, F.col("_range") + step - 1
        )
        ranged_df = ranged_df.withColumn(
            "_range", F.col("_range") + F.when(is_at_or_above_bound, step).otherwise(0)
        )

    # Buckets are assigned by hash, so label each range with a number that hashes to a distinct bucket.
    candidate_labels_df = rows.sparkSession.range(SAMPLES_PER_RANGE * buckets)
    labels = sorted(
        row[1]
        for row in candidate_labels_df.groupBy(F.pmod(F.hash("id"), F.lit(buckets)))
        .min("id")
        .collect()
    )
    labelled_df = ranged_df.select(
        *rows.columns, F.get(F.lit(labels), "_range").cast("bigint").alias("_label")
    )
    return (
        materialize_bucketed(labelled_df, ["_label"], buckets)
        .sortWithinPartitions(*order, "_label")
        .drop("_label")
    )


def number_rows(
    rows: DataFrame, order: SortOrder, output_column: str, start: int = 1
) -> DataFrame:
    """Add ``output_column``, a consecutive bigint row number in ``order`` beginning at ``start``.

    The output partitions follow the same order. If ``order`` has no ties, the numbering is
    deterministic regardless of how the input was partitioned or shuffled.
    """
    sorted_df = _checkpoint_sorted_ranges(rows, order)
    partition_stats = _collect_partition_stats(sorted_df)
    return sorted_df.withColumn(
        output_column, _global_position(partition_stats, start)
    ).drop("_range", "_serial")


def with_running_total(
    rows: DataFrame,
    order: SortOrder,
    value_column: str,
    output_column: str,
    position_column: str = "position",
) -> DataFrame:
    """Add the 1-based ``position_column`` and ``output_column``, the exact cumulative sum of ``value_column`` in ``order``."""
    sorted_df = _checkpoint_sorted_ranges(rows, order)
    amount = F.coalesce(value_column, F.lit(0))
    partition_stats = _collect_partition_stats(sorted_df, F.sum(amount).alias("total"))
    window = (
        Window.partitionBy("_range")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed_df = sorted_df.withColumns(
        {
            position_column: _global_position(partition_stats, 1),
            output_column: F.sum(amount).over(window),
        }
    )
    with localcontext(prec=76):
        prefix_sums = list(
            accumulate((stats["total"] for stats in partition_stats), initial=0)
        )
    offset = _lookup_by_range(
        partition_stats, prefix_sums, dict(summed_df.dtypes)[output_column]
    )
    return summed_df.withColumn(output_column, F.col(output_column) + offset).drop(
        "_range", "_serial"
    )


def _compute_range_bounds(sample_df: DataFrame, key: str, num_ranges: int) -> Column:
    """Return a literal array of the ``key`` struct values that split ``sample_df`` into ``num_ranges`` equal ranges."""
    keys_df = sample_df.agg(F.sort_array(F.collect_list(key)).alias("keys"))
    bounds = F.expr(
        f"transform(sequence(1, {num_ranges}), cut -> get(keys, int(cut * size(keys) / {num_ranges})))"
    )
    return F.from_json(
        F.lit(keys_df.select(F.to_json(bounds)).first()[0]),
        ArrayType(sample_df.schema[key].dataType),
    )


def _checkpoint_sorted_ranges(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition, sort and checkpoint ``rows``, since every action would otherwise resample the range bounds."""
    sorted_df = range_partition(rows, order).sortWithinPartitions(*order)
    return checkpoint_reliably(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def _collect_partition_stats(sorted_df: DataFrame, *aggregates: Column) -> list:
    """Collect one summary row per shuffle partition, in range order."""
    stats_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first"), *aggregates
    )
    return sorted(stats_df.collect())


def _global_position(partition_stats: list, start: int) -> Column:
    start_positions = accumulate(
        (stats["size"] for stats in partition_stats), initial=start
    )
    offsets = [
        first_position - stats["first"]
        for first_position, stats in zip(start_positions, partition_stats)
    ]
    return F.col("_serial") + _lookup_by_range(partition_stats, offsets, "bigint")


def _lookup_by_range(partition_stats: list, values: list, data_type: str) -> Column:
    """Look up each row's entry of ``values`` in a literal array indexed by its range partition."""
    values_by_range = {
        stats["_range"]: value for stats, value in zip(partition_stats, values)
    }
    values_csv = ",".join(
        str(values_by_range.get(index, 0))
        for index in range(max(values_by_range, default=0) + 1)
    )
    return F.get(F.split(F.lit(values_csv), ",").cast(f"array<{data_type}>"), "_range")
