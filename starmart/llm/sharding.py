"""Hilbert curve sharding, so that a filter on any clustering column can skip most files.

Each column is bucketed by its exact quantiles, rows are sorted by the Hilbert index of their cell,
and the sorted rows are split into contiguous ranges. The split uses global row position, so even a
skewed cell that holds a third of the rows is spread across shards and tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.hilbert import hilbert_index
from starmart.llm.rows import pack_row, quoted, unpack_row
from starmart.operators.ordering import number_rows, with_running_total
from starmart.session import run_concurrently

MAX_BITS = 12


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    weight: str | None = None,
    tiebreakers: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and ``slot``, the zero-based row number within the shard.

    Shard row counts differ by at most one. With a ``weight`` column, each shard's total instead differs
    from the mean by at most one row's weight; null and negative weights count as 0. ``dimensions``
    may have any orderable type, and nulls sort first. Rows in one cell are ordered by ``tiebreakers``,
    and duplicate rows get consecutive slots. Result columns replace input columns of the same name,
    and empty input returns no rows. All columns are shuffled, so drop unneeded text columns first.
    """
    if num_shards < 1 or not 1 <= bits <= MAX_BITS:
        raise ValueError(
            f"there must be a shard, and 1 to {MAX_BITS} bits per dimension"
        )
    row_weight = (
        F.greatest(quoted(weight).cast("bigint"), F.lit(0)) if weight else F.lit(0)
    )
    count, total = rows.agg(F.count("*"), F.sum(row_weight)).first()
    cells = run_concurrently(
        rows.sparkSession,
        *(partial(_quantile_cell, rows, name, count, bits) for name in dimensions),
    )
    axes = {f"axis_{i}": cell for i, cell in enumerate(cells)}
    indexed = rows.select(
        pack_row(rows.columns),
        row_weight.alias("size"),
        *(axes[name].alias(name) for name in axes),
    )
    indexed = indexed.withColumn(
        "curve_index", hilbert_index(list(map(F.col, axes)), bits)
    ).drop(*axes)
    order = ["curve_index", *(F.col("row")[name] for name in tiebreakers)]
    sharded = (
        _shard_by_weight(indexed, order, num_shards, total)
        if total
        else _shard_by_row_count(indexed, order, num_shards, count)
    )
    return unpack_row(
        sharded,
        {
            "curve_index": F.col("curve_index"),
            "shard": F.col("shard"),
            "slot": F.col("slot"),
        },
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``. Each file is a contiguous curve range in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (``rows``) and per-dimension ``min`` and ``max``, for shard pruning."""

    def min_max(name: str) -> Column:
        return F.struct(
            F.min(quoted(name)).alias("min"), F.max(quoted(name)).alias("max")
        ).alias(name)

    return sharded.groupBy("shard").agg(
        F.count("*").alias("rows"), *map(min_max, dimensions)
    )


def _quantile_cell(rows: DataFrame, dimension: str, count: int, bits: int) -> Column:
    """Map each value to its quantile cell: the fraction of rows before its middle row, quantised to ``bits`` bits."""
    value_counts = rows.groupBy(quoted(dimension).alias("value")).count()
    cell = F.expr(f"(2 * through - count) * {1 << bits} div {2 * max(count, 1)}").cast(
        "int"
    )
    cumulative = with_running_total(value_counts, ["value"], "count", "through").filter(
        F.isnotnull("value")
    )
    cell_starts = sorted(cumulative.groupBy(cell).agg(F.min("value")).collect())
    if not cell_starts:
        return F.lit(0)
    lower_bounds = F.array(*(F.lit(value) for _, value in cell_starts))

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(lower_bounds, index + step - 1) <= quoted(dimension), index + step
        ).otherwise(index)

    index = F.aggregate(
        F.lit([1 << bit for bit in range(bits, -1, -1)]), F.lit(0), binary_search_step
    )
    return F.get(
        F.expr(f"array(0, {', '.join(str(cell_id) for cell_id, _ in cell_starts)})"),
        index,
    )


def _shard_by_row_count(
    df: DataFrame, order: list, num_shards: int, count: int
) -> DataFrame:
    shard = F.expr(f"position * {num_shards} div {max(count, 1)}").cast("int")
    slot = F.expr(
        f"position - (bigint(shard) * {count} + {num_shards - 1}) div {num_shards}"
    )
    return (
        number_rows(df, order, "position", start=0)
        .withColumn("shard", shard)
        .withColumn("slot", slot)
    )


def _shard_by_weight(
    df: DataFrame, order: list, num_shards: int, total_weight: int
) -> DataFrame:
    midpoint_shard = f"CAST(2 * through - size AS decimal(20, 0)) * {num_shards} div {2 * total_weight}"
    cumulative = with_running_total(df, order, "size", "through")
    sharded = cumulative.withColumn(
        "shard", F.expr(f"int(least({midpoint_shard}, {num_shards - 1}))")
    )
    shard_starts = F.broadcast(
        sharded.groupBy("shard").agg(F.min("position").alias("first"))
    )
    return sharded.join(shard_starts, "shard").withColumn(
        "slot", F.col("position") - F.col("first")
    )
