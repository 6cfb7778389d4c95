"""Write tables with partitioning, clustering and Bloom filters to enable data skipping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.offsets import decode_offsets, encode_offsets
from starmart.operators.ordering import range_partition, sorted_buckets
from starmart.schema import Table
from starmart.storage.buckets import (
    compute_bucket_count,
    count_if_large,
    sortable_scans,
)
from starmart.storage.scratch import ZSTD_OPTIONS

# Parquet caps a Bloom filter at 1 MB per row group, which a default-sized row group of narrow rows would saturate.
BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.block.row.count.limit": 800_000,
}
# Number of candidate filter sizes, halving from 1 MB to 1 KB; Parquet picks the smallest that fits. With fewer,
# a small batch's filter would be larger than its data, and compaction would mistake it for a large batch.
BLOOM_FILTER_SIZES = 11


def write_clustered(
    df: DataFrame, table: Table, path: str, *, in_order: bool = False
) -> None:
    """Write ``df`` to the new folder ``path`` using the layout declared by ``table``.

    Sorted tables are range-partitioned evenly and others are rebalanced, so a skewed partition or
    key is written by many tasks. For a large partitioned table the ranges are buckets, each small
    enough to sort in memory.
    """
    partition_cols = []
    if table.partition:
        partition_cols = [table.partition.name]
        df = df.withColumn(
            table.partition.name,
            F.expr(table.partition.expression).cast(table.partition.type),
        )
    row_count = (
        count_if_large(df) if partition_cols and table.sort_by and not in_order else 0
    )
    if num_buckets := compute_bucket_count(df.sparkSession, row_count):
        with sortable_scans(df.sparkSession):
            bucketed_df = sorted_buckets(
                encode_offsets(df, table.bases),
                [*partition_cols, *table.sort_by],
                num_buckets,
                row_count,
            )
            _write(
                decode_offsets(bucketed_df, table.bases), table, partition_cols, path
            )
        return
    if not in_order:
        df = _repartition_for_write(df, partition_cols, table.sort_by)
    if table.sort_by:
        df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
    _write(df, table, partition_cols, path)


def _write(df: DataFrame, table: Table, partition_cols: list[str], path: str) -> None:
    writer = df.write.partitionBy(*partition_cols).options(**ZSTD_OPTIONS)
    for column in table.bloom_filters:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True).options(
            **BLOOM_FILTER_OPTIONS
        )
        writer = writer.option(
            f"parquet.bloom.filter.candidates.number#{column}", BLOOM_FILTER_SIZES
        )
    writer.parquet(path)


def _repartition_for_write(
    df: DataFrame, partition_cols: list[str], sort_by: tuple[str, ...]
) -> DataFrame:
    if sort_by:
        return range_partition(df, [*partition_cols, *sort_by])
    return df.hint("rebalance", *partition_cols) if partition_cols else df
