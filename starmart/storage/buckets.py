"""Bucket large tables into scratch Parquet as an alternative to a shuffle.

Shuffle files are row-oriented. Bucketed Parquet uses columnar compression, which costs more CPU but a
fraction of the disk and network I/O, and Spark can join and group on the bucket keys without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.sizes import (
    estimate_size_bytes,
    get_max_partition_bytes,
    get_task_memory_bytes,
)
from starmart.session import configured
from starmart.storage.scratch import (
    ZSTD_OPTIONS,
    materialize,
    new_scratch_path,
    get_intermediate_write_options,
)

# Below this row count a shuffle is faster and its size is negligible.
MIN_BUCKETED_ROWS = 5_000_000
# Each task writes one file per bucket. Above this limit the files get too small, so fall back to a shuffle.
MAX_BUCKETS = 256
# In-memory size of a sales line with its dimension attributes, and its minimum size on disk.
MEMORY_ROW_BYTES, STORED_ROW_BYTES = 400, 10
# Buckets are always read in full, and larger pages compress better.
BUCKET_OPTIONS = {"parquet.page.row.count.limit": "200000"}

_settings_lock = RLock()


def get_bucket_count(df: DataFrame) -> int:
    """Apply ``compute_bucket_count`` to a DataFrame that is cheap to count."""
    return compute_bucket_count(df.sparkSession, count_if_large(df))


def count_if_large(df: DataFrame) -> int:
    """Return the row count, or 0 without scanning if the estimated size is too small to justify bucketing."""
    return df.count() if estimate_size_bytes(df) >= MIN_BUCKETED_ROWS else 0


def compute_bucket_count(
    spark: SparkSession, row_count: int, row_bytes: int = MEMORY_ROW_BYTES
) -> int:
    """Return enough buckets to use all cores and sort each bucket in memory, or 0 if a shuffle is preferable."""
    min_buckets = ceil(row_count * row_bytes / get_task_memory_bytes(spark))
    if row_count < MIN_BUCKETED_ROWS or min_buckets > MAX_BUCKETS:
        return 0
    cores = spark.sparkContext.defaultParallelism
    return min(ceil(min_buckets / cores) * cores, MAX_BUCKETS)


def materialize_bucketed(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Materialize ``df`` hash-bucketed by ``keys``, with the same lifetime as other scratch tables."""
    spark = df.sparkSession
    table_name = f"starmart_buckets_{uuid4().hex}"
    with sortable_scans(spark):
        writer = df.write.bucketBy(buckets, *keys).options(
            **get_intermediate_write_options(df)
        )
        writer.saveAsTable(
            table_name,
            "parquet",
            path=new_scratch_path(spark, "buckets"),
            **BUCKET_OPTIONS,
        )
    # Scans only get bucketing metadata from the catalog. The table is external, so dropping it keeps the files.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_distinct(df: DataFrame) -> DataFrame:
    """Deduplicate ``df`` and materialize it to scratch storage, using tasks small enough to avoid spilling."""
    with sortable_scans(df.sparkSession):
        return materialize(df.distinct(), **ZSTD_OPTIONS)


@contextmanager
def sortable_scans(spark: SparkSession) -> Iterator[None]:
    """Configure scans so each task reads one whole bucket, or only as much unbucketed data as it can sort in memory."""
    with _settings_lock:
        max_sortable_bytes = (
            get_task_memory_bytes(spark) // MEMORY_ROW_BYTES * STORED_ROW_BYTES
        )
        settings = {
            "spark.sql.files.maxPartitionBytes": min(
                get_max_partition_bytes(spark), max_sortable_bytes
            ),
            "spark.sql.sources.bucketing.autoBucketedScan.enabled": False,
        }
        with configured(spark, settings):
            yield
