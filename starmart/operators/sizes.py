"""DataFrame size estimates and memory limits for choosing join and sort strategies."""

from __future__ import annotations

import re
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from starmart.session import is_local

# Maximum on-disk size of a broadcast candidate when the session sets no threshold.
DEFAULT_BROADCAST_THRESHOLD = "64m"
# Limits on a broadcast's uncompressed size, in bytes and as a fraction of process memory.
MAX_BROADCAST_BYTES = 512 << 20
MAX_BROADCAST_SHARE = 1 / 16
# Maximum on-disk bytes that one task builds into a hash table.
HASH_TABLE_BYTES = 32 << 20
# Target size of a sample, and of the files it is drawn from. The minimum fractions guard against
# size estimates that are far too high.
SAMPLE_BYTES = 4 << 20
SAMPLED_FILE_BYTES = 16 << 30
MIN_ROW_SHARE, MIN_FILE_SHARE = 1e-4, 0.01
# Fraction of the heap available to running tasks, and the executor core count when the session sets none.
WORKING_SHARE, DEFAULT_EXECUTOR_CORES = 0.5, "4"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for stored tables but far too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_in_memory_bytes(df: DataFrame) -> int:
    """Scan ``df`` to measure the memory it would use in a hash table."""
    row_bytes = sum(
        (
            _estimate_value_bytes(df[index], field.dataType)
            for index, field in enumerate(df.schema)
        ),
        F.lit(32),
    )
    return df.agg(F.sum(row_bytes)).collect()[0][0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``, and small in memory.

    The threshold applies to compressed files, which can unpack to many times their size.
    """
    spark = df.sparkSession
    threshold = _parse_bytes(
        spark.conf.get(
            "spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_THRESHOLD
        )
    )
    return estimate_size_bytes(df) <= threshold and measure_in_memory_bytes(
        df
    ) <= broadcast_memory(spark)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is small enough to broadcast."""
    return F.broadcast(df) if fits_broadcast(df) else df


def broadcast_memory(spark: SparkSession) -> int:
    """Return the maximum bytes one broadcast may use on the driver and on each executor."""
    config_keys = ["spark.driver.memory"] + (
        [] if is_local(spark) else ["spark.executor.memory"]
    )
    memory_bytes = min(
        _parse_bytes(spark.conf.get(config_key, "1g"), "m")
        for config_key in config_keys
    )
    return min(MAX_BROADCAST_BYTES, int(memory_bytes * MAX_BROADCAST_SHARE))


def get_task_memory_bytes(spark: SparkSession) -> int:
    """Return the bytes one task can sort or aggregate without spilling while all cores are busy."""
    if is_local(spark):
        config_key = "spark.driver.memory"
        cores = spark.sparkContext.defaultParallelism
    else:
        config_key = "spark.executor.memory"
        cores = int(spark.conf.get("spark.executor.cores", DEFAULT_EXECUTOR_CORES))
    return int(
        _parse_bytes(spark.conf.get(config_key, "1g"), "m") * WORKING_SHARE / cores
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of input files that one task reads."""
    return _parse_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))


def fits_hash_tables(df: DataFrame, num_tasks: int) -> bool:
    """Return whether ``df``, split evenly across ``num_tasks``, fits in each task's in-memory hash table."""
    return estimate_size_bytes(df) <= HASH_TABLE_BYTES * num_tasks


def sample_for_planning(df: DataFrame) -> DataFrame:
    """Sample enough of ``df`` to plan a join. For a very large stored table, most files are skipped."""
    size = estimate_size_bytes(df)
    file_sampling_factor = min(size // SAMPLED_FILE_BYTES, round(1 / MIN_FILE_SHARE))
    if file_sampling_factor > 1:
        # Only DataFrames read directly from files have file path metadata.
        with suppress(AnalysisException):
            df = df.filter(
                F.xxhash64(df.metadataColumn("_metadata")["file_path"])
                % file_sampling_factor
                == 0
            )
            size //= file_sampling_factor
    return df.sample(
        fraction=max(SAMPLE_BYTES / max(size, SAMPLE_BYTES), MIN_ROW_SHARE), seed=0
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value).cast("bigint")
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.expr("0L"),
            lambda size, element: size
            + _estimate_value_bytes(element, kind.elementType),
        )
    elif isinstance(kind, StructType):
        return 16 + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    else:
        return 16
    return 16 + F.coalesce(payload_bytes, F.lit(0))


def _parse_bytes(size: str, default_unit: str = "b") -> int:
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([bkmgtp]?)b?", size.strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or default_unit)
