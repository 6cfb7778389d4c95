"""Intermediate results stored under ``spark.checkpoint.dir`` so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.session import is_local
from starmart.storage.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Parquet options for tables that scale with the number of sales lines or dimension members.
ZSTD_OPTIONS = {"compression": "zstd"}
# Column name suffixes for IDs, keys and order numbers.
IDENTIFIER_SUFFIXES = ("_id", "_key", "_num")

_lock = Lock()
_application_folders: dict[tuple[str, str], str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not folder:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            folder = Folder(spark, f"file:{tempfile.gettempdir()}").make_temporary(
                "starmart"
            )
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else on application exit."""
    return (
        f"{_step_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block when it exits, so that a long run doesn't fill the disk."""
    with Folder(spark, _get_application_folder(spark)).temporary("step") as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def get_intermediate_write_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet options for large intermediate data written as small files and read back in full.

    Measures and attributes repeat even within a small file, so they use dictionary encoding.
    Identifiers and dates rarely repeat and are smaller without it.
    """
    high_cardinality_cols = (
        name
        for name, dtype in df.dtypes
        if dtype == "date" or name.endswith(IDENTIFIER_SUFFIXES)
    )
    no_dictionary_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in high_cardinality_cols
    }
    return (
        ZSTD_OPTIONS
        | {"parquet.compression.codec.zstd.level": "6"}
        | no_dictionary_options
    )


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back, giving later plans size statistics and column pruning."""
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, which preserves partitioning and ordering."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    with _lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = Folder(
                spark, shared_folder
            ).make_temporary("starmart")
        return _application_folders[cache_key]
