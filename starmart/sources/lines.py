"""Read the raw data lines of input text files.

Spark's CSV reader silently drops whitespace-only lines, and its text reader can't skip a header
without a shuffle to number the lines. Files are therefore read as text, and a single Arrow pass over
a per-line file hash detects where each file begins. Line contents stay in the JVM, and paths are
only sent to Python when the caller uses the file names.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starmart.functions.parsing import strip_carriage_return
from starmart.storage.files import Folder

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str], base: str = ""
) -> DataFrame:
    """Return ``file_name`` and ``line`` for every line under ``path``, skipping headers and empty lines.

    File names are paths relative to the ``base`` URI.
    """
    text_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    uri = F.col("_metadata.file_path")
    file_hash = F.when(
        F.col("_metadata.file_block_start") == 0, F.xxhash64(uri).bitwiseOR(1)
    ).otherwise(0)
    # The result depends on the previous row, so the optimizer must not push filters below this UDF.
    is_header = F.arrow_udf(_flag_header_lines, "boolean").asNondeterministic()

    @F.arrow_udf("string")
    def get_file_name(uris: pa.Array) -> pa.Array:
        encoded = uris.dictionary_encode()
        return pa.array(
            [
                delivered_name(file_uri, base)
                for file_uri in encoded.dictionary.to_pylist()
            ]
        ).take(encoded.indices)

    lines_df = text_df.select(
        get_file_name(uri).alias("file_name"),
        F.col("value").alias("line"),
        file_hash.alias("opened"),
    )
    lines_df = lines_df.filter(~is_header("opened")).drop("opened")
    return lines_df.filter(~F.col("line").isin("", "\r")).withColumn(
        "line", strip_carriage_return(F.col("line"))
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``uri`` and ``file_bytes`` for every non-empty file at or under ``path``, without opening any."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr("_metadata.file_path AS uri", "length AS file_bytes")


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``list_files``, but add the ``file_name`` of the delivery that each file or part file belongs to."""
    file_name_udf = F.udf(
        partial(delivered_name, base=Folder(spark, folder).uri), "string", useArrow=True
    )
    return list_files(spark, folder).withColumn("file_name", file_name_udf("uri"))


def to_spark_path(uri: str) -> str:
    """Decode ``uri`` and escape glob characters so that Spark reads exactly this file."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


def delivered_name(uri: str, base: str) -> str:
    """Return a file's path relative to ``base``, or just its name if it isn't under ``base``.

    Part files of a large delivery take their name from their ``file_name=`` partition folder.
    """
    path, base_path = (
        re.sub(r"^\w[\w+.-]*:(//[^/]*)?", "", location)
        for location in (unquote(uri), base)
    )
    partition_match = re.search(r"(.*)/file_name=([^/]*)/", path)
    folder, name = (
        (partition_match[1], unquote(partition_match[2]))
        if partition_match
        else path.rsplit("/", 1)
    )
    return (
        f"{folder}/{name}".removeprefix(f"{base_path}/")
        if base_path and folder.startswith(f"{base_path}/")
        else name
    )


def _flag_header_lines(opened_files: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag the first line of each file.

    Each input value is the file's hash if the line is in the file's first split, and 0 otherwise.
    """
    previous_hash = np.zeros(1, np.int64)
    for batch in opened_files:
        hashes = np.concatenate([previous_hash, batch.to_numpy()])
        yield pa.array((hashes[1:] != 0) & (hashes[1:] != hashes[:-1]))
        previous_hash = hashes[-1:]
