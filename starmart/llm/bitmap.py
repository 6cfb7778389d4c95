"""Bloom-style bitmap filter that drops rows with no join match before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.sizes import broadcast_memory

# Memory used by one 64-bit bitmap word in a broadcast hash table.
WORD_BYTES = 64


def filter_possible_matches(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows of ``df`` whose ``key`` occurs in ``keys_df``, plus some false positives.

    The keys are hashed into a fixed-size bitmap, so it can always be broadcast.
    The false positive rate rises as the bitmap fills, but there are no false negatives.
    """
    return _probe_bitmap(df, keys_df, key, "semi")


def filter_definite_non_matches(
    df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Return exactly the rows of ``df`` that ``filter_possible_matches`` drops."""
    return _probe_bitmap(df, keys_df, key, "anti")


def _probe_bitmap(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    num_words = broadcast_memory(df.sparkSession) // WORD_BYTES
    word_index = F.shiftrightunsigned(F.xxhash64(key), 6) % num_words
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bitmap_df),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0),
        how,
    )
