"""Sum model weights for each text, supporting models that are too large to broadcast.

Keys such as words have a highly skewed distribution. The weights of the most frequent keys (the
head) are broadcast, up to a fixed byte budget, and summed map-side. Only the remaining keys (the
tail) are shuffled and joined to the full model. The sums don't depend on the head/tail cutoff, and
the hot keys that would skew the join never reach it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import group_into_lists, slices, small_arrow_batches
from starmart.llm.rows import ROW, row_schema_with
from starmart.operators.joins import lookup_join
from starmart.session import run_concurrently
from starmart.storage.scratch import materialize

# Maximum broadcast size per model.
HEAD_BYTES = 16 << 20
# Use smaller slices here because each task holds the broadcast heads in addition to its working arrays.
SLICE_BYTES = 256 << 10

# Extracts keys from texts as one or more (keys, text index of each key) chunks, each ordered by text index.
KeyExtractor = Callable[[pa.Array], Iterable[tuple[pa.Array, np.ndarray]]]
# A unique integer ID per key, the original keys if those IDs are hashes, and the weights of each key.
IndexedHead = tuple[pd.Index, pa.Array, np.ndarray]


@dataclass(frozen=True)
class WeightTable:
    """Model weights, stored in ``weights`` as an array of ``width`` doubles per ``part``.

    A key's weight is the sum over the parts returned by ``parts_of``; missing parts count as zero.
    ``usage`` has a ``count`` for each expected ``key`` and only determines which keys are broadcast.
    Keys are bigint or binary.
    """

    weights: DataFrame
    width: int
    usage: DataFrame
    keys_of: KeyExtractor
    parts_of: Callable[[Column], Column] = F.array
    head_bytes: int = HEAD_BYTES

    def totals(self, keys_df: DataFrame, *group_cols: str) -> DataFrame:
        """Sum the ``weights`` of the ``key`` column, grouped by ``group_cols``."""
        parts_df = keys_df.select(
            *group_cols, F.explode(self.parts_of(F.col("key"))).alias("part")
        )
        sums = (F.sum(F.col("weights")[index]) for index in range(self.width))
        weighted_df = lookup_join(
            parts_df, self.weights, "part", "inner", spread_by=group_cols
        )
        return weighted_df.groupBy(*group_cols).agg(F.array(*sums).alias("weights"))

    def head(self) -> pa.Table:
        """Return the most frequent keys and their weights, up to ``head_bytes``.

        A small histogram determines the cutoff. Keys are sorted by descending frequency bucket, so
        most lookups hit the CPU cache.
        """
        key_bytes = (
            F.octet_length("key")
            if dict(self.usage.dtypes)["key"] == "binary"
            else F.lit(0)
        )
        freq_bucket = F.floor(F.log2("count") * 8)
        histogram = sorted(
            self.usage.groupBy(freq_bucket)
            .agg(F.sum(key_bytes + 12 + 8 * self.width))
            .collect(),
            reverse=True,
        )
        cumulative_sizes = accumulate(size for _, size in histogram)
        head_buckets = [
            bucket
            for (bucket, _), size in zip(histogram, cumulative_sizes)
            if size <= self.head_bytes
        ]
        hot_keys_df = self.usage.where(freq_bucket.isin(head_buckets)).withColumn(
            "level", freq_bucket.cast("smallint")
        )
        return (
            self.totals(hot_keys_df, "key", "level")
            .toArrow()
            .sort_by([("level", "descending")])
            .drop_columns("level")
        )

    def indexed_head(self) -> IndexedHead:
        """Return the head in a form tasks use without copying. Each worker builds its index once and reuses it."""
        return _index_head(self.head(), self.width)


def sum_weights(texts_df: DataFrame, tables: Mapping[str, WeightTable]) -> DataFrame:
    """Return each ``row`` of ``texts_df`` with one struct per table: the key count ``keys`` and the ``sums`` array."""
    spark = texts_df.sparkSession
    broadcast_heads = spark.sparkContext.broadcast(
        run_concurrently(spark, *(table.indexed_head for table in tables.values()))
    )
    extractors = {name: table.keys_of for name, table in tables.items()}

    def sum_head_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aggregators = None
        for batch in slices(batches, SLICE_BYTES):
            aggregators = aggregators or {
                name: _BroadcastHead(*head, extractors[name])
                for name, head in zip(extractors, broadcast_heads.value)
            }
            yield pa.record_batch(
                {ROW: batch[ROW]}
                | {
                    name: aggregators[name].add_up(batch["text"])
                    for name in aggregators
                }
            )

    structs_ddl = ", ".join(
        f"{name} struct<keys: bigint, sums: array<double>, rest: array<{dict(table.usage.dtypes)['key']}>>"
        for name, table in tables.items()
    )
    # Materialize the row IDs with the rows so they stay stable if a downstream task is retried.
    partial_df = texts_df.mapInArrow(
        sum_head_weights, row_schema_with(texts_df, structs_ddl)
    ).withColumn("serial", F.monotonically_increasing_id())
    with small_arrow_batches(spark):
        result_df = partial_df = materialize(partial_df)
    for name, table in tables.items():
        tail_sums_df = table.totals(
            partial_df.select("serial", F.explode(f"{name}.rest").alias("key")),
            "serial",
        )
        sums = F.coalesce(
            F.zip_with(f"{name}.sums", "weights", lambda head, tail: head + tail),
            f"{name}.sums",
        )
        result_struct = F.struct(F.col(name)["keys"].alias("keys"), sums.alias("sums"))
        result_df = (
            result_df.join(tail_sums_df, "serial", "left")
            .withColumn(name, result_struct)
            .drop("weights")
        )
    return result_df.drop("serial")


def _index_head(head: pa.Table, width: int) -> IndexedHead:
    keys = head["key"].combine_chunks()
    weights = pc.list_flatten(head["weights"]).to_numpy().reshape(-1, width)
    if pa.types.is_integer(keys.type):
        key_ids = pd.Index(keys.to_numpy())
        keys = pa.array([], keys.type)
    else:
        key_ids = pd.Index(_hashes(keys))
        # On a hash collision, keep the most frequent key. The others get their weights from the join.
        keep_mask = ~key_ids.duplicated()
        key_ids = key_ids[keep_mask]
        keys = keys.filter(keep_mask)
        weights = weights[keep_mask]
    # Append a row of zeros so that position -1 (key not in the head) adds no weight.
    return key_ids, keys, np.vstack([weights, np.zeros(width)])


def _hashes(keys: pa.Array) -> np.ndarray:
    return pd.util.hash_array(keys.to_numpy(zero_copy_only=False), categorize=False)


class _BroadcastHead:
    """Task-local aggregator for the broadcast head of one weight table."""

    def __init__(
        self,
        key_ids: pd.Index,
        keys: pa.Array,
        weights: np.ndarray,
        key_extractor: KeyExtractor,
    ) -> None:
        self._numbers = key_ids
        self._keys = keys
        self._weights = weights
        self._keys_of = key_extractor

    def add_up(self, texts: pa.Array) -> pa.StructArray:
        counts = np.zeros(len(texts), np.int64)
        sums = np.zeros((len(texts), self._weights.shape[1]))
        tail_keys = [self._keys[:0]]
        tail_text_indices = [np.zeros(0, np.int64)]
        for keys, text_indices in self._keys_of(texts):
            positions = self._positions(keys)
            run_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
            counts[text_indices[run_starts]] += np.diff(
                run_starts, append=len(text_indices)
            )
            sums[text_indices[run_starts]] += np.add.reduceat(
                self._weights.take(positions, axis=0), run_starts
            )
            missing = np.flatnonzero(positions < 0)
            tail_keys.append(keys.take(missing).cast(self._keys.type))
            tail_text_indices.append(text_indices[missing])
        tail_lists = group_into_lists(
            pa.concat_arrays(tail_keys), np.concatenate(tail_text_indices), len(texts)
        )
        return pa.StructArray.from_arrays(
            [counts, pa.array(list(sums)), tail_lists], ["keys", "sums", "rest"]
        )

    def _positions(self, keys: pa.Array) -> np.ndarray:
        if pa.types.is_integer(self._keys.type):
            return self._numbers.get_indexer(keys.to_numpy())
        encoded = keys.cast(self._keys.type).dictionary_encode()
        positions = self._numbers.get_indexer(_hashes(encoded.dictionary))
        candidates = self._keys.take(pa.array(positions, mask=positions < 0))
        verified_positions = pc.if_else(
            pc.equal(candidates, encoded.dictionary), positions, -1
        )
        return verified_positions.take(encoded.indices).fill_null(-1).to_numpy()
