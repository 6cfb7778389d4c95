"""Near-duplicate detection with SimHash fingerprints.

Fingerprints are deduplicated first, so any number of copies becomes one graph node. Similar pairs are
found by anchor-point covering and grouped into connected components by graph contraction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import NON_WHITESPACE, concat_ranges, slices, split_words
from starmart.llm.covering import find_hamming_pairs
from starmart.llm.rows import (
    ROW,
    columns,
    row_schema_with,
    select_row_and_text,
    unpack_row,
)
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize

SEED = 42
# Maximum number of shingles hashed at a time, regardless of text length.
SHINGLE_BATCH_SIZE = 1 << 16


def find_near_duplicates(
    docs: DataFrame,
    passthrough_cols: Sequence[str] = (),
    *,
    shingle_words: int = 3,
    distance: int = 2,
) -> DataFrame:
    """Return each document's 64-bit ``fingerprint`` and ``component_id``, the smallest id in its component.

    Fingerprints are connected if their Hamming distance is at most ``distance``. A text shorter than
    ``shingle_words`` words is one shingle. Null, empty and blank texts have fingerprint 0, which is
    matched like any other, and long texts are not truncated. Tied bits are 0. Duplicate rows get
    identical results. ``component_id`` is null only if every id in the component is null. Empty input
    returns no rows, and other columns are dropped unless listed in ``passthrough_cols``.
    """
    fingerprints = materialize(
        fingerprint_texts(select_row_and_text(docs, passthrough_cols), shingle_words)
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("row.doc_id").alias("first_id"))
    )
    components = connected_components(
        find_hamming_pairs(distinct.select("fingerprint"), distance)
    )
    connected = materialize(
        components.selectExpr("node AS fingerprint", "component").join(
            distinct, "fingerprint"
        )
    )
    min_ids = materialize(
        connected.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    )
    labelled = lookup_join(
        connected, min_ids, "component", spread_by=["fingerprint"]
    ).select("fingerprint", "linked_id")
    component_id = F.coalesce("linked_id", "first_id").alias("component_id")
    component_map = materialize(
        distinct.join(labelled, "fingerprint", "left").select(
            "fingerprint", component_id
        )
    )
    clustered_docs = lookup_join(
        fingerprints, component_map, "fingerprint", spread_by=["row.doc_id"]
    )
    return unpack_row(clustered_docs, columns("fingerprint", "component_id"))


def fingerprint_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``row`` with its ``fingerprint``: the bitwise majority of its word shingles' XXH64 hashes."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch(
                {
                    ROW: batch[ROW],
                    "fingerprint": _compute_fingerprints(batch["text"], shingle_words),
                }
            )

    return texts.mapInArrow(
        fingerprint_batches, row_schema_with(texts, "fingerprint bigint")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, bounds = split_words(texts, NON_WHITESPACE)
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(bounds[:-1], shingle_counts)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for offset in range(0, len(starts), SHINGLE_BATCH_SIZE):
        batch_starts, batch_indices = (
            arr[offset : offset + SHINGLE_BATCH_SIZE] for arr in (starts, text_indices)
        )
        hashes = _hash_shingles(
            words, batch_starts, bounds[batch_indices + 1], shingle_words
        )
        bits = np.unpackbits(
            hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        unique_indices, group_starts = np.unique(batch_indices, return_index=True)
        bit_counts[unique_indices] += [
            group.sum(axis=0, dtype=np.int32)
            for group in np.split(bits, group_starts[1:])
        ]
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _hash_shingles(
    words: pa.Array, starts: np.ndarray, text_ends: np.ndarray, shingle_words: int
) -> np.ndarray:
    parts = (
        words.take(pa.array(starts + i, mask=starts + i >= text_ends))
        for i in range(shingle_words)
    )
    shingles = pc.binary_join_element_wise(
        *parts, pa.scalar(b" ", words.type), null_handling="skip"
    )
    return np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            shingles.to_numpy(zero_copy_only=False),
            repeat(SEED),
        ),
        "<u8",
    )
