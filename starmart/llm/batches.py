"""Helpers that convert Arrow text batches to bytes and words for vectorised processing on executors."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from starmart.session import configured

# Text bytes processed at a time. Kept small because intermediate arrays are tens of times larger than the text.
SLICE_BYTES = 2 << 20

NON_WHITESPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about ``SLICE_BYTES`` for jobs that run inside the context.

    Spark's default batches take tens of megabytes, and an executor holds several copies of each off-heap.
    """
    return configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES}
    )


def slices(
    batches: Iterable[pa.RecordBatch], max_text_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_text_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        offsets, start = _get_offsets(batch["text"]), 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_text_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def to_lowercase_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return ``texts`` as concatenated UTF-8 bytes with ASCII letters lower-cased, and the byte offsets of the texts."""
    offsets = _get_offsets(texts)
    data = (
        texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
        if offsets[-1] > offsets[0]
        else b""
    )
    return data.lower(), offsets - offsets[0]


def split_words(
    texts: pa.Array, word_byte_pattern: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Tokenise ``texts`` into lower-cased runs of ``word_byte_pattern``. Return the words and each text's word offsets."""
    data, text_offsets = to_lowercase_bytes(texts)
    separators = re.sub(word_byte_pattern, b"", bytes(range(256)))
    is_word_byte = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[text_offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_bytes = data.translate(None, separators)
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(np.flatnonzero(is_word_start), text_offsets)


def bounds_to_text_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to, given the texts' ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def group_into_lists(
    values: pa.Array, sorted_text_indices: np.ndarray, num_texts: int
) -> pa.Array:
    """Group ``values`` into one list for each of ``num_texts`` texts."""
    return pa.ListArray.from_arrays(
        np.searchsorted(sorted_text_indices, np.arange(num_texts + 1)).astype(np.int32),
        values,
    )


def _get_offsets(texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, np.int64)
    dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
