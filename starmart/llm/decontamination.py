"""Detect benchmark contamination in documents using word-level Wu-Manber search.

The benchmark is broadcast and each task searches its own documents, so no text is shuffled. A
benchmark too large to broadcast is split into size-bounded parts, each searched in a separate scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    ALPHANUMERIC,
    group_into_lists,
    concat_ranges,
    slices,
    split_words,
)
from starmart.llm.rows import (
    ROW,
    columns,
    lower_ascii,
    row_schema_with,
    select_row_and_text,
    unpack_row,
)
from starmart.llm.wu_manber import WuManber
from starmart.operators.joins import lookup_join, union_all
from starmart.operators.ordering import with_running_total
from starmart.storage.scratch import materialize

# Approximate text size of a benchmark part. Its search tables use about 30x as much memory in each task.
PART_BYTES = 4 << 20
# Items are split into overlapping passages of this many windows, so even a huge item can be spread across parts.
PASSAGE_WINDOWS = 10_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    carry: Sequence[str] = (),
    *,
    window_words: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return ``n_words``, the sorted positions ``hit_words`` and the sorted string ``item_ids`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or
    the whole item if it is shorter. A word is a hit if it falls within a match of any window.

    Null and empty texts have no words in either input, and long texts are not truncated. Item ids
    are deduplicated; an item with a null id produces hits but is not listed. Duplicate documents
    each get an output row. An empty benchmark produces no hits, empty input returns no rows, and
    other columns are ignored unless listed in ``carry``.
    """
    texts = select_row_and_text(docs, carry)
    parts = _split_passages(_build_passages(benchmark, window_words), part_bytes)
    if len(parts) == 1:
        return unpack_row(
            _search_windows(texts, parts[0], window_words),
            columns("n_words", "hit_words", "item_ids"),
        )

    # Later scans emit only their hits, which are joined back to the documents on the text digest.
    digest = F.sha2("text", 256).alias("digest")
    first_scan = _search_windows(
        texts.select(F.struct(ROW, digest).alias(ROW), "text"), parts[0], window_words
    )
    first_scan = materialize(
        first_scan.select("row.*", "n_words", "hit_words", "item_ids")
    )
    keyed_texts = texts.select(digest.alias(ROW), "text")
    extra_hits = union_all(
        materialize(
            _search_windows(keyed_texts, part, window_words)
            .filter(F.size("hit_words") > 0)
            .distinct()
        )
        for part in parts[1:]
    )
    array_cols = ("hit_words", "item_ids")
    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(f"more_{name}") for name in array_cols
    )
    merged = lookup_join(
        first_scan,
        extra_hits.groupBy(F.col(ROW).alias("digest")).agg(*agg_exprs),
        "digest",
    )
    return unpack_row(
        merged,
        columns("n_words")
        | {name: _sorted_union(name, f"more_{name}") for name in array_cols},
    )


def _sorted_union(base_col: str, extra_col: str) -> Column:
    return F.sort_array(F.array_union(base_col, F.coalesce(extra_col, base_col)))


def _build_passages(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split each item into passages of space-separated words that together contain exactly its windows."""
    words = F.regexp_extract_all(
        lower_ascii(F.col("text")), F.lit(f"{ALPHANUMERIC.decode()}+"), 0
    )
    items = benchmark.select(
        F.col("item_id").cast("string"), words.alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1),
        F.greatest(F.size("words") - window_words + 1, F.lit(1)),
        F.lit(PASSAGE_WINDOWS),
    )
    length = PASSAGE_WINDOWS + window_words - 1
    passages = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, length), " ")
    )
    return items.select("item_id", F.explode(passages).alias("text"))


def _split_passages(passages: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split passages into one or more DataFrames, each no larger than ``part_bytes`` plus one passage."""
    with_size = passages.withColumn(
        "bytes", F.octet_length(F.concat_ws(" ", "item_id", "text"))
    )
    with_total = with_running_total(with_size, ["item_id", "text"], "bytes", "through")
    with_part = materialize(
        with_total.selectExpr(
            "item_id", "text", f"(through - bytes) div {part_bytes} AS part"
        )
    )
    part_ids = sorted(
        part_id for (part_id,) in with_part.select("part").distinct().collect()
    )
    return [
        with_part.filter(F.col("part") == part_id).drop("part")
        for part_id in part_ids or [0]
    ]


def _search_windows(texts: DataFrame, part: DataFrame, window_words: int) -> DataFrame:
    broadcast_passages = texts.sparkSession.sparkContext.broadcast(part.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in slices(batches):
            index = index or _WindowIndex(broadcast_passages.value, window_words)
            yield pa.record_batch({ROW: batch[ROW], **index.search(batch["text"])})

    return texts.mapInArrow(
        search_partition,
        row_schema_with(
            texts, "n_words bigint, hit_words array<int>, item_ids array<string>"
        ),
    )


class _WindowIndex:
    """Search index over passage windows, with one matcher per length because short patterns limit the shift distance."""

    def __init__(self, passages: pa.Table, window_words: int) -> None:
        words, bounds = split_words(passages["text"].combine_chunks(), ALPHANUMERIC)
        self._vocabulary = words.unique()
        self._item_ids = (
            passages["item_id"].combine_chunks().drop_null().unique().sort()
        )
        word_ids = _positions(words, self._vocabulary)
        item_indices = _positions(passages["item_id"], self._item_ids)
        lengths = np.minimum(np.diff(bounds), window_words)
        self._tables = []
        for length in np.unique(lengths):
            counts = np.where(lengths == length, np.diff(bounds) - length + 1, 0)
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)[
                concat_ranges(bounds[:-1], counts)
            ]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            window_items = np.repeat(item_indices, counts)
            has_id = window_items >= 0
            self._tables.append(
                (
                    WuManber(patterns),
                    *_distinct_pairs(pattern_ids.ravel()[has_id], window_items[has_id]),
                )
            )

    def search(self, texts: pa.Array) -> dict[str, pa.Array]:
        words, bounds = split_words(texts, ALPHANUMERIC)
        word_ids = _positions(words, self._vocabulary)
        is_hit = np.zeros(len(words), bool)
        doc_item_pairs = [np.zeros((2, 0), np.int64)]
        for matcher, pattern_ids, item_indices in self._tables:
            starts, matched_ids = matcher.find(word_ids)
            doc_indices = np.searchsorted(bounds, starts, "right") - 1
            within_doc = starts + matcher.length <= bounds[doc_indices + 1]
            for offset in range(matcher.length):
                is_hit[starts[within_doc] + offset] = True
            doc_indices, matched_ids = _distinct_pairs(
                doc_indices[within_doc], matched_ids[within_doc]
            )
            lo = np.searchsorted(pattern_ids, matched_ids, "left")
            hi = np.searchsorted(pattern_ids, matched_ids, "right")
            doc_item_pairs.append(
                _distinct_pairs(
                    np.repeat(doc_indices, hi - lo),
                    item_indices[concat_ranges(lo, hi - lo)],
                )
            )

        hits = np.flatnonzero(is_hit)
        hit_docs = np.searchsorted(bounds, hits, "right") - 1
        doc_indices, item_indices = _distinct_pairs(
            *np.concatenate(doc_item_pairs, axis=1)
        )
        return {
            "n_words": pa.array(np.diff(bounds)),
            "hit_words": group_into_lists(
                pa.array(hits - bounds[hit_docs], pa.int32()), hit_docs, len(texts)
            ),
            "item_ids": group_into_lists(
                self._item_ids.take(item_indices), doc_indices, len(texts)
            ),
        }


def _positions(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the pairs formed by two index arrays."""
    return np.divmod(np.unique(major.astype(np.int64) << 32 | minor), 1 << 32)
