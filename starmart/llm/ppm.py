"""Prediction by partial matching (PPM) over bytes, with the context trie stored as a DataFrame.

A symbol is coded in the longest context in which it was observed. A context with ``n`` observations
of ``d`` distinct symbols has total frequency ``2n``: ``2c - 1`` for a symbol of count ``c``, and ``d``
for the escape to the next shorter context (method D: Howard, "The design and analysis of efficient
lossless data compression systems", 1993). After an escape, the symbols already ruled out are
excluded. After an escape from the empty context, all remaining symbols are equally likely.

With fixed counts, the model reduces to one weight per trie node. As a context, a node contributes
its escape probability and the renormalisation for its exclusions. As a context followed by a symbol,
it cancels that term and replaces the shorter context's probability with its own. A text's log
probability is then a sum over the nodes that occur in it, so the trie need not fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import (
    to_lowercase_bytes,
    bounds_to_text_indices,
    slices,
    small_arrow_batches,
)
from starmart.llm.weights import HEAD_BYTES, WeightTable
from starmart.storage.scratch import materialize

# Up to seven symbols are packed into one bigint. Byte b is encoded as b + 1 so that no symbol is zero.
SYMBOL_BITS, MAX_ORDER = 9, 6
END, BEGIN = 257, 258
ALPHABET_SIZE = 257
MAX_LABELS = 1000
# Per-task limits: positions processed per chunk, and buffered counts that trigger a merge.
POSITIONS_AT_ONCE = 1 << 20
COUNTS_AT_ONCE = 2_000_000

# Sorted distinct n-gram keys and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PpmModel:
    """One static PPM model per label, over ASCII-lowercased UTF-8 bytes plus an end symbol.

    ``trie`` holds each node's ``weights``, one per label, and ``usage`` holds each leaf's count.
    Both are ordinary DataFrames that can be saved and reloaded.
    """

    order: int
    labels: tuple[str, ...]
    trie: DataFrame
    usage: DataFrame

    def weight_table(self, head_bytes: int = HEAD_BYTES) -> WeightTable:
        """Return the model as input for ``sum_weights``, whose result ``log_probabilities`` consumes."""
        width = max(len(self.labels), 1)
        extract_keys = partial(
            _iter_ngrams, order=self.order, at_once=POSITIONS_AT_ONCE // width
        )
        return WeightTable(
            self.trie,
            width,
            self.usage,
            extract_keys,
            partial(_suffixes, order=self.order),
            head_bytes,
        )

    def log_probabilities(self, weight_sums: Column) -> Column:
        """Return a text's log10 probability under each label, given its struct from ``sum_weights``.

        Every symbol starts from the score of an unseen one: a root escape plus a uniform probability.
        """
        root = self.trie.filter("part = 0").first()
        unseen = [
            escape - log10(ALPHABET_SIZE)
            for escape in (root.weights if root else [0.0])
        ]
        return F.zip_with(
            weight_sums["sums"],
            F.lit(unseen),
            lambda total, base: total + (weight_sums["keys"] - 1) * base,
        )


def train_ppm(examples: DataFrame, order: int) -> PpmModel:
    """Train one model per ``label`` on the ``text`` of ``examples``, with contexts of up to ``order`` bytes.

    Unlabelled rows are ignored, null text is treated as empty, and duplicate rows are all counted.
    With no examples, all symbols are equally likely.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    labelled = examples.filter(F.isnotnull("label")).selectExpr(
        "string(label)", "coalesce(text, '') AS text"
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, order=order), "label string, key bigint, count bigint"
    )
    with small_arrow_batches(examples.sparkSession):
        leaves = materialize(
            partial_counts.groupBy("label", "key").agg(F.sum("count").alias("count"))
        )

    is_start = F.col("key") == sum(
        BEGIN << SYMBOL_BITS * offset for offset in range(order + 1)
    )
    labels = tuple(
        sorted(
            label
            for (label,) in leaves.filter(is_start).select("label").take(MAX_LABELS + 1)
        )
    )
    if len(labels) > MAX_LABELS:
        raise ValueError(f"a model takes at most {MAX_LABELS} labels")
    label_sums = [
        F.sum(F.when(F.col("label") == label, F.col("weight")).otherwise(0.0))
        for label in labels or [""]
    ]
    trie = (
        _compute_node_weights(leaves.filter(~is_start), order)
        .groupBy("part")
        .agg(F.array(*label_sums).alias("weights"))
    )
    usage = leaves.groupBy("key").agg(F.sum("count").alias("count"))
    return PpmModel(
        order,
        labels,
        materialize(trie),
        materialize(usage) if len(labels) > 1 else leaves.drop("label"),
    )


def _compute_node_weights(leaves: DataFrame, order: int) -> DataFrame:
    """Compute the terms of each node's weight. Rows per group or join key are bounded by the number of symbols."""
    context_window = Window.partitionBy("label", "context")
    edges = materialize(
        leaves.select(
            "label",
            "count",
            F.posexplode(_suffixes(F.col("key"), order)).alias("depth", "node"),
        )
        .groupBy("label", "depth", "node")
        .agg((2 * F.sum("count") - 1).alias("shares"))
        .withColumn("context", F.shiftright("node", SYMBOL_BITS))
        .withColumn("total", F.sum(F.col("shares") + 1).over(context_window))
    )
    suffix_edges = edges.selectExpr(
        "label", "node AS suffix", "shares AS shorter_shares", "total AS shorter_total"
    )
    joined = (
        edges.withColumn(
            "suffix", F.expr(f"node & (shiftleft(1L, {SYMBOL_BITS} * depth) - 1)")
        )
        .join(suffix_edges, ["label", "suffix"], "left")
        .fillna({"shorter_shares": 1, "shorter_total": ALPHABET_SIZE})
        .withColumns(
            {
                "symbols": F.count("*").over(context_window),
                "excluded": F.sum("shorter_shares").over(context_window),
            }
        )
    )
    escape = F.expr(
        "log10(symbols / total) + log10(shorter_total / nullif(shorter_total - excluded, 0))"
    )
    escape = F.coalesce(escape, F.lit(0.0))
    gain = (
        F.expr("log10(shares / total) - log10(shorter_shares / shorter_total)") - escape
    )
    terms = {"node": gain, "context": escape / F.col("symbols")}
    structs = (
        F.struct(F.col(key_col).alias("part"), weight.alias("weight"))
        for key_col, weight in terms.items()
    )
    return joined.select("label", F.inline(F.array(*structs)))


def _suffixes(gram: Column, order: int) -> Column:
    return F.array(
        *(
            gram.bitwiseAND((1 << SYMBOL_BITS * length) - 1)
            for length in range(1, order + 2)
        )
    )


def _iter_ngrams(
    texts: pa.Array, order: int, at_once: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield chunks of packed n-grams with their text indices.

    Each start symbol, byte and end symbol of a text forms one n-gram with the ``order`` symbols before it.
    """
    data, bounds = to_lowercase_bytes(texts)
    padding = [END] + [BEGIN] * (order + 1)
    symbols = np.frombuffer(data, np.uint8).astype(np.int16) + 1
    symbols = np.insert(
        symbols, np.repeat(bounds, len(padding)), padding * len(bounds)
    )[1:]
    bounds = bounds + len(padding) * np.arange(len(bounds))
    for start in range(0, bounds[-1], at_once):
        end = min(start + at_once, bounds[-1])
        ngrams = np.zeros(end - start, np.int64)
        for offset in range(order + 1):
            ngrams <<= SYMBOL_BITS
            ngrams |= symbols[start + offset : end + offset]
        cross_boundary = (bounds[1:, None] - np.arange(1, order + 1)).ravel()
        within_text = np.ones(end - start, bool)
        within_text[
            cross_boundary[(start <= cross_boundary) & (cross_boundary < end)] - start
        ] = False
        yield pa.array(ngrams[within_text]), bounds_to_text_indices(
            bounds.clip(start, end)
        )[within_text]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per label, flushing early only if merging doesn't free half of the buffer."""
    buffer: dict[str, list[NgramCounts]] = {}

    def count_buffered_keys() -> int:
        return sum(len(keys) for runs in buffer.values() for keys, _ in runs)

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            label, runs = buffer.popitem()
            keys, counts = _merge_counts(runs)
            yield pa.record_batch(
                {"label": pa.repeat(label, len(keys)), "key": keys, "count": counts}
            )

    for batch in slices(batches):
        for label in batch["label"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for ngrams, _ in _iter_ngrams(texts, order, POSITIONS_AT_ONCE):
                buffer.setdefault(label, []).append(
                    np.unique(ngrams.to_numpy(), return_counts=True)
                )
                if count_buffered_keys() >= COUNTS_AT_ONCE:
                    buffer.update(
                        {
                            run_label: [_merge_counts(runs)]
                            for run_label, runs in buffer.items()
                        }
                    )
                    if 2 * count_buffered_keys() >= COUNTS_AT_ONCE:
                        yield from flush()
    yield from flush()


def _merge_counts(runs: list[NgramCounts]) -> NgramCounts:
    """Sum the counts in ``runs`` by key. Only the keys are copied, and the copy is sorted in place."""
    keys = np.concatenate([run_keys for run_keys, _ in runs])
    keys.sort()
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    keys = keys[is_first]
    counts = np.zeros(len(keys), np.int64)
    for run_keys, run_counts in runs:
        np.add.at(counts, np.searchsorted(keys, run_keys), run_counts)
    return keys, counts
