"""Score documents by their code length under a pretrained PPM model, alongside a unigram baseline.

Under a model trained on high-quality documents, text that compresses poorly is likely junk, and
text that compresses very well is likely boilerplate. Both models use all of their training texts
and are never pruned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    NON_WHITESPACE,
    bounds_to_text_indices,
    slices,
    small_arrow_batches,
    split_words,
)
from starmart.llm.ppm import PpmModel, train_ppm
from starmart.llm.rows import select_row_and_text, unpack_row
from starmart.llm.weights import HEAD_BYTES, WeightTable, sum_weights
from starmart.storage.scratch import materialize

# Additive smoothing for the baseline, applied to every token count and to a single out-of-vocabulary token.
SMOOTHING = 0.1
# Each task counts and flushes its buffered words once they reach this many bytes.
WORD_BYTES_AT_ONCE = 48 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model, the training ``count`` of each word (``key``), and the number of training ``texts``."""

    ppm: PpmModel
    words: DataFrame
    texts: int


def train_language_model(docs: DataFrame, order: int = 5) -> LanguageModel:
    """Train on every ``text`` in ``docs``. Nulls are treated as empty strings, and rows are not deduplicated."""
    texts = docs.selectExpr("'' AS label", "coalesce(text, '') AS text")
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "key binary, count bigint"
    )
    with small_arrow_batches(docs.sparkSession):
        word_counts = materialize(
            partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
        )
    return LanguageModel(train_ppm(texts, order), word_counts, docs.count())


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    carry: Sequence[str] = (),
    *,
    head_bytes: int = HEAD_BYTES,
) -> DataFrame:
    """Return the PPM log10 probability ``score`` and the code length in ``bits_per_symbol`` for each document.

    The baseline splits on ASCII whitespace, lowercases A to Z and appends an end-of-text token.
    ``n_tokens`` is the document's token count, ``n_known`` is how many of those were seen in
    training, and ``train_tokens`` is the total training token count. ``base_score`` is the log10
    probability under the smoothed unigram model.

    Null and empty texts contain only the end-of-text token, and long texts are scored in full.
    Every row gets a result, including duplicates and rows with a null id. A model trained on no
    texts assigns equal probability to all bytes. Empty input returns no rows, and other columns
    are ignored unless listed in ``carry``.
    """
    word_count, distinct_words = model.words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    has_end_token = int(model.texts > 0)
    train_tokens = word_count + model.texts
    vocab_size = distinct_words + has_end_token

    # Each known word has two weights: its log probability gain over an unknown word, and 1 to count toward n_known.
    gain = F.log10(F.col("count") / SMOOTHING + 1)
    weights = model.words.select(
        F.col("key").alias("part"), F.array(gain, F.lit(1.0)).alias("weights")
    )
    word_table = WeightTable(weights, 2, model.words, _words, head_bytes=head_bytes)
    summed = sum_weights(
        select_row_and_text(docs, carry),
        {"ppm": model.ppm.weight_table(head_bytes), "words": word_table},
    )

    n_tokens = F.col("words")["keys"] + 1
    sums = F.col("words.sums")
    oov_log_prob = log10(SMOOTHING / (train_tokens + SMOOTHING * (vocab_size + 1)))
    score = model.ppm.log_probabilities(F.col("ppm"))[0]
    output_cols = {
        "n_tokens": n_tokens,
        "n_known": sums[1].cast("bigint") + has_end_token,
        "train_tokens": F.lit(train_tokens).cast("bigint"),
        "base_score": n_tokens * oov_log_prob
        + sums[0]
        + log10(model.texts / SMOOTHING + 1),
        "score": score,
        "bits_per_symbol": -score * log2(10) / (F.col("ppm")["keys"] - 1),
    }
    return unpack_row(summed, output_cols)


def _words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    words, bounds = split_words(texts, NON_WHITESPACE)
    yield words, bounds_to_text_indices(bounds)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Array] = []

    def flush() -> pa.RecordBatch:
        words, counts = pa.chunked_array(buffer, pa.binary()).value_counts().flatten()
        buffer.clear()
        return pa.record_batch({"key": words, "count": counts})

    for batch in slices(batches):
        buffer.append(split_words(batch["text"], NON_WHITESPACE)[0].cast(pa.binary()))
        if sum(words.nbytes for words in buffer) >= WORD_BYTES_AT_ONCE:
            yield flush()
    if buffer:
        yield flush()
