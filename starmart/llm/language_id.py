"""Language identification: predict the language whose frozen PPM model encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Sequence
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.ppm import PpmModel, train_ppm
from starmart.llm.rows import select_row_and_text, unpack_row
from starmart.llm.weights import HEAD_BYTES, sum_weights

UNDETERMINED = "und"


def has_letter(text_col: str = "text") -> Column:
    """Return whether ``text_col`` contains a letter in any script, or false if it is null."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def train_language_id_model(docs: DataFrame, order: int = 3) -> PpmModel:
    """Train one context tree per ``lang`` on the full ``text`` of every labeled row that contains a letter."""
    return train_ppm(
        docs.filter(has_letter()).selectExpr("lang AS label", "text"), order
    )


def identify_languages(
    docs: DataFrame,
    model: PpmModel,
    carry: Sequence[str] = (),
    *,
    head_bytes: int = HEAD_BYTES,
) -> DataFrame:
    """Return ``lang_pred``, its posterior ``score`` under a uniform prior, and ``bits_per_symbol`` for each document.

    Predictions use only the text, without truncation. Texts that are null or contain no letters get
    ``und``, a score of 0 and a null code length, as do all texts if the model has no languages. Ties
    are broken alphabetically. Every row gets a result, including duplicates and rows with a null
    id. Empty input returns no rows, and other columns are ignored unless listed in ``carry``.
    """
    texts = select_row_and_text(docs, carry).withColumn(
        "text", F.when(has_letter(), F.col("text")).otherwise("")
    )
    scored = (
        sum_weights(texts, {"ppm": model.weight_table(head_bytes)})
        .withColumns(
            {
                "logs": model.log_probabilities(F.col("ppm")),
                "symbols": F.col("ppm")["keys"] - 1,
            }
        )
        .withColumn("best", F.array_max("logs"))
    )
    max_log_prob = F.col("best")
    is_determined = (F.col("symbols") > 1) & F.lit(bool(model.labels))
    language = F.get(
        F.lit([UNDETERMINED, *model.labels]),
        F.array_position("logs", max_log_prob).cast("int"),
    )
    normalizer = F.aggregate(
        "logs",
        F.lit(0.0),
        lambda acc, log_prob: acc + F.pow(10.0, log_prob - max_log_prob),
    )
    output_cols = {
        "lang_pred": F.when(is_determined, language).otherwise(UNDETERMINED),
        "score": F.when(is_determined, 1 / normalizer).otherwise(0.0),
        "bits_per_symbol": F.when(
            is_determined, -max_log_prob * log2(10) / F.col("symbols")
        ),
    }
    return unpack_row(scored, output_cols)
