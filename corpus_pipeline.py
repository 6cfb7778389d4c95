"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last is a filter that preserves the schema. Null text is treated as empty, long
texts are not truncated, a null id is a valid id, and empty input produces empty output. Filtering
stages keep at most one row per (id, text) pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_contamination
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.language_id import (
    has_letter,
    identify_languages,
    train_language_id_model,
)
from starmart.llm.queries import plan_sequences, read_table
from starmart.llm.rows import ROW_KEY, filter_documents, with_row_key
from starmart.llm.simhash import find_near_duplicates
from starmart.storage.scratch import new_scratch_path, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# The predicted language must be at least as likely as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, using a model trained on ``lang``.

    If no document has a language label, keep every document that contains a letter.
    """
    model = train_language_id_model(docs)
    if not model.labels:
        return filter_documents(docs, with_row_key(docs), has_letter())
    predictions = identify_languages(with_row_key(docs), model, [ROW_KEY])
    return filter_documents(docs, predictions, F.col("score") >= MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return filter_documents(
        docs, find_exact_duplicates(with_row_key(docs), [ROW_KEY]), F.col("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    # Break ties on the row key so that exactly one row is kept even when ids are duplicated or null.
    rank = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", ROW_KEY)
    groups = find_near_duplicates(
        with_row_key(docs).select(rank.alias("doc_id"), "text"),
        shingle_words=3,
        distance=2,
    )
    keyed_groups = groups.withColumn(ROW_KEY, F.col("doc_id")[ROW_KEY])
    return filter_documents(
        docs, keyed_groups, F.col(ROW_KEY) == F.col("component_id")[ROW_KEY]
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with an item in the ``benchmark`` table."""
    contamination = find_contamination(
        with_row_key(docs), read_table(spark, sf_dir, "benchmark"), [ROW_KEY]
    )
    return filter_documents(docs, contamination, F.size("hit_words") == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 4,096-token sequence."""
    return plan_sequences(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared scratch directory and read back. The
    stage's intermediate tables are released as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
