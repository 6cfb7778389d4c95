"""Jobs that run the operators with production settings on a directory of Parquet tables.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``pages.parquet``
(page_id, url, html) and ``benchmark.parquet`` (item_id, text). Each job returns results for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_contamination
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.language_id import identify_languages, train_language_id_model
from starmart.llm.licenses import scan_licenses
from starmart.llm.lm_scoring import score_texts, train_language_model
from starmart.llm.packing import pack_pieces
from starmart.llm.rows import in_fold
from starmart.llm.sharding import assign_shards
from starmart.llm.simhash import find_near_duplicates
from starmart.llm.style_tree import extract_main_text
from starmart.llm.tokens import tokenize_into_pieces
from starmart.storage.scratch import materialize

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
# Storage overhead per record in a shard, in addition to its text.
RECORD_OVERHEAD_BYTES = 8


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def plan_sequences(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Assign each piece of ``docs`` to a sequence, replacing its token ids with a checksum.

    ``tokenizer_file`` defaults to ``VOCABULARY`` in the ``TOKENIZER_DIR`` directory. Pieces are
    hash-partitioned by id and sorted, so each partition gets a mix of lengths in a deterministic order.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, end_id=END_ID, piece_tokens=SEQUENCE_TOKENS
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(
        checksummed.repartition("doc_id", "piece").sortWithinPartitions(
            *checksummed.columns
        ),
        SEQUENCE_TOKENS,
    )


def packed_sequences(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into as few 4,096-token sequences as possible, splitting only longer documents."""
    return plan_sequences(read_table(spark, source, "documents"), tokenizer_file)


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page, removing site boilerplate."""
    return extract_main_text(read_table(spark, source, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def curve_shards(spark: SparkSession, source: str, shards: int = 24) -> DataFrame:
    """Assign all documents to shards of equal row counts, clustered by language, source and size."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES
    docs = read_table(spark, source, "documents").withColumns(
        {"size": size, "text_crc32": F.crc32(text)}
    )
    records = materialize(docs.select("doc_id", "size", "text_crc32", "lang", "source"))
    return assign_shards(records, ["lang", "source", "size"], shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a benchmark item."""
    contamination = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Match each document against known licence texts, and each of its lines against licence notices."""
    return scan_licenses(read_table(spark, source, "documents")).withColumn(
        "notices", F.array_join("notices", ",")
    )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the last document of each group to keep."""
    return find_exact_duplicates(
        read_table(spark, source, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents with a language model trained on 90% of them."""
    docs = read_table(spark, source, "documents").withColumn("held_out", in_fold(10, 0))
    return score_texts(
        docs, train_language_model(docs.filter("NOT held_out")), ["held_out"]
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of all documents with models trained on 75% of them."""
    docs = read_table(spark, source, "documents").withColumn("held_out", in_fold(4, 2))
    return identify_languages(
        docs, train_language_id_model(docs.filter("NOT held_out")), ["held_out"]
    )


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near duplicates by SimHash, using three-word shingles and a maximum Hamming distance of 2."""
    clusters = find_near_duplicates(
        read_table(spark, source, "documents"), shingle_words=3, distance=2
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
