"""Exact deduplication using skew-safe salted aggregation.

Duplicates are aggregated in three stages: per input partition, per salt of a digest, and across
salts. Every stage includes the full text in its grouping key, so hash collisions never merge
different texts. However many duplicates a text has, the second stage receives one row per
partition, spread across the salts, and the third receives one row per salt.

A text whose digest occurs only once is unique. A bitmap filter on the repeated digests keeps most
unique texts out of both shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.bitmap import filter_possible_matches
from starmart.llm.rows import (
    ROW,
    evaluate_once,
    lower_ascii,
    select_row_and_text,
    unpack_row,
)
from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize

NUM_SALTS = 256


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of UTF-8 encoded ``text`` as lowercase hex."""
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[str] = (),
    *,
    normalize: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``digest`` for each document.

    Among texts that are identical after ``normalize``, the one with the largest ``doc_id`` is kept.
    Null and empty texts form one group, and texts are compared in full. Null ids sort lowest.
    Duplicate rows all count toward ``group_size`` and get the same ``kept`` value. Empty input
    returns no rows, and other columns are ignored unless listed in ``carry``.
    """
    contents = select_row_and_text(docs, carry).select(
        ROW, normalize(F.col("text")).alias("content")
    )
    contents = contents.withColumn("digest", evaluate_once(digest(F.col("content"))))
    digests = materialize(contents.drop("content"))
    repeated_digests = digests.groupBy("digest").count().filter("count > 1")
    groups = materialize(
        _aggregate_duplicates(
            filter_possible_matches(contents, repeated_digests, "digest"), salts
        )
    )

    members = lookup_join(
        digests,
        groups.filter(F.isnull("content")).drop("content"),
        "digest",
        spread_by=["row.doc_id"],
    )
    collisions = groups.filter(F.isnotnull("content"))
    if not collisions.isEmpty():
        by_content = lookup_join(
            filter_possible_matches(contents, collisions, "digest"),
            collisions,
            ["digest", "content"],
            "inner",
        )
        members = lookup_join(
            members, collisions.select("digest"), "digest", "anti"
        ).unionByName(by_content.drop("content"))

    keep_id = F.coalesce("keep_id", "row.doc_id")
    group_size = F.coalesce("group_size", F.lit(1))
    is_kept = keep_id.eqNullSafe(F.col("row.doc_id"))
    return unpack_row(
        members,
        {
            "keep_id": keep_id,
            "group_size": group_size,
            "kept": is_kept,
            "digest": F.col("digest"),
        },
    )


def _aggregate_duplicates(contents: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct text. ``content`` is null unless its digest collides with another text's."""
    # Spark's partial aggregation before this shuffle provides the per-partition stage.
    salted_groups = (
        contents.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.max("row.doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    groups = (
        salted_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    return groups.withColumn("content", F.when(has_collision, F.col("content")))
