"""Test exact deduplication against a pure-Python reference implementation."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starmart.llm import bitmap
from starmart.llm.bitmap import filter_possible_matches, filter_definite_non_matches
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.queries import exact_copies
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    to_ascii_lower_bytes,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_df_equal, collect_multiset

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_text(doc_id % 40, 5)) for doc_id in range(100)),
    *(
        (doc_id, "The Hot Copy" if doc_id % 2 else "the hot copy")
        for doc_id in range(100, 400)
    ),
    (400, "É a"),
    (401, "é A"),
    (402, "é a"),
    (403, "é a "),
    (404, LONG_TEXT),
    (405, LONG_TEXT.upper()),
    (406, LONG_TEXT + "."),
    (None, "the hot copy"),
]


def compute_expected_dedup(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[to_ascii_lower_bytes(text)].append(doc_id)
    keep_ids = {
        text: max((i for i in ids if i is not None), default=None)
        for text, ids in groups.items()
    }
    return Counter(
        (i, keep_ids[text], len(ids), i == keep_ids[text])
        for text, ids in groups.items()
        for i in ids
    )


def test_duplicate_groups_match_reference(spark, either_join):
    result_df = find_exact_duplicates(
        make_documents_df(spark, ROWS, partitions=7), salts=3
    )
    assert collect_multiset(result_df.drop("digest")) == compute_expected_dedup(ROWS)
    assert collect_multiset(result_df.select("doc_id", "digest")) == Counter(
        (i, sha256(to_ascii_lower_bytes(text)).hexdigest()) for i, text in ROWS
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result_df = find_exact_duplicates(
        make_documents_df(spark, ROWS), digest=lambda text: F.length(text) % 3
    )
    assert collect_multiset(result_df.drop("digest")) == compute_expected_dedup(ROWS)


def test_preserves_passthrough_columns_unless_shadowed_by_output(spark):
    result_df = find_exact_duplicates(
        make_documents_df(spark, [(1, "a")]), ["row", "content", "digest", "text"]
    )
    assert result_df.columns == [
        "doc_id",
        "row",
        "content",
        "text",
        "keep_id",
        "group_size",
        "kept",
        "digest",
    ]
    assert result_df.first()[:4] == (1, "clash", "clash", "a")


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(("memory", "most"), [(1 << 20, 510), (64, 5000)])
def test_bitmap_filter_has_no_false_negatives(spark, monkeypatch, memory, most):
    monkeypatch.setattr(bitmap, "broadcast_memory", lambda _: memory)
    candidate_ids = {
        row.id
        for row in filter_possible_matches(
            spark.range(5000), spark.range(0, 5000, 10), "id"
        ).collect()
    }
    assert set(range(0, 5000, 10)) <= candidate_ids
    assert len(candidate_ids) <= most
    unmatched_ids = {
        row.id
        for row in filter_definite_non_matches(
            spark.range(5000), spark.range(0, 5000, 10), "id"
        ).collect()
    }
    assert unmatched_ids == set(range(5000)) - candidate_ids


def test_exact_copies_matches_reference_sql(spark, sample):
    assert_df_equal(
        exact_copies(spark, sample), run_reference_sql(sample, "exact_copies")
    )
