"""Tests for tokenization against the reference tokenizer, and for sequence packing invariants and round trips."""

import os
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.packing import best_fit_decreasing, assemble_sequences, pack_pieces
from starmart.llm.queries import (
    VOCABULARY,
    packed_sequences,
    plan_sequences,
    read_table,
)
from starmart.llm.tokens import CachingEncoder, tokenize_into_pieces
from starmart.session import create_literal_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_tuples


def get_vocabulary_path(name: str = VOCABULARY) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> np.ndarray:
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")


def compute_expected_chunks(rows, chunk_size: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    docs_with_eos = (
        (doc_id, np.append(encode_token_ids(tokenizer, text), 1).astype("<u4"))
        for doc_id, text in rows
    )
    chunks = (
        (doc_id, start, ids[start : start + chunk_size])
        for doc_id, ids in docs_with_eos
        for start in range(0, len(ids), chunk_size)
    )
    return [
        (doc_id, start // chunk_size, start, len(ids), ids.tobytes())
        for doc_id, start, ids in chunks
    ]


def validate_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Assert that no sequence has gaps, overlaps or exceeds ``capacity``, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df.selectExpr("sequence_id", "offset", "nvl(length, 0)"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.fixture(scope="module", params=[VOCABULARY, "byte_bpe_50k.json"])
def coders(request) -> tuple[Tokenizer, CachingEncoder]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(request.param))
    return tokenizer, CachingEncoder(tokenizer)


FRAGMENTS = [
    *" \n\t\x0b\x1c\x85 '.,!?-\"sTÉßÿΣİ7́",
    "'re",
    "'LL",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(text=st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_caching_encoder_matches_tokenizer(coders, text):
    tokenizer, encoder = coders
    assert encoder.encode(text.encode()) == encode_token_ids(tokenizer, text).tobytes()


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(sizes=st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_decreasing_matches_linear_search(sizes):
    expected_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in expected_loads if load + size <= 20), default=0
        )
        if best_load:
            expected_loads.remove(best_load)
        expected_loads.append(best_load + size)
    bin_ids, _, bin_loads = best_fit_decreasing(np.array(sizes, np.int64), 20)
    assert sorted(bin_loads[np.unique(bin_ids)]) == sorted(expected_loads)


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, LONG_TEXT),
        *((10 + n, generate_text(n, n)) for n in range(150)),
        (2, "a " * 511),
        (3, "a " * 512),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, rows),
            get_vocabulary_path(),
            end_id=1,
            piece_tokens=512,
        ),
        512,
    )
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    unpacked_chunks = [
        (
            *chunk_fields,
            length,
            sequences[sequence_id][4 * offset : 4 * (offset + length)],
        )
        for *chunk_fields, length, sequence_id, offset in collect_tuples(
            packed_df.drop("ids")
        )
    ]
    assert Counter(unpacked_chunks) == Counter(compute_expected_chunks(rows, 512))
    assert (
        len(sequences) <= ceil(sum(validate_sequence_lengths(packed_df, 512)) / 512) + 4
    )


@pytest.mark.parametrize(("group_items", "most"), [(1000, 13), (3, 24)])
def test_tree_merge_combines_underfilled_bins_across_partitions(
    spark, group_items, most
):
    pieces_df = spark.range(120, numPartitions=40).selectExpr(
        "id", "id % 7 + 7 AS length"
    )
    packed_df = pack_pieces(pieces_df, 120, fan_in=4, group_items=group_items)
    assert collect_multiset(packed_df.select("id", "length")) == collect_multiset(
        pieces_df
    )
    assert len(validate_sequence_lengths(packed_df, 120)) <= most


@pytest.mark.parametrize(
    ("length", "sequences"),
    [("3", 1), ("CASE id WHEN 0 THEN 50 WHEN 1 THEN 70 ELSE 80 END", 39), ("70", 40)],
    ids=["all fit together", "one host", "none fit together"],
)
def test_merges_remaining_bins_when_root_exceeds_group_size(spark, length, sequences):
    pieces_df = spark.range(40, numPartitions=40).selectExpr(
        "id", f"{length} AS length"
    )
    packed_df = pack_pieces(pieces_df, 120, fan_in=64, group_items=4)
    assert collect_multiset(packed_df.select("id", "length")) == collect_multiset(
        pieces_df
    )
    assert len(validate_sequence_lengths(packed_df, 120)) == sequences


def test_handles_ties_duplicates_nulls_and_conflicting_columns(spark):
    rng = Random(1)
    rows = [(rng.choice([60, 40, 100, 0, None]), 7, 7) for _ in range(50)]
    pieces_df = with_conflicting_columns(
        create_literal_df(spark, rows, "length int, sequence_id int, offset int")
    )
    packed_df = pack_pieces(pieces_df, 100)
    assert sorted(packed_df.columns) == sorted(pieces_df.columns)
    assert sum(validate_sequence_lengths(packed_df, 100)) == sum(
        row[0] or 0 for row in rows
    )
    assert packed_df.count() == 50


def test_rejects_piece_larger_than_capacity():
    with pytest.raises(ValueError, match="between 0 and 10"):
        best_fit_decreasing(np.array([11]), 10)


def test_empty_input_returns_no_sequences(spark):
    assert plan_sequences(make_documents_df(spark, [])).count() == 0


def test_job_produces_near_optimal_sequence_count(spark, sample):
    packed_df = packed_sequences(spark, sample)
    expected = compute_expected_chunks(
        collect_tuples(read_table(spark, sample, "documents").select("doc_id", "text")),
        4096,
    )
    assert collect_multiset(packed_df.drop("sequence_id", "offset")) == Counter(
        (*chunk_fields, crc32(ids)) for *chunk_fields, ids in expected
    )
    sequence_lengths = validate_sequence_lengths(packed_df, 4096)
    assert len(sequence_lengths) <= ceil(sum(sequence_lengths) / 4096) + 1
