"""Test Wu-Manber search and the contamination report against a brute-force sliding-window search."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import decontamination
from starmart.llm.decontamination import find_contamination
from starmart.llm.queries import benchmark_overlap
from starmart.llm.wu_manber import WuManber
from starmart.session import create_literal_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    to_ascii_lower_bytes,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_df_equal, collect_tuples

QUESTION = generate_text(100, 30, "fr")
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, f"{generate_text(101, 8, 'de')} {QUESTION}"),
    (10, "Two Texts!"),
    (3, "one"),
    (3, "one"),
    (None, "row that came"),
    (4, None),
    (5, "?!"),
    (6, "echo " * 12),
    (7, "first half second half"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, QUESTION.replace(" ", ",\n").title().replace("É", "é").replace("Ç", "ç")),
    (2, " ".join(QUESTION.split()[:9])),
    (3, f"{LONG_TEXT} {' '.join(QUESTION.split()[5:15])}"),
    (4, "echo " * 2000),
    (5, "first half"),
    (5, "second half"),
    (6, "someone gone"),
]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_literal_df(spark, items, "item_id bigint, text string")
    )


def compute_expected_overlap(text: str | None, items) -> tuple:
    def tokenize(raw_text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", to_ascii_lower_bytes(raw_text)))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        width = min(len(item_words), 10)
        windows = {
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + width] in windows
        ):
            matched_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 999),
    length=st.integers(1, 10),
    alphabet=st.integers(2, 50),
    size=st.integers(0, 1500),
)
def test_wu_manber_matches_brute_force_search(seed, length, alphabet, size):
    random = Random(seed)
    words = [random.randrange(-1, alphabet) for _ in range(size + length)]
    patterns = list(
        {
            tuple(words[start : start + length])
            for start in random.choices(range(size + 1), k=20)
        }
    )
    windows = (
        tuple(words[start : start + length]) for start in range(size - length + 1)
    )
    matches = WuManber(np.array(patterns)).find(np.array(words[:size], np.int32))
    assert sorted(zip(*matches)) == [
        (start, patterns.index(window))
        for start, window in enumerate(windows)
        if window in patterns
    ]


@pytest.mark.parametrize(
    ("part_bytes", "passage_windows"), [(1 << 20, 10_000), (300, 7)]
)
def test_contamination_matches_reference(
    spark, monkeypatch, part_bytes, passage_windows
):
    monkeypatch.setattr(decontamination, "PASSAGE_WINDOWS", passage_windows)
    result_df = find_contamination(
        make_documents_df(spark, ROWS),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        part_bytes=part_bytes,
    )
    expected = [
        (doc_id, *compute_expected_overlap(text, BENCHMARK_ITEMS))
        for doc_id, text in ROWS
    ]
    assert {row[0] for row in expected if row[2]} == {1, 3, 4, 904, 906, 907}
    assert sorted(collect_tuples(result_df), key=repr) == sorted(expected, key=repr)


def test_handles_empty_documents_or_benchmark(spark):
    assert collect_tuples(
        find_contamination(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        )
    ) == [(1, 2, [], [])]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample):
    expected = run_reference_sql(sample, "benchmark_overlap")
    assert any(expected["contaminated"].to_pylist())
    assert_df_equal(benchmark_overlap(spark, sample), expected)
