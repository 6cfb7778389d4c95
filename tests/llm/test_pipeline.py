"""Tests for each stage of the corpus pipeline, using documents with injected defects."""

from collections import Counter

import pytest

import corpus_pipeline
from starmart.session import create_literal_df
from starmart.storage.scratch import materialize
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)
from tests.support import collect_multiset, collect_tuples

QUESTION = generate_text(999, 14, "de")
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 900, lang), lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 8)
]
FILTERS = dict(corpus_pipeline.STAGES[:-1])


@pytest.fixture
def source(spark, tmp_path) -> str:
    create_literal_df(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def ids(docs_df) -> set[int]:
    return {doc_id for (doc_id,) in collect_tuples(docs_df.select("doc_id"))}


def test_each_stage_removes_only_its_target_defect(spark, source):
    defective_rows = [
        (100, "12 34 !!", "en"),
        (101, None, None),
        (102, CLEAN_ROWS[0][1].upper(), "en"),
        (103, CLEAN_ROWS[3][1].replace(" ", "\n") + " again", "en"),
        (104, f"{generate_text(50, 200, 'de')} {QUESTION}", "de"),
        (105, generate_text(51, 200, "fr"), None),
    ]
    docs_df = make_documents_df(spark, CLEAN_ROWS + defective_rows, "lang string")
    docs_df.write.parquet(f"{source}/documents.parquet")
    removed_ids = []
    for stage in FILTERS.values():
        filtered_df = materialize(stage(spark, docs_df, source))
        assert filtered_df.dtypes == docs_df.dtypes
        assert collect_multiset(filtered_df) <= collect_multiset(docs_df)
        removed_ids.append(ids(docs_df) - ids(filtered_df))
        docs_df = filtered_df
    assert removed_ids == [{100, 101}, {0}, {103}, {104}]
    assert ids(corpus_pipeline.run(spark, source)) == ids(docs_df)


@pytest.mark.parametrize(
    ("name", "removed"),
    [
        ("language_id", [901, 902, 903, -5, 906]),
        ("exact_dedup", [901, 906]),
        ("simhash_near_dedup", [902, 903, 906]),
        ("benchmark_decontamination", [906]),
    ],
)
def test_stage_handles_edge_case_rows(spark, no_broadcast, source, name, removed):
    docs_df = make_documents_df(
        spark,
        [(*row, "en") for row in [*EDGE_CASE_ROWS, (None, LONG_TEXT)]],
        "lang string",
    )
    filtered_df = FILTERS[name](spark, docs_df, source)
    assert collect_multiset(docs_df.select("doc_id")) == collect_multiset(
        filtered_df.select("doc_id")
    ) + Counter((doc_id,) for doc_id in removed)


def test_language_filter_without_labels_drops_only_texts_without_letters(spark, source):
    docs_df = make_documents_df(
        spark, [(1, "words", None), (2, "123", None)], "lang string"
    )
    assert ids(corpus_pipeline.keep_known_languages(spark, docs_df, source)) == {1}


def test_pipeline_handles_empty_corpus(spark, source):
    make_documents_df(spark, [], "lang string").write.parquet(
        f"{source}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, source).count() == 0
