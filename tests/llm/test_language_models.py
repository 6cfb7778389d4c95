"""Test PPM scoring and language identification against a symbol-by-symbol reference coder."""

import tracemalloc
from collections import Counter, defaultdict
from functools import partial
from math import log2, log10
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import lm_scoring, ppm, weights
from starmart.llm.batches import SLICE_BYTES, slices
from starmart.llm.language_id import identify_languages, train_language_id_model
from starmart.llm.lm_scoring import score_texts, train_language_model
from starmart.llm.queries import document_languages, model_scores, read_table
from starmart.llm.rows import select_row_and_text
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    to_ascii_lower_bytes,
    generate_text,
)
from tests.support import collect_tuples

BEGIN, END = -1, 256


class ReferencePPMCoder:
    """Reference implementation of PPM with escape method D and exclusion."""

    def __init__(self, texts, order: int) -> None:
        self.order = order
        self.seen = defaultdict(Counter)
        for text in texts:
            for (*context, symbol), count in self.events(text).items():
                for start in range(order + 1):
                    self.seen[tuple(context[start:])][symbol] += count

    def events(self, text) -> Counter:
        symbols = [BEGIN] * self.order + list(to_ascii_lower_bytes(text)) + [END]
        return Counter(zip(*(symbols[start:] for start in range(self.order + 1))))

    def probability(self, context, symbol: int) -> float:
        escape_probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.seen.get(tuple(context[start:])):
                total = len(counts) + sum(
                    2 * count - 1
                    for other, count in counts.items()
                    if other not in excluded
                )
                if symbol in counts:
                    return escape_probability * (2 * counts[symbol] - 1) / total
                escape_probability *= len(counts) / total
                excluded.update(counts)
        return escape_probability / (257 - len(excluded))

    def score(self, text) -> float:
        return sum(
            n * log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram, n in self.events(text).items()
        )


def compute_expected_scores(training_texts, texts, order: int) -> list[tuple]:
    coder = ReferencePPMCoder(training_texts, order)
    counts = Counter(
        token
        for text in training_texts
        for token in [*to_ascii_lower_bytes(text).split(), END]
    )
    total, results = counts.total(), []
    for text in texts:
        token_counts = [
            counts[token] for token in [*to_ascii_lower_bytes(text).split(), END]
        ]
        base_score = sum(
            log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        score = coder.score(text)
        bits_per_byte = -score * log2(10) / (len(to_ascii_lower_bytes(text)) + 1)
        results.append(
            (
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                base_score,
                score,
                bits_per_byte,
            )
        )
    return results


def make_numbered_documents_df(spark, rows):
    return make_documents_df(
        spark, [(*row, number) for number, row in enumerate(rows)], "number int"
    )


def collect_in_order(df) -> list[tuple]:
    return collect_tuples(df.orderBy("number").drop("doc_id", "number"))


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_text(doc_id, 60)) for doc_id in range(30)),
]
UNSEEN_ROWS = [
    (1, generate_text(50, 80)),
    (2, generate_text(51, 40, "de")),
    (3, "qz~ \x7f"),
]
LABELLED_ROWS = [
    (doc_id, generate_text(doc_id, 40, lang), lang)
    for doc_id in range(20)
    for lang in SYLLABLES
]


def test_reference_coder_probabilities_sum_to_one():
    coder = ReferencePPMCoder([generate_text(1, 200)], 2)
    for context in (b"th", b"qe", b"qq", [BEGIN, BEGIN]):
        assert sum(
            coder.probability(context, symbol) for symbol in range(257)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "head_bytes"), [(0, 0), (4, 1 << 20), (6, 3000)])
def test_scores_match_reference_regardless_of_head_size(spark, order, head_bytes):
    rows = [*TRAINING_ROWS, *UNSEEN_ROWS, (4, LONG_TEXT if order == 4 else "")]
    model = train_language_model(make_documents_df(spark, TRAINING_ROWS), order)
    actual = collect_in_order(
        score_texts(
            make_numbered_documents_df(spark, rows),
            model,
            ["number"],
            head_bytes=head_bytes,
        )
    )
    expected = compute_expected_scores(
        [text for _, text in TRAINING_ROWS], [text for _, text in rows], order
    )
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]


def test_scores_are_unchanged_with_small_buffers_and_shuffle_joins(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(ppm, "POSITIONS_AT_ONCE", 3)
    monkeypatch.setattr(ppm, "COUNTS_AT_ONCE", 50)
    monkeypatch.setattr(lm_scoring, "WORD_BYTES_AT_ONCE", 1)
    docs_df = make_numbered_documents_df(spark, TRAINING_ROWS)
    texts = [text for _, text in TRAINING_ROWS]
    actual = collect_in_order(
        score_texts(docs_df, train_language_model(docs_df), ["number"], head_bytes=2000)
    )
    assert actual == [
        pytest.approx(row, rel=1e-9) for row in compute_expected_scores(texts, texts, 5)
    ]


def test_hash_collisions_do_not_affect_word_weights(spark, monkeypatch):
    monkeypatch.setattr(
        weights,
        "_hashes",
        lambda words: np.array([len(word) for word in words.to_pylist()], "uint64"),
    )
    rows = [*TRAINING_ROWS, *UNSEEN_ROWS]
    actual = collect_in_order(
        score_texts(
            make_numbered_documents_df(spark, rows),
            train_language_model(make_documents_df(spark, TRAINING_ROWS)),
            ["number"],
        )
    )
    expected = compute_expected_scores(
        [text for _, text in TRAINING_ROWS], [text for _, text in rows], 5
    )
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]


def test_large_partition_is_split_into_small_arrow_batches(spark, monkeypatch):
    def slice_with_size_check(batches, *args):
        for batch in batches:
            assert batch.nbytes < 2 * SLICE_BYTES
            yield from slices([batch], *args)

    for module in (lm_scoring, ppm, weights):
        monkeypatch.setattr(module, "slices", slice_with_size_check)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    docs_df = spark.range(1000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('some words ', 800) AS text"
    )
    assert collect_tuples(
        score_texts(docs_df, train_language_model(docs_df)).groupBy("n_known").count()
    ) == [(1601, 1000)]
    assert spark.conf.get(config_key) == original_value


@pytest.mark.parametrize(
    ("key", "keys_of"),
    [
        ("binary(string(id))", lm_scoring._words),
        ("id", partial(ppm._iter_ngrams, order=1, at_once=100)),
    ],
    ids=["words", "grams"],
)
def test_worker_reuses_model_head_without_copying_or_reindexing(
    spark, monkeypatch, key, keys_of
):
    texts_df = select_row_and_text(make_documents_df(spark, [(1, "7 42 199999")]))
    map_funcs = []
    original_map_in_arrow = type(texts_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        map_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(texts_df), "mapInArrow", spy_map_in_arrow)
    usage_df = spark.range(200_000).selectExpr(f"{key} AS key", "1 AS count")
    weight_table = weights.WeightTable(
        usage_df.selectExpr("key AS part", "array(1D) AS weights"), 1, usage_df, keys_of
    )
    weights.sum_weights(texts_df, {"model": weight_table})
    (map_func,), batches = map_funcs, texts_df.toArrow().to_batches()
    (result_batch,) = map_func(batches)
    assert result_batch["model"][0]["rest"].as_py() == []
    assert measure_peak_memory(lambda: list(map_func(batches))) < 200_000


def test_merge_counts_peak_memory_is_below_input_size():
    runs = [
        (np.arange(start, start + 100_000), np.full(100_000, 2))
        for start in range(1, 9)
    ]
    keys, counts = ppm._merge_counts(runs)
    assert keys.tolist() == list(range(1, 100_008))
    assert counts.tolist() == [*range(2, 16, 2), *[16] * 99_993, *range(14, 0, -2)]
    assert measure_peak_memory(lambda: ppm._merge_counts(runs)) < sum(
        array.nbytes for run in runs for array in run
    )


def test_empty_input_trains_uniform_model_and_returns_no_scores(spark):
    model = train_language_model(make_documents_df(spark, []))
    (actual,) = collect_tuples(
        score_texts(make_documents_df(spark, [(1, "a b")]), model)
    )
    assert actual == pytest.approx((1, 3, 0, 0, 0.0, 4 * log10(1 / 257), log2(257)))
    assert score_texts(make_documents_df(spark, []), model).count() == 0


def test_scoring_job_trains_on_90_percent_split(spark, sample):
    rows = sorted(
        collect_tuples(read_table(spark, sample, "documents").select("doc_id", "text"))
    )
    held_out_mask = [crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows]
    texts = [text for _, text in rows]
    expected = compute_expected_scores(
        [text for text, is_held_out in zip(texts, held_out_mask) if not is_held_out],
        texts,
        5,
    )
    actual = sorted(collect_tuples(model_scores(spark, sample)))
    assert [row[1] for row in actual] == held_out_mask
    assert [row[2:] for row in actual] == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]


def test_model_trained_on_10k_documents_beats_unigram_baseline_on_held_out_set(
    spark, sample
):
    held_out_df = model_scores(spark, str(Path(sample).with_name("sf0.1"))).filter(
        "held_out"
    )
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert 0.98 * base_score < score < 0


@pytest.mark.parametrize("head_bytes", [2000, 1 << 20])
def test_predicts_language_with_shortest_code_length(spark, head_bytes):
    ignored_rows = [
        (70, generate_text(1, 50, "de"), None),
        (71, None, "xx"),
        (72, "123", "xx"),
    ]
    model = train_language_id_model(
        make_documents_df(spark, LABELLED_ROWS + ignored_rows, "lang string")
    )
    coders = {
        lang: ReferencePPMCoder(
            [text for _, text, label in LABELLED_ROWS if label == lang], 3
        )
        for lang in sorted(SYLLABLES)
    }

    def compute_expected_prediction(text):
        if not any(map(str.isalpha, text or "")):
            return "und", 0.0, None
        scores = {lang: coder.score(text) for lang, coder in coders.items()}
        best_lang = max(scores, key=scores.get)
        posterior = 1 / sum(
            10 ** (score - scores[best_lang]) for score in scores.values()
        )
        return (
            best_lang,
            posterior,
            -scores[best_lang] * log2(10) / (len(to_ascii_lower_bytes(text)) + 1),
        )

    rows = [
        *EDGE_CASE_ROWS,
        *UNSEEN_ROWS,
        (4, "e"),
        (5, f"{generate_text(9, 500, 'fr')} {LONG_TEXT[: head_bytes * 3]}"),
    ]
    actual = collect_in_order(
        identify_languages(
            make_numbered_documents_df(spark, rows),
            model,
            ["number"],
            head_bytes=head_bytes,
        )
    )
    assert actual == [
        pytest.approx(compute_expected_prediction(text)) for _, text in rows
    ]
    assert actual[-1][0] == "en"


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    docs_df = make_documents_df(
        spark, [(1, "same", "nl"), (2, "same", "af")], "lang string"
    )
    model = train_language_id_model(docs_df)
    assert {row[1:3] for row in collect_tuples(identify_languages(docs_df, model))} == {
        ("af", 0.5)
    }
    assert identify_languages(docs_df.limit(0), model).count() == 0
    assert {
        row[1:]
        for row in collect_tuples(
            identify_languages(docs_df, train_language_id_model(docs_df.limit(0)))
        )
    } == {("und", 0, None)}


def test_language_id_accuracy_on_held_out_set(spark, sample):
    labels_df = read_table(spark, sample, "documents").select("doc_id", "lang")
    held_out_df = (
        document_languages(spark, sample).filter("held_out").join(labels_df, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), F.expr("avg(int(lang = lang_pred))")
    ).first()
    assert count > 200
    assert accuracy > 0.95
