"""Tests for language identification: smoothing, held-out accuracy, rejection and edge cases."""

import numpy as np
import pytest

from filinghouse.llm import language_id, queries
from filinghouse.llm.kneser_ney import ALPHABET_SIZE, KneserNey, build_suffix_levels
from filinghouse.llm.sampling import sample_texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_pandas,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted


def get_ngram_probabilities(model, *ngrams):
    return model.probabilities(
        build_suffix_levels(np.array([[*map(ord, ngram)] for ngram in ngrams]))
    )


def test_kneser_ney_sums_to_one_and_favours_high_continuation_counts():
    text = "qu" * 50 + "aebecedefe"
    ngrams = np.array([[*map(ord, text[i : i + 3])] for i in range(len(text) - 2)])
    model = KneserNey.from_counts(*np.unique(ngrams, axis=0, return_counts=True))
    for context in ("qu", "ae", "zq", "zz"):
        continuations = [
            context + chr(code_point) for code_point in range(1, ALPHABET_SIZE + 1)
        ]
        assert get_ngram_probabilities(model, *continuations).sum() == pytest.approx(1)
    many_contexts_prob, high_count_prob = get_ngram_probabilities(model, "zze", "zzu")
    assert many_contexts_prob > high_count_prob


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_data):
    predictions = queries.document_languages(spark, medium_data).toPandas()
    predictions = predictions.merge(
        read_pandas(medium_data, "documents"), on="doc_id", validate="1:1"
    )
    held_out = predictions[predictions.held_out]
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert accuracy > 0.98
    assert held_out.score.mean() == pytest.approx(accuracy, abs=0.02)
    assert held_out.uncertain.mean() < 0.05


def test_rejects_unknown_languages_and_handles_edge_case_rows(spark, corpus):
    unknown_language_texts = [
        "Съешь ещё этих мягких булок, да выпей чаю. " * 3,
        prose(3),
    ]
    texts = [*unknown_language_texts, "12 + 3 = 15 \u0301", *EDGE_CASE_TEXTS]
    docs = add_conflicting_columns(
        documents(spark, [*enumerate(texts)] * 2), "language", "confidence"
    )
    rows = language_id.identify_language(
        docs, language_id.fit(corpus, sample_bytes=200_000)
    ).collect()

    assert len(rows) == 2 * len(texts)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.best_language != "und") == has_letter == (0 < row.confidence <= 1)
        assert row.language == "und" or row.text not in unknown_language_texts
        assert row["odd.name"] == "extra"


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([("same", "b"), ("same", "a"), (None, "c"), ("123", "d"), ("x", None)], "a"),
    ],
)
def test_handles_insufficient_training_data_and_ties(spark, rows, expected):
    identifier = language_id.fit(table(spark, "text string, lang string", rows))
    predictions = language_id.identify_language(
        documents(spark, [(1, "same")]), identifier
    )
    assert collect_sorted(predictions, "language") == [(expected,)]
    assert language_id.identify_language(documents(spark, []), identifier).isEmpty()


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rows = [(doc_id, prose(doc_id % 400)) for doc_id in range(1200)]
    samples = [
        collect_sorted(sample_texts(documents(spark, rows, n_partitions), 20_000))
        for n_partitions in (1, 5)
    ]
    sizes = [len(text) for (text,) in samples[0]]
    assert samples[0] == samples[1] == sorted(set(samples[0]))
    assert 10_000 < sum(sizes) < 20_000 + max(sizes)
