"""Tests for the quality classifier: word vectors, calibration and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from filinghouse.llm import quality_classifier, queries
from filinghouse.llm.calibration import fit_temperature
from filinghouse.llm.network import sigmoid
from filinghouse.llm.random_indexing import train_word_vectors, pool_word_vectors
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    read_pandas,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    scores = (
        queries.quality_scores(spark, medium_data)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    labels = read_pandas(medium_data, "labels").join(scores, on="doc_id")
    held_out = labels[labels.held_out]
    assert (held_out.predicted == held_out.quality).mean() > 0.95
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.04
    assert (scores.predicted == (scores.score >= 0.3)).all()

    labels["quality"] = labels.quality.where(~labels.held_out, 1 - labels.quality)
    labels[["doc_id", "quality"]].to_parquet(tmp_path / "labels.parquet")
    docs = queries.read_table(spark, medium_data, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rescored = collect_sorted(
        queries.quality_scores(spark, str(tmp_path)), "doc_id", "score"
    )
    assert [score for _, score in rescored] == pytest.approx(scores.score.tolist())


def test_words_in_similar_contexts_have_similar_vectors(spark):
    phrases = [
        "warm tea cup",
        "warm coffee cup",
        "old brick wall",
        "tall stone tower",
        "we run far",
    ]
    vectors = train_word_vectors(documents(spark, enumerate(phrases * 5)))
    tea, coffee, brick = pool_word_vectors(
        pa.array(["tea", "coffee", "brick"]), vectors
    )[:, :64]
    assert tea @ coffee > 0.6 > 0.3 > tea @ brick

    unbatched = np.vstack(
        [
            pool_word_vectors(pa.array([text], pa.string()), vectors)
            for text in EDGE_CASE_TEXTS
        ]
    )
    assert pool_word_vectors(pa.array(EDGE_CASE_TEXTS), vectors) == pytest.approx(
        unbatched
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < sigmoid(logits)).astype(int)
    overconfident = np.column_stack([np.zeros(5000), 3 * logits])
    assert fit_temperature(overconfident, labels) == pytest.approx(3, rel=0.15)


@pytest.mark.parametrize(
    "labels",
    [
        [(3, 1)],
        [(0, 0), (1, None), (None, 1), (9, 1), (9, 1), (10, 0), (10, 1), (99, 0)],
    ],
)
def test_edge_case_rows_and_labels_produce_valid_probabilities(spark, labels):
    docs = add_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2), "score", "quality"
    )
    classifier = quality_classifier.fit(
        docs, add_conflicting_columns(table(spark, LABELS_SCHEMA, labels), "text")
    )
    scored = collect_sorted(
        quality_classifier.classify(docs, classifier), "doc_id", "score"
    )
    scores = np.array([score for _, score in scored])
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS)
    assert ((scores >= 0) & (scores <= 1)).all()
    assert scores[::2] == pytest.approx(scores[1::2])
    assert scores[0] == pytest.approx(scores[2])


def test_accepts_all_documents_when_training_set_is_empty(spark):
    classifier = quality_classifier.fit(
        documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    docs = documents(spark, [(1, "text")])
    assert collect_sorted(quality_classifier.classify(docs, classifier)) == [
        (1, "text", 0.5, 1)
    ]
