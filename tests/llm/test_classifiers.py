"""Test the quality and toxicity classifiers on held-out rows, using synthetic insults and spam."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from epiledger.llm.quality_classifier import FtrlOptimiser, QualityClassifier
from epiledger.llm.queries import quality_scores, read_table, toxicity_scores
from epiledger.llm.toxicity import LOSS_FLOOR, ToxicityClassifier, risk_gradient
from epiledger.llm.training import TrainingSample, training_labels
from tests.comparing import collect_column, collect_sorted
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import make_df

INSULTS = ["dunderhead", "nincompoop", "lummox"]
IDS = range(600)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def text_of(doc_id: int) -> str:
    """Generate a document's text. Every seventh has an insult and every fourth is repetitive."""
    words = generate_text(doc_id, 30 + doc_id % 50).split()
    text = " ".join(words if doc_id % 4 else sorted(words[:5] * 9))
    return (
        text
        if doc_id % 7
        else replace_words(text, 9, word=INSULTS[doc_id % 3].title() + "!")
    )


def true_labels(doc_id: int) -> tuple[int, int, int]:
    return doc_id, int(doc_id % 4 > 0), int(doc_id % 7 == 0)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, list(map(text_of, IDS)))


@pytest.mark.parametrize(
    ("classifier", "place"), [(QualityClassifier, 1), (ToxicityClassifier, 2)]
)
def test_predictions_are_correct_despite_flipped_held_out_labels(
    spark, docs, classifier, place
):
    ground_truth = list(map(true_labels, IDS))
    noisy_labels = [
        (n, 1 - a, 1 - b) if is_held_out(n) else (n, a, b) for n, a, b in ground_truth
    ]
    model = classifier.fit(docs, make_df(spark, LABELS_SCHEMA, noisy_labels))
    report = collect_sorted(model.report(docs))
    assert [row.held_out for row in report] == list(map(is_held_out, IDS))
    assert [row.predicted for row in report] == [
        labels[place] for labels in ground_truth
    ]

    modified_df = with_conflicting_columns(docs.repartition(5)).withColumn(
        "lang", col("doc_id")
    )
    refit_model = classifier.fit(
        modified_df, make_df(spark, LABELS_SCHEMA, ground_truth + ground_truth)
    )
    assert np.array_equal(refit_model.weights, model.weights)

    edge_case_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None] * 2 * len(EDGE_CASE_TEXTS))
    )
    scores = collect_column(model.report(edge_case_df).filter("NOT held_out"), "score")
    assert scores[0] == scores[1] and scores[: len(EDGE_CASE_TEXTS)] * 2 == scores
    assert all(0 <= score <= 1 for score in scores)


def test_model_averaged_across_shards_predicts_correctly(spark, docs):
    ground_truth = list(map(true_labels, IDS))
    model = QualityClassifier.fit(
        docs, make_df(spark, LABELS_SCHEMA, ground_truth), shard_rows=130
    )
    assert [row.predicted for row in collect_sorted(model.report(docs))] == [
        row[1] for row in ground_truth
    ]


def test_toxicity_classifier_learns_from_few_positive_labels_and_no_negatives(
    spark, docs
):
    positive_labels = make_df(
        spark, LABELS_SCHEMA, [(n, None, 1) for n in IDS if n % 14 == 0]
    )
    model = ToxicityClassifier.fit(docs, positive_labels, prior=1 / 7)
    assert [row.predicted for row in collect_sorted(model.report(docs))] == [
        n % 7 == 0 for n in IDS
    ]
    padding = "harmless " * 50_000
    unseen_df = documents(spark, [padding + INSULTS[0], padding, "How dunderheaded!"])
    assert collect_column(model.report(unseen_df), "predicted") == [1, 0, 1]
    assert collect_column(model.drop(unseen_df), "doc_id") == [1]


def test_vocabulary_selection_uses_all_training_documents(spark):
    def make_text(doc_id: int) -> str:
        return (
            f"plain {INSULTS[0]}"
            if doc_id in toxic_ids or is_held_out(doc_id)
            else "plain speaking"
        )

    toxic_ids = [n for n in IDS if not is_held_out(n)][:4]
    corpus = documents(spark, list(map(make_text, IDS)))
    positive_labels = make_df(spark, LABELS_SCHEMA, [(n, None, 1) for n in toxic_ids])
    # Four unlabelled texts are too few to show that the insult is rare.
    model = ToxicityClassifier.fit(
        corpus, positive_labels, 0.01, TrainingSample(max_rows=8)
    )
    text_indices, _ = model.vocabulary.occurrences(
        pa.array(["plain speaking", INSULTS[0]])
    )
    assert set(text_indices) == {1}


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [(quality_scores, "quality", 0.98), (toxicity_scores, "toxic", 0.95)],
)
def test_accuracy_on_held_out_sample_documents(spark, medium_dir, query, label, least):
    scored_df = query(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    assert (
        np.mean(
            [row.predicted == row[label] for row in scored_df.collect() if row.held_out]
        )
        >= least
    )


@pytest.mark.parametrize(
    ("classifier", "score"), [(QualityClassifier, 0.5), (ToxicityClassifier, 0)]
)
def test_empty_training_set_yields_default_score(spark, docs, classifier, score):
    model = classifier.fit(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert set(collect_column(model.report(docs), "score")) == {score}
    assert model.report(documents(spark, [])).isEmpty()


def test_excludes_null_and_conflicting_labels(spark):
    first, second, third = [n for n in range(9) if not is_held_out(n)][:3]
    rows = [
        (first, 1, 0),
        (first, 1, 0),
        (second, 0, 0),
        (second, 1, 0),
        (third, None, 0),
    ]
    labels = make_df(spark, LABELS_SCHEMA, [*rows, (None, 1, 1)])
    assert training_labels(labels, "quality").collect() == [(first, 1)]


def test_training_sample_respects_row_and_byte_limits(spark, docs):
    labels = docs.select("doc_id", lit(1).alias("label"))
    assert TrainingSample(max_rows=20).draw(docs, labels).count() == 20
    texts = collect_column(TrainingSample(max_bytes=5000).draw(docs, labels), "text")
    assert 4000 < sum(len(text.encode()) for text in texts) <= 5000


def test_single_ftrl_step_matches_manual_calculation():
    example = np.array([0, 1]), np.array([1.0, 0.1])
    weights = FtrlOptimiser(alpha=1, beta=1, l1=0.1, l2=0.5, epochs=1).fit(
        [example], np.ones(1), 3
    )
    assert weights == pytest.approx([(0.5 - 0.1) / (1 + 0.5 + 0.5), 0, 0])


@pytest.mark.parametrize(
    "margins", [[0.5, -1, 2, -0.3], [4, 5, -4, -3]], ids=["sound", "overfit"]
)
def test_non_negative_risk_gradient_matches_finite_differences(margins):
    margins, is_positive, prior = np.array(margins, float), np.arange(4) < 2, 0.3

    def loss(logits: np.ndarray) -> float:
        return -np.log(
            (1 / (1 + np.exp(-logits)) + LOSS_FLOOR) / (1 + LOSS_FLOOR)
        ).mean()

    def objective(logits: np.ndarray) -> float:
        negative_risk = loss(-logits[2:]) - prior * loss(-logits[:2])
        return (
            negative_risk + prior * loss(logits[:2])
            if negative_risk >= 0
            else -negative_risk
        )

    numerical_gradient = [
        (objective(margins + step) - objective(margins - step)) / 2e-6
        for step in np.eye(4) * 1e-6
    ]
    assert risk_gradient(margins, is_positive, prior) == pytest.approx(
        numerical_gradient, abs=1e-6
    )
