"""Tests for ordinal regression on texts graded by toxicity. The insults are synthetic."""

import random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallycast.llm import queries, toxicity
from tallycast.runtime import small_frame
from tests.llm import corpus

SCHEMA = "text string, grade int"
INSULTS = {
    0: [],
    1: ["zibby"] * 2,
    3: ["zibby", "Grunx!"],
    4: ["GRUNX", "grunx,", "grunxes"],
}


def generate_graded_text(grade: int, seed: int) -> str:
    words = corpus.generate_words(60, seed) + INSULTS[grade]
    random.Random(seed).shuffle(words)
    return " ".join(words)


def generate_examples(seeds: range) -> list[tuple]:
    return [
        (generate_graded_text(grade, 10 * seed + grade), grade)
        for seed in seeds
        for grade in INSULTS
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_examples(range(50)),
        *generate_examples(range(2)),
        (None, 0),
        ("zibby", None),
    ]
    return toxicity.fit_severity_model(small_frame(spark, rows, SCHEMA))


def test_loss_gradients_match_finite_differences():
    levels = np.array([0, 1, 2, 3, 1])

    def loss(values: np.ndarray) -> float:
        thresholds = np.array([-np.inf, *values[5:], np.inf])
        upper, lower = (
            1 / (1 + np.exp(values[:5] - thresholds[levels + n])) for n in (1, 0)
        )
        return -np.log(upper - lower).sum()

    x = np.array([0.3, -1, 2, 0.5, 4, -0.5, 0.7, 2])
    numerical = [
        (loss(x + step) - loss(x - step)) / 2e-6 for step in 1e-6 * np.eye(len(x))
    ]
    analytic = np.concatenate(toxicity.loss_gradients(x[:5], levels, x[5:]))
    np.testing.assert_allclose(analytic, numerical, atol=1e-6)


def test_model_learns_four_grades_with_shared_weights(spark, model):
    assert model.grades == tuple(INSULTS) and list(model.thresholds) == sorted(
        model.thresholds
    )
    test_df = small_frame(
        spark, generate_examples(range(100, 130)), "text string, truth int"
    )
    predictions = toxicity.predict_severity(test_df, model).collect()
    assert all(
        row.grade == row.truth and row.toxic == (row.truth > 0) for row in predictions
    )
    assert fmean(abs(row.expected_severity - row.truth) for row in predictions) < 0.15
    for row in predictions:
        assert sum(row.grade_probabilities) == pytest.approx(1)
        assert np.dot(row.grade_probabilities, model.grades) == pytest.approx(
            row.expected_severity
        )


def test_long_texts_are_not_truncated_and_edge_case_rows_are_not_toxic(spark, model):
    long_text = corpus.prose(100_000, 1)
    rows = corpus.with_edge_case_rows(
        [f"{long_text} zibby", "fine", long_text + " grunx" * 200]
    )
    documents = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "toxic", "grade"
    )
    predictions = toxicity.predict_severity(documents, model).collect()
    assert len(predictions) == len(rows) and [
        row.doc_id for row in predictions if row.toxic
    ] == [2]
    corpus.assert_extra_columns_preserved(predictions)
    filtered_df = toxicity.drop_toxic(documents, model)
    assert (
        filtered_df.columns == documents.columns
        and filtered_df.count() == len(rows) - 1
    )


@pytest.mark.parametrize("grades", [[], [2, 2, 2], [0, 0, 1]])
def test_predicts_non_toxic_when_training_data_is_uninformative(spark, grades):
    train_df = small_frame(
        spark, [(f"text {n}", grade) for n, grade in enumerate(grades)], SCHEMA
    )
    model = toxicity.fit_severity_model(train_df)
    (row,) = toxicity.predict_severity(
        corpus.create_documents_df(spark, [(1, "text")]), model
    ).collect()
    assert (row.grade, row.toxic) == (min(grades, default=0), False)


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    documents, labels = (
        queries.read_table(spark, data_root / "sf0.1", name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    train_df = toxicity.build_graded_examples(documents, labels.filter(~is_held_out))
    model = toxicity.fit_severity_model(train_df)
    assert model.grades == (0, 1, 2)
    test_labels = labels.filter(is_held_out).select(
        "doc_id", col("toxic").alias("truth")
    )
    predictions = toxicity.predict_severity(
        documents.join(test_labels, "doc_id"), model
    ).collect()
    assert fmean(row.toxic for row in predictions if row.truth) > 0.95
    assert fmean(row.toxic for row in predictions if not row.truth) < 0.005


def test_model_trained_on_few_labels_generalizes_to_larger_corpus(spark, data_root):
    train_dir = data_root / "sf0.01"
    test_dir = data_root / "sf0.1"
    train_df, documents = (
        queries.read_table(spark, path, "documents") for path in (train_dir, test_dir)
    )
    test_labels = queries.read_table(spark, test_dir, "labels").selectExpr(
        "doc_id", "toxic AS truth"
    )
    test_df = documents.join(train_df, "text", "anti").join(test_labels, "doc_id")
    predictions = toxicity.predict_severity(
        test_df, queries.build_severity_model(spark, train_dir)
    ).collect()
    assert fmean(row.toxic for row in predictions if row.truth) > 0.8
    assert fmean(row.toxic for row in predictions if not row.truth) < 0.005
