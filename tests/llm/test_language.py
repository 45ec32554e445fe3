"""Tests for the conditional random field: exact inference, code switching and held-out accuracy."""

from itertools import pairwise, product
from statistics import fmean
from zlib import crc32

import numpy as np
import pytest

from tallycast.llm import language, queries
from tallycast.runtime import small_frame
from tests.llm import corpus

# Two synthetic languages that share the word "la".
SYLLABLES = {"north": "sk ø rn tv år la", "south": "ci ña que lo ad la"}
SCHEMA = "text string, lang string"


def generate_text(lang: str, num_words: int, seed: int) -> str:
    return corpus.prose(num_words, seed, syllables=SYLLABLES[lang])


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        (generate_text(lang, 100, seed), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    return small_frame(
        spark, [*rows, rows[0], (None, "a"), ("12", "b"), ("word", None)], SCHEMA
    )


@pytest.fixture(scope="module")
def model(lessons):
    return language.fit_language_model(lessons, steps=40)


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 5])
    transitions = rng.random((3, 3))
    potentials = rng.random((lengths.sum(), 3))
    expected = np.zeros_like(potentials)
    for start, end in pairwise([0, *lengths.cumsum()]):
        positions = np.arange(start, end)
        for labels in map(list, product(range(3), repeat=end - start)):
            weights = [transitions[pair] for pair in pairwise(labels)]
            expected[positions, labels] += potentials[
                positions, labels
            ].prod() * np.prod(weights)
    *_, marginals = language.forward_backward(potentials, lengths, transitions)
    np.testing.assert_allclose(
        marginals, expected / expected.sum(axis=1, keepdims=True)
    )


def test_detects_code_switching_and_labels_shared_words_from_context(spark, model):
    north = f"SKØ la {generate_text('north', 30, 77)} årø"
    south = f"ñaque la ci {generate_text('south', 8, 78)} ci"
    text = f"🙂 {north}, {south}."
    (row,) = language.identify_languages(
        corpus.create_documents_df(spark, [(1, text)]), model
    ).collect()
    spans = [(text[start:end], lang) for start, end, lang in row.lang_spans]
    assert spans == [(north, "north"), (south, "south")]
    assert (row.lang_pred, row.score) == ("north", pytest.approx(33 / 45, abs=0.02))
    assert model.languages == tuple(SYLLABLES)
    assert (
        model.transitions.diagonal().min()
        > np.fliplr(model.transitions).diagonal().max() + 2
    )


def test_scores_full_text_and_marks_non_alphabetic_rows_undetermined(spark, model):
    rows = corpus.with_edge_case_rows(
        [f"{generate_text('north', 20_000, 1)} {generate_text('south', 30_000, 2)}"]
    )
    documents = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "score"
    )
    predictions = language.identify_languages(documents, model).collect()
    assert len(predictions) == len(rows)
    corpus.assert_extra_columns_preserved(predictions)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (0.5 <= row.score <= 1) == has_letter
        assert row.doc_id != 0 or (row.lang_pred, round(row.score, 2)) == ("south", 0.6)
    filtered_df = language.filter_by_language_score(documents, model, min_score=0.7)
    assert filtered_df.columns == documents.columns
    assert filtered_df.count() == sum(row.score > 0.7 for row in predictions)


def test_training_sample_is_independent_of_partitioning(lessons):
    options = {"passages_per_language": 5, "passage_chars": 100, "steps": 3}
    model_a, model_b = (
        language.fit_language_model(lessons.repartition(n), **options) for n in (1, 5)
    )
    assert np.array_equal(model_a.weights, model_b.weights)


def test_model_without_usable_labels_predicts_undetermined_and_keeps_alphabetic_text(
    spark,
):
    documents = small_frame(spark, [("some words", None), ("42", "en")], SCHEMA)
    model = language.fit_language_model(documents)
    assert {
        row[2:4] for row in language.identify_languages(documents, model).collect()
    } == {("und", 0)}
    assert language.filter_by_language_score(documents, model).collect() == [
        ("some words", None)
    ]


def test_accuracy_on_held_out_documents(spark, corpus_dir, table_of):
    labels = {row["doc_id"]: row["lang"] for row in table_of("documents")}
    actual = queries.document_languages(spark, corpus_dir).collect()
    assert {r.doc_id: r.held_out for r in actual} == {
        n: crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in actual if row.held_out)
        > 0.98
    )
