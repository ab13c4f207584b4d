"""Test language identification accuracy on held-out data, FTRL regularization and temperature scaling."""

import numpy as np
import pytest

from costloom.llm.ftrl import Example, Ftrl, fit_temperature, log_softmax
from costloom.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tests.llm.samples import SYLLABLES, documents, edge_case_rows, generate_text


def make_labelled_rows(seeds: range, length: int) -> list[tuple]:
    languages = list(SYLLABLES)
    return [
        (seed, generate_text(seed, length, languages[seed % 3]), languages[seed % 3])
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark,
            make_labelled_rows(range(300), 40) + edge_case_rows(),
            "draw",
            "count",
        ),
        sample_rows=200,
    )


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    examples = [
        Example(np.array([n % 2, rng.integers(2, 500)]), np.ones(2, np.float32), n % 2)
        for n in range(400)
    ]
    sparse_weights, dense_weights = (
        Ftrl(l1=penalty).fit(examples, 500, 2) for penalty in (1.0, 0.0)
    )
    assert list(sparse_weights[:2].argmax(axis=1)) == [0, 1]
    assert not sparse_weights[2:].any() and np.count_nonzero(dense_weights[2:]) > 400


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    labels = np.array([rng.choice(3, p=np.exp(log_softmax(row))) for row in logits])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_identifies_language_of_short_held_out_texts(spark, model):
    predictions = identify_language(
        documents(spark, make_labelled_rows(range(1000, 1300), 4)), model
    ).collect()
    assert sum(row.lang_pred == row.lang for row in predictions) >= 297


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    docs = documents(
        spark, (make_labelled_rows(range(300), 40) + edge_case_rows())[::-1]
    ).repartition(7)
    refitted_model = fit_language_model(docs, sample_rows=200)
    assert (
        np.array_equal(refitted_model.weights, model.weights)
        and refitted_model.temperature == model.temperature
    )


def test_edge_case_rows_are_classified_by_full_text_only(spark, model):
    rows = [
        (1, generate_text(1, 50) + " " + generate_text(2, 5000, "de"), "es"),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows, "score", "document")
    predictions = identify_language(docs, model).collect()
    assert [
        row.lang_pred for row in predictions if row.doc_id != 9005
    ] == "de und und und und en en en en de es und".split()
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )

    filtered_rows = filter_by_language_score(
        docs.filter("doc_id IS DISTINCT FROM 9005"), model
    ).collect()
    assert [(row.doc_id, row.score) for row in filtered_rows] == [
        (doc_id, "score") for doc_id in (1, 9006, 9007, 9007, 9008, 9008, None)
    ]


def test_untrained_model_rejects_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "some words"), (2, "123")])
    untrained_model = fit_language_model(docs)
    assert {
        row.lang_pred for row in identify_language(docs, untrained_model).collect()
    } == {"und"}
    assert [
        row.doc_id for row in filter_by_language_score(docs, untrained_model).collect()
    ] == [1]


def test_single_labelled_row_trains_single_language_model(spark):
    docs = documents(spark, [(1, "some words", "en"), (2, "andere Wörter")])
    assert (
        identify_language(docs, fit_language_model(docs))
        .select("lang_pred", "score")
        .collect()
        == [("en", 1)] * 2
    )


def test_empty_table(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
