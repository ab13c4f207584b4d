"""Test quality rule statistics against a brute-force reference and isolation forest accuracy on held-out data."""

import numpy as np

from costloom.llm.isolation_forest import IsolationForest
from costloom.llm.quality import (
    UNCALIBRATED_THRESHOLD,
    calibrate_threshold,
    evaluate_quality,
)
from tests.comparison import assert_same_rows
from tests.llm.brute_force import reference_statistics
from tests.llm.samples import documents, edge_case_rows, generate_text, words_of

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed: int) -> str:
    """Generate one of three kinds of synthetic low-quality text, selected by the seed."""
    words = words_of(generate_text(seed, 120))
    return [" | ".join(words), "### ".join(words), "!! ".join(words).upper()][seed % 3]


def test_outliers_have_high_anomaly_scores():
    sample = np.random.default_rng(0).normal(size=(2000, 3))
    inlier_score, outlier_score = IsolationForest(sample, 50, 128, 0).scores(
        np.array([[0.0, 0, 0], [6, -6, 6]])
    )
    assert inlier_score < 0.45 and outlier_score > 0.7
    assert list(
        IsolationForest(np.ones((40, 3)), 5, 16, 0).scores(sample[:2]).round(9)
    ) == [0.5, 0.5]


def test_statistics_match_reference_on_edge_case_rows(spark):
    rows = [
        (1, "a b c\n \na b c\n \na b c \n<#>"),
        (2, "b c"),
        (3, "a a b c"),
        (4, "so " * 60),
        *edge_case_rows(),
    ]
    result = evaluate_quality(
        documents(spark, rows, "n_words", "counts", "kept"),
        spark.createDataFrame([], LABEL_SCHEMA),
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_same_rows(
        result.select("doc_id", *stat_columns).collect(),
        [(row[0], *reference_statistics(row[1])) for row in rows],
    )
    assert result.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_rejects_unlabelled_low_quality_text_and_keeps_prose(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 11 == 0 else generate_text(n, 80 + n))
        for n in range(500)
    ]
    labels = [(n, int(n % 11 > 0)) for n in range(250)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (7777, 0),
    ]
    result = evaluate_quality(
        documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert result.filter("doc_id >= 250 AND kept = (doc_id % 11 = 0)").count() <= 3


def test_calibrated_threshold_minimizes_misclassifications(spark):
    scores = [
        (1, 0.3, False),
        (2, 0.4, False),
        (3, 0.5, False),
        (4, 0.5, False),
        (5, 0.75, False),
        (6, 0.9, True),
    ]
    scored_docs = spark.createDataFrame(
        scores, "doc_id bigint, anomaly_score double, base_failed boolean"
    )
    labels = spark.createDataFrame(
        [(1, 1), (2, 0), (3, 1), (4, 1), (5, 0), (6, 1), (6, 1)], LABEL_SCHEMA
    )
    assert round(calibrate_threshold(scored_docs, labels), 3) == 0.625
    assert (
        calibrate_threshold(scored_docs, labels.filter("quality = 1"))
        == UNCALIBRATED_THRESHOLD
    )


def test_empty_table(spark):
    assert (
        evaluate_quality(
            documents(spark, []), spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
        ).collect()
        == []
    )
