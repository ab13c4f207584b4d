"""Test source targets against hand-computed values and hash thresholds against a sort-based reference."""

from collections import Counter
from itertools import accumulate

import pytest

from costloom.llm.mixing import (
    apply_mix,
    budget_thresholds,
    assign_cyclic_weights,
    measure_documents,
    plan_mix,
    with_copy_counts,
)
from tests.llm.samples import documents, edge_case_rows, words_of


def test_caps_targets_at_three_epochs_and_redistributes_excess_by_weight(spark):
    doc_counts = {"B": 2, "a": 30, "b": 100, "é": 8, None: 60}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    doc_sizes = measure_documents(
        documents(
            spark,
            [
                (n, "one two three four five", "en", source)
                for n, source in enumerate(sources)
            ],
        )
    )
    weights = assign_cyclic_weights(doc_sizes)
    assert dict(weights.collect()) == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}

    source_totals = (
        with_copy_counts(doc_sizes, plan_mix(doc_sizes, weights))
        .groupBy("source", "target")
        .sum("copies")
        .collect()
    )
    expected = {"B": 30, "a": 340, "b": 170, "é": 120, None: 340}
    assert {source: target for source, target, _ in source_totals} == pytest.approx(
        expected
    )
    assert {source: 5 * copies for source, _, copies in source_totals} == expected


def test_thresholds_match_sort_based_reference_and_are_monotonic(spark):
    # These sampling hashes are so close that only the finest-grained buckets separate them.
    rows = [
        ("web", 1 + n * n % 17, (n % 5 << 50) + (n % 3 << 30) + n) for n in range(300)
    ]
    budgets = [0.0, 0.4, 100.25, 101.25, 1500.25, 10_000.0]
    thresholds = budget_thresholds(
        spark.createDataFrame(rows, "source string, size bigint, draw bigint"),
        spark.createDataFrame(
            [("web", budget) for budget in budgets], "source string, budget double"
        ),
    )
    result = sorted(thresholds.select("budget", "threshold").collect())
    cumulative_words = [
        0,
        *accumulate(size for _, size, _ in sorted(rows, key=lambda row: row[2])),
    ]
    for budget, threshold in result:
        sampled_words = sum(
            size for _, size, sample_hash in rows if sample_hash < threshold
        )
        assert abs(sampled_words - budget) == min(
            abs(word_count - budget) for word_count in cumulative_words
        )
    assert [
        row.budget for row in sorted(result, key=lambda row: row.threshold)
    ] == budgets


def test_mix_upsamples_edge_case_rows_intact_regardless_of_partitioning(spark):
    rows = [
        (n, "word " * (500 + n), "en", "web") for n in range(200)
    ] + edge_case_rows()
    docs = documents(spark, rows, "size", "draw", "copies", "document", "_salt")
    doc_sizes = measure_documents(docs)
    assert sorted(row.size for row in doc_sizes.collect()) == sorted(
        len(words_of(row[1])) for row in rows
    )

    weights = spark.createDataFrame(
        [("web", 1.0), (None, 1.0), ("news", None)], "source string, weight double"
    )
    plan = plan_mix(doc_sizes, weights, share=0.5)
    mixed_docs = apply_mix(docs, plan)
    assert mixed_docs.dtypes == docs.dtypes
    row_counts = Counter(mixed_docs.collect())
    assert row_counts == Counter(apply_mix(docs.repartition(3), plan).collect())
    assert {row.source for row in row_counts} == {"web", None}
    assert {count for row, count in row_counts.items() if row.source is None} == {3}
    web_words = sum(
        len(words_of(row.text)) for row in row_counts.elements() if row.source == "web"
    )
    assert web_words == pytest.approx(
        plan.filter("source = 'web'").first().target, abs=350
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    doc_sizes = measure_documents(docs)
    assert (
        apply_mix(docs, plan_mix(doc_sizes, assign_cyclic_weights(doc_sizes))).collect()
        == []
    )
