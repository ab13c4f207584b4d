"""Test the multiset hash's algebraic properties and compare its similarity estimate with exact cosine similarity."""

import pytest
from pyspark.sql import functions as F

from costloom.llm.multiset_hash import (
    fingerprint,
    fingerprint_similarity,
    fingerprint_digest,
    update,
)
from tests.llm.samples import documents, edge_case_rows


def make_paragraphs(paragraph_ids) -> str:
    return "\n".join(f"paragraph {paragraph_id}" for paragraph_id in paragraph_ids)


def test_fingerprint_depends_on_paragraph_counts_but_not_order(spark):
    texts = [
        "a\nb\nb",
        "b\na\n\nb\n",
        "a\nb",
        "a\na\nb",
        "a b\nb",
        None,
        "",
        "\n",
        "a\r\nb",
        "b\r\n\r\na",
    ]
    docs = documents(spark, list(enumerate(texts)))
    digests = [
        row[0]
        for row in docs.select(fingerprint_digest(fingerprint(docs.text))).collect()
    ]
    assert [digests.index(digest) for digest in digests] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
        5,
        2,
        2,
    ]


def test_incremental_updates_match_full_rehash_on_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows(), "fingerprint")
    base_hash = fingerprint(docs.text)
    extra_text = F.lit("new\nnew\nother")
    null_col = F.lit(None)
    combined_hash = fingerprint(F.concat_ws("\n", extra_text, docs.text))
    checks = docs.select(
        update(base_hash, extra_text, null_col) == combined_hash,
        update(combined_hash, null_col, extra_text) == base_hash,
        update(base_hash, extra_text, docs.text)
        == update(null_col.cast("binary"), extra_text, null_col),
        fingerprint_similarity(base_hash, base_hash) == 1,
    )
    assert checks.collect() == [(True,) * 4] * len(edge_case_rows())


def test_similarity_approximates_paragraph_overlap(spark):
    docs = documents(
        spark,
        [
            (offset, make_paragraphs(range(offset, offset + 100)))
            for offset in (0, 10, 50, 100)
        ]
        + [(1, None)],
    )
    similarities = docs.select(
        fingerprint_similarity(
            fingerprint(docs.text), fingerprint(F.lit(make_paragraphs(range(100))))
        )
    ).collect()
    assert [row[0] for row in similarities] == pytest.approx(
        [1, 0.9, 0.5, 0, 0], abs=0.12
    )


def test_empty_table(spark):
    assert documents(spark, []).select(fingerprint(F.col("text"))).collect() == []
