"""Test the predefined corpus queries on the sample tables."""

import hashlib
import html
import re
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from costloom.llm import expected_sql, queries
from costloom.llm.byte_bpe import MULTILINGUAL_RANKS
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import (
    load_tiktoken_encoding,
    reference_components,
    near_pairs,
    reference_simhash,
    reference_statistics,
)


def table(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{table_name}.parquet"))


@pytest.fixture(scope="module")
def docs(sample_folder):
    return table(sample_folder, "documents")


@pytest.mark.parametrize("name", ["repeated_substrings", "backoff_scores"])
def test_query_matches_sql(spark, sample_folder, docs, name):
    with duckdb.connect() as conn:
        expected = conn.register("documents", docs).sql(
            getattr(expected_sql, name.upper())
        )
        result = getattr(queries, name)(spark, sample_folder)
        assert result.columns == expected.columns
        assert_same_rows(collect_rows(result), expected.fetchall())


def test_quality_predictions_match_labels(spark, sample_folder, docs):
    result = queries.document_quality(spark, sample_folder)
    expected = [
        (row.doc_id, *reference_statistics(row.text)) for row in docs.itertuples()
    ]
    assert_same_rows(collect_rows(result.drop("kept", "anomaly_score")), expected)
    labelled_docs = (
        result.where("NOT base_failed").toPandas().merge(table(sample_folder, "labels"))
    )
    assert (labelled_docs.kept == labelled_docs.quality).mean() > 0.98


def test_simhash_components_match_all_pairs_reference(spark, sample_folder, docs):
    fingerprints = {
        row.doc_id: reference_simhash(row.text) for row in docs.itertuples()
    }
    components = reference_components(
        fingerprints.values(), near_pairs(set(fingerprints.values()))
    )
    min_doc_ids = {
        components[fp]: doc_id
        for doc_id, fp in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{fp:016x}", min_doc_ids[components[fp]])
        for doc_id, fp in fingerprints.items()
    ]
    assert_same_rows(
        collect_rows(
            queries.simhash_components(spark, sample_folder).drop("component_size")
        ),
        expected,
    )


def test_source_totals_are_within_half_a_document_of_target(spark, sample_folder):
    mix = queries.source_mix(spark, sample_folder).toPandas()
    source_stats = mix.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(mix["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert (mix.taken <= 3 * mix["size"]).all()


def test_held_out_language_predictions_are_accurate_and_calibrated(
    spark, sample_folder, docs
):
    held_out = (
        queries.document_languages(spark, sample_folder)
        .where("held_out")
        .toPandas()
        .merge(docs)
    )
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert len(held_out) > len(docs) / 4 and accuracy > 0.98
    assert held_out.score.mean() == pytest.approx(accuracy, abs=0.05)


def test_extracts_article_text_from_every_page(spark, sample_folder):
    articles = {
        row.page_id: html.unescape(
            re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", row.html)[0])
        )
        for row in table(sample_folder, "pages").itertuples()
    }
    actual = dict(
        collect_rows(
            queries.page_main_text(spark, sample_folder).select("page_id", "text")
        )
    )
    assert actual == {
        page_id: " ".join(article.split()) for page_id, article in articles.items()
    }


def test_classifies_urls_without_python_udfs(spark, sample_folder, capsys):
    verdicts = queries.url_verdicts(spark, sample_folder)
    verdicts.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
    assert sorted(verdicts.toPandas().page_id) == sorted(
        table(sample_folder, "pages").page_id
    )


def test_round_trip_digests_match_tiktoken_ids_and_original_text(
    spark, sample_folder, docs
):
    encoding = load_tiktoken_encoding(MULTILINGUAL_RANKS)
    expected = []
    for row in docs.itertuples():
        ids = np.array(encoding.encode_ordinary(row.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests, len(row.text)))
    assert_same_rows(
        collect_rows(queries.token_round_trip(spark, sample_folder)), expected
    )
