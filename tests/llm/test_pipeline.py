"""Test each corpus pipeline stage on synthetic documents with injected defects and edge-case rows."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from corpus_pipeline import STAGES, run, run_resumable
from costloom.errors import JobError
from costloom.llm.byte_bpe import ByteBpe, decode
from costloom.llm.corpus import materialize_stage
from costloom.sources.store import Table
from tests.llm.samples import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    words_of,
)

CONFLICTING_COLUMNS = (
    "score",
    "fingerprint",
    "n_removed",
    "original",
    "document",
    "copies",
    "kept",
    "ids",
)
SHARED_TEXT = generate_text(500, 60)


def corpus(spark, rows):
    return documents(spark, rows, *CONFLICTING_COLUMNS).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


@pytest.fixture(scope="module")
def outputs(spark):
    """Return the input corpus with injected defects, followed by the output of each successive stage."""
    languages = list(SYLLABLES)
    sources = ["books", "news", "web", "wiki"]
    rows = [
        (n, generate_text(n, 150, languages[n % 3]), languages[n % 3], sources[n % 4])
        for n in range(120)
    ]
    rows += [
        (201, rows[0][1], "en", "web"),
        (202, rows[3][1].upper(), None, "web"),
        (203, f"{generate_text(203, 200)} one {SHARED_TEXT}", "en", "web"),
        (204, f"{SHARED_TEXT} two {generate_text(204, 200)}", "en", "web"),
        (205, SHARED_TEXT, "en", "web"),
        (206, "1 2 3", "en", "web"),
    ]
    stage_dfs = [materialize_stage(corpus(spark, rows))]
    for _, stage in STAGES:
        stage_dfs.append(materialize_stage(stage(spark, stage_dfs[-1], "")))
    return stage_dfs


def ids(df) -> set[int]:
    return {row.doc_id for row in df.collect()}


def test_each_filter_drops_only_the_expected_documents(outputs):
    assert [ids(outputs[n]) - ids(outputs[n + 1]) for n in range(3)] == [
        {206},
        {201, 202},
        {205},
    ]
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])


def test_substring_dedup_removes_only_the_shared_passage(outputs):
    changed_rows = sorted(outputs[3].subtract(outputs[2]).collect())
    assert [row.text for row in changed_rows] == [
        f"{generate_text(203, 200)} one",
        f"two {generate_text(204, 200)}",
    ]
    assert all(
        row.n_chars == len(row.text) and row.n_removed == "n_removed"
        for row in changed_rows
    )


def test_mix_proportions_match_source_weights(outputs):
    word_counts = Counter()
    for row in outputs[4].collect():
        word_counts[row.source] += len(words_of(row.text))
    actual_weights = {
        source: 13 * count / word_counts.total()
        for source, count in word_counts.items()
    }
    assert actual_weights == pytest.approx(
        {"books": 5, "news": 2, "web": 1, "wiki": 5}, abs=0.15
    )


def test_token_ids_decode_to_mixed_corpus_text(outputs):
    decoded_docs = decode(outputs[5], ByteBpe.load()).select("doc_id", "decoded")
    assert sorted(decoded_docs.collect()) == sorted(
        outputs[4].select("doc_id", "text").collect()
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, outputs, tmp_path, monkeypatch
):
    def fail_stage(spark, docs, input_dir):
        return docs.filter("if(doc_id = 60, raise_error('stopped'), true)")

    def run_with_failures(*failing_stages: str) -> dict[str, int]:
        stages = [
            (name, fail_stage if name in failing_stages else stage)
            for name, stage in STAGES
        ]
        monkeypatch.setattr("corpus_pipeline.STAGES", stages)
        return run_resumable(spark, str(tmp_path), f"{tmp_path}/out")

    outputs[0].write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(PySparkException, match="stopped"):
        run_with_failures("substring_dedup")
    assert list(run_with_failures("language_id", "simhash_near_dedup").values()) == [
        df.count() for df in outputs
    ]
    assert sorted(Table(spark, f"{tmp_path}/out/byte_bpe").read().collect()) == sorted(
        outputs[5].collect()
    )

    outputs[0].limit(1).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(JobError, match="other input"):
        run_with_failures()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", {9001: 0, 9002: 0, 9003: 0, 9004: 0, 9006: 1, 9007: 2}),
        (
            "simhash_near_dedup",
            {9001: 1, 9002: 0, 9003: 0, 9006: 1, 9007: 1, 9008: 2, None: 1},
        ),
        (
            "substring_dedup",
            {9001: 1, 9002: 1, 9003: 1, 9006: 1, 9007: 0, 9008: 2, None: 2},
        ),
        ("source_mixing", {9001: 3, 9003: 3, 9006: 1, 9007: 6, None: 6}),
        ("byte_bpe", {9001: 1, 9002: 1, 9006: 1, 9007: 2, None: 2}),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, kept):
    result = (
        dict(STAGES)[name](spark, corpus(spark, edge_case_rows()), "")
        .select("doc_id", *CONFLICTING_COLUMNS[:-1])
        .collect()
    )
    counts_by_id = Counter(row.doc_id for row in result)
    assert {doc_id: counts_by_id[doc_id] for doc_id in kept} == kept
    assert {row[1:] for row in result} == {CONFLICTING_COLUMNS[:-1]}


def test_empty_table_produces_empty_output(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = run(spark, str(tmp_path))
    assert (result.count(), dict(result.dtypes)["ids"]) == (0, "array<int>")
