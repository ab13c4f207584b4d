"""Test Stupid Backoff scores against hand-computed values and a brute-force reference."""

import random
from collections import Counter
from math import log10

import pytest

from costloom.llm.backoff_lm import BLOCKS_PER_GROUP, score_documents
from tests.comparison import assert_same_rows
from tests.llm.samples import documents, edge_case_rows, words_of


def ngram_counts(words: list[str]) -> Counter:
    counts = Counter(
        tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)
    )
    return counts + Counter({(): len(words)})


def reference_scores(words: list[str], counts: Counter) -> tuple:
    log_score = n_oov = n_backoffs = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - 3, 0) : end])
        while ngram and not counts[ngram]:
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        n_oov += not ngram
        log_score += log10(
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / (counts[()] + 1)
        )
    log_score += n_backoffs * log10(0.4)
    return (
        len(words),
        n_oov,
        n_backoffs,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def test_matches_hand_computed_score_with_separate_corpus(spark):
    corpus_df = documents(spark, [(1, "a b c"), (2, "a b d"), (3, "c d")])
    [actual] = score_documents(
        documents(spark, [(7, "a b c d a new")]), corpus_df
    ).collect()
    word_scores = [2 / 8, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.4**2 * 2 / 8, 0.4**3 / 9]
    assert actual[:5] == (7, 6, 1, 6, pytest.approx(sum(map(log10, word_scores))))


@pytest.mark.parametrize(
    "team_size", [BLOCKS_PER_GROUP, 2], ids=["one level", "three levels"]
)
def test_leave_one_out_scores_match_reference_on_edge_cases(spark, team_size):
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices("aaaaabcdefgh", k=rng.randint(0, 40))))
        for n in range(20)
    ] + edge_case_rows()
    doc_words = [words_of(row[1]) for row in rows]
    doc_counts = list(map(ngram_counts, doc_words))
    corpus_counts = Counter()
    for counts in doc_counts:
        corpus_counts.update(counts)
    expected = [
        (
            row[0],
            *reference_scores(
                words,
                Counter(
                    {ngram: corpus_counts[ngram] - n for ngram, n in counts.items()}
                ),
            ),
        )
        for row, words, counts in zip(rows, doc_words, doc_counts, strict=True)
    ]
    docs_df = documents(spark, rows, "block", "n_words", "sender", "team").repartition(
        7
    )
    assert_same_rows(
        score_documents(
            docs_df, partition_ngrams=20_000, team_size=team_size
        ).collect(),
        expected,
    )


def test_block_groups_propagate_counts_from_separate_corpus(spark):
    rng = random.Random(1)
    rows = [
        (n, "in every text " + " ".join(rng.choices("aaabcdef", k=30)))
        for n in range(40)
    ]
    counts = sum((ngram_counts(words_of(text)) for _, text in rows[10:]), Counter())
    scores_df = score_documents(
        documents(spark, rows[:10]),
        documents(spark, rows[10:]),
        partition_ngrams=100,
        team_size=3,
    )
    assert_same_rows(
        scores_df.collect(),
        [(n, *reference_scores(words_of(text), counts)) for n, text in rows[:10]],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_empty_corpus(spark, rows):
    assert score_documents(documents(spark, rows)).collect() == [
        (1, 0, 0, 0, 0.0, None)
    ] * len(rows)
