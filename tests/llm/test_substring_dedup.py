"""Test the FM-index and substring deduplication against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest

from costloom.llm.batches import lengths_to_offsets
from costloom.llm.fm_index import FMIndex, WaveletTree
from costloom.llm.substring_dedup import remove_duplicate_spans
from tests.comparison import assert_same_rows
from tests.llm.samples import documents, edge_case_rows, generate_text, words_of


def reference_dedup(texts: list[str | None], window: int) -> list[list[str]]:
    words_by_doc = list(map(words_of, texts))
    ngrams_by_doc = [
        [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated_docs = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc, strict=True):
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated_docs.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return deduplicated_docs


def assert_matches_brute_force(
    result: list, input_rows: list[tuple], window: int
) -> None:
    expected = [
        (
            row[0],
            len(words_of(row[1])),
            len(words_of(row[1])) - len(remaining_words),
            remaining_words,
        )
        for row, remaining_words in zip(
            input_rows,
            reference_dedup([row[1] for row in input_rows], window),
            strict=True,
        )
    ]
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
            for row in result
        ],
        expected,
    )


def test_wavelet_tree_has_correct_ranks_and_near_entropy_size():
    symbols = np.minimum(np.random.default_rng(0).zipf(1.5, 3000), 200)
    counts = np.bincount(symbols)
    tree = WaveletTree(symbols, counts)
    for position in (1, 64, 1777, 3000):
        starts, stops = tree.descend(
            np.arange(len(counts)), np.tile([[0], [position]], len(counts))
        )
        assert list(stops - starts) == list(
            np.bincount(symbols[:position], minlength=len(counts))
        )
    entropy_bits = -np.log2(counts[symbols] / len(symbols)).sum()
    assert sum(
        64 * (len(level.words) - 1) for level in tree.levels
    ) < entropy_bits + len(symbols)


@pytest.mark.parametrize("seed", range(40))
def test_matching_statistics_return_longest_match_lengths(seed):
    rng = random.Random(seed)
    alphabet = "abcde"[: rng.randint(1, 4)]
    indexed_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
        for _ in range(rng.randint(1, 12))
    ]
    duplicate_flags = [rng.random() < 0.2 for _ in indexed_texts]
    patterns = [*indexed_texts, "".join(rng.choices("abcde", k=60))]
    corpus = "|".join(
        text
        for text, is_duplicated in zip(indexed_texts, duplicate_flags, strict=True)
        for _ in range(1 + is_duplicated)
    )

    def encode_texts(texts):
        return np.array(
            ["abcde".index(letter) for letter in "".join(texts)], int
        ), lengths_to_offsets(list(map(len, texts)))

    def occurs_in_corpus(substring, require_repeat):
        return substring in corpus and (
            not require_repeat or corpus.find(substring) != corpus.rfind(substring)
        )

    index = FMIndex(*encode_texts(indexed_texts), 5, np.array(duplicate_flags))
    for require_repeat in (False, True):
        expected = [
            sum(
                occurs_in_corpus(pattern[start:stop], require_repeat)
                for stop in range(start + 1, len(pattern) + 1)
            )
            for pattern in patterns
            for start in range(len(pattern))
        ]
        assert (
            list(index.matching_statistics(*encode_texts(patterns), require_repeat))
            == expected
        )


def test_removes_only_duplicate_spans_of_at_least_35_words_from_edge_case_rows(spark):
    long_span = generate_text(1, 35)
    short_span = generate_text(2, 34)
    rows = [
        (1, f"first  line\n{long_span} rest"),
        (2, f"{generate_text(3, 50)} x {long_span.replace(' ', '\t')}"),
        (3, f"a {short_span} b"),
        (4, f"c {short_span} d"),
        (5, f"{generate_text(4, 40)} between {generate_text(4, 40)} end"),
        (6, "la " * 36),
        (7, "lo " * 35),
        (8, "tick tock " * 500),
        *edge_case_rows(),
    ]
    result = remove_duplicate_spans(
        documents(spark, rows, "n_words", "spans", "document", "id_hash", "a.b")
    ).collect()

    assert_matches_brute_force(result, rows, 35)
    rows_by_id = {row.doc_id: row for row in result}
    assert (rows_by_id[1].text, rows_by_id[1].removed_spans) == (
        "first  line\nrest",
        [(2, 37)],
    )
    assert (rows_by_id[3].text, rows_by_id[5].text, rows_by_id[9001].text) == (
        rows[2][1],
        "between end",
        None,
    )
    assert all(
        row[column] == column
        for row in result
        for column in ("spans", "document", "id_hash", "a.b")
    )


@pytest.mark.parametrize("window", [1, 7])
def test_splitting_skewed_anchors_does_not_miss_duplicates(spark, window):
    rng = random.Random(window)
    rows = [
        (n, " ".join([*rng.choices("abc", k=rng.randint(0, 30)), f"own{n}"]))
        for n in range(60)
    ]
    rows += [(100 + n, "a b c a a b b c c") for n in range(30)]
    assert_matches_brute_force(
        remove_duplicate_spans(
            documents(spark, rows), window, shard_passages=8
        ).collect(),
        rows,
        window,
    )


def test_downstream_filter_does_not_evaluate_udf_twice(spark, capsys):
    remove_duplicate_spans(documents(spark, [(1, "some words")])).filter(
        "n_removed < n_words"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_table(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []
