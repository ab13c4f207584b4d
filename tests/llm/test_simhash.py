"""Test SimHash, the Gray code index and near-duplicate grouping against brute-force references."""

import random

import numpy as np
import pytest

from costloom.llm.gray_index import GrayIndex, gray_rank
from costloom.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.comparison import assert_same_rows
from tests.llm.brute_force import reference_components, near_pairs, reference_simhash
from tests.llm.samples import documents, edge_case_rows, generate_text


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of a previously generated one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


def test_values_with_adjacent_gray_ranks_differ_by_one_bit():
    values = np.arange(256, dtype=np.uint64) << 56
    sorted_values = values[np.argsort(gray_rank(values))]
    assert set(np.bitwise_count(sorted_values[1:] ^ sorted_values[:-1])) == {1}


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 3), (5, 3), (700, 0), (700, 3), (700, 12)]
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(count, distance):
    fingerprints = make_clustered_fingerprints(count, count)
    index = GrayIndex(np.array(fingerprints, np.uint64), np.zeros(len(fingerprints)))
    leaves = index.fingerprints.tolist()
    pairs = [
        sorted((leaves[a], leaves[b]))
        for endpoints in index.links(distance)
        for a, b in zip(*endpoints, strict=True)
    ]
    assert sorted(map(tuple, pairs)) == near_pairs(fingerprints, distance)
    assert dict(
        zip(leaves, index.leaders(distance).tolist(), strict=True)
    ) == reference_components(leaves, pairs)


def test_splitting_skewed_buckets_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(1, 400)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = find_spanning_edges(
        spark.createDataFrame(zip(signed_fingerprints), "fingerprint bigint"),
        3,
        shard_rows=12,
    ).collect()
    actual = reference_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert actual == reference_components(fingerprints, near_pairs(fingerprints))


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        (n, generate_text(n // 6, 900) + " " + generate_text(n, n % 6 * 2))
        for n in range(60)
    ]
    rows += [
        (100 + n, "Two WORDS" if n % 2 else "two\nwords") for n in range(40)
    ] + edge_case_rows()
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = reference_components(fingerprints, near_pairs(set(fingerprints)))
    doc_components = [
        (row[0], components[fp])
        for row, fp in zip(rows, fingerprints, strict=True)
        if row[0] is not None
    ]
    expected = [
        (
            row[0],
            fp,
            min(
                (
                    doc_id
                    for doc_id, component in doc_components
                    if component == components[fp]
                ),
                default=None,
            ),
        )
        for row, fp in zip(rows, fingerprints, strict=True)
    ]
    docs = documents(spark, rows, "fingerprint", "document", "repeat_no", "text_hash")

    result = near_duplicate_groups(docs).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result],
        expected,
    )
    assert len(set(components.values())) < len(components)

    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    representative_ids = {
        components[fp]: component_id for _, fp, component_id in expected
    }
    assert_same_rows(
        deduplicated_docs.select("doc_id", "repeat_no").collect(),
        [(doc_id, "repeat_no") for doc_id in representative_ids.values()],
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
