"""Brute-force reference implementations of the operators, shared across test modules."""

import base64
import os
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken
import xxhash

from tests.llm.samples import words_of

# Pre-tokenization regex for the BPE rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def reference_statistics(text: str | None) -> tuple:
    """Return the five base statistics of a text and whether it fails the base quality rules."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def reference_simhash(text: str | None) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint one bit at a time."""
    words = words_of(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def near_pairs(fingerprints, max_distance: int = 3) -> list[tuple[int, int]]:
    """Compare all fingerprint pairs and return those within Hamming distance `max_distance`."""
    return [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def load_tiktoken_encoding(file_name: str) -> tiktoken.Encoding:
    """Load a BPE rank file as a tiktoken encoding."""
    lines = Path(os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "expected", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
