"""A hierarchical Hamming index over fingerprints in Gray code order (Tang et al., EDBT 2015).

Adjacent fingerprints in Gray code order share many bits. Each node stores, as a mask and a pattern, the
bits common to all fingerprints in its subtree that no ancestor already stores. A search accumulates the
Hamming distance as it descends, and prunes a subtree as soon as the maximum distance is exceeded.
"""

from collections.abc import Iterator

import numpy as np

FANOUT = 4
_MAX_FRONTIER_SIZE = 1 << 15


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected Gray code."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class GrayIndex:
    """Hamming index for one shard. `fingerprints` holds its leaves, sorted by bucket and Gray rank."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), buckets))
        self.fingerprints = fingerprints[order]
        buckets = buckets[order]
        self.bucket_ends = np.searchsorted(buckets, buckets, side="right")
        self.masks, self.patterns = [], []
        ones = self.fingerprints
        zeros = ~self.fingerprints
        while len(ones) > 1:
            offsets = np.arange(0, len(ones), FANOUT)
            parent_ones = np.bitwise_and.reduceat(ones, offsets)
            parent_zeros = np.bitwise_and.reduceat(zeros, offsets)
            self.masks.append(
                (ones | zeros)
                & ~np.repeat(parent_ones | parent_zeros, FANOUT)[: len(ones)]
            )
            self.patterns.append(ones & self.masks[-1])
            ones, zeros = parent_ones, parent_zeros
        self.masks.append(ones | zeros)
        self.patterns.append(ones)

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of same-bucket leaf pairs with a Hamming distance of at most `max_distance`."""
        leaves = np.arange(len(self.fingerprints))
        stack = [
            (
                len(self.masks) - 1,
                leaves,
                np.zeros_like(leaves),
                np.zeros(len(leaves), np.uint8),
            )
        ]
        while stack:
            level, query, node, distances = stack.pop()
            query_bits = self.fingerprints[query] & self.masks[level][node]
            distances = distances + np.bitwise_count(
                query_bits ^ self.patterns[level][node]
            )
            in_range = distances <= max_distance
            query = query[in_range]
            node = node[in_range]
            distances = distances[in_range]
            if level == 0:
                yield query[query < node], node[query < node]
                continue
            # Search only subsequent leaves in the same bucket, so each pair is found once.
            children = node[:, None] * FANOUT + np.arange(FANOUT)
            width = FANOUT ** (level - 1)
            valid = ((children + 1) * width > query[:, None] + 1) & (
                children * width < self.bucket_ends[query, None]
            )
            parents = np.nonzero(valid)[0]
            children = children[valid]
            for start in range(0, len(parents), _MAX_FRONTIER_SIZE):
                chunk = slice(start, start + _MAX_FRONTIER_SIZE)
                stack.append(
                    (
                        level - 1,
                        query[parents[chunk]],
                        children[chunk],
                        distances[parents[chunk]],
                    )
                )

    def leaders(self, max_distance: int) -> np.ndarray:
        """Label each leaf with the minimum fingerprint in its connected component, using `links` as edges."""
        values, inverse = np.unique(self.fingerprints, return_inverse=True)
        parent = np.arange(len(values))
        for left, right in self.links(max_distance):
            left, right = inverse[left], inverse[right]
            while (unmerged := parent[left] != parent[right]).any():
                left = parent[left[unmerged]]
                right = parent[right[unmerged]]
                np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
        return values[parent[inverse]]
