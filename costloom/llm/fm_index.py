"""A compressed FM-index over one shard of word sequences, with search vectorized across patterns.

The index stores neither the text nor its suffix array, only the Burrows-Wheeler transform (BWT) in a wavelet
tree and the longest common prefix (LCP) array. Matching statistics are computed by backward search,
following Ohlebusch, Gog and Kügel (SPIRE 2010).
"""

import numpy as np

from costloom.llm.batches import lengths_to_offsets

_LOW_BIT_MASKS = np.array([(1 << bit) - 1 for bit in range(64)], np.uint64)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = lengths_to_offsets(np.bitwise_count(self.words)).astype(np.int32)
        self.zeros = len(bits) - int(self.before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self.before.take(word_idx) + np.bitwise_count(
            self.words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """A wavelet matrix with frequency-based code lengths, averaging less than one bit per symbol above the entropy.

    Codes are read least significant bit first. Codes that end at a level take the largest values there, so
    their symbols can be truncated from the end of the next level (Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, symbols: np.ndarray, counts: np.ndarray):
        weights = np.maximum(counts, 1)
        self.lengths = np.maximum(np.ceil(np.log2(weights.sum() / weights)), 1).astype(
            np.uint8
        )
        self.codes = np.zeros(len(counts), np.int32)
        depth = int(self.lengths.max())
        free_codes = np.zeros(1, np.int32)
        for level in range(depth):
            free_codes = np.concatenate([free_codes, free_codes | 1 << level])
            leaf_symbols = np.flatnonzero(self.lengths == level + 1)
            free_codes, self.codes[leaf_symbols] = np.split(
                free_codes, [len(free_codes) - len(leaf_symbols)]
            )

        self.levels = []
        sequence = self.codes[symbols]
        for level in range(depth):
            bits = (sequence & 1 << level) > 0
            self.levels.append(BitVector(bits))
            n_remaining = counts[self.lengths > level + 1].sum()
            sequence = np.concatenate(
                [sequence.compress(~bits), sequence.compress(bits)]
            )[:n_remaining]

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each column of `positions` to its symbol's leaf, returning the symbol's rank plus the leaf's offset."""
        lengths = self.lengths[symbols]
        longest_first = np.argsort(~lengths, kind="stable")
        codes = self.codes[symbols[longest_first]]
        positions = positions.take(longest_first, axis=1)
        active_counts = len(symbols) - np.cumsum(np.bincount(lengths))[:-1]
        for level, n_active in enumerate(active_counts.tolist()):
            bits = self.levels[level]
            current = positions[:, :n_active]
            ones = bits.rank(current)
            positions[:, :n_active] = np.where(
                codes[:n_active] & 1 << level, bits.zeros + ones, current - ones
            )
        result = np.empty_like(positions)
        result[:, longest_first] = positions
        return result


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling. `text` must end in a unique symbol."""
    size, ranks = len(text), [text.astype(np.int32)]
    while True:
        keys = ranks[-1].astype(np.int64) << 32 | np.roll(
            ranks[-1], -(1 << len(ranks) - 1)
        )
        suffix_array = np.argsort(keys)
        keys = keys[suffix_array]
        sorted_ranks = lengths_to_offsets(keys[1:] != keys[:-1])
        if sorted_ranks[-1] == size - 1:
            break
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffix_array] = sorted_ranks

    lcp = np.zeros(size - 1, np.int64)
    while ranks:
        rank = ranks.pop()
        lcp += (
            rank.take(suffix_array[:-1] + lcp) == rank.take(suffix_array[1:] + lcp)
        ) << len(ranks)
    return suffix_array, np.pad(lcp, 1)


class FMIndex:
    """An FM-index of the sequences `symbols[offsets[i]:offsets[i + 1]]`, with all symbols less than `alphabet_size`.

    A sequence flagged in `is_duplicated` is stored once but counted twice.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        alphabet_size: int,
        is_duplicated: np.ndarray,
    ):
        # Terminate each sequence with a unique sentinel so that matches can't cross sequence boundaries.
        text = np.insert(
            symbols, offsets[1:], alphabet_size + np.arange(len(offsets) - 1)
        )
        suffix_array, lcp = _sort_suffixes(text)
        bwt = np.minimum(text[suffix_array - 1], alphabet_size)
        counts = np.bincount(bwt)

        self.size = len(text)
        self.tree = WaveletTree(bwt, counts)
        leaf_starts = self.tree.descend(
            np.arange(len(counts)), np.zeros((1, len(counts)), np.int64)
        )[0]
        self.leaf_to_row = (lengths_to_offsets(counts)[:-1] - leaf_starts).astype(
            np.int32
        )
        self.doubled = BitVector(
            np.repeat(is_duplicated, np.diff(offsets) + 1)[suffix_array]
        )
        self.least_common = [lcp.astype(np.min_scalar_type(lcp.max()))]
        while len(child_level := self.least_common[-1]) > 1:
            self.least_common.append(
                np.minimum.reduceat(child_level, np.arange(0, len(child_level), 2))
            )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, twice: bool = False
    ) -> np.ndarray:
        """Return the length of the longest match in the index starting at each position of each pattern.

        With `twice`, a match must occur at least twice, which excludes self-matches of an indexed pattern.
        """
        statistics = np.zeros(len(symbols), np.int64)
        starts, pos = offsets[:-1], offsets[1:] - 1
        intervals = np.tile([[0], [self.size]], len(starts))
        match_len = np.zeros(len(starts), np.int64)
        while (active := pos >= starts).any():
            starts = starts[active]
            pos = pos[active]
            match_len = match_len[active]
            intervals = intervals.compress(active, axis=1)
            extended = (
                self.tree.descend(symbols[pos], intervals)
                + self.leaf_to_row[symbols[pos]]
            )
            cumulative_counts = extended + self.doubled.rank(extended)
            found = cumulative_counts[1] - cumulative_counts[0] > twice
            intervals = np.where(found, extended, intervals)
            match_len += found
            statistics[pos] = match_len
            needs_retry = ~found & (match_len > 0)
            pos -= ~needs_retry
            intervals[:, needs_retry], match_len[needs_retry] = self._shorten(
                intervals[:, needs_retry]
            )
        return statistics

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's parent LCP interval and length, i.e. its longest prefix shared by more suffixes."""
        length = self.least_common[0][intervals].max(axis=0)
        threshold = np.maximum(length, 1)
        direction = np.array([[-1], [1]])
        edge_parity = np.array([[0], [1]])
        # Expand both ends over blocks of rows that share the prefix, first doubling the block size, then halving it.
        for top_level, min_lcp in enumerate(self.least_common):
            block = intervals >> top_level
            shares_prefix = min_lcp.take(block) >= threshold
            if not shares_prefix.any():
                break
            intervals += (shares_prefix & (block & 1 == edge_parity)) * (
                direction << top_level
            )
        for level in reversed(range(top_level)):
            intervals += (
                self.least_common[level].take(intervals >> level) >= threshold
            ) * (direction << level)
        return np.where(length > 0, intervals, [[0], [self.size]]), length
