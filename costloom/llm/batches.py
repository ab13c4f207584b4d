"""Texts and their words as arrays, for the work inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts into runs of about `size` bytes, so that working memory doesn't follow the batch size.

    A text is never cut; one that is longer than `size` makes a run of its own.
    """
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    run = (np.cumsum(lengths) - lengths) // size
    begins = np.flatnonzero((run[1:] != run[:-1]) | (lengths[1:] > size)) + 1
    return (
        slice(first, last)
        for first, last in pairwise([0, *begins.tolist(), len(texts)])
    )


def text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, size: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """A column function that applies `function` to bounded slices of non-null texts."""

    def over_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[part]) for part in iter_slices(texts, size)]
        )

    return F.arrow_udf(over_slices, result_type)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Each text in UTF-8."""
    return texts.cast(pa.binary()).to_pylist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The members of many integer ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    members = np.repeat(starts - bounds[:-1], lengths)
    members += np.arange(bounds[-1])
    return members


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """`values` cut into one list for each pair of neighbouring bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def factorize(values: np.ndarray) -> np.ndarray:
    """A number from 0 up for each value, the same for equal values."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def frequencies(values: np.ndarray) -> np.ndarray:
    """For each value, how often it occurs."""
    numbers = factorize(values)
    return np.bincount(numbers)[numbers]


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the `size` words from each position on, as long as that many are left."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:count].copy()
    for step in range(1, size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[step : step + count]
    return hashes


class TokenizedTexts:
    """The words of several texts. Text i is `vocabulary` at `codes[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: pa.Array):
        pieces = pc.ascii_split_whitespace(texts)
        encoded = pieces.values.dictionary_encode()
        is_word = pc.binary_length(pieces.values).to_numpy() > 0
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()[is_word]
        self.bounds = lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each entry of the vocabulary, the same in every task."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary)), np.uint64
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum one integer for each word over each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])


def window_starts(owners: np.ndarray, size: int) -> np.ndarray:
    """The positions from which `size` consecutive words belong to one text."""
    count = max(len(owners) - size + 1, 0)
    return np.flatnonzero(owners[:count] == owners[size - 1 :])
