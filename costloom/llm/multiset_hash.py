"""A homomorphic hash of the multiset of a text's paragraphs (Bellare and Micciancio, Eurocrypt 1997).

Each paragraph (a non-empty line) is hashed to a wide vector of 16-bit lanes, and the fingerprint is the
sum of those vectors modulo 2^16. It is therefore order-independent, and a paragraph can be inserted or
deleted by adding or subtracting its vector, without reading the rest of the text.

The first 1,024 lanes are uniform and make collisions infeasible as long as no paragraph's count differs
by 65,536. The other 512 hold only 1 or -1, so that the angle between two sums reflects the overlap of the
multisets. All functions operate row-wise on columns, without a shuffle. Duplicate rows get identical
results, empty input returns no rows, and other columns have no effect, regardless of their names.
"""

import hashlib
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from costloom.llm.batches import as_bytes

UNIFORM_LANES = 1024
SIGN_LANES = 512

_LANE = np.dtype("<u2")
_EMPTY_FINGERPRINT = bytes(_LANE.itemsize * (UNIFORM_LANES + SIGN_LANES))
_PARAGRAPH_BATCH_SIZE = 1024


def fingerprint(text: Column) -> Column:
    """Compute the binary fingerprint of a full text of any length. Null and empty texts hash to all zeros.

    Texts with the same multiset of paragraphs have the same fingerprint, whether their line endings
    are LF, CRLF or CR.
    """

    def multiset_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_apply_delta(None, _count_paragraphs(text)) for text in as_bytes(texts)],
            pa.binary(),
        )

    return F.arrow_udf(multiset_hash, "binary")(text.cast("string"))


def update(stored: Column, inserted: Column, deleted: Column) -> Column:
    """Update a stored fingerprint by adding the paragraphs in `inserted` and removing those in `deleted`.

    Paragraphs in both cancel out without being hashed. Nulls are treated as the empty text or its fingerprint.
    """

    def update_batch(
        fingerprints: pa.Array, additions: pa.Array, removals: pa.Array
    ) -> pa.Array:
        results = []
        for old, added, removed in zip(
            fingerprints.to_pylist(),
            as_bytes(additions),
            as_bytes(removals),
            strict=True,
        ):
            delta = _count_paragraphs(added)
            delta.subtract(_count_paragraphs(removed))
            results.append(_apply_delta(old, delta))
        return pa.array(results, pa.binary())

    return F.arrow_udf(update_batch, "binary")(
        stored, inserted.cast("string"), deleted.cast("string")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two fingerprints' paragraph counts, from 0 to 1.

    The standard error is under 0.05. Equal fingerprints score 1, and an empty text or null scores 0
    against any other text.
    """

    def compute_similarities(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_cosine, left_batch.to_pylist(), right_batch.to_pylist())),
            pa.float64(),
        )

    return F.arrow_udf(compute_similarities, "double")(left, right)


def fingerprint_digest(stored: Column) -> Column:
    """Return a fingerprint's SHA-256 hex digest, for use as a grouping or join key. Digests can't be updated."""
    return F.sha2(stored, 256)


def _count_paragraphs(text: bytes | None) -> Counter:
    return Counter(filter(None, (text or b"").splitlines()))


def _apply_delta(stored: bytes | None, delta: Counter) -> bytes:
    total = np.frombuffer(stored or _EMPTY_FINGERPRINT, _LANE).copy()
    uniform_bytes = _LANE.itemsize * UNIFORM_LANES
    for batch in batched(
        (paragraph for paragraph, count in delta.items() if count),
        _PARAGRAPH_BATCH_SIZE,
    ):
        digests = b"".join(
            hashlib.shake_128(paragraph).digest(uniform_bytes + SIGN_LANES // 8)
            for paragraph in batch
        )
        rows = np.frombuffer(digests, np.uint8).reshape(len(batch), -1)
        signs = 2 * np.unpackbits(rows[:, uniform_bytes:], axis=1).astype(_LANE) - 1
        counts = np.array([delta[paragraph] for paragraph in batch]).astype(_LANE)
        total += (
            np.hstack([rows[:, :uniform_bytes].view(_LANE), signs]) * counts[:, None]
        ).sum(axis=0, dtype=_LANE)
    return total.tobytes()


def _cosine(left: bytes | None, right: bytes | None) -> float:
    left, right = left or _EMPTY_FINGERPRINT, right or _EMPTY_FINGERPRINT
    if left == right:
        return 1.0
    left_vec, right_vec = (
        np.frombuffer(side, "<i2")[UNIFORM_LANES:].astype(np.float64)
        for side in (left, right)
    )
    dot = left_vec @ right_vec
    return (
        min(dot / np.sqrt((left_vec @ left_vec) * (right_vec @ right_vec)), 1.0)
        if dot > 0
        else 0.0
    )
