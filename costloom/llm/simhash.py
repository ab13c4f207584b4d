"""Near-duplicate detection using SimHash and a Gray-order index per shard.

Identical fingerprints are deduplicated first. The 64 bits are then split into `max_distance + 1` blocks,
so fingerprints within that Hamming distance match in at least one block and share its bucket. Oversized
buckets are split again on their remaining bits. No match is missed, and no bucket exceeds the shard size.
"""

from functools import reduce
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.sql import to_select_exprs, join_expressions, to_named_columns
from costloom.llm.batches import as_bytes, text_udf
from costloom.llm.corpus import ROW_KEY, materialize_stage, sanitize_text
from costloom.llm.gray_index import GrayIndex
from costloom.operators.components import connected_components
from costloom.operators.joins import salted_lookup_join
from costloom.session import shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_ROWS = 100_000

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and every occurrence of a shingle is counted. A text shorter than `shingle_words` is
    treated as one shingle, and a text without words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = np.array(
            [_fingerprint(text, shingle_words) for text in as_bytes(texts)], np.uint64
        )
        return pa.array(fingerprints.view(np.int64))

    return text_udf(fingerprint_batch, "bigint")(text)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        stop = min(start + _SHINGLE_BATCH_SIZE, n_shingles)
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + offset : stop + offset]
                    for offset in range(shingle_size)
                ),
                strict=True,
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", stop - start
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return doc_id, `ROW_KEY`, fingerprint, component_id, component_size and `leads` for each row of `docs`.

    Each group is a connected component identified by its minimum doc_id, which is null only if all its
    IDs are null. `leads` flags the representative row with that ID and its exact duplicates; a hash breaks
    ties between different texts with the same ID. Null and empty texts share fingerprint zero, and long
    texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "a shingle needs a word, and max_distance must be from 0 to 63"
        )
    fingerprint = simhash(F.expr(sanitize_text()), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize_stage(
        docs.select("doc_id", *to_named_columns(**ROW_KEY), fingerprint)
    )
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"
    distinct_fingerprints = materialize_stage(
        doc_fingerprints.groupBy("fingerprint").agg(
            *to_named_columns(copies="count(*)", leader=f"min({sort_key})")
        )
    )

    edges = find_spanning_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, shard_rows
    )
    component_labels = connected_components(edges).withColumnRenamed(
        "node", "fingerprint"
    )
    members = materialize_stage(
        distinct_fingerprints.join(component_labels, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    components = materialize_stage(
        members.groupBy("component").agg(
            *to_named_columns(
                leader="min(leader)", component_size="sum(copies)", prints="count(*)"
            )
        )
    )
    component_lookup = materialize_stage(
        salted_lookup_join(
            members.drop("leader"), components, ["component"], "prints", "fingerprint"
        )
    )
    return salted_lookup_join(
        doc_fingerprints, component_lookup, ["fingerprint"], "copies", "doc_id"
    ).selectExpr(
        "doc_id",
        *ROW_KEY,
        "fingerprint",
        "leader.doc_id AS component_id",
        "component_size",
        f"{sort_key} = leader AS leads",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one representative row, with all its columns, per group in `near_duplicate_groups`."""
    representative_keys = materialize_stage(
        near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("leads")
        .select(*ROW_KEY)
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {join_expressions(ROW_KEY)} ORDER BY tie_break) AS repeat_no"
    other_columns = F.col("document").dropFields("text").cast("string")
    return (
        docs.selectExpr("struct(*) AS document", *to_select_exprs(ROW_KEY))
        .withColumn("tie_break", F.xxhash64(other_columns))
        .selectExpr("*", row_number_expr)
        .filter("repeat_no = 1")
        .join(representative_keys.distinct(), list(ROW_KEY))
        .select("document.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges (a, b) between distinct `fingerprint`s that span the near-duplicate graph.

    They form the same connected components as all pairs within `max_distance`. A shard emits one edge
    per matched fingerprint, regardless of how many matches it has.
    """
    bucketed = _assign_buckets(fingerprints, max_distance, shard_rows)
    n_shards = max(
        ceil(bucketed.count() / shard_rows),
        shuffle_partitions(fingerprints.sparkSession),
    )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        index = GrayIndex(
            shard["fingerprint"].to_numpy().view(np.uint64), shard["bucket"].to_numpy()
        )
        members = index.fingerprints.view(np.int64)
        representatives = index.leaders(max_distance).view(np.int64)
        return pa.table({"a": members, "b": representatives}).filter(
            members != representatives
        )

    sharded = bucketed.selectExpr(
        "*", f"int(pmod(bucket, {n_shards:d})) AS shard"
    ).repartitionById(n_shards, "shard")
    return sharded.groupBy("shard").applyInArrow(find_shard_edges, "a bigint, b bigint")


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return one row per fingerprint and bucket. A bucket is keyed by a bitmask and the masked fingerprint."""
    assigned_parts, pending, masks = (
        [],
        fingerprints.selectExpr("fingerprint", "0L AS mask"),
        [0],
    )
    while True:
        mask_map_args = join_expressions(
            f"{mask:d}L, array({join_expressions(_refine_masks(mask, max_distance + 1))})"
            for mask in masks
        )
        bucketed = pending.selectExpr(
            "fingerprint", f"explode(map({mask_map_args})[mask]) AS mask"
        ).selectExpr("*", "xxhash64(mask, fingerprint & mask) AS bucket")
        oversized_buckets = materialize_stage(
            bucketed.groupBy("mask", "bucket")
            .agg(*to_named_columns(members="count(*)"))
            .filter(
                f"members > {max_bucket_rows:d} AND bit_count(~mask) > {max_distance:d}"
            )
        )
        # The number of masks collected is bounded by distance and depth alone: 4, then 16, and so on for distance 3.
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            return reduce(
                DataFrame.union,
                (
                    part.select("fingerprint", "bucket")
                    for part in [*assigned_parts, bucketed]
                ),
            )
        flagged = materialize_stage(
            salted_lookup_join(
                bucketed,
                oversized_buckets,
                ["mask", "bucket"],
                "members",
                "fingerprint",
            )
        )
        assigned_parts.append(flagged.filter("members IS NULL"))
        pending = flagged.filter("members IS NOT NULL")


def _refine_masks(mask: int, n_blocks: int) -> list[str]:
    """Split the unset bits of `mask` evenly into `n_blocks` and return `mask` ORed with each, as bigint literals."""
    unset_bits = np.array([bit for bit in range(64) if not mask >> bit & 1])
    return [
        f"{mask | int(np.bitwise_or.reduce(1 << block)):d}L"
        for block in np.array_split(unset_bits, n_blocks)
    ]
