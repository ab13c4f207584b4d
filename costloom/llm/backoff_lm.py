"""Stupid-backoff scores (Brants et al., EMNLP 2007), as joins of n-grams with hash-partitioned count tables.

There is no model object. For each order, the n-grams of all documents are partitioned by hash, aggregated
into a count table per partition and joined to it. The joined counts are then used to score each document.
Nothing is pruned, broadcast or collected.

Documents are processed in blocks of a few megabytes. A block emits each distinct n-gram once, packed into
one row of arrays per partition to avoid per-row overhead. Counts are combined by tree aggregation: blocks
form groups (the `team` column), and each group acts as one large block at the next level. This limits skew:
a task sees an n-gram at most once per group member, even if it occurs in every document. N-grams are
compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm.batches import (
    TokenizedTexts,
    frequencies,
    to_list_array,
    ngram_hashes,
    factorize,
    iter_slices,
    window_starts,
)
from costloom.llm.corpus import materialize_stage, sanitize_text
from costloom.session import shuffle_partitions

ORDER = 3
BACKOFF = 0.4
PARTITION_NGRAMS = 500_000
BLOCKS_PER_GROUP = 16_384

_BLOCK_BYTES = 4 << 20
_REQUEST_SCHEMA = "sender bigint, part bigint, ngrams array<bigint>, counts array<{}>"
_RESPONSE_SCHEMA = "sender bigint, part bigint, others array<bigint>"


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    partition_ngrams: int = PARTITION_NGRAMS,
    team_size: int = BLOCKS_PER_GROUP,
) -> DataFrame:
    """Return doc_id, n_words, n_unknown, n_backoffs, log10_score and perplexity for each row of `docs`.

    A word's score is the count of its longest known n-gram divided by the count of that n-gram's context,
    multiplied by `backoff` for each context word dropped. An unknown word backs off once more, to
    1 / (word count + 1). Counts come from all of `corpus`, or by default from all other rows of `docs`
    (leave-one-out): a document doesn't contribute to its own score, but a copy or duplicate row does.

    Null and empty texts have no words, score 0 and a null perplexity; long texts are not truncated. Ids may
    be null or duplicated, other columns are ignored, and empty input returns no rows. `partition_ngrams`
    and `team_size` control memory use per task and don't affect the result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    if team_size < 2:
        raise ValueError("a team needs at least two members")
    blocks = _blocks(docs)
    leave_one_out = corpus is None
    corpus_blocks = blocks if leave_one_out else _blocks(corpus)
    n_corpus_blocks, n_corpus_words = _count_blocks_and_words(corpus_blocks)
    n_query_blocks, n_query_words = (
        (0, 0) if leave_one_out else _count_blocks_and_words(blocks)
    )
    n_groups = max(ceil((n_corpus_blocks + n_query_blocks) / team_size), 1)
    words_per_group = (n_corpus_words + n_query_words) / n_groups
    partitions = max(
        ceil(words_per_group / partition_ngrams),
        ceil(shuffle_partitions(docs.sparkSession) / n_groups),
    )

    def extract_ngrams(blocks_df: DataFrame, size: int) -> DataFrame:
        explode = partial(_explode_ngrams, size=size, partitions=partitions)
        return blocks_df.drop("doc_ids").mapInArrow(
            explode, _REQUEST_SCHEMA.format("int")
        )

    def look_up_counts(size: int) -> DataFrame:
        ngrams = extract_ngrams(blocks, size)
        if not leave_one_out:
            query_ngrams = ngrams.withColumn(
                "counts", F.expr("array_repeat(0, size(ngrams))")
            )
            ngrams = query_ngrams.union(
                extract_ngrams(corpus_blocks, size).withColumn(
                    "sender", F.expr("-1 - sender")
                )
            )
        responses = _count_in_other_blocks(ngrams, partitions, n_groups, team_size)
        return responses.selectExpr(
            "sender AS block", "part", "others", f"{size:d} AS size"
        )

    # Process the longest n-grams first: they shuffle the most data, and storage use is lowest at the start.
    counts = reduce(DataFrame.union, map(look_up_counts, range(order, 0, -1)))
    id_type = docs.select("doc_id").dtypes[0][1]
    scores = (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(
            lambda block, responses: _score_block(
                block, responses, order, backoff, n_corpus_words, leave_one_out
            ),
            f"doc_id {id_type}, n_words bigint, n_unknown bigint, n_backoffs bigint, log10_score double",
        )
    )
    return scores.selectExpr(
        "*", "pow(10, -try_divide(log10_score, n_words)) AS perplexity"
    )


def _blocks(docs: DataFrame) -> DataFrame:
    """Dictionary-encode documents into blocks, materialized so that later steps and retries see the same blocks."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in iter_slices(batch["text"], _BLOCK_BYTES):
                doc_ids = batch["doc_id"][span]
                tokenized = TokenizedTexts(batch["text"][span])
                block = {
                    "doc_ids": to_list_array(np.array([0, len(doc_ids)]), doc_ids),
                    "lengths": [np.diff(tokenized.bounds)],
                    "n_words": [len(tokenized.codes)],
                    "vocabulary": [tokenized.vocabulary_hashes().tobytes()],
                    "codes": [
                        pa.compress(tokenized.codes.tobytes(), "zstd", asbytes=True)
                    ],
                }
                yield pa.record_batch(block)

    texts = docs.selectExpr("doc_id", f"{sanitize_text()} AS text")
    id_type = texts.dtypes[0][1]
    schema = f"doc_ids array<{id_type}>, lengths array<bigint>, n_words bigint, vocabulary binary, codes binary"
    return materialize_stage(
        texts.mapInArrow(encode_blocks, schema).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def _count_blocks_and_words(blocks: DataFrame) -> tuple[int, int]:
    """Return the block count and the total word count."""
    return tuple(
        blocks.selectExpr("count(*)", "coalesce(sum(n_words), 0)").collect()[0]
    )


def _count_in_other_blocks(
    requests: DataFrame, partitions: int, n_groups: int, team_size: int
) -> DataFrame:
    """For each request row, count its n-grams across all other senders and return the counts as `others`.

    Each group aggregates its own members' n-grams and gets the other groups' counts from the parent level.
    """
    if n_groups == 1:
        return materialize_stage(
            requests.groupBy("part").applyInArrow(_count_and_join, _RESPONSE_SCHEMA)
        )
    n_parent_groups = ceil(n_groups / team_size)
    n_splits = ceil(n_groups / n_parent_groups)
    grouped = requests.selectExpr(
        "*", f"pmod(xxhash64(sender), {n_groups:d}) AS team"
    ).groupBy("team", "part")
    group_counts = grouped.applyInArrow(
        lambda partition: _aggregate_group_counts(partition, partitions * n_splits),
        _REQUEST_SCHEMA.format("bigint"),
    )
    outside = _count_in_other_blocks(
        materialize_stage(group_counts),
        partitions * n_splits,
        n_parent_groups,
        team_size,
    ).selectExpr(
        "sender AS team", f"part div {n_splits:d} AS team_part", "part", "others"
    )
    return materialize_stage(
        grouped.cogroup(outside.groupBy("team", "team_part")).applyInArrow(
            _add_and_join, _RESPONSE_SCHEMA
        )
    )


def _decode_block(
    block: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode one block into document lengths, the document index of each word, and word hashes."""
    lengths = block["lengths"][0].values.to_numpy()
    codes = np.frombuffer(
        pa.decompress(block["codes"][0].as_buffer(), 4 * int(lengths.sum()), "zstd"),
        np.int32,
    )
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)
    return lengths, np.repeat(np.arange(len(lengths)), lengths), vocabulary[codes]


def _explode_ngrams(
    batches: Iterator[pa.RecordBatch], size: int, partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and their counts, partitioned by hash range."""
    for batch in batches:
        for row in range(len(batch)):
            _, doc_indices, word_hashes = _decode_block(batch[row : row + 1])
            ngrams, counts = np.unique(
                ngram_hashes(word_hashes, size)[window_starts(doc_indices, size)],
                return_counts=True,
            )
            yield _partition_by_hash_range(
                batch["block"][row], ngrams, counts.astype(np.int32), partitions
            )


def _partition_by_hash_range(
    sender: pa.Scalar, ngrams: np.ndarray, counts: np.ndarray, partitions: int
) -> pa.RecordBatch:
    """Split sorted n-grams and their counts into equal hash ranges. A multiple of `partitions` subdivides them."""
    partition_ids = ((ngrams >> 32) * partitions >> 32).view(np.int64)
    offsets = np.append(
        np.flatnonzero(np.diff(partition_ids, prepend=-1)), len(partition_ids)
    )
    return pa.record_batch(
        {
            "sender": pa.repeat(sender, len(offsets) - 1),
            "part": partition_ids[offsets[:-1]],
            "ngrams": to_list_array(offsets, ngrams.view(np.int64)),
            "counts": to_list_array(offsets, counts),
        }
    )


def _flatten_to_numpy(arrays: pa.ChunkedArray) -> np.ndarray:
    return arrays.combine_chunks().flatten().to_numpy()


def _build_count_table(partition: pa.Table, ngram_ids: np.ndarray) -> np.ndarray:
    return np.bincount(ngram_ids, _flatten_to_numpy(partition["counts"])).astype(
        np.int64
    )


def _aggregate_group_counts(partition: pa.Table, partitions: int) -> pa.Table:
    """Aggregate one partition of a group's counts and split it into the finer partitions of the parent level."""
    ngrams, ngram_ids = np.unique(
        _flatten_to_numpy(partition["ngrams"]).view(np.uint64), return_inverse=True
    )
    return pa.table(
        _partition_by_hash_range(
            partition["team"][0],
            ngrams,
            _build_count_table(partition, ngram_ids),
            partitions,
        )
    )


def _count_and_join(partition: pa.Table) -> pa.Table:
    """Build one partition of the global count table and join it back to the requests."""
    ngram_ids = factorize(_flatten_to_numpy(partition["ngrams"]))
    return _build_responses(
        partition, _build_count_table(partition, ngram_ids)[ngram_ids]
    )


def _add_and_join(partition: pa.Table, outside: pa.Table) -> pa.Table:
    """Add the other groups' counts to one partition of a group's count table and join it back to the requests."""
    _, ngram_ids = np.unique(
        _flatten_to_numpy(partition["ngrams"]).view(np.uint64), return_inverse=True
    )
    totals = _build_count_table(partition, ngram_ids) + _flatten_to_numpy(
        outside.sort_by("part")["others"]
    )
    return _build_responses(partition, totals[ngram_ids])


def _build_responses(partition: pa.Table, totals: np.ndarray) -> pa.Table:
    """Subtract each sender's own counts from the totals. Corpus-only senders (negative ids) get no response."""
    offsets = partition["ngrams"].combine_chunks().offsets.to_numpy()
    other_counts = to_list_array(
        offsets - offsets[0], totals - _flatten_to_numpy(partition["counts"])
    )
    responses = partition.select(["sender", "part"]).append_column(
        "others", other_counts
    )
    return responses.filter(responses["sender"].to_numpy() >= 0)


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    order: int,
    backoff: float,
    n_corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    lengths, doc_indices, word_hashes = _decode_block(block)
    positions = (
        np.arange(len(word_hashes)) - (np.cumsum(lengths) - lengths)[doc_indices]
    )
    context_counts = n_corpus_words - leave_one_out * lengths[doc_indices]
    scores = 1 / (context_counts + 1)
    matched_order = np.zeros(len(word_hashes), np.int64)
    for size in range(1, order + 1):
        starts = window_starts(doc_indices, size)
        _, ngram_ids, block_counts = np.unique(
            ngram_hashes(word_hashes, size)[starts],
            return_inverse=True,
            return_counts=True,
        )
        size_responses = responses.filter(responses["size"].to_numpy() == size).sort_by(
            "part"
        )
        counts = _flatten_to_numpy(size_responses["others"])[ngram_ids]
        if leave_one_out:
            counts += block_counts[ngram_ids] - frequencies(
                ngram_ids * len(lengths) + doc_indices[starts]
            )
        ends, seen = starts + size - 1, counts > 0
        scores[ends[seen]], matched_order[ends[seen]] = (
            counts[seen] / context_counts[ends[seen]],
            size,
        )
        context_counts = np.zeros(len(word_hashes) + 1, np.int64)
        context_counts[ends + 1] = counts

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(lengths)).astype(np.float64)

    n_backoffs = sum_per_document(np.minimum(positions + 1, order) - matched_order)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": lengths,
            "n_unknown": sum_per_document(matched_order == 0).astype(np.int64),
            "n_backoffs": n_backoffs.astype(np.int64),
            "log10_score": sum_per_document(np.log10(scores))
            + n_backoffs * log10(backoff),
        }
    )
