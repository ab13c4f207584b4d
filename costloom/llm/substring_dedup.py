"""Exact substring deduplication: remove long repeated word sequences using an FM-index per shard.

Searching every document in every shard would take quadratic time, so text is sharded by content.
A window's anchor is its minimizer (the word n-gram with the smallest hash), and consecutive windows
with the same anchor form a passage. Identical windows have identical anchors, so all occurrences go
to the same shard, and passages with a unique anchor can be skipped. Hashes are only used for
partitioning; the index compares the actual words.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.sql import to_select_exprs, to_named_columns
from costloom.llm.batches import (
    TokenizedTexts,
    as_bytes,
    lengths_to_offsets,
    to_list_array,
    ngram_hashes,
    concat_ranges,
    iter_slices,
    window_starts,
)
from costloom.llm.corpus import ROW_KEY, materialize_stage, sanitize_text
from costloom.llm.fm_index import FMIndex
from costloom.operators.joins import salted_lookup_join
from costloom.session import shuffle_partitions

WINDOW_WORDS = 35
SHARD_PASSAGES = 20_000

_KEY_COLUMNS = list(ROW_KEY)
_KEY_SCHEMA = "id_hash bigint, text_hash bigint"
_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_DIGEST_EXPR = "substring(unhex(sha2(passage, 256)), 1, 16) AS digest"


def remove_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_passages: int = SHARD_PASSAGES
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text`, and add n_words, n_removed and removed_spans.

    Every occurrence is removed, so duplicate texts or rows are all emptied. Texts shorter than the window,
    including null and empty ones, are unchanged, and long texts are searched in full. IDs may be null or
    duplicated. The output has one row per input row, so empty input returns no rows.
    Other columns are preserved, but the three new ones overwrite any with the same name.
    """
    spans = materialize_stage(find_duplicate_spans(docs, window, shard_passages))
    joined = docs.selectExpr("struct(*) AS document", *to_select_exprs(ROW_KEY)).join(
        spans, _KEY_COLUMNS, "left"
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch,
        f"text string, n_words bigint, n_removed bigint, removed_spans {_SPANS_TYPE}",
    )
    # Nondeterministic so that a downstream filter doesn't duplicate the UDF and rerun it in a second worker.
    joined = joined.select(
        "document",
        remove_spans_udf.asNondeterministic()(
            F.expr(sanitize_text("document.text")), "spans"
        ).alias("cut"),
    )
    document = F.col("document").withField(
        "text", F.expr("coalesce(cut.text, string(document.text))")
    )
    for name in ("n_words", "n_removed", "removed_spans"):
        document = document.withField(name, F.col("cut")[name])
    return joined.select(document.alias("document")).select("document.*")


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_passages: int = SHARD_PASSAGES
) -> DataFrame:
    """Return, per `ROW_KEY`, the possibly overlapping word `spans` covered by windows that occur more than once.

    `shard_passages` controls the index size, and therefore memory per task. It doesn't affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    candidates = materialize_stage(_find_candidate_passages(docs, window))
    n_partitions = shuffle_partitions(docs.sparkSession)
    passages = _split_skewed_anchors(
        candidates, window, min(ceil(candidates.count() / n_partitions), shard_passages)
    )
    n_shards = max(ceil(passages.count() / shard_passages), n_partitions)
    matches = (
        passages.groupBy("anchor", "passage")
        .agg(*to_named_columns(copies="count(*)"))
        .selectExpr(
            f"int(pmod(xxhash64(anchor), {n_shards:d})) AS shard",
            _DIGEST_EXPR,
            "passage",
            "copies",
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, window),
            f"digest binary, copies bigint, spans {_SPANS_TYPE}",
        )
    )
    occurrences = passages.selectExpr(*_KEY_COLUMNS, "start", _DIGEST_EXPR)
    return (
        salted_lookup_join(
            occurrences,
            materialize_stage(matches),
            ["digest"],
            "copies",
            "id_hash, start",
            "inner",
        )
        .selectExpr(*_KEY_COLUMNS, "start", "explode(spans) AS span")
        .groupBy(*_KEY_COLUMNS)
        .agg(
            *to_named_columns(
                spans="collect_set(struct(start + span.start AS start, start + span.stop AS stop))"
            )
        )
    )


def _find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return the passages whose anchor occurs more than once.

    A unique anchor has a single position, which the aggregation preserves. Excluding those positions
    leaves the candidates without a join on the anchor, which may be heavily skewed.
    """
    texts = docs.selectExpr(*to_select_exprs(ROW_KEY), f"{sanitize_text()} AS text")
    anchors = texts.mapInArrow(
        partial(_emit_anchors, window=window),
        f"{_KEY_SCHEMA}, start bigint, anchor bigint, hits bigint, passages bigint",
    )
    unique_anchors_by_doc = (
        anchors.groupBy("anchor")
        .agg(
            *to_named_columns(
                hits="sum(hits)",
                **{
                    name: f"min({name})"
                    for name in (*_KEY_COLUMNS, "start", "passages")
                },
            )
        )
        .filter("hits = 1")
        .groupBy(*_KEY_COLUMNS)
        .agg(
            *to_named_columns(
                lone_starts="collect_list(start)", all_lone="count(*) = min(passages)"
            )
        )
    )
    candidate_docs = texts.join(unique_anchors_by_doc, _KEY_COLUMNS, "left").filter(
        "all_lone IS NOT TRUE"
    )
    return candidate_docs.mapInArrow(
        partial(_emit_passage_texts, window=window),
        f"{_KEY_SCHEMA}, start bigint, anchor bigint, passage string",
    )


def _split_skewed_anchors(
    passages: DataFrame, window: int, shard_passages: int
) -> DataFrame:
    """For anchors with more than `shard_passages` distinct passages, emit each window with its own hash as anchor."""
    skewed_anchors = (
        passages.groupBy("anchor")
        .agg(
            *to_named_columns(
                copies="count(*)", variants="count(DISTINCT xxhash64(passage))"
            )
        )
        .filter(f"variants > {shard_passages:d}")
    )
    flagged = salted_lookup_join(
        passages,
        materialize_stage(skewed_anchors),
        ["anchor"],
        "copies",
        "id_hash, start",
    )
    return (
        flagged.selectExpr(
            "*", "if(variants IS NULL, NULL, split(passage, ' ')) AS words"
        )
        .selectExpr(
            "*",
            f"explode_outer(sequence(0, array_size(words) - {window:d})) AS skipped",
        )
        .withColumn(
            "passage",
            F.expr(
                f"coalesce(array_join(slice(words, skipped + 1, {window:d}), ' '), passage)"
            ),
        )
        .selectExpr(
            *_KEY_COLUMNS,
            "start + coalesce(skipped, 0) AS start",
            "if(skipped IS NULL, anchor, xxhash64(passage)) AS anchor",
            "passage",
        )
    )


class _Passages(NamedTuple):
    """Per-passage arrays: source text index, word offset, length, anchor, and whether the anchor recurs within it."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def _find_passages(tokens: TokenizedTexts, window: int) -> _Passages:
    # Anchors a third of the window long rarely recur by chance, but are still shared by many windows.
    anchor_words = ceil(window / 3)
    ngrams_per_window = window - anchor_words + 1
    hashes = ngram_hashes(tokens.vocabulary_hashes()[tokens.codes], anchor_words).view(
        np.int64
    )
    rolling_min = hashes >> 32 << 32 | np.arange(len(hashes))
    width = 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    starts = window_starts(tokens.owners, window)
    anchor_positions = rolling_min[starts] & 0xFFFFFFFF
    text_indices = tokens.owners[starts]
    window_indices = np.arange(len(starts))
    anchors = hashes[anchor_positions]
    is_run_start = (anchors != np.roll(anchors, 1)) | (
        text_indices != np.roll(text_indices, 1)
    )
    first_windows = np.flatnonzero(
        (window_indices - np.maximum.accumulate(window_indices * is_run_start))
        % ngrams_per_window
        == 0
    )
    window_counts = np.diff(first_windows, append=len(starts))
    return _Passages(
        text_indices[first_windows],
        starts[first_windows] - tokens.bounds[text_indices[first_windows]],
        window_counts + window - 1,
        anchors[first_windows],
        anchor_positions[first_windows]
        != anchor_positions[first_windows + window_counts - 1],
    )


def _passages_by_slice(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, _Passages]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            tokens = TokenizedTexts(batch["text"][row_slice])
            yield batch[row_slice], tokens, _find_passages(tokens, window)


def _build_position_columns(batch: pa.RecordBatch, passages: _Passages) -> dict:
    return {name: batch[name].take(passages.owners) for name in _KEY_COLUMNS} | {
        "start": passages.starts,
        "anchor": passages.anchors,
    }


def _emit_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch, _, passages in _passages_by_slice(batches, window):
        counts = {
            "hits": 1 + passages.periodic,
            "passages": np.bincount(passages.owners)[passages.owners],
        }
        yield pa.record_batch(_build_position_columns(batch, passages) | counts)


def _emit_passage_texts(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch, tokens, passages in _passages_by_slice(batches, window):
        unique_starts = batch["lone_starts"]
        unique_positions = (
            tokens.bounds[unique_starts.value_parent_indices().to_numpy()]
            + unique_starts.flatten().to_numpy()
        )
        positions = tokens.bounds[passages.owners] + passages.starts
        is_candidate = ~np.isin(positions, unique_positions)
        passages = _Passages(*(column[is_candidate] for column in passages))
        passage_words = tokens.vocabulary.take(
            tokens.codes[concat_ranges(positions[is_candidate], passages.lengths)]
        )
        passage_texts = pc.binary_join(
            to_list_array(lengths_to_offsets(passages.lengths), passage_words),
            pa.scalar(" ", passage_words.type),
        )
        yield pa.record_batch(
            _build_position_columns(batch, passages) | {"passage": passage_texts}
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Search a shard's passages against its FM-index and return the maximal matches of at least `window` words."""
    tokens = TokenizedTexts(shard["passage"].combine_chunks())
    index = FMIndex(
        tokens.codes,
        tokens.bounds,
        len(tokens.vocabulary),
        shard["copies"].to_numpy() > 1,
    )
    match_lengths = index.matching_statistics(tokens.codes, tokens.bounds, twice=True)

    passage_offsets = tokens.bounds[tokens.owners]
    within_previous = (np.roll(match_lengths, 1) > match_lengths) & (
        np.arange(len(match_lengths)) > passage_offsets
    )
    positions = np.flatnonzero((match_lengths >= window) & ~within_previous)
    starts = positions - passage_offsets[positions]
    spans = pa.StructArray.from_arrays(
        [starts, starts + match_lengths[positions]], ["start", "stop"]
    )
    matched_indices, span_counts = np.unique(
        tokens.owners[positions], return_counts=True
    )
    return (
        shard.select(["digest", "copies"])
        .take(matched_indices)
        .append_column("spans", to_list_array(lengths_to_offsets(span_counts), spans))
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    fields = {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": spans.type,
    }
    results = [
        _remove_spans(text, text_spans.values)
        for text, text_spans in zip(as_bytes(texts), spans, strict=True)
    ]
    return pa.array(results, pa.struct(fields))


def _remove_spans(text: bytes, spans: pa.StructArray | None) -> tuple:
    """Return the text with `spans` removed, the word count, the removed word count and the merged spans.

    The returned text is None if `spans` is None. An interior span that contains or borders a line break
    is replaced by a line break.
    """
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    n_words = len(word_boundaries) // 2
    if spans is None:
        return None, n_words, 0, []

    start_counts, stop_counts = (
        np.bincount(endpoints.to_numpy(), minlength=n_words + 1)
        for endpoints in spans.flatten()
    )
    is_removed = np.cumsum(start_counts - stop_counts) > 0
    merged_spans = list(
        map(
            tuple,
            np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2).tolist(),
        )
    )
    segments, cursor = [], 0
    for start, stop in merged_spans:
        removal_start = word_boundaries[2 * start - 1] if start else 0
        segments.append(text[cursor:removal_start])
        cursor = word_boundaries[2 * stop] if stop < n_words else len(text)
        if start and stop < n_words:
            segments.append(b"\n" if b"\n" in text[removal_start:cursor] else b" ")
    return (
        b"".join([*segments, text[cursor:]]),
        n_words,
        int(is_removed.sum()),
        merged_spans,
    )
