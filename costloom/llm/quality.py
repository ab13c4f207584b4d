"""Quality filtering: fixed base rules, then an isolation forest over the rule statistics.

Texts are scanned once. Training, threshold calibration and filtering all use the narrow table of counts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.sql import to_select_exprs, join_expressions, to_named_columns
from costloom.llm.batches import (
    TokenizedTexts,
    as_bytes,
    lengths_to_offsets,
    frequencies,
    factorize,
    text_udf,
    window_starts,
)
from costloom.llm.corpus import materialize_stage, sanitize_text
from costloom.llm.isolation_forest import IsolationForest

TREES = 200
TREE_ROWS = 64
UNCALIBRATED_THRESHOLD = 0.6

BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_plain_words",
)
# Use ratios rather than counts so that length alone isn't anomalous. Line and word repetition form one feature.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_share": "greatest(n_repeat_words / n_words, n_dup_lines / n_lines)",
    "letter_share": "n_letters / word_chars",
    "capital_share": "n_capitals / word_chars",
    "plain_word_share": "n_plain_words / n_words",
}

_CHARACTER_KINDS = {
    "n_symbols": lambda char: char in "#*$%&|<>",
    "n_letters": str.isalpha,
    "n_capitals": str.isupper,
}
_PLAIN_WORD = r"^\pP?[\pL\pM]+([-'’][\pL\pM]+)*\pP?$"
_SCORE_STEPS = 10_000


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_id, the full text's `STATISTICS`, and `base_failed` (under 50 words, or over half repeated).

    n_dup_lines counts non-blank lines that duplicate an earlier line, and n_repeat_words counts words in
    trigrams that occur more than once in the text. A plain word consists of letters and ordinary punctuation.
    """
    stats_udf = text_udf(
        _compute_statistics, join_expressions(f"{name} bigint" for name in STATISTICS)
    )
    stats_df = docs.select(
        "doc_id", stats_udf(F.expr(sanitize_text())).alias("counts")
    ).select("doc_id", "counts.*")
    return stats_df.selectExpr("*", f"{BASE_FAILED} AS base_failed")


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in as_bytes(texts)
    ]
    counts = {
        name: words.per_text(values[words.codes])
        for name, values in _compute_word_features(words.vocabulary).items()
    }
    counts["n_words"] = np.diff(words.bounds)
    counts["n_repeat_words"] = words.per_text(_in_repeated_window(words))
    counts["n_lines"] = [len(lines) for lines in lines_per_text]
    counts["n_dup_lines"] = [len(lines) - len(set(lines)) for lines in lines_per_text]
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in STATISTICS], STATISTICS
    )


def _compute_word_features(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(vocabulary).to_numpy()
    code_points = np.frombuffer(
        "".join(vocabulary.to_pylist()).encode("utf-32-le"), "<u4"
    )
    encoded_chars = pa.array(code_points).dictionary_encode()
    alphabet = list(map(chr, encoded_chars.dictionary.to_pylist()))
    is_plain_word = pc.match_substring_regex(vocabulary, _PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    features = {"word_chars": lengths, "n_plain_words": is_plain_word}
    for name, predicate in _CHARACTER_KINDS.items():
        matches = np.fromiter(map(predicate, alphabet), bool)[
            encoded_chars.indices.to_numpy()
        ]
        features[name] = np.diff(
            lengths_to_offsets(matches)[lengths_to_offsets(lengths)]
        )
    return features


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    starts = window_starts(words.owners, 3)
    vocab_size = len(words.vocabulary)
    bigram_ids = factorize(
        (words.owners[starts] * vocab_size + words.codes[starts]) * vocab_size
        + words.codes[starts + 1]
    )
    repeated_starts = starts[
        frequencies(bigram_ids * vocab_size + words.codes[starts + 2]) > 1
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return is_repeated


def fit_forest(
    stats_df: DataFrame,
    num_trees: int = TREES,
    tree_rows: int = TREE_ROWS,
    seed: int = 0,
) -> IsolationForest:
    """Fit a forest on at most `num_trees * tree_rows` rows, sampled by hash from those that pass the base rules."""
    eligible_df = stats_df.filter("NOT base_failed")
    hash_expr = f"shiftrightunsigned(xxhash64({seed:d}, doc_id, {join_expressions(STATISTICS)}), 11) / pow(2, 53) AS draw"
    # Filter first, or every task would send its local top-k to the single task that merges them.
    sample = (
        eligible_df.selectExpr(hash_expr, *to_select_exprs(FEATURES))
        .filter(F.col("draw") * eligible_df.count() < 2 * num_trees * tree_rows)
        .orderBy("draw")
        .limit(num_trees * tree_rows)
        .toArrow()
    )
    return IsolationForest(
        np.column_stack([sample[name].to_numpy() for name in FEATURES]),
        num_trees,
        tree_rows,
        seed,
    )


def with_anomaly_scores(stats_df: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add `anomaly_score` to the output of `rule_statistics`. All features are 0 for a text with no words."""

    def score(rows: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(rows.flatten().to_numpy().reshape(-1, len(FEATURES)))
        )

    features = F.expr(
        f"if(n_words > 0, array({join_expressions(FEATURES.values())}), array_repeat(0D, {len(FEATURES)}))"
    )
    return stats_df.withColumn("anomaly_score", F.arrow_udf(score, "double")(features))


def calibrate_threshold(scored_df: DataFrame, labels: DataFrame) -> float:
    """Return the threshold that minimises misclassifications. Anomaly scores at or above it are rejected.

    Every row of `labels` (doc_id, quality 0 or 1) whose document passes the base rules counts once. If
    several thresholds tie, the middle one is used. Calibration requires both classes; if either is
    missing, the result is `UNCALIBRATED_THRESHOLD`.
    """
    label_counts = labels.groupBy("doc_id").agg(
        *to_named_columns(
            good="count_if(int(quality) = 1)", bad="count_if(int(quality) = 0)"
        )
    )
    histogram = (
        scored_df.filter("NOT base_failed")
        .join(label_counts, "doc_id")
        .groupBy(*to_named_columns(step=f"floor(anomaly_score * {_SCORE_STEPS})"))
        .agg(*to_named_columns(good="sum(good)", bad="sum(bad)"))
    )
    good_counts, bad_counts = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for row in histogram.collect():
        good_counts[row.step], bad_counts[row.step] = row.good, row.bad
    if not (good_counts.any() and bad_counts.any()):
        return UNCALIBRATED_THRESHOLD
    error_deltas = np.cumsum(bad_counts - good_counts)
    best_bins = np.flatnonzero(error_deltas == error_deltas.min())
    return float(best_bins[len(best_bins) // 2] + 1) / _SCORE_STEPS


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    num_trees: int = TREES,
    tree_rows: int = TREE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `rule_statistics`, anomaly_score and `kept` (passes both the base rules and the threshold).

    Null and empty texts have zero counts and fail the base rules; long texts are counted in full. Identical
    texts get identical results, whether their IDs are distinct, duplicated or null. Null labels, labels for
    unknown documents and other columns are ignored. Empty input returns no rows.
    """
    stats_df = materialize_stage(rule_statistics(docs))
    scored_df = materialize_stage(
        with_anomaly_scores(stats_df, fit_forest(stats_df, num_trees, tree_rows, seed))
    )
    return scored_df.withColumn(
        "kept",
        ~F.col("base_failed")
        & (F.col("anomaly_score") < calibrate_threshold(scored_df, labels)),
    )
