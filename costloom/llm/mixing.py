"""Mix sources to target weights using hash thresholds, without sorting or shuffling any text.

Each document gets a sampling hash (`draw`). A source is repeated for a number of full passes, and the
rest of its target word count is filled with documents whose hash is below a threshold. The threshold is
found from histograms of word counts by hash bucket, refining only the bucket where the budget runs out.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from costloom.functions.sql import join_expressions, to_named_columns
from costloom.llm.corpus import WORD_PATTERN, materialize_stage, sanitize_text
from costloom.operators.joins import lookup_join, salted_lookup_join
from costloom.operators.ordered import running_sum, split_window

MAX_REPEATS = 3
WEIGHT_CYCLE = (5, 2, 1)

DRAW_BITS = 60
_BUCKET_BITS = 12


def _sample_hash_expr(seed: int) -> str:
    return f"shiftrightunsigned(xxhash64({seed:d}L, doc_id, text), {64 - DRAW_BITS}) AS draw"


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row's doc_id, source, word count (`size`) and sampling hash (`draw`).

    This is the only scan of the texts that planning needs. Null and empty texts have size 0, and long
    texts are counted in full. A null source is treated as its own source. IDs may be null; duplicate
    rows get the same hash and are sampled together. Other columns are ignored.
    """
    size_expr = f"bigint(regexp_count({sanitize_text()}, {WORD_PATTERN})) AS size"
    return materialize_stage(
        docs.selectExpr(
            "doc_id", "string(source) AS source", size_expr, _sample_hash_expr(seed)
        )
    )


def assign_cyclic_weights(
    doc_sizes: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Return (source, weight) rows, assigning `cycle` round-robin to sources in code point order, nulls last."""
    sources = doc_sizes.selectExpr("source", "source IS NULL AS unnamed").distinct()
    ranked_df = split_window(sources, [], ["unnamed", "source"], place=running_sum("1"))
    weights_sql = join_expressions(f"{float(weight)!r}D" for weight in cycle)
    return ranked_df.selectExpr(
        "source", f"array({weights_sql})[int((place - 1) % {len(cycle)})] AS weight"
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Build a per-source sampling plan from the output of `measure_documents`.

    Each row has documents, source_size, target, the number of full `passes` and the last pass's threshold.
    A `share` of the total word count is allocated by `weights` (source, weight); sources without a positive
    weight get nothing. Each target is capped at `max_repeats` times its source's size, and the excess is
    redistributed to the other sources by weight. Empty input returns an empty plan.
    """
    source_sizes = doc_sizes.groupBy("source").agg(
        *to_named_columns(documents="count(*)", source_size="sum(size)")
    )
    weights = weights.groupBy("source").agg(
        *to_named_columns(weight="double(sum(weight))")
    )
    sources = materialize_stage(
        lookup_join(source_sizes, weights, ["source"]).selectExpr(
            *source_sizes.columns,
            "greatest(weight, 0D) AS weight",
            f"source_size * {max_repeats:d} AS most",
        )
    )
    targets = sources.selectExpr(
        *source_sizes.columns,
        f"least(double(most), weight * {_solve_words_per_weight(sources, share)!r}D) AS target",
        "floor(target / greatest(source_size, 1)) AS passes",
        "target - passes * source_size AS budget",
    )
    thresholds = budget_thresholds(doc_sizes, targets.select("source", "budget"))
    return materialize_stage(
        lookup_join(targets, thresholds, ["source", "budget"]).drop("budget")
    )


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Increase the rate until no more sources reach their cap. Each iteration aggregates one row per source."""
    rate, prev_num_capped = 0.0, None
    while True:
        is_capped = f"most <= weight * {rate!r}D"
        num_capped, remaining_words, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(source_size) * {float(share)!r}D - sum(if({is_capped}, most, 0))",
            f"double(sum(CAST(if({is_capped}, 0, weight) AS decimal(38, 18))))",
        ).collect()[0]
        if not uncapped_weight or (
            prev_num_capped is not None and num_capped <= prev_num_capped
        ):
            return rate
        rate = remaining_words / uncapped_weight
        prev_num_capped = num_capped


def budget_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each (source, budget), find the hash `threshold` whose sample is closest to `budget` words.

    The error is at most half the size of the boundary document, which is included on a tie. A source may
    have several budgets. Their samples are nested, so a larger budget only ever adds documents.
    """
    budgets = budgets.distinct()
    pending_df = budgets.filter("budget > 0").selectExpr(
        "source", "budget", "0L AS prefix", "budget AS missing"
    )
    resolved_dfs = []
    for shift in range(DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        rows = doc_sizes.selectExpr(
            "*",
            f"draw >> {shift + _BUCKET_BITS} AS prefix",
            f"draw >> {shift} AS bucket",
        )
        if resolved_dfs:
            rows = lookup_join(
                rows,
                pending_df.select("source", "prefix"),
                ["source", "prefix"],
                "left_semi",
            )
        histogram = (
            rows.groupBy("source", "prefix", "bucket")
            .agg(
                *to_named_columns(
                    words="sum(size)", lowest="min(draw)", highest="max(draw)"
                )
            )
            .selectExpr(
                "*",
                "sum(words) OVER (PARTITION BY source, prefix ORDER BY bucket) - words AS earlier",
            )
        )
        boundary_buckets = materialize_stage(
            lookup_join(histogram, pending_df, ["source", "prefix"], "inner")
            .filter("earlier <= missing AND missing < earlier + words")
            .selectExpr(
                "source",
                "budget",
                "bucket AS prefix",
                "missing - earlier AS missing",
                "words",
                "lowest",
                "highest",
            )
        )
        resolved_dfs.append(boundary_buckets.filter("lowest = highest"))
        pending_df = boundary_buckets.filter("lowest < highest").select(
            "source", "budget", "prefix", "missing"
        )
        if pending_df.isEmpty():
            break
    cutoffs = reduce(DataFrame.union, resolved_dfs).selectExpr(
        "source", "budget", "lowest + int(2 * missing >= words) AS cut"
    )
    return lookup_join(budgets, cutoffs, ["source", "budget"]).selectExpr(
        "source",
        "budget",
        f"coalesce(cut, if(budget > 0, {1 << DRAW_BITS}L, 0L)) AS threshold",
    )


def with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to its source's plan and add the number of `copies` to emit. Requires `source` and `draw`."""
    joined_df = salted_lookup_join(df, plan, ["source"], "documents", "draw")
    return joined_df.selectExpr(
        "*", "coalesce(passes + int(draw < threshold), 0) AS copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Return the mixed corpus, repeating each row of `docs` as `plan` specifies and keeping all columns.

    `seed` must match the one passed to `measure_documents` when building the plan.
    """
    hashed_df = docs.selectExpr(
        "struct(*) AS document", "string(source) AS source", _sample_hash_expr(seed)
    )
    return with_copy_counts(hashed_df, plan).selectExpr(
        "inline(array_repeat(document, int(copies)))"
    )
