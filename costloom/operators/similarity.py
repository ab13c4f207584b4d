"""Similarity self-join for texts within edit distance two, avoiding a cross join.

Two edits leave at least one of a text's three segments unchanged, so similar texts share a bucket keyed
by that segment (Pass-Join; Li, Deng, Wang and Feng, VLDB 2012). A common segment such as 'CO., LTD.'
produces an oversized bucket. Removing the shared segment keeps the remainders within two edits, so they
are split recursively until every bucket is small. No matching pairs are lost.

Each entry holds a `text`, its `bucket` and its remainder `rest`. An entry is an `anchor` if it represents
the shorter text of a pair, whose remainder has `size` code points and determines the segment boundaries.
"""

from functools import reduce

from pyspark.sql import DataFrame

from costloom.functions.sql import to_named_columns
from costloom.operators.joins import lookup_join
from costloom.session import materialize


def find_near_matches(
    texts: DataFrame, column: str, max_bucket_anchors: int = 64
) -> DataFrame:
    """Given distinct non-null texts, return pairs one or two edits apart as text_a, text_b, edit_distance.

    `max_bucket_anchors` trades off comparisons against iterations and doesn't affect the result.
    """
    entries = texts.selectExpr(
        f"{column} AS text",
        f"explode(sequence(greatest(length({column}) - 2, 0), length({column}))) AS size",
    ).selectExpr(
        "xxhash64(size) AS bucket",
        "text",
        "text AS rest",
        "size",
        "size = length(text) AS anchor",
    )
    candidate_dfs = [entries.filter("size < 3")]
    to_split = entries.filter("size >= 3")
    is_oversized = f"anchors > {max_bucket_anchors:d} AND size >= 3"
    while not to_split.isEmpty():
        bucketed = materialize(
            _filter_candidate_buckets(_split_into_segments(to_split))
        )
        candidate_dfs.append(bucketed.filter(f"NOT ({is_oversized})").drop("anchors"))
        to_split = bucketed.filter(is_oversized)
    return _verify_candidates(reduce(DataFrame.unionByName, candidate_dfs))


def _split_into_segments(entries: DataFrame) -> DataFrame:
    """Emit one entry for each possible position of an unchanged segment.

    The first segment is a prefix and the last a suffix. The middle segment matters only if the other two
    have one edit each, so its offset from either end shifts by at most one.
    """
    return (
        entries.selectExpr("*", "length(rest) - size AS extra")
        .selectExpr(
            "*", "stack(5, 0, 0, 1, -1, 1, 0, 1, 1, 2, extra) AS (third, shift)"
        )
        .filter("third <> 1 OR abs(extra - shift) <= 1")
        .selectExpr(
            "*",
            "int(third * size div 3) + shift AS start",
            "int((third + 1) * size div 3 - third * size div 3) AS width",
        )
        .selectExpr(
            "xxhash64(bucket, third, substr(rest, start + 1, width)) AS bucket",
            "text",
            "concat(left(rest, start), substr(rest, start + width + 1)) AS rest",
            "size - width AS size",
            "anchor AND shift = 0 AS anchor",
        )
    )


def _filter_candidate_buckets(entries: DataFrame) -> DataFrame:
    bucket_counts = entries.groupBy("bucket").agg(
        *to_named_columns(anchors="count_if(anchor)", entries="count(*)")
    )
    return lookup_join(
        entries,
        bucket_counts.filter("anchors > 0 AND entries > 1").drop("entries"),
        ["bucket"],
        "inner",
    )


def _verify_candidates(entries: DataFrame) -> DataFrame:
    anchors = entries.filter("anchor").selectExpr("bucket", "text AS other")
    return (
        entries.select("bucket", "text")
        .join(anchors, "bucket")
        .filter(
            "(text < other OR length(text) <> length(other)) AND levenshtein(text, other, 2) > 0"
        )
        .selectExpr("least(text, other) AS text_a", "greatest(text, other) AS text_b")
        .distinct()
        .selectExpr("*", "levenshtein(text_a, text_b, 2) AS edit_distance")
    )
