"""Test the generic operators against brute-force results, with hot keys spread across several tasks."""

import random
import statistics
from itertools import combinations

import pytest

from costloom.operators.components import connected_components
from costloom.operators.joins import (
    lookup_join,
    find_pairs_within_distance,
    salted_lookup_join,
)
from costloom.operators.ordered import (
    lead_non_null,
    group_sum,
    lower_median,
    lag_non_null,
    running_sum,
    split_window,
)
from costloom.operators.repeat import repeat_rows
from costloom.operators.similarity import find_near_matches
from tests.comparison import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_lookup_join_uses_skew_join_between_two_aggregations(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        "if(id % 10 < 8, 0, id % 500) AS key", "id"
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .max("count", "id")
    )
    assert (0, 16_000, 19_997) in joined_df.collect()
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_lookup_join_matches_null_keys(spark):
    df = spark.createDataFrame([(None,), (1,), (2,)], "key int")
    lookup_df = spark.createDataFrame(
        [(None, "none"), (1, "one")], "key int, name string"
    )
    assert_same_rows(
        collect_rows(lookup_join(df, lookup_df, ["key"])),
        [(None, "none"), (1, "one"), (2, None)],
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_split_window_matches_native_window(spark, group):
    df = spark.range(600).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 2 = 0 THEN string(id % 7) END AS key",
        "xxhash64(id) AS place",
        "id % 11 - 5 AS amount",
        "if(id % 170 = 1, id, NULL) AS rare",
    )
    partition_clause = "PARTITION BY key" if group else ""
    over_clause = f"OVER ({partition_clause} ORDER BY place)"
    expected_df = df.selectExpr(
        "*",
        f"sum(amount) {over_clause}",
        f"sum(amount) OVER ({partition_clause})",
        f"lag(rare) IGNORE NULLS {over_clause}",
        f"lead(rare) IGNORE NULLS {over_clause}",
    )
    actual_df = split_window(
        df,
        group,
        ["place"],
        a=running_sum("amount"),
        b=group_sum("amount"),
        c=lag_non_null("rare"),
        d=lead_non_null("rare"),
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_lower_median(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.randint(0, 40) for _ in range(size)] for size in (1, 2, 3, 4, 500)
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values], "key int, v int"
    )
    expected = [(key, statistics.median_low(values)) for key, values in groups.items()]
    assert_same_rows(collect_rows(lower_median(df, ["key"], "v")), expected)


def test_repeat_rows_in_chunks(spark):
    counts_df = spark.createDataFrame(
        [(25,), (10,), (1,), (0,), (-3,), (None,)], "n bigint"
    )
    expected = [(n, copy_no) for n in (25, 10, 1) for copy_no in range(1, n + 1)]
    assert_same_rows(collect_rows(repeat_rows(counts_df, "n", chunk_rows=10)), expected)


@pytest.mark.parametrize(("most", "scans"), [(10, 1), (11, 2)])
def test_repeat_rows_scans_once_if_max_count_fits_in_one_chunk(
    spark, capsys, most, scans
):
    counts_df = spark.createDataFrame([(most,), (1,), (0,), (-3,), (None,)], "n bigint")
    repeated_df = repeat_rows(counts_df, "n", chunk_rows=10, most=most)
    repeated_df.explain()
    assert capsys.readouterr().out.count("Scan ") == scans
    assert_same_rows(
        collect_rows(repeated_df),
        [(n, copy_no) for n in (most, 1) for copy_no in range(1, n + 1)],
    )


@pytest.mark.parametrize("distance", [0, 5])
def test_find_pairs_within_distance_handles_dense_buckets(spark, distance):
    rng = random.Random(2)
    rows = [(rng.choice("aaab"), row_id, rng.randint(-20, 20)) for row_id in range(150)]
    expected = [
        (a[0], a[1], b[1], abs(a[2] - b[2]))
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and abs(a[2] - b[2]) <= distance
    ]
    df = spark.createDataFrame(rows, "key string, id int, day int")
    assert_same_rows(
        collect_rows(
            find_pairs_within_distance(df, ["key"], "id", "day", distance, tile_rows=4)
        ),
        expected,
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    ring = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *ring, (3000, 3000)], "a int, b int"
    )
    nodes_by_component = {}
    for node, component in collect_rows(connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [list(range(301)), list(range(1000, 1200)), [2000, 2001, 2002]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


@pytest.mark.parametrize("bucket_anchors", [2, 1000])
def test_find_near_matches_returns_all_pairs_regardless_of_bucket_size(
    spark, bucket_anchors
):
    rng = random.Random(4)
    texts = {"", "A", "AB", "BCD"}
    while len(texts) < 250:
        text = "".join(rng.choices("AB\N{WRENCH}", k=4)) + " CO., LTD."
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "A", "."])
                + text[position + rng.randint(0, 1) :]
            )
        texts.add(text)
    all_pairs_df = spark.createDataFrame(
        list(combinations(sorted(texts), 2)), "a string, b string"
    )
    expected_df = all_pairs_df.selectExpr("a", "b", "levenshtein(a, b) AS edits").where(
        "edits <= 2"
    )
    df = spark.createDataFrame([(text,) for text in texts], "name string")
    assert_same_rows(
        collect_rows(find_near_matches(df, "name", bucket_anchors)),
        collect_rows(expected_df),
    )


@pytest.mark.usefixtures("many_tasks")
def test_salted_lookup_join_distributes_hot_key_without_adaptive_execution(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(3000).selectExpr("id", "if(id % 10 = 0, id, NULL) AS code")
    joined_df = salted_lookup_join(
        df, df.groupBy("code").count(), ["code"], "count", "id"
    )
    result_pdf = (
        joined_df.selectExpr("id", "count AS copies", "spark_partition_id() AS task")
        .toPandas()
        .sort_values("id")
    )
    assert list(result_pdf.copies) == [
        2700 if row_id % 10 else 1 for row_id in range(3000)
    ]
    assert result_pdf.task.value_counts().max() < 1500
