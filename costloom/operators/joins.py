"""Skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.sql import to_named_columns
from costloom.session import checkpoint, shuffle_partitions


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts a small lookup and otherwise splits skewed partitions
    across tasks. Splitting requires the join to have its own shuffles, which it lacks if an upstream
    or downstream aggregation is partitioned by the same keys. A null-safe condition partitions by
    expressions other than the bare keys, so this join always gets its own shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    joined = df.join(lookup.withColumnsRenamed(key_aliases), condition, how)
    return joined.drop(*key_aliases.values())


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_column: str,
    salt_expr: str,
    how: str = "left",
) -> DataFrame:
    """Run a `lookup_join` that salts hot keys, regardless of the session's AQE settings.

    `count_column` in `lookup` holds the row count per key. A key with more than one partition's share of
    rows gets a proportional number of salts, assigned by hashing `salt_expr` on `df`. Only these hot keys
    are broadcast, and there are fewer of them than shuffle partitions. `lookup` is read three times.
    """
    total_rows = lookup.selectExpr(f"sum({count_column})").collect()[0][0] or 1
    num_salts = f"greatest(ceil({count_column} / {total_rows:d}D * {shuffle_partitions(df.sparkSession):d}), 1)"
    hot_keys = lookup.selectExpr(*keys, f"{num_salts} AS _ways").filter("_ways > 1")
    salted = lookup_join(df, F.broadcast(hot_keys), keys).selectExpr(
        "*", f"coalesce(pmod(xxhash64({salt_expr}), _ways), 0) AS _salt"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return lookup_join(salted, replicated_lookup, [*keys, "_salt"], how).drop(
        "_ways", "_salt"
    )


def find_pairs_within_distance(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    position: str,
    distance: int,
    tile_rows: int = 500,
) -> DataFrame:
    """Find pairs of items with equal, non-null `keys` whose integer positions are at most `distance` apart.

    Returns `keys`, item_a, item_b (the greater) and their distance. `item` must be unique within a key.

    Positions are binned into the widest cells in which any two items form a pair, and each item is
    compared only with its own cell and the previous one. Cost therefore scales with output size rather
    than quadratically with rows per key. Large cells are salted into tiles joined by separate tasks.
    """
    if distance < 0:
        raise ValueError("distance must not be negative")
    cell_keys = [*keys, "cell"]
    entries = df.selectExpr(
        *keys,
        f"{item} AS item",
        f"{position} AS position",
        "explode(array(true, false)) AS home",
    ).selectExpr("*", f"floor(position / {distance + 1:d}) - int(NOT home) AS cell")
    candidate_cells = (
        entries.groupBy(*cell_keys)
        .agg(
            *to_named_columns(
                tiles=f"ceil(count_if(home) / {tile_rows:d})", entries="count(*)"
            )
        )
        .filter("tiles > 0 AND entries > 1")
    )
    entries = checkpoint(lookup_join(entries, candidate_cells, cell_keys, "inner"))

    salted = entries.filter("home").selectExpr(
        *cell_keys, "pmod(xxhash64(item), tiles) AS tile", "item", "position"
    )
    replicated = entries.selectExpr(
        *cell_keys,
        "explode(sequence(0, tiles - 1)) AS tile",
        "item AS other",
        "position AS other_position",
        "home",
    )
    # Use a fixed partition count because a tile's input size doesn't predict its output size.
    num_partitions = shuffle_partitions(df.sparkSession)
    tile_keys = [*cell_keys, "tile"]
    return (
        replicated.repartition(num_partitions, *tile_keys)
        .join(salted.repartition(num_partitions, *tile_keys).hint("merge"), tile_keys)
        .filter(f"if(home, item < other, other_position - position <= {distance:d})")
        .selectExpr(
            *keys,
            "least(item, other) AS item_a",
            "greatest(item, other) AS item_b",
            "int(abs(other_position - position)) AS distance",
        )
    )
