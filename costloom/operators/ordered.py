"""Window functions over groups that are too large for one task.

Spark evaluates each window partition in a single task. `split_window` instead range-partitions the rows
into evenly sized slices, evaluates the window within each slice, and combines the result with values
carried over from the group's other slices.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.sql import to_select_exprs, join_expressions, to_named_columns
from costloom.operators.joins import lookup_join
from costloom.session import checkpoint

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class SplitWindowFunction(NamedTuple):
    """A window function over `value`, defined by three SQL templates.

    `summary` aggregates a slice, `carry` computes the value carried over from the summaries of the
    group's other slices, and `result` combines it with the window result within the slice.
    """

    value: str
    summary: str
    carry: str
    result: str


def running_sum(value: str) -> SplitWindowFunction:
    """Sum a non-null value over the group's rows up to and including the current row."""
    return SplitWindowFunction(
        value,
        summary="sum({value})",
        carry="sum({summary}) OVER ({window} " + _PRECEDING_FRAME + ")",
        result="coalesce({carry}, 0) + sum({value}) OVER ({window} "
        + _CUMULATIVE_FRAME
        + ")",
    )


def group_sum(value: str) -> SplitWindowFunction:
    """Sum a non-null value over all rows in the group."""
    return SplitWindowFunction(
        value,
        summary="sum({value})",
        carry="sum({summary}) OVER ({window} " + _UNBOUNDED_FRAME + ")",
        result="coalesce({carry}, sum({value}) OVER ({window} "
        + _UNBOUNDED_FRAME
        + "))",
    )


def lag_non_null(value: str) -> SplitWindowFunction:
    """Select the previous non-null value in the group."""
    return _nearest_non_null(value, "max_by", "lag")


def lead_non_null(value: str) -> SplitWindowFunction:
    """Select the next non-null value in the group."""
    return _nearest_non_null(value, "min_by", "lead")


def _nearest_non_null(
    value: str, agg_function: str, offset_function: str
) -> SplitWindowFunction:
    return SplitWindowFunction(
        value,
        summary=agg_function
        + "({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)",
        carry=offset_function + "({summary}) IGNORE NULLS OVER ({window})",
        result="coalesce("
        + offset_function
        + "({value}) IGNORE NULLS OVER ({window}), {carry})",
    )


def _window_spec(partition_keys: Sequence[str], order: Sequence[str]) -> str:
    return (
        f"PARTITION BY {join_expressions(partition_keys)} " if partition_keys else ""
    ) + f"ORDER BY {join_expressions(order)}"


def split_window(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **columns: SplitWindowFunction,
) -> DataFrame:
    """Add `columns`, computed per `group` in ascending `order`, which must be unique within a group.

    An empty `group` treats the whole DataFrame as one group.
    """
    # Checkpoint to keep the slices stable: range boundaries are sampled and could change on recomputation.
    sliced = checkpoint(
        df.repartitionByRange(*group, *order).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    slice_keys = [*group, "_slice"]
    cross_slice_window = _window_spec(group, ["_slice"])
    slice_window = _window_spec(slice_keys, order)

    summary_exprs = {}
    carry_exprs = {}
    result_exprs = {}
    for name, function in columns.items():
        summary_column = f"_summary_{name}"
        carry_column = f"_carry_{name}"
        summary_exprs[summary_column] = function.summary.format(
            value=function.value, order=join_expressions(order)
        )
        carry_exprs[carry_column] = function.carry.format(
            summary=summary_column, window=cross_slice_window
        )
        result_exprs[name] = function.result.format(
            value=function.value, carry=carry_column, window=slice_window
        )

    # Only a slice's first and last groups can span slices, so at most two rows per slice remain.
    carry_df = (
        sliced.groupBy(*slice_keys)
        .agg(*to_named_columns(**summary_exprs))
        .selectExpr(
            *slice_keys,
            *to_select_exprs(carry_exprs),
            f"count(*) OVER ({cross_slice_window} {_UNBOUNDED_FRAME}) AS _slices",
        )
        .filter("_slices > 1")
    )
    # Use one partition per slice. Hash partitioning would give some tasks several slices and others none.
    by_slice = sliced.repartitionById(sliced.rdd.getNumPartitions() + 1, "_slice")
    return lookup_join(by_slice, F.broadcast(carry_df), slice_keys).selectExpr(
        *df.columns, *to_select_exprs(result_exprs)
    )


def lower_median(
    df: DataFrame, group: Sequence[str], value: str, weight: str = "1"
) -> DataFrame:
    """Return the exact `median` per `group`: the value at rank ceil(n/2), counting each row `weight` times."""
    counts = df.groupBy(*group, *to_named_columns(median=value)).agg(
        *to_named_columns(weight=f"sum({weight})")
    )
    cumulative = split_window(
        counts,
        group,
        ["median"],
        reached=running_sum("weight"),
        size=group_sum("weight"),
    )
    return cumulative.filter(
        "2 * reached >= size AND 2 * (reached - weight) < size"
    ).select(*group, "median")
