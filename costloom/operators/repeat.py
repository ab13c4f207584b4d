"""Row replication based on a count column."""

from pyspark.sql import DataFrame

from costloom.session import shuffle_partitions


def repeat_rows(
    df: DataFrame, count_expr: str, chunk_rows: int = 100_000, most: int | None = None
) -> DataFrame:
    """Repeat each row `count_expr` times with a one-based `copy_no`, dropping rows without a positive count.

    Counts above `chunk_rows` are first split into chunks and repartitioned across all tasks; other rows
    aren't shuffled. Finding those counts requires a second scan of `df`, which is skipped if the caller
    passes the maximum count as `most` and it fits in one chunk.
    """
    chunks = df.filter(f"{count_expr} BETWEEN 1 AND {chunk_rows:d}").selectExpr(
        "*", "1L AS _first"
    )
    if most is None or most > chunk_rows:
        chunks = chunks.unionByName(
            df.filter(f"{count_expr} > {chunk_rows:d}")
            .selectExpr(
                "*", f"explode(sequence(1L, {count_expr}, {chunk_rows:d}L)) AS _first"
            )
            .repartition(shuffle_partitions(df.sparkSession))
        )
    copy_no_expr = f"explode(sequence(_first, least({count_expr}, _first + {chunk_rows - 1}))) AS copy_no"
    return chunks.selectExpr(*df.columns, copy_no_expr)
