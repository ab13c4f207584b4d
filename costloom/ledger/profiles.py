"""Profile source extracts without loading them into the ledger."""

from pyspark.sql import DataFrame

from costloom.functions.money import total
from costloom.functions.sketches import distinct_sketch
from costloom.functions.sql import join_expressions, to_named_columns
from costloom.functions.text import is_blank
from costloom.layouts import CREDIT, DEBIT, LEDGER_CELLS, LEDGER_HEADER_ROW
from costloom.ledger.extracts import (
    CLEANING_EXPRS,
    HAS_LOADED_CELL,
    LINE_FINGERPRINT,
    is_rejected,
)
from costloom.operators.joins import lookup_join
from costloom.session import checkpoint

# Heuristics for loading an extract row by row into a SQL database.
BATCH_ROWS = 1000
MIN_BATCH_ROWS = 100
SECONDS_PER_BATCH = 2


def profile_source_files(
    sheet_df: DataFrame, leading_rows: int = LEDGER_HEADER_ROW
) -> DataFrame:
    """Return row counts, estimated load time and recommended batch size per file, including empty files."""
    estimated_rows = f"(max(row_no) - {leading_rows + 1:d})"
    period_rows = f"count_if(row_no > {leading_rows:d} AND c1 IS NOT NULL)"
    return sheet_df.groupBy("file_id").agg(
        *to_named_columns(
            last_row="max(row_no)",
            estimated_rows=estimated_rows,
            period_rows=period_rows,
            data_rows=f"count_if(row_no > {leading_rows:d} AND {HAS_LOADED_CELL})",
            estimated_seconds=f"{estimated_rows} / {BATCH_ROWS} * {SECONDS_PER_BATCH}",
            batch_size=f"int(least({BATCH_ROWS}, greatest({MIN_BATCH_ROWS}, {estimated_rows} div 10)))",
            batch_count=f"ceil({period_rows} / {BATCH_ROWS})",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, blank and distinct counts, maximum length and most frequent value per loaded column."""
    stack_args = join_expressions(
        f"{cell.position}, {cell.column}" for cell in LEDGER_CELLS
    )
    value_counts_df = (
        df.selectExpr(f"stack({len(LEDGER_CELLS)}, {stack_args}) AS (cell_no, cell)")
        .groupBy("cell_no", "cell")
        .agg(*to_named_columns(cells="count(*)"))
    )
    positions = join_expressions(str(cell.position) for cell in LEDGER_CELLS)
    all_positions_df = df.sparkSession.sql(
        f"SELECT explode(array({positions})) AS cell_no, 0L AS cells"
    )
    return (
        value_counts_df.unionByName(all_positions_df, allowMissingColumns=True)
        .groupBy("cell_no")
        .agg(
            *to_named_columns(
                null_cells="sum(if(cell IS NULL, cells, 0))",
                blank_cells=f"sum(if({is_blank('cell')}, cells, 0))",
                distinct_values="count(cell)",
                max_length="max(length(cell))",
                top_value="min_by(cell, struct(-cells, cell)) FILTER (WHERE cell IS NOT NULL)",
                top_count="max(if(cell IS NULL, 0, cells))",
            )
        )
    )


def batch_totals(
    df: DataFrame, batch_size: int = BATCH_ROWS, leading_rows: int = LEDGER_HEADER_ROW
) -> DataFrame:
    """Aggregate counts and amounts per batch of `batch_size` sheet rows, with a running balance per file."""
    batches_df = (
        df.selectExpr(
            "file_id",
            f"(row_no - {leading_rows + 1:d}) div {batch_size:d} + 1 AS batch_no",
            f"{is_rejected()} AS rejected",
            f"{CLEANING_EXPRS[DEBIT]} AS debit",
            f"{CLEANING_EXPRS[CREDIT]} AS credit",
        )
        .groupBy("file_id", "batch_no")
        .agg(
            *to_named_columns(
                accepted_rows="count_if(NOT rejected)",
                rejected_rows="count_if(rejected)",
                debit=total("debit"),
                credit=total("credit"),
            )
        )
    )
    cumulative_window = (
        "OVER (PARTITION BY file_id ORDER BY batch_no ROWS UNBOUNDED PRECEDING)"
    )
    return batches_df.selectExpr(
        "*", f"sum(debit - credit) {cumulative_window} AS running_balance"
    )


def find_duplicate_files(fingerprints_df: DataFrame) -> DataFrame:
    """Map each file to the earliest file with the same rows, given each row's `file_id` and `LINE_FINGERPRINT`.

    Summing the 128-bit row fingerprints gives a signature that is order-independent but sensitive to
    duplicate rows. It also supports partial aggregation, so it scales to files of any size.
    """
    hash_sums = {
        column: f"sum(CAST({column} AS decimal(28,0)))" for column in LINE_FINGERPRINT
    }
    files_df = checkpoint(
        fingerprints_df.groupBy("file_id").agg(
            *to_named_columns(data_rows="count(*)", **hash_sums)
        )
    )
    signature_columns = ["data_rows", *hash_sums]
    originals_df = files_df.groupBy(*signature_columns).agg(
        *to_named_columns(original_file_id="min(file_id)", copies="count(*)")
    )
    return lookup_join(files_df, originals_df, signature_columns, "inner").selectExpr(
        "file_id",
        "data_rows",
        "original_file_id",
        "copies",
        "original_file_id <> file_id AS is_resent",
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct invoice, supplier and cost center counts per period label."""
    entity_columns = {
        "invoice": "invoice_no",
        "supplier": "supplier_code",
        "cost_center": "cost_center_code",
    }
    estimate_exprs = {
        f"{entity}_estimate": f"hll_sketch_estimate({distinct_sketch(column)})"
        for entity, column in entity_columns.items()
    }
    return df.groupBy("period_label").agg(
        *to_named_columns(row_count="count(*)", **estimate_exprs)
    )
