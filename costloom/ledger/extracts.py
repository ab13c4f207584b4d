"""Transform raw ledger extracts into ledger lines. All steps are row-level, so they also support streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from costloom.functions.dates import parse_timestamp, period_parts
from costloom.functions.money import amount_out_of_range, parse_decimal_amount
from costloom.functions.numbers import exceeds_length_after_repair, repair_code
from costloom.functions.sql import (
    to_select_exprs,
    any_of,
    any_not_null,
    project_with_generator,
    join_expressions,
    true_condition_names,
)
from costloom.functions.text import fingerprint
from costloom.layouts import (
    CREDIT,
    DEBIT,
    EXTRACT_COLUMNS,
    LEDGER_CELLS,
    LEDGER_COLUMNS,
    LEDGER_HEADER_ROW,
    LEDGER_TEXT_LIMIT,
    ROW_ID,
)

HAS_LOADED_CELL = any_not_null(f"c{cell.position}" for cell in LEDGER_CELLS)
AMOUNT_COLUMNS = (DEBIT, CREDIT)
REPAIRED_CODE_COLUMNS = ("sub_account_code", "supplier_site_code")
TEXT_COLUMNS = tuple(
    column
    for column in EXTRACT_COLUMNS
    if column not in ("posting_date", *AMOUNT_COLUMNS)
)

LengthLimits = Mapping[str, int | None]
LEDGER_LENGTH_LIMITS: LengthLimits = dict.fromkeys(TEXT_COLUMNS, LEDGER_TEXT_LIMIT)

# SQL expression for each ledger column, in storage order, over the raw columns from `extract_data_rows`.
CLEANING_EXPRS = {
    **{column: column for column in LEDGER_COLUMNS},
    **period_parts("period_label"),
    "posting_date": parse_timestamp("posting_date"),
    **{column: repair_code(column) for column in REPAIRED_CODE_COLUMNS},
    **{column: parse_decimal_amount(column) for column in AMOUNT_COLUMNS},
}

# Row hash over the 17 raw columns. Rows with identical values have the same fingerprint.
LINE_FINGERPRINT = dict(
    zip(("line_low", "line_high"), fingerprint(EXTRACT_COLUMNS), strict=True)
)


def extract_data_rows(
    sheet_df: DataFrame, leading_rows: int = LEDGER_HEADER_ROW
) -> DataFrame:
    """Select the file ID, row number and 17 loaded columns from the rows below the banner and header.

    Rows where all 17 are null are dropped. Columns take their ledger names, and values remain raw strings.
    """
    projection = project_with_generator(
        {cell.column: f"c{cell.position}" for cell in LEDGER_CELLS},
        only_if=HAS_LOADED_CELL,
    )
    return sheet_df.filter(f"row_no > {leading_rows:d}").selectExpr(*ROW_ID, projection)


def clean_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Clean the given ledger columns and return them with the file ID and row number."""
    output_exprs = {column: CLEANING_EXPRS[column] for column in columns}
    # Each group gets its own generated method. A single method would be too large for the JVM's JIT compiler.
    for column_group in (("posting_date", *REPAIRED_CODE_COLUMNS), AMOUNT_COLUMNS):
        if group_exprs := {
            column: CLEANING_EXPRS[column]
            for column in column_group
            if column in columns
        }:
            df = df.selectExpr(
                f"* EXCEPT ({join_expressions(group_exprs)})",
                project_with_generator(group_exprs),
            )
            output_exprs |= {column: column for column in group_exprs}
    return df.selectExpr(*ROW_ID, *to_select_exprs(output_exprs))


def _rejection_reason(column: str) -> str:
    return "out_of_range" if column in AMOUNT_COLUMNS else "too_long"


def _exceeds_length(column: str, max_length: int) -> str:
    return (
        exceeds_length_after_repair(column, max_length)
        if column in REPAIRED_CODE_COLUMNS
        else f"length({column}) > {max_length}"
    )


def _build_rejection_rules(length_limits: LengthLimits) -> dict[str, str]:
    limited_columns = [
        column for column in TEXT_COLUMNS if length_limits.get(column) is not None
    ]
    conditions = {
        column: _exceeds_length(column, length_limits[column])
        for column in limited_columns
    }
    conditions |= {column: amount_out_of_range(column) for column in AMOUNT_COLUMNS}
    return {
        f"{column}: {_rejection_reason(column)}": condition
        for column, condition in conditions.items()
    }


def is_rejected(length_limits: LengthLimits = LEDGER_LENGTH_LIMITS) -> str:
    """Build a SQL predicate for rows that exceed `length_limits` or have an out-of-range amount."""
    return any_of(_build_rejection_rules(length_limits).values())


def get_accepted_lines(
    df: DataFrame,
    length_limits: LengthLimits = LEDGER_LENGTH_LIMITS,
    columns: Sequence[str] = LEDGER_COLUMNS,
) -> DataFrame:
    """Return the rows that pass validation as cleaned ledger lines with their file ID and row number."""
    return clean_columns(df.filter(f"NOT {is_rejected(length_limits)}"), *columns)


def get_rejected_rows(
    df: DataFrame, length_limits: LengthLimits = LEDGER_LENGTH_LIMITS
) -> DataFrame:
    """Return the rows that fail validation, unchanged, with a `reasons` column listing every failed rule."""
    return df.filter(is_rejected(length_limits)).selectExpr(
        "*", f"{true_condition_names(_build_rejection_rules(length_limits))} AS reasons"
    )


def explode_invalid_cells(rejected_df: DataFrame) -> DataFrame:
    """Unpivot the output of `get_rejected_rows` to one row per invalid cell, with its sheet position."""
    stack_args = join_expressions(
        f"{position}, '{column}', '{_rejection_reason(column)}', {column}"
        for position, _, column in LEDGER_CELLS
    )
    return (
        rejected_df.selectExpr(
            "*",
            f"stack({len(LEDGER_CELLS)}, {stack_args}) AS (cell_no, column_name, reason, raw_text)",
        )
        .filter("array_contains(reasons, concat(column_name, ': ', reason))")
        .select(*ROW_ID, "cell_no", "reason", "raw_text")
    )
