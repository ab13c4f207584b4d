"""Header validation and column mapping for sheets in any file format.

A grid is a DataFrame with file_id, row_no and one string column per cell: c0, c1, and so on.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from costloom.functions.sql import (
    to_select_exprs,
    any_not_null,
    project_with_generator,
    join_expressions,
    literal,
    string_array,
)
from costloom.layouts import (
    LEDGER_CELLS,
    LEDGER_HEADER_ROW,
    LINE_FIELDS,
    PLAN_FIELDS,
    PLAN_HEADER_ROW,
    ROW_ID,
)
from costloom.operators.joins import lookup_join


def _cell_columns_sql(grid: DataFrame) -> str:
    return join_expressions(column for column in grid.columns if column not in ROW_ID)


def header_labels(grid: DataFrame, header_row: int) -> DataFrame:
    """Return file_id and a `header_labels` array for each file that has a header row."""
    return grid.filter(f"row_no = {header_row:d}").selectExpr(
        "file_id", f"array({_cell_columns_sql(grid)}) AS header_labels"
    )


def build_label_report(headers: DataFrame) -> DataFrame:
    """Add each file's missing and unknown labels to `headers`, relative to the long plan schema."""
    expected_labels = string_array(field.label for field in PLAN_FIELDS)
    return headers.selectExpr(
        "*",
        f"array_except({expected_labels}, header_labels) AS missing_labels",
        f"array_except(array_compact(header_labels), {expected_labels}) AS unknown_labels",
    )


def map_columns_by_label(
    grid: DataFrame, headers: DataFrame, header_row: int = 1
) -> DataFrame:
    """Map the rows of long plan or month files to the 16 known columns, dropping empty rows.

    Column positions are resolved from each file's header. Labels must match exactly, duplicate labels
    resolve to the leftmost column, and a column whose label is missing is null.
    """
    position_exprs = {
        f"place_{field.cell}": f"nullif(int(array_position(header_labels, {literal(field.label)})), 0)"
        for field in PLAN_FIELDS
    }
    cell_exprs = {
        field.cell: f"try_element_at(cells, place_{field.cell})"
        for field in PLAN_FIELDS
    }
    data_rows = grid.filter(f"row_no > {header_row:d}").selectExpr(
        *ROW_ID, f"array({_cell_columns_sql(grid)}) AS cells"
    )
    return (
        lookup_join(
            data_rows,
            headers.selectExpr("file_id", *to_select_exprs(position_exprs)),
            ["file_id"],
            "inner",
        )
        .selectExpr(*ROW_ID, project_with_generator(cell_exprs))
        .filter(any_not_null(cell_exprs))
    )


def find_misplaced_labels(
    grid: DataFrame, header_row: int, expected_labels: Mapping[int, str]
) -> DataFrame:
    """Return each file's header positions that don't match `expected_labels`, with the label's actual position."""
    stack_args = join_expressions(
        f"{position}, {literal(label)}" for position, label in expected_labels.items()
    )
    return (
        grid.select("file_id")
        .distinct()
        .join(header_labels(grid, header_row), "file_id", "left")
        .selectExpr(
            "*",
            f"stack({len(expected_labels)}, {stack_args}) AS (cell_no, expected_label)",
        )
        .selectExpr(
            "* EXCEPT (header_labels)",
            "get(header_labels, cell_no) AS found_label",
            "nullif(int(array_position(header_labels, expected_label)), 0) - 1 AS moved_to",
        )
        .filter("found_label IS DISTINCT FROM expected_label")
    )


def find_layout_errors(ledger_sheet: DataFrame, plan_sheet: DataFrame) -> DataFrame:
    """Run `find_misplaced_labels` on ledger and plan sheets, the two kinds that are read by position."""
    ledger = find_misplaced_labels(
        ledger_sheet,
        LEDGER_HEADER_ROW,
        {cell.position: cell.label for cell in LEDGER_CELLS},
    )
    plan = find_misplaced_labels(
        plan_sheet,
        PLAN_HEADER_ROW,
        dict(enumerate((field.label for field in LINE_FIELDS), 1)),
    )
    return ledger.selectExpr("'ledger' AS sheet_kind", "*").unionByName(
        plan.selectExpr("'plan' AS sheet_kind", "*")
    )
