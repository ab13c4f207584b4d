"""Pre-load validation checks for source plan files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from costloom.functions.dates import parse_month
from costloom.functions.money import as_total, to_cents, total
from costloom.functions.numbers import parse_number
from costloom.functions.sql import (
    to_select_exprs,
    join_expressions,
    literal,
    to_named_columns,
    true_condition_names,
)
from costloom.layouts import (
    EXPENSE_COLUMNS,
    HALF_YEAR_POSITIONS,
    MEASURES,
    MONTH_POSITIONS,
    PLAN_FIELD_BY_COLUMN,
    PLAN_FIELDS,
    PLAN_KEY,
    PLAN_YEAR,
    ROW_ID,
)
from costloom.plans.reshape import extract_month_headers, extract_plan_lines
from costloom.sources.tables import declared_lengths

REQUIRED_LABELS = tuple(
    PLAN_FIELD_BY_COLUMN[column].label for column in (*PLAN_KEY, *MEASURES)
)


def has_label(label: str) -> str:
    """Build a non-null SQL predicate that checks a source file's header for an exact match of `label`."""
    return f"(array_contains(header_labels, {literal(label)}) IS TRUE)"


def check_required_columns(source_files: DataFrame) -> DataFrame:
    """Report which labels required for an upsert are missing from each month file, and whether it `passed`."""
    missing_labels = true_condition_names(
        {label: f"NOT {has_label(label)}" for label in REQUIRED_LABELS}
    )
    return (
        source_files.filter("file_kind = 'month'")
        .selectExpr("file_id", f"{missing_labels} AS missing")
        .selectExpr(
            "file_id",
            "size(missing) AS missing_count",
            "array_join(missing, '|') AS missing_labels",
            "size(missing) = 0 AS passed",
        )
    )


def check_column_mapping(
    source_files: DataFrame,
    target_columns: DataFrame,
    tables: Sequence[str] = ("expense", "expense_legacy"),
) -> DataFrame:
    """Report each known label's header position and whether its column would load, per long-format file and table."""
    mappings = []
    for table in tables:
        target_lengths = declared_lengths(target_columns, table, EXPENSE_COLUMNS)
        mappings += [
            f"{literal(table)}, {literal(field.label)}, '{field.column}', {field.column in target_lengths}"
            for field in PLAN_FIELDS
        ]
    return (
        source_files.filter("file_kind = 'long'")
        .selectExpr(
            "file_id",
            "header_labels",
            f"stack({len(mappings)}, {join_expressions(mappings)}) AS (target_table, header_label, target_column, in_target)",
        )
        .selectExpr(
            "file_id",
            "target_table",
            "header_label",
            "target_column",
            "nullif(int(array_position(header_labels, header_label)), 0) AS header_position",
            "in_target",
        )
        .selectExpr("*", "in_target AND header_position IS NOT NULL AS mapped")
        .selectExpr(
            "*",
            "bool_or(mapped) OVER (PARTITION BY file_id, target_table) AS file_loadable",
        )
    )


def _cell_cents(cell: str) -> str:
    return to_cents(parse_number(cell))


def month_totals(sheet: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """Return the parsed date, file count, long-format row count and planned total for each month label.

    Lines are pre-aggregated by file and cell position, so only the aggregates are joined to the headers.
    """
    cells = join_expressions(f"{position}, c{position}" for position in MONTH_POSITIONS)
    labels = join_expressions(
        f"{position}, label_{position}" for position in MONTH_POSITIONS
    )
    cell_totals = (
        extract_plan_lines(sheet)
        .selectExpr(
            "file_id", f"stack({len(MONTH_POSITIONS)}, {cells}) AS (cell_no, amount)"
        )
        .groupBy("file_id", "cell_no")
        .agg(
            *to_named_columns(lines="count(*)", planned=f"sum({_cell_cents('amount')})")
        )
    )
    return (
        extract_month_headers(sheet)
        .selectExpr(
            "file_id",
            f"stack({len(MONTH_POSITIONS)}, {labels}) AS (cell_no, month_label)",
        )
        .filter("month_label <> ''")
        .join(cell_totals, ["file_id", "cell_no"])
        .groupBy("month_label")
        .agg(
            *to_named_columns(
                plan_month=parse_month("month_label", year),
                file_count="count(DISTINCT file_id)",
                row_count="sum(lines)",
                plan_total=total("planned"),
            )
        )
    )


def find_stale_subtotals(sheet: DataFrame) -> DataFrame:
    """Find manually maintained half-year subtotals that differ from the sum of the parsed monthly amounts."""
    month_columns = [f"month_{month_no}" for month_no in range(1, 7)]
    stack_args = join_expressions(
        join_expressions(
            [
                str(half_no),
                *(f"c{position}" for position in (*positions, positions.stop)),
            ]
        )
        for half_no, positions in enumerate(HALF_YEAR_POSITIONS, 1)
    )
    non_null_count = " + ".join(f"int({month} IS NOT NULL)" for month in month_columns)
    return (
        extract_plan_lines(sheet)
        .selectExpr(
            *ROW_ID,
            f"stack(2, {stack_args}) AS (half_no, {join_expressions(month_columns)}, stated)",
        )
        .selectExpr(
            *ROW_ID,
            "half_no",
            f"{non_null_count} AS written_cells",
            *to_select_exprs(
                {cell: _cell_cents(cell) for cell in (*month_columns, "stated")}
            ),
        )
        .selectExpr(
            "*",
            " + ".join(f"coalesce({month}, 0)" for month in month_columns)
            + " AS computed",
        )
        .filter("stated <> computed")
        .selectExpr(
            *ROW_ID,
            "half_no",
            f"{as_total('stated')} AS stated",
            f"{as_total('computed')} AS computed",
            f"{as_total('stated - computed')} AS difference",
            f"written_cells - ({non_null_count}) AS unreadable_cells",
        )
    )
