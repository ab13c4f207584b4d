"""DuckDB reference queries that compute the expected results of the source file checks in tests."""

from costloom.layouts import (
    LEDGER_CELLS,
    LEDGER_WIDTH,
    LINE_FIELDS,
    PLAN_WIDTH,
    positional_column_names,
)


def _header_mismatches(
    kind: str, header_row: int, width: int, labels: dict[int, str]
) -> str:
    return f"""
    SELECT '{kind}' AS sheet_kind, file_id, cell_no, expected_label, header[cell_no + 1] AS found_label,
        list_position(header, expected_label) - 1 AS moved_to
    FROM (
        SELECT file_id, any_value([{", ".join(positional_column_names(width))}]) FILTER (row_no = {header_row}) AS header,
            unnest({list(labels)}) AS cell_no, unnest({list(labels.values())}) AS expected_label
        FROM {kind}_sheet GROUP BY file_id)
    WHERE found_label IS DISTINCT FROM expected_label"""


SHEET_LAYOUT_CHECK = f"""
{_header_mismatches("ledger", 12, LEDGER_WIDTH, {cell.position: cell.label for cell in LEDGER_CELLS})}
UNION ALL
{_header_mismatches("plan", 3, PLAN_WIDTH, {position: field.label for position, field in enumerate(LINE_FIELDS, 1)})}"""
