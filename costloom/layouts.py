"""Source sheet layouts and the schemas of the tables derived from them."""

from typing import NamedTuple

PLAN_YEAR = 2025

# Every sheet table starts with the source file ID and the 1-based row number within that file.
ROW_ID = ("file_id", "row_no")


def positional_column_names(num_columns: int) -> list[str]:
    """Return positional column names for a sheet: c0, c1, and so on."""
    return [f"c{position}" for position in range(num_columns)]


class LedgerCell(NamedTuple):
    """Mapping from a column of a ledger extract to its target ledger column."""

    position: int
    label: str
    column: str


LEDGER_SHEET_NAME = "oracle"
LEDGER_HEADER_ROW = 12
LEDGER_WIDTH = 37
LEDGER_TEXT_LIMIT = 255
DEBIT = "debit_accounted_amount"
CREDIT = "credit_accounted_amount"

# The 17 loaded columns, in ledger order: sheet position, header label, ledger column.
LEDGER_CELLS = (
    LedgerCell(1, "Period", "period_label"),
    LedgerCell(2, "Date", "posting_date"),
    LedgerCell(7, "Invoice No.", "invoice_no"),
    LedgerCell(8, "Account Code", "account_code"),
    LedgerCell(9, "Account Name", "account_name"),
    LedgerCell(10, "Sub Account Code", "sub_account_code"),
    LedgerCell(16, "Department", "cost_center_code"),
    LedgerCell(17, "Department Name", "cost_center_name"),
    LedgerCell(26, "Description", "description"),
    LedgerCell(27, "Line Description", "line_description"),
    LedgerCell(28, "Issuer", "issuer"),
    LedgerCell(29, "Issuance Dept.", "issuanee_dept"),
    LedgerCell(34, "Supplier Code", "supplier_code"),
    LedgerCell(35, "Supplier Name", "supplier_name"),
    LedgerCell(36, "Supplier Site Code", "supplier_site_code"),
    LedgerCell(23, "Debit Accounted Amount", DEBIT),
    LedgerCell(24, "Credit Accounted Amount", CREDIT),
)
EXTRACT_COLUMNS = tuple(cell.column for cell in LEDGER_CELLS)


class PlanField(NamedTuple):
    """Mapping from a column of a long-format plan file to its target expense column."""

    label: str
    cell: str
    column: str
    data_type: str
    cut_to: int | None = None


# Header label, long-format column name, expense column name and type, truncation length in code points.
PLAN_FIELDS = (
    PlanField("Department Code", "department_code", "cost_center_code", "string", 20),
    PlanField("Department Name", "department_name", "cost_center_name", "string", 100),
    PlanField("Account Code", "account_code", "account_code", "string"),
    PlanField("Account Name", "account_name", "account_name", "string", 100),
    PlanField("Running Code", "running_code", "running_code", "string", 30),
    PlanField("Activity Name", "activity_name", "activity_name", "string", 255),
    PlanField("Project No", "project_no", "project_no", "string", 50),
    PlanField("Item No.", "item_no", "item_no", "bigint"),
    PlanField("Unique", "unique_ref", "unique_field", "string", 100),
    PlanField("Month", "month_label", "plan_month", "date"),
    PlanField("Plan", "plan_amount", "plan_amount", "double"),
    PlanField(
        "Target reduction (Start from Jul'25)",
        "target_reduction",
        "target_reduction",
        "double",
    ),
    PlanField("ratio_plan_MC", "ratio_plan_mc", "ratio_plan_mc", "double"),
    PlanField("ratio_result_MC", "ratio_result_mc", "ratio_result_mc", "double"),
    PlanField("ratio_plan_ASSY", "ratio_plan_assy", "ratio_plan_assy", "double"),
    PlanField("ratio_result_ASSY", "ratio_result_assy", "ratio_result_assy", "double"),
)
PLAN_FIELD_BY_COLUMN = {field.column: field for field in PLAN_FIELDS}
LINE_FIELDS = PLAN_FIELDS[:9]
MEASURE_FIELDS = PLAN_FIELDS[11:]
MEASURES = tuple(field.column for field in MEASURE_FIELDS)

# Budgets are keyed by cost center and account, and planned at a monthly grain.
BUDGET = ("cost_center_code", "account_code")
PLAN_KEY = ("plan_month", *BUDGET)

# A wide-format plan sheet has LINE_FIELDS at positions 1-9, then two half-years, each followed by a subtotal.
PLAN_SHEET_NAME = "Living cost merge"
PLAN_HEADER_ROW = 3
PLAN_WIDTH = 30
HALF_YEAR_POSITIONS = (range(11, 17), range(18, 24))
MONTH_POSITIONS = tuple(
    position for half_year in HALF_YEAR_POSITIONS for position in half_year
)


def _string_types(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


_ROW_ID_TYPES = dict.fromkeys(ROW_ID, "bigint")
_AMOUNT_TYPES = dict.fromkeys((DEBIT, CREDIT), "decimal(18,2)")
_PLAN_ROW_TYPES = _ROW_ID_TYPES | _string_types(*(field.cell for field in PLAN_FIELDS))
_POSTING_DETAIL_TYPES = _string_types(
    "cost_center_code",
    "cost_center_name",
    "description",
    "line_description",
    "issuer",
    "issuanee_dept",
    "supplier_code",
    "supplier_name",
    "supplier_site_code",
)

# Column names and types for each table, in storage order.
TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "ledger_sheet": _ROW_ID_TYPES
    | _string_types(*positional_column_names(LEDGER_WIDTH)),
    "ledger_workbooks": {"file_id": "bigint", "file_bytes": "binary"},
    "plan_sheet": _ROW_ID_TYPES | _string_types(*positional_column_names(PLAN_WIDTH)),
    "plan_workbooks": {"file_id": "bigint", "file_bytes": "binary"},
    "plan_long": _PLAN_ROW_TYPES,
    "month_sheet": _PLAN_ROW_TYPES,
    "source_files": {
        "file_id": "bigint",
        **_string_types("file_kind", "file_name"),
        "received_at": "timestamp_ntz",
        "header_labels": "array<string>",
    },
    "expense": {field.column: field.data_type for field in PLAN_FIELDS},
    "ledger_lines": {
        **_string_types("period_label", "period_year", "period_month", "period_sort"),
        "posting_date": "timestamp_ntz",
        **_string_types(
            "invoice_no", "account_code", "account_name", "sub_account_code"
        ),
        **_POSTING_DETAIL_TYPES,
        **_AMOUNT_TYPES,
    },
    "actuals": {
        "posting_date": "date",
        **_string_types("invoice_no", "account_name"),
        **_POSTING_DETAIL_TYPES,
        **_AMOUNT_TYPES,
        "combined_acc_code": "string",
    },
    "target_columns": {
        **_string_types("target_table", "target_column"),
        "ordinal_no": "int",
        "data_type": "string",
        "max_length": "int",
    },
}
EXPENSE_COLUMNS = tuple(TABLE_SCHEMAS["expense"])
LEDGER_COLUMNS = tuple(TABLE_SCHEMAS["ledger_lines"])
ACTUALS_COLUMNS = tuple(TABLE_SCHEMAS["actuals"])


def get_schema_ddl(table_name: str) -> str:
    """Return the schema of a table in `TABLE_SCHEMAS` as a DDL string."""
    return ", ".join(
        f"{column} {data_type}"
        for column, data_type in TABLE_SCHEMAS[table_name].items()
    )
