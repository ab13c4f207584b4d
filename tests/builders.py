"""Builders for small test tables. All data is synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import MONTH_ABBREVIATIONS
from costloom.layouts import (
    CREDIT,
    DEBIT,
    LEDGER_CELLS,
    MONTH_POSITIONS,
    PLAN_FIELDS,
    TABLE_SCHEMAS,
    get_schema_ddl,
)

ALL_LABELS = [field.label for field in PLAN_FIELDS]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of table `name`, filling missing columns with nulls."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the schema of table `name`, filling missing columns with nulls."""
    return spark.createDataFrame(arrow_table(name, rows), get_schema_ddl(name))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables to a data folder as Parquet and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str | Path, name: str) -> list[dict]:
    """Read a plain Parquet table as a list of dicts."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def extract_row(file_id: int, row_no: int, debit: str = "10", **cells: str) -> dict:
    """Build a ledger extract row from cell values keyed by ledger column name."""
    cells = {"period_label": "Apr-25", DEBIT: debit, **cells}
    cells_by_position = {
        f"c{cell.position}": cells.get(cell.column) for cell in LEDGER_CELLS
    }
    return {"file_id": file_id, "row_no": row_no, **cells_by_position}


def ledger_line(
    period: str = "202504", debit: object = 10, credit: object = None, **columns: object
) -> dict:
    """Build a row of the ledger table."""
    amounts = {
        side: None if value is None else Decimal(value)
        for side, value in ((DEBIT, debit), (CREDIT, credit))
    }
    return {
        "period_sort": period,
        "cost_center_code": "D1",
        "account_code": "A1",
        **amounts,
        **columns,
    }


def expense_row(
    month: int = 1, amount: float | None = 100.0, **columns: object
) -> dict:
    """Build a plan row of the expense table."""
    key = {
        "plan_month": date(2025, month, 1),
        "cost_center_code": "D1",
        "account_code": "A1",
    }
    return {**key, "plan_amount": amount, **columns}


def long_row(file_id: int, row_no: int, **cells: str | None) -> dict:
    """Build a row of a long-format plan file or month file."""
    key = {"month_label": "Jan", "department_code": "D1", "account_code": "A1"}
    return {"file_id": file_id, "row_no": row_no, **key, **cells}


def wide_sheet(
    file_id: int,
    amounts: Sequence[str],
    labels: Sequence[str | None] = MONTH_ABBREVIATIONS,
) -> list[dict]:
    """Build a wide-format plan sheet with one line per amount, repeated across all twelve months."""
    month_cols = [f"c{position}" for position in MONTH_POSITIONS]
    lines = [
        {"c1": "D1", "c3": f"A{n}", **dict.fromkeys(month_cols, amount)}
        for n, amount in enumerate(amounts, 1)
    ]
    rows = [dict(zip(month_cols, labels, strict=False)), *lines]
    return [
        {"file_id": file_id, "row_no": row_no, **row}
        for row_no, row in enumerate(rows, 3)
    ]


def source_file_row(
    file_id: int, file_kind: str, labels: Sequence[str] | None = tuple(ALL_LABELS)
) -> dict:
    """Build a row of the source_files table."""
    row = {"file_id": file_id, "file_kind": file_kind, "file_name": f"{file_id}.xlsx"}
    return {
        **row,
        "received_at": datetime(2025, 5, 1),
        "header_labels": labels and list(labels),
    }


def expense_target_columns(**max_lengths: int) -> list[dict]:
    """Build the target database's column metadata for the expense table."""
    return [
        {
            "target_table": "expense",
            "target_column": column,
            "ordinal_no": n,
            "max_length": max_lengths.get(column),
        }
        for n, column in enumerate(TABLE_SCHEMAS["expense"], 1)
    ]
