"""Tests for ingesting arbitrarily named files: ordering, header rows and downstream jobs. All data is synthetic."""

import os
from pathlib import Path

import pytest

from costloom.layouts import LEDGER_WIDTH, positional_column_names
from costloom.plans.checks import REQUIRED_LABELS
from costloom.plans.month_folder import (
    REJECTED,
    FolderUpsertResult,
    run_folder_upsert,
    with_file_names,
)
from costloom.plans.upsert import run_upsert
from costloom.sources import xlsx
from costloom.sources.ingest import run_ingest
from costloom.sources.store import Table, save_table
from costloom.sources.tables import adopt_table, read_table
from tests.builders import (
    source_file_row,
    expense_row,
    extract_row,
    make_dataframe,
    write_tables,
)
from tests.comparison import assert_same_rows, collect_rows


def write_inbox_file(path: Path, content: bytes, mtime_offset_minutes: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (1_750_000_000 + 60 * mtime_offset_minutes,) * 2)


def month_workbook(
    value: float, month: str = "Jan", labels: tuple[str, ...] = REQUIRED_LABELS
) -> bytes:
    return xlsx.serialise_workbook([["Banner"], [], labels, [month, "D1", "A1", value]])


def extract_csv(debit: str) -> bytes:
    row = extract_row(0, 0, debit)
    return (
        "banner\n" * 12
        + ",".join(
            row.get(column) or "" for column in positional_column_names(LEDGER_WIDTH)
        )
    ).encode()


@pytest.fixture
def expense(spark, tmp_path) -> str:
    save_table(
        make_dataframe(spark, "expense", [expense_row(1), expense_row(2)]),
        str(tmp_path / "expense"),
    )
    return str(tmp_path / "expense")


def test_newer_files_get_higher_ids_across_kinds_and_take_precedence(
    spark, tmp_path, expense
):
    data_dir = write_tables(
        tmp_path / "data", source_files=[source_file_row(40, "plan")]
    )
    adopt_table(spark, data_dir, "source_files", f"{data_dir}/source_files")
    write_inbox_file(tmp_path / "long" / "expense.csv", b"Banner\nMonth\nJan\n", 9)
    write_inbox_file(tmp_path / "months" / "January.xlsx", month_workbook(1), 1)
    write_inbox_file(tmp_path / "months" / "Correction.xlsx", month_workbook(2), 2)
    assert (
        run_ingest(
            spark, str(tmp_path / "long"), "long", data_dir, "csv", header_row=2
        ).rows
        == 1
    )
    assert (
        run_ingest(
            spark, str(tmp_path / "months"), "month", data_dir, header_row=3
        ).rows
        == 2
    )

    source_files_df = read_table(spark, data_dir, "source_files").select(
        "file_id", "file_name"
    )
    expected_names = ["40.xlsx", "expense.csv", "January.xlsx", "Correction.xlsx"]
    assert sorted(source_files_df.collect()) == list(enumerate(expected_names, 40))
    run_upsert(spark, data_dir, expense)
    assert_same_rows(
        collect_rows(Table(spark, expense).read().select("target_reduction")),
        [(2.0,), (None,)],
    )


def test_folder_upsert_applies_new_files_incrementally(spark, tmp_path, expense):
    inbox = tmp_path / "inbox"
    write_inbox_file(inbox / "b" / "month (2).xlsx", month_workbook(1), 1)
    write_inbox_file(
        inbox / "short.xlsx", month_workbook(8, labels=REQUIRED_LABELS[:-1]), 2
    )
    write_inbox_file(inbox / "broken.xlsx", b"not a workbook", 3)
    assert run_folder_upsert(
        spark, str(inbox), expense, header_row=3
    ) == FolderUpsertResult(3, 2, 1, 0)
    write_inbox_file(inbox / "a" / "month (2).xlsx", month_workbook(2), 4)
    write_inbox_file(inbox / "March.xlsx", month_workbook(3, "Mar"), 0)
    assert run_folder_upsert(
        spark, str(inbox), expense, header_row=3
    ) == FolderUpsertResult(2, 0, 1, 1)
    assert (
        run_folder_upsert(spark, str(inbox), expense, header_row=3)
        == FolderUpsertResult()
    )

    table = Table(spark, expense)
    applied_df = with_file_names(table).select("target_reduction", "applied_file_name")
    assert_same_rows(
        collect_rows(applied_df),
        [(2.0, "month (2).xlsx"), (None, None), (3.0, "March.xlsx")],
    )
    reasons = dict(
        collect_rows(
            table.read(REJECTED).selectExpr(
                "file_name", "substring_index(reason, ':', 1)"
            )
        )
    )
    assert (table.version, reasons) == (
        3,
        {"short.xlsx": "lacks ratio_result_ASSY", "broken.xlsx": "damaged"},
    )
