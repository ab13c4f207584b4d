"""Predefined queries that read and validate the source files in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from costloom.layouts import PLAN_HEADER_ROW, PLAN_SHEET_NAME
from costloom.session import create_scratch_folder
from costloom.sources.sheets import find_layout_errors
from costloom.sources.store import save_table
from costloom.sources.tables import read_table
from costloom.sources.workbooks import WorkbookSheets


def plan_workbook_read(spark: SparkSession, folder: str) -> DataFrame:
    """Return each workbook's plan sheet cells from the header row on. List unreadable workbooks in a scratch table."""
    sheets = WorkbookSheets.read(
        read_table(spark, folder, "plan_workbooks"), PLAN_SHEET_NAME
    )
    save_table(sheets.unreadable(), create_scratch_folder(spark, "unreadable"))
    return sheets.cells(first_row=PLAN_HEADER_ROW)


def sheet_layout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find header cells in ledger and plan sheets that have been moved or renamed."""
    return find_layout_errors(
        read_table(spark, folder, "ledger_sheet"),
        read_table(spark, folder, "plan_sheet"),
    )


def plan_workbook_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plan workbooks that are corrupt or missing the plan sheet, with the failure reason."""
    return WorkbookSheets.read(
        read_table(spark, folder, "plan_workbooks"), PLAN_SHEET_NAME
    ).unreadable()
