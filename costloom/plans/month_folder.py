"""Upsert the month workbooks that planners upload to a landing folder, regardless of file name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from costloom.layouts import EXPENSE_COLUMNS, PLAN_YEAR
from costloom.operators.joins import lookup_join
from costloom.plans.checks import check_required_columns
from costloom.plans.upsert import (
    filter_accepted_files,
    stage_upsert,
    parse_valid_rows,
    with_lineage_columns,
)
from costloom.session import materialize
from costloom.sources.inbox import DELIVERIES, register_files
from costloom.sources.ingest import FILE_KINDS, read_registered_files
from costloom.sources.store import Table

REJECTED = "refused"


@dataclass(frozen=True)
class FolderUpsertResult:
    """Counts of new files, the rejected files among them, and the updates and inserts from the accepted files."""

    new_files: int = 0
    refused_files: int = 0
    update_count: int = 0
    insert_count: int = 0


def run_folder_upsert(
    spark: SparkSession,
    files: str,
    target: str,
    header_row: int = 1,
    year: int = PLAN_YEAR,
) -> FolderUpsertResult:
    """Upsert the unprocessed workbooks under folder `files` into the expense table at `target`.

    The most recently modified file takes precedence. New files are registered in the same commit as their measures,
    and those that are unreadable or lack a required column are recorded with the reason in the table's `refused` part.
    The table assigns its own file IDs, so don't also load ingested month files into it.
    """
    base_table = Table(spark, target)
    change = base_table.begin()
    new_files = register_files(change, files, "month", "xlsx").filter("is_new")
    if new_files.isEmpty():
        return FolderUpsertResult()
    sheets = read_registered_files(
        files, new_files, FILE_KINDS["month"], "xlsx", header_row
    )
    file_entries = materialize(sheets.file_entries(new_files))
    invalid_files = (
        check_required_columns(file_entries)
        .filter("NOT passed")
        .join(sheets.unreadable, "file_id", "left")
    )
    reason_expr = "coalesce(reason, 'lacks ' || missing_labels) AS reason"
    rejected_files = change.append(
        invalid_files.join(new_files, "file_id").selectExpr(
            "file_id", "file_name", reason_expr
        ),
        REJECTED,
    )
    valid_count = stage_upsert(
        change, parse_valid_rows(filter_accepted_files(sheets.rows, file_entries), year)
    )
    insert_count = change.commit().count() - base_table.count()
    return FolderUpsertResult(
        new_files.count(),
        rejected_files.count(),
        valid_count - insert_count,
        insert_count,
    )


def with_file_names(expense: Table) -> DataFrame:
    """Return the table's rows with `applied_file_name`, the workbook that last set their measures, if any."""
    rows = with_lineage_columns(expense.read())
    if not expense.has(DELIVERIES):
        return rows.selectExpr(*EXPENSE_COLUMNS, "string(NULL) AS applied_file_name")
    file_names = expense.read(DELIVERIES).selectExpr(
        "file_id AS applied_file_id", "file_name AS applied_file_name"
    )
    return lookup_join(rows, file_names, ["applied_file_id"]).select(
        *EXPENSE_COLUMNS, "applied_file_name"
    )
