"""Predefined queries that run the plan jobs against a data folder.

Jobs that modify a table work on a scratch copy of it, so running a query never modifies the folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import parse_month
from costloom.functions.money import to_cents, total
from costloom.functions.numbers import parse_integer, parse_number
from costloom.functions.sql import to_named_columns
from costloom.layouts import (
    EXPENSE_COLUMNS,
    PLAN_FIELDS,
    PLAN_SHEET_NAME,
    PLAN_WIDTH,
    PLAN_YEAR,
    get_schema_ddl,
)
from costloom.plans import checks, upsert_audit
from costloom.plans.cycle import run_cycle
from costloom.plans.expense_table import BY_PLAN_MONTH, republish_month
from costloom.plans.export import build_month_workbooks
from costloom.plans.reshape import (
    BY_MONTH_LABEL,
    master_rows,
    month_rows,
    unpivot_with_source_measures,
    run_reshape,
)
from costloom.plans.upsert import (
    filter_accepted_files,
    run_resumable_upsert,
    run_upsert,
    staged_upserts,
    parse_valid_rows,
    with_lineage_columns,
)
from costloom.session import create_scratch_folder
from costloom.sources.sheets import header_labels, map_columns_by_label
from costloom.sources.store import Table, save_table
from costloom.sources.tables import read_table, create_working_copy
from costloom.sources.workbooks import (
    WorkbookSheets,
    save_workbooks,
    read_workbook_files,
)


def _read_accepted_month_rows(spark: SparkSession, folder: str) -> DataFrame:
    return filter_accepted_files(
        read_table(spark, folder, "month_sheet"),
        read_table(spark, folder, "source_files"),
    )


def plan_reshape(spark: SparkSession, folder: str) -> DataFrame:
    """Write the master plan and one partition per month label; return the month rows with derived measures."""
    scratch_folder = create_scratch_folder(spark, "reshape")
    run_reshape(spark, folder, f"{scratch_folder}/master", f"{scratch_folder}/months")
    return Table(spark, f"{scratch_folder}/months").read()


def plan_workbook_reshape(spark: SparkSession, folder: str) -> DataFrame:
    """Reshape XLSX workbooks directly into month partitions and return the stored rows."""
    sheets = WorkbookSheets.read(
        read_table(spark, folder, "plan_workbooks"), PLAN_SHEET_NAME, dates=True
    )
    return save_table(
        month_rows(master_rows(sheets.grid(PLAN_WIDTH))),
        create_scratch_folder(spark, "months"),
        BY_MONTH_LABEL,
    )


def plan_month_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Export the month workbooks for planners, read them back, and return the row count and total per label."""
    target = create_scratch_folder(spark, "workbooks")
    save_workbooks(
        build_month_workbooks(
            month_rows(master_rows(read_table(spark, folder, "plan_sheet")))
        ),
        target,
    )
    exported_files = read_workbook_files(
        spark, target, file_id="xxhash64(_metadata.file_name)"
    )
    grid = WorkbookSheets.read(exported_files).grid(len(PLAN_FIELDS))
    aggregates = to_named_columns(
        row_count="count(*)", plan_total=total(to_cents(parse_number("plan_amount")))
    )
    return (
        map_columns_by_label(grid, header_labels(grid, header_row=1))
        .groupBy("month_label")
        .agg(*aggregates)
    )


def plan_master_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the master plan, twelve rows per plan line with null measures, and return the stored rows."""
    return save_table(
        master_rows(read_table(spark, folder, "plan_sheet")),
        create_scratch_folder(spark, "master"),
    )


def plan_reshape_keep_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Write long-format rows that preserve the source measures and unparsed amounts, and return the stored rows."""
    return save_table(
        unpivot_with_source_measures(read_table(spark, folder, "plan_sheet")),
        create_scratch_folder(spark, "long"),
    )


def plan_item_number_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw item number with its parsed integer and row count."""
    raw_item_numbers = read_table(spark, folder, "plan_long").selectExpr(
        "item_no AS raw_text"
    )
    return raw_item_numbers.groupBy("raw_text").agg(
        *to_named_columns(item_no=parse_integer("raw_text"), row_count="count(*)")
    )


def plan_month_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month label in the long and month files with its parsed date and row count."""
    rows = read_table(spark, folder, "plan_long").unionByName(
        read_table(spark, folder, "month_sheet")
    )
    return rows.groupBy("month_label").agg(
        *to_named_columns(plan_month=parse_month("month_label"), row_count="count(*)")
    )


def plan_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month label in the plan sheets with its parsed date and control total."""
    return checks.month_totals(read_table(spark, folder, "plan_sheet"))


def plan_subtotal_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find plan lines whose half-year subtotal does not match the sum of their monthly amounts."""
    return checks.find_stale_subtotals(read_table(spark, folder, "plan_sheet"))


def column_mapping_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report which columns of each long file map to the current and legacy expense schemas."""
    return checks.check_column_mapping(
        read_table(spark, folder, "source_files"),
        read_table(spark, folder, "target_columns"),
    )


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each month file has the three key columns and five measures required for an upsert."""
    return checks.check_required_columns(read_table(spark, folder, "source_files"))


def expense_month_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expense table after upserting the measures from the month files."""
    target = create_working_copy(spark, folder, "expense")
    run_upsert(spark, folder, target)
    return Table(spark, target).read().selectExpr(*EXPENSE_COLUMNS)


def expense_upsert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the updates, inserts and dropped rows for each month file."""
    month_sheet = read_table(spark, folder, "month_sheet")
    expense = read_table(spark, folder, "expense")
    return upsert_audit.count_outcomes_per_file(
        month_sheet, parse_valid_rows(_read_accepted_month_rows(spark, folder)), expense
    )


def expense_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the audit trail of an upsert: every changed measure with its old value, new value and source."""
    change_log = upsert_audit.build_change_log(
        parse_valid_rows(_read_accepted_month_rows(spark, folder)),
        read_table(spark, folder, "expense"),
    )
    return save_table(change_log, create_scratch_folder(spark, "changes"))


def measure_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each key's measures with its validity period."""
    valid_rows = parse_valid_rows(_read_accepted_month_rows(spark, folder))
    history = upsert_audit.build_version_history(
        valid_rows, read_table(spark, folder, "source_files")
    )
    return save_table(history, create_scratch_folder(spark, "history"))


def upsert_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find upsert keys that overwrite multiple plan rows, merge distinct codes, or miss rows due to truncation."""
    return upsert_audit.find_key_conflicts(
        _read_accepted_month_rows(spark, folder), read_table(spark, folder, "expense")
    )


def plan_month_republish(
    spark: SparkSession, folder: str, month: date = date(PLAN_YEAR, 7, 1)
) -> DataFrame:
    """Return the expense table, partitioned by month, after recomputing one month's measures."""
    target = create_scratch_folder(spark, "expense")
    save_table(read_table(spark, folder, "expense"), target, BY_PLAN_MONTH)
    republish_month(spark, target, month)
    return Table(spark, target).read()


def budget_cycle_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build the expense table from the plan sheets alone by running reshape, full refresh and month upsert."""
    scratch_folder = create_scratch_folder(spark, "cycle")
    run_cycle(spark, folder, scratch_folder, f"{scratch_folder}/expense")
    expense = Table(spark, f"{scratch_folder}/expense")
    if not expense.has():
        return spark.createDataFrame([], get_schema_ddl("expense"))
    return expense.read().selectExpr(*EXPENSE_COLUMNS)
