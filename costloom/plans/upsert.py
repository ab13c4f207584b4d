"""Upsert the five measures from month files, keyed by month, cost centre and account.

Lineage columns record the source file and row that last set each stored row's measures. The plain upsert
overwrites measures unconditionally. The resumable and streaming upserts apply a source row only if it is at
least as recent as the recorded one, so replayed or out-of-order files cannot undo a correction.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import parse_month
from costloom.functions.numbers import is_finite, parse_number
from costloom.functions.sql import (
    to_select_exprs,
    all_not_null,
    any_of,
    project_with_generator,
    join_expressions,
    to_named_columns,
)
from costloom.functions.text import clean_text
from costloom.layouts import EXPENSE_COLUMNS, MEASURES, PLAN_KEY, PLAN_YEAR, ROW_ID
from costloom.operators.joins import lookup_join
from costloom.plans.checks import check_required_columns
from costloom.plans.expense_table import BY_PLAN_MONTH
from costloom.session import checkpoint
from costloom.sources.deliveries import commit_all, staged_deliveries
from costloom.sources.store import Change, Table
from costloom.sources.tables import read_table

logger = logging.getLogger(__name__)

KEY_CODE_LENGTH = 20
LINEAGE_COLUMNS = ("applied_file_id", "applied_row_no")


def _accepted_file_ids(source_files: DataFrame) -> DataFrame:
    return check_required_columns(source_files).filter("passed").select("file_id")


def filter_accepted_files(month_sheet: DataFrame, source_files: DataFrame) -> DataFrame:
    """Keep only the rows from month files that have all required columns."""
    return lookup_join(
        month_sheet, _accepted_file_ids(source_files), ["file_id"], "left_semi"
    )


def parse_valid_rows(
    rows: DataFrame, year: int = PLAN_YEAR, **extra_exprs: str
) -> DataFrame:
    """Return the row ID, parsed key and measures of rows with a complete key and no infinite measure.

    `extra_exprs` adds columns computed from the raw cells.
    """
    key_exprs = {
        "plan_month": parse_month("month_label", year),
        "cost_center_code": clean_text("department_code", KEY_CODE_LENGTH),
        "account_code": clean_text("account_code", KEY_CODE_LENGTH),
    }
    measure_exprs = {name: parse_number(name) for name in MEASURES}
    has_infinite_measure = any_of(f"NOT {is_finite(name)}" for name in MEASURES)
    parsed_rows = rows.selectExpr(
        *ROW_ID, project_with_generator(key_exprs | measure_exprs | extra_exprs)
    )
    return parsed_rows.filter(
        f"{all_not_null(PLAN_KEY)} AND NOT {has_infinite_measure}"
    )


def get_latest_per_key(
    valid_rows: DataFrame, order_by: Sequence[str] = ROW_ID
) -> DataFrame:
    """Deduplicate by key, returning a `source_rows` count and a `winner` struct of the latest row's `order_by` and measures."""
    latest_expr = f"max(struct({join_expressions([*order_by, *MEASURES])}))"
    return valid_rows.groupBy(*PLAN_KEY).agg(
        *to_named_columns(winner=latest_expr, source_rows="count(*)")
    )


def with_lineage_columns(expense: DataFrame) -> DataFrame:
    """Add any missing `LINEAGE_COLUMNS` to `expense`. They are null until an upsert sets them."""
    return expense.selectExpr(
        "*",
        *(
            f"bigint(NULL) AS {name}"
            for name in LINEAGE_COLUMNS
            if name not in expense.columns
        ),
    )


def merge_measures(
    expense: DataFrame, latest_rows: DataFrame, keep_newer: bool = False
) -> DataFrame:
    """Merge `latest_rows` into `expense` and return the result with `LINEAGE_COLUMNS`.

    A source row overwrites all five measures, even with nulls, in every row matching its key. With `keep_newer`,
    rows already set by a later source row are left unchanged. Each unmatched key is inserted once.
    """
    update_exprs = {name: f"winner.{name}" for name in MEASURES} | {
        f"applied_{name}": f"winner.{name}" for name in ROW_ID
    }
    update_condition = "winner IS NOT NULL"
    if keep_newer:
        update_condition += """ AND (applied_file_id IS NULL OR winner.file_id > applied_file_id
            OR (winner.file_id = applied_file_id AND winner.row_no >= applied_row_no))"""
    passthrough_columns = [name for name in EXPENSE_COLUMNS if name not in update_exprs]
    updated_rows = (
        lookup_join(with_lineage_columns(expense), latest_rows, PLAN_KEY)
        .selectExpr("*", f"{update_condition} AS applies")
        .selectExpr(
            *passthrough_columns,
            *(
                f"if(applies, {expr}, {name}) AS {name}"
                for name, expr in update_exprs.items()
            ),
        )
    )
    inserted_rows = latest_rows.join(
        expense.select(*PLAN_KEY).distinct(), list(PLAN_KEY), "left_anti"
    )
    return updated_rows.unionByName(
        inserted_rows.selectExpr(*PLAN_KEY, *to_select_exprs(update_exprs)),
        allowMissingColumns=True,
    )


def stage_upsert(
    change: Change,
    valid_rows: DataFrame,
    order_by: Sequence[str] = ROW_ID,
    keep_newer: bool = False,
) -> int:
    """Stage a rewrite of only the month partitions affected by `valid_rows`, and return the number of valid rows."""
    latest_rows = checkpoint(get_latest_per_key(valid_rows, order_by))
    # All labels are parsed as months of one year, so this collects at most twelve rows.
    rows_per_month = dict(
        latest_rows.groupBy("plan_month").sum("source_rows").collect()
    )
    if rows_per_month:
        partitions = [month.isoformat() for month in rows_per_month]
        merged_rows = merge_measures(
            change.base.read(partitions=partitions), latest_rows, keep_newer
        )
        change.replace(merged_rows, by=BY_PLAN_MONTH, partitions=partitions)
    return sum(rows_per_month.values())


@dataclass(frozen=True)
class UpsertResult:
    """The outcome of an upsert, counted as if the source rows were applied one at a time.

    `refused_files` maps each combination of missing header labels to the number of files rejected for it.
    """

    update_count: int
    insert_count: int
    refused_files: dict[str, int]

    @property
    def succeeded(self) -> bool:
        """Whether at least one source row was valid."""
        return self.update_count + self.insert_count > 0


def report_rejected_files(source_files: DataFrame) -> dict[str, int]:
    """Log and return the number of rejected month files per combination of missing required labels."""
    # Safe to collect: eight labels can be missing in at most 255 combinations.
    rejected_counts = dict(
        check_required_columns(source_files)
        .filter("NOT passed")
        .groupBy("missing_labels")
        .count()
        .collect()
    )
    for missing_labels, file_count in rejected_counts.items():
        logger.warning(
            "refusing %d month file(s) that lack %s", file_count, missing_labels
        )
    return rejected_counts


def run_upsert(
    spark: SparkSession, source: str, target: str, year: int = PLAN_YEAR
) -> UpsertResult:
    """Upsert the month files in folder `source` into the expense table at `target` in a single commit."""
    month_sheet = read_table(spark, source, "month_sheet")
    source_files = read_table(spark, source, "source_files")
    rejected_counts = report_rejected_files(source_files)
    base_table = Table(spark, target)
    change = base_table.begin()
    valid_count = stage_upsert(
        change, parse_valid_rows(filter_accepted_files(month_sheet, source_files), year)
    )
    insert_count = change.commit().count() - base_table.count() if valid_count else 0
    return UpsertResult(valid_count - insert_count, insert_count, rejected_counts)


def staged_upserts(
    month_sheet: DataFrame,
    source_files: DataFrame,
    target: str,
    commits: int,
    year: int = PLAN_YEAR,
) -> Iterator[Change]:
    """Return an iterator over the staged, uncommitted changes of `run_resumable_upsert`."""

    def stage_batch(change: Change, rows: DataFrame) -> None:
        stage_upsert(change, parse_valid_rows(rows, year), keep_newer=True)

    return staged_deliveries(
        month_sheet, target, stage_batch, commits, _accepted_file_ids(source_files)
    )


def run_resumable_upsert(
    spark: SparkSession,
    source: str,
    target: str,
    commits: int = 4,
    year: int = PLAN_YEAR,
) -> int:
    """Upsert unprocessed month files into `target` in up to `commits` commits, and return the number of commits."""
    month_sheet = read_table(spark, source, "month_sheet")
    source_files = read_table(spark, source, "source_files")
    return commit_all(staged_upserts(month_sheet, source_files, target, commits, year))
