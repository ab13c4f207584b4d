"""Budget vs. actual comparison computed directly from raw sheets, without loading any tables first."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import is_period, parse_month
from costloom.functions.sql import (
    project_with_generator,
    join_expressions,
    to_named_columns,
)
from costloom.layouts import BUDGET, PLAN_YEAR, ROW_ID
from costloom.ledger.extracts import (
    AMOUNT_COLUMNS,
    LINE_FINGERPRINT,
    clean_columns,
    extract_data_rows,
    is_rejected,
    get_rejected_rows,
)
from costloom.ledger.profiles import find_duplicate_files
from costloom.operators.joins import lookup_join
from costloom.plans.reshape import master_rows
from costloom.reports.budget import HAS_CODES, SPENDING_COLUMNS, compare_plan_to_actuals
from costloom.session import run_concurrently, materialize
from costloom.sources.store import REJECTS, Layout, Table
from costloom.sources.tables import read_table

BY_BUDGET_MONTH = Layout({"month": "string(budget_month)"}).gathered()


@dataclass(frozen=True)
class ComparisonResult:
    """Counts of the invalid rows excluded from the comparison."""

    rejected_ledger_rows: int
    plan_rows_without_month_or_code: int
    ledger_rows_without_month_or_code: int


def run_comparison(
    spark: SparkSession, source: str, target: str, year: int = PLAN_YEAR
) -> ComparisonResult:
    """Compare the plan sheets and ledger extracts in folder `source` and write to `target`, partitioned by month.

    Duplicate extract files are counted only once.
    """
    plan_rows = master_rows(read_table(spark, source, "plan_sheet")).selectExpr(
        f"{parse_month('month_label', year)} AS plan_month",
        "department_code AS cost_center_code",
        "account_code",
        "plan_amount",
        "1L AS row_count",
    )
    ledger_rows = extract_data_rows(read_table(spark, source, "ledger_sheet"))
    plan, (ledger, rejected) = run_concurrently(
        spark, lambda: materialize(plan_rows), lambda: _read_extracts(ledger_rows)
    )

    transaction = Table(spark, target).begin()
    _, *excluded_counts = run_concurrently(
        spark,
        lambda: transaction.replace(
            compare_plan_to_actuals(plan, ledger, year), by=BY_BUDGET_MONTH
        ),
        lambda: transaction.replace(rejected, REJECTS).count(),
        lambda: _count_rows_without_month(plan, "plan_month IS NOT NULL"),
        lambda: _count_rows_without_month(ledger, is_period("period_sort")),
    )
    transaction.commit()
    return ComparisonResult(*excluded_counts)


def _read_extracts(ledger_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return accepted totals by period and budget (excluding duplicate files) and all rejected rows, in one scan."""
    projected = materialize(
        ledger_rows.selectExpr("*", project_with_generator({"rejected": is_rejected()}))
        .selectExpr("*", project_with_generator(LINE_FINGERPRINT))
        .selectExpr(
            *ROW_ID,
            *LINE_FINGERPRINT,
            "period_label",
            *BUDGET,
            *AMOUNT_COLUMNS,
            "rejected",
            f"if(rejected, struct({join_expressions(ledger_rows.columns)}), NULL) AS whole_row",
        )
    )
    duplicate_files = materialize(
        find_duplicate_files(projected).filter("is_resent").select("file_id")
    )
    accepted = lookup_join(
        projected.filter("NOT rejected"), duplicate_files, ["file_id"], "left_anti"
    )
    rejected = projected.filter("rejected").selectExpr("inline(array(whole_row))")
    aggs = to_named_columns(
        **{column: f"sum({column})" for column in AMOUNT_COLUMNS}, row_count="count(*)"
    )
    spending = (
        clean_columns(accepted, *SPENDING_COLUMNS)
        .groupBy("period_sort", *BUDGET)
        .agg(*aggs)
    )
    return materialize(spending), get_rejected_rows(rejected)


def _count_rows_without_month(df: DataFrame, has_month: str) -> int:
    invalid_rows = df.filter(f"({has_month} AND {HAS_CODES}) IS NOT TRUE")
    return invalid_rows.selectExpr("coalesce(sum(row_count), 0)").collect()[0][0]
