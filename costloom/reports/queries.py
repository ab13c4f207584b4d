"""Query entry points that run the management reports against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from costloom.layouts import PLAN_YEAR
from costloom.ledger.ledger_table import get_year_partitions
from costloom.plans.expense_table import month_partitions
from costloom.reports import allocation, budget, plan_views, spending, suppliers
from costloom.reports.directory import build_code_directory
from costloom.reports.from_sheets import run_comparison
from costloom.session import create_scratch_folder
from costloom.sources.csv_files import export_csv
from costloom.sources.store import Table, save_table
from costloom.sources.tables import read_table


def _read_plan(spark: SparkSession, folder: str, first_month: int = 1) -> DataFrame:
    return read_table(
        spark, folder, "expense", month_partitions(PLAN_YEAR, first_month)
    )


def _read_plan_and_ledger(
    spark: SparkSession, folder: str, first_month: int = 1
) -> tuple[DataFrame, DataFrame]:
    ledger = read_table(
        spark, folder, "ledger_lines", get_year_partitions(PLAN_YEAR, first_month)
    )
    return _read_plan(spark, folder, first_month), ledger


def budget_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Compare planned and actual spend for each month, cost centre and account in the plan year."""
    return budget.compare_plan_to_actuals(*_read_plan_and_ledger(spark, folder))


def budget_vs_actual_from_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the budget vs. actual comparison from raw plan sheets and ledger extracts, then read it back."""
    output_path = create_scratch_folder(spark, "comparison")
    run_comparison(spark, folder, output_path)
    return Table(spark, output_path).read()


def budget_burn_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each budget's monthly year-to-date plan and spend, remaining amount and first exhausted month."""
    return budget.burn_to_date(budget_vs_actual(spark, folder))


def budget_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate plan, spend and variance at every level of cost centre, account and half-year."""
    return budget.rollup(budget_vs_actual(spark, folder))


def year_end_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each budget's year-end spend, with September as the last closed month."""
    return budget.project_year_end(budget_vs_actual(spark, folder))


def top_overspends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most overspent accounts per cost centre and month, each with its top supplier."""
    return budget.largest_overspends(*_read_plan_and_ledger(spark, folder))


def reduction_target_attainment(
    spark: SparkSession, folder: str, first_month: int = 7
) -> DataFrame:
    """Report whether each cost centre met its reduction target, from `first_month` (July by default) onwards."""
    return budget.target_attainment(
        *_read_plan_and_ledger(spark, folder, first_month), first_month
    )


def activity_spend_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate actual spend to plan lines pro rata by planned amount, exact to the cent."""
    return allocation.allocate_spend_to_activities(
        *_read_plan_and_ledger(spark, folder)
    )


def service_cost_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cost centre's cost after reallocating service department costs, including reciprocal charges."""
    return allocation.reallocate_service_cost(read_table(spark, folder, "ledger_lines"))


def plan_rephase_to_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce each cost centre's plan by 10% and rephase it to match the prior year's seasonality."""
    prior_year_ledger = read_table(
        spark, folder, "ledger_lines", get_year_partitions(PLAN_YEAR - 1)
    )
    return allocation.rephase(_read_plan(spark, folder), prior_year_ledger)


def ratio_plan_vs_result(spark: SparkSession, folder: str) -> DataFrame:
    """Compare planned and achieved machining and assembly amounts per cost centre and month."""
    return plan_views.process_attainment(read_table(spark, folder, "expense"))


def expense_wide_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the plan to CSV in the planners' twelve-month wide format, then read it back."""
    report = plan_views.pivot_plan_by_month(_read_plan(spark, folder))
    return export_csv(report, f"{create_scratch_folder(spark, 'report')}/wide")


def account_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly trial balance for every cost centre and account."""
    return spending.trial_balance(read_table(spark, folder, "ledger_lines"))


def spend_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cost centre's monthly spend with a year-over-year comparison and trailing twelve-month total."""
    return spending.year_over_year(read_table(spark, folder, "ledger_lines"))


def cross_department_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's charges to other cost centres and its share of those centres' debits."""
    return spending.cross_charges(read_table(spark, folder, "ledger_lines"))


def amount_quantile_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of each account's debits, for setting approval limits."""
    return spending.debit_quantiles(read_table(spark, folder, "ledger_lines"))


def supplier_spend_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank suppliers by net spend and compute their cumulative share."""
    return suppliers.rank_suppliers_by_spend(read_table(spark, folder, "ledger_lines"))


def supplier_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group supplier codes linked by shared names and total the spend of each resolved supplier."""
    return suppliers.resolve_supplier_identities(
        read_table(spark, folder, "ledger_lines")
    )


def supplier_name_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of supplier names within a small edit distance, which are likely typos."""
    return suppliers.find_similar_names(read_table(spark, folder, "ledger_lines"))


def distinct_suppliers_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sketch per account and month, then use the sketches to estimate year-to-date distinct suppliers."""
    sketches = suppliers.build_supplier_sketches(
        read_table(spark, folder, "ledger_lines")
    )
    return suppliers.estimate_suppliers_to_date(
        save_table(sketches, create_scratch_folder(spark, "sketches"))
    )


def code_name_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Write the directory of cost centres, accounts and suppliers, with one preferred name per code."""
    return save_table(
        build_code_directory(*_read_plan_and_ledger(spark, folder)),
        create_scratch_folder(spark, "directory"),
    )
