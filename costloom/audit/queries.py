"""Predefined audit queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from costloom.audit import period_end, postings
from costloom.layouts import DEBIT
from costloom.ledger.extracts import get_accepted_lines, extract_data_rows
from costloom.sources.tables import read_table


def ledger_actuals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoices that differ between the typed reporting table and the ledger."""
    return period_end.reconcile(
        read_table(spark, folder, "ledger_lines"), read_table(spark, folder, "actuals")
    )


def ledger_cutoff_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for postings whose booked month differs from their posting month."""
    return period_end.find_cutoff_errors(read_table(spark, folder, "ledger_lines"))


def missing_recurring_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Return missing recurring monthly charges and the amount to accrue for each."""
    return period_end.find_missing_charges(read_table(spark, folder, "ledger_lines"))


def duplicate_invoice_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return potential duplicate invoices: same supplier and total, close dates, different invoice numbers."""
    return postings.find_duplicate_invoices(read_table(spark, folder, "ledger_lines"))


def reversal_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match credits one-to-one to the debits they reverse, keeping unmatched credits."""
    return postings.match_reversals(read_table(spark, folder, "ledger_lines"))


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return outlier debits that are far above their account's median."""
    return postings.find_debit_outliers(read_table(spark, folder, "ledger_lines"))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic monetary unit sample of extract lines, weighted by debit amount."""
    data_rows_df = extract_data_rows(read_table(spark, folder, "ledger_sheet"))
    return postings.monetary_unit_sample(
        get_accepted_lines(data_rows_df, columns=["invoice_no", DEBIT])
    )
