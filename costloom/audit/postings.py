"""Audit checks that flag individual postings and invoices for review."""

from decimal import Decimal

from pyspark.sql import DataFrame

from costloom.functions.money import AMOUNT_TYPE, as_total, ratio, total, integer_divide
from costloom.functions.sql import all_not_null, to_named_columns
from costloom.layouts import BUDGET, CREDIT, DEBIT, LEDGER_COLUMNS, ROW_ID
from costloom.operators.joins import lookup_join, find_pairs_within_distance
from costloom.operators.ordered import lower_median, running_sum, split_window
from costloom.operators.repeat import repeat_rows
from costloom.session import checkpoint, materialize


def find_duplicate_invoices(
    ledger_df: DataFrame, max_days_apart: int = 14
) -> DataFrame:
    """Find invoice pairs with the same supplier and total within `max_days_apart` days, after deduplicating lines."""
    invoices_df = checkpoint(
        ledger_df.filter(
            f"{DEBIT} > 0 AND posting_date IS NOT NULL AND supplier_code <> '' AND invoice_no <> ''"
        )
        .dropDuplicates(list(LEDGER_COLUMNS))
        .groupBy("supplier_code", "invoice_no")
        .agg(
            *to_named_columns(
                invoice_total=total(DEBIT),
                day="unix_date(CAST(min(posting_date) AS date))",
            )
        )
    )
    pairs_df = find_pairs_within_distance(
        invoices_df,
        ["supplier_code", "invoice_total"],
        "invoice_no",
        "day",
        max_days_apart,
    )
    return pairs_df.selectExpr(
        "supplier_code",
        "item_a AS invoice_a",
        "item_b AS invoice_b",
        "invoice_total",
        "distance AS days_apart",
    )


def match_reversals(ledger_df: DataFrame) -> DataFrame:
    """Match each credit to the debit it reverses, keeping unmatched credits.

    Within an invoice, cost centre, account and amount, the k-th credit by date reverses the k-th debit.
    """
    match_keys = ("invoice_no", *BUDGET, "amount")
    valid_df = ledger_df.filter(all_not_null(("invoice_no", *BUDGET, "posting_date")))

    def select_entries(amount_col: str) -> DataFrame:
        columns = (
            "invoice_no",
            *BUDGET,
            f"{amount_col} AS amount",
            f"{amount_col == CREDIT} AS is_credit",
            "posting_date",
        )
        return valid_df.filter(f"{amount_col} > 0").selectExpr(*columns)

    # Credits are rare, so semi-joining debits on the credit keys greatly reduces the data to sort.
    credit_keys_df = materialize(select_entries(CREDIT).select(*match_keys).distinct())
    entry_counts_df = (
        lookup_join(select_entries(DEBIT), credit_keys_df, match_keys, "left_semi")
        .unionByName(select_entries(CREDIT))
        .groupBy(*match_keys, "is_credit", "posting_date")
        .agg(*to_named_columns(entries="count(*)"))
    )
    running_counts_df = split_window(
        entry_counts_df,
        [*match_keys, "is_credit"],
        ["posting_date"],
        reached=running_sum("entries"),
    )
    return (
        repeat_rows(running_counts_df, "entries")
        .groupBy(*match_keys, *to_named_columns(match_no="reached - entries + copy_no"))
        .agg(
            *to_named_columns(
                credit_date="max(posting_date) FILTER (WHERE is_credit)",
                debit_date="max(posting_date) FILTER (WHERE NOT is_credit)",
            )
        )
        .filter("credit_date IS NOT NULL")
        .selectExpr(
            "*",
            "datediff(CAST(credit_date AS date), CAST(debit_date AS date)) AS days_open",
        )
    )


def find_debit_outliers(ledger_df: DataFrame, mad_threshold: int = 20) -> DataFrame:
    """Find debits more than `mad_threshold` median absolute deviations (MAD) above their account's exact median."""
    account_keys = ["account_code"]
    debits_df = ledger_df.filter(f"{DEBIT} > 0 AND account_code IS NOT NULL").select(
        "account_code", "cost_center_code", "invoice_no", "posting_date", DEBIT
    )
    medians_df = materialize(
        lower_median(debits_df, account_keys, DEBIT).withColumnRenamed(
            "median", "median_debit"
        )
    )
    deviation = f"({DEBIT} - median_debit)"
    mad_df = lower_median(
        lookup_join(debits_df, medians_df, account_keys, "inner"),
        [*account_keys, "median_debit"],
        f"CAST(abs{deviation} AS {AMOUNT_TYPE})",
    )
    account_stats_df = materialize(
        mad_df.filter("median > 0").withColumnRenamed("median", "median_deviation")
    )
    return (
        lookup_join(debits_df, account_stats_df, account_keys, "inner")
        .filter(f"{deviation} > {mad_threshold:d} * median_deviation")
        .selectExpr("*", f"{ratio(deviation, 'median_deviation')} AS score")
    )


def monetary_unit_sample(
    lines_df: DataFrame,
    start: Decimal = Decimal(250_000),
    interval: Decimal = Decimal(500_000),
) -> DataFrame:
    """Select lines where the cumulative debit, in file and row order, reaches `start` and each `interval` after it."""
    if any(amount <= 0 or amount * 100 % 1 for amount in (start, interval)):
        raise ValueError("start and interval must be positive amounts in whole cents")

    def count_sample_points(amount: str) -> str:
        full_intervals = integer_divide(
            f"({amount} - {start:f}) * 100", f"{interval * 100:f}"
        )
        return f"if({amount} < {start:f}, 0L, 1 + {full_intervals})"

    debits_df = checkpoint(lines_df.select(*ROW_ID, "invoice_no", DEBIT)).filter(
        f"{DEBIT} > 0"
    )
    return (
        split_window(debits_df, [], ROW_ID, reached=running_sum(DEBIT))
        .selectExpr(
            *debits_df.columns,
            f"{as_total('reached')} AS cumulative_debit",
            f"{count_sample_points('reached')} - {count_sample_points(f'reached - {DEBIT}')} AS hits",
        )
        .filter("hits > 0")
    )
