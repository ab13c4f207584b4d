"""Tests that compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

from costloom.layouts import DEBIT
from costloom.ledger.expected_sql import EXACT_DISTINCT_COUNTS
from costloom.ledger.profiles import estimate_distinct_counts
from costloom.ledger.queries import ledger_distinct_estimates
from costloom.reports.expected_sql import EXACT_SUPPLIERS_TO_DATE
from costloom.reports.queries import (
    amount_quantile_estimates,
    distinct_suppliers_to_date,
)
from costloom.reports.spending import debit_quantiles
from tests.builders import read_rows
from tests.comparison import connect, collect_rows


def assert_close_counts(
    estimated_rows: list[tuple], exact_rows: list[tuple], exact_columns: int
) -> None:
    exact_counts = {row[:exact_columns]: row[exact_columns:] for row in exact_rows}
    assert len(estimated_rows) == len(exact_counts)
    for row in estimated_rows:
        for estimate, count in zip(
            row[exact_columns:], exact_counts[row[:exact_columns]], strict=True
        ):
            assert abs(estimate - count) <= 0.05 * count


def test_distinct_counts_per_period(spark, odd_folder):
    exact_rows = connect(odd_folder).sql(EXACT_DISTINCT_COUNTS).fetchall()
    assert_close_counts(
        collect_rows(ledger_distinct_estimates(spark, odd_folder)),
        exact_rows,
        exact_columns=2,
    )


def test_large_distinct_counts(spark):
    lines_df = spark.range(300_000).selectExpr(
        "'Apr-25' AS period_label",
        "string(id) AS invoice_no",
        "'' AS supplier_code",
        "string(NULL) AS cost_center_code",
    )
    assert_close_counts(
        collect_rows(estimate_distinct_counts(lines_df)),
        [("Apr-25", 300_000, 300_000, 1, 0)],
        exact_columns=2,
    )


def test_distinct_suppliers_to_date(spark, odd_folder):
    exact_rows = connect(odd_folder).sql(EXACT_SUPPLIERS_TO_DATE).fetchall()
    assert_close_counts(
        collect_rows(distinct_suppliers_to_date(spark, odd_folder)),
        exact_rows,
        exact_columns=3,
    )


def assert_close_quantiles(row: tuple, debits: list[Decimal]) -> None:
    debits = sorted(debits)
    assert row[1:3] == (len(debits), debits[-1])
    for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
        lower_rank = bisect_left(debits, estimate)
        upper_rank = bisect_right(debits, estimate)
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(debits) - 0.005
            <= quantile
            <= upper_rank / len(debits) + 0.005
        )


def test_quantiles_are_input_debits_within_rank_tolerance(spark, odd_folder):
    debits_by_account = {}
    for line in read_rows(odd_folder, "ledger_lines"):
        if (line[DEBIT] or 0) > 0:
            debits_by_account.setdefault(line["account_code"], []).append(line[DEBIT])
    rows = collect_rows(amount_quantile_estimates(spark, odd_folder))
    assert len(rows) == len(debits_by_account)
    for row in rows:
        assert_close_quantiles(row, debits_by_account[row[0]])


def test_quantiles_of_many_debits_exceeding_double_precision(spark):
    debit_expr = f"CAST({10**15} + id * 0.03 AS decimal(18,2)) AS {DEBIT}"
    lines_df = spark.range(200_000).selectExpr("'A' AS account_code", debit_expr)
    (row,) = collect_rows(debit_quantiles(lines_df))
    assert_close_quantiles(
        row, [10**15 + step * Decimal("0.03") for step in range(200_000)]
    )
