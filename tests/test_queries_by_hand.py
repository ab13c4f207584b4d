"""Test built-in queries on small synthetic inputs, with expected results calculated by hand from their rules."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from costloom.catalog import discover_queries
from costloom.layouts import DEBIT, LEDGER_CELLS
from tests.builders import (
    source_file_row,
    expense_target_columns,
    expense_row,
    extract_row,
    ledger_line,
    long_row,
    wide_sheet,
    write_tables,
)
from tests.comparison import collect_rows

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in range(1, 5))


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and collect the selected columns (default: all), sorting rows nulls first."""

    def run_query(
        name: str, *columns: str, where: str = "true", **tables
    ) -> list[tuple]:
        result_df = discover_queries()[name](
            spark, write_tables(tmp_path, **tables)
        ).filter(where)
        rows = collect_rows(result_df.selectExpr(*columns or "*"))
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query


def test_reshape_reads_measures_as_strings_from_leftmost_exact_header_match(run):
    header, data_row = wide_sheet(1, [" 1,000"])
    header |= {"c25": "RATIO_PLAN_ASSY", "c26": "ratio_plan_MC", "c27": "ratio_plan_MC"}
    data_row |= {"c25": "1", "c26": "02", "c27": "3"}
    columns = (
        "file_id",
        "month_label",
        "plan_amount",
        "ratio_plan_mc",
        "ratio_plan_assy",
    )
    sheet = [header, data_row, data_row | {"file_id": 2}]
    assert run(
        "plan_reshape_keep_measures", *columns, where="cell_no = 18", plan_sheet=sheet
    ) == [
        (1, "Jul", " 1,000", "02", None),
        (2, None, " 1,000", None, None),
    ]


def test_column_is_mapped_if_present_in_both_source_and_target(run):
    assert run(
        "column_mapping_report",
        "* EXCEPT (file_id, header_label)",
        where="header_label IN ('Plan', 'ratio_plan_MC')",
        source_files=[
            source_file_row(1, "long", ["PLAN", "ratio_plan_MC", "ratio_plan_MC"]),
            source_file_row(2, "month"),
        ],
        target_columns=[
            *expense_target_columns(),
            {"target_table": "expense_legacy", "target_column": "plan_amount"},
        ],
    ) == [
        ("expense", "plan_amount", None, True, False, True),
        ("expense", "ratio_plan_mc", 2, True, True, True),
        ("expense_legacy", "plan_amount", None, True, False, False),
        ("expense_legacy", "ratio_plan_mc", 2, False, False, False),
    ]


def test_source_profile_estimates_from_last_row_number_and_counts_data_rows(run):
    sheet = [
        extract_row(1, 12),
        extract_row(1, 13, period_label=""),
        extract_row(1, 14, period_label=None),
    ]
    sheet += [{"file_id": 1, "row_no": 2513, "c0": "footer"}, extract_row(2, 3)]
    assert run("ledger_source_profile", ledger_sheet=sheet) == [
        (1, 2513, 2500, 1, 2, 5.0, 250, 1),
        (2, 3, -10, 0, 0, -0.02, 100, 0),
    ]


def test_month_totals_group_by_raw_label_and_round_each_amount(run):
    sheet = wide_sheet(1, ["0.005", "inf"], ["Apr", "Apr", "?", ""]) + wide_sheet(
        2, ["1"], ["Apr", "APR"]
    )
    assert run("plan_month_totals", plan_sheet=sheet + wide_sheet(3, [], ["May"])) == [
        ("?", None, 1, 2, Decimal("0.01")),
        ("APR", APR, 1, 1, 1),
        ("Apr", APR, 2, 5, Decimal("1.02")),
    ]


def test_only_first_row_of_new_key_counts_as_insert(run):
    sheet = [
        long_row(1, 2),
        long_row(1, 3, account_code="new"),
        long_row(1, 4, month_label="13"),
    ]
    sheet += [long_row(2, 2, account_code="new"), long_row(3, 2)]
    files = [
        source_file_row(1, "month"),
        source_file_row(2, "month"),
        source_file_row(3, "month", ["Month"]),
    ]
    counts = run(
        "expense_upsert_counts",
        month_sheet=sheet,
        source_files=files,
        expense=[expense_row()] * 2,
    )
    assert counts == [(1, 3, 1, 1, 1), (2, 1, 0, 1, 0), (3, 1, 1, 0, 0)]


def test_audit_trail_lists_only_values_changed_by_latest_row(run):
    sheet = [long_row(1, 2, ratio_plan_mc="9"), long_row(1, 3, ratio_plan_mc="2")]
    assert run(
        "expense_upsert_changes",
        month_sheet=[*sheet, long_row(1, 4, month_label="Feb", ratio_plan_mc="3")],
        source_files=[source_file_row(1, "month")],
        expense=[expense_row(ratio_plan_mc=value) for value in (1.0, 1.0, 2.0)],
    ) == [
        (JAN, "D1", "A1", "ratio_plan_mc", "update", 1.0, 2.0, 2, 1, 3),
        (FEB, "D1", "A1", "ratio_plan_mc", "insert", None, 3.0, 1, 1, 4),
    ]


def test_new_version_starts_when_file_changes_or_reverts_measure(run):
    sheet = [
        long_row(n, 3, ratio_plan_mc=value)
        for n, value in enumerate(["0", "-0", "5", "0"], 1)
    ]
    assert run(
        "measure_version_history",
        *("version_no", "file_id", "day(valid_from)", "day(valid_to)", "ratio_plan_mc"),
        month_sheet=[*sheet, long_row(2, 2, ratio_plan_mc="7")],
        source_files=[
            source_file_row(n, "month") | {"received_at": datetime(2025, 5, 10 + n)}
            for n in range(1, 5)
        ],
    ) == [(1, 1, 11, 13, 0.0), (2, 3, 13, 14, 5.0), (3, 4, 14, None, 0.0)]


def test_key_audit_detects_multiple_matches_and_truncation_collisions(run):
    truncated_code = "9" * 20
    assert run(
        "upsert_key_audit",
        month_sheet=[
            long_row(1, n, account_code=code)
            for n, code in enumerate(
                ["A1", "A2", truncated_code + "1", truncated_code + "2"]
            )
        ],
        source_files=[source_file_row(1, "month")],
        expense=[
            expense_row(account_code=code)
            for code in ("A1", "A1", "A2", truncated_code + "1")
        ],
    ) == [(JAN, "D1", truncated_code, 2, 2, 0, 1), (JAN, "D1", "A1", 1, 1, 2, 0)]


def test_subtotal_is_compared_with_sum_of_parseable_month_amounts(run):
    data_row = {
        "file_id": 1,
        "row_no": 4,
        "c11": "1,000",
        "c12": "2.005",
        "c17": "1002",
        "c18": "1",
        "c24": "n/a",
    }
    mismatches = run(
        "plan_subtotal_check",
        plan_sheet=[data_row, data_row | {"row_no": 5, "c17": "2.01"}],
    )
    assert mismatches == [(1, 4, 1, 1002, Decimal("2.01"), Decimal("999.99"), 1)]


def test_later_credit_does_not_reset_budget_exhaustion_month(run):
    ledger = [ledger_line("202502", 250), ledger_line("202503", None, 100)]
    assert run(
        "budget_burn_to_date",
        "* EXCEPT (cost_center_code, account_code)",
        where="month(budget_month) <= 3",
        expense=[expense_row(1), expense_row(12)],
        ledger_lines=ledger,
    ) == [(JAN, 100, 0, 200, FEB), (FEB, 100, 250, -50, FEB), (MAR, 100, 150, 50, FEB)]


def test_rollup_computes_half_year_and_annual_totals(run):
    assert run(
        "budget_rollup",
        "* EXCEPT (cost_center_code, account_code)",
        where="cost_center_code IS NULL AND account_code IS NULL",
        expense=[expense_row(6), expense_row(7)],
        ledger_lines=[
            ledger_line("202506", 120),
            ledger_line("202507", 30, account_code="A2"),
        ],
    ) == [
        (None, 200, 150, -50, 30, 1),
        (1, 100, 120, 20, 0, 1),
        (2, 100, 30, -70, 30, 0),
    ]


def test_budget_vs_actual_from_sheets_sums_plans_and_deduplicates_resent_extracts(run):
    budget_key = {"cost_center_code": " D1", "account_code": "A1"}
    debits = {13: "15", 14: "15", 15: "inf"}
    assert run(
        "budget_vs_actual_from_sheets",
        plan_sheet=wide_sheet(1, ["10"], ["Apr", "?"])
        + wide_sheet(2, ["10"], ["4", "Jan"]),
        ledger_sheet=[
            extract_row(n, row_no, debit, **budget_key)
            for n in (3, 4)
            for row_no, debit in debits.items()
        ],
    ) == [
        (JAN, "D1", "A1", 10, 0, -10, "unspent"),
        (APR, "D1", "A1", 20, 30, 10, "over"),
    ]


def test_top_overspends_break_ties_by_code(run):
    lines = [
        ("A1", 75, "S2"),
        ("A1", 75, "S1"),
        ("A2", 60, None),
        ("A4", 5, "S3"),
        ("A3", 5, "S3"),
    ]
    ledger = [
        ledger_line(debit=debit, account_code=code, supplier_code=supplier)
        for code, debit, supplier in lines
    ]
    assert run("top_overspends", expense=[expense_row(4)], ledger_lines=ledger) == [
        (APR, "D1", 1, "A2", 60, None, None),
        (APR, "D1", 2, "A1", 50, "S1", 75),
        (APR, "D1", 3, "A3", 5, "S3", 5),
    ]


def test_process_attainment_requires_positive_plan_and_finite_result(run):
    pairs = [(4.0, 1.0), (4.0, 5.0), (0.0, 1.0), (1.0, math.inf), (1.0, None)]
    expense = [
        expense_row(ratio_plan_mc=plan, ratio_result_mc=result)
        for plan, result in pairs
    ]
    assert run("ratio_plan_vs_result", expense=expense) == [
        ("D1", JAN, "MC", 2, 8.0, 6.0, 0.75, 1)
    ]


def test_wide_report_distinguishes_zero_from_missing_month(run):
    expense = [
        expense_row(1, 0.005),
        expense_row(1, 0.005),
        expense_row(2, None),
        expense_row(7, 3.0),
    ]
    report = run(
        "expense_wide_report",
        "m01",
        "m02",
        "m03",
        "first_half",
        "second_half",
        "year_total",
        expense=expense,
    )
    assert report == [(Decimal("0.02"), 0, None, Decimal("0.02"), 3, Decimal("3.02"))]


def test_running_balance_carries_forward_across_empty_months_and_year_end(run):
    ledger = [
        ledger_line("202412", 10),
        ledger_line("202502", 1, 4),
        ledger_line("2025", 99),
    ]
    assert run("account_running_balance", ledger_lines=ledger) == [
        ("D1", "A1", date(2024, 12, 1), 1, 0, 10, 0, 10),
        ("D1", "A1", JAN, 0, 10, 0, 0, 10),
        ("D1", "A1", FEB, 1, 10, 1, 4, 7),
    ]


def test_yoy_growth_requires_positive_spend_in_same_month_of_prior_year(run):
    net_by_period = {"202401": 10, "202402": -5, "202501": 15, "202502": 1, "202504": 2}
    ledger = [ledger_line(period, net) for period, net in net_by_period.items()]
    assert run(
        "spend_year_over_year", where="year(booked_month) = 2025", ledger_lines=ledger
    ) == [
        ("D1", JAN, 15, 10, 0.5, 10),
        ("D1", FEB, 1, -5, None, 16),
        ("D1", APR, 2, None, None, 18),
    ]


def test_cross_charge_share_is_relative_to_total_cost_center_debits(run):
    ledger = [
        ledger_line(debit=30, issuanee_dept="D1"),
        ledger_line(debit=10, credit=4, issuanee_dept=" D2"),
    ]
    ledger.append(
        ledger_line(debit=None, credit=5, cost_center_code="D2", issuanee_dept="D1")
    )
    charges = run("cross_department_charges", ledger_lines=ledger)
    assert charges == [("D1", "D2", 1, -5, 6, None), ("D2", "D1", 1, 6, -5, 0.25)]


def test_ranking_excludes_suppliers_without_positive_net_spend(run):
    lines = [
        ("S3", 25, "x"),
        (" S3", 25, "y"),
        ("S2", 25, "x"),
        ("S1", 25, None),
        ("S4", -1, "z"),
        ("", 9, "z"),
    ]
    ledger = [
        ledger_line(debit=debit, supplier_code=code, invoice_no=invoice)
        for code, debit, invoice in lines
    ]
    ranking = run("supplier_spend_ranking", ledger_lines=ledger)
    assert ranking == [
        ("S1", 25, 0, 1, 2, 0.75),
        ("S2", 25, 1, 1, 3, 1.0),
        ("S3", 50, 2, 1, 1, 0.5),
    ]


def test_directory_selects_most_frequent_name_across_both_tables(run):
    expense = [expense_row(account_name=name) for name in ("Rent", "Lease", "NaN")]
    ledger = [
        ledger_line(account_code="A1 ", account_name=" Rent", supplier_code="nan")
    ]
    directory = run("code_name_directory", expense=expense, ledger_lines=ledger)
    assert directory == [
        ("account", "A1", "Rent", 2, 3, 1),
        ("cost_center", "D1", None, 0, 3, 1),
    ]


def test_reconciliation_classifies_discrepancies_in_reported_months(run):
    postings = [
        ("a", 4, 10),
        ("b", 4, 5),
        ("b", 4, 5),
        ("c", 4, 1),
        ("equal", 4, 1),
        ("unreported", 5, 1),
    ]
    reported_debits = {"a": 7, "b": 10, "d": 2, "equal": 1}
    base_row = {"posting_date": date(2025, 4, 30), "cost_center_code": "D1"}
    assert run(
        "ledger_actuals_reconciliation",
        *("invoice_no", "finding", "debit_gap"),
        ledger_lines=[
            ledger_line("", n, invoice_no=i, posting_date=datetime(2025, m, 30, 23))
            for i, m, n in postings
        ],
        actuals=[
            base_row | {"invoice_no": invoice, DEBIT: Decimal(debit)}
            for invoice, debit in reported_debits.items()
        ],
    ) == [
        ("a", "amount", 3),
        ("b", "count", 0),
        ("c", "only_ledger", 1),
        ("d", "only_actuals", -2),
    ]


def test_cutoff_check_reports_signed_calendar_month_offset(run):
    posting_dates = [
        datetime(2024, 12, 31),
        datetime(2024, 12, 1),
        datetime(2025, 2, 28),
        datetime(2025, 3, 1),
        None,
    ]
    ledger = [
        ledger_line("202502", 10, 1, posting_date=posting_date)
        for posting_date in posting_dates
    ]
    assert run("ledger_cutoff_check", ledger_lines=ledger) == [
        ("D1", FEB, date(2024, 12, 1), 2, 2, 18),
        ("D1", FEB, MAR, -1, 1, 9),
    ]


def test_debit_is_reversed_only_once(run):
    entries = [(5, 10, None), (3, None, 10), (9, None, 10), (1, 11, None)]
    ledger = [
        ledger_line("", *amounts, invoice_no="x", posting_date=datetime(2025, 4, day))
        for day, *amounts in entries
    ]
    columns = ("match_no", "day(credit_date)", "day(debit_date)", "days_open")
    assert run("reversal_matching", *columns, ledger_lines=ledger) == [
        (1, 3, 5, -2),
        (2, 9, None, None),
    ]


def test_column_profile_distinguishes_null_from_blank(run):
    sheet = [
        extract_row(1, 13 + n, issuer=name)
        for n, name in enumerate(["b", "b", "B", "B", "   ", None])
    ]
    profile = run(
        "ledger_column_profile", where="cell_no IN (28, 29)", ledger_sheet=sheet
    )
    assert profile == [(28, 1, 1, 3, 3, "B", 2), (29, 6, 0, 0, None, None, 0)]


def test_resent_file_detection_compares_rows_as_multisets(run):
    debits_by_file = {1: "112", 2: "211", 3: "122"}
    sheet = [
        extract_row(n, 13 + offset, debit)
        for n, debits in debits_by_file.items()
        for offset, debit in enumerate(debits)
    ]
    result = run("resent_file_detection", ledger_sheet=sheet)
    assert result == [(1, 3, 1, 2, False), (2, 3, 1, 2, True), (3, 3, 3, 1, False)]


def test_layout_check_reports_new_position_of_moved_label(run):
    header = {"file_id": 1, "row_no": 12} | {
        f"c{cell.position}": cell.label for cell in LEDGER_CELLS
    }
    modified_header = header | {"file_id": 2, "c0": "Period", "c1": None, "c2": "DATE"}
    assert run(
        "sheet_layout_check", ledger_sheet=[header, modified_header], plan_sheet=[]
    ) == [
        ("ledger", 2, 1, "Period", None, 0),
        ("ledger", 2, 2, "Date", "DATE", None),
    ]
