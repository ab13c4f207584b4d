"""Test the physical plan properties that the library relies on for performance at scale."""

import re
from datetime import date
from pathlib import Path

import pytest

from costloom.catalog import discover_queries
from costloom.ledger.extracts import get_accepted_lines, extract_data_rows
from costloom.ledger.ledger_table import PERIOD_LAYOUT
from costloom.plans.expense_table import BY_PLAN_MONTH
from costloom.sources.store import save_table
from costloom.sources.tables import read_table
from tests.builders import (
    expense_row,
    extract_row,
    make_dataframe,
    ledger_line,
    write_tables,
)

QUERIES = discover_queries()


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_extract_cleaning_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, sample_folder, explain
):
    plan = explain(
        get_accepted_lines(
            extract_data_rows(read_table(spark, sample_folder, "ledger_sheet"))
        )
    )
    assert "GreaterThan(row_no,12)" in plan
    assert re.search("ReadSchema: (.*)", plan)[1].count("string") == 17
    assert not re.search("Exchange|Python", plan)


def test_budget_vs_actual_pushes_down_year_filter_and_shuffles_partial_sums_once(
    spark, sample_folder, explain
):
    plan = explain(QUERIES["budget_vs_actual"](spark, sample_folder))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "partial_sum" in plan and "Join" not in plan
    assert (
        "GreaterThanOrEqual(plan_month,2025-01-01)" in plan and "In(period_sort" in plan
    )


def test_top_overspends_applies_window_group_limit_before_shuffle(
    spark, sample_folder, explain
):
    assert "row_number(), 3, Partial" in explain(
        QUERIES["top_overspends"](spark, sample_folder)
    )


def test_anomaly_scoring_avoids_explode_and_shuffles_between_join_and_aggregation(
    spark, tmp_path, configure, explain
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    folder = write_tables(
        tmp_path, ledger_lines=[ledger_line()], ledger_sheet=[extract_row(1, 13)]
    )
    plan = explain(QUERIES["posting_anomaly_scores"](spark, folder), "simple")
    assert "Generate" not in plan
    assert re.search(r"partial_sum.*?(Exchange|Join)", plan, re.DOTALL)[1] == "Exchange"


def test_target_attainment_prunes_month_partitions(spark, tmp_path, configure, explain):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    ledger = [ledger_line(period) for period in ("202407", "202506", "202507", None)]
    save_table(
        make_dataframe(spark, "ledger_lines", ledger),
        str(tmp_path / "ledger_lines"),
        PERIOD_LAYOUT,
    )
    save_table(
        make_dataframe(spark, "expense", [expense_row(6), expense_row(12)]),
        str(tmp_path / "expense"),
        BY_PLAN_MONTH,
    )
    report_df = QUERIES["reduction_target_attainment"](spark, str(tmp_path))
    assert sorted(Path(file).parent.name for file in report_df.inputFiles()) == [
        "month=2025-12-01",
        "period=202507",
    ]
    plan = explain(report_df)
    assert (
        "GreaterThanOrEqual(plan_month,2025-07-01)" in plan
        and "In(period_sort, [202507," in plan
    )


def test_reconciliation_pushes_down_reported_month_filters_to_ledger_scan(
    spark, tmp_path, explain
):
    actuals = [{"posting_date": date(2025, month, 15)} for month in (3, 11, 12)]
    folder = write_tables(tmp_path, actuals=actuals, ledger_lines=[ledger_line()])
    pushed_filters = re.search(
        "PushedFilters: (.*)",
        explain(QUERIES["ledger_actuals_reconciliation"](spark, folder)),
    )[1]
    assert re.findall(r"(\w+)\(posting_date,(\d+-\d+)", pushed_filters) == [
        ("GreaterThanOrEqual", "2025-03"),
        ("LessThan", "2025-04"),
        ("GreaterThanOrEqual", "2025-11"),
        ("LessThan", "2026-01"),
    ]
