"""Tests for how ledger jobs modify stored tables, especially when aborted or rerun."""

from decimal import Decimal

import pytest
from costloom.ledger import ledger_table
from costloom.sources.store import Table, save_table
from costloom.sources.tables import read_table
from tests.builders import extract_row, make_dataframe, ledger_line, write_tables
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "ledger")


def test_replace_period_leaves_other_partitions_unchanged(spark, tmp_path, target):
    lines = [
        ledger_line(period, 1)
        for period in ("202503", "202504", "202504", "2025", None)
    ]
    save_table(
        make_dataframe(spark, "ledger_lines", lines), target, ledger_table.PERIOD_LAYOUT
    )
    march_files = Table(spark, target).read(partitions=["202503"]).inputFiles()
    rows = [extract_row(1, 13, "7"), extract_row(1, 14, "8", period_label="x-25")]
    source = write_tables(tmp_path, ledger_sheet=rows)
    results = [
        ledger_table.replace_period(spark, source, target, period)
        for period in ("202503", "202504", "2025")
    ]
    assert [result.succeeded for result in results] == [False, True, True]
    totals_df = ledger_table.period_totals(Table(spark, target).read()).selectExpr(
        "period_sort", "int(debit)"
    )
    assert_same_rows(
        collect_rows(totals_df), [("202503", 1), ("202504", 7), ("2025", 8), (None, 1)]
    )
    assert Table(spark, target).read(partitions=["202503"]).inputFiles() == march_files


def test_purge_archives_duplicates_and_is_idempotent(spark, target):
    lines = [ledger_line(debit=5, credit=1)] * 3 + [
        ledger_line(debit=5, credit=1, issuer="")
    ]
    save_table(make_dataframe(spark, "ledger_lines", lines), target)
    assert ledger_table.run_purge(spark, target) == ledger_table.LineTotals(
        2, Decimal(10), Decimal(2)
    )
    assert ledger_table.run_purge(spark, target).line_count == 0
    assert (
        Table(spark, target).count(),
        Table(spark, target).count(ledger_table.REMOVED_PART),
    ) == (2, 2)
