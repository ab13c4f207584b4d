"""Test how the plan jobs modify stored tables, with a focus on failure handling."""

from datetime import date
from pathlib import Path

import pytest

from costloom.errors import JobError
from costloom.plans import cycle
from costloom.plans.expense_table import BY_PLAN_MONTH, republish_month
from costloom.plans.reshape import ReshapeResult, run_reshape
from costloom.plans.upsert import UpsertResult, run_resumable_upsert, run_upsert
from costloom.sources.store import REJECTS, Table, save_table
from costloom.sources.tables import read_table
from tests.builders import (
    ALL_LABELS,
    source_file_row,
    expense_row,
    make_dataframe,
    long_row,
    wide_sheet,
    write_tables,
)
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def expense(spark, tmp_path) -> str:
    rows = [expense_row(month, target_reduction=1.0) for month in (1, 1, 2)]
    save_table(
        make_dataframe(spark, "expense", rows), str(tmp_path / "expense"), BY_PLAN_MONTH
    )
    return str(tmp_path / "expense")


def read_target_reductions(spark, location: str) -> list[tuple]:
    return collect_rows(
        Table(spark, location)
        .read()
        .selectExpr("month(plan_month)", "account_code", "target_reduction")
    )


def february_files(spark, location: str) -> list[str]:
    return Table(spark, location).read(partitions=["2025-02-01"]).inputFiles()


def test_reshape_fails_before_writing_if_input_is_missing(spark, tmp_path):
    with pytest.raises(JobError, match="plan_sheet"):
        run_reshape(
            spark, str(tmp_path), str(tmp_path / "master"), str(tmp_path / "months")
        )
    assert not list(tmp_path.iterdir())


def test_reshape_partitions_by_label_and_overwrites_on_rerun(spark, tmp_path):
    master_path = str(tmp_path / "master")
    months_path = str(tmp_path / "months")
    run_reshape(
        spark,
        write_tables(tmp_path / "old", plan_sheet=wide_sheet(1, ["1"])),
        master_path,
        months_path,
    )
    labels = ["04", "4", "Apr", "APR", "a/b", "a:b", "x" * 999, "", None]
    source_path = write_tables(
        tmp_path / "new", plan_sheet=wide_sheet(2, ["50"], labels)
    )
    result = run_reshape(spark, source_path, master_path, months_path)
    stored_df = Table(spark, months_path).read()
    assert result == ReshapeResult(master_rows=12, month_rows=7)
    assert_same_rows(
        collect_rows(stored_df.select("month_label", "target_reduction")),
        [(label, 5.0) for label in labels[:7]],
    )
    assert len({Path(file).parent.name.lower() for file in stored_df.inputFiles()}) == 7


def test_upsert_updates_all_matches_inserts_once_and_preserves_other_months(
    spark, tmp_path, expense
):
    rows = [
        long_row(1, 2, target_reduction="5"),
        long_row(1, 3, target_reduction=None),
        long_row(1, 4, account_code="A2", target_reduction="6"),
        long_row(1, 5, account_code=" A2 ", target_reduction="7"),
        long_row(1, 6, account_code="A2", target_reduction="inf"),
        long_row(2, 2, month_label="Feb", target_reduction="8"),
    ]
    files = [source_file_row(1, "month"), source_file_row(2, "month", ALL_LABELS[:-1])]
    files_before = february_files(spark, expense)
    result = run_upsert(
        spark, write_tables(tmp_path, month_sheet=rows, source_files=files), expense
    )
    assert result == UpsertResult(
        update_count=3, insert_count=1, refused_files={"ratio_result_ASSY": 1}
    )
    assert_same_rows(
        read_target_reductions(spark, expense),
        [(1, "A1", None), (1, "A1", None), (1, "A2", 7.0), (2, "A1", 1.0)],
    )
    assert february_files(spark, expense) == files_before


def test_corrected_file_overwrites_even_with_lower_row_number_or_file_id(
    spark, tmp_path, expense
):
    for file_id, row_no, value in ((2, 3, 5.0), (2, 2, 99.0), (1, 2, 7.0)):
        rows = [
            long_row(file_id, row_no, month_label="Feb", target_reduction=str(value))
        ]
        source_path = write_tables(
            tmp_path / str(value),
            month_sheet=rows,
            source_files=[source_file_row(file_id, "month")],
        )
        assert run_upsert(spark, source_path, expense).update_count == 1
        assert max(read_target_reductions(spark, expense)) == (2, "A1", value)


def test_upsert_without_valid_rows_commits_nothing(spark, tmp_path, expense):
    rows = [long_row(1, 2, month_label="13")]
    source_path = write_tables(
        tmp_path, month_sheet=rows, source_files=[source_file_row(1, "month")]
    )
    assert not run_upsert(spark, source_path, expense).succeeded
    assert Table(spark, expense).version == 1


def test_republish_month_rewrites_only_target_partition(spark, expense):
    files_before = february_files(spark, expense)
    assert not republish_month(spark, expense, date(2025, 9, 1))
    assert republish_month(spark, expense, date(2025, 1, 1))
    assert_same_rows(
        read_target_reductions(spark, expense),
        [(1, "A1", 10.0), (1, "A1", 10.0), (2, "A1", 1.0)],
    )
    assert february_files(spark, expense) == files_before


def test_cycle_resumes_from_first_incomplete_stage(spark, tmp_path, monkeypatch):
    source_path = write_tables(tmp_path, plan_sheet=wide_sheet(1, ["30"]))
    work_path = str(tmp_path / "work")
    target_path = str(tmp_path / "expense")

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cycle, "stage_upsert", simulate_crash)
        cycle.run_cycle(spark, source_path, work_path, target_path)
    assert cycle.run_cycle(
        spark, source_path, work_path, target_path
    ) == cycle.CycleResult(["upsert"])
    assert cycle.run_cycle(
        spark, source_path, work_path, target_path
    ) == cycle.CycleResult([])
    assert_same_rows(
        read_target_reductions(spark, target_path),
        [(month, "A1", 3.0) for month in range(1, 13)],
    )


def test_failed_refresh_aborts_cycle(spark, tmp_path):
    source_path = write_tables(
        tmp_path, plan_sheet=wide_sheet(1, ["1", "inf", "inf"], ["Jan"])
    )
    result = cycle.run_cycle(
        spark, source_path, str(tmp_path / "work"), str(tmp_path / "expense")
    )
    table = Table(spark, str(tmp_path / "expense"))
    assert (result.failed_stage, table.count(), table.count(REJECTS)) == (
        "refresh",
        0,
        24,
    )
