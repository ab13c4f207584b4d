"""End-to-end CLI tests, from synthetic source files to a report."""

import json

import pytest

from costloom.cli import COMMANDS, main
from costloom.layouts import (
    LEDGER_WIDTH,
    PLAN_SHEET_NAME,
    PLAN_WIDTH,
    positional_column_names,
)
from costloom.sources import xlsx
from costloom.sources.store import Table
from tests.builders import expense_target_columns, extract_row, wide_sheet, write_tables


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"costloom {command}" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_failure_returns_exit_code_one(tmp_path):
    assert (
        main(
            ["append", "--source", str(tmp_path), "--target", str(tmp_path / "ledger")]
        )
        == 1
    )


def test_end_to_end_from_ingest_to_report(spark, tmp_path, capsys):
    def run_command(command: str, **options: object) -> object:
        assert (
            main(
                [
                    command,
                    *(
                        f"--{name.replace('_', '-')}={value}"
                        for name, value in options.items()
                    ),
                ]
            )
            == 0
        )
        return json.loads(capsys.readouterr().out)["result"]

    data_dir = write_tables(tmp_path / "data", target_columns=expense_target_columns())
    plans_dir = tmp_path / "plans"
    extracts_dir = tmp_path / "extracts"
    export_dir = tmp_path / "for planners"
    plans_dir.mkdir()
    extracts_dir.mkdir()
    sheet = [
        ["banner"],
        [],
        *(
            [row.get(column) for column in positional_column_names(PLAN_WIDTH)]
            for row in wide_sheet(1, ["100"])
        ),
    ]
    (plans_dir / "plan 2025.xlsx").write_bytes(
        xlsx.serialise_workbook(sheet, PLAN_SHEET_NAME)
    )
    (plans_dir / "2.xlsx").write_bytes(b"not a workbook")
    posting = extract_row(
        3, 13, "80", period_label="Jul-25", cost_center_code="D1", account_code="A1"
    )
    record = ",".join(
        posting.get(column) or "" for column in positional_column_names(LEDGER_WIDTH)
    )
    (extracts_dir / "July.csv").write_text("banner\n" * 12 + record)

    assert run_command("ingest", files=plans_dir, kind="plan", target=data_dir) == {
        "files": 2,
        "unreadable_files": 1,
        "rows": 4,
    }
    run_command(
        "ingest", files=extracts_dir, kind="ledger", target=data_dir, file_format="csv"
    )
    run_command("append", source=data_dir, target=f"{data_dir}/ledger_lines")
    run_command(
        "reshape",
        source=data_dir,
        master=f"{data_dir}/master",
        months=f"{data_dir}/months",
    )
    run_command(
        "export-workbooks",
        master=f"{data_dir}/master",
        months=f"{data_dir}/months",
        target=export_dir,
    )

    run_command("ingest", files=export_dir / "master", kind="long", target=data_dir)
    run_command("ingest", files=export_dir / "months", kind="month", target=data_dir)
    assert (
        run_command("refresh", source=data_dir, target=f"{data_dir}/expense")[
            "rows_after"
        ]
        == 12
    )
    assert (
        run_command("upsert", source=data_dir, target=f"{data_dir}/expense")[
            "update_count"
        ]
        == 12
    )

    assert (
        run_command(
            "query",
            name="reduction_target_attainment",
            source=data_dir,
            target=f"{data_dir}/report",
        )
        == 6
    )
    july = Table(spark, f"{data_dir}/report").read().orderBy("budget_month").first()
    assert (july.planned, july.spent, july.saving_target, july.attainment) == (
        100,
        80,
        10,
        2.0,
    )
