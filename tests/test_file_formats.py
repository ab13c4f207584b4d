"""Tests for CSV and workbook I/O. All files are synthetic, and some are deliberately malformed."""

import csv
import io
import random
import re
import zipfile
from collections import Counter

import pytest

from costloom.layouts import PLAN_SHEET_NAME, PLAN_WIDTH, positional_column_names
from costloom.plans.expected_sql import PLAN_RESHAPE
from costloom.plans.queries import plan_workbook_reshape
from costloom.session import materialize
from costloom.sources import csv_files, xlsx
from costloom.sources.csv_files import export_csv, parse_grid, read_records
from costloom.sources.ingest import read_labelled_csv
from costloom.sources.queries import plan_workbook_failures, plan_workbook_read
from costloom.sources.store import Table
from costloom.sources.tables import read_table
from costloom.sources.workbooks import build_workbooks
from tests.builders import read_rows, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.odd_data import TEXTS


@pytest.mark.parametrize("split_bytes", ["700", "1000000"])
def test_csv_records_round_trip_with_and_without_file_splits(
    spark, configure, tmp_path, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng, expected = random.Random(1), []
    file_specs = [
        (120, "\r\n", "utf-8-sig"),
        (3, "\r\n", "utf-8-sig"),
        (60, "\n", "utf-8"),
    ]
    for file_id, (record_count, ending, encoding) in enumerate(file_specs):
        rows = [
            rng.choices([*TEXTS, "long\n" * 400] if record_count > 3 else TEXTS, k=3)
            for _ in range(record_count)
        ]
        with open(
            tmp_path / f"{file_id}.csv", "w", newline="", encoding=encoding
        ) as file:
            csv.writer(file, lineterminator=ending).writerows(rows)
        expected += [
            (file_id, row_no, *(cell or None for cell in row))
            for row_no, row in enumerate(rows, 1)
        ]
    (tmp_path / "8.csv").write_text("")
    (tmp_path / "9.csv").write_text('banner\n\n1,2,"3",4')
    expected += [
        (9, 1, "banner", None, None),
        (9, 2, None, None, None),
        (9, 3, "1", "2", "3"),
    ]
    grid_df = parse_grid(read_records(spark, str(tmp_path)).records, 3)
    assert_same_rows(collect_rows(grid_df), expected)


@pytest.mark.parametrize("split_bytes", ["900", "1000000"])
def test_csv_with_unbalanced_quote_is_rejected_regardless_of_size(
    spark, configure, tmp_path, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    padding = "x,y\n" * 300
    malformed = [
        'h\na,5" pipe\n' + padding,
        'h\na,"b\n',
        'h\na,5" pipe\nb,6" pipe\n',
        f'h\n"Premium\n{padding}pipe 5"\n',
    ]
    for file_id, content in enumerate([*malformed, 'h\na,5" x 6" plate\n"b\nc"\n']):
        (tmp_path / f"{file_id}.csv").write_text(content)
    records_df, unreadable_df = read_records(
        spark, str(tmp_path), max_record_bytes=1000
    )
    assert sorted(unreadable_df.collect()) == [
        (file_id, "unbalanced quote in record 2") for file_id in range(4)
    ]
    assert sorted(records_df.collect()) == [
        (4, 1, "h"),
        (4, 2, 'a,5" x 6" plate'),
        (4, 3, '"b\nc"'),
    ]


def test_only_split_files_and_multiline_records_are_reassembled(
    spark, configure, tmp_path, monkeypatch, capsys
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1000",
        }
    )
    materialized_dfs = []

    def spy_on_materialize(df):
        df.explain("formatted")
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(csv_files, "materialize", spy_on_materialize)
    (tmp_path / "1.csv").write_text("x,y\n" * 400)
    (tmp_path / "2.csv").write_text('"a,b"\n"c\nd"\n')
    records_df = read_records(spark, str(tmp_path)).records
    assert "EqualTo(file_is_split,true)" in capsys.readouterr().out
    lines_df, splits_df, fragments_df, _ = materialized_dfs
    assert (lines_df.count(), splits_df.count(), fragments_df.count()) == (403, 2, 2)
    records_df.explain("formatted")
    assert capsys.readouterr().out.count(lines_df.inputFiles()[0].split("/")[-3]) == 1


def test_csv_files_with_same_id_share_row_number_sequence(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1000",
        }
    )
    (tmp_path / "1.csv").write_text("x,y\n" * 400)
    (tmp_path / "1.again.csv").write_text('"a\n\nb"\n\n')
    _, row_nos, texts = zip(
        *read_records(spark, str(tmp_path)).records.collect(), strict=True
    )
    assert sorted(row_nos) == list(range(1, 403))
    assert Counter(texts) == {"x,y": 400, '"a\n\nb"': 1, "": 1}


@pytest.mark.parametrize("names", [[], ["1.csv"]])
def test_empty_folder_or_file_returns_no_records(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).touch()
    assert [df.count() for df in read_records(spark, str(tmp_path))] == [0, 0]


def test_lines_with_null_file_id_are_dropped(spark, tmp_path):
    for name in ("1.csv", "notes.csv"):
        (tmp_path / name).write_text('a\n"b\nc"\n')
    records_df, _ = read_records(
        spark, str(tmp_path), "try_cast(left(_metadata.file_name, 1) AS bigint)"
    )
    assert_same_rows(collect_rows(records_df), [(1, 1, "a"), (1, 2, '"b\nc"')])


def test_non_numeric_file_name_raises_by_default(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a\nb")
    with pytest.raises(Exception, match="file name"):
        read_records(spark, str(tmp_path))


def test_labelled_csv_maps_columns_by_per_file_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        "Plan,Remark,Month,Plan\n007,note,Jan,second\n,only unknown,,\n"
    )
    (tmp_path / "2.csv").write_text("Month,PLAN\n Feb ,5\n")
    rows_df, _, report_df = read_labelled_csv(spark, str(tmp_path))
    cells_df = rows_df.select("file_id", "month_label", "plan_amount")
    assert sorted(cells_df.collect()) == [(1, "Jan", "007"), (2, " Feb ", None)]
    header_issues_df = report_df.selectExpr(
        "file_id", "unknown_labels", "array_contains(missing_labels, 'Plan')"
    )
    assert sorted(header_issues_df.collect()) == [
        (1, ["Remark"], False),
        (2, ["PLAN"], True),
    ]


def test_csv_export_round_trips(spark, tmp_path):
    rows = [(text, index, text) for index, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "a string, b int, c string")
    assert_same_rows(collect_rows(export_csv(df, str(tmp_path / "out"))), rows)


def make_workbook(
    sheet_name: str = PLAN_SHEET_NAME, ending: str = "</sheetData></worksheet>"
) -> bytes:
    parts = {
        "xl/workbook.xml": f"""<workbook xmlns="urn:main" xmlns:r="urn:links"><sheets>
            <sheet name="Notes" r:id="a"/><sheet name="{sheet_name}" r:id="b"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": """<Relationships>
            <Relationship Id="b" Type="x/worksheet" Target="/xl/worksheets/first.xml"/>
            <Relationship Id="a" Type="x/worksheet" Target="worksheets/second.xml"/>
            <Relationship Id="d" Type="x/styles" Target="styles.xml"/>
            <Relationship Id="c" Type="x/sharedStrings" Target="strings.xml"/></Relationships>""",
        "xl/styles.xml": """<styleSheet><numFmts><numFmt numFmtId="164" formatCode="[$-409]dd/mm/yyyy"/>
            <numFmt numFmtId="165" formatCode='[Red]0 "days"'/></numFmts><cellStyleXfs><xf/></cellStyleXfs>
            <cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
        "xl/strings.xml": """<sst xmlns="urn:main"><si><t> a &amp; b_x000D_\n</t></si><si><t/></si>
            <si><r><rPr><b/></rPr><t>bold </t></r><r><t>plain</t></r><rPh><t>guide</t></rPh></si></sst>""",
        "xl/worksheets/first.xml": f"""<worksheet xmlns="urn:main"><sheetData>
            <row r="1"><c r="A1"><v>1</v></c></row>
            <row r="3"><c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c></row>
            <row r="7"><c r="A7" s="1"/><c r="Z7"><f>1+1</f><v>2.50</v></c><c r="AB7" t="e"><v>#REF!</v></c></row>
            <row><c t="inlineStr"><is><t>inline</t></is></c></row>{ending}""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for part, text in parts.items():
            archive.writestr(part, text)
    return buffer.getvalue()


def test_workbook_cells_and_failures(spark, tmp_path):
    valid_workbook = make_workbook()
    invalid_workbooks = [
        valid_workbook[:200],
        b"",
        make_workbook(ending="<row>"),
        make_workbook("Other"),
    ]
    workbooks = [
        {"file_id": file_id, "file_bytes": content}
        for file_id, content in enumerate([valid_workbook, *invalid_workbooks])
    ]
    data_dir = write_tables(tmp_path, plan_workbooks=workbooks)
    assert sorted(plan_workbook_read(spark, data_dir).collect()) == [
        (0, 3, 1, " a & b\r\n"),
        (0, 3, 3, "bold plain"),
        (0, 7, 25, "2.50"),
        (0, 7, 27, "#REF!"),
        (0, 8, 0, "inline"),
    ]
    failures = plan_workbook_failures(spark, data_dir).collect()
    reasons = {file_id: re.match(r"\w+", reason)[0] for file_id, reason in failures}
    assert reasons == {1: "damaged", 2: "damaged", 3: "damaged", 4: "no"}


def test_serial_dates_are_converted_only_when_enabled_and_date_formatted():
    cells = (
        "".join(f'<c s="{style}"><v>45748.75</v></c>' for style in range(4))
        + '<c s="1"><v>1e9</v></c>'
    )
    content = make_workbook(ending=f"<row>{cells}</row></sheetData></worksheet>")
    assert xlsx.read_sheet_rows(content, PLAN_SHEET_NAME)[-1][1] == ["45748.75"] * 4 + [
        "1e9"
    ]
    expected = [
        "45748.75",
        "2025-04-01 18:00:00",
        "2025-04-01 18:00:00",
        "45748.75",
        "1e9",
    ]
    assert xlsx.read_sheet_rows(content, PLAN_SHEET_NAME, dates=True)[-1][1] == expected


def test_corrupt_byte_raises_unreadable_error_or_leaves_rows_unchanged():
    valid_workbook = make_workbook()
    for offset in range(len(valid_workbook)):
        for byte in (1, 12, 14, 255):
            try:
                rows = xlsx.read_sheet_rows(
                    valid_workbook[:offset]
                    + bytes([byte])
                    + valid_workbook[offset + 1 :],
                    PLAN_SHEET_NAME,
                )
            except xlsx.UnreadableWorkbookError:
                continue
            assert rows == xlsx.read_sheet_rows(valid_workbook, PLAN_SHEET_NAME)


def test_workbook_reshape_matches_source_sheet_reshape(spark, odd_folder, tmp_path):
    sheets = {}
    for row in sorted(
        read_rows(odd_folder, "plan_sheet"), key=lambda row: row["row_no"]
    ):
        sheets.setdefault(row["file_id"], []).append(
            {
                column: row[column] or None
                for column in positional_column_names(PLAN_WIDTH)
            }
        )
    data_dir = write_tables(
        tmp_path,
        plan_sheet=[
            {"file_id": file_id, "row_no": row_no, **row}
            for file_id, rows in sheets.items()
            for row_no, row in enumerate(rows, 1)
        ],
        plan_workbooks=[
            {
                "file_id": file_id,
                "file_bytes": xlsx.serialise_workbook(
                    (row.values() for row in rows), PLAN_SHEET_NAME
                ),
            }
            for file_id, rows in sheets.items()
        ],
    )
    assert_matches_sql(plan_workbook_reshape(spark, data_dir), PLAN_RESHAPE, data_dir)


def test_reshape_includes_blank_plan_rows_omitted_from_workbook(spark, tmp_path):
    header = '<row r="3"><c r="L3" t="inlineStr"><is><t>Jan</t></is></c></row></sheetData></worksheet>'
    data_dir = write_tables(
        tmp_path,
        plan_workbooks=[{"file_id": 1, "file_bytes": make_workbook(ending=header)}],
    )
    assert sorted(
        row.row_no for row in plan_workbook_reshape(spark, data_dir).collect()
    ) == [4, 5, 6, 7, 8]


def test_export_over_max_rows_splits_into_multiple_workbooks(spark):
    df = spark.range(5).selectExpr("id", "'_x0041_' || char(id) AS note")
    workbooks = dict(
        build_workbooks(
            df, "'plan'", ["id"], {"id": "No.", "note": "Note"}, max_rows=3
        ).collect()
    )
    assert sorted(workbooks) == ["plan-1.xlsx", "plan-2.xlsx"]
    expected = [
        (1, ["No.", "Note"]),
        (2, ["3", "_x0041_\x03"]),
        (3, ["4", "_x0041_\x04"]),
    ]
    assert xlsx.read_sheet_rows(workbooks["plan-2.xlsx"], None) == expected
