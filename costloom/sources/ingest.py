"""Ingest folders of CSV files or workbooks into the sheet tables read by downstream jobs."""

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from costloom.layouts import LEDGER_WIDTH, PLAN_SHEET_NAME, PLAN_WIDTH
from costloom.session import materialize
from costloom.sources.csv_files import (
    ID_FROM_NAME,
    header_width,
    parse_grid,
    read_records,
)
from costloom.sources.inbox import (
    FILE_KEY,
    read_listed_workbooks,
    register_files,
    with_registered_ids,
)
from costloom.sources.sheets import (
    header_labels,
    build_label_report,
    map_columns_by_label,
)
from costloom.sources.store import REJECTS, Layout, Table
from costloom.sources.tables import ARRIVAL, publish_pending_rows
from costloom.sources.workbooks import WorkbookSheets

LABELS = "labels"
BY_KIND = Layout({"kind": "file_kind"})


class FileKind(NamedTuple):
    """Ingest settings for a file kind: target table, column count (if read by position) and sheet name."""

    table: str
    width: int | None = None
    sheet_name: str | None = None


FILE_KINDS = {
    "ledger": FileKind("ledger_sheet", LEDGER_WIDTH),
    "plan": FileKind("plan_sheet", PLAN_WIDTH, PLAN_SHEET_NAME),
    "long": FileKind("plan_long"),
    "month": FileKind("month_sheet"),
}


class ParsedSheets(NamedTuple):
    """Parsed rows, rejected files and, for files read by header label, the output of `build_label_report`."""

    rows: DataFrame
    unreadable: DataFrame
    labels: DataFrame | None = None

    def file_entries(self, listing: DataFrame) -> DataFrame:
        """Convert the registered files in `listing` to the `source_files` table schema."""
        entries = listing.selectExpr(
            "file_id",
            "file_kind",
            "file_name",
            "CAST(modified_at AS timestamp_ntz) AS received_at",
        )
        if self.labels is None:
            return entries.selectExpr(
                "*", "CAST(NULL AS array<string>) AS header_labels"
            )
        return entries.join(
            self.labels.select("file_id", "header_labels"), "file_id", "left"
        )


def read_positional_csv(
    spark: SparkSession, folder: str, width: int, file_id: str = ID_FROM_NAME
) -> ParsedSheets:
    """Read CSV ledger extracts or wide plan sheets into a grid of `width` string columns, including banner rows."""
    records, unreadable = read_records(spark, folder, file_id)
    return ParsedSheets(parse_grid(records, width), unreadable)


def read_labelled_csv(
    spark: SparkSession, folder: str, file_id: str = ID_FROM_NAME, header_row: int = 1
) -> ParsedSheets:
    """Read long plan or month CSV files into the `plan_long` table schema."""
    records, unreadable = read_records(spark, folder, file_id)
    header_records = materialize(records.filter(f"row_no = {header_row:d}"))
    width = header_width(header_records, header_row)
    headers = header_labels(parse_grid(header_records, width), header_row)
    return ParsedSheets(
        map_columns_by_label(parse_grid(records, width), headers, header_row),
        unreadable,
        build_label_report(headers),
    )


def read_registered_files(
    folder: str,
    listing: DataFrame,
    kind: FileKind,
    file_format: str,
    header_row: int = 1,
) -> ParsedSheets:
    """Read and parse the files under `folder` that are registered in `listing`."""
    spark = listing.sparkSession
    if file_format == "csv":
        if kind.width:
            parsed = read_positional_csv(spark, folder, kind.width, FILE_KEY)
        else:
            parsed = read_labelled_csv(spark, folder, FILE_KEY, header_row)
        return ParsedSheets(
            *(with_registered_ids(df, listing) for df in parsed if df is not None)
        )
    sheets = WorkbookSheets.read(
        read_listed_workbooks(folder, listing), kind.sheet_name, dates=True
    )
    if kind.width:
        return ParsedSheets(sheets.grid(kind.width), sheets.unreadable())
    grid = sheets.grid(sheets.header_width(header_row))
    headers = header_labels(grid, header_row)
    return ParsedSheets(
        map_columns_by_label(grid, headers, header_row),
        sheets.unreadable(),
        build_label_report(headers),
    )


@dataclass(frozen=True)
class IngestResult:
    """Counts of files found, unreadable files and sheet rows written."""

    files: int
    unreadable_files: int
    rows: int


def run_ingest(
    spark: SparkSession,
    files: str,
    kind: str,
    target: str,
    file_format: str = "xlsx",
    sheet_name: str | None = None,
    header_row: int = 1,
) -> IngestResult:
    """Ingest the folder `files` into the data folder `target` as the current delivery for `kind`.

    `kind` is ledger, plan, long or month, and `file_format` is xlsx or csv. Files may have any name; ids
    are assigned in modification time order. Long and month files have their labels in `header_row`.

    Overwrites the kind's sheet table and its entries in `source_files`, and publishes previously unseen
    files to streaming consumers. Unreadable files are listed in the table's `rejects` part, and
    missing or unknown header labels in its `labels` part.
    """
    if kind not in FILE_KINDS or file_format not in ("csv", "xlsx"):
        raise ValueError(
            f"kind must be one of {list(FILE_KINDS)}, and file_format csv or xlsx"
        )
    kind_config = (
        FILE_KINDS[kind]
        if sheet_name is None
        else FILE_KINDS[kind]._replace(sheet_name=sheet_name)
    )
    register_change = Table(spark, f"{target}/source_files").begin()
    existing_entries = (
        register_change.base.read() if register_change.base.has() else None
    )
    listing = register_files(
        register_change, files, kind, file_format, existing_entries
    )
    sheets = read_registered_files(files, listing, kind_config, file_format, header_row)

    # Keep the old entries until their rows are replaced, so a failure at any point leaves no orphaned rows.
    entries = merged_entries = materialize(sheets.file_entries(listing))
    if register_change.base.has():
        merged_entries = entries.unionByName(
            register_change.base.read(partitions=[kind]).join(
                entries, "file_id", "left_anti"
            )
        )
    register_change.replace(merged_entries, by=BY_KIND, partitions=[kind])
    cleanup_change = register_change.commit().begin()
    table = _store_sheets(
        Table(spark, f"{target}/{kind_config.table}"), sheets, listing
    )
    cleanup_change.replace(entries, by=BY_KIND, partitions=[kind])
    cleanup_change.commit()
    return IngestResult(listing.count(), table.count(REJECTS), table.count())


def _store_sheets(table: Table, sheets: ParsedSheets, listing: DataFrame) -> Table:
    publish_pending_rows(table)
    change = table.begin()
    rows = change.replace(sheets.rows)
    change.replace(sheets.unreadable, REJECTS)
    if sheets.labels is not None:
        change.replace(sheets.labels, LABELS)

    arrival_id = uuid.uuid4().hex
    high_watermark = table.marks.get("last_file_id", 0)
    rows.filter(f"file_id > {high_watermark:d}L").write.parquet(
        f"{table.location}/pending/{arrival_id}"
    )
    last_file_id = listing.selectExpr(
        f"greatest(max(file_id), {high_watermark:d}L)"
    ).collect()[0][0]
    table = change.commit(**{ARRIVAL: arrival_id}, last_file_id=last_file_id)
    publish_pending_rows(table)
    return table
