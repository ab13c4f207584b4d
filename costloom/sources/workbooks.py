"""Read and write XLSX workbooks in parallel. The format limits a sheet to about a million rows."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession

from costloom.errors import JobError
from costloom.layouts import ROW_ID, positional_column_names
from costloom.operators.ordered import running_sum, split_window
from costloom.session import materialize, shuffle_partitions
from costloom.sources import xlsx
from costloom.sources.csv_files import ID_FROM_NAME
from costloom.sources.files import FileSystem

ROWS_PER_WORKBOOK = 200_000

# Pickle the xlsx module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_workbook_files(
    spark: SparkSession, folder: str, file_id: str = ID_FROM_NAME
) -> DataFrame:
    """Recursively read .xlsx files as (file_id, file_bytes). `file_id` is a SQL expression over `_metadata`."""
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    return files_df.selectExpr(f"{file_id} AS file_id", "content AS file_bytes")


@dataclass(frozen=True)
class WorkbookSheets:
    """One sheet per workbook, parsed once and materialized to shared storage."""

    parsed: DataFrame

    @classmethod
    def read(
        cls, workbooks_df: DataFrame, sheet_name: str | None = None, dates: bool = False
    ) -> "WorkbookSheets":
        """Parse the sheet named exactly `sheet_name`, or the first by default. Bad workbooks don't fail the job.

        Cells keep their raw values, except that `dates` converts date-formatted serial numbers to timestamp strings.
        Blank rows are included up to the last stored row, even if the workbook omits them.
        """

        def parse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            schema = pa.schema(
                {
                    "file_id": pa.int64(),
                    "row_no": pa.int64(),
                    "cells": pa.list_(pa.string()),
                    "reason": pa.string(),
                }
            )
            for batch in batches:
                for file_id, content in zip(
                    batch["file_id"].to_pylist(), batch["file_bytes"], strict=True
                ):
                    try:
                        cells_by_row = dict(
                            xlsx.read_sheet_rows(content.as_py(), sheet_name, dates)
                        )
                        rows = [
                            {
                                "file_id": file_id,
                                "row_no": row_no,
                                "cells": cells_by_row.get(row_no, []),
                            }
                            for row_no in range(1, max(cells_by_row, default=0) + 1)
                        ]
                    except xlsx.UnreadableWorkbookError as error:
                        rows = [{"file_id": file_id, "reason": str(error)}]
                    yield pa.RecordBatch.from_pylist(rows, schema)

        # Parsing is far more expensive than reading, so repartition the files across all tasks first.
        repartitioned_df = workbooks_df.repartition(
            shuffle_partitions(workbooks_df.sparkSession), "file_id"
        )
        parsed_df = repartitioned_df.mapInArrow(
            parse_batches,
            "file_id bigint, row_no bigint, cells array<string>, reason string",
        )
        return cls(materialize(parsed_df))

    def unreadable(self) -> DataFrame:
        """Return (file_id, reason) for each workbook that is corrupt or missing the sheet."""
        return self.parsed.filter("reason IS NOT NULL").select("file_id", "reason")

    def cells(self, first_row: int = 1) -> DataFrame:
        """Return one row per non-empty cell from `first_row` on: file_id, row_no, cell_no (A is 0), cell_text."""
        rows_df = self.parsed.filter(f"row_no >= {first_row:d}")
        return rows_df.selectExpr(
            *ROW_ID, "posexplode(cells) AS (cell_no, cell_text)"
        ).filter("cell_text IS NOT NULL")

    def grid(self, width: int) -> DataFrame:
        """Return the first `width` cells of each row as columns c0, c1, and so on."""
        cell_exprs = (
            f"get(cells, {index}) AS {name}"
            for index, name in enumerate(positional_column_names(width))
        )
        return self.parsed.filter("reason IS NULL").selectExpr(*ROW_ID, *cell_exprs)

    def header_width(self, header_row: int = 1) -> int:
        """Return the column count of the widest header, with a minimum of 1."""
        return (
            self.parsed.filter(f"row_no = {header_row:d}")
            .selectExpr("max(size(cells))")
            .collect()[0][0]
            or 1
        )


def build_workbooks(
    df: DataFrame,
    name_expr: str,
    order_by: Sequence[str],
    labels: Mapping[str, str],
    max_rows: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Build workbooks for each distinct value of `name_expr` and return them as (file_name, file_bytes).

    `labels` maps the output columns to their header labels. Rows are sorted by `order_by`, which must be
    unique, and roll over to `<name>-2.xlsx` and so on every `max_rows` rows.
    """

    def build_workbook(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        records = zip(*(group[column].to_pylist() for column in labels), strict=True)
        content = xlsx.serialise_workbook(chain([list(labels.values())], records))
        return pa.table(
            {"file_name": [group["file_name"][0].as_py()], "file_bytes": [content]}
        )

    numbered_df = split_window(
        df.selectExpr("*", f"{name_expr} AS workbook"),
        ["workbook"],
        order_by,
        place=running_sum("1"),
    )
    file_name_expr = (
        f"format_string('%s-%d.xlsx', workbook, (place - 1) div {max_rows:d} + 1)"
    )
    return (
        numbered_df.selectExpr(f"{file_name_expr} AS file_name", "place", *labels)
        .repartition(shuffle_partitions(df.sparkSession), "file_name")
        .groupBy("file_name")
        .applyInArrow(build_workbook, "file_name string, file_bytes binary")
    )


def save_workbooks(workbooks_df: DataFrame, folder: str) -> None:
    """Write each row's file_bytes to file_name in a new or empty folder. Files appear only once fully written."""
    hadoop_fs = FileSystem(workbooks_df.sparkSession, folder)
    if hadoop_fs.names(folder):
        raise JobError(f"{folder} is not empty")
    uri = quote(hadoop_fs.qualify(folder).replace("s3a://", "s3://", 1), safe=":/@")

    def write_partition(rows: Iterator[Row]) -> None:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        arrow_fs.create_dir(root)
        for row in rows:
            temp_path = f"{root}/_{uuid.uuid4().hex}"
            with arrow_fs.open_output_stream(temp_path) as stream:
                stream.write(row.file_bytes)
            arrow_fs.move(temp_path, f"{root}/{row.file_name}")

    workbooks_df.foreachPartition(write_partition)
