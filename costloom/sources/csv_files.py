"""Read folders of CSV files (UTF-8, RFC 4180), tracking each record's source file and row number.

Banner rows and per-file headers require row numbers, which Spark's CSV reader doesn't provide. It also
reads each file in a single task in multiline mode. This module therefore finds the record boundaries
in each input split first, then uses Spark's CSV parser to parse each record into cells.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.sql import join_expressions, literal, to_named_columns
from costloom.layouts import ROW_ID, positional_column_names
from costloom.operators.joins import lookup_join
from costloom.session import materialize

MAX_RECORD_BYTES = 16 * 1024 * 1024

# Parses the file id from a file named after its delivery number, e.g. 42.csv.
ID_FROM_NAME = """coalesce(try_cast(substring_index(_metadata.file_name, '.', 1) AS bigint),
    raise_error('no delivery number in the file name ' || _metadata.file_name))"""

_CELL = r'(?:(?:"[^"]*+")++|[^",]*+)'
_NEXT_CELL = r'\G(?!\z)(?:"((?:[^"]++|"")*+)"|([^,]*+))(,|\z)'
# Matches correctly quoted cells; the last one may be missing its closing quote.
_WELL_QUOTED = literal(rf'^(?:{_CELL},)*+(?:{_CELL}\r?|"(?:[^"]++|"")*+)\z')


class CsvRecords(NamedTuple):
    """Raw CSV records (file_id, row_no, record) and rejected files (file_id, reason)."""

    records: DataFrame
    unreadable: DataFrame


def read_records(
    spark: SparkSession,
    folder: str,
    file_id: str = ID_FROM_NAME,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> CsvRecords:
    """Read the .csv files under `folder` as raw records. `file_id` is a SQL expression over `_metadata`.

    A line starts a record if an even number of quotes precedes it in the file. Each split counts its
    record starts for both parities, and a pass over the per-split totals determines which one applies.
    Most lines are complete records. Multiline fragments are materialized once, validated and reassembled.

    An unbalanced quote would merge separate records, so the entire file is rejected before reassembly.
    Files with a multiline record larger than `max_record_bytes` are also rejected.
    """
    lines = _assign_lines_to_records(
        materialize(_read_numbered_lines(spark, folder, file_id))
    )
    fragments = materialize(
        lines.filter("NOT whole").select(
            *ROW_ID, "split", "place", "line", "flips", "starts"
        )
    )
    unreadable = materialize(_find_malformed_files(fragments, max_record_bytes))
    sorted_lines = "sort_array(collect_list(struct(split, place, line))).line"
    multiline_records = (
        lookup_join(fragments, unreadable, ["file_id"], "left_anti")
        .groupBy(*ROW_ID)
        .agg(*to_named_columns(line=f"array_join({sorted_lines}, '\\n')"))
    )
    single_line_records = lookup_join(
        lines.filter("whole"), unreadable, ["file_id"], "left_anti"
    )
    records = single_line_records.select(*multiline_records.columns).union(
        multiline_records
    )
    record_expr = (
        "if(endswith(line, '\\r'), left(line, length(line) - 1), line) AS record"
    )
    return CsvRecords(records.selectExpr(*ROW_ID, record_expr), unreadable)


def _read_numbered_lines(spark: SparkSession, folder: str, file_id: str) -> DataFrame:
    window_spec = "PARTITION BY file_id, split ORDER BY place"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return (
        spark.read.text(
            folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
        )
        .selectExpr(
            f"{file_id} AS file_id",
            "_metadata.file_block_start AS split",
            "_metadata.file_block_length < _metadata.file_size AS file_is_split",
            "monotonically_increasing_id() AS place",
            "value AS line",
            """(octet_length(value) - octet_length(replace(value, '"', ''))) % 2 AS flips""",
        )
        .selectExpr(
            "* EXCEPT (file_is_split)",
            f"(sum(flips) {running_window} - flips) % 2 AS parity",
            # Files that share an id are numbered as a single file, so they count as split if any of them is.
            f"any(file_is_split) {full_window} AS file_is_split",
        )
        .selectExpr(
            "*",
            f"sum(1 - parity) {running_window} AS even_starts",
            f"sum(parity) {running_window} AS odd_starts",
        )
    )


def _assign_lines_to_records(lines: DataFrame) -> DataFrame:
    """Add each line's record number (row_no) and flag record starts (`starts`) and complete records (`whole`).

    Only multi-split files carry quote parity and record offsets forward, so the lookup excludes all others.
    """
    prior_splits = "OVER (PARTITION BY file_id ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    start_count = "if(inherited = 0, even_starts, odd_starts)"
    split_offsets = (
        lines.filter("file_is_split")
        .groupBy("file_id", "split")
        .agg(
            *to_named_columns(
                flips="sum(flips)",
                even_starts="max(even_starts)",
                odd_starts="max(odd_starts)",
            )
        )
        .selectExpr("*", f"coalesce(sum(flips) {prior_splits}, 0) % 2 AS inherited")
        .selectExpr(
            "file_id",
            "split",
            "inherited",
            f"coalesce(sum({start_count}) {prior_splits}, 0) AS records_before",
        )
    )
    return (
        lines.filter("file_id IS NOT NULL")
        .join(materialize(split_offsets), ["file_id", "split"], "left")
        .fillna(0, ["inherited", "records_before"])
        .selectExpr(
            "*",
            f"records_before + {start_count} AS row_no",
            "parity = inherited AS starts",
        )
        .selectExpr("*", "starts AND flips = 0 AS whole")
    )


def _find_malformed_files(fragments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return file_id and `reason` for files whose `fragments` form an incorrectly quoted or oversized record."""
    is_valid_start = f"line RLIKE {_WELL_QUOTED}"
    is_valid_continuation = (
        f"""NOT contains(line, '"') OR concat('"', line) RLIKE {_WELL_QUOTED}"""
    )
    is_malformed = f"""sum(flips) % 2 = 1 OR NOT every(if(starts, {is_valid_start}, {is_valid_continuation}))
        OR sum(octet_length(line) + 1) > {max_record_bytes:d}"""
    return (
        fragments.groupBy(*ROW_ID)
        .agg(*to_named_columns(faulty=is_malformed))
        .filter("faulty")
        .groupBy("file_id")
        .agg(*to_named_columns(reason="'unbalanced quote in record ' || min(row_no)"))
    )


def parse_grid(records: DataFrame, width: int) -> DataFrame:
    """Parse the first `width` cells of each record into string columns c0, c1, ... Empty strings become null."""
    schema = join_expressions(
        f"{column} string" for column in positional_column_names(width)
    )
    # Spark's parser ends a record at an unquoted U+FFFF, so quote every cell in the rare records containing one.
    all_quoted = f"""regexp_replace(record, {literal(_NEXT_CELL)}, '"$1$2"$3')"""
    record_expr = f"if(contains(record, {literal(chr(0xFFFF))}), {all_quoted}, record)"
    cells_expr = f"""from_csv({record_expr}, '{schema}', map('escape', '"'))"""
    # Unpack with a generator to block predicate pushdown, which would re-parse the record for each cell.
    return records.selectExpr(*ROW_ID, f"inline(array({cells_expr}))")


def header_width(records: DataFrame, header_row: int = 1) -> int:
    """Return an upper bound on the number of columns in the widest header."""
    max_width = records.filter(f"row_no = {header_row:d}").selectExpr(
        "max(regexp_count(record, ',') + 1)"
    )
    return max_width.collect()[0][0] or 1


def export_csv(df: DataFrame, location: str) -> DataFrame:
    """Write `df` to a new folder as CSV files with headers, then read them back and return the rows.

    Strings are preserved exactly, and empty strings are quoted to distinguish them from null.
    """
    options = {"header": True, "escape": '"', "lineSep": "\n"}
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.options(**options, **whitespace_options).csv(location)
    reader = df.sparkSession.read.schema(df.schema).options(
        **options, multiLine=True, nullValue="\0"
    )
    return reader.csv(location)
