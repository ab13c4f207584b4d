"""Query entry points that run the ledger jobs against a data folder.

Jobs that modify a table use a scratch copy, so running a query never changes the input folder.
"""

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import parse_timestamp, period_parts
from costloom.functions.money import amount_out_of_range, parse_amount
from costloom.functions.sql import to_select_exprs, any_of, literal, to_named_columns
from costloom.layouts import CREDIT, DEBIT, LEDGER_COLUMNS, PLAN_YEAR, ROW_ID
from costloom.ledger import extracts, ledger_table, profiles
from costloom.session import create_scratch_folder
from costloom.sources.store import REJECTS, Table, save_table
from costloom.sources.tables import read_table, create_working_copy


def _read_data_rows(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.extract_data_rows(read_table(spark, folder, "ledger_sheet"))


def ledger_period_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each period label in the extracts with its year, month name, sort key and row count."""
    agg_columns = to_named_columns(**period_parts("period_label"), row_count="count(*)")
    return _read_data_rows(spark, folder).groupBy("period_label").agg(*agg_columns)


def ledger_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw posting date with its parsed timestamp and row count."""
    raw_dates_df = _read_data_rows(spark, folder).selectExpr("posting_date AS raw_text")
    return raw_dates_df.groupBy("raw_text").agg(
        *to_named_columns(
            posting_date=parse_timestamp("raw_text"), row_count="count(*)"
        )
    )


def ledger_code_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Restore each row's sub-account and supplier site codes from decimal or scientific notation."""
    return extracts.clean_columns(
        _read_data_rows(spark, folder), *extracts.REPAIRED_CODE_COLUMNS
    )


def ledger_amount_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's debit and credit, both as parsed and rounded to cents as stored in the ledger."""
    amount_exprs = {
        "debit_value": parse_amount(DEBIT),
        "credit_value": parse_amount(CREDIT),
        **{
            column: extracts.CLEANING_EXPRS[column]
            for column in extracts.AMOUNT_COLUMNS
        },
        "out_of_range": any_of(map(amount_out_of_range, extracts.AMOUNT_COLUMNS)),
    }
    return _read_data_rows(spark, folder).selectExpr(
        *ROW_ID, *to_select_exprs(amount_exprs)
    )


def ledger_source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts, estimated load time and recommended batch size for each extract."""
    return profiles.profile_source_files(read_table(spark, folder, "ledger_sheet"))


def ledger_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null, blank and distinct counts, maximum length and most frequent value per loaded column."""
    return profiles.profile_columns(_read_data_rows(spark, folder))


def ledger_batch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum debit and credit per 1,000-row batch of each extract, for reconciling a load with its source."""
    return profiles.batch_totals(_read_data_rows(spark, folder))


def ledger_distinct_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct invoice, supplier and cost center counts for each period in the extracts."""
    return profiles.estimate_distinct_counts(_read_data_rows(spark, folder))


def resent_file_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Flag extracts that duplicate the content of an earlier extract."""
    return profiles.find_duplicate_files(
        _read_data_rows(spark, folder).selectExpr(
            "file_id", *to_select_exprs(extracts.LINE_FINGERPRINT)
        )
    )


def ledger_period_replace(
    spark: SparkSession, folder: str, period: str = f"{PLAN_YEAR}12"
) -> DataFrame:
    """Restate one period from the extracts and return the ledger totals per period."""
    target = create_scratch_folder(spark, "ledger")
    save_table(
        read_table(spark, folder, "ledger_lines"), target, ledger_table.PERIOD_LAYOUT
    )
    was_replaced = ledger_table.replace_period(spark, folder, target, period).succeeded
    totals_df = ledger_table.period_totals(Table(spark, target).read())
    return totals_df.selectExpr(
        "*", f"{was_replaced} AND period_sort <=> {literal(period)} AS replaced"
    )


def ledger_duplicate_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact duplicates from the ledger and return each remaining line with its original occurrence count."""
    table = Table(spark, create_working_copy(spark, folder, "ledger_lines"))
    line_counts_df = ledger_table.count_duplicates(table.read())
    ledger_table.purge_duplicates(table, line_counts_df)
    return line_counts_df
