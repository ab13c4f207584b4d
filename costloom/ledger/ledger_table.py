"""The ledger table, partitioned by accounting period, and its maintenance jobs."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import is_period
from costloom.functions.money import total
from costloom.functions.sql import join_expressions, literal, to_named_columns
from costloom.layouts import (
    CREDIT,
    DEBIT,
    LEDGER_COLUMNS,
    LEDGER_HEADER_ROW,
    PLAN_YEAR,
    ROW_ID,
)
from costloom.ledger.extracts import (
    CLEANING_EXPRS,
    get_accepted_lines,
    extract_data_rows,
    get_rejected_rows,
)
from costloom.operators.repeat import repeat_rows
from costloom.results import LoadCounts
from costloom.session import materialize
from costloom.sources.store import REJECTS, ROWS, Layout, Table
from costloom.sources.tables import read_table

REMOVED_PART = "removed"


def period_partition(period_sort: str) -> str:
    """Build the partition expression for a period. Malformed periods share a partition, capping the total at 1,201."""
    return f"if({is_period(period_sort)}, {period_sort}, 'other')"


PERIOD_LAYOUT = Layout({"period": period_partition("period_sort")})


def get_year_partitions(year: int = PLAN_YEAR, first_month: int = 1) -> list[str]:
    """Return the partition values for `year`, from `first_month` through December."""
    return [f"{year:d}{month:02d}" for month in range(first_month, 13)]


def get_row_partitions(df: DataFrame, period_sort: str = "period_sort") -> list[str]:
    """Collect the distinct period partition values for the rows in `df`."""
    return [
        partition
        for (partition,) in df.selectExpr(period_partition(period_sort))
        .distinct()
        .collect()
    ]


def count_lines(ledger_df: DataFrame, year: int = PLAN_YEAR) -> tuple[int, int]:
    """Return the total line count and the count of lines whose period label ends in the two-digit year."""
    return tuple(
        ledger_df.selectExpr(
            "count(*)", f"count_if(endswith(period_label, '{year % 100:02d}'))"
        ).collect()[0]
    )


def period_totals(ledger_df: DataFrame) -> DataFrame:
    """Aggregate line count, debit and credit by `period_sort`, including malformed and null periods."""
    return ledger_df.groupBy("period_sort").agg(
        *to_named_columns(
            line_count="count(*)", debit=total(DEBIT), credit=total(CREDIT)
        )
    )


@dataclass(frozen=True)
class LineTotals:
    """Control totals for a set of ledger lines."""

    line_count: int = 0
    debit: Decimal = Decimal(0)
    credit: Decimal = Decimal(0)

    @classmethod
    def of(cls, df: DataFrame) -> "LineTotals":
        """Compute the line count and the debit and credit totals of `df`."""
        return cls(*df.selectExpr("count(*)", total(DEBIT), total(CREDIT)).collect()[0])


@dataclass(frozen=True)
class RestatementResult(LoadCounts):
    """Accepted and rejected row counts for a period restatement."""

    @property
    def succeeded(self) -> bool:
        """Whether the period's lines were replaced."""
        return self.accepted_rows > 0


def replace_period(
    spark: SparkSession,
    source: str,
    target: str,
    period: str,
    leading_rows: int = LEDGER_HEADER_ROW,
) -> RestatementResult:
    """Overwrite the lines for one `period_sort` with its valid rows from the `source` folder, if there are any.

    The period's rejected rows are quarantined in the same commit. Reruns do not duplicate them.
    """
    source_df = extract_data_rows(
        read_table(spark, source, "ledger_sheet"), leading_rows
    )
    source_df = materialize(
        source_df.filter(f"{CLEANING_EXPRS['period_sort']} = {literal(period)}")
    )
    if not (processed_count := source_df.count()):
        return RestatementResult(0, 0)
    table = Table(spark, target)
    rejected_df = materialize(get_rejected_rows(source_df))
    transaction = table.begin()
    transaction.append(
        (
            rejected_df.subtract(table.read(REJECTS))
            if table.has(REJECTS)
            else rejected_df
        ),
        REJECTS,
    )
    restated_df = get_accepted_lines(source_df)
    if partitions := get_row_partitions(restated_df):
        other_periods_df = table.read(partitions=partitions).filter(
            f"period_sort IS DISTINCT FROM {literal(period)}"
        )
        transaction.replace(
            other_periods_df.unionByName(restated_df.select(*other_periods_df.columns)),
            by=PERIOD_LAYOUT,
            partitions=partitions,
        )
    transaction.commit()
    rejected_count = rejected_df.count()
    return RestatementResult(processed_count - rejected_count, rejected_count)


def count_duplicates(ledger_df: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of distinct lines with their occurrence counts in `copies`.

    If the ledger has file ID and row number columns, keep the values from the earliest occurrence.
    """
    lineage_columns = [column for column in ROW_ID if column in ledger_df.columns]
    lineage_exprs = {
        column: f"min(struct({join_expressions(lineage_columns)})).{column}"
        for column in lineage_columns
    }
    return materialize(
        ledger_df.groupBy(*LEDGER_COLUMNS).agg(
            *to_named_columns(**lineage_exprs, copies="count(*)")
        )
    )


def purge_duplicates(table: Table, line_counts_df: DataFrame) -> LineTotals:
    """Overwrite the table with one copy of each line in `line_counts_df`.

    Append the duplicates to the `removed` part and return their control totals.
    """
    transaction = table.begin()
    transaction.replace(line_counts_df.drop("copies"), by=PERIOD_LAYOUT.gathered())
    removed_df = transaction.append(
        repeat_rows(line_counts_df, "copies - 1").drop("copies", "copy_no"),
        REMOVED_PART,
    )
    transaction.commit()
    return LineTotals.of(removed_df)


def run_purge(spark: SparkSession, target: str) -> LineTotals:
    """Remove exact duplicates from the ledger at `target` and return the totals of the removed lines."""
    table = Table(spark, target)
    return purge_duplicates(table, count_duplicates(table.read()))


def compact_ledger(spark: SparkSession, target: str, period: str | None = None) -> None:
    """Compact the small files left by repeated appends, in one period partition or all of them.

    The quarantine and the table's other parts are also compacted.
    """
    table = Table(spark, target)
    partitions = None if period is None else [period]
    transaction = table.begin()
    transaction.replace(
        table.read(partitions=partitions),
        by=PERIOD_LAYOUT.gathered(),
        partitions=partitions,
    )
    for part in table.parts.keys() - {ROWS}:
        transaction.replace(table.read(part).hint("rebalance"), part)
    transaction.commit()
