"""Unpivot wide plan sheets with twelve month columns into one row per plan line and month."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import month_number
from costloom.functions.numbers import parse_number
from costloom.functions.sql import to_select_exprs, join_expressions, literal
from costloom.layouts import (
    LINE_FIELDS,
    MEASURE_FIELDS,
    MEASURES,
    MONTH_POSITIONS,
    PLAN_HEADER_ROW,
    PLAN_WIDTH,
    ROW_ID,
    positional_column_names,
)
from costloom.operators.joins import lookup_join
from costloom.sources.store import Layout, Table
from costloom.sources.tables import read_table

CELL_ID = (*ROW_ID, "cell_no")

# The savings target as a fraction of the planned amount, and the process shares as percentages of it.
REDUCTION_RATE = 0.1
SHARE_PERCENT = {
    "ratio_plan_mc": 0.05,
    "ratio_result_mc": 0.03,
    "ratio_plan_assy": 0.02,
    "ratio_result_assy": 0.01,
}

# Partition by parsed month, then by label. The original label stays in the data, and the hash prevents
# path collisions between 'Apr' and 'APR', or 'a/b' and 'a:b', on any file system.
LABEL_SLUG = "concat(regexp_replace(left(month_label, 30), '[^A-Za-z0-9-]', '_'), '-', hex(xxhash64(month_label)))"
BY_MONTH_LABEL = Layout(
    {
        "month": f"coalesce(string({month_number('month_label')}), 'unknown')",
        "label": LABEL_SLUG,
    }
).gathered()

_LINE_CELLS = {
    field.cell: f"c{position}" for position, field in enumerate(LINE_FIELDS, 1)
}
_LONG_COLUMNS = (*CELL_ID, *_LINE_CELLS, "month_label")


def derived_measures(amount: str) -> dict[str, str]:
    """Return the SQL expressions that derive the five measures from a planned amount."""
    share_exprs = {
        name: f"{amount} * {percent}D / 100" for name, percent in SHARE_PERCENT.items()
    }
    return {"target_reduction": f"{amount} * {REDUCTION_RATE}D", **share_exprs}


def extract_plan_lines(sheet: DataFrame) -> DataFrame:
    """Return all rows below the header, including blank and duplicate rows."""
    return sheet.filter(f"row_no > {PLAN_HEADER_ROW}")


def extract_month_headers(sheet: DataFrame, **extra_exprs: str) -> DataFrame:
    """Select `label_<position>` for each month position, plus `extra_exprs`, from each file's header row, if any."""
    label_exprs = {f"label_{position}": f"c{position}" for position in MONTH_POSITIONS}
    return sheet.filter(f"row_no = {PLAN_HEADER_ROW}").selectExpr(
        "file_id", *to_select_exprs(label_exprs | extra_exprs)
    )


def _unpivot(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    stack_args = join_expressions(
        f"{position}, label_{position}, c{position}" for position in MONTH_POSITIONS
    )
    stack_expr = f"stack({len(MONTH_POSITIONS)}, {stack_args}) AS (cell_no, month_label, plan_amount)"
    return lines.selectExpr(
        *ROW_ID, *to_select_exprs(_LINE_CELLS), stack_expr, *passthrough_columns
    )


def master_rows(sheet: DataFrame) -> DataFrame:
    """Unpivot each plan line to twelve rows labelled from its file's header. Unparseable amounts become 0; measures are null."""
    lines = lookup_join(
        extract_plan_lines(sheet), extract_month_headers(sheet), ["file_id"]
    )
    return _unpivot(lines).selectExpr(
        *_LONG_COLUMNS,
        f"coalesce({parse_number('plan_amount')}, 0D) AS plan_amount",
        *to_select_exprs(dict.fromkeys(MEASURES, "CAST(NULL AS double)")),
    )


def month_rows(master: DataFrame) -> DataFrame:
    """Return the master rows that have a month label, with measures derived from their amounts."""
    measure_exprs = to_select_exprs(derived_measures("plan_amount"))
    return master.filter("month_label <> ''").selectExpr(
        *_LONG_COLUMNS, "plan_amount", *measure_exprs
    )


def unpivot_with_source_measures(sheet: DataFrame) -> DataFrame:
    """Unpivot each plan line to twelve rows, keeping all cells as text and looking up measures by header label."""
    cell_columns = positional_column_names(PLAN_WIDTH)
    position_exprs = {
        f"place_{field.column}": f"nullif(int(array_position(array({join_expressions(cell_columns)}), {literal(field.label)})), 0)"
        for field in MEASURE_FIELDS
    }
    measure_exprs = {
        name: f"elt(place_{name}, {join_expressions(cell_columns)})"
        for name in MEASURES
    }
    lines = lookup_join(
        extract_plan_lines(sheet),
        extract_month_headers(sheet, **position_exprs),
        ["file_id"],
    )
    long_rows = _unpivot(
        lines.selectExpr("*", *to_select_exprs(measure_exprs)), *MEASURES
    )
    return long_rows.selectExpr(*_LONG_COLUMNS, "plan_amount", *MEASURES)


@dataclass(frozen=True)
class ReshapeResult:
    """Row counts of the tables written by `run_reshape`."""

    master_rows: int
    month_rows: int

    @property
    def succeeded(self) -> bool:
        """Whether the run produced any month rows for downstream jobs."""
        return self.month_rows > 0


def run_reshape(
    spark: SparkSession, source: str, master: str, months: str
) -> ReshapeResult:
    """Reshape the plan sheets in folder `source` into the tables at `master` and `months`.

    Both tables are overwritten, and neither is committed until both are written.
    """
    sheet = read_table(spark, source, "plan_sheet")
    master_change = Table(spark, master).begin()
    months_change = Table(spark, months).begin()
    stored_master = master_change.replace(master_rows(sheet))
    stored_months = months_change.replace(month_rows(stored_master), by=BY_MONTH_LABEL)
    master_change.commit()
    months_change.commit()
    return ReshapeResult(stored_master.count(), stored_months.count())
