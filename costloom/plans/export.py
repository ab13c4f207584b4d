"""Export the reshaped plan as XLSX workbooks, with the header labels used by both planners and load jobs."""

from pyspark.sql import DataFrame, SparkSession

from costloom.layouts import PLAN_FIELDS
from costloom.plans.reshape import CELL_ID, LABEL_SLUG
from costloom.sources.store import Table
from costloom.sources.workbooks import build_workbooks, save_workbooks

_LABELS = {field.cell: field.label for field in PLAN_FIELDS}


def build_master_workbooks(master: DataFrame) -> DataFrame:
    """Build workbooks from the master rows, splitting them across files as needed."""
    return build_workbooks(master, "'master'", CELL_ID, _LABELS)


def build_month_workbooks(months: DataFrame) -> DataFrame:
    """Build separate workbooks for each month label."""
    return build_workbooks(months, f"'month-' || {LABEL_SLUG}", CELL_ID, _LABELS)


def run_export(spark: SparkSession, master: str, months: str, target: str) -> None:
    """Write the tables at `master` and `months` as workbooks into the new folder `target`."""
    master_rows = Table(spark, master).read()
    month_rows = Table(spark, months).read()
    save_workbooks(build_master_workbooks(master_rows), f"{target}/master")
    save_workbooks(build_month_workbooks(month_rows), f"{target}/months")
