"""The stored expense table, partitioned by month so that a job rewrites only the affected partitions."""

from datetime import date

from pyspark.sql import SparkSession

from costloom.functions.sql import to_select_exprs
from costloom.layouts import PLAN_YEAR
from costloom.plans.reshape import derived_measures
from costloom.sources.store import Layout, Table

BY_PLAN_MONTH = Layout({"month": "coalesce(string(plan_month), 'none')"})


def month_partitions(year: int = PLAN_YEAR, first_month: int = 1) -> list[str]:
    """List a year's possible partitions from `first_month` on. Imported rows may fall on any day of the month."""
    days = range(
        date(year, first_month, 1).toordinal(), date(year + 1, 1, 1).toordinal()
    )
    return [date.fromordinal(day).isoformat() for day in days]


def republish_month(spark: SparkSession, target: str, month: date) -> bool:
    """Recompute one month's measures from its planned amounts. Return False if the month has no rows."""
    table = Table(spark, target)
    partitions = [month.isoformat()]
    rows = table.read(partitions=partitions)
    month_filter = f"plan_month = DATE'{month.isoformat()}'"
    if rows.filter(month_filter).isEmpty():
        return False
    column_exprs = {name: name for name in rows.columns}
    for name, expr in derived_measures("coalesce(nanvl(plan_amount, 0D), 0D)").items():
        column_exprs[name] = f"if({month_filter}, {expr}, {name})"
    change = table.begin()
    change.replace(
        rows.selectExpr(*to_select_exprs(column_exprs)),
        by=BY_PLAN_MONTH,
        partitions=partitions,
    )
    change.commit()
    return True
