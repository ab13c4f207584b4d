"""Reports that use only plan data."""

from pyspark.sql import DataFrame

from costloom.functions.dates import MONTH_NUMBERS, in_year
from costloom.functions.money import TOTAL_TYPE, as_total, to_cents
from costloom.functions.numbers import is_finite
from costloom.functions.sql import all_not_null, to_named_columns
from costloom.layouts import BUDGET, PLAN_YEAR


def process_attainment(expense: DataFrame) -> DataFrame:
    """Compare planned and achieved amounts for machining (MC) and assembly (ASSY) per cost centre and month."""
    group_keys = ("cost_center_code", "plan_month")
    stack_args = "'MC', ratio_plan_mc, ratio_result_mc, 'ASSY', ratio_plan_assy, ratio_result_assy"
    return (
        expense.filter(all_not_null(group_keys))
        .selectExpr(
            *group_keys, f"stack(2, {stack_args}) AS (process, planned, achieved)"
        )
        .filter(f"planned > 0 AND {is_finite('planned')} AND {is_finite('achieved')}")
        .groupBy(*group_keys, "process")
        .agg(
            *to_named_columns(
                pair_count="count(*)",
                plan_total="sum(planned)",
                result_total="sum(achieved)",
                attainment="sum(achieved) / sum(planned)",
                short_count="count_if(achieved < planned)",
            )
        )
    )


def pivot_plan_by_month(expense: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """Pivot the plan to one row per plan line with a column per month; months with no rows are null."""
    group_keys = (*BUDGET, "running_code")
    month_exprs = {
        f"m{n:02d}": f"CAST(sum(if(month = {n}, cents, NULL)) AS {TOTAL_TYPE})"
        for n in MONTH_NUMBERS
    }
    month_columns = list(month_exprs)

    def build_subtotal_expr(columns: list[str]) -> str:
        return " + ".join(map(as_total, columns))

    return (
        expense.filter(in_year("plan_month", year))
        .selectExpr(
            *group_keys,
            "month(plan_month) AS month",
            f"coalesce({to_cents('plan_amount')}, 0) AS cents",
        )
        .groupBy(*group_keys)
        .agg(*to_named_columns(**month_exprs))
        .selectExpr(
            *group_keys,
            *month_columns[:6],
            f"{build_subtotal_expr(month_columns[:6])} AS first_half",
            *month_columns[6:],
            f"{build_subtotal_expr(month_columns[6:])} AS second_half",
        )
        .selectExpr("*", "first_half + second_half AS year_total")
    )
