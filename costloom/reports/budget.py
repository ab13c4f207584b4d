"""Budget vs. actual reports. The other budget reports build on `compare_plan_to_actuals`."""

from pyspark.sql import DataFrame

from costloom.functions.dates import in_year, is_period_of, period_start
from costloom.functions.money import NET, as_total, ratio, to_cents, total
from costloom.functions.sql import to_select_exprs, join_expressions, to_named_columns
from costloom.functions.text import clean_text, is_filled
from costloom.layouts import BUDGET, CREDIT, DEBIT, PLAN_FIELD_BY_COLUMN, PLAN_YEAR

BUDGET_KEY = ("budget_month", *BUDGET)
SPENDING_COLUMNS = ("period_sort", *BUDGET, DEBIT, CREDIT)
HAS_CODES = " AND ".join(map(is_filled, BUDGET))

# The ledger stores codes as entered, so normalize both sides with the plan's rules to make the keys match.
CLEAN_CODES = {
    code: clean_text(code, PLAN_FIELD_BY_COLUMN[code].cut_to) for code in BUDGET
}


def prepare_plan_rows(
    expense: DataFrame,
    year: int = PLAN_YEAR,
    first_month: int = 1,
    **extra_columns: str,
) -> DataFrame:
    """Select `BUDGET_KEY`, `extra_columns` and `planned` (rounded to cents, never null) from the year's expense rows."""
    return expense.filter(
        f"{in_year('plan_month', year, first_month)} AND {HAS_CODES}"
    ).selectExpr(
        "trunc(plan_month, 'month') AS budget_month",
        *to_select_exprs(CLEAN_CODES | extra_columns),
        f"coalesce({to_cents('plan_amount')}, 0) AS planned",
    )


def prepare_ledger_rows(
    ledger: DataFrame, year: int = PLAN_YEAR, first_month: int = 1, **extra_columns: str
) -> DataFrame:
    """Select `BUDGET_KEY`, `extra_columns` and `spent` (the net amount, never null) from the year's ledger lines."""
    return ledger.filter(
        f"{is_period_of('period_sort', year, first_month)} AND {HAS_CODES}"
    ).selectExpr(
        f"{period_start('period_sort')} AS budget_month",
        *to_select_exprs(CLEAN_CODES | extra_columns),
        f"{NET} AS spent",
    )


def compare_plan_to_actuals(
    expense: DataFrame, ledger: DataFrame, year: int = PLAN_YEAR
) -> DataFrame:
    """Return plan, spend, variance and status for each month, cost centre and account in either input.

    Unioning the inputs avoids a join and needs only one aggregation, with a single shuffle of partial sums.
    """
    status_expr = """CASE WHEN count(planned) = 0 THEN 'unbudgeted' WHEN count(spent) = 0 THEN 'unspent'
        WHEN sum(spent) > sum(planned) THEN 'over' ELSE 'within' END"""
    return (
        prepare_plan_rows(expense, year)
        .unionByName(prepare_ledger_rows(ledger, year), allowMissingColumns=True)
        .groupBy(*BUDGET_KEY)
        .agg(
            *to_named_columns(
                planned=total("planned"),
                spent=total("spent"),
                variance=f"{total('spent')} - {total('planned')}",
                budget_status=status_expr,
            )
        )
    )


def burn_to_date(comparison: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """Return twelve rows per budget with year-to-date plan and spend, remaining budget and first exhausted month."""
    partition_clause = f"PARTITION BY {join_expressions(BUDGET)}"
    ytd_window = f"OVER ({partition_clause} ORDER BY budget_month)"
    return (
        comparison.groupBy(*BUDGET)
        .agg(
            *to_named_columns(
                months="map_from_entries(collect_list(struct(budget_month, struct(planned, spent))))"
            )
        )
        .selectExpr(
            "*",
            f"explode(sequence(DATE'{year:d}-01', DATE'{year:d}-12', INTERVAL 1 MONTH)) AS budget_month",
        )
        .selectExpr(
            *BUDGET, "budget_month", "try_element_at(months, budget_month) AS amounts"
        )
        .selectExpr(
            *BUDGET,
            "budget_month",
            as_total(f"sum(amounts.planned) {ytd_window}") + " AS planned_to_date",
            as_total(f"sum(amounts.spent) {ytd_window}") + " AS spent_to_date",
            as_total(f"sum(amounts.planned) OVER ({partition_clause})")
            + " AS annual_plan",
        )
        .selectExpr(
            "* EXCEPT (annual_plan)", "annual_plan - spent_to_date AS remaining"
        )
        .selectExpr(
            "*",
            f"min(if(remaining < 0, budget_month, NULL)) OVER ({partition_clause}) AS exhausted_month",
        )
    )


def rollup(comparison: DataFrame) -> DataFrame:
    """Aggregate totals over a cube of cost centre, account and half-year; rolled-up dimensions are null."""
    sum_exprs = {column: total(column) for column in ("planned", "spent", "variance")}
    # Pre-aggregate by half-year so the cube, which expands each row eightfold, gets a sixth of the rows.
    half_year_totals = comparison.groupBy(
        *BUDGET, *to_named_columns(half_no="if(month(budget_month) <= 6, 1, 2)")
    ).agg(
        *to_named_columns(
            **sum_exprs,
            unbudgeted_spent=total("if(budget_status = 'unbudgeted', spent, NULL)"),
            over_count="count_if(budget_status = 'over')",
        )
    )
    return half_year_totals.cube(*BUDGET, "half_no").agg(
        *to_named_columns(
            **sum_exprs,
            unbudgeted_spent=total("unbudgeted_spent"),
            over_count="sum(over_count)",
        )
    )


def project_year_end(comparison: DataFrame, closed_months: int = 9) -> DataFrame:
    """Forecast each budget's year-end spend, both from the remaining plan and from the run rate."""
    if not 1 <= closed_months <= 12:
        raise ValueError("closed_months must be between 1 and 12")
    is_closed = f"month(budget_month) <= {closed_months:d}"
    return (
        comparison.groupBy(*BUDGET)
        .agg(
            *to_named_columns(
                annual_plan=total("planned"),
                closed_spent=total(f"if({is_closed}, spent, NULL)"),
                open_plan=total(f"if({is_closed}, NULL, planned)"),
            )
        )
        .selectExpr(
            "*",
            "closed_spent + open_plan AS outlook",
            "closed_spent + open_plan - annual_plan AS outlook_gap",
            as_total(f"closed_spent * 12 / {closed_months:d}") + " AS run_rate_outlook",
        )
    )


def largest_overspends(
    expense: DataFrame, ledger: DataFrame, top_n: int = 3, year: int = PLAN_YEAR
) -> DataFrame:
    """Return the `top_n` overspent accounts per cost centre and month, each with its top supplier by spend."""
    supplier_filter = "FILTER (WHERE supplier_code IS NOT NULL)"
    rank_window = "PARTITION BY budget_month, cost_center_code ORDER BY variance DESC, account_code"
    return (
        prepare_plan_rows(expense, year)
        .unionByName(
            prepare_ledger_rows(ledger, year, supplier_code="supplier_code"),
            allowMissingColumns=True,
        )
        .groupBy(*BUDGET_KEY, "supplier_code")
        .agg(*to_named_columns(planned="sum(planned)", spent="sum(spent)"))
        .groupBy(*BUDGET_KEY)
        .agg(
            *to_named_columns(
                variance=f"{total('spent')} - {total('planned')}",
                top_supplier=f"min_by(supplier_code, struct(-spent, supplier_code)) {supplier_filter}",
                supplier_spent=f"max({as_total('spent')}) {supplier_filter}",
            )
        )
        .filter("variance > 0")
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS rank_no")
        .filter(f"rank_no <= {top_n:d}")
        .select(
            "budget_month",
            "cost_center_code",
            "rank_no",
            "account_code",
            "variance",
            "top_supplier",
            "supplier_spent",
        )
    )


def target_attainment(
    expense: DataFrame, ledger: DataFrame, first_month: int = 7, year: int = PLAN_YEAR
) -> DataFrame:
    """Compare savings to the reduction target for each planned cost centre and month from `first_month` onwards."""
    return (
        prepare_plan_rows(
            expense, year, first_month, target=to_cents("target_reduction")
        )
        .unionByName(
            prepare_ledger_rows(ledger, year, first_month), allowMissingColumns=True
        )
        .groupBy("cost_center_code", "budget_month")
        .agg(
            *to_named_columns(
                planned=total("planned"),
                spent=total("spent"),
                saving_target=total("target"),
                plan_rows="count(planned)",
            )
        )
        .filter("plan_rows > 0")
        .selectExpr(
            "* EXCEPT (plan_rows)",
            "planned - spent AS saving",
            f"{ratio('planned - spent', 'saving_target')} AS attainment",
            "CASE WHEN saving_target > 0 THEN planned - spent >= saving_target END AS target_met",
        )
    )
