"""Cost allocation: spend to plan lines, service costs between cost centres, and plan rephasing to targets."""

from pyspark.sql import DataFrame

from costloom.functions.dates import MONTH_NUMBERS, in_year, is_period_of
from costloom.functions.money import as_total, total
from costloom.functions.numbers import is_finite
from costloom.functions.sql import all_not_null, join_expressions, to_named_columns
from costloom.layouts import DEBIT, PLAN_YEAR
from costloom.operators.joins import lookup_join
from costloom.operators.ordered import group_sum, running_sum, split_window
from costloom.plans.reshape import REDUCTION_RATE
from costloom.reports.budget import BUDGET_KEY, prepare_ledger_rows, prepare_plan_rows
from costloom.session import checkpoint, materialize

_WIDE_INTEGER_TYPE = "decimal(38,0)"
_LIMB_BASE = 10**12
_STEPS_PER_CHECKPOINT = 5


def allocate_spend_to_activities(
    expense: DataFrame, ledger: DataFrame, year: int = PLAN_YEAR
) -> DataFrame:
    """Allocate each budget's monthly spend to its plan lines pro rata by planned amount, exact to the cent.

    Uses the largest remainder method: shares are rounded down and leftover cents go to the largest
    remainders. Spend with no positive plan line is returned unsplit, with a null running_code.
    """
    amounts = checkpoint(
        prepare_plan_rows(
            expense.filter("running_code IS NOT NULL"),
            year,
            running_code="running_code",
        )
        .unionByName(prepare_ledger_rows(ledger, year), allowMissingColumns=True)
        .groupBy(*BUDGET_KEY, "running_code")
        .agg(*to_named_columns(plan_weight=total("planned"), spent=total("spent")))
        .filter("plan_weight > 0 OR spent <> 0")
    )
    budget_totals = amounts.groupBy(*BUDGET_KEY).agg(
        *to_named_columns(all_weight="sum(plan_weight)", spent="sum(spent)")
    )
    recipients = (
        lookup_join(
            amounts.drop("spent"),
            budget_totals.filter("spent <> 0"),
            BUDGET_KEY,
            "inner",
        )
        .filter("running_code IS NOT NULL OR all_weight = 0")
        .selectExpr(
            "* EXCEPT (all_weight)",
            f"CAST(abs(spent) * 100 AS {_WIDE_INTEGER_TYPE}) AS cents",
            f"CAST(if(all_weight = 0, 1, plan_weight * 100) AS {_WIDE_INTEGER_TYPE}) AS part",
            f"CAST(if(all_weight = 0, 1, all_weight * 100) AS {_WIDE_INTEGER_TYPE}) AS whole",
        )
    )
    shares = _with_exact_divmod(recipients).selectExpr(
        *BUDGET_KEY,
        "running_code",
        "plan_weight",
        "spent",
        "whole",
        "share",
        "-remainder AS largest_first",
    )
    ranked = split_window(
        shares,
        BUDGET_KEY,
        ["largest_first", "running_code"],
        place=running_sum("1"),
        lost=group_sum("-largest_first"),
    )
    cents_expr = "(share + int(place * whole <= lost)) * if(spent < 0, -1, 1)"
    return ranked.selectExpr(
        *BUDGET_KEY,
        "running_code",
        "plan_weight",
        f"{as_total(f'{cents_expr} / 100')} AS allocated",
    )


def _with_exact_divmod(df: DataFrame) -> DataFrame:
    """Add the quotient (`share`) and `remainder` of cents * part / whole, using long division to avoid overflow."""
    return (
        df.selectExpr("*", f"(cents div {_LIMB_BASE}) * part AS upper")
        .selectExpr(
            "*", f"upper % whole * {_LIMB_BASE} + cents % {_LIMB_BASE} * part AS lower"
        )
        .selectExpr(
            "*",
            f"CAST(upper div whole AS {_WIDE_INTEGER_TYPE}) * {_LIMB_BASE} + lower div whole AS share",
            "lower % whole AS remainder",
        )
    )


def reallocate_service_cost(ledger: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each cost centre's own debits and its final cost after iteratively reallocating service costs.

    In each iteration, every centre splits its unsettled cost in proportion to the debits it issued. Its own
    share is settled and the rest goes to the centres it serves. A centre that issued no debits settles all its cost.
    """
    key_columns = ("issuanee_dept", "cost_center_code")
    # Add a self-edge for every centre, even with a zero debit, so settled cost carries over to the next iteration.
    flows = checkpoint(
        ledger.filter(f"{DEBIT} > 0 AND {all_not_null(key_columns)}")
        .groupBy(*key_columns)
        .agg(*to_named_columns(debit=total(DEBIT)))
        .selectExpr(
            """stack(3, issuanee_dept, cost_center_code, debit, issuanee_dept, issuanee_dept, NULL,
                cost_center_code, cost_center_code, NULL) AS (centre, receiver, debit)"""
        )
        .groupBy("centre", "receiver")
        .agg(*to_named_columns(debit=total("debit")))
    )
    shares = materialize(
        lookup_join(
            flows,
            flows.groupBy("centre").agg(*to_named_columns(issued="sum(debit)")),
            ["centre"],
            "inner",
        ).selectExpr(
            "centre",
            "receiver",
            "if(issued = 0, 1D, double(debit) / double(issued)) AS share",
        )
    )
    balances = flows.groupBy(*to_named_columns(centre="receiver")).agg(
        *to_named_columns(
            own_cost=total("debit"), settled="0D", unsettled="double(sum(debit))"
        )
    )
    settlement_aggs = to_named_columns(
        own_cost="max(if(centre = receiver, own_cost, NULL))",
        settled="sum(if(centre = receiver, settled + unsettled * share, 0D))",
        unsettled="sum(if(centre = receiver, 0D, unsettled * share))",
    )
    for iteration in range(1, iterations + 1):
        reallocated = (
            lookup_join(shares, balances, ["centre"], "inner")
            .groupBy("receiver")
            .agg(*settlement_aggs)
        )
        balances = reallocated.withColumnRenamed("receiver", "centre")
        if iteration % _STEPS_PER_CHECKPOINT == 0 and iteration < iterations:
            balances = checkpoint(balances)
    return balances.selectExpr(
        "centre AS cost_center_code", "own_cost", "settled + unsettled AS final_cost"
    )


def seasonal_shares(ledger: DataFrame, year: int) -> list[float]:
    """Return each month's share of the year's positive debits, or equal shares if there are none."""
    debit_lines = ledger.filter(f"{DEBIT} > 0 AND {is_period_of('period_sort', year)}")
    period_debits = dict(debit_lines.groupBy("period_sort").sum(DEBIT).collect())
    if not period_debits:
        return [1 / len(MONTH_NUMBERS) for _ in MONTH_NUMBERS]
    return [
        float(period_debits.get(f"{year}{month:02d}", 0) / sum(period_debits.values()))
        for month in MONTH_NUMBERS
    ]


def rephase(
    expense: DataFrame,
    ledger: DataFrame,
    reduction_rate: float = REDUCTION_RATE,
    iterations: int = 20,
    year: int = PLAN_YEAR,
) -> DataFrame:
    """Rescale the plan to cut each cost centre by `reduction_rate` and match the prior year's seasonality.

    Uses iterative proportional fitting. After any iteration, each cell is its planned amount times a monthly
    factor, rescaled to its centre's target. The only state is therefore twelve factors, and each iteration
    is a single aggregation over the centres.
    """
    is_valid = f"cost_center_code IS NOT NULL AND plan_amount > 0 AND {is_finite('plan_amount')}"
    monthly_plan_exprs = join_expressions(
        f"sum(if(month(plan_month) = {month}, plan_amount, 0D))"
        for month in MONTH_NUMBERS
    )
    centre_plans = checkpoint(
        expense.filter(f"{in_year('plan_month', year)} AND {is_valid}")
        .groupBy("cost_center_code")
        .agg(
            *to_named_columns(
                months=f"array({monthly_plan_exprs})",
                target=f"sum(plan_amount) * {1 - reduction_rate}D",
            )
        )
    )
    shares = seasonal_shares(ledger, year - 1)
    total_target = centre_plans.selectExpr("coalesce(sum(target), 0D)").collect()[0][0]
    month_totals_expr = f"array({join_expressions(f'coalesce(sum(cells[{month - 1}]), 0D)' for month in MONTH_NUMBERS)})"

    factors = [1.0 for _ in MONTH_NUMBERS]
    fitted = centre_plans.selectExpr("*", "months AS cells")
    for _ in range(iterations):
        month_totals = fitted.selectExpr(month_totals_expr).collect()[0][0]
        factors = [
            (
                factor * total_target * share / month_total
                if share and month_total
                else factor
            )
            for factor, share, month_total in zip(
                factors, shares, month_totals, strict=True
            )
        ]
        fitted = _scale_to_targets(centre_plans, factors)
    return (
        fitted.selectExpr(
            "cost_center_code", "cells", "posexplode(months) AS (place, planned)"
        )
        .filter("planned > 0")
        .selectExpr(
            "cost_center_code",
            f"make_date({year:d}, place + 1, 1) AS budget_month",
            "planned",
            "cells[place] AS rephased",
        )
    )


def _scale_to_targets(centre_plans: DataFrame, factors: list[float]) -> DataFrame:
    factor_literals = join_expressions(f"double('{factor!r}')" for factor in factors)
    return centre_plans.selectExpr(
        "*",
        f"zip_with(months, array({factor_literals}), (planned, factor) -> planned * factor) AS scaled",
        "try_divide(target, aggregate(scaled, 0D, (so_far, cell) -> so_far + cell)) AS centre_factor",
    ).selectExpr("*", "transform(scaled, cell -> cell * centre_factor) AS cells")
