"""Spending reports that depend only on the ledger.

Window functions run over monthly aggregates, so each window partition has at most 1,200 rows (one per valid period).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from costloom.functions.dates import is_period, month_index, period_start
from costloom.functions.money import AMOUNT_TYPE, NET, as_total, ratio, total
from costloom.functions.sketches import QUANTILE_SKETCH_SIZE
from costloom.functions.sql import to_select_exprs, join_expressions, to_named_columns
from costloom.functions.text import is_blank, strip
from costloom.layouts import BUDGET, CREDIT, DEBIT
from costloom.operators.joins import lookup_join
from costloom.session import checkpoint


def aggregate_by_booked_month(
    ledger: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute `aggregates` grouped by `keys` and `booked_month`, excluding lines with a malformed period."""
    return (
        ledger.filter(is_period("period_sort"))
        .groupBy(*keys, "period_sort")
        .agg(*to_named_columns(booked_month=period_start("period_sort"), **aggregates))
        .drop("period_sort")
    )


def trial_balance(ledger: DataFrame) -> DataFrame:
    """Return monthly opening, debit, credit and closing amounts per cost centre and account, filling gaps."""
    window = f"OVER (PARTITION BY {join_expressions(BUDGET)} ORDER BY booked_month)"
    gap_months = (
        f"coalesce({month_index('next_month')} - {month_index('booked_month')} - 1, 0)"
    )
    return (
        aggregate_by_booked_month(
            ledger,
            BUDGET,
            line_count="count(*)",
            debit=total(DEBIT),
            credit=total(CREDIT),
        )
        .selectExpr(
            "*",
            f"sum(debit - credit) {window} AS closing",
            f"lead(booked_month) {window} AS next_month",
        )
        .selectExpr("*", f"explode(sequence(0, {gap_months})) AS later")
        .selectExpr(
            *BUDGET,
            "add_months(booked_month, later) AS booked_month",
            "if(later = 0, line_count, 0) AS line_count",
            "if(later = 0, closing - debit + credit, closing) AS opening",
            "if(later = 0, debit, 0) AS debit",
            "if(later = 0, credit, 0) AS credit",
            "closing",
        )
    )


def year_over_year(ledger: DataFrame) -> DataFrame:
    """Return each cost centre's monthly net with its prior-year value, growth and trailing 12-month total."""
    window_spec = (
        f"PARTITION BY cost_center_code ORDER BY {month_index('booked_month')}"
    )
    return (
        aggregate_by_booked_month(
            ledger.filter("cost_center_code IS NOT NULL"),
            ["cost_center_code"],
            net_amount=total(NET),
        )
        .selectExpr(
            "*",
            f"max(net_amount) OVER ({window_spec} RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS prior_year_net",
            f"sum(net_amount) OVER ({window_spec} RANGE 11 PRECEDING) AS trailing_net",
        )
        .selectExpr(
            "* EXCEPT (trailing_net)",
            f"{ratio('net_amount - prior_year_net', 'prior_year_net')} AS growth",
            "trailing_net",
        )
    )


def cross_charges(ledger: DataFrame) -> DataFrame:
    """Return each department's charges to other cost centres, the reverse charges and its share of their debits."""
    pair_keys = ["issuanee_dept", "cost_center_code"]
    pair_totals = checkpoint(
        ledger.filter(" AND ".join(f"NOT {is_blank(key)}" for key in pair_keys))
        .groupBy(*to_named_columns(**{key: strip(key) for key in pair_keys}))
        .agg(
            *to_named_columns(
                line_count="count(*)",
                net_amount=total(NET),
                debits=total(f"greatest({DEBIT}, 0)"),
            )
        )
    )
    reverse_totals = pair_totals.selectExpr(
        "cost_center_code AS issuanee_dept",
        "issuanee_dept AS cost_center_code",
        "net_amount AS reverse_net",
    )
    charges = pair_totals.filter("issuanee_dept <> cost_center_code").join(
        reverse_totals, pair_keys, "left"
    )
    centre_totals = pair_totals.groupBy("cost_center_code").agg(
        *to_named_columns(centre_debits="sum(debits)")
    )
    return lookup_join(charges, centre_totals, ["cost_center_code"]).selectExpr(
        *pair_keys,
        "line_count",
        "net_amount",
        f"{as_total('reverse_net')} AS reverse_net",
        f"{ratio('debits', 'centre_debits')} AS debit_share",
    )


def debit_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each account's positive debits in a single pass using mergeable KLL sketches.

    The sketches store integer cents rather than doubles, so each estimate is an actual debit value.
    """
    sketch = f"kll_sketch_agg_bigint(bigint({DEBIT} * 100), {QUANTILE_SKETCH_SIZE})"
    estimates = {
        f"p{percent:d}": f"CAST(kll_sketch_get_quantile_bigint(sketch, {percent / 100}D) * 0.01 AS {AMOUNT_TYPE})"
        for percent in percentiles
    }
    return (
        ledger.filter(f"{DEBIT} > 0")
        .groupBy("account_code")
        .agg(
            *to_named_columns(
                line_count="count(*)", max_debit=f"max({DEBIT})", sketch=sketch
            )
        )
        .selectExpr("* EXCEPT (sketch)", *to_select_exprs(estimates))
    )
