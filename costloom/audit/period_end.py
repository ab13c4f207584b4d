"""Period-end checks for ledger completeness and reconciliation with the reporting table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.dates import month_index, month_start
from costloom.functions.money import NET, total
from costloom.functions.sql import all_not_null, join_expressions, to_named_columns
from costloom.layouts import BUDGET, CREDIT, DEBIT
from costloom.reports.spending import aggregate_by_booked_month


def _build_month_filter(df: DataFrame) -> str:
    """Build a posting date predicate for the months present in `df`, using ranges to allow data skipping."""
    # Safe to collect: there are at most twelve rows per year.
    month_indexes_df = (
        df.selectExpr(month_index("CAST(posting_date AS date)")).distinct().dropna()
    )
    months = {index - 1 for (index,) in month_indexes_df.collect()}
    starts = sorted(month for month in months if month - 1 not in months)
    stops = sorted(month + 1 for month in months if month + 1 not in months)

    def month_start_timestamp(month: int) -> str:
        return f"make_timestamp_ntz({month // 12}, {month % 12 + 1}, 1, 0, 0, 0)"

    range_predicates = (
        f"posting_date >= {month_start_timestamp(start)} AND posting_date < {month_start_timestamp(stop)}"
        for start, stop in zip(starts, stops, strict=True)
    )
    return " OR ".join(range_predicates) or "false"


def reconcile(ledger_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
    """Return ledger and actuals mismatches by day, invoice and cost centre for the months in `actuals_df`."""
    group_keys = ("posting_day", "invoice_no", "cost_center_code")

    def select_signed_amounts(df: DataFrame, in_ledger: bool) -> DataFrame:
        sign = "" if in_ledger else "-"
        return df.filter("posting_date IS NOT NULL").selectExpr(
            "CAST(posting_date AS date) AS posting_day",
            *group_keys[1:],
            f"{in_ledger} AS in_ledger",
            f"{sign}{DEBIT} AS debit",
            f"{sign}{CREDIT} AS credit",
        )

    finding_expr = """CASE WHEN actuals_rows = 0 THEN 'only_ledger' WHEN ledger_rows = 0 THEN 'only_actuals'
        WHEN debit_gap <> 0 OR credit_gap <> 0 THEN 'amount' WHEN ledger_rows <> actuals_rows THEN 'count' END"""
    agg_exprs = {
        "ledger_rows": "count_if(in_ledger)",
        "actuals_rows": "count_if(NOT in_ledger)",
        "debit_gap": total("debit"),
        "credit_gap": total("credit"),
    }
    return (
        select_signed_amounts(
            ledger_df.filter(_build_month_filter(actuals_df)), in_ledger=True
        )
        .unionByName(select_signed_amounts(actuals_df, in_ledger=False))
        .groupBy(*group_keys)
        .agg(*to_named_columns(**agg_exprs))
        .selectExpr(*group_keys, f"{finding_expr} AS finding", *agg_exprs)
        .filter("finding IS NOT NULL")
    )


def find_cutoff_errors(ledger_df: DataFrame) -> DataFrame:
    """Aggregate, per cost centre, the lines whose booked month differs from their posting month."""
    dated_df = ledger_df.filter("posting_date IS NOT NULL").selectExpr(
        "*", f"{month_start('posting_date')} AS dated_month"
    )
    return (
        aggregate_by_booked_month(
            dated_df,
            ["cost_center_code", "dated_month"],
            line_count="count(*)",
            net_amount=total(NET),
        )
        .filter("booked_month <> dated_month")
        .selectExpr(
            "cost_center_code",
            "booked_month",
            "dated_month",
            f"{month_index('booked_month')} - {month_index('dated_month')} AS months_late",
            "line_count",
            "net_amount",
        )
    )


def find_missing_charges(ledger_df: DataFrame, streak: int = 3) -> DataFrame:
    """Find the first month missing a charge after `streak` consecutive monthly charges, with their median to accrue."""
    if streak < 1:
        raise ValueError("streak must be at least 1")
    series_keys = (*BUDGET, "supplier_code")
    charges_df = ledger_df.filter(f"{DEBIT} > 0 AND {all_not_null(series_keys)}")
    latest_month = (
        aggregate_by_booked_month(charges_df, [])
        .selectExpr("max(booked_month)")
        .scalar()
    )
    window_spec = f"PARTITION BY {join_expressions(series_keys)} ORDER BY {month_index('booked_month')}"
    return (
        aggregate_by_booked_month(charges_df, series_keys, amount=total(DEBIT))
        .selectExpr(
            *series_keys,
            "add_months(booked_month, 1) AS missing_month",
            f"lead(booked_month) OVER ({window_spec}) AS next_month",
            f"collect_list(amount) OVER ({window_spec} RANGE {streak - 1:d} PRECEDING) AS recent",
        )
        .filter(
            f"size(recent) = {streak:d} AND next_month IS DISTINCT FROM missing_month"
        )
        .filter(F.col("missing_month") <= latest_month)
        .selectExpr(
            *series_keys,
            "missing_month",
            f"get(sort_array(recent), {(streak - 1) // 2}) AS expected_amount",
        )
    )
