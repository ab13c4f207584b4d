"""Monthly spending forecasts per cost centre and account.

A single budget's history is too short and noisy to estimate seasonality, so seasonal factors are fitted
per account across all cost centres. A budget's level is the weighted median of its deseasonalised monthly
amounts; the median minimises absolute error and is robust to one-off purchases. Every month since the
budget began is included, with exponentially decaying weights.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.money import NET, as_total, total
from costloom.functions.sql import all_not_null, join_expressions, to_named_columns
from costloom.layouts import BUDGET, PLAN_YEAR
from costloom.operators.joins import lookup_join
from costloom.reports.spending import aggregate_by_booked_month
from costloom.session import checkpoint
from costloom.sources.store import save_table
from costloom.sources.tables import read_table

LAST_CLOSED_MONTH = date(PLAN_YEAR, 9, 1)
HALF_LIFE_MONTHS = 24

# Zero-spend months prepended to each budget's history, so a first purchase isn't treated as recurring.
EMPTY_LEAD_MONTHS = 2

# Number of budget-months with spending at which an account's seasonal pattern gets 50% weight.
SHRINKAGE_MONTHS = 24


def fit_seasonal_factors(history: DataFrame, months: list[date]) -> DataFrame:
    """Return each account's `season`, a map from month number to seasonal factor, fitted on `months`."""
    month_counts = {
        month.month: sum(other.month == month.month for other in months)
        for month in months
    }
    seasonal_weight = f"(count(*) / (count(*) + {SHRINKAGE_MONTHS}))"
    factors = join_expressions(
        f"{month_no}, 1 + {seasonal_weight} * (sum(if(month = {month_no}, spent, 0)) / sum(spent) * {len(months) / count}D - 1)"
        for month_no, count in month_counts.items()
    )
    return (
        history.filter("net > 0")
        .selectExpr(
            "account_code", "month(booked_month) AS month", "double(net) AS spent"
        )
        .groupBy("account_code")
        .agg(*to_named_columns(season=f"CAST(map({factors}) AS map<int, double>)"))
    )


def forecast(
    ledger: DataFrame, last_closed: date = LAST_CLOSED_MONTH, horizon: int = 3
) -> DataFrame:
    """Return forecast and actual net for the next `horizon` months of each budget that has a closed month.

    The forecast uses only months up to `last_closed`. `last_net` is that month's net, included as a baseline.
    """
    cutoff = f"DATE'{last_closed:%Y-%m}'"
    monthly = checkpoint(
        aggregate_by_booked_month(
            ledger.filter(all_not_null(BUDGET)), BUDGET, net=total(NET)
        )
    )
    history = monthly.filter(f"booked_month <= {cutoff}")
    months = sorted(
        month for (month,) in history.select("booked_month").distinct().collect()
    )

    def net_expr(month: str) -> str:
        return as_total(f"try_element_at(nets, {month})")

    def seasonal_factor_expr(month: str) -> str:
        return f"coalesce(try_element_at(season, month({month})), 1D)"

    past_month = f"add_months({cutoff}, -age)"
    levels = f"""sort_array(transform(sequence(0, int(months_between({cutoff}, first_month)) + {EMPTY_LEAD_MONTHS}),
        age -> struct({net_expr(past_month)} / {seasonal_factor_expr(past_month)} AS level, pow(0.5, age / {HALF_LIFE_MONTHS}) AS weight)))"""
    half_weight = "aggregate(levels, 0D, (so_far, month) -> so_far + month.weight) / 2"
    weighted_median = f"""aggregate(levels, struct(0D AS level, {half_weight} AS weight), (found, month) ->
        if(found.weight > 0, struct(month.level AS level, found.weight - month.weight AS weight), found)).level"""
    budgets = (
        monthly.groupBy(*BUDGET)
        .agg(
            *to_named_columns(
                nets="map_from_entries(collect_list(struct(booked_month, net)))",
                first_month="min(booked_month)",
            )
        )
        .filter(f"first_month <= {cutoff}")
    )
    return (
        lookup_join(budgets, fit_seasonal_factors(history, months), ["account_code"])
        .selectExpr("*", f"{levels} AS levels")
        .selectExpr("*", f"{weighted_median} AS level")
        .selectExpr("*", f"explode(sequence(1, {horizon:d})) AS ahead")
        .selectExpr("*", f"add_months({cutoff}, ahead) AS forecast_month")
        .selectExpr(
            *BUDGET,
            "forecast_month",
            f"{net_expr('forecast_month')} AS actual_net",
            f"level * {seasonal_factor_expr('forecast_month')} AS forecast_net",
            f"{net_expr(cutoff)} AS last_net",
        )
    )


@dataclass(frozen=True)
class ForecastErrors:
    """Total absolute error of the forecast and two baselines: predicting zero and repeating the last closed month."""

    forecast: float
    always_zero: float
    repeat_last: float


def run_forecast(
    spark: SparkSession, source: str, target: str, last_closed: date = LAST_CLOSED_MONTH
) -> ForecastErrors:
    """Save the forecast for the ledger in folder `source` to `target` and evaluate it against actuals."""
    forecast_df = save_table(
        forecast(read_table(spark, source, "ledger_lines"), last_closed), target
    )
    error_exprs = (
        f"coalesce(sum(abs(double(actual_net) - {prediction})), 0D)"
        for prediction in ("forecast_net", "0", "last_net")
    )
    return ForecastErrors(*forecast_df.selectExpr(*error_exprs).collect()[0])
