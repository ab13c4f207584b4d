"""Directory of the codes used in the plan and ledger, with one preferred name per code."""

from pyspark.sql import DataFrame

from costloom.functions.sql import join_expressions, to_named_columns
from costloom.functions.text import clean_text


def _unpivot_codes(df: DataFrame, code_kinds: list[str], in_plan: bool) -> DataFrame:
    stack_args = join_expressions(
        f"'{kind}', {kind}_code, {kind}_name" for kind in code_kinds
    )
    return df.selectExpr(
        f"stack({len(code_kinds)}, {stack_args}) AS (code_kind, code, name)",
        f"{in_plan} AS in_plan",
    )


def build_code_directory(expense: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each cost centre, account and supplier code with its most frequent name and row count per table."""
    sum_exprs = {"plan_rows": "sum(plan_rows)", "ledger_rows": "sum(ledger_rows)"}
    most_frequent_name = "min_by(name, struct(-(plan_rows + ledger_rows), name)) FILTER (WHERE name IS NOT NULL)"
    # Aggregate before cleaning so each distinct spelling is cleaned once rather than once per row.
    return (
        _unpivot_codes(expense, ["cost_center", "account"], in_plan=True)
        .unionByName(
            _unpivot_codes(
                ledger, ["cost_center", "account", "supplier"], in_plan=False
            )
        )
        .groupBy("code_kind", "code", "name")
        .agg(
            *to_named_columns(
                plan_rows="count_if(in_plan)", ledger_rows="count_if(NOT in_plan)"
            )
        )
        .groupBy(
            "code_kind",
            *to_named_columns(code=clean_text("code"), name=clean_text("name")),
        )
        .agg(*to_named_columns(**sum_exprs))
        .groupBy("code_kind", "code")
        .agg(
            *to_named_columns(
                preferred_name=most_frequent_name,
                name_count="count(name)",
                **sum_exprs,
                coded="count(code) > 0",
            )
        )
        .filter("coded")
        .drop("coded")
    )
