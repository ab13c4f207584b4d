"""Audit the effects of a month upsert without modifying the expense table."""

from pyspark.sql import DataFrame

from costloom.functions.sql import join_expressions, to_named_columns
from costloom.functions.text import strip
from costloom.layouts import MEASURES, PLAN_KEY, PLAN_YEAR
from costloom.operators.joins import lookup_join
from costloom.operators.ordered import (
    lead_non_null,
    lag_non_null,
    running_sum,
    split_window,
)
from costloom.plans.upsert import KEY_CODE_LENGTH, parse_valid_rows, get_latest_per_key
from costloom.session import checkpoint


def count_outcomes_per_file(
    month_sheet: DataFrame, valid_rows: DataFrame, expense: DataFrame
) -> DataFrame:
    """Count each file's source rows, broken down into dropped rows, updates and inserts.

    For a key that is not yet in the table, only the first valid row counts as an insert.
    """
    inserts = (
        valid_rows.selectExpr(*PLAN_KEY, "file_id", "false AS stored")
        .unionByName(
            expense.selectExpr(*PLAN_KEY, "bigint(NULL) AS file_id", "true AS stored")
        )
        .groupBy(*PLAN_KEY)
        .agg(*to_named_columns(file_id="min(file_id)", stored="any(stored)"))
        .filter("NOT stored")
    )
    return (
        month_sheet.selectExpr("file_id", "'source' AS kind")
        .unionByName(valid_rows.selectExpr("file_id", "'usable' AS kind"))
        .unionByName(inserts.selectExpr("file_id", "'insert' AS kind"))
        .groupBy("file_id")
        .agg(
            *to_named_columns(
                source_rows="count_if(kind = 'source')",
                dropped_rows="count_if(kind = 'source') - count_if(kind = 'usable')",
                update_count="count_if(kind = 'usable') - count_if(kind = 'insert')",
                insert_count="count_if(kind = 'insert')",
            )
        )
    )


def build_change_log(valid_rows: DataFrame, expense: DataFrame) -> DataFrame:
    """Return the changes an upsert would make, one per key, measure and old value, each with its source row."""
    latest_rows = checkpoint(get_latest_per_key(valid_rows))
    updates = lookup_join(
        expense.select(*PLAN_KEY, *MEASURES), latest_rows, PLAN_KEY, "inner"
    )
    inserts = latest_rows.join(
        expense.select(*PLAN_KEY).distinct(), list(PLAN_KEY), "left_anti"
    )
    stack_args = join_expressions(
        f"'{name}', {name}, winner.{name}" for name in MEASURES
    )
    group_columns = (*PLAN_KEY, "measure_name", "change_kind", "old_value", "new_value")
    return (
        updates.selectExpr("*", "'update' AS change_kind")
        .unionByName(
            inserts.selectExpr("*", "'insert' AS change_kind"), allowMissingColumns=True
        )
        .selectExpr(
            "*",
            f"stack({len(MEASURES)}, {stack_args}) AS (measure_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .groupBy(*group_columns)
        .agg(
            *to_named_columns(
                table_rows="count(*)",
                file_id="max(winner.file_id)",
                row_no="max(winner.row_no)",
            )
        )
    )


def build_version_history(valid_rows: DataFrame, source_files: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's measures across successive files, with a validity period per version."""
    latest_per_file = valid_rows.groupBy(*PLAN_KEY, "file_id").agg(
        *to_named_columns(
            measures=f"max_by(struct({join_expressions(MEASURES)}), row_no)"
        )
    )
    with_previous = split_window(
        latest_per_file, PLAN_KEY, ["file_id"], earlier=lag_non_null("measures")
    )
    version_starts = lookup_join(
        with_previous.filter("measures IS DISTINCT FROM earlier").drop("earlier"),
        source_files.selectExpr("file_id", "received_at AS valid_from"),
        ["file_id"],
    )
    versions = split_window(
        checkpoint(version_starts),
        PLAN_KEY,
        ["file_id"],
        version_no=running_sum("1"),
        valid_to=lead_non_null("valid_from"),
    )
    return versions.selectExpr(
        *PLAN_KEY,
        "int(version_no) AS version_no",
        "file_id",
        "valid_from",
        "valid_to",
        "measures.*",
    )


def find_key_conflicts(
    rows: DataFrame, expense: DataFrame, year: int = PLAN_YEAR
) -> DataFrame:
    """Find keys in month `rows` that merge distinct codes, match multiple table rows, or miss rows due to truncation."""
    valid_rows = parse_valid_rows(
        rows,
        year,
        full_centre=strip("department_code"),
        full_account=strip("account_code"),
    )
    source_counts = (
        valid_rows.groupBy(*PLAN_KEY, "full_centre", "full_account")
        .count()
        .groupBy(*PLAN_KEY)
        .agg(*to_named_columns(source_rows="sum(count)", code_variants="count(*)"))
    )
    target_counts = (
        expense.selectExpr(
            "plan_month",
            "cost_center_code",
            f"left(account_code, {KEY_CODE_LENGTH}) AS account_code",
            f"length(account_code) > {KEY_CODE_LENGTH} AS cut",
        )
        .groupBy(*PLAN_KEY)
        .agg(
            *to_named_columns(
                matched_rows="count_if(NOT cut)", missed_rows="count_if(cut)"
            )
        )
    )
    return (
        source_counts.join(target_counts, list(PLAN_KEY), "left")
        .fillna(0, ["matched_rows", "missed_rows"])
        .filter("code_variants > 1 OR matched_rows > 1 OR missed_rows > 0")
    )
