"""Query entry points that run the models on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from costloom.models import phasing
from costloom.models.account_suggestion import run_suggestions
from costloom.models.activity_matching import match_activities, spending_per_plan_line
from costloom.models.anomalies import score_extracts
from costloom.models.forecast import run_forecast
from costloom.session import create_scratch_folder
from costloom.sources.store import Table, save_table
from costloom.sources.tables import read_table


def account_code_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the suggested and stated account for each extract row, using a model trained on the ledger."""
    work_dir = create_scratch_folder(spark, "suggestions")
    run_suggestions(spark, folder, f"{work_dir}/model", f"{work_dir}/suggestions")
    return Table(spark, f"{work_dir}/suggestions").read()


def spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each budget's fourth quarter from data through September and return it with the actuals."""
    target = create_scratch_folder(spark, "forecast")
    run_forecast(spark, folder, target)
    return Table(spark, target).read().drop("last_net")


def plan_phasing_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster budgets by their monthly plan phasing. The centres are written to a table."""
    assignments = phasing.assign_clusters(
        phasing.build_phasing_profiles(read_table(spark, folder, "expense"))
    )
    centres = save_table(
        phasing.compute_cluster_centres(assignments),
        create_scratch_folder(spark, "centres"),
    )
    return phasing.distances_to_centres(assignments, centres)


def posting_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each extract row's anomaly score relative to the ledger, with a breakdown by aspect."""
    return score_extracts(spark, folder, create_scratch_folder(spark, "anomalies"))


def posting_activity_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each posting in the plan year to the closest plan line by text, month and amount."""
    return match_activities(
        read_table(spark, folder, "expense"), read_table(spark, folder, "ledger_lines")
    )


def plan_line_spend_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each plan line's annual plan with the spending matched to it."""
    return spending_per_plan_line(
        read_table(spark, folder, "expense"), posting_activity_matching(spark, folder)
    )
