"""End-to-end budget cycle: reshape the sheets, refresh the expense table, then upsert the month files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from costloom.layouts import PLAN_FIELDS, PLAN_YEAR
from costloom.plans.refresh import PlanLoad, refresh_expense
from costloom.plans.reshape import CELL_ID, run_reshape
from costloom.plans.upsert import stage_upsert, parse_valid_rows
from costloom.sources.store import Table

# All other text is already truncated to its column length during cleaning.
CYCLE_LENGTHS = {"account_code": 50}


@dataclass(frozen=True)
class CycleResult:
    """The stages completed by this run and the stage that failed, if any."""

    finished_stages: list[str]
    failed_stage: str | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the cycle is complete."""
        return self.failed_stage is None


def run_cycle(
    spark: SparkSession, source: str, work: str, target: str, year: int = PLAN_YEAR
) -> CycleResult:
    """Load the plan sheets in folder `source` into the expense table at `target`.

    The `work` folder is specific to one cycle and holds its master table, month files and progress.
    Rerunning with the same folder resumes at the first unfinished stage. Stages are idempotent, so an
    interruption between finishing a stage and recording its completion is safe.
    """
    master_path = f"{work}/master"
    months_path = f"{work}/months"

    def reshape() -> bool:
        return run_reshape(spark, source, master_path, months_path).master_rows > 0

    def refresh() -> bool:
        return refresh_expense(
            PlanLoad(_to_source_format(Table(spark, master_path)), CYCLE_LENGTHS, year),
            target,
        ).refreshed

    def upsert() -> bool:
        transaction = Table(spark, target).begin()
        if stage_upsert(
            transaction,
            parse_valid_rows(
                _to_source_format(Table(spark, months_path)), year, cell_no="cell_no"
            ),
            CELL_ID,
        ):
            transaction.commit()
        return True

    progress = Table(spark, f"{work}/progress")
    finished_stages = []
    for name, stage in {
        "reshape": reshape,
        "refresh": refresh,
        "upsert": upsert,
    }.items():
        if progress.marks.get(name):
            continue
        if not stage():
            return CycleResult(finished_stages, failed_stage=name)
        progress = progress.begin().commit(**{name: True})
        finished_stages.append(name)
    return CycleResult(finished_stages)


def _to_source_format(table: Table) -> DataFrame:
    """Cast reshaped cells to strings to match the source file format. Doubles round-trip without loss."""
    return table.read().selectExpr(
        *CELL_ID, *(f"string({field.cell}) AS {field.cell}" for field in PLAN_FIELDS)
    )
