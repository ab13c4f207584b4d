"""Command-line interface with one subcommand per job and options derived from the job's parameters.

Each command prints the job's result as JSON, and exits with 0 on success and 1 on failure.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.catalog import discover_queries
from costloom.errors import JobError
from costloom.ledger import ledger_table, loads
from costloom.ledger.database_loads import run_database_append, run_database_import
from costloom.models.account_suggestion import run_suggestions
from costloom.models.forecast import run_forecast
from costloom.plans import (
    cycle,
    expense_table,
    export,
    month_folder,
    refresh,
    reshape,
    upsert,
)
from costloom.plans.database_loads import run_database_refresh, run_database_upsert
from costloom.reports.from_sheets import run_comparison
from costloom.session import build_session
from costloom.sources.database import run_list_columns, run_publish
from costloom.sources.ingest import run_ingest
from costloom.sources.store import save_table
from costloom.sources.tables import adopt_table
from costloom.streaming.jobs import run_stream

logger = logging.getLogger(__name__)


def run_query(
    spark: SparkSession, name: str, source: str, target: str | None = None
) -> int | None:
    """Run a predefined query on the `source` directory. Write the result to `target`, or show the first rows."""
    queries = discover_queries()
    if name not in queries:
        raise JobError(f"no query {name}; choose from {', '.join(queries)}")
    result_df = queries[name](spark, source)
    if target is None:
        result_df.show()
        return None
    return save_table(result_df, target).count()


COMMANDS: dict[str, Callable[..., object]] = {
    "ingest": run_ingest,
    "list-columns": run_list_columns,
    "adopt": adopt_table,
    "reshape": reshape.run_reshape,
    "export-workbooks": export.run_export,
    "refresh": refresh.run_refresh,
    "upsert": upsert.run_upsert,
    "upsert-resumable": upsert.run_resumable_upsert,
    "upsert-folder": month_folder.run_folder_upsert,
    "cycle": cycle.run_cycle,
    "republish-month": expense_table.republish_month,
    "publish": run_publish,
    "database-refresh": run_database_refresh,
    "database-upsert": run_database_upsert,
    "database-append": run_database_append,
    "database-import": run_database_import,
    "append": loads.run_append,
    "append-workbooks": loads.run_workbook_append,
    "append-resumable": loads.run_resumable_append,
    "append-new-lines": loads.run_append_new_lines,
    "load-actuals": loads.run_actuals_load,
    "replace-period": ledger_table.replace_period,
    "purge": ledger_table.run_purge,
    "compact": ledger_table.compact_ledger,
    "compare": run_comparison,
    "suggest-accounts": run_suggestions,
    "forecast": run_forecast,
    "stream": run_stream,
    "query": run_query,
}

_CONVERTERS = {int: int, int | None: int, date: date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(prog="costloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_CONVERTERS.get(parameter.annotation, str),
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
            )
    return parser


def _extract_metrics(result: object) -> object:
    if not dataclasses.is_dataclass(result):
        return result
    return {
        name: value
        for name, value in vars(result).items()
        if not isinstance(value, DataFrame)
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session(f"costloom {command}")
    try:
        result = COMMANDS[command](spark, **options)
    except (JobError, ValueError) as error:
        logger.error("%s failed: %s", command, error)
        return 1
    succeeded = getattr(result, "succeeded", True)
    print(
        json.dumps(
            {
                "command": command,
                "succeeded": succeeded,
                "result": _extract_metrics(result),
            },
            default=str,
        )
    )
    return 0 if succeeded else 1
