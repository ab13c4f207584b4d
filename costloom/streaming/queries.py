"""Query entry points for the streaming jobs. Each streams the available rows of a data folder, then stops."""

from pyspark.sql import DataFrame, SparkSession

from costloom.layouts import EXPENSE_COLUMNS, EXTRACT_COLUMNS, LEDGER_COLUMNS, ROW_ID
from costloom.session import create_scratch_folder
from costloom.sources.store import Table
from costloom.sources.tables import create_working_copy
