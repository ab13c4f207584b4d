"""Read named tables from a data folder using their declared schemas.

A table is either plain Parquet at `<folder>/<name>.parquet`, as a file or a folder of files, or a
transactional table (see `costloom.sources.store`) at `<folder>/<name>`.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from costloom.errors import JobError
from costloom.functions.sql import join_expressions, literal
from costloom.layouts import TABLE_SCHEMAS, get_schema_ddl
from costloom.session import create_scratch_folder
from costloom.sources.files import FileSystem
from costloom.sources.store import Folder, Part, Table

# Commit metadata key for sheet tables. Its value names the `pending` subfolder with the latest files' rows.
ARRIVAL = "arrival"


def _plain_table_location(spark: SparkSession, folder: str, name: str) -> str:
    filesystem = FileSystem(spark, folder)
    location = f"{folder}/{name}.parquet"
    if not filesystem.exists(location):
        raise JobError(f"{folder} has no table {name}")
    return filesystem.qualify(location)


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Read table `name` from a data folder. A missing table fails fast, before any job writes output.

    If `partitions` is given, other partitions are pruned. This is not a row filter: unpartitioned
    data is always returned in full.
    """
    table = Table(spark, f"{folder}/{name}")
    if table.has():
        return table.read(partitions=partitions).selectExpr(*TABLE_SCHEMAS[name])
    return spark.read.schema(get_schema_ddl(name)).parquet(
        _plain_table_location(spark, folder, name)
    )


def publish_pending_rows(table: Table) -> None:
    """Publish any pending rows of the last commit to streaming readers. Uncommitted rows are never published."""
    pending_path = f"{table.location}/pending/{table.marks.get(ARRIVAL)}"
    if table.files.exists(pending_path):
        table.files.move_into(pending_path, f"{table.location}/arrivals")
    if table.files.exists(pending_path):
        raise JobError(f"{pending_path} could not be moved")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream table `name`, reading each ingested file, or each file added to a plain Parquet table, once."""
    reader = spark.readStream.schema(get_schema_ddl(name))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = Table(spark, f"{folder}/{name}")
    if ARRIVAL in table.marks:
        publish_pending_rows(table)
        return reader.parquet(f"{table.location}/arrivals/*")
    _plain_table_location(spark, folder, name)
    # The file stream source only accepts a single file through a glob pattern, hence the braces.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def adopt_table(spark: SparkSession, source: str, name: str, target: str) -> None:
    """Create a transactional table at `target` from plain Parquet table `name` in `source`, without copying data."""
    table = Table(spark, target)
    if table.has():
        raise JobError(f"{target} already holds a table")
    external_folder = Folder(_plain_table_location(spark, source, name), external=True)
    txn = table.begin()
    txn.attach(Part(StructType.fromDDL(get_schema_ddl(name)), [external_folder]))
    txn.commit()


def create_working_copy(spark: SparkSession, folder: str, name: str) -> str:
    """Shallow-clone table `name` to a scratch folder and return its path. Writes to it don't affect the original."""
    target = create_scratch_folder(spark, name)
    table = Table(spark, f"{folder}/{name}")
    if table.has():
        table.clone(target)
    else:
        adopt_table(spark, folder, name, target)
    return target


def declared_lengths(
    target_columns_df: DataFrame, table: str, columns: Iterable[str]
) -> dict[str, int | None]:
    """Return the maximum length, or None, for each of `columns` that the database declares for `table`."""
    predicate = f"target_table = {literal(table)} AND target_column IN ({join_expressions(map(literal, columns))})"
    return dict(
        target_columns_df.filter(predicate)
        .select("target_column", "max_length")
        .collect()
    )
