"""Discover new files in a folder and assign them ids in delivery order.

A delivery is identified by path, size and modification time, so a corrected file counts as a new delivery
even if its name is unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from costloom.errors import JobError
from costloom.operators.joins import lookup_join
from costloom.operators.ordered import running_sum, split_window
from costloom.session import materialize
from costloom.sources.files import FileSystem
from costloom.sources.store import Change

DELIVERIES = "deliveries"
FILE_KEY = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def _read_binary_files(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    if not FileSystem(spark, folder).exists(folder):
        raise JobError(f"{folder} does not exist")
    return spark.read.format("binaryFile").load(
        folder, pathGlobFilter=f"*.{file_format}", recursiveFileLookup=True
    )


def register_files(
    change: Change,
    folder: str,
    kind: str,
    file_format: str,
    other_files: DataFrame | None = None,
) -> DataFrame:
    """Return file_id, file_kind, file_name, modified_at, file_key and `is_new` for each file under `folder`.

    New files are appended to the table's `deliveries` part. Their ids continue from the maximum id in that
    part or `other_files`, ordered by modification time with the path as a tiebreaker.
    """
    discovered = _read_binary_files(change.base.spark, folder, file_format).selectExpr(
        f"'{kind}' AS file_kind",
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS modified_at",
        f"{FILE_KEY} AS file_key",
        "path",
    )
    registered = discovered.selectExpr("0L AS file_id", "*").limit(0)
    if change.base.has(DELIVERIES):
        registered = change.base.read(DELIVERIES)
    used_ids = (
        registered
        if other_files is None
        else registered.select("file_id").union(other_files.select("file_id"))
    )
    join_keys = ["file_kind", "file_key"]
    max_id = used_ids.selectExpr("coalesce(max(file_id), 0)").collect()[0][0]
    ranked = split_window(
        discovered.join(registered, join_keys, "left_anti"),
        [],
        ["modified_at", "path"],
        place=running_sum("1"),
    )
    new_files = change.append(
        ranked.selectExpr(f"{max_id:d}L + place AS file_id", *discovered.columns),
        DELIVERIES,
    )
    current_files = registered.join(discovered, join_keys, "left_semi").unionByName(
        new_files
    )
    return materialize(
        current_files.selectExpr("* EXCEPT (path)", f"file_id > {max_id:d}L AS is_new")
    )


def with_registered_ids(df: DataFrame, listing: DataFrame) -> DataFrame:
    """Replace the `FILE_KEY` hashes in file_id with the ids from `listing`, dropping rows from unlisted files."""
    id_lookup = listing.select("file_key", "file_id")
    return lookup_join(
        df.withColumnRenamed("file_id", "file_key"), id_lookup, ["file_key"], "inner"
    ).select(*df.columns)


def read_listed_workbooks(folder: str, listing: DataFrame) -> DataFrame:
    """Return file_id and file_bytes for the workbooks in `listing`. Files older than all of them aren't opened."""
    min_mtime = listing.selectExpr(
        "coalesce(unix_micros(min(modified_at)), 0)"
    ).collect()[0][0]
    recent_files = _read_binary_files(listing.sparkSession, folder, "xlsx").filter(
        f"_metadata.file_modification_time >= timestamp_micros({min_mtime:d})"
    )
    return with_registered_ids(
        recent_files.selectExpr(f"{FILE_KEY} AS file_id", "content AS file_bytes"),
        listing,
    )
