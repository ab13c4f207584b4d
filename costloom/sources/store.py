"""Parquet tables with atomic commits.

Spark's overwrite mode truncates a table before the new rows exist, and an interrupted append leaves
partial output. Here every write goes to a new folder, and a small versioned commit file lists the
active folders::

    <table>/commits/0000000002.json
    <table>/rows/<write>/period=202504/part-....parquet
    <table>/rejects/<write>/part-....parquet

A table has named parts, such as its rows and its rejects, that are updated in the same commit. Data
files are never modified or deleted, so readers see a consistent snapshot while a job runs.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from costloom.errors import ConcurrentCommitError, JobError
from costloom.functions.sql import to_select_exprs
from costloom.sources.files import FileSystem

ROWS = "rows"
REJECTS = "rejects"
MERGE_AT = 8


class Layout(NamedTuple):
    """The partitioning scheme for a write.

    `levels` maps each directory level to the SQL expression that computes its value. The first level is
    the partition key; its values must be plain, non-null, low-cardinality strings, such as months.

    Each task writes one file to every folder it has rows for. This avoids a shuffle and works well when
    the input is already mostly clustered by folder.
    """

    levels: Mapping[str, str]
    gather: bool = False

    def gathered(self) -> "Layout":
        """Return a layout that rebalances unclustered input before writing.

        The shuffle produces one file for a small folder and several evenly sized files for a large one.
        """
        return self._replace(gather=True)


class Folder(NamedTuple):
    """A folder of Parquet files for one partition, or of unpartitioned files if `partition` is None.

    `path` is relative to the table unless the folder is `external`. `tier` is its compaction level.
    """

    path: str
    partition: str | None = None
    external: bool = False
    tier: int = 0

    def may_hold(self, partitions: Collection[str] | None) -> bool:
        """Return whether this folder may contain rows from `partitions`. None means all partitions."""
        return (
            partitions is None or self.partition is None or self.partition in partitions
        )


class Part(NamedTuple):
    """A dataset within a table, defined by its schema and data folders."""

    schema: StructType
    folders: list[Folder]


class Table:
    """A snapshot of the table at `location` as of `version` (default: latest). The table need not exist yet."""

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.files = FileSystem(spark, location)
        self.version = self._latest_version() if version is None else version
        self.parts: dict[str, Part] = {}
        self.marks: dict[str, Any] = {}
        if self.version:
            manifest = json.loads(self.files.read_text(self.commit_file(self.version)))
            self.marks = manifest["marks"]
            for name, part in manifest["parts"].items():
                folders = [Folder(**folder) for folder in part["folders"]]
                self.parts[name] = Part(StructType.fromJson(part["schema"]), folders)

    def _latest_version(self) -> int:
        """Find the latest version. Versions are consecutive, so a binary search avoids listing the commit log."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self.commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def commit_file(self, version: int) -> str:
        """Return the path of the commit file for `version`."""
        return f"{self.location}/commits/{version:010d}.json"

    def has(self, part: str = ROWS) -> bool:
        """Return whether `part` exists in this snapshot, even if it is empty."""
        return part in self.parts

    def is_partitioned(self, part: str = ROWS) -> bool:
        """Return whether `part` has partition folders that `read` can prune."""
        return self.has(part) and any(
            folder.partition is not None for folder in self.parts[part].folders
        )

    def read(
        self, part: str = ROWS, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the committed rows of `part`.

        If `partitions` is given, other partitions are pruned. Unpartitioned folders are always read,
        so the result may still include rows from other partitions.
        """
        if not self.has(part):
            raise JobError(f"{self.location} has no committed {part}")
        schema, folders = self.parts[part]
        return self.scan(
            Part(schema, [folder for folder in folders if folder.may_hold(partitions)])
        )

    def count(self, part: str = ROWS) -> int:
        """Return the committed row count of `part`, or 0 if it doesn't exist. Only Parquet footers are read."""
        return self.read(part).count() if self.has(part) else 0

    def scan(self, part: Part) -> DataFrame:
        """Read the folders of `part`, whether or not they are committed."""
        if not part.folders:
            null_exprs = {
                field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
                for field in part.schema
            }
            return self.spark.range(0).selectExpr(*to_select_exprs(null_exprs)).limit(0)
        reader = self.spark.read.schema(part.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._locate, part.folders))

    def begin(self) -> "Change":
        """Begin a transaction based on this version."""
        return Change(self)

    def clone(self, location: str) -> "Table":
        """Create a shallow clone at `location`: an independent table that shares this version's data files."""
        txn = Table(self.spark, location, version=0).begin()
        for name, (schema, folders) in self.parts.items():
            shared = [
                Folder(self.files.qualify(self._locate(folder)), folder.partition, True)
                for folder in folders
            ]
            txn.attach(Part(schema, shared), name)
        return txn.commit()

    def _locate(self, folder: Folder) -> str:
        return folder.path if folder.external else f"{self.location}/{folder.path}"


class Change:
    """A table transaction. Its writes are invisible to readers until `commit` and have no effect without it."""

    def __init__(self, base: Table):
        self.base = base
        self._parts = dict(base.parts)

    def append(
        self,
        df: DataFrame,
        part: str = ROWS,
        by: Layout | None = None,
        hidden_columns: Collection[str] = (),
    ) -> DataFrame:
        """Append `df` to `part` and return its rows as read back from the written files.

        `hidden_columns` are written and returned, but excluded from the table schema.
        """
        schema = StructType(
            [field for field in df.schema if field.name not in hidden_columns]
        )
        self._merged_schema(part, schema)
        folders = self._write(df, part, by)
        self.attach(Part(schema, folders), part)
        self._merge_crowded(part, by)
        return self.base.scan(Part(df.schema, folders))

    def replace(
        self,
        df: DataFrame,
        part: str = ROWS,
        by: Layout | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Overwrite exactly the rows returned by `Table.read(part, partitions)` with `df`."""
        if part in self._parts:
            schema, folders = self._parts[part]
            self._parts[part] = Part(
                schema,
                [folder for folder in folders if not folder.may_hold(partitions)],
            )
        return self.append(df, part, by)

    def attach(self, new_data: Part, part: str = ROWS) -> None:
        """Register existing Parquet files as data files of `part`."""
        self._parts[part] = Part(
            self._merged_schema(part, new_data.schema),
            self._folders(part) + new_data.folders,
        )

    def undo(self, part: str) -> None:
        """Roll back this transaction's changes to `part`."""
        self.forget(part)
        if self.base.has(part):
            self._parts[part] = self.base.parts[part]

    def forget(self, part: str) -> None:
        """Drop `part` from the table as of this commit."""
        self._parts.pop(part, None)

    def commit(self, **marks: Any) -> Table:
        """Commit the transaction. `marks` are small JSON metadata values stored atomically with it."""
        base = self.base
        parts = {
            name: {
                "schema": part.schema.jsonValue(),
                "folders": [folder._asdict() for folder in part.folders],
            }
            for name, part in self._parts.items()
        }
        manifest = json.dumps({"parts": parts, "marks": base.marks | marks})
        if not base.files.publish_text(base.commit_file(base.version + 1), manifest):
            raise ConcurrentCommitError(
                f"{base.location} has changed since version {base.version}"
            )
        return Table(base.spark, base.location, base.version + 1)

    def _folders(self, part: str) -> list[Folder]:
        return self._parts[part].folders if part in self._parts else []

    def _merged_schema(self, part: str, schema: StructType) -> StructType:
        """Merge `schema` with the existing schema. Only trailing columns may be missing; they read as null."""
        if not self._folders(part):
            return schema
        existing = self._parts[part].schema
        narrow, wide = sorted((existing, schema), key=len)
        if wide[: len(narrow)].simpleString() != narrow.simpleString():
            raise JobError(
                f"{self.base.location} holds {existing.simpleString()}, not {schema.simpleString()}"
            )
        return wide

    def _merge_crowded(self, part: str, by: Layout | None, tier: int = 0) -> None:
        """Compact `MERGE_AT` or more folders of the same partition and tier into one folder of the next tier.

        This keeps both the folder count and write amplification logarithmic in the number of appends.
        """
        schema, folders = self._parts[part]
        eligible = [
            f
            for f in folders
            if f.tier == tier
            and not f.external
            and (f.partition is None) == (by is None)
        ]
        folder_counts = Counter(folder.partition for folder in eligible)
        if to_compact := [
            folder for folder in eligible if folder_counts[folder.partition] >= MERGE_AT
        ]:
            compacted = self._write(
                self.base.scan(Part(schema, to_compact)), part, by and by.gathered()
            )
            unchanged = [folder for folder in folders if folder not in to_compact]
            self._parts[part] = Part(
                schema,
                unchanged + [folder._replace(tier=tier + 1) for folder in compacted],
            )
            self._merge_crowded(part, by, tier + 1)

    def _write(self, df: DataFrame, part: str, by: Layout | None) -> list[Folder]:
        path = f"{part}/{uuid.uuid4().hex}"
        location = f"{self.base.location}/{path}"
        if by is None:
            df.write.parquet(location)
            return [Folder(path)]
        out_df = df.selectExpr("*", *to_select_exprs(by.levels))
        (
            out_df.hint("rebalance", *by.levels) if by.gather else out_df
        ).write.partitionBy(*by.levels).parquet(location)
        partition_dirs = [
            name for name in self.base.files.names(location) if "=" in name
        ]
        return [
            Folder(f"{path}/{name}", name.partition("=")[2]) for name in partition_dirs
        ]


def save_table(df: DataFrame, location: str, by: Layout | None = None) -> DataFrame:
    """Atomically overwrite the rows of the table at `location` with `df` and return the stored rows."""
    txn = Table(df.sparkSession, location).begin()
    stored_df = txn.replace(df, by=by)
    txn.commit()
    return stored_df
