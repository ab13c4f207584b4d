"""Corpus table I/O and the conventions shared by all operators.

Words are delimited by ASCII whitespace. Null text is treated as empty, and invalid UTF-8 bytes
are replaced with U+FFFD.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from costloom.errors import JobError
from costloom.session import create_scratch_folder
from costloom.sources.inbox import FILE_KEY
from costloom.sources.store import Folder, Part, Table

SPACE_PATTERN = r"r'[\x20\x09-\x0D]+'"
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

# Composite key that identifies documents even with null or duplicate ids. Rows matching on both are duplicates.
ROW_KEY = {"id_hash": "xxhash64(doc_id)", "text_hash": "xxhash64(text)"}

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes, so check the size after every row and keep row groups small for readers.
_STAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def sanitize_text(column: str = "text") -> str:
    """Return a SQL expression that converts a text column to the non-null, valid UTF-8 that operators expect."""
    return f"make_valid_utf8(coalesce(string({column}), ''))"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a size. Does not affect results."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def read_corpus(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table (documents, labels or pages) from `folder`. Also calls `limit_arrow_batch_size`."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def materialize_stage(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, cleaning up the shuffle files used to compute it.

    Losing an executor then doesn't recompute earlier steps, and a job's peak disk use is that of its largest step.
    """
    return _write_and_reload(
        df, f"{create_scratch_folder(df.sparkSession, 'corpus')}/rows"
    )


def load_or_compute(
    table: Table, origin: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read `table`, computing it first if missing. Unlike `materialize_stage`, it persists across applications.

    Uncommitted writes are ignored. Raises `JobError` if the table was built from a different `origin`.
    """
    if not table.has():
        df = compute()
        path = f"rows/{uuid.uuid4().hex}"
        transaction = table.begin()
        transaction.attach(
            Part(
                _write_and_reload(df, f"{table.location}/{path}").schema, [Folder(path)]
            )
        )
        table = transaction.commit(origin=origin)
    if table.marks.get("origin") != origin:
        raise JobError(f"{table.location} was made from other input")
    return table.read()


def files_digest(source_df: DataFrame) -> str:
    """Return a digest of the paths, sizes and modification times of the files that contribute rows to `source_df`."""
    file_keys = source_df.selectExpr(f"{FILE_KEY} AS file_key").distinct()
    return file_keys.selectExpr("hex(coalesce(bit_xor(file_key), 0))").collect()[0][0]


def _write_and_reload(df: DataFrame, location: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_STAGE_OPTIONS).parquet(location)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(location)
