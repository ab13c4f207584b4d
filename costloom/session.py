"""Spark session defaults and fault-tolerant storage of intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from costloom.errors import JobError
from costloom.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Tuning for long-running loads with skewed keys and large streaming state. These never affect results.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "costloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `SQL_DEFAULTS` apply unless overridden by `settings` or the cluster config."""
    settings = STARTUP_SETTINGS | dict(settings or {})
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if key not in settings and not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise JobError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="costloom-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/costloom-{purpose}-{uuid.uuid4().hex}"
    FileSystem(spark, folder).make_temporary(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back.

    Unlike `checkpoint`, this allows column pruning and gives the planner accurate size statistics: joins
    broadcast the result only if it is under the session's broadcast threshold, and shuffle it otherwise.
    """
    spark = df.sparkSession
    location = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
