"""Utilities for Spark session setup, the shared working directory and concurrent job execution."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from yieldloom.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
CLEAN_CHECKPOINTS_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"
MAX_CONCURRENT_JOBS = 8

# These settings only improve performance or reduce noise; they do not affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``options`` override the defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("yieldloom").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def heap_per_task_mb(spark: SparkSession) -> int:
    """Return the JVM heap size per concurrent task, in MiB."""
    context = spark.sparkContext
    if is_single_machine(spark):
        return (
            spark._jvm.Runtime.getRuntime().maxMemory()
            // 2**20
            // context.defaultParallelism
        )
    return context._jsc.sc().executorMemory() // int(
        spark.conf.get("spark.executor.cores", "1")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a new temporary directory
    that is deleted on exit.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="yieldloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for intermediate files, deleted when the application exits."""
    parent = files.make_temp_folder(spark, f"{get_shared_dir(spark)}/yieldloom")
    return f"{parent}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so the result is durable and is not recomputed.

    Unless configured otherwise, Spark deletes the checkpoint files once the result is no longer referenced.
    """
    get_shared_dir(df.sparkSession)
    df.sparkSession.sparkContext._jsc.sc().conf().setIfMissing(
        CLEAN_CHECKPOINTS_SETTING, "true"
    )
    return df.checkpoint()


def store(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as Parquet so downstream reads benefit from column and partition pruning."""
    path = new_scratch_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns) if partition_by else stored


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so the Spark jobs it submits run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
