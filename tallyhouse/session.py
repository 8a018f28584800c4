"""Helpers for Spark session setup, shared scratch storage and concurrent Spark actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import CODEC, Folder, escape_glob

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 6

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sales compress to about five bytes per row, so even a few megabytes are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Each load adds a few folders to a table. Listing them on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A refresh reuses the same few hundred generated classes for every upload; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder configured in ``spark.checkpoint.dir``, which survives executor loss.

    The setting is optional only in local mode, where it falls back to the system temp directory.
    """
    if (
        folder := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the shared folder that is kept until the application exits."""
    return Folder(spark, shared_folder(spark)).new_scratch_folder(purpose).path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder under the shared folder and delete it when the context exits."""
    with Folder(spark, shared_folder(spark)).temporary_folder(purpose) as folder:
        yield folder.path


def materialized(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and read the result back.

    This truncates the lineage in a way that survives executor loss, and gives later joins accurate size statistics.
    """
    path = f"{create_work_folder(rows.sparkSession, 'step')}/rows"
    rows.write.parquet(path, partitionBy=list(partition_by), compression=CODEC)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(escape_glob(path))
        .selectExpr(*rows.columns)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if it would leave at least half the cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 <= num_cores else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all of them and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
