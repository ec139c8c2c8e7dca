"""Spark session setup, size thresholds, and the shared directory for intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

BROADCAST_BYTES_CONF = "spark.stintwise.broadcastBytes"
GROUP_ROWS_CONF = "spark.stintwise.groupRows"
TREE_ROWS_CONF = "spark.stintwise.treeRows"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Cluster size and shuffle partitions are left to the caller."""
    builder = SparkSession.builder.appName("stintwise").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a summary table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 * 2**20)))


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is treated as skewed and split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_CONF, "200000"))


def get_tree_binning_threshold(spark: SparkSession) -> int:
    """Return the training row count above which it is cheaper to fit trees on binned features."""
    return int(spark.conf.get(TREE_ROWS_CONF, "200000"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="stintwise-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/stintwise-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    # A single small file usually has one row group, which leaves all but one of its splits empty.
    low_parallelism = num_partitions <= num_cores // 4 or (
        num_partitions < num_cores and len(df.inputFiles()) == 1
    )
    return df.repartition(num_cores) if num_partitions and low_parallelism else df


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    This lets the short stages of one step use cores that another leaves idle. The steps inherit
    the caller's job group, so cancelling it cancels them all.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
