"""Materialise the intermediate tables of multi-step jobs in storage that survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from stintwise.runtime import checkpoint
from stintwise.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A folder of sequentially numbered Parquet tables on the cluster's shared storage."""

    def __init__(self, folder: str):
        self._paths = (f"{folder}/{index}" for index in count())

    def table(self, df: DataFrame) -> DataFrame:
        """Materialise `df` as a Parquet table that is valid for the lifetime of the workspace.

        Adaptive query execution can split a skewed key when joining two materialised tables, but not when
        one side is still an aggregation, so materialise aggregates here before joining them back.
        """
        path = next(self._paths)
        df.write.option("parquet.block.size", 32 * 2**20).parquet(
            path, compression="zstd"
        )
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Eagerly checkpoint `df` so that it remains valid after the workspace is deleted."""
        return checkpoint(df)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary `Workspace` that is deleted on exit.

    Inside the context, each step's shuffle files are cleaned up as soon as its table is written, so
    a job only needs enough disk space for its largest step rather than for all steps combined.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with files.scratch_folder(spark) as folder:
            yield Workspace(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
