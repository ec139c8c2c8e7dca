"""Output directory handling for a job's tables, reports and models."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stintwise.runtime import new_run_path
from stintwise.sources import files
from stintwise.sources.tables import CSV_OPTIONS
from stintwise.validation import InputError

_log = logging.getLogger(__name__)


class Output:
    """A directory of named outputs. Reusing a name overwrites that output; other data is never overwritten.

    If `folder` is omitted, outputs go to a new directory in the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or new_run_path(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def claim(self, name: str) -> str:
        """Reserve and return the path for output `name`. It must be unused or hold an earlier output."""
        path = self.path(name)
        parent, _, basename = path.rpartition("/")
        # The marker file is created next to the output before writing, so a partial output can be overwritten too.
        marker_path = f"{parent}/.{basename}.stintwise"
        if files.exists(self.spark, path) and not files.exists(self.spark, marker_path):
            raise InputError(
                f"{path} is not the result of an earlier run; choose another output folder"
            )
        files.touch(self.spark, marker_path)
        _log.info("writing %s", path)
        return path

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write `rows` as Parquet, optionally partitioned by the given columns."""
        if partition_by:
            # Rebalancing writes one file per small partition and still splits large partitions across tasks.
            rows = rows.hint("rebalance", *partition_by)
        rows.write.option("partitionOverwriteMode", "static").parquet(
            self.claim(name), "overwrite", list(partition_by)
        )

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write `rows` as Parquet and read the table back, so that downstream steps do not recompute it."""
        self.write(name, rows)
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def csv(self, name: str, rows: DataFrame, sort_by: Sequence[str]) -> None:
        """Write `rows` as CSV files with a header, each sorted by the given columns."""
        rows.sortWithinPartitions(*sort_by).write.options(**CSV_OPTIONS).csv(
            self.claim(name), "overwrite"
        )


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` as a Parquet table, deleted on exit. Unlike a checkpoint, it supports column pruning."""
    with files.scratch_folder(rows.sparkSession) as folder:
        yield Output(rows.sparkSession, folder).table("scratch", rows)
