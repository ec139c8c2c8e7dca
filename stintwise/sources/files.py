"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from stintwise.runtime import new_run_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether anything matches `path`, which may be a glob pattern."""
    fs, pattern = _get_fs_and_path(spark, path)
    return bool(fs.globStatus(pattern))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the names matching the glob `pattern` in descending order, fetching them lazily from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().getName()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete `path`. Intended only for directories created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique temporary directory in the cluster's shared directory and delete it on exit."""
    path = new_run_path(spark)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        remove(spark, path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
