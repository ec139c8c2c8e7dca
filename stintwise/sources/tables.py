"""Batch and streaming readers that load the input tables with their declared schemas."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stintwise.operators.conversion import cast_laps
from stintwise.schema import TABLE_SCHEMAS
from stintwise.sources import files
from stintwise.sources.batches import BatchFolder
from stintwise.validation import EmptyInputError, InputError, require_columns

BATCH_BYTES_CONF = "spark.stintwise.batchBytes"
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_table(
    spark: SparkSession, name: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read `path` with the declared schema of table `name`. Missing columns are read as null."""
    _require_table(spark, name, path)
    options = dict(CSV_OPTIONS) if file_format == "csv" else {}
    if BatchFolder(spark, path).newest():
        options["recursiveFileLookup"] = "true"
    return (
        spark.read.schema(TABLE_SCHEMAS[name])
        .options(**options)
        .load(path, file_format)
    )


def stream_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Stream existing and new Parquet files from `path` in micro-batches of at most `spark.stintwise.batchBytes`."""
    _require_table(spark, name, path)
    if files.is_file(spark, path):
        # The streaming file source only accepts directories and globs, so wrap a single file name in a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_CONF, str(16 * 2**30)))
        # By default Spark skips files a week older than the newest one, which can drop backfilled files.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def read_documents(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read the lap documents at `path`, validating columns against the actual file schemas.

    A `required` column missing from all files raises `MissingColumnsError`. A missing `optional` column
    is dropped, so that downstream steps skip anything that depends on it.
    """
    documents = read_table(spark, "lap_docs", path).drop(
        *_find_missing_columns(spark, path, {*required, *optional})
    )
    require_columns(documents, required, path)
    return documents


def _find_missing_columns(
    spark: SparkSession, path: str, columns: set[str]
) -> set[str]:
    try:
        # One Parquet footer is usually enough; merge all schemas only to confirm that a column is missing.
        for merge_schema in (False, True):
            if columns:
                df = spark.read.parquet(
                    path, recursiveFileLookup=True, mergeSchema=merge_schema
                )
                columns = columns - set(df.columns)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise EmptyInputError(
                f"{path} holds no laps: there are no files in it"
            ) from error
        raise
    return columns


def _require_table(spark: SparkSession, name: str, path: str) -> None:
    if not files.exists(spark, path):
        raise InputError(f"there is no {name} table at {path}")


class Tables:
    """A directory that holds each input table as `<name>.parquet`, either a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path(name))

    def require(self, *names: str) -> None:
        """Raise `InputError` if any of the tables is missing, so that a long job fails fast."""
        for name in names:
            _require_table(self.spark, name, self.path(name))

    def laps(
        self, required: Sequence[str] = (), optional: Sequence[str] = ()
    ) -> DataFrame:
        """Read and cast the stored laps. See `read_documents`."""
        return cast_laps(
            read_documents(self.spark, self.path("lap_docs"), required, optional)
        )
