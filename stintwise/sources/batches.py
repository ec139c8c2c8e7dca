"""Parquet tables written in incremental batches, with writes that are safe to retry after a restart.

Each batch is written to a staging directory and committed by rename, so readers never see a partial
batch. Like a streaming checkpoint, this requires a file system with atomic renames and a single writer.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from stintwise.operators.groups import get_top_n_per_group
from stintwise.sources import files
from stintwise.validation import EmptyInputError

_BATCH_PREFIX = "batch="
_MERGED_PREFIX = "merged-from-"


class Batch(NamedTuple):
    number: int
    path: str


class BatchFolder:
    """An append-only table stored as numbered subdirectories that any Parquet reader can load as one table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        """Read all committed batches."""
        if not self.newest():
            raise EmptyInputError(f"nothing has been written to {self.path} yet")
        return self.spark.read.parquet(self.path, recursiveFileLookup=True)

    def newest_first(self) -> Iterator[Batch]:
        """Yield the committed batches, newest first."""
        for name in files.iter_names_descending(
            self.spark, f"{self.path}/{_BATCH_PREFIX}*"
        ):
            yield Batch(
                int(name.removeprefix(_BATCH_PREFIX).split("_")[0]),
                f"{self.path}/{name}",
            )

    def newest(self) -> Batch | None:
        """Return the latest committed batch, if any."""
        return next(self.newest_first(), None)

    def next_number(self) -> int:
        latest_batch = self.newest()
        return latest_batch.number + 1 if latest_batch else 0

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append `df` as the next batch, unless a batch with the same idempotency `token` exists."""
        if not self.has(token):
            self.write(df, self.next_number(), token)

    def has(self, token: str | None) -> bool:
        """Return whether a batch with this `token` has been committed."""
        return bool(token) and files.exists(
            self.spark, f"{self.path}/{_BATCH_PREFIX}*_{token}"
        )

    def write(self, df: DataFrame, batch_number: int, token: str | None = None) -> str:
        """Commit `df` as a batch and return its path. `batch_number` must not already be in use."""
        staging_path = f"{self.path}/_staged/{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        path = f"{self.path}/{_BATCH_PREFIX}{batch_number:09d}" + (
            f"_{token}" if token else ""
        )
        files.rename(self.spark, staging_path, path)
        return path


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts append changed rows, and reads keep the latest per key.

    The newest batches are compacted once there are more than `compact_every` of them. An older batch
    is included only if it is at most twice the combined size of the newer ones, so historical races are
    not rewritten while a live race changes, and total compaction cost is O(n log n) in the changes.

    Batches written by this instance are deleted one compaction after they are superseded, which gives
    readers time to finish. Batches from earlier runs are never deleted: see `superseded_paths`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 8,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_every = compact_every
        self._batches = BatchFolder(spark, f"{path}/changes")
        self._written: set[str] = set()

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._batches.newest())

    def upsert(
        self,
        df: DataFrame,
        version: str | None = None,
        removed: str = "false",
        token: str | None = None,
    ) -> None:
        """Upsert `df`, which must have one row per key, deleting keys where the SQL predicate `removed` is true.

        The latest upsert takes precedence, unless the SQL expression `version` defines the order. An upsert
        with the same `token` as the previous one is treated as a retry after a restart and skipped.
        """
        if self._batches.has(token):
            return
        # Compact before writing, so that the latest upsert always keeps its own directory and token.
        self._merge_newest()
        batch_number = self._batches.next_number()
        versioned_df = df.selectExpr(
            "*",
            f"bigint({version or batch_number}) AS _version",
            f"{removed} AS _removed",
        )
        self._written.add(
            self._batches.write(
                versioned_df.sortWithinPartitions(*self.keys), batch_number, token
            )
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current rows. Filters on key columns are pushed down to the files, which are sorted by key.

        `key_filter` selects rows by key before the shuffle that deduplicates their versions.
        """
        paths = [batch.path for batch in self._current()]
        if not paths:
            raise EmptyInputError(f"nothing has been written to {self.path} yet")
        df = key_filter(self.spark.read.parquet(*paths))
        # Keys are unique within a batch, so a single batch needs no deduplication.
        return (
            (df if len(paths) == 1 else self._newest(df))
            .filter("NOT _removed")
            .drop("_version", "_removed")
        )

    def superseded_paths(self) -> list[str]:
        """Return the batch directories that are no longer read, for external retention cleanup."""
        all_paths = {batch.path for batch in self._batches.newest_first()}
        return sorted(all_paths - {batch.path for batch in self._current()})

    def _current(self) -> list[Batch]:
        """Return the batches not superseded by compaction, newest first, each numbered by its first upsert."""
        active_batches = []
        for batch_number, path in self._batches.newest_first():
            if not active_batches or batch_number < active_batches[-1].number:
                _, merged_prefix, first_number = path.rpartition("/")[2].partition(
                    _MERGED_PREFIX
                )
                active_batches.append(
                    Batch(int(first_number) if merged_prefix else batch_number, path)
                )
        return active_batches

    def _merge_newest(self) -> None:
        active_batches = self._current()
        candidates = []
        candidate_bytes = 0
        for batch in active_batches if len(active_batches) > self.compact_every else []:
            batch_bytes = files.size(self.spark, batch.path)
            if candidates and batch_bytes > 2 * candidate_bytes:
                break
            candidates.append(batch)
            candidate_bytes += batch_bytes
        if len(candidates) > self.compact_every:
            for path in self._written - {batch.path for batch in active_batches}:
                files.remove(self.spark, path)
                self._written.remove(path)
            df = self.spark.read.parquet(
                *(batch.path for batch in candidates)
            ).repartitionByRange(*self.keys)
            batch_number = self._batches.next_number()
            compaction_token = f"{_MERGED_PREFIX}{candidates[-1].number}"
            self._written.add(
                self._batches.write(self._newest(df), batch_number, compaction_token)
            )

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_top_n_per_group(df, self.keys, [desc("_version")], 1).drop("place")


def get_last_offset(
    spark: SparkSession, paths_newest_first: Iterable[str], column: str
) -> int | None:
    """Return the maximum of a monotonically increasing `column` from the newest path that has a value for it."""
    for path in paths_newest_first:
        offsets = spark.read.schema(f"{column} bigint").parquet(
            path, recursiveFileLookup=True
        )
        if (last_offset := offsets.agg(F.max(column)).first()[0]) is not None:
            return last_offset
    return None
