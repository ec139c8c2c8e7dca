"""Compute corpus-wide n-gram aggregates and join them back to each text, shuffling a few bytes per n-gram.

A plain group-by and join would shuffle one row per word of the corpus twice, and send every occurrence
of a frequent n-gram to one task. Instead, texts are hash-partitioned into blocks of a few megabytes:

1. Each block pre-aggregates its n-grams and sends their fingerprints to buckets as packed arrays.
2. Each bucket merges the partial aggregates and responds only where the global value differs from a block's.
3. Each block recomputes its fingerprints, applies the responses, and produces the output for its texts.

An n-gram is therefore sent once per block regardless of its frequency, and unique n-grams get no response.
The number of buckets equals the number of blocks, so memory stays flat as the corpus grows, but the arrays
get shorter: beyond a few terabytes, the cost per n-gram approaches that of an ordinary row.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from stintwise.llm.arrow import to_record_batch, iter_tuples

BLOCK_BYTES = "spark.stintwise.textBlockBytes"

# Maximum tasks per core. With more blocks than tasks, each task processes several blocks sequentially.
_WAVES = 64
_REQUEST_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "offset": pa.int64(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {"block": pa.int64(), "places": pa.binary(), "values": pa.binary()}
)


class Aggregator(NamedTuple):
    """An aggregation to compute per fingerprint.

    Only the low bits that fit `key_type` are sent; the high bits determine the bucket. `merge` takes
    the values, the group index of each value and the number of groups, and returns one value per group.
    """

    key_type: np.dtype
    value_type: np.dtype
    merge: Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def _sum_by_group(values: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    return np.bincount(groups, values, count).clip(max=2**32 - 1).astype(np.uint32)


def _earliest_by_group(
    values: np.ndarray, groups: np.ndarray, count: int
) -> np.ndarray:
    earliest = np.full(count, np.iinfo(np.int64).max, values.dtype)
    np.minimum.at(earliest["doc_id"], groups, values["doc_id"])
    in_earliest_doc = values["doc_id"] == earliest["doc_id"][groups]
    np.minimum.at(
        earliest["start"], groups[in_earliest_doc], values["start"][in_earliest_doc]
    )
    return earliest


# Occurrence count. 32-bit key collisions inflate about 0.1% of counts, equally in every text, but never undercount.
COUNT = Aggregator(np.dtype(np.uint32), np.dtype(np.uint32), _sum_by_group)
# First occurrence, ordered by document and then by position.
EARLIEST = Aggregator(
    np.dtype(np.uint64),
    np.dtype([("doc_id", np.int64), ("start", np.int64)]),
    _earliest_by_group,
)


def aggregate_over_corpus(
    texts: DataFrame,
    aggregator: Aggregator,
    extract_entries: Callable[..., tuple[np.ndarray, np.ndarray]],
    finalise: Callable[..., Iterable[Sequence]],
    schema: pa.Schema,
) -> DataFrame:
    """Return the rows yielded by `finalise(*row, fingerprints, aggregates)` for each distinct row of `texts`.

    `texts` needs a binary `text` column. `extract_entries(*row)` returns the row's fingerprints and a value
    for each, and `aggregates` are those values merged over the whole corpus. Output rows must match `schema`.
    """
    spark, columns = texts.sparkSession, texts.columns
    total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    num_blocks = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // int(spark.conf.get(BLOCK_BYTES, str(8 * 2**20))),
    )
    num_partitions = min(num_blocks, _WAVES * spark.sparkContext.defaultParallelism)

    def aggregate_block(key: tuple, table: pa.Table) -> pa.Table:
        block = _FingerprintBlock(
            iter_tuples(table, *columns), aggregator, extract_entries
        )
        return pa.table(
            to_record_batch(
                block.questions(key[0].as_py(), num_blocks), _REQUEST_SCHEMA
            )
        )

    def merge_bucket(requests: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(_build_responses(requests, aggregator), _RESPONSE_SCHEMA)
        )

    def finalise_block(table: pa.Table, responses: pa.Table) -> pa.Table:
        block = _FingerprintBlock(
            iter_tuples(table, *columns), aggregator, extract_entries
        )
        block.learn(responses)
        return pa.table(
            to_record_batch(
                (row for record in block.texts() for row in finalise(*record)), schema
            )
        )

    partitioned = texts.withColumn(
        "block", pmod(xxhash64(*columns), lit(num_blocks))
    ).repartition(num_partitions, "block")
    # Deduplicate in the sort that forms the blocks. It can spill to disk, so duplicate rows never inflate a block.
    row_number = F.row_number().over(
        Window.partitionBy("block", *columns).orderBy("block")
    )
    partitioned = (
        partitioned.withColumn("repeat", row_number).where("repeat = 1").drop("repeat")
    )
    requests = partitioned.groupBy("block").applyInArrow(
        aggregate_block, from_arrow_schema(_REQUEST_SCHEMA)
    )
    responses = (
        requests.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_bucket, from_arrow_schema(_RESPONSE_SCHEMA))
    )
    return (
        partitioned.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(finalise_block, from_arrow_schema(schema))
    )


class _FingerprintBlock:
    """The distinct fingerprints of a block of texts, in ascending order, each with its aggregated value."""

    def __init__(
        self, rows: Iterable[tuple], aggregator: Aggregator, extract_entries: Callable
    ):
        self.tally = aggregator
        self.rows = list(rows)
        self.fingerprints, values = zip(*(extract_entries(*row) for row in self.rows))
        self.keys, self.places = np.unique(
            np.concatenate(self.fingerprints), return_inverse=True
        )
        self.values = aggregator.merge(
            np.concatenate(values), self.places, len(self.keys)
        )

    def questions(self, block_id: int, num_buckets: int) -> Iterable[tuple]:
        # Range-partition the sorted keys so that each bucket gets one contiguous slice.
        bucket_ids = (self.keys >> 32) * num_buckets >> 32
        for bucket, offset, count in zip(
            *np.unique(bucket_ids, return_index=True, return_counts=True)
        ):
            keys = self.keys[offset : offset + count]
            values = self.values[offset : offset + count]
            yield int(bucket), block_id, int(offset), keys.astype(
                self.tally.key_type
            ).tobytes(), values.tobytes()

    def learn(self, responses: pa.Table) -> None:
        for indices, values in iter_tuples(responses, "places", "values"):
            self.values[np.frombuffer(indices, np.uint32)] = np.frombuffer(
                values, self.tally.value_type
            )

    def texts(self) -> Iterable[tuple]:
        aggregates, start = self.values[self.places], 0
        for row, fingerprints in zip(self.rows, self.fingerprints):
            yield *row, fingerprints, aggregates[start : start + len(fingerprints)]
            start += len(fingerprints)


def _build_responses(requests: pa.Table, aggregator: Aggregator) -> Iterable[tuple]:
    block_ids, offsets, keys, values = zip(
        *iter_tuples(requests, "block", "offset", "keys", "values")
    )
    partial_values = np.frombuffer(b"".join(values), aggregator.value_type)
    distinct_keys, groups = np.unique(
        np.frombuffer(b"".join(keys), aggregator.key_type), return_inverse=True
    )
    global_values = aggregator.merge(partial_values, groups, len(distinct_keys))[groups]
    is_changed = global_values != partial_values
    start = 0
    for block_id, offset, packed_keys in zip(block_ids, offsets, keys):
        end = start + len(packed_keys) // aggregator.key_type.itemsize
        if len(changed_indices := np.flatnonzero(is_changed[start:end])):
            yield block_id, (offset + changed_indices).astype(
                np.uint32
            ).tobytes(), global_values[start + changed_indices].tobytes()
        start = end
