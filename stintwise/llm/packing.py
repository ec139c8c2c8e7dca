"""Best-fit bin packing of documents into training sequences, keeping related documents in separate bins.

Documents are split only if they exceed the sequence length. The pieces are hash-partitioned into shards,
which spreads a skewed source or cluster evenly, and each shard is packed independently. Large pieces and
those with many conflicts are packed first, as they are the hardest to place.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from stintwise.llm.workspace import workspace

_PLAN_SCHEMA = "doc_id long, piece int, start long, size long, source string, cluster string, bin_id long, bin_offset long"


def pack_documents(
    documents_df: DataFrame,
    token_count: Column | str,
    capacity: int,
    source: Column | str | None = "source",
    cluster: Column | str | None = None,
    shard_pieces: int = 8192,
) -> DataFrame:
    """Plan how to pack documents of `token_count` tokens into bins of `capacity` tokens, without truncation.

    No bin contains two pieces from the same `source` or duplicate `cluster`. A source with N pieces
    therefore needs at least N bins; pass None to disable either constraint.

    Returns one row per piece: `doc_id`, `piece`, its `start` and `size` in the document, `source`,
    `cluster`, `bin_id` and `bin_offset`. Other columns are dropped. A null source or cluster never
    conflicts. A document with a null or non-positive token count gets one row of size 0 with no bin.
    Rows are deduplicated by id, token count, source and cluster; a null id is treated like any other.
    Ties are broken by lowest `doc_id` and earliest opened bin, so the plan does not depend on the number
    of executors. Empty input returns an empty plan.
    """
    if capacity < 1 or shard_pieces < 1:
        raise ValueError("capacity and shard_pieces must be positive")
    conflict_keys = [lit(None) if key is None else key for key in (source, cluster)]
    items_df = documents_df.select("doc_id", token_count, *conflict_keys).toDF(
        "doc_id", "tokens", "source", "cluster"
    )
    items_df = items_df.selectExpr(
        "bigint(doc_id)",
        "greatest(bigint(tokens), 0) AS tokens",
        "string(source)",
        "string(cluster)",
    ).distinct()
    starts_expr = f"posexplode(sequence(0L, greatest(tokens - 1, 0), {capacity}L)) AS (piece, start)"
    pieces_df = items_df.selectExpr("*", starts_expr).selectExpr(
        "doc_id",
        "piece",
        "start",
        f"least(tokens - start, {capacity}) AS size",
        "source",
        "cluster",
    )
    with workspace(documents_df.sparkSession) as ws:
        pieces_df = ws.result(pieces_df)
    num_shards = max(math.ceil(pieces_df.count() / shard_pieces), 1)
    sort_keys = [(column, "ascending") for column in pieces_df.columns]

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.drop_columns("shard").sort_by(sort_keys)
        shard = shard.take(
            np.argsort(-_packing_priority(shard, capacity), kind="stable")
        )
        assignments = best_fit(
            *(shard[column].to_pylist() for column in ("size", "source", "cluster")),
            capacity,
        )
        bin_numbers, offsets = zip(*assignments)
        bin_ids = [
            None if bin_number is None else key[0].as_py() << 32 | bin_number
            for bin_number in bin_numbers
        ]
        packed_shard = shard.append_column("bin_id", pa.array(bin_ids, pa.int64()))
        return packed_shard.append_column("bin_offset", pa.array(offsets, pa.int64()))

    sharded_df = pieces_df.withColumn(
        "shard", pmod(xxhash64(*pieces_df.columns), lit(num_shards))
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, _PLAN_SCHEMA)


def fill_bins(
    plan_df: DataFrame, documents_df: DataFrame, tokens: Column | str
) -> DataFrame:
    """Build one sequence per `bin_id` in `plan_df`, with its `doc_ids`, their `offsets` and concatenated `tokens`.

    `tokens` is the array column whose length was used for packing. Documents with a null id are dropped,
    and duplicate ids are resolved by keeping the lexicographically greatest array.
    """
    tokens_df = documents_df.select("doc_id", tokens).toDF("doc_id", "tokens")
    tokens_df = tokens_df.groupBy("doc_id").agg(F.max("tokens").alias("tokens"))
    piece_expr = (
        "struct(bin_offset, doc_id, slice(tokens, int(start) + 1, int(size)) AS tokens)"
    )
    assigned_df = plan_df.filter("bin_id IS NOT NULL").join(tokens_df, "doc_id")
    bins_df = assigned_df.groupBy("bin_id").agg(
        expr(f"sort_array(collect_list({piece_expr})) AS parts")
    )
    return bins_df.selectExpr(
        "bin_id",
        "parts.doc_id AS doc_ids",
        "parts.bin_offset AS offsets",
        "flatten(parts.tokens) AS tokens",
    )


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> Iterator[tuple[int, int] | tuple[None, None]]:
    """Pack items in input order, yielding the bin number and offset of each.

    Open bins are sorted by remaining capacity, and each tracks its sources and clusters as bitmasks.
    The search starts at the fullest bin that fits the item and stops at the first one with no conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    num_bins = 0
    for size, source_mask, cluster_mask in zip(
        sizes, _conflict_bitmasks(sources), _conflict_bitmasks(clusters)
    ):
        if not size:
            yield None, None
            continue
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_number, bin_sources, bin_clusters = open_bins[index]
            if not (bin_sources & source_mask or bin_clusters & cluster_mask):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_number = num_bins
            bin_sources = 0
            bin_clusters = 0
            num_bins += 1
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_number,
                    bin_sources | source_mask,
                    bin_clusters | cluster_mask,
                ),
            )
        yield bin_number, capacity - remaining


def _packing_priority(pieces: pa.Table, capacity: int) -> np.ndarray:
    """Score each piece as its fraction of bin capacity plus half its ratio of conflicts to total pieces."""
    conflicts = np.zeros(len(pieces))
    for keys in (pieces["source"].to_pylist(), pieces["cluster"].to_pylist()):
        counts = Counter(keys)
        conflicts += [0 if key is None else counts[key] - 1 for key in keys]
    return pieces["size"].to_numpy() / capacity + conflicts / (2 * len(pieces))


def _conflict_bitmasks(keys: Sequence[Hashable]) -> list[int]:
    """Return a single-bit mask for each key, or 0 for null and unique keys, which cannot conflict."""
    duplicate_keys = [
        key
        for key, count in Counter(keys).most_common()
        if count > 1 and key is not None
    ]
    mask_by_key = {key: 1 << index for index, key in enumerate(duplicate_keys)}
    return [mask_by_key.get(key, 0) for key in keys]
