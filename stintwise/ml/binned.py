"""Binned training data, cached in blocks with one byte per feature, and the histograms used to train trees.

A histogram has one cell per feature and bin. Each cell is a complex number: the real part is the total
row weight and the imaginary part is the weighted sum of targets, so a single addition accumulates both.
"""

import gc
import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched
from operator import add, and_, or_

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

# Serialise this module with each task so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
# Sample ID for the full dataset, without resampling. Any odd 64-bit integer identifies a bootstrap sample.
ALL_ROWS = 0

# Split conditions from the root to a node, each as (feature index, threshold, whether feature <= threshold).
Path = tuple[tuple[int, float, bool], ...]
# (feature matrix with one row per feature, targets, pseudo-random draws)
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# (number of low bits cleared from each value, remaining distinct values, their counts)
_ValueCounts = tuple[int, np.ndarray, np.ndarray]

_BLOCK_ROWS = 250_000
_CHUNKS_PER_BATCH = 4
_CHUNK_SCHEMA = "task long, vectors binary, labels binary, draws binary"
_MIN_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 5_000_000
_GC_FREEZE_THRESHOLD = 30_000
_MAX_DISTINCT_VALUES = 8_192
_MAX_COLLECTED_HISTOGRAMS = 1_024
# Minimum samples per node, and minimum weights (samples x rows), for sorting the node's rows by bin to pay off.
_SHARING_SAMPLES, _SHARED_WEIGHTS = 16, 100_000
# Maximum weights buffered as bytes, and maximum processed at once in wider dtypes so they fit in the CPU cache.
_HELD_WEIGHTS, _CACHED_WEIGHTS = 2**23, 2**15
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
# How many of the 65,536 possible 16-bit draws map to a bootstrap weight of 0, 1, 2 and so on.
_POISSON_DRAWS = np.bincount(
    np.searchsorted(_POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16)
)


class BinnedRows:
    """Context manager that bins and caches `size` rows with a float array `features_col`, a `label` and a `draw`.

    Targets are initialised to the labels. The draws needed for bootstrap sampling are kept only if `resampled` is set.
    Bins and samples are independent of row order and partitioning.
    """

    def __init__(self, df: DataFrame, features_col: str, size: int, resampled: bool):
        self.spark = df.sparkSession
        # Each pass is short, so use as few waves of equally sized tasks as possible.
        cores = self.spark.sparkContext.defaultParallelism
        self._tasks = min(
            math.ceil(size / _MIN_TASK_ROWS),
            cores * math.ceil(size / cores / _MAX_TASK_ROWS),
        )
        training_df = df.select(features_col, df.label.cast("double"), "draw")
        chunks_df = training_df.mapInArrow(partial(_packed, self._tasks), _CHUNK_SCHEMA)
        partitioned = chunks_df.rdd.map(lambda row: (row[0], row[1:])).partitionBy(
            self._tasks, int
        )
        blocks = partitioned.values().mapPartitions(_assemble_blocks)

        counts = blocks.flatMap(_feature_counts).reduceByKey(_merge_value_counts, cores)
        self.thresholds = [
            splits
            for _, splits in sorted(counts.mapValues(_find_split_thresholds).collect())
        ]
        binned = blocks.map(partial(_bin_block, self.thresholds, resampled))
        self._cached = [binned.persist(StorageLevel.MEMORY_AND_DISK)]
        self._pending = []

    def __enter__(self) -> "BinnedRows":
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def histograms(
        self, nodes: Iterable[tuple[int, Path]]
    ) -> dict[tuple[int, Path], np.ndarray]:
        """Compute the histogram of each (sample ID, path) node in one pass. Path thresholds are bin indices."""
        samples = defaultdict(list)
        for sample, path in nodes:
            samples[path].append(sample)
        if not samples:
            return {}
        node_keys = [(sample, path) for path in samples for sample in samples[path]]
        blocks = self._cached[-1].mapPartitions(_freeze_worker_gc)
        partials = blocks.mapPartitions(
            partial(_compute_histograms, samples, self._pending, len(self.thresholds))
        )
        if len(node_keys) * self._tasks > _MAX_COLLECTED_HISTOGRAMS:
            partials = partials.reduceByKey(add, self._tasks)
        totals = np.zeros((len(node_keys), len(self.thresholds), BINS), complex)
        for start, partial_sums in partials.collect():
            totals[start : start + len(partial_sums)] += partial_sums
        self._release(keep=1)
        return dict(zip(node_keys, totals))

    def subtract(self, leaf_values: dict[Path, float], cache_interval: int) -> None:
        """Subtract a tree's prediction from each row's target, leaving the residual.

        Updates are reapplied on each pass until `cache_interval` trees are pending, then the updated blocks are cached.
        """
        self._pending = [*self._pending, leaf_values]
        if len(self._pending) >= cache_interval:
            updated = self._cached[-1].map(partial(_updated, self._pending))
            self._cached.append(updated.persist(StorageLevel.MEMORY_AND_DISK))
            self._pending = []

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


class NodeRowIndex:
    """Bitmap index of the rows in each tree node. Each split is evaluated once and reused across trees."""

    def __init__(self, features: np.ndarray):
        self._features, self._steps = features, {}

    def rows(self, *paths: Path) -> np.ndarray:
        """Return the indices of the rows that match any of the `paths`. Each path must be non-empty."""
        return np.flatnonzero(
            self._unpacked(reduce(or_, map(self._bitmap, paths))).view(bool)
        )

    def leaf_numbers(self, leaf_paths: Sequence[Path]) -> np.ndarray:
        """Return each row's index into `leaf_paths`, which must list every leaf of one tree."""
        bitmaps = {
            index: self._bitmap(path) for index, path in enumerate(leaf_paths) if index
        }
        indices = np.zeros(self._features.shape[1], np.min_scalar_type(len(leaf_paths)))
        for bit in reversed(range(len(bitmaps).bit_length())):
            indices += indices + self._unpacked(
                reduce(or_, (mask for i, mask in bitmaps.items() if i >> bit & 1))
            )
        return indices.astype(np.intp)

    def _bitmap(self, path: Path) -> np.ndarray:
        for feature, threshold, _ in set(path).difference(self._steps):
            left_mask = np.packbits(self._features[feature] <= threshold)
            self._steps |= {
                (feature, threshold, True): left_mask,
                (feature, threshold, False): ~left_mask,
            }
        return reduce(and_, map(self._steps.get, path))

    def _unpacked(self, bitmap: np.ndarray) -> np.ndarray:
        return np.unpackbits(bitmap, count=self._features.shape[1])


def _packed(tasks: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into binary chunks by target partition, avoiding per-row shuffle records and Python objects.

    A row's partition depends only on its draw, so a retry assigns the same partition regardless of batching.
    """
    for group in batched(batches, math.ceil(tasks / _CHUNKS_PER_BATCH)):
        vectors, labels, draws = (
            column.combine_chunks() for column in pa.Table.from_batches(group).columns
        )
        columns = (
            vectors.flatten().to_numpy().reshape(len(labels), -1),
            labels.to_numpy(),
            draws.to_numpy(),
        )
        partition_ids = columns[-1] % tasks
        order = partition_ids.argsort(kind="stable")
        unique_ids, starts = np.unique(partition_ids[order], return_index=True)
        chunks = (
            [chunk.tobytes() for chunk in np.split(column[order], starts[1:])]
            for column in columns
        )
        yield pa.record_batch(
            [unique_ids, *chunks], names=["task", "vectors", "labels", "draws"]
        )


def _assemble_blocks(parcels: Iterator[tuple[bytes, bytes, bytes]]) -> Iterator[_Block]:
    for first_chunk in parcels:
        chunks = [first_chunk]
        row_count = len(first_chunk[1]) // 8
        while row_count < _BLOCK_ROWS and (chunk := next(parcels, None)):
            chunks.append(chunk)
            row_count += len(chunk[1]) // 8
        vectors, labels, draws = map(
            np.frombuffer, map(b"".join, zip(*chunks)), ("f4", "f8", "u8")
        )
        yield vectors.reshape(len(labels), -1).T, labels, draws


def _feature_counts(block: _Block) -> Iterator[tuple[int, _ValueCounts]]:
    return enumerate(
        _coarsen_value_counts(0, *np.unique(values, return_counts=True))
        for values in block[0]
    )


def _merge_value_counts(*parts: _ValueCounts) -> _ValueCounts:
    cleared_bits, values, counts = zip(*parts)
    values = np.concatenate(values)
    counts = np.concatenate(counts)
    order = values.argsort()
    return _coarsen_value_counts(max(cleared_bits), values[order], counts[order])


def _coarsen_value_counts(
    cleared_bits: int, values: np.ndarray, counts: np.ndarray
) -> _ValueCounts:
    """Quantise sorted values just enough to cap their cardinality. The result is independent of merge order."""
    while True:
        values = (values.view(np.uint32) >> cleared_bits << cleared_bits).view(
            np.float32
        )
        starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        values = values[starts]
        counts = np.add.reduceat(counts, starts)
        if len(values) <= _MAX_DISTINCT_VALUES:
            return cleared_bits, values, counts
        cleared_bits += 1


def _find_split_thresholds(value_counts: _ValueCounts) -> list[float]:
    """Choose thresholds as Spark ML does: every midpoint at low cardinality, otherwise those near the quantiles."""
    _, values, counts = value_counts
    midpoints = ((values[:-1].astype(float) + values[1:]) / 2).tolist()
    if len(midpoints) < BINS:
        return midpoints
    ranks, thresholds = counts.cumsum().tolist(), []
    for midpoint, rank, next_rank in zip(midpoints, ranks, ranks[1:]):
        target_rank = ranks[-1] * (len(thresholds) + 1) / BINS
        if abs(rank - target_rank) < abs(next_rank - target_rank):
            thresholds.append(midpoint)
    return thresholds


def _bin_block(thresholds: list[list[float]], resampled: bool, block: _Block) -> _Block:
    features, labels, draws = block
    bins = [
        np.searchsorted(edges, values).astype(np.uint8)
        for edges, values in zip(thresholds, features)
    ]
    return np.stack(bins), labels, draws if resampled else draws[:0]


def _updated(trees: list[dict[Path, float]], block: _Block) -> _Block:
    bins, targets, draws = block
    row_index = NodeRowIndex(bins)
    for leaves in trees:
        targets = targets - np.array(list(leaves.values())).take(
            row_index.leaf_numbers(list(leaves))
        )
    return bins, targets, draws


def _freeze_worker_gc(blocks: Iterator[_Block]) -> Iterator[_Block]:
    """Exclude the worker's imports from post-task garbage collection, which can take as long as a short pass."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
    return blocks


def _filter_block_by_paths(paths: list[Path], block: _Block) -> _Block:
    """Keep the rows that match any of the `paths`. Below the root, only this small subset needs updated targets."""
    bins, targets, draws = block
    indices = NodeRowIndex(bins).rows(*paths)
    return (
        bins.take(indices, axis=1),
        targets.take(indices),
        draws.take(indices) if len(draws) else draws,
    )


def _compute_histograms(
    samples: dict[Path, list[int]],
    trees: list[dict[Path, float]],
    width: int,
    blocks: Iterator[_Block],
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute one partition's histograms and return them in slices keyed by the index of their first node."""
    totals = np.zeros(
        (sum(map(len, samples.values())), width + width % 2, BINS), complex
    )
    weight_lookup = np.repeat(
        np.arange(len(_POISSON_DRAWS), dtype=np.uint8), _POISSON_DRAWS
    )
    if () not in samples:
        blocks = map(partial(_filter_block_by_paths, list(samples)), blocks)
    for bins, targets, draws in map(partial(_updated, trees), blocks):
        row_index, offset = NodeRowIndex(bins), 0
        # Accumulating two features at a time in a joint 2D histogram halves the work per row.
        paired_bins = bins[0::2] * np.uint16(BINS)
        paired_bins[: width // 2] += bins[1::2]
        for path, sample_ids in samples.items():
            rows = row_index.rows(path) if path else slice(None)
            histograms = totals[offset : offset + len(sample_ids)]
            node_draws = draws[rows] if len(draws) else draws
            offset += len(sample_ids)
            should_batch = (
                len(sample_ids) >= _SHARING_SAMPLES
                and len(sample_ids) * len(node_draws) >= _SHARED_WEIGHTS
            )
            if should_batch and ALL_ROWS not in sample_ids:
                histograms[:, :width] += _tally_together(
                    sample_ids,
                    weight_lookup,
                    (bins[:, rows], targets[rows], node_draws),
                )
                continue
            node_bins = [pair[rows] for pair in paired_bins]
            values = np.ones(len(node_bins[0]), complex)
            values.imag = targets[rows]
            for sample, histogram in zip(sample_ids, histograms):
                weighted = values
                if sample != ALL_ROWS:
                    weighted = values * _bootstrap_weights(
                        weight_lookup, node_draws, np.uint64(sample)
                    )
                joint_histograms = np.zeros((len(node_bins), BINS, BINS), complex)
                for joint_histogram, bin_indices in zip(joint_histograms, node_bins):
                    np.add.at(joint_histogram.ravel(), bin_indices, weighted)
                histogram[0::2] += joint_histograms.sum(axis=2)
                histogram[1::2] += joint_histograms.sum(axis=1)
    return (
        (start, totals[start : start + 64, :width])
        for start in range(0, len(totals), 64)
    )


def _tally_together(
    samples: list[int], times_drawn: np.ndarray, block: _Block
) -> np.ndarray:
    """Compute the histograms of a node shared by many bootstrap `samples`, as happens near the roots of a large forest.

    One matrix product per bin covers all samples: its rows' ones and targets times their per-sample weights.
    """
    sums = np.zeros((len(block[0]), BINS, 2, len(samples)))
    sample_ids = np.array(samples, np.uint64)
    buffer_rows, batch_rows = (
        max(limit // len(samples), 1) for limit in (_HELD_WEIGHTS, _CACHED_WEIGHTS)
    )
    weights = np.empty((min(buffer_rows, len(block[1])), len(samples)), np.uint8)
    for offset in range(0, len(block[1]), buffer_rows):
        bins, targets, draws = (
            column[..., offset : offset + buffer_rows] for column in block
        )
        for start in range(0, len(draws), batch_rows):
            batch_draws = draws[start : start + batch_rows, None]
            weights[start : start + len(batch_draws)] = _bootstrap_weights(
                times_drawn, batch_draws, sample_ids
            )
        values = np.ones((2, len(targets)))
        for feature_sums, feature_bins in zip(sums, bins):
            order = feature_bins.argsort(kind="stable")
            bin_ends = np.bincount(feature_bins).cumsum().tolist()
            values[1] = targets.take(order)
            for bin_sums, bin_start, bin_end in zip(
                feature_sums, [0, *bin_ends], bin_ends
            ):
                for start in range(bin_start, bin_end, batch_rows):
                    batch = slice(start, min(start + batch_rows, bin_end))
                    bin_sums += values[:, batch] @ weights.take(
                        order[batch], axis=0
                    ).astype(float)
    return np.moveaxis(sums[:, :, 0] + 1j * sums[:, :, 1], -1, 0)


def _bootstrap_weights(
    times_drawn: np.ndarray, draws: np.ndarray, samples: np.ndarray
) -> np.ndarray:
    return times_drawn.take((draws * samples >> 48).view(np.int64))
