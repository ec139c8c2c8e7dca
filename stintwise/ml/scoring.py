"""Vectorised batch scoring for Spark ML random forest, gradient-boosted tree and linear regression models.

Spark ML builds a vector for each row and traverses every tree node by node. Here each batch is a NumPy
matrix, and one bitmask lookup per feature finds a row's leaves in all trees at once.
"""

import re
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    LinearRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from stintwise.ml.preparation import IndicatorLayout, as_array

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TreeModel = RandomForestRegressionModel | GBTRegressionModel

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
# A bitmask lookup costs one bit per leaf and a traversal one step per level, so larger trees are traversed.
_MASKED_LEAVES = 512
# Rows are processed in chunks whose bitmasks fit in the CPU cache.
_CHUNK_BYTES = 2**18

# Yields the leaf indices for a feature matrix, as one array of shape (rows, trees) per chunk of rows.
_LeafFinder = Callable[[np.ndarray], Iterator[np.ndarray]]


class _Tree(NamedTuple):
    """A tree stored as arrays indexed by node, except for `values`, which is indexed by leaf number.

    A node's right child is at `left + 1`. For a leaf, `left` points to the leaf itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    leaf_number: np.ndarray
    depth: np.ndarray
    values: np.ndarray


def batch_transform(
    stage: Transformer, pipeline: PipelineModel
) -> Callable[[DataFrame], DataFrame]:
    """Return the transform function for a `stage` of `pipeline`, vectorised if the stage is a regression model."""
    if isinstance(stage, TreeModel):
        prediction = _tree_prediction(stage, as_array(pipeline, stage.getFeaturesCol()))
    elif isinstance(stage, LinearRegressionModel):
        prediction = _linear_prediction(stage, IndicatorLayout(pipeline))
    else:
        return stage.transform
    return lambda df: df.withColumn(stage.getPredictionCol(), prediction)


def leaf_sums(
    model: TreeModel, tables: Sequence[np.ndarray], features: Column | None = None
) -> Column:
    """Return an array column that sums, over all trees, the `tables` entries for the leaves each row reaches.

    `tables` holds one lookup table per tree, with one row per leaf. `features` is an array column and
    defaults to the model's feature vector converted to an array.
    """
    leaf_sum_fn = _make_leaf_sum_fn(_parse_trees(model), tables)

    @arrow_udf("array<double>")
    def leaf_sums_udf(vectors: pa.Array) -> pa.Array:
        sums = leaf_sum_fn(vectors)
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, sums.shape[1]), sums.ravel()
        )

    return leaf_sums_udf(
        vector_to_array(model.getFeaturesCol()) if features is None else features
    )


def _tree_prediction(model: TreeModel, features: Column) -> Column:
    trees = _parse_trees(model)
    leaf_sum_fn = _make_leaf_sum_fn(
        trees, [weight * tree.values for tree, weight in zip(trees, model.treeWeights)]
    )
    divisor = len(trees) if isinstance(model, RandomForestRegressionModel) else 1

    @arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        return pa.array(leaf_sum_fn(vectors) / divisor)

    return predict(features)


def _linear_prediction(model: LinearRegressionModel, layout: IndicatorLayout) -> Column:
    offsets = np.cumsum([len(layout.numbers), *layout.slots.values()])[:-1]
    (slopes, *category_coefs), intercept = (
        np.split(model.coefficients.toArray(), offsets),
        model.intercept,
    )

    @arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        values = [column.to_numpy() for column in columns]
        terms = [
            *map(np.multiply, slopes, values),
            *map(np.take, category_coefs, values[len(slopes) :]),
        ]
        return pa.array(sum(terms) + intercept)

    return predict(*(expr(f"double({c})") for c in layout.numbers), *layout.slots)


def _make_leaf_sum_fn(
    trees: Sequence[_Tree], tables: Sequence[np.ndarray]
) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that sums, in tree order, the `tables` entries for the leaves each feature vector reaches."""
    use_bitmasks = max(len(tree.values) for tree in trees) <= _MASKED_LEAVES
    find_leaves = (
        _make_bitmask_leaf_finder(trees) if use_bitmasks else partial(_walk, trees)
    )
    entries = np.concatenate(tables)
    offsets = np.cumsum([0, *map(len, tables)])[:-1, None]

    def sum_leaf_entries(vectors: pa.Array) -> np.ndarray:
        if not len(vectors):
            return entries[:0]
        chunks = find_leaves(vectors.flatten().to_numpy().reshape(len(vectors), -1))
        return np.concatenate(
            [
                _sum_in_order(entries.take(np.add(c.T, offsets, order="C"), axis=0))
                for c in chunks
            ]
        )

    return sum_leaf_entries


def _sum_in_order(terms: np.ndarray) -> np.ndarray:
    """Sum sequentially along the first axis, so that results do not depend on batch size.

    NumPy would use pairwise summation for a single row, which rounds differently from the same row in a batch.
    """
    return terms.sum(axis=0) if terms[0].size > 1 else terms.cumsum(axis=0)[-1]


def _parse_trees(model: TreeModel) -> list[_Tree]:
    """Parse the trees from `toDebugString`, which keeps full precision and fetches all nodes in one JVM call."""
    trees = []
    for tree_text in re.split(r"^ *Tree \d+ ", model.toDebugString, flags=re.MULTILINE)[
        1:
    ]:
        nodes, values, stack = [None], [], [(0, 0)]
        for feature, threshold, value in _NODE.findall(tree_text):
            node, depth = stack.pop()
            if feature:
                nodes[node] = int(feature), float(threshold), len(nodes), -1, depth
                stack += [(len(nodes) + 1, depth + 1), (len(nodes), depth + 1)]
                nodes += [None, None]
            else:
                nodes[node] = 0, np.inf, node, len(values), depth
                values.append(float(value))
        trees.append(_Tree(*map(np.array, zip(*nodes)), np.array(values)))
    return trees


def _make_bitmask_leaf_finder(trees: Sequence[_Tree]) -> _LeafFinder:
    """Build a leaf finder from a bitmask of the reachable leaves for each feature bin.

    The bitwise AND of a row's masks has exactly one bit set per tree, which identifies the leaf.
    """
    features, thresholds = (
        np.concatenate(arrays)
        for arrays in zip(*((t.feature, t.threshold) for t in trees))
    )
    bounds = {
        feature: np.unique(thresholds[features == feature])
        for feature in np.unique(features).tolist()
    }
    bits = max(8, 1 << (max(len(tree.values) for tree in trees) - 1).bit_length())
    masks = {
        feature: np.empty((len(edges) + 1, len(trees), bits // 8), np.uint8)
        for feature, edges in bounds.items()
    }
    for tree_id, tree in enumerate(trees):
        for feature, allowed in _allowed_leaves(tree, bounds, bits).items():
            masks[feature][:, tree_id] = np.packbits(allowed, axis=1, bitorder="little")
    return partial(
        _look_up_leaves,
        bounds,
        [mask.view(f"<u{min(bits // 8, 8)}") for mask in masks.values()],
    )


def _allowed_leaves(
    tree: _Tree, bounds: dict[int, np.ndarray], bits: int
) -> dict[int, np.ndarray]:
    """Return a boolean matrix per feature marking the leaves reachable from each bin between its `bounds`."""
    allowed = {
        feature: np.tile(np.arange(bits) < len(tree.values), (len(b) + 1, 1))
        for feature, b in bounds.items()
    }

    def clear_unreachable(node: int, start: int) -> int:
        if tree.left[node] == node:
            return start + 1
        middle = clear_unreachable(tree.left[node], start)
        end = clear_unreachable(tree.left[node] + 1, middle)
        mask = allowed[tree.feature[node]]
        split_bin = bounds[tree.feature[node]].searchsorted(tree.threshold[node]) + 1
        mask[split_bin:, start:middle] = mask[:split_bin, middle:end] = False
        return end

    clear_unreachable(0, 0)
    return allowed


def _look_up_leaves(
    bounds: dict[int, np.ndarray], masks: list[np.ndarray], matrix: np.ndarray
) -> Iterator[np.ndarray]:
    bin_indices = np.stack(
        [edges.searchsorted(matrix[:, feature]) for feature, edges in bounds.items()]
    )
    chunk_size = max(_CHUNK_BYTES // masks[0][0].nbytes, 1)
    for start in range(0, len(matrix), chunk_size):
        first_bins, *other_bins = bin_indices[:, start : start + chunk_size]
        words = masks[0].take(first_bins, axis=0)
        for mask, bins in zip(masks[1:], other_bins):
            words &= mask.take(bins, axis=0)
        words -= 1
        # Count the bits below the set bit. A word with no bit set gives 64.
        trailing_zeros = np.bitwise_count(words)
        leaves = trailing_zeros[:, :, -1].astype(np.uint16)
        for word_index in reversed(range(trailing_zeros.shape[2] - 1)):
            word_zeros = trailing_zeros[:, :, word_index].astype(np.uint16)
            leaves = word_zeros + (word_zeros >> 6) * leaves
        yield leaves


def _walk(trees: Sequence[_Tree], matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Find leaf indices by traversing each tree level by level for all rows at once."""
    flat_values = matrix.ravel()
    row_offsets = np.arange(len(matrix)) * matrix.shape[1]
    leaves = []
    for tree in trees:
        nodes = 0
        for _ in range(tree.depth.max() or 1):
            goes_right = flat_values.take(
                row_offsets + tree.feature.take(nodes)
            ) > tree.threshold.take(nodes)
            nodes = tree.left.take(nodes) + goes_right
        leaves.append(tree.leaf_number.take(nodes))
    yield np.stack(leaves).T
