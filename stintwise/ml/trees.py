"""Forests and boosted trees for large tables, grown from histograms of all rows.

Splits are chosen as Spark ML chooses them, and the results are its ordinary models. What differs is the cost
of a pass. Spark ML walks every row down every tree and tallies it. Here only the smaller child of a split is
tallied, a column at a time, and the larger one is what remains of their parent.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintwise.ml.binned import ALL_ROWS, BINS, BinnedRows, Path
from stintwise.sources import files

# Deep forests are grown a few trees at a time, which bounds the histograms that a task and the driver hold.
_MAX_LEAVES_PER_PASS = 2**15
_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass(eq=False)
class _Node:
    """The rows of a `sample` at the end of a `path`. Their `total` is a cell like those of their `histogram`."""

    sample: int
    path: Path
    total: complex
    histogram: np.ndarray | None = None
    gain: float = -1.0
    children: Sequence["_Node"] = ()

    @property
    def mean(self) -> float:
        return self.total.imag / (self.total.real or 1)

    @property
    def key(self) -> tuple[int, Path]:
        return self.sample, self.path

    def by_size(self) -> list["_Node"]:
        return sorted(self.children, key=lambda child: child.total.real)

    def walk(self) -> Iterator["_Node"]:
        yield self
        for child in self.children:
            yield from child.walk()


def fit_random_forest(
    estimator: RandomForestRegressor, rows: DataFrame, size: int
) -> RandomForestRegressionModel:
    """The trees of `estimator`, each on its own bootstrap sample of all `size` rows and with all features."""
    depth = estimator.getMaxDepth()
    dice = np.random.default_rng(estimator.getSeed())
    samples = (
        dice.integers(2**64, size=estimator.getNumTrees(), dtype=np.uint64) | 1
    ).tolist()
    with BinnedRows(rows, estimator.getFeaturesCol(), size, resampled=True) as binned:
        groups = batched(samples, max(_MAX_LEAVES_PER_PASS >> depth, 1))
        trees = [tree for group in groups for tree in _grow_trees(binned, group, depth)]
    return _to_spark_model(
        RandomForestRegressionModel, estimator, binned, trees, [1.0] * len(trees)
    )


def fit_boosted_trees(
    estimator: GBTRegressor, rows: DataFrame, size: int
) -> GBTRegressionModel:
    """The trees of `estimator`, each on what the earlier ones leave of the labels of all `size` rows."""
    trees = []
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    # Every newly cached version of the rows lengthens their lineage, so there are about 50 at most.
    cache_every = max(len(weights) // 50, 5)
    likely = []
    with BinnedRows(rows, estimator.getFeaturesCol(), size, resampled=False) as binned:
        for weight in weights:
            (tree,) = _grow_trees(binned, [ALL_ROWS], estimator.getMaxDepth(), likely)
            if trees:
                # Later trees follow the gradient of the squared error, which is twice the residual.
                for node in tree.walk():
                    node.total, node.gain = (
                        complex(node.total.real, 2 * node.total.imag),
                        4 * node.gain,
                    )
            binned.subtract(
                {
                    node.path: weight * node.mean
                    for node in tree.walk()
                    if not node.children
                },
                cache_every,
            )
            trees.append(tree)
            next_root = _Node(
                ALL_ROWS,
                (),
                tree.total,
                tree.histogram - 1j * weight * _predicted_sums(tree),
            )
            likely = [next_root.by_size()[0].key] if _try_split_node(next_root) else []
    return _to_spark_model(GBTRegressionModel, estimator, binned, trees, weights)


def _grow_trees(
    binned: BinnedRows,
    samples: Sequence[int],
    depth: int,
    likely: Sequence[tuple[int, Path]] = (),
) -> list[_Node]:
    """A tree for each of the `samples`. They share one pass per level.

    The `likely` nodes are tallied with the roots. A right guess saves a pass, and a wrong one changes nothing.
    """
    keys = [(sample, ()) for sample in samples]
    tallied = binned.histograms([*keys, *likely])
    roots = level = [
        _Node(*key, complex(tallied[key][0].sum()), tallied.pop(key)) for key in keys
    ]
    for below in reversed(range(depth)):
        parents = [node for node in level if _try_split_node(node)]
        if below:
            siblings = [parent.by_size() for parent in parents]
            tallied |= binned.histograms(
                smaller.key for smaller, _ in siblings if smaller.key not in tallied
            )
            for parent, (smaller, larger) in zip(parents, siblings):
                smaller.histogram = tallied.pop(smaller.key)
                larger.histogram = parent.histogram - smaller.histogram
        # Only boosting looks at a histogram again.
        for node in level:
            if node.sample != ALL_ROWS:
                node.histogram = None
        level = [child for parent in parents for child in parent.children]
    return roots


def _predicted_sums(node: _Node) -> np.ndarray:
    """About what the leaves under `node` predict, in all, for the rows in each cell of its histogram."""
    means = np.full(node.histogram.shape, node.mean)
    if node.children:
        left, right = node.children
        if left.histogram is not None:
            return _predicted_sums(left) + _predicted_sums(right)
        feature, bound, _ = left.path[-1]
        means[feature] = np.where(np.arange(BINS) <= bound, left.mean, right.mean)
    return means * node.histogram.real


def _try_split_node(node: _Node) -> bool:
    """Give `node` the two children that lower the variance of its targets most, if any do."""
    left = node.histogram.cumsum(axis=1)
    left, right = left.ravel(), (left[:, -1:] - left).ravel()
    distance = left.imag / np.maximum(left.real, 1) - right.imag / np.maximum(
        right.real, 1
    )
    gains = left.real * right.real * (distance / (node.total.real or 1)) ** 2
    # The first of equally good splits wins, whatever the order of summing did to their last bits.
    best = int(np.argmax(gains >= gains.max() * (1 - 1e-9)))
    if gains[best] > np.finfo(float).eps:
        sides = {
            (*divmod(best, BINS), True): left[best],
            (*divmod(best, BINS), False): right[best],
        }
        node.children = [
            _Node(node.sample, (*node.path, step), complex(total))
            for step, total in sides.items()
        ]
        node.gain = float(gains[best])
    return bool(node.children)


def _to_spark_model[Model](
    kind: type[Model],
    estimator: RandomForestRegressor | GBTRegressor,
    binned: BinnedRows,
    trees: list[_Node],
    weights: list[float],
) -> Model:
    """Spark ML has no constructor for given trees, so they are written in its saved form and loaded."""
    spark = binned.spark

    def metadata(name: str, params: dict) -> str:
        origin = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": estimator.uid,
            "timestamp": 0,
        }
        sizes = {"numFeatures": len(binned.thresholds), "numTrees": len(trees)}
        return json.dumps(
            origin
            | sizes
            | {"sparkVersion": spark.version, "paramMap": params, "defaultParamMap": {}}
        )

    def table(records: list[tuple], schema: str) -> DataFrame:
        fields = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
        return spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(records, fields))
        ).coalesce(1)

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    members = [
        (number, metadata("DecisionTreeRegressionModel", {}), weight)
        for number, weight in enumerate(weights)
    ]
    nodes = [
        (number, node)
        for number, tree in enumerate(trees)
        for node in _serialise_nodes(tree, binned.thresholds)
    ]
    with files.scratch_folder(spark) as folder:
        table([(metadata(kind.__name__, params),)], "value string").write.text(
            f"{folder}/metadata"
        )
        table(members, "treeID int, metadata string, weights double").write.parquet(
            f"{folder}/treesMetadata"
        )
        table(nodes, _NODE_SCHEMA).write.parquet(f"{folder}/data")
        return kind.read().session(spark).load(folder)


def _serialise_nodes(tree: _Node, thresholds: list[list[float]]) -> Iterator[tuple]:
    """Gains follow from sums alone, so squares are not tallied, and a node's own variance is saved as NaN."""
    numbers = {node: number for number, node in enumerate(tree.walk())}
    for node, number in numbers.items():
        branch = -1.0, -1, -1, (-1, [], -1)
        if node.children:
            feature, bound, _ = node.children[0].path[-1]
            branch = (
                node.gain,
                *map(numbers.get, node.children),
                (feature, [thresholds[feature][bound]], -1),
            )
        yield number, node.mean, np.nan, [
            node.total.real,
            node.total.imag,
            np.nan,
        ], int(node.total.real), *branch
