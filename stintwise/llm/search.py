"""Exact top-k search by inner product, using a pivot table to prune candidates.

The distances from each vector to a set of pivots are precomputed. By the triangle inequality, the largest
difference between a query's and a candidate's pivot distances is a lower bound on their distance d.
Since dot(q, x) = (|q|^2 + |x|^2 - d^2) / 2, this gives an upper bound on the score. Candidates are scored
in descending order of that bound, until no remaining candidate can enter the top k.

The bounds are tight on data with low intrinsic dimensionality. On uniformly distributed high-dimensional
vectors they prune little, and the search costs as much as a brute-force scan.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, transform, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from stintwise.llm.arrow import to_record_batch, with_computed_fields
from stintwise.operators.groups import get_top_n_per_group
from stintwise.runtime import checkpoint

_HIT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
# Sample size for pivot selection. The choice of pivots affects search speed, never the result.
_PIVOT_CANDIDATES = 1024
# Distances are stored as float32. Bounds are widened by this relative tolerance, well above the rounding error.
_ROUNDING_TOLERANCE = 1e-6


def quantise(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(`scale` * x), or to null if that is null, non-finite or overflows a long."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantise_component)


def top_k_by_inner_product(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = True,
    pivots: int = 32,
    query_block: int = 4096,
    corpus_block: int = 8192,
) -> DataFrame:
    """Return up to `k` top-scoring `corpus` vectors per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector` (see `quantise`); other columns are ignored.
    Ties are broken by the smaller `vec_id`. With `exclude_self`, the row with the query's own id is skipped.
    A task holds one block of about `query_block` queries and one of about `corpus_block` candidates.

    A row is dropped if its id or vector is null, a component is null, or its squared norm is at least
    2^62, where scores could overflow. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. If either input is empty, the result is empty.
    """
    if min(k, pivots, query_block, corpus_block) < 1:
        raise ValueError("k, pivots and the block sizes must be positive")
    queries, corpus = checkpoint(_clean_vectors(queries)), checkpoint(
        _clean_vectors(corpus)
    )
    shapes = [
        df.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
        for df in (queries, corpus)
    ]
    dim = max(shape[1] for shape in shapes)
    num_query_blocks = max(math.ceil(shapes[0][0] / query_block), 1)
    num_corpus_blocks = max(math.ceil(shapes[1][0] / corpus_block), 1)

    sample = corpus.orderBy(xxhash64("vec_id")).limit(_PIVOT_CANDIDATES).toArrow()
    pivot_vectors = _select_farthest_pivots(
        _to_padded_matrix(sample["vector"], dim), pivots
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        tiles = _with_pivot_distances(df, pivot_vectors).selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {num_blocks}) AS {block_col}",
            f"explode(sequence(0L, {num_other_blocks - 1}L)) AS {other_block_col}",
        )
        tile_keys = ["query_block", "corpus_block"]
        return tiles.repartition(
            min(num_query_blocks * num_corpus_blocks, 64 * num_cores), *tile_keys
        ).groupBy(*tile_keys)

    def search_tile(query_rows: pa.Table, corpus_rows: pa.Table) -> pa.Table:
        query_table = PivotTable.of(query_rows, dim, len(pivot_vectors))
        hits = []
        corpus_table = PivotTable.of(corpus_rows, dim, len(pivot_vectors)).for_queries(
            query_table.squares
        )
        for query_id, query, distances in zip(
            query_table.ids.tolist(), query_table.vectors, query_table.distances.T
        ):
            ids, scores, _ = corpus_table.search(
                query, distances, k, query_id if exclude_self else None
            )
            hits += zip([query_id] * k, ids.tolist(), scores.tolist())
        return pa.table(to_record_batch(hits, _HIT_SCHEMA))

    num_cores = corpus.sparkSession.sparkContext.defaultParallelism
    query_tiles = group_by_tile(
        queries, "query_block", num_query_blocks, "corpus_block", num_corpus_blocks
    )
    corpus_tiles = group_by_tile(
        corpus, "corpus_block", num_corpus_blocks, "query_block", num_query_blocks
    )
    hits = query_tiles.cogroup(corpus_tiles).applyInArrow(
        search_tile, from_arrow_schema(_HIT_SCHEMA)
    )
    top_hits = get_top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


class PivotTable(NamedTuple):
    """A search index holding vectors, their squared norms, and one row of `distances` per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int, num_pivots: int) -> "PivotTable":
        vectors = _to_padded_matrix(table["vector"], dim)
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        distances = np.ascontiguousarray(
            _to_padded_matrix(table["distances"], num_pivots).T
        )
        return cls(table["vec_id"].to_numpy(), vectors, squared_norms, distances)

    def for_queries(self, query_squared_norms: np.ndarray) -> "PivotTable":
        """Cast the vectors to float32, which is much faster, if all scores for these queries remain exact."""
        is_exact = (
            max(self.squares.max(initial=0), query_squared_norms.max(initial=0)) < 2**24
        )
        return (
            self._replace(vectors=self.vectors.astype(np.float32)) if is_exact else self
        )

    def search(
        self,
        query: np.ndarray,
        query_distances: np.ndarray,
        k: int,
        exclude_id: int | None,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top `k` vectors, and the number of vectors scored."""
        upper_bounds = self._ceilings(query, query_distances)
        candidates = np.argsort(-upper_bounds)
        candidates = candidates[self.ids[candidates] != exclude_id]
        query = query.astype(self.vectors.dtype)
        ids, scores = self.ids[:0], query[:0]
        num_scored, batch_size = 0, 4 * k
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, self.vectors.take(batch, axis=0) @ query)
            num_scored = num_scored + len(batch)
            batch_size = 3 * batch_size
            if len(scores) >= k:
                kth_score = np.partition(scores, -k)[-k]
                ids = ids[scores >= kth_score]
                scores = scores[scores >= kth_score]
                # Keep candidates that can at best tie, since a smaller id wins the tie-break.
                candidates = candidates[upper_bounds[candidates] >= kth_score]
        top_indices = np.lexsort((ids, -scores))[:k]
        return ids[top_indices], scores[top_indices].astype(np.int64), num_scored

    def _ceilings(self, query: np.ndarray, query_distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's score."""
        differences = self.distances - query_distances[:, None]
        max_differences = np.abs(differences, out=differences).max(axis=0).astype(float)
        min_distances = (
            max_differences * (1 - _ROUNDING_TOLERANCE)
            - query_distances.max() * _ROUNDING_TOLERANCE
        ).clip(min=0)
        return (
            (self.squares + float(query @ query)) * (1 + _ROUNDING_TOLERANCE)
            - min_distances**2
        ) / 2


def pivot_distances(vectors: np.ndarray, pivot_vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivot_vectors]
    ).astype(np.float32)


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr("bigint(vec_id)", "CAST(vector AS array<bigint>)")
    squared_norm_sql = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    valid = typed.where(f"vec_id IS NOT NULL AND {squared_norm_sql} < pow(2, 62)")
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _select_farthest_pivots(vectors: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivot_vectors = [np.zeros(vectors.shape[1])]
    min_distances = np.full(len(vectors), np.inf)
    for _ in range(min(num_pivots - 1, len(vectors))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(vectors - pivot_vectors[-1], axis=1)
        )
        pivot_vectors.append(vectors[min_distances.argmax()])
    return np.array(pivot_vectors)


def _with_pivot_distances(df: DataFrame, pivot_vectors: np.ndarray) -> DataFrame:
    def compute_distances(batches):
        for vectors in batches:
            yield zip(
                pivot_distances(
                    _to_padded_matrix(
                        pa.array(vectors, pa.list_(pa.int64())), pivot_vectors.shape[1]
                    ),
                    pivot_vectors,
                )
            )

    return with_computed_fields(
        df,
        col("vector"),
        pa.schema({"distances": pa.list_(pa.float32())}),
        compute_distances,
    )


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix
