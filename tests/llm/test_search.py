import math

import numpy as np

from stintwise.llm import jobs
from stintwise.llm.search import (
    PivotTable,
    pivot_distances,
    quantise,
    top_k_by_inner_product,
)

VECTOR_SCHEMA = "vec_id long, vector array<bigint>"


def brute_force_top_k(queries, corpus, k):
    hits = set()
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        hits |= {
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        }
    return hits


def test_blockwise_top_k_matches_brute_force_with_many_ties(spark):
    vectors = [
        *np.random.default_rng(6).integers(-4, 5, (400, 3)).tolist(),
        *[[4, 4, 3]] * 200,
        [0, 0, 0],
    ]
    rows = list(enumerate(vectors))
    corpus_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = top_k_by_inner_product(
        corpus_df.filter("vec_id % 10 = 0"),
        corpus_df,
        5,
        query_block=25,
        corpus_block=250,
    )
    assert set(map(tuple, result_df.collect())) == brute_force_top_k(
        rows[::10], rows, 5
    )


def test_pivots_prune_most_low_dimensional_vectors():
    vectors = np.random.default_rng(7).integers(-(10**8), 10**8, (5000, 3))
    distances = pivot_distances(vectors, vectors[:32].astype(float))
    table = PivotTable(
        np.arange(5000),
        vectors,
        np.square(vectors, dtype=float).sum(axis=1),
        distances.T,
    )
    for query_id in range(0, 5000, 100):
        ids, _, n_scored = table.search(
            vectors[query_id], distances[query_id], 10, None
        )
        assert (
            ids.tolist()
            == np.argsort(-(vectors @ vectors[query_id]), kind="stable")[:10].tolist()
            and n_scored < 1000
        )


def test_skips_invalid_rows_and_pads_short_vectors(spark):
    valid_rows = [(0, [1.0, -0.01]), (1, [0.5]), (2, []), (3, [3e7, 1.0, 1.0])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
        (9, [1e9]),
        (None, [1.0]),
    ]
    df = spark.createDataFrame(
        [*valid_rows, valid_rows[0], *invalid_rows],
        "vec_id long, embedding array<double>",
    )
    corpus_df = df.withColumn("vector", quantise("embedding", 64)).selectExpr(
        "*", "1 AS score", "2 AS distances"
    )
    rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    actual = top_k_by_inner_product(corpus_df, corpus_df, 20).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force_top_k(rows, rows, 20))


def test_handles_empty_inputs_and_self_matches(spark):
    df = spark.createDataFrame([(1, [2])], VECTOR_SCHEMA)
    assert top_k_by_inner_product(df, df.limit(0), 3).collect() == []
    assert top_k_by_inner_product(df.limit(0), df, 3).collect() == []
    assert top_k_by_inner_product(df, df, 3, exclude_self=False).collect() == [
        (1, 1, 1, 4)
    ]


def test_nearest_neighbours_match_brute_force_on_sample_embeddings(spark, sample_dir):
    embeddings = jobs.read_table(spark, sample_dir, "embeddings").collect()
    rows = [
        (row.vec_id, [math.floor(64 * x) for x in row.embedding]) for row in embeddings
    ]
    result_df = jobs.nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert set(map(tuple, result_df.collect())) == brute_force_top_k(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )
