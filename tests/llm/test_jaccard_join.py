import random

import pytest

from stintwise.llm import jobs
from stintwise.llm.components import connected_components
from stintwise.llm.jaccard_join import TILE_ROWS, jaccard_components, jaccard_links
from stintwise.llm.workspace import workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_similar_pairs,
    make_documents_df,
    apply_random_edits,
    generate_text,
    build_shingle_sets,
    find_connected_components,
)
from tests.support import settings


@pytest.fixture(scope="module")
def rows():
    """Return duplicates, near-duplicates above and below the threshold, a similarity chain, and random texts with high shingle overlap."""
    rng = random.Random(2)
    original = generate_text("original", 70)
    chain_words = generate_text("road", 200).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text("copied", 30)] * 100,
        *(apply_random_edits(original, seed, 1 + seed % 3) for seed in range(120)),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 30, 5)),
        *(" ".join(rng.choices("abc", k=rng.randint(1, 45))) for _ in range(150)),
        *(
            "ONE",
            "É",
            "é",
            generate_text("long", 40_000),
            apply_random_edits(generate_text("long", 40_000), 1, 300),
        ),
    ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


def expected_components(rows, shingle_size, threshold):
    shingles = build_shingle_sets(rows, shingle_size)
    return {
        (doc_id, len(shingles[doc_id]), root)
        for doc_id, root in find_connected_components(
            shingles, find_similar_pairs(shingles, threshold)
        ).items()
    }


def test_components_match_brute_force(spark, rows):
    with settings(spark, {TILE_ROWS: "16"}):
        actual = jaccard_components(make_documents_df(spark, rows), 3, 0.8).collect()
    assert len(actual) == len(rows) and set(map(tuple, actual)) == expected_components(
        rows, 3, 0.8
    )


def test_links_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    edges, membership = jaccard_links(make_documents_df(spark, rows), 3, 0.8)
    shingles = build_shingle_sets(rows, 3)
    representatives = {
        row.doc_id: row.representative_id for row in membership.collect()
    }
    assert all(
        shingles[doc_id] == shingles[representative_id]
        for doc_id, representative_id in representatives.items()
    )
    expected = {
        tuple(sorted((representatives[a], representatives[b])))
        for a, b in find_similar_pairs(shingles, 0.8)
        if shingles[a] != shingles[b]
    }
    assert {(a, b): similarity for a, b, similarity in edges.collect()} == {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in expected
    }


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    letters = "abcdefghijklmnopqrst"
    at_threshold = " ".join(letters[:17])
    below_threshold = " ".join(letters[4:])
    rows = [
        (1, " ".join(letters)),
        (2, at_threshold),
        (2, at_threshold),
        (3, below_threshold),
        (None, at_threshold),
        (5, "x y"),
        (5, "z"),
        (4, "Z"),
    ]
    df = make_documents_df(spark, rows).selectExpr(
        "*", "0 AS size", "0 AS block", "0 AS component_id"
    )
    assert sorted(map(tuple, jaccard_components(df, 1, 0.85).collect()), key=str) == [
        *[
            (1, 20, 1),
            (2, 17, 1),
            (3, 16, 3),
            (4, 1, 4),
            (5, 1, 4),
            (5, 2, 4),
            (None, 17, None),
        ]
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 400)), (7, 7)]
    with workspace(spark) as ws:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), ws
            ).collect()
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_document_groups_match_brute_force_on_sample_corpus(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = jobs.similar_document_groups(spark, sample_dir).collect()
    assert set(map(tuple, actual)) == expected_components(rows, 4, 0.85)
