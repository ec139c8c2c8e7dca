import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintwise.llm import jobs
from stintwise.llm.automaton import SuffixAutomaton
from stintwise.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    remove_repeated_spans,
    split_words,
)


@settings(database=None)
@given(st.lists(st.text("abc", max_size=20), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_returns_longest_match_lengths(passages, text):
    expected = [
        max(
            [
                0,
                *(
                    n
                    for n in range(end + 1)
                    if any(text[end - n : end] in passage for passage in passages)
                ),
            ]
        )
        for end in range(1, len(text) + 1)
    ]
    assert list(SuffixAutomaton.of(passages).matching_statistics(text)) == expected


@pytest.mark.parametrize("broadcast_shards", [0, 2])
def test_dedup_matches_brute_force_with_and_without_broadcast(spark, broadcast_shards):
    rng = random.Random(1)
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text("copied", 40)] * 150,
        *(
            f"{generate_text(n, 12)}\n{passage}\t{generate_text(-n, 12)}"
            for n in range(1, 60)
        ),
        *(" ".join(rng.choices("ab", k=80)) for _ in range(40)),
        *(long_text, apply_random_edits(long_text, 1, 500), "echo " * 3000),
        *("s t u v w x y", "s t u v w x y z", "r s t u v w x y z"),
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows),
        8,
        shard_words=300,
        broadcast_shards=broadcast_shards,
    )
    actual = deduped_df.collect()
    assert {
        row.doc_id: (row.n_words, split_words(row.text)) for row in actual
    } == remove_repeated_spans(rows, 8)
    assert all(
        row.n_removed == row.n_words - len(split_words(row.text)) for row in actual
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a b c", "x"),
        (1, "a b c", "y"),
        (2, " p\n\nq a  b c\tr ", None),
        (2, "other words entirely", "z"),
        (3, "a b c\nrest", "z"),
        (None, "a b c", "z"),
        (4, None, "z"),
    ]
    df = spark.createDataFrame(rows, "doc_id int, text string, spans string")
    df = df.selectExpr(
        "*", "7 AS n_words", "8 AS checksum", "9 AS `odd.name`", "1 AS row", "2 AS kept"
    )
    deduped_df = remove_repeated_passages(df, 3)
    assert deduped_df.columns == [*df.columns, "n_removed"]
    assert sorted(
        map(
            tuple,
            deduped_df.select(
                "doc_id", "text", "spans", "n_words", "n_removed"
            ).collect(),
        ),
        key=str,
    ) == [
        (1, "a b c", "x", 3, 0),
        (1, "a b c", "y", 3, 0),
        (2, " p\n\nq\tr ", None, 6, 3),
        (2, "other words entirely", "z", 3, 0),
        (3, "rest", "z", 4, 3),
        (4, None, "z", 0, 0),
        (None, "a b c", "z", 3, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_removal_report_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, (n_words, remaining_words) in remove_repeated_spans(
            rows, 20
        ).items()
    }
    assert (
        set(map(tuple, jobs.passage_removal_report(spark, sample_dir).collect()))
        == expected
    )
