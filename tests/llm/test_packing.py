import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stintwise.llm.packing import best_fit, fill_bins, pack_documents

ITEM_SCHEMA = "doc_id long, tokens long, source string, family int"
KEY_STRATEGY = st.none() | st.integers(0, 4)


@settings(database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), KEY_STRATEGY, KEY_STRATEGY),
        min_size=1,
        max_size=40,
    )
)
def test_best_fit_assigns_items_to_fullest_bin_without_key_conflicts(items):
    bins, expected = [], []
    for item in items:
        candidate_bins = [
            bin_id
            for bin_id, bin_items in enumerate(bins)
            if sum(other[0] for other in bin_items) + item[0] <= 10
            and not any(
                item[key] is not None and item[key] == other[key]
                for other in bin_items
                for key in (1, 2)
            )
        ]
        bin_id = max(
            candidate_bins,
            key=lambda n: sum(other[0] for other in bins[n]),
            default=len(bins),
        )
        if not candidate_bins:
            bins.append([])
        expected.append((bin_id, sum(other[0] for other in bins[bin_id])))
        bins[bin_id].append(item)
    assert list(best_fit(*zip(*items), 10)) == expected


def test_sharded_packing_places_each_token_once_with_skewed_keys(spark):
    rng = random.Random(8)
    rows = [
        (n, rng.randint(1, 160), f"s{n % 40 if n % 3 else 0}", rng.choice([0, n, n]))
        for n in range(3000)
    ]
    df = spark.createDataFrame(rows, ITEM_SCHEMA)
    plan = pack_documents(
        df, "tokens", 100, cluster="family", shard_pieces=1000
    ).collect()
    assert sorted((row.doc_id, row.start, row.size) for row in plan) == [
        (n, start, min(size - start, 100))
        for n, size, *_ in rows
        for start in range(0, size, 100)
    ]
    bins = defaultdict(list)
    for row in sorted(plan, key=lambda row: row.bin_offset):
        assert (
            row.bin_offset
            == sum(other.size for other in bins[row.bin_id])
            <= 100 - row.size
        )
        assert not any(
            row.source == other.source or row.cluster == other.cluster
            for other in bins[row.bin_id]
        )
        bins[row.bin_id].append(row)
    assert sum(row.size for row in plan) / (100 * len(bins)) > 0.97
    repartitioned_plan_df = pack_documents(
        df.repartition(3), "tokens", 100, cluster="family", shard_pieces=1000
    )
    assert sorted(repartitioned_plan_df.collect()) == sorted(plan)


def test_packing_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a", 1),
        (2, 0, "a", 1),
        (3, 4, None, None),
        (3, 4, None, None),
        (None, 5, None, None),
    ]
    df = spark.createDataFrame([*rows, (6, 100_000, "a", 1)], ITEM_SCHEMA).selectExpr(
        "*", "1 AS bin_id", "2 AS size"
    )
    plan_df = pack_documents(df, "tokens", 10, cluster="family", shard_pieces=20_000)
    short_docs = (
        plan_df.filter("doc_id IS DISTINCT FROM 6")
        .select("doc_id", "size", "bin_offset")
        .collect()
    )
    assert sorted(map(tuple, short_docs), key=str) == [
        (1, 0, None),
        (2, 0, None),
        (3, 4, 5),
        (None, 5, 0),
    ]
    assert plan_df.filter("doc_id = 6").select("bin_id").distinct().count() == 10_000
    assert pack_documents(df.limit(0), "tokens", 10).collect() == []


def test_fill_bins_concatenates_tokens_of_assigned_chunks(spark):
    df = spark.createDataFrame(
        [(1, [1, 2, 3, 4, 5]), (2, [6, 7, 8])], "doc_id long, ids array<int>"
    )
    sequences_df = fill_bins(
        pack_documents(df, F.size("ids"), 4, source=None), df, "ids"
    ).drop("bin_id")
    assert sorted(map(tuple, sequences_df.collect())) == [
        ([1], [0], [1, 2, 3, 4]),
        ([2, 1], [0, 3], [6, 7, 8, 5]),
    ]
