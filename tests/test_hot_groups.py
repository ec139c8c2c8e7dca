"""Data skew tests: operators must stay exact and keep partitions small when one key has a third of the rows."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit, percentile, spark_partition_id

from stintwise.operators import quantiles
from stintwise.operators.groups import compute_group_mode, newest, get_top_n_per_group
from stintwise.operators.lookup import LookupTable, attach, in_races_of
from stintwise.operators.quantiles import Quantile, compute_exact_quantiles
from stintwise.operators.running import highest, lowest, total, with_running
from stintwise.runtime import BROADCAST_BYTES_CONF, GROUP_ROWS_CONF
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    create_df,
    get_physical_plan,
    settings,
)

MANY_PARTITIONS_CONF = LARGE_INPUT_CONF | {
    GROUP_ROWS_CONF: "100",
    "spark.sql.shuffle.partitions": "24",
}


def skewed_rows(spark):
    """Return a DataFrame of 30,000 rows, a third of which have key 0."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 0, id % 1000 + 1) AS key"
    )


def get_max_partition_size(df, *computed_columns: str) -> int:
    rows = df.select(spark_partition_id(), *computed_columns).collect()
    return max(Counter(row[0] for row in rows).values())


def test_exact_quantiles_match_numpy(spark, any_size):
    rng = random.Random(1)
    rows = [
        (
            "hot",
            rng.choice([None, 5.0, rng.random()]),
            rng.gauss(0, 1e6),
            rng.randint(1, 3),
        )
        for _ in range(300)
    ]
    rows += [(None, float(n), None, 1) for n in range(21)]
    rows += (
        [("equal", 0.1, -0.0, 2)] * 12
        + [("empty", None, None, 1)] * 12
        + [("one", 7.0, None, 1)]
    )
    specs = {
        "least": Quantile("a", 0),
        "cutoff": Quantile("a", 0.95),
        "most": Quantile("a", 1),
    }
    specs["middle"] = Quantile("b", 0.5)

    def numpy_quantile(key, quantile):
        values = [
            row["?ab".index(quantile.column)]
            for row in rows
            if row[0] == key
            for _ in range(row[3])
        ]
        non_null = [value for value in values if value is not None]
        return float(np.quantile(non_null, quantile.fraction)) if non_null else None

    df = create_df(spark, rows, "key string, a double, b double, times bigint")
    result_df = compute_exact_quantiles(df, ["key"], specs, "times")
    expected = [
        (key, *(numpy_quantile(key, q) for q in specs.values()))
        for key in {row[0] for row in rows}
    ]
    assert_same_rows(result_df.collect(), expected)


def test_quantile_interpolation_between_equal_values_is_exact(spark, any_size):
    df = create_df(
        spark,
        [(size, 90.1) for size in range(1, 30) for _ in range(size)],
        "key int, x double",
    )
    assert {
        row.q
        for row in compute_exact_quantiles(
            df, ["key"], {"q": Quantile("x", 0.95)}
        ).collect()
    } == {90.1}


def test_exact_quantiles_rank_only_nearby_values_in_skewed_group(spark, monkeypatch):
    extremes_expr = (
        "double(array('NaN', 'inf', '-inf', '-0.0', '0', '1e308', '-5e-324', NULL)[id])"
    )
    df = spark.range(20_000).selectExpr(
        "1 AS key", f"IF(id < 8, {extremes_expr}, 90 * randn(1)) AS x"
    )
    specs = {f"p{percent}": Quantile("x", percent / 100) for percent in (0, 5, 50, 95)}
    row_counts = []

    def with_running_spy(input_df, *args, **kwargs):
        row_counts.append(input_df.count())
        return with_running(input_df, *args, **kwargs)

    monkeypatch.setattr(quantiles, "with_running", with_running_spy)
    with settings(spark, {GROUP_ROWS_CONF: "100"}):
        actual = compute_exact_quantiles(df, ["key"], specs).collect()
    assert_same_rows(
        actual,
        df.groupBy("key")
        .agg(*(percentile(*spec) for spec in specs.values()))
        .collect(),
    )
    assert 0 < sum(row_counts) < 200


def test_running_aggregates_match_sequential_scan(spark, any_size):
    rng = random.Random(2)
    keys = [rng.choice(["hot", "hot", None, f"k{n % 40}"]) for n in range(400)]
    rows = [
        (key, step, rng.choice([None, rng.random()])) for step, key in enumerate(keys)
    ]
    groups, expected = defaultdict(list), []
    for row in reversed(rows):
        groups[row[0]].append(row)
    for group in groups.values():
        for position, (row, running_sum) in enumerate(
            zip(group, accumulate(row[1] for row in group)), 1
        ):
            frame_values = [
                frame_row[2]
                for frame_row in group[:position]
                if frame_row[2] is not None
            ]
            expected.append(
                (
                    *row,
                    running_sum,
                    min(frame_values, default=None),
                    max(frame_values, default=None),
                )
            )

    df = create_df(spark, rows, "key string, step bigint, x double")
    result_df = with_running(
        df,
        ["key"],
        [desc("step")],
        steps=total("step"),
        low=lowest("x"),
        high=highest("x"),
    )
    assert_same_rows(result_df.collect(), expected)


def test_ranking_spreads_skewed_group_across_partitions(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        ranked_df = with_running(
            skewed_rows(spark), ["key"], ["doc_id"], place=total(lit(1))
        )
        assert get_max_partition_size(ranked_df, "place") < 5_000


def test_lookup_join_is_null_safe_and_does_not_drop_or_duplicate_rows(spark, any_size):
    keys = (
        [(1.0, "a")] * 50
        + [(None, "a")] * 30
        + [(-0.0, "a")] * 20
        + [(2.0, None), (2.0, "b")]
        + [(3.0, "c")] * 20
    )
    rows = [(doc_id, *key) for doc_id, key in enumerate(keys)]
    names = {
        (1.0, "a"): "hot",
        (None, "a"): "null",
        (0.0, "a"): "zero",
        (2.0, None): "cold",
        (9.0, "z"): "unused",
    }
    df = create_df(spark, rows, "doc_id bigint, x double, y string")
    lookup_df = create_df(
        spark,
        [(*key, name) for key, name in names.items()],
        "x double, y string, name string",
    )
    lookup = LookupTable(lookup_df, ["x", "y"])

    assert_same_rows(
        lookup.attach(df).collect(), [(*row, names.get(row[1:])) for row in rows]
    )
    assert_same_rows(
        lookup.attach(df, "semi").collect(), [row for row in rows if row[1:] in names]
    )
    assert_same_rows(
        lookup.attach(df, "anti").collect(),
        [row for row in rows if row[1:] not in names],
    )


def test_join_spreads_skewed_key_across_partitions(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        df = skewed_rows(spark)
        assert (
            get_max_partition_size(
                attach(df, df.groupBy("key").count(), ["key"]), "count"
            )
            < 2_500
        )


def test_broadcast_depends_on_measured_bytes_not_row_count(spark):
    conf = {BROADCAST_BYTES_CONF: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, conf):
        small_df, large_df = (
            spark.range(10).selectExpr("id AS key", f"repeat('x', {n}) AS text")
            for n in (10, 10_000)
        )
        assert "SortMergeJoin" not in get_physical_plan(
            attach(skewed_rows(spark), small_df, ["key"])
        )
        assert "SortMergeJoin" in get_physical_plan(
            attach(skewed_rows(spark), large_df, ["key"])
        )


@pytest.mark.parametrize("races", [0, 3, 1_500])
def test_in_races_of_filters_to_batch_races_for_any_race_count(spark, races):
    df = spark.range(4_000).selectExpr("id % 2000 AS race_id")
    batch_df = spark.range(races).toDF("race_id")
    assert sorted(row.race_id for row in in_races_of(batch_df, df).collect()) == sorted(
        [*range(races)] * 2
    )


def test_group_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (1, "a"),
        (1, "A"),
        *[(1, None)] * 5,
        (2, None),
        (3, "𝔄"),
        (3, "￿"),
    ]
    assert dict(
        compute_group_mode(
            create_df(spark, rows, "key int, x string"), ["key"], "x"
        ).collect()
    ) == {1: "a", 3: "￿"}


def test_newest_returns_latest_record_and_preserves_nulls(spark):
    df = create_df(
        spark,
        [(1, 1, "old", 1.0), (1, 2, None, 2.0)],
        "key int, version int, text string, x double",
    )
    assert [tuple(row) for row in newest(df, ["key"], "version").collect()] == [
        (1, 2, None, 2.0)
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        get_top_n_per_group(skewed_rows(spark), ["key"], ["doc_id"], 3)
    )
    assert "row_number(), 3, Partial" in plan
