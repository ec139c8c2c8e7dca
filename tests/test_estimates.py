"""Check approximate jobs against exact results to verify their error bounds."""

import numpy as np
import pytest

from stintwise.operators.distributions import density
from stintwise.plans.cleaning import approx_fast_lap_cutoff, approx_impute_median
from stintwise.plans.common_sql import STORED_LAPS
from stintwise.plans.exploration import approx_describe_numeric, lap_time_density
from stintwise.plans.store import approx_distinct_laps
from stintwise.schema import NUMERIC_COLUMNS
from tests.support import create_df, run_sql


def assert_near_quantile(estimate: float, values: np.ndarray, fraction: float) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (fraction + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (fraction - 0.001) * len(values) - 1


def assert_near_true_density(curve, times: np.ndarray) -> None:
    curve = curve.toPandas().sort_values("point")
    grid = np.linspace(times.min(), times.max(), 200)
    bandwidth = times.std(ddof=1) * len(times) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - times) / bandwidth) ** 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    assert list(curve.point) == list(range(200))
    np.testing.assert_allclose(curve.lap_time, grid, atol=1e-9)
    np.testing.assert_allclose(curve.bandwidth, bandwidth)
    np.testing.assert_allclose(
        curve.density,
        kernels.mean(axis=1),
        rtol=0,
        atol=0.003 * kernels.mean(axis=1).max(),
    )


def test_approx_describe_numeric_is_within_error_bounds(spark, data_dir):
    laps = run_sql(STORED_LAPS, data_dir).df()
    summary = approx_describe_numeric(spark, data_dir).collect()
    assert sorted(row.column_name for row in summary) == sorted(NUMERIC_COLUMNS)
    for row in summary:
        values = laps[row.column_name].dropna().to_numpy()
        expected = (len(values), values.mean(), values.min(), values.max())
        assert (
            row.value_count,
            row.mean_value,
            row.min_value,
            row.max_value,
        ) == pytest.approx(expected)
        for estimate, fraction in [(row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)]:
            assert_near_quantile(estimate, values, fraction)


def test_approx_fast_lap_cutoff_is_within_error_bounds(spark, data_dir):
    times_by_race = dict(
        list(
            run_sql(STORED_LAPS, data_dir)
            .df()
            .dropna(subset="lap_time")
            .groupby("race_id")
            .lap_time
        )
    )
    cutoffs = approx_fast_lap_cutoff(spark, data_dir).collect()
    assert sorted(row.race_id for row in cutoffs) == sorted(times_by_race)
    for row in cutoffs:
        times = times_by_race[row.race_id].to_numpy()
        fast_times = times[times < row.cutoff]
        assert_near_quantile(row.cutoff, times, 0.95)
        assert (row.timed_laps, row.kept_laps) == (len(times), len(fast_times))
        assert row.kept_avg_lap_time == (
            pytest.approx(fast_times.mean()) if len(fast_times) else None
        )


def test_approx_impute_median_is_within_error_bounds(spark, data_dir):
    imputed = (
        approx_impute_median(spark, data_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    columns = list(imputed.columns.drop(["race_id", "filled"]))
    laps = run_sql(STORED_LAPS, data_dir).df().set_index("doc_id").sort_index()
    assert list(imputed.filled) == list(
        (laps[columns].isna() & imputed[columns].notna()).sum(axis=1)
    )
    for _, race in laps.groupby("race_id"):
        for column in columns:
            non_null = race[column].dropna()
            fill_values = imputed.loc[race.index[race[column].isna()], column]
            assert imputed.loc[non_null.index, column].equals(non_null)
            if non_null.empty:
                assert fill_values.isna().all()
            elif not fill_values.empty:
                (fill_value,) = set(fill_values)
                assert_near_quantile(fill_value, non_null.to_numpy(), 0.5)


def test_approx_distinct_laps_is_within_error_bounds(spark, data_dir):
    exact_sql = f"""
        SELECT season, count(*),
               count(DISTINCT (race_id, driver, lap_number)) FILTER (driver IS NOT NULL AND lap_number IS NOT NULL),
               count(DISTINCT (race_id, driver, stint)) FILTER (driver IS NOT NULL AND stint IS NOT NULL),
               count(DISTINCT driver)
        FROM ({STORED_LAPS}) JOIN races USING (race_id) GROUP BY season ORDER BY season"""
    estimates = sorted(approx_distinct_laps(spark, data_dir).collect())
    for estimate, expected in zip(
        estimates, run_sql(exact_sql, data_dir).fetchall(), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_lap_time_density_matches_exact_kde(spark, data_dir):
    times = run_sql(STORED_LAPS, data_dir).df().lap_time.dropna().to_numpy()
    assert_near_true_density(lap_time_density(spark, data_dir), times)


def test_density_is_accurate_when_outliers_leave_most_values_in_one_grid_interval(
    spark,
):
    times = np.append(
        np.random.default_rng(3).normal(90, 0.5, 20_000), [-7_000.0, 9_000.0]
    )
    assert_near_true_density(
        density(
            create_df(spark, [(time,) for time in times], "lap_time double"), "lap_time"
        ),
        times,
    )


@pytest.mark.parametrize("times", [[], [None], [90.1], [90.1, 90.1, None]])
def test_density_is_empty_with_fewer_than_two_distinct_values(spark, times):
    assert (
        density(
            create_df(spark, [(time,) for time in times], "lap_time double"), "lap_time"
        ).collect()
        == []
    )
