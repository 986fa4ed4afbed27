"""Test that sketch-based approximations stay within their stated error bounds."""

import datetime as dt
from bisect import bisect_left, bisect_right
from random import Random

import pytest

from tests.support.rows import at, append_rows, pool, table
from tidemark.plans.market import queries, sketches


@pytest.fixture(scope="module")
def snapshots():
    """Generate more subnets than the sketches can count exactly, with a third of prices tied."""
    rng = Random(8)
    return [
        pool(
            rng.randrange(day * 500, day * 500 + 30_000),
            at(day),
            rng.choice(
                [0.01, 0.01, None, -1.0, rng.random(), rng.lognormvariate(0, 3)]
            ),
        )
        for day in (0, 1, 6, 7, 29, 30, 70)
        for _ in range(1 if day == 70 else 9000)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, snapshots):
    folder = tmp_path_factory.mktemp("sketches")
    append_rows(folder, "pool_snapshots", snapshots[::2])
    append_rows(folder, "pool_snapshots", snapshots[1::2])
    return str(folder)


def snapshots_in_window(snapshots, end_date, window_days):
    start_date = end_date - dt.timedelta(days=window_days - 1)
    return [
        row for row in snapshots if start_date <= row["snapshot_at"].date() <= end_date
    ]


def sorted_prices(snapshots):
    return sorted(
        row["alpha_price_tao"]
        for row in snapshots
        if row["alpha_price_tao"] is not None
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir, snapshots):
    daily_stats = queries.approx_daily_price_quantiles(spark, data_dir).collect()
    assert sum(stats.prices for stats in daily_stats) == len(sorted_prices(snapshots))
    for stats in daily_stats:
        prices = sorted_prices(snapshots_in_window(snapshots, stats.as_of_date, 1))
        assert (stats.prices, stats.min_price, stats.max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for column, quantile in sketches.DAILY_QUANTILES.items():
            assert (
                bisect_left(prices, stats[column])
                <= (quantile + 0.01) * len(prices) + 1
            )
            assert (
                bisect_right(prices, stats[column])
                >= (quantile - 0.01) * len(prices) - 1
            )


def test_active_subnet_counts_are_within_five_percent(
    spark, data_dir, snapshots, tmp_path
):
    for batch in (snapshots[::2], snapshots[1::2], snapshots[1::2]):
        stored_sketches = sketches.update_activity_sketches(
            table(spark, "pool_snapshots", batch), str(tmp_path)
        )

    for result_df in (
        queries.approx_active_subnets(spark, data_dir),
        sketches.active_subnets(stored_sketches),
    ):
        daily_stats = result_df.collect()
        assert len(daily_stats) == 7
        for stats in daily_stats:
            assert stats.snapshots == len(
                snapshots_in_window(snapshots, stats.as_of_date, 1)
            )
            for window_days in sketches.ACTIVE_WINDOW_DAYS:
                subnets = {
                    row["netuid"]
                    for row in snapshots_in_window(
                        snapshots, stats.as_of_date, window_days
                    )
                }
                assert stats[f"subnets_{window_days}d"] == pytest.approx(
                    len(subnets), rel=0.05
                )


def test_percentiles_are_within_one_percent_and_monotonic(spark, data_dir, snapshots):
    latest_by_netuid = {row["netuid"]: row for row in snapshots}
    prices = sorted_prices(latest_by_netuid.values())
    actual = queries.approx_dereg_percentile(spark, data_dir).collect()

    assert len(actual) == len(latest_by_netuid)
    for netuid, price, percentile in actual:
        assert price == latest_by_netuid[netuid]["alpha_price_tao"]
        if price is None:
            assert percentile is None
        else:
            assert abs(percentile - bisect_left(prices, price) / len(prices)) <= 0.01
    cdf_points = sorted(
        {(price, percentile) for _, price, percentile in actual if price is not None}
    )
    assert len(cdf_points) == len(set(prices))
    assert cdf_points == sorted(cdf_points, key=lambda point: point[1])
