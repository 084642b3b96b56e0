"""Test that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from annals.plans import estimates
from annals.trips_sql import UPSERTS
from tests.support import run_sql


@pytest.fixture(params=["larger_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(query, data_dir):
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def test_changed_trip_counts_are_within_five_percent(spark, data_dir):
    query = f"SELECT changed_at::DATE AS day, list(trip_id) FROM ({UPSERTS}) GROUP BY 1 ORDER BY 1"
    estimated = sorted(estimates.approx_changed_trips(spark, data_dir).collect())
    seen_trip_ids = set()
    for row, (day, trip_ids) in zip(estimated, exact(query, data_dir), strict=True):
        seen_trip_ids.update(trip_ids)
        assert (row.change_date, row.event_count) == (day, len(trip_ids))
        assert row.trips_that_day == pytest.approx(len(set(trip_ids)), rel=0.05, abs=2)
        assert row.trips_to_date == pytest.approx(len(seen_trip_ids), rel=0.05, abs=2)


def test_hot_trips_include_all_heavy_hitters_and_no_rare_keys(spark, data_dir):
    query = """
        SELECT batch_id, after.trip_id, count(*), sum(count(*)) OVER (PARTITION BY batch_id)::BIGINT
        FROM trip_changes WHERE after.trip_id IS NOT NULL GROUP BY 1, 2"""
    actual = {
        row[:2]: row for row in estimates.approx_hot_trips(spark, data_dir).collect()
    }
    for batch_id, trip_id, trip_rows, batch_rows in exact(query, data_dir):
        if row := actual.pop((batch_id, trip_id), None):
            assert row.batch_rows == batch_rows
            assert (
                trip_rows >= 0.0025 * batch_rows >= abs(row.estimated_rows - trip_rows)
            )
        else:
            assert trip_rows < 0.005 * batch_rows
    assert not actual


def test_lifetime_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """
        SELECT date_trunc('week', valid_from)::DATE,
               list_sort(list((epoch_us(valid_to) - epoch_us(valid_from)) / 1e6))
        FROM trip_history WHERE NOT is_current AND valid_to >= valid_from GROUP BY 1"""
    actual = {
        row[:2]: row
        for row in estimates.approx_version_lifetimes(spark, data_dir).collect()
    }
    for week, lifetimes in exact(query, data_dir):
        for percentile in estimates.PERCENTILES:
            *_, version_count, seconds = actual.pop((week, percentile))
            assert version_count == len(lifetimes)
            assert seconds in lifetimes
            assert (
                100 * bisect_left(lifetimes, seconds) / version_count
                <= percentile + 0.5
            )
            assert (
                100 * bisect_right(lifetimes, seconds) / version_count
                >= percentile - 0.5
            )
    assert not actual
