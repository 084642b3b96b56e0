"""Evaluate the trained models on held-out trips and injected anomalies."""

import math
import random

import pytest

from annals.plans.anomalies import rank_anomalous_updates
from annals.plans.fare_models import predict_fare_correction_risk
from annals.plans.fare_models_sql import LABELED_CREATED_TRIPS
from tests.support import (
    assert_matches_sql,
    event,
    assign_change_ids,
    run_sql,
    trip,
    write_tables,
)


def area_under_curve(trips):
    num_positives = trips.corrected.sum()
    rank_sum = trips.risk.rank()[trips.corrected].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(trips) - num_positives)
    )


def test_risk_ranks_held_out_trips_and_is_calibrated(spark, larger_dir):
    held_out = (
        predict_fare_correction_risk(spark, larger_dir)
        .where("held_out")
        .toArrow()
        .to_pandas()
    )
    assert len(held_out) > 1000
    assert area_under_curve(held_out) >= 0.65
    assert held_out.risk.mean() == pytest.approx(held_out.corrected.mean(), abs=0.05)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.usefixtures("as_if_large")
def test_every_created_trip_is_labeled_and_scored(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored_df = predict_fare_correction_risk(spark, data_dir)
    assert_matches_sql(scored_df.drop("risk"), LABELED_CREATED_TRIPS, data_dir)
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


def test_held_out_trips_do_not_leak_into_training(spark, tmp_path):
    """Only high fares are corrected in the training set, and only low fares in the larger holdout."""
    events = []
    for index in range(200):
        is_held_out = index >= 40
        is_high_fare = index % 2 == 0
        key = f"{index}-{'0' if is_held_out else 'f'}"
        events.append(event(1, 1, trip(key, 90.0 if is_high_fare else 5.0), op="c"))
        if is_high_fare != is_held_out:
            events.append(event(1, 2, trip(key, 20.0)))
    scored_df = predict_fare_correction_risk(
        spark, write_tables(tmp_path, trip_changes=assign_change_ids(events))
    )
    for row in scored_df.collect():
        assert (row.risk > 0.5) == (row.corrected != row.held_out)


def test_injected_anomalies_are_ranked_first(spark, tmp_path):
    rng = random.Random(2)

    def make_correction(**overrides):
        before = trip(
            str(rng.random()), rng.uniform(8, 30), trip_distance=3.0, pickup_zip="4702"
        )
        normal_change = rng.choice(
            [
                {"fare_amount": before["fare_amount"] + rng.uniform(1, 3)},
                {"pickup_zip": "4703"},
            ]
        )
        return event(1, 0, before | (overrides or normal_change), before=before)

    anomalies = [
        make_correction(fare_amount=25_000.0),
        make_correction(fare_amount=-40.0),
        make_correction(fare_amount=math.nan),
        make_correction(pickup_zip="ask at the depot"),
    ]
    normal_events = [make_correction() for _ in range(2000)]
    # Repeat the first anomaly to simulate a stuck meter; its frequency must not make it look normal.
    events = assign_change_ids(anomalies + normal_events + anomalies[:1] * 1000)
    ranked_df = rank_anomalous_updates(
        spark, write_tables(tmp_path, trip_changes=events)
    )
    reasons = {
        row.change_id: row.reason for row in ranked_df.where("rank <= 1004").collect()
    }
    assert sorted(reasons) == [1, 2, 3, 4, *range(2005, 3005)]
    assert reasons[4] == "pickup_zip: code to long text"


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.usefixtures("as_if_large")
def test_every_update_is_ranked_once_by_its_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    updates_sql = """
        SELECT DISTINCT change_id FROM trip_changes
        WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL ORDER BY 1"""
    rows = rank_anomalous_updates(spark, data_dir).collect()
    assert (
        sorted(row.change_id for row in rows)
        == run_sql(updates_sql, data_dir)[0].to_pylist()
    )
    for row in rows:
        assert row.rank == 1 + sum(other.score > row.score for other in rows)
