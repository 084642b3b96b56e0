import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from annals.operators.quality import CHECKS
from annals.plans import runs
from annals.plans.bronze import BRONZE
from annals.plans.capture import offset_zip
from annals.plans.corrections import (
    REJECTED_RULES,
    Correction,
    join_rule_totals,
    run_corrections,
    run_pending_rules,
)
from annals.plans.fact import load_fact
from annals.plans.gold import HISTORY
from annals.settings import BROADCAST_BYTES
from annals.sources.batches import BatchFeed, BatchOrderError, rollback_last_batch
from annals.sources.tables import create_local_df
from annals.trips import ROW_IMAGE_SCHEMA, SOURCE_SCHEMA, TABLE_SCHEMAS, TRACKED_COLUMNS
from tests.support import (
    EPOCH,
    at,
    configured,
    event,
    collect_fare_history,
    make_feed_df,
    make_history_df,
    collect_sorted,
    trip,
    version,
)


def test_correction_batches_apply_cumulatively(spark, warehouse):
    trips = [
        (at(1), at(2), 2.0, 10.0, 7002, 7003),
        (at(3), at(4), 4.0, 50.0, 10001, 10002),
    ]
    trips += [(at(5), at(6), 1.0, fare, 11201, 11202) for fare in (0.0, None)]
    load_fact(
        warehouse,
        create_local_df(
            spark, [dict(zip(SOURCE_SCHEMA.names, r)) for r in trips], SOURCE_SCHEMA
        ),
    )
    fare = col("fare_amount")
    next_zip = offset_zip(col("pickup_zip"), lit(1))
    batches = {
        # The high-fare trip matches both corrections; only the first is applied.
        1: [
            Correction(fare > 20, {"fare_amount": lit(20)}, ts_ms=100),
            Correction(fare > 0, {"pickup_zip": next_zip}, ts_ms=150),
        ],
        2: [Correction(fare > 0, {"fare_amount": fare + 1.75}, ts_ms=120)],
    }
    for batch_id in (1, 2, 2):
        report = run_corrections(warehouse, batch_id, batches[batch_id], enforce=CHECKS)
        assert (report.counts.history_rows, report.counts.current_rows) == (
            2 * batch_id,
            2,
        )

    assert collect_sorted(
        HISTORY.read(warehouse.latest()), "valid_from", "valid_to", *TRACKED_COLUMNS
    ) == [
        (100, 120, 20.0, 4.0, "10001", "10002"),
        (120, None, 21.75, 4.0, "10001", "10002"),
        (150, 151, 10.0, 2.0, "7003", "7003"),
        (151, None, 11.75, 2.0, "7003", "7003"),
    ]
    with pytest.raises(BatchOrderError):
        run_corrections(warehouse, 1, batches[1])


@pytest.mark.parametrize("number", [2, 1000])
def test_correction_and_feed_batch_ids_do_not_collide(spark, warehouse, number):
    events = [event(1, 10, trip("a", 1.0)), event(1, 10, trip("b", 2.0))]
    events.append(event(2, 30, trip("a", 9.0)))
    feed = BatchFeed(make_feed_df(spark, *events))
    fare = col("fare_amount")
    runs.run_batch(warehouse, feed, 1)
    run_corrections(
        warehouse, number, [Correction(fare > 0, {"fare_amount": fare + 0.25}, 20)]
    )
    assert list(feed.pending(warehouse)) == [2]
    with pytest.raises(BatchOrderError, match="correction batch"):
        runs.run_batch(warehouse, feed, 1)
    for _ in range(2):
        runs.run_batch(warehouse, feed, 2)

    bronze_df = warehouse.latest().read(BRONZE)
    expected = [*[("correction", number)] * 2, ("feed", 1), ("feed", 1), ("feed", 2)]
    assert collect_sorted(bronze_df, "source", "batch_id") == expected
    assert bronze_df.select("change_id").distinct().count() == 5
    assert collect_fare_history(HISTORY.read(warehouse.latest())) == [
        ("a", 10, 20, 1.0, False),
        ("a", 20, 30, 1.25, False),
        ("a", 30, None, 9.0, True),
        ("b", 10, 20, 2.0, False),
        ("b", 20, None, 2.25, True),
    ]


def test_rules_sum_by_zip_and_period_and_can_be_rolled_back(spark, warehouse):
    def make_version(trip_id, zip_code, pickup_ms, valid_from_ms=500, **overrides):
        overrides |= {"pickup_zip": zip_code, "tpep_pickup_datetime": at(pickup_ms)}
        return version(trip_id, 10.0, valid_from_ms, **overrides)

    initial_df = make_history_df(
        spark,
        make_version("at the start", "11371", 100),
        make_version("at the end", "11371", 200),
        make_version("elsewhere", "10001", 150),
        make_version("refunded", "7002", 150),
        make_version("untimed", "11371", None),
        make_version("changed since", None, 150, valid_from_ms=5000),
        make_version("still riding", None, 150, tpep_dropoff_datetime=at(7000)),
    )
    rule_specs = [
        ("11371", 100, 200, "fare_amount", 1.75, 900),
        (None, None, None, "fare_amount", 0.1, 1000),
        ("7002", None, 151, "fare_amount", -0.1, 900),
        ("11371", 100, 200, "fare_amount", 1.75, 900),
        ("11371", 200, 100, "fare_amount", 5.0, 9999),
        (None, None, None, "Fare_Amount", 5.0, 9999),
    ]
    schema = TABLE_SCHEMAS["correction_rules"]
    rules = [
        dict(zip(schema.names, (rule_id, 1, rule_zip, at(start), at(end), *rest)))
        for rule_id, (rule_zip, start, end, *rest) in enumerate(rule_specs)
    ]
    runs.import_history(warehouse, initial_df)
    for _ in range(2):
        run_pending_rules(
            warehouse, create_local_df(spark, rules, schema), enforce=CHECKS
        )

    current_df = HISTORY.read_current(warehouse.latest())
    assert collect_sorted(current_df, "trip_id", "fare_amount", "valid_from") == [
        ("at the end", 10.1, 1000),
        ("at the start", 11.85, 1000),
        ("changed since", 10.1, 5001),
        ("elsewhere", 10.1, 1000),
        ("refunded", 10.0, 500),
        ("still riding", 10.1, 7001),
        ("untimed", 10.1, 1000),
    ]
    rejected = [(3, "repeated"), (4, "empty_period"), (5, "unknown_field")]
    assert (
        collect_sorted(warehouse.latest().read(REJECTED_RULES), "rule_id", "reason")
        == rejected
    )
    assert collect_fare_history(
        HISTORY.read(rollback_last_batch(warehouse))
    ) == collect_fare_history(initial_df)


@pytest.mark.parametrize(
    "conf", [{}, {BROADCAST_BYTES.name: 0}], ids=["few rules", "many rules"]
)
def test_rule_range_join_matches_brute_force_for_any_period_length(spark, conf):
    rng = random.Random(1)
    zips = [None, "7002", "any"]
    micros = {
        sign * 16**exp + offset
        for sign in (1, -1)
        for exp in range(14)
        for offset in (0, -1)
    }
    times = [EPOCH + timedelta(microseconds=epoch_us) for epoch_us in sorted(micros)]
    periods = [sorted(rng.sample(times, 2)) for _ in range(80)]
    periods += [(None, None), (None, times[9]), (times[40], None)]
    rule_specs = [
        (rng.choice(zips), *period, rng.choice([-0.5, 0.5, 2.0])) for period in periods
    ]

    trips, expected = [], []
    for zip_code, pickup in ((code, time) for code in zips for time in [None, *times]):
        trip_id = f"{zip_code} {pickup}"
        trips.append(trip(trip_id, pickup_zip=zip_code, tpep_pickup_datetime=pickup))
        fare_delta = sum(
            amount
            for rule_zip, start, end, amount in rule_specs
            if rule_zip in (None, zip_code)
            and (start is None or (pickup and pickup >= start))
            and (end is None or (pickup and pickup < end))
        )
        expected += [(trip_id, zip_code, fare_delta)] if fare_delta else []

    schema = TABLE_SCHEMAS["correction_rules"]
    rules = [
        dict(zip(schema.names, (rule_id, 1, *scope, "fare_amount", amount, 0)))
        for rule_id, (*scope, amount) in enumerate(rule_specs)
    ]
    with configured(spark, conf):
        matched_df = join_rule_totals(
            create_local_df(spark, trips, ROW_IMAGE_SCHEMA),
            create_local_df(spark, rules, schema),
        )
        changed_df = matched_df.where("added_fare_amount != 0")
        assert collect_sorted(
            changed_df, "trip_id", "pickup_zip", "added_fare_amount"
        ) == sorted(expected)
