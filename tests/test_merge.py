"""Tests for how the SCD Type 2 merge handles each kind of change event."""

import math

import pytest

from annals.operators.events import to_changes
from annals.operators.history_table import HistoryTable
from annals.operators.merge import merge_history
from annals.operators.replay import replay
from annals.operators.spec import HistorySpec
from annals.plans.bronze import REJECTED_EVENTS
from annals.plans.gold import (
    HISTORY,
    first_load,
    merge_events,
    merge_into_external_history,
)
from annals.plans.gold_sql import MERGED_HISTORY
from annals.plans.runs import merge_pending
from annals.sources.batches import BatchFeed
from annals.sources.tables import SchemaError
from annals.sources.warehouse import Warehouse
from annals.trips import (
    TRIP_SPEC,
    TRIP_SPEC_WITH_DELETES,
    read_changes,
    read_change_feed,
    read_history,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    event,
    collect_fare_history,
    make_feed_df,
    make_history_df,
    collect_sorted,
    trip,
    version,
)

# One trip per scenario: input events as (batch, time, fare), expected versions as (start, fare).
MERGE_SCENARIOS = {
    "untouched": ([(1, 10, 1.0)], [(10, 1.0)]),
    "within_a_second": ([(1, 10, 1.0), (2, 11, 2.0)], [(10, 1.0), (11, 2.0)]),
    "unchanged": ([(1, 10, 1.0), (2, 20, 1.0)], [(10, 1.0)]),
    "equal_as_floats": (
        [(1, 10, 2.0**24), (2, 20, 2.0**24 + 1)],
        [(10, 2**24), (20, 2**24 + 1)],
    ),
    "negative_zero": ([(1, 10, 0.0), (2, 20, -0.0)], [(10, 0.0)]),
    "null_stays_null": ([(1, 10, None), (2, 20, None)], [(10, None)]),
    "to_null_and_back": (
        [(1, 10, 1.0), (2, 20, None), (3, 30, 1.0)],
        [(10, 1.0), (20, None), (30, 1.0)],
    ),
    "newest_of_a_batch": ([(1, 10, 1.0), (1, 30, 3.0), (1, 20, 2.0)], [(30, 3.0)]),
    "tie_in_a_batch": ([(1, 10, 2.0), (1, 10, 1.0)], [(10, 1.0)]),
    "tie_across_batches": ([(1, 10, 1.0), (2, 10, 2.0)], [(10, 1.0), (10, 2.0)]),
    "late": ([(1, 20, 1.0), (2, 10, 2.0)], [(20, 1.0)]),
    "late_behind_an_idle_event": (
        [(1, 10, 1.0), (2, 30, 1.0), (3, 20, 2.0)],
        [(10, 1.0)],
    ),
}

OTHER_EVENTS = [
    event(1, 10, trip("carried", trip_distance=math.nan, tpep_pickup_datetime=at(1))),
    event(2, 20, trip("carried", trip_distance=math.nan, tpep_pickup_datetime=at(2))),
    *(
        event(1, 10, trip(f"op {op}"), op=op)
        for op in ("c", "u", "d", "r", "U", " u", None)
    ),
]


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory):
    events = [
        event(batch_id, event_time, trip(name, fare))
        for name, (scenario_events, _) in MERGE_SCENARIOS.items()
        for batch_id, event_time, fare in scenario_events
    ]
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stories")))
    feed = BatchFeed(make_feed_df(spark, *events, *OTHER_EVENTS))
    merge_pending(warehouse, feed)
    return warehouse, feed, HISTORY.read(warehouse.latest())


@pytest.mark.parametrize("name", MERGE_SCENARIOS)
def test_merge_produces_expected_versions(merged, name):
    *_, history_df = merged
    starts, fares = zip(*MERGE_SCENARIOS[name][1])
    expected = [
        (name, s, e, f, e is None)
        for s, e, f in zip(starts, [*starts[1:], None], fares)
    ]
    assert (
        collect_fare_history(history_df.where(history_df.trip_id == name)) == expected
    )


def test_untracked_column_change_creates_no_version(merged):
    *_, history_df = merged
    trip_df = history_df.where("trip_id = 'carried'")
    assert collect_sorted(trip_df, "valid_from", "tpep_pickup_datetime") == [(10, 1)]


def test_only_creates_and_updates_are_merged(merged):
    *_, history_df = merged
    assert collect_sorted(history_df.where("trip_id LIKE 'op %'"), "trip_id") == [
        ("op c",),
        ("op u",),
    ]


def test_merge_is_idempotent(merged):
    warehouse, feed, history_df = merged
    draft = warehouse.draft()
    merge_events(draft, feed.rows)
    assert_same_rows(HISTORY.read(draft), history_df)


def test_first_load_resets_history_and_quarantines_invalid_events(spark, merged):
    warehouse, *_ = merged
    draft = warehouse.draft()
    events = [
        event(1, 5, trip("a")),
        event(1, 5, trip(None)),
        event(1, None, trip("b")),
    ]
    first_load(draft, make_feed_df(spark, *events, event(1, 5, None)))
    assert collect_fare_history(HISTORY.read(draft)) == [("a", 5, None, 10.0, True)]
    rejected = collect_sorted(draft.read(REJECTED_EVENTS), "change_id", "reason")
    assert rejected == [(2, "no_key"), (3, "no_time"), (4, "no_key")]


def test_trips_with_multiple_current_rows_are_reported_and_their_events_held(
    spark, warehouse
):
    history_df = make_history_df(
        spark,
        *[version("twice", 1.0, 10), version(None, 1.0, 10)] * 2,
        version("sound", 1.0, 10),
        version("closed", 1.0, 10, 15),
    )
    events = [
        event(1, 20, trip(trip_id, 2.0)) for trip_id in ("twice", "sound", "closed")
    ]
    draft = warehouse.draft()
    merge_into_external_history(draft, history_df, make_feed_df(spark, *events))
    merge_events(draft, make_feed_df(spark, event(2, 30, trip("twice", 3.0))))

    assert collect_fare_history(HISTORY.read(draft)) == [
        ("closed", 10, 15, 1.0, False),
        ("closed", 20, None, 2.0, True),
        ("sound", 10, 20, 1.0, False),
        ("sound", 20, None, 2.0, True),
        *[("twice", 10, None, 1.0, True)] * 2,
        *[(None, 10, None, 1.0, True)] * 2,
    ]
    assert collect_sorted(draft.read(HISTORY.conflicts), "trip_id", "current_rows") == [
        ("twice", 2)
    ]
    assert collect_sorted(draft.read(HISTORY.held), "valid_from", "fare_amount") == [
        (20, 2.0),
        (30, 3.0),
    ]


def test_dataframe_merge_matches_sql_and_is_idempotent(spark, warehouse, odd_dir):
    changes_df = read_changes(spark, odd_dir)
    merged_df = warehouse.save(
        "once", merge_history(read_history(spark, odd_dir), changes_df, TRIP_SPEC)
    )
    assert_matches_sql(merged_df, MERGED_HISTORY, odd_dir)
    assert_same_rows(merge_history(merged_df, changes_df, TRIP_SPEC), merged_df)


def test_history_table_supports_custom_schema(spark, warehouse):
    spec = HistorySpec(
        key=["shop", "sku"], time="day", tracked=["price", "tags"], carried=["note"]
    )
    prices = HistoryTable("prices", spec)
    draft = warehouse.draft()
    schema = "shop int, sku string, day int, price int, tags array<string>, note string"
    for batch in (
        [(1, "x", 1, 5, ["new"], "first"), (2, "x", 1, 5, None, "first")],
        [(1, "x", 2, 5, [], "second"), (2, "x", 2, 5, None, "second")],
    ):
        prices.merge(draft, spark.createDataFrame(batch, schema))
    assert collect_sorted(
        prices.read(draft), "shop", "valid_from", "valid_to", "note"
    ) == [
        (1, 1, 2, "first"),
        (1, 2, None, "second"),
        (2, 1, None, "first"),
    ]


def test_adding_tracked_column_does_not_rewrite_closed_versions(spark, warehouse):
    changes_df = spark.createDataFrame(
        [("x", day, min(day, 2), day // 3) for day in range(1, 5)],
        ["sku", "day", "price", "tax"],
    )
    original_table = HistoryTable(
        "prices", HistorySpec(key=["sku"], time="day", tracked=["price"])
    )
    evolved_table = HistoryTable("prices", original_table.spec.tracking("tax"))
    draft = warehouse.draft()
    for day in (1, 2):
        original_table.merge(draft, changes_df.where(f"day = {day}"))
    (original_folder,) = draft.tables[original_table.settled].folders
    evolved_table.add_columns(draft, changes_df)
    with pytest.raises(SchemaError, match="tax"):
        original_table.merge(draft, changes_df)
    for day in (3, 4):
        evolved_table.merge(draft, changes_df.where(f"day = {day}"))

    assert original_folder in draft.tables[evolved_table.settled].folders
    versions = collect_sorted(
        evolved_table.read(draft), "valid_from", "valid_to", "price", "tax"
    )
    assert versions == [(1, 2, 1, None), (2, 3, 2, None), (3, None, 2, 1)]


def test_incremental_merge_with_deletes_matches_replay(spark, warehouse, odd_dir):
    table = HistoryTable("history", TRIP_SPEC_WITH_DELETES.carrying("batch_id"))
    feed = BatchFeed(read_change_feed(spark, odd_dir))
    merge_pending(warehouse, feed, table)
    replayed_df = replay(to_changes(feed.rows, table.spec), table.spec, "batch_id")
    assert_same_rows(table.read(warehouse.latest()), replayed_df)


@pytest.mark.parametrize(
    ("roles", "error"),
    [
        ({"key": "id", "tracked": ["price"]}, TypeError),
        ({"key": ["id"], "tracked": []}, ValueError),
        ({"key": ["id"], "tracked": ["price"], "carried": ["price"]}, ValueError),
        ({"key": ["id"], "tracked": ["valid_to"]}, ValueError),
        ({"key": ["id"], "tracked": ["opens"]}, ValueError),
    ],
)
def test_spec_rejects_invalid_column_roles(roles, error):
    with pytest.raises(error):
        HistorySpec(time="at", **roles)
