"""Integration tests for ingesting from all sources and running maintenance in one warehouse."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from annals.operators.events import IMAGES
from annals.plans import erasure, intake, revenue, runs, upkeep
from annals.plans.bronze import BRONZE, REJECTED_EVENTS, REJECTED_MESSAGES
from annals.plans.gold import HISTORY
from annals.plans.ledger import ledger, sizes
from annals.sources.batches import (
    Batch,
    BatchFeed,
    BatchOrderError,
    rollback_last_batch,
)
from annals.sources.tables import create_local_df
from annals.sources.warehouse import Draft, NotPublishedError, Warehouse
from annals.trips import TABLE_SCHEMAS
from annals.views import get_logical_tables
from tests.support import at, to_multiset, event, make_feed_df, collect_sorted, trip


def make_table_df(spark, name, *rows):
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def test_ingestion_continues_after_backfill_archival_and_schema_evolution(
    spark, warehouse
):
    events = [(1, 10, "a", 1.0), (1, 10, "b", 1.0), (2, 40, "a", 4.0)]
    events += [(3, 20, "a", 2.0), (4, 50, "a", 4.0)]
    feed_df = make_feed_df(
        spark, *(event(batch, time, trip(*image)) for batch, time, *image in events)
    )
    runs.run_pending(warehouse, BatchFeed(feed_df.where("batch_id < 4")))
    upkeep.backfill_history(warehouse)
    upkeep.archive_history(warehouse, at(20))
    upkeep.add_tracked_column(warehouse, "tip", "double")
    upkeep.backfill_history(warehouse)
    revenue.start_revenue(warehouse)
    with pytest.raises(BatchOrderError):
        runs.run_batch(warehouse, BatchFeed(feed_df), 3)

    with_tip_df = feed_df.withColumns(
        {side: col(side).withField("tip", lit(0.5)) for side in IMAGES}
    )
    runs.run_batch(warehouse, BatchFeed(with_tip_df), 4, compact=True)
    adjustment = dict(
        adjustment_id=1, trip_id="a", field_name="fare_amount", amount=1.0, ts_ms=50
    )
    intake.run_adjustments(
        warehouse, make_table_df(spark, "trip_adjustments", adjustment), 1
    )
    extract_events_df = make_feed_df(spark, event(0, 60, trip("b", 7.0))).drop(
        "change_id", "batch_id"
    )
    intake.run_events(warehouse, extract_events_df, Batch("extract", 1))

    tables = get_logical_tables(warehouse.latest())
    columns = (
        "trip_id",
        "valid_from",
        "valid_to",
        "fare_amount",
        "tip",
        "source",
        "backfilled",
    )
    archived = collect_sorted(tables["history_archived"], *columns)
    assert archived == [("a", 10, 20, 1.0, None, "feed", False)]
    assert collect_sorted(tables["history"], *columns) == [
        ("a", 20, 40, 2.0, None, "feed", True),
        ("a", 40, 50, 4.0, None, "feed", False),
        ("a", 50, 50, 4.0, 0.5, "feed", False),
        ("a", 50, None, 5.0, 0.5, "adjustment", False),
        ("b", 10, 60, 1.0, None, "feed", False),
        ("b", 60, None, 7.0, None, "extract", False),
    ]
    assert [*sizes(warehouse.latest()).values()] == [7, 7, 6, 2]
    assert ledger(warehouse.latest()).count() == 6
    assert collect_sorted(tables[revenue.REVENUE], "trips", "total_fare") == [(2, 12)]
    assert not {*HISTORY.parts} & {*tables}


@pytest.mark.parametrize("same_run", [True, False], ids=["same run", "later run"])
def test_erasure_cascades_to_linked_keys_in_all_tables_and_releases(
    spark, warehouse, monkeypatch, same_run
):
    events = [
        event(1, 10, trip("private-1")),
        *(event(1, 10, trip(trip_id)) for trip_id in ("kept", "")),
        event(2, 20, trip("private-2"), before=trip("private-1")),
        event(2, None, trip("private-2"), before=trip("private-3")),
    ]
    runs.run_pending(warehouse, BatchFeed(make_feed_df(spark, *events)))
    # These payloads are deliberately truncated or concatenated.
    truncated = '{"after": {"trip_id": "private-1", "fare'
    unrelated = '{"trip_id": "kept", '
    payloads = [truncated, unrelated * 3 + truncated, unrelated, None]
    messages = [
        {"message_id": i, "payload": payload} for i, payload in enumerate(payloads)
    ]
    intake.run_messages(
        warehouse, make_table_df(spark, "change_messages", *messages), 1
    )
    request_rows = [{"trip_id": key} for key in ("private-3", "", None)]
    requests_df = make_table_df(spark, "erasure_requests", *request_rows)
    warehouse = warehouse if same_run else Warehouse(spark, warehouse.root.path)

    before = warehouse.latest()
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(Draft, "publish", None)
        erasure.erase_trips(warehouse, requests_df)
    assert warehouse.latest().tables == before.tables

    deleted_counts = erasure.erase_trips(warehouse, requests_df)
    assert [
        deleted_counts[table] for table in (BRONZE, REJECTED_EVENTS, REJECTED_MESSAGES)
    ] == [3, 1, 2]
    assert collect_sorted(HISTORY.read(warehouse.latest()), "trip_id") == [
        ("",),
        ("kept",),
    ]
    assert "private" not in str(
        [
            to_multiset(table)
            for table in get_logical_tables(warehouse.latest()).values()
        ]
    )
    with pytest.raises(NotPublishedError, match="withdrawn"):
        warehouse.release(before.number)
    with pytest.raises(NotPublishedError, match="withdrawn"):
        rollback_last_batch(warehouse)

    files = Path(warehouse.root.path).rglob("*.parquet")
    unpurged_dirs = {
        str(file.parent)
        for file in files
        if "private" in str(pq.ParquetFile(file).read())
    }
    assert unpurged_dirs <= set(warehouse.left_behind())
    assert bool(unpurged_dirs) != same_run
