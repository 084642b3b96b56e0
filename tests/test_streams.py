"""Streaming jobs produce the same tables regardless of arrival order or restarts."""

from itertools import count
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from annals import settings
from annals.operators import merge
from annals.operators.events import get_invalid_events
from annals.operators.layout import file_count
from annals.plans.bronze import BRONZE, REJECTED_EVENTS
from annals.plans.gold import HISTORY_BY_BATCH
from annals.plans.ledger import VALIDATION_COUNT_COLUMNS, ledger
from annals.sources.batches import last_batch
from annals.sources.warehouse import Draft, NotPublishedError
from annals.streaming import (
    gate,
    history,
    history_sql,
    inbox,
    ingest,
    ingest_sql,
    monitoring,
)
from annals.streaming.gate_sql import SCREENING_LEDGER
from annals.streaming.monitoring_sql import EDIT_SESSIONS, HOURLY_QUALITY
from annals.trips import TABLE_SCHEMAS, TRIP_SPEC, read_change_feed, table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    event,
    assign_change_ids,
    collect_sorted,
    trip,
    write_tables,
)

ORDER_INDEPENDENT_JOBS = {
    ingest.stream_messages_to_silver: ingest_sql.SILVER_MESSAGES,
    ingest.stream_event_dedup: ingest_sql.DISTINCT_EVENTS,
    history.stream_event_time_history: history_sql.EVERY_CHANGE,
    history.stream_current_state: history_sql.LATEST_VALUES,
    monitoring.stream_quality_windows: HOURLY_QUALITY,
    monitoring.stream_edit_sessions: EDIT_SESSIONS,
}


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory, odd_dir):
    """Split each change table in `odd_dir` round-robin across three files."""
    data_dir = str(tmp_path_factory.mktemp("scattered"))
    for name in ("trip_changes", "change_messages"):
        table = pq.read_table(table_path(odd_dir, name))
        table_dir = Path(table_path(data_dir, name))
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(table[part::3], table_dir / f"{part}.parquet")
    return data_dir


@pytest.fixture
def stops(monkeypatch):
    """Fail a stream just before and just after it publishes its second release, restarting it each time."""
    original_publish = Draft.publish
    original_drain = inbox.drain
    attempts = count(1)
    failures = []

    def flaky_publish(draft):
        attempt = next(attempts)
        release = None if attempt == 2 else original_publish(draft)
        if attempt in (2, 3):
            raise ConnectionError("stopped by the test")
        return release

    def drain_with_restarts(writer):
        try:
            original_drain(writer)
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)
            failures.append(error)
            drain_with_restarts(writer)

    monkeypatch.setattr(Draft, "publish", flaky_publish)
    monkeypatch.setattr(inbox, "drain", drain_with_restarts)
    return failures


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_JOBS, ids=lambda job: job.__name__)
def test_processes_out_of_order_rows_exactly_once_across_restarts(
    spark, scattered_dir, stops, job
):
    assert_matches_sql(
        job(spark, scattered_dir), ORDER_INDEPENDENT_JOBS[job], scattered_dir
    )
    assert len(stops) == 2


def test_stream_compacts_small_files(spark, scattered_dir):
    with configured(spark, {settings.COMPACTION_INTERVAL.name: 2}):
        bronze_df = ingest.stream_event_dedup(spark, scattered_dir)
    assert file_count(bronze_df) == 2
    assert_matches_sql(bronze_df, ingest_sql.DISTINCT_EVENTS, scattered_dir)


@pytest.mark.parametrize("tables", ["odd_dir", "scattered_dir"])
def test_stream_runs_once_per_chunk_regardless_of_file_count(
    spark, request, monkeypatch, tables
):
    original_drain, runs = inbox.drain, []
    monkeypatch.setattr(
        inbox, "drain", lambda writer: runs.append(original_drain(writer))
    )
    history.stream_current_state(spark, request.getfixturevalue(tables))
    assert len(runs) == inbox.DEFAULT_NUM_CHUNKS


def test_stream_quarantines_invalid_events_and_expires_old_releases(
    spark, warehouse, odd_dir
):
    with configured(spark, {settings.RETAINED_RELEASES.name: 2}):
        events_df = history.read_relevant_events(spark, odd_dir)
        release = inbox.replay_as_stream(
            events_df, "change_id", history.keep_timeline, warehouse, parts=4
        )
    assert_same_rows(
        release.read(REJECTED_EVENTS),
        get_invalid_events(read_change_feed(spark, odd_dir), TRIP_SPEC),
    )
    assert len(list(Path(warehouse.root.child("timeline")).iterdir())) == 2
    assert not history.TIMELINE.read(warehouse.release(3)).isEmpty()
    with pytest.raises(NotPublishedError, match="withdrawn"):
        warehouse.release(2)


@pytest.fixture
def batches(odd_dir):
    feed = pq.read_table(table_path(odd_dir, "trip_changes"))
    batch_ids = sorted(feed["batch_id"].unique().to_pylist())
    return [feed.filter(pc.field("batch_id") == batch_id) for batch_id in batch_ids]


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    def run_job(job, *deliveries):
        inbox_dir, file_ids = tmp_path / "inbox", count()
        inbox_dir.mkdir()
        writer = job(
            inbox.read_file_stream(
                spark, str(inbox_dir), TABLE_SCHEMAS["trip_changes"]
            ),
            warehouse,
        )
        for delivery in deliveries:
            for chunk in delivery:
                pq.write_table(chunk, inbox_dir / f"{next(file_ids)}.parquet")
            inbox.drain(writer)
        return warehouse.latest()

    return run_job


def test_merge_handles_combined_split_and_redelivered_batches(
    spark, odd_dir, batches, deliver, stops
):
    first, second, third, fourth = batches
    deliveries = [first, second, third[::2]], [third[1::2], second], [fourth, third]
    release = deliver(history.merge_batches, *deliveries)

    history_df = HISTORY_BY_BATCH.read(release).select(
        *TRIP_SPEC.history_columns, "batch_id"
    )
    assert_matches_sql(history_df, history_sql.HISTORY_BY_BATCH, odd_dir)
    invalid_df = get_invalid_events(
        read_change_feed(spark, odd_dir), TRIP_SPEC
    ).dropDuplicates(["change_id"])
    assert_same_rows(release.read(REJECTED_EVENTS), invalid_df)
    changes_per_trip_df = (
        release.read(history.LATEST_CHANGES).groupBy("trip_id").count()
    )
    assert changes_per_trip_df.where("count > 1").isEmpty()
    assert len(stops) == 2


def test_invalid_merge_result_is_not_published(
    warehouse, batches, deliver, monkeypatch
):
    original_merge = merge.apply_merge
    monkeypatch.setattr(
        merge,
        "apply_merge",
        lambda *args: original_merge(*args).union(original_merge(*args)),
    )
    with pytest.raises(StreamingQueryException, match="single_current"):
        deliver(history.merge_batches, batches[:1])
    assert last_batch(warehouse.latest()) is None


def test_gated_stream_accounts_for_every_event(spark, odd_dir, batches, deliver, stops):
    first, second, third, fourth = batches
    late_event = second[:1].set_column(0, "change_id", [[99_999]])
    deliveries = [first, second], [third, first, late_event], [fourth, late_event]
    release = deliver(gate.gate_batches, *deliveries)

    ledger_df = ledger(release).select(
        "batch_id", *VALIDATION_COUNT_COLUMNS, "history_rows", "current_rows"
    )
    assert_matches_sql(ledger_df, SCREENING_LEDGER, odd_dir)
    stored_df = release.read(BRONZE).unionByName(release.read(REJECTED_EVENTS), True)
    assert collect_sorted(stored_df.where("change_id = 99999"), "reason") == [
        ("batch_closed",)
    ]
    on_time_df = stored_df.where("change_id < 99999").drop("source", "reason")
    assert_same_rows(on_time_df, read_change_feed(spark, odd_dir))
    assert len(stops) == 2


def test_failed_check_is_logged_and_stops_gated_stream(spark, tmp_path, caplog):
    events = [event(1, 10, trip("a")), event(2, 20, trip("b")), event(2, 20, trip("c"))]
    data_dir = write_tables(tmp_path, trip_changes=assign_change_ids(events))
    assert gate.stream_gated_run(spark, data_dir).isEmpty()
    assert "batch 1: minimum_rows" in caplog.text
