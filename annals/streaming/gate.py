"""Stream changes through all layers and quality checks, reconciling every event in a ledger."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from annals.operators.events import (
    is_noop_update,
    is_relevant,
    is_invalid_event,
    invalid_event_reason,
)
from annals.operators.latest import top_per_key
from annals.operators.quality import CHECKS, QualityError
from annals.plans.bronze import BRONZE, REJECTED_EVENTS, validate_and_route_events
from annals.plans.ledger import VALIDATION_COUNT_COLUMNS, ledger
from annals.plans.runs import finish_batch
from annals.sources.batches import FEED, Batch, begin_batch, last_batch
from annals.sources.scratch import cached, materialize
from annals.sources.warehouse import Warehouse
from annals.streaming.inbox import replay_as_stream
from annals.streaming.sink import foreach_batch_writer, expire_old_releases
from annals.trips import TRACKED_COLUMNS, TRIP_SPEC, read_change_feed

log = logging.getLogger(__name__)


def gate_batches(
    events: DataFrame,
    warehouse: Warehouse,
    report: Callable[[QualityError], object] = log.error,
) -> DataStreamWriter:
    """Process complete batches, arriving in ascending order, through all layers and quality checks.

    No-op updates and events missing a key or timestamp are quarantined; the rest are ingested. Each
    batch is published atomically with its ledger row. If a check fails, the batch is not published,
    the error is passed to ``report``, and the stream stops.

    Redelivering a batch is idempotent. Any events that were not in the batch when it was published
    are quarantined as ``batch_closed``.
    """

    def process_micro_batch(df: DataFrame, _: int) -> None:
        # Cache the micro-batch to avoid rereading it from the source for every action.
        with cached(df):
            for batch_id, *counts in _count_events_by_batch(df).toLocalIterator():
                batch_df = df.where(col("batch_id") == batch_id)
                try:
                    _ingest_batch(
                        warehouse,
                        batch_id,
                        batch_df,
                        dict(zip(VALIDATION_COUNT_COLUMNS, counts)),
                    )
                except QualityError as error:
                    report(error)
                    raise

    return foreach_batch_writer(events, warehouse, process_micro_batch)


def stream_gated_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through quarantine, merge and checks, and return the final ledger."""
    warehouse = Warehouse.scratch(spark, "gated-stream")
    failures = []
    job = partial(gate_batches, report=failures.append)
    try:
        replay_as_stream(read_change_feed(spark, data_dir), "batch_id", job, warehouse)
    except StreamingQueryException:
        if not failures:
            raise
        log.error("stream stopped: %s", failures[0])
    return ledger(warehouse.latest()).select(
        "batch_id", *VALIDATION_COUNT_COLUMNS, "history_rows", "current_rows"
    )


def _quarantine_reason() -> Column:
    return when(is_noop_update(TRACKED_COLUMNS), "no_change").when(
        is_invalid_event(TRIP_SPEC), invalid_event_reason()
    )


def _count_events_by_batch(events: DataFrame) -> DataFrame:
    """Return the counts for ``VALIDATION_COUNT_COLUMNS`` per batch, ordered by batch ID."""
    is_valid = _quarantine_reason().isNull()
    count_conditions = [
        lit(True),
        _quarantine_reason() == "no_change",
        is_valid & ~is_relevant(TRIP_SPEC),
        _quarantine_reason() != "no_change",
        is_valid & is_relevant(TRIP_SPEC),
    ]
    return (
        events.groupBy("batch_id")
        .agg(*map(count_if, count_conditions))
        .orderBy("batch_id")
    )


def _ingest_batch(
    warehouse: Warehouse, batch_id: int, events: DataFrame, counts: dict[str, int]
) -> None:
    last_batch_id = last_batch(warehouse.latest())
    if last_batch_id is None or batch_id > last_batch_id:
        draft = begin_batch(warehouse, Batch(FEED, batch_id))
        expire_old_releases(draft)
        finish_batch(
            draft,
            validate_and_route_events(draft, events, _quarantine_reason()),
            CHECKS,
            **counts,
        )
        return

    draft = warehouse.draft()
    unseen_df = top_per_key(events, ["change_id"])
    for table in (BRONZE, REJECTED_EVENTS):
        existing_df = draft.read(table).where(
            (col("source") == FEED) & (col("batch_id") == batch_id)
        )
        unseen_df = unseen_df.join(
            existing_df.select("change_id").distinct(), "change_id", "anti"
        )
    if not (late_events_df := materialize(unseen_df, "stragglers").rows).isEmpty():
        validate_and_route_events(draft, late_events_df, lit("batch_closed"))
        draft.publish()
