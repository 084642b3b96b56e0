"""Streaming jobs that maintain the history and current-state tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from annals.operators.events import DELETE, is_relevant, is_invalid_event, op_in
from annals.operators.latest import latest_per_key, top_per_key
from annals.operators.layout import compact_if_due
from annals.operators.quality import check_versions
from annals.operators.spec import HistorySpec
from annals.operators.timeline_table import TimelineTable
from annals.plans.bronze import REJECTED_EVENTS
from annals.plans.fact import LIVE_FACT
from annals.plans.gold import HISTORY_BY_BATCH
from annals.plans.runs import create_history
from annals.session import run_concurrently
from annals.sources.batches import FEED, Batch, BatchFeed, begin_batch, last_batch
from annals.sources.scratch import cached
from annals.sources.warehouse import Warehouse
from annals.streaming.inbox import replay_as_stream
from annals.streaming.sink import (
    foreach_batch_writer,
    packed,
    publish_changes,
    unpacked,
    expire_old_releases,
)
from annals.trips import TRIP_SPEC, read_change_feed

TIMELINE = TimelineTable("timeline", TRIP_SPEC.carrying("change_id"))

# The latest change per trip in the latest batch, retained in case more of that batch arrives.
LATEST_CHANGES = "newest_changes"


def merge_batches(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge each batch into the history as it arrives, in ascending order of ``batch_id``.

    The result is independent of micro-batch boundaries. Batches in the same micro-batch are merged
    sequentially, and a batch that spans micro-batches is reprocessed in full. Events from an older
    batch are merged as part of the latest batch; those already merged have no effect.

    Events missing a key or timestamp are deduplicated and quarantined. If the merged versions fail
    a quality check, the merge is not published and the stream stops.
    """

    def process_micro_batch(df: DataFrame, _: int) -> None:
        # Cache the micro-batch to avoid rereading it from the source for every action.
        with cached(df):
            for batch_id in BatchFeed(df).ids():
                _merge_batch(warehouse, batch_id, df.where(col("batch_id") == batch_id))

    create_history(warehouse, HISTORY_BY_BATCH)
    return foreach_batch_writer(
        packed(events, HISTORY_BY_BATCH.spec), warehouse, process_micro_batch
    )


def keep_timeline(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the full history, excluding no-ops. Late events may split, move or remove versions."""
    return publish_changes(events, warehouse, TIMELINE.spec, TIMELINE.add)


def keep_current_state(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each trip's latest values. Stale events never overwrite a trip or undo a delete."""
    return publish_changes(events, warehouse, LIVE_FACT.spec, LIVE_FACT.upsert)


def read_relevant_events(
    spark: SparkSession, data_dir: str, spec: HistorySpec = TRIP_SPEC
) -> DataFrame:
    """Read events relevant to ``spec``, keeping before images only for deletes and invalid events."""
    before_image = when(op_in(DELETE) | is_invalid_event(spec), col("before"))
    return (
        read_change_feed(spark, data_dir)
        .where(is_relevant(spec))
        .withColumn("before", before_image)
    )


def stream_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's batches through the merge, and return the history."""
    release = replay_as_stream(
        read_relevant_events(spark, data_dir), "batch_id", merge_batches
    )
    return HISTORY_BY_BATCH.read(release).select(*TRIP_SPEC.history_columns, "batch_id")


def stream_event_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the full change history, excluding no-ops, and return that history."""
    release = replay_as_stream(
        read_relevant_events(spark, data_dir), "change_id", keep_timeline
    )
    return TIMELINE.read(release).select("change_id", *TRIP_SPEC.history_columns)


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the current-state table, and return the non-deleted trips."""
    events = read_relevant_events(spark, data_dir, LIVE_FACT.spec)
    release = replay_as_stream(events, "change_id", keep_current_state)
    updated_at = col(LIVE_FACT.spec.time).alias("updated_at")
    return LIVE_FACT.read(release).select(*TRIP_SPEC.columns, "change_id", updated_at)


def _merge_batch(warehouse: Warehouse, batch_id: int, batch_df: DataFrame) -> None:
    changes_df, rejected_df = unpacked(batch_df)
    table = HISTORY_BY_BATCH
    latest_release = warehouse.latest()
    last_batch_id, rejected_df = last_batch(latest_release), top_per_key(
        rejected_df, ["change_id"]
    )
    is_rerun = last_batch_id is not None and batch_id <= last_batch_id
    draft = begin_batch(warehouse, Batch(FEED, last_batch_id if is_rerun else batch_id))
    if is_rerun:
        changes_df = changes_df.unionByName(latest_release.read(LATEST_CHANGES))
        quarantined_df = draft.replace(
            REJECTED_EVENTS, latest_release.tables[REJECTED_EVENTS]
        )
        rejected_df = rejected_df.join(
            quarantined_df.where(col("batch_id") == batch_id), "change_id", "anti"
        )

    latest_changes_df = latest_per_key(changes_df, table.spec.key, table.spec.order)
    run_concurrently(
        draft.spark,
        lambda: check_versions(table.merge(draft, changes_df), table.spec.key),
        lambda: draft.replace(LATEST_CHANGES, latest_changes_df),
        lambda: draft.append(REJECTED_EVENTS, rejected_df),
    )
    compact_if_due(draft)
    expire_old_releases(draft)
    draft.publish()
