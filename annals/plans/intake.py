"""Ingest other sources through the change feed's bronze, silver, history and quality check stages.

Each call processes one batch of its source. Like a feed batch, it is published atomically, can be
rolled back, and can be rerun as long as no other batch has followed it.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from annals.functions.keys import fingerprint
from annals.operators.quality import Report
from annals.plans.bronze import ADJUSTMENT, MESSAGE, ingest_messages, write_bronze
from annals.plans.capture import capture_adjustments
from annals.plans.runs import (
    STRUCTURAL_CHECKS,
    create_history,
    finish_batch,
    get_live_history,
    run_batch,
    run_pending,
)
from annals.sources.batches import Batch, BatchFeed, begin_batch
from annals.sources.warehouse import Warehouse
from annals.trips import (
    EVENT_SCHEMA,
    TRIP_SPEC,
    read_change_feed,
    read_messages,
    read_table,
)


def run_adjustments(
    warehouse: Warehouse,
    adjustments: DataFrame,
    batch_id: int,
    enforce: Collection[str] = STRUCTURAL_CHECKS,
) -> Report:
    """Apply back-office adjustments to the current versions, quarantining rejected adjustments."""
    draft = begin_batch(warehouse, Batch(ADJUSTMENT, batch_id))
    current_versions = get_live_history(draft).read_current(draft)
    return finish_batch(
        draft,
        capture_adjustments(draft, adjustments, current_versions, batch_id),
        enforce,
    )


def run_messages(
    warehouse: Warehouse,
    messages: DataFrame,
    batch_id: int,
    enforce: Collection[str] = STRUCTURAL_CHECKS,
) -> Report:
    """Parse and apply raw messages, quarantining invalid ones."""
    draft = begin_batch(warehouse, Batch(MESSAGE, batch_id))
    return finish_batch(draft, ingest_messages(draft, messages, batch_id), enforce)


def run_events(
    warehouse: Warehouse,
    events: DataFrame,
    batch: Batch,
    enforce: Collection[str] = STRUCTURAL_CHECKS,
) -> Report:
    """Apply events from any source, such as diffs between extracts.

    If the ``change_id`` column is missing, it is derived by hashing the batch id and event content.
    """
    if "change_id" not in events.columns:
        content_hash = fingerprint(events.select(*EVENT_SCHEMA.names).schema)
        events = events.withColumn(
            "change_id", xxhash64(lit(batch.batch_id), content_hash)
        )
    draft = begin_batch(warehouse, batch)
    return finish_batch(draft, write_bronze(draft, events, batch), enforce)


def all_sources_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, adjustments and messages into one history; return it with source event ids.

    Adjustments run after the first feed batch, and messages after the last. When a trip's events
    share a timestamp, adjustments take precedence over messages, and messages over the feed.
    """
    feed = BatchFeed(read_change_feed(spark, data_dir))
    adjustments = read_table(spark, data_dir, "trip_adjustments")
    warehouse = Warehouse.scratch(spark, "all-sources")
    create_history(warehouse)
    if (first_batch_id := next(feed.ids(), None)) is not None:
        run_batch(warehouse, feed, first_batch_id)
    if not adjustments.isEmpty():
        run_adjustments(warehouse, adjustments, 1)
    run_pending(warehouse, feed)
    if not read_table(spark, data_dir, "change_messages").isEmpty():
        run_messages(warehouse, read_messages(spark, data_dir), 1)
    release = warehouse.latest()
    lineage_columns = "source", col("change_id").alias("source_id")
    return (
        get_live_history(release)
        .read(release)
        .select(*lineage_columns, *TRIP_SPEC.history_columns)
    )
