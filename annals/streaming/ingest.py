"""Streaming ingestion into the bronze and silver layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import DataStreamWriter

from annals.functions.epoch import DAY_MS
from annals.functions.keys import fingerprint
from annals.operators.bloom import bloom_semi_join
from annals.operators.events import CREATE, UPDATE, after_columns, op_in, flatten_images
from annals.operators.latest import first_per_key
from annals.operators.messages import OK, parse_messages
from annals.plans.bronze import BRONZE, BRONZE_COLUMNS, REJECTED_MESSAGES
from annals.plans.silver import SILVER
from annals.sources.batches import FEED
from annals.sources.scratch import cached
from annals.sources.tables import repartition_small_scan
from annals.sources.warehouse import Draft, Warehouse
from annals.streaming.inbox import replay_as_stream
from annals.streaming.sink import publish_micro_batches
from annals.trips import (
    EVENT_SCHEMA,
    FLAT_COLUMNS,
    ROW_IMAGE_SCHEMA,
    ZIP_COLUMNS,
    read_change_feed,
    read_table,
)

# Valid messages that are neither creates nor updates, stored so every message is accounted for.
SKIPPED_MESSAGES = "skipped_messages"
SEEN_EVENTS = "seen_events"

# If a micro-batch has more distinct event days than this, skip pruning and scan all seen events.
_MAX_PRUNED_DAYS = 1_000


def messages_to_silver(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Parse raw messages, append creates and updates to silver, and quarantine invalid messages."""
    columns_by_table = {
        SILVER: ["message_id", *FLAT_COLUMNS, "event_ts"],
        REJECTED_MESSAGES: [*messages.columns, "status"],
        SKIPPED_MESSAGES: ["message_id", "op"],
    }

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.append_each(
            "messages",
            _parse_and_route(repartition_small_scan(batch_df)),
            "output",
            columns_by_table,
        )

    return publish_micro_batches(messages, warehouse, write_batch)


def deduplicate_events(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append deduplicated events to bronze, regardless of how late a duplicate arrives.

    Deduplication state is a table of each stored event's fingerprint and day. A Bloom filter built
    from the micro-batch reduces it to a few candidate rows, so the full table is never shuffled.
    A state store would shuffle all duplicates of an event to a single task.
    """
    columns_by_table = {
        BRONZE: BRONZE_COLUMNS,
        SEEN_EVENTS: ["fingerprint", "event_day"],
    }

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        with cached(batch_df):
            new_events = first_per_key(batch_df, ["fingerprint"], ["change_id"])
            if SEEN_EVENTS in draft.tables:
                seen = draft.read(SEEN_EVENTS).where(_day_pruning_filter(batch_df))
                new_events = new_events.join(
                    bloom_semi_join(seen, batch_df, ["fingerprint"]),
                    "fingerprint",
                    "anti",
                )
            draft.append_shared(
                BRONZE, new_events.sortWithinPartitions("event_day"), columns_by_table
            )

    metadata_columns = {
        "source": lit(FEED),
        "fingerprint": fingerprint(EVENT_SCHEMA),
        "event_day": expr(f"coalesce(ts_ms div {DAY_MS}, 0)"),
    }
    return publish_micro_batches(
        events.withColumns(metadata_columns), warehouse, write_batch
    )


def stream_messages_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw messages into silver and return the silver table."""
    messages = read_table(spark, data_dir, "change_messages")
    return replay_as_stream(messages, "message_id", messages_to_silver).read(SILVER)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into a deduplicated bronze table and return it flattened."""
    bronze = replay_as_stream(
        read_change_feed(spark, data_dir), "change_id", deduplicate_events
    ).read(BRONZE)
    return flatten_images(bronze, "op", "ts_ms", presence=True)


def _parse_and_route(messages: DataFrame) -> DataFrame:
    """Parse and flatten messages, adding an ``output`` column with each row's target table."""
    is_invalid = col("status") != OK
    target_table = (
        when(is_invalid, REJECTED_MESSAGES)
        .when(op_in(CREATE, UPDATE), SILVER)
        .otherwise(SKIPPED_MESSAGES)
    )
    return (
        parse_messages(messages, ROW_IMAGE_SCHEMA, codes=ZIP_COLUMNS)
        .withColumns(
            {"payload": when(is_invalid, col("payload")), "output": target_table}
        )
        .select(
            *messages.columns, "status", "op", *after_columns(FLAT_COLUMNS), "output"
        )
    )


def _day_pruning_filter(batch_df: DataFrame) -> Column:
    """Build a filter that skips row groups outside the batch's days; duplicates share a day."""
    days = [
        day
        for (day,) in batch_df.select("event_day").distinct().take(_MAX_PRUNED_DAYS + 1)
    ]
    return col("event_day").isin(days) if len(days) <= _MAX_PRUNED_DAYS else lit(True)
