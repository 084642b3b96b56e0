"""Streaming queries that monitor the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnull
from pyspark.sql.streaming import DataStreamWriter

from annals.functions.epoch import (
    HOUR_MS,
    MINUTE_MS,
    from_epoch_ms,
    is_valid_epoch_ms,
    floor_to_interval,
)
from annals.operators.events import CREATE, DELETE, UPDATE, is_noop_update, op_in
from annals.operators.sessions import build_partial_sessions, merge_sessions
from annals.session import default_setting
from annals.sources.keyed import KeyedTable
from annals.sources.warehouse import Draft, Release, Warehouse
from annals.streaming.history import read_relevant_events
from annals.streaming.inbox import replay_as_stream
from annals.streaming.sink import publish_changes, publish_micro_batches
from annals.trips import TRACKED_COLUMNS, TRIP_SPEC, read_change_feed

HOURLY_QUALITY = "hourly_quality"
SESSIONS = KeyedTable("edit_sessions", TRIP_SPEC.key)

_STATE_PARTITIONS = 4


def count_by_hour(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count events and data quality issues per event-time hour, setting ``alert`` on any issue.

    The state and the table have one row per hour, so they stay small without a watermark. Start the
    stream with few shuffle partitions, since each writes a state file per micro-batch.
    """
    hour = floor_to_interval(col("ts_ms"), HOUR_MS).alias("window_start")
    counts = (
        events.where(is_valid_epoch_ms(col("ts_ms")))
        .groupBy(hour)
        .agg(
            count("*").alias("event_count"),
            count_if(op_in(CREATE)).alias("creates"),
            count_if(op_in(UPDATE)).alias("updates"),
            count_if(op_in(DELETE)).alias("deletes"),
            count_if(~op_in(CREATE, UPDATE, DELETE)).alias("other_ops"),
            count_if(op_in(CREATE, UPDATE) & isnull("after.trip_id")).alias(
                "missing_keys"
            ),
            count_if(is_noop_update(TRACKED_COLUMNS)).alias("no_change"),
        )
        .withColumn("window_start", from_epoch_ms(col("window_start")))
        .withColumn("alert", expr("missing_keys > 0 OR no_change > 0"))
    )

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.replace(HOURLY_QUALITY, batch_df)

    return publish_micro_batches(counts, warehouse, write_batch).outputMode("complete")


def track_sessions(
    events: DataFrame, warehouse: Warehouse, gap_ms: int = 30 * MINUTE_MS
) -> DataStreamWriter:
    """Sessionize each trip's edits, grouping consecutive events at most ``gap_ms`` apart."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        partial_sessions = build_partial_sessions(batch_df, TRIP_SPEC.key, gap_ms)
        draft.create(SESSIONS.name, partial_sessions.schema)
        target, existing = SESSIONS.check_out(draft, partial_sessions)
        draft.replace(
            target,
            merge_sessions(
                existing.unionByName(partial_sessions), TRIP_SPEC.key, gap_ms
            ),
        )

    return publish_changes(
        events, warehouse, TRIP_SPEC, write_batch, *TRIP_SPEC.key, "ts_ms"
    )


def read_sessions(release: Release) -> DataFrame:
    return SESSIONS.read(release).select(
        "trip_id",
        from_epoch_ms(col("first_ms")).alias("session_start"),
        from_epoch_ms(col("last_ms")).alias("session_end"),
        "event_count",
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed through the data quality monitor and return the hourly counts."""
    with default_setting(spark, "spark.sql.shuffle.partitions", _STATE_PARTITIONS):
        return replay_as_stream(
            read_change_feed(spark, data_dir), "change_id", count_by_hour
        ).read(HOURLY_QUALITY)


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the streamed change feed and return all edit sessions, including open ones."""
    return read_sessions(
        replay_as_stream(
            read_relevant_events(spark, data_dir), "change_id", track_sessions
        )
    )
