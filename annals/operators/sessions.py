"""Gap-based sessionization per key. Late events can extend or merge sessions at any time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from annals.functions.epoch import floor_to_interval


def build_partial_sessions(
    events: DataFrame, key: Sequence[str], gap_ms: int
) -> DataFrame:
    """Aggregate events into ``first_ms``, ``last_ms`` and ``event_count`` per key and time bucket.

    Events in the same ``gap_ms`` bucket always share a session, so they can be aggregated before
    the shuffle. That leaves at most one row per key and bucket, regardless of event volume.
    """
    time_bucket = floor_to_interval(col("ts_ms"), gap_ms).alias("_period")
    return (
        events.groupBy(*key, time_bucket)
        .agg(
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
            count("*").alias("event_count"),
        )
        .drop("_period")
    )


def merge_sessions(sessions: DataFrame, key: Sequence[str], gap_ms: int) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most ``gap_ms`` apart."""
    window = Window.partitionBy(*key).orderBy("first_ms", "last_ms")
    max_previous_end = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        sessions.withColumn("_starts", col("first_ms") > max_previous_end + gap_ms)
        .withColumn("_session", count_if("_starts").over(running_window))
        .groupBy(*key, "_session")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("_session")
    )
