"""Change feed reports: audit logs, net changes, and no-op, missing or unapplied events."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from annals.functions.compare import any_field_differs
from annals.functions.epoch import DAY_MS, HOUR_MS
from annals.operators.events import (
    CREATE,
    DELETE,
    UPDATE,
    is_noop_update,
    has_both_images,
    has_key_and_time,
    image_columns,
    is_relevant,
    op_in,
    to_changes,
    get_valid_events,
)
from annals.operators.lookup import Lookup
from annals.operators.ordered import OrderedRows, last_preceding
from annals.operators.replay import classify_changes
from annals.trips import (
    NUMERIC_COLUMNS,
    TIMESTAMP_COLUMNS,
    TRACKED_COLUMNS,
    TRIP_SPEC,
    TRIP_SPEC_WITH_DELETES,
    ZIP_COLUMNS,
    read_change_feed,
)

# Maximum delay (inclusive) for each lateness bucket.
LATENESS_BUCKETS_MS = {
    "on_time": 0,
    "within_hour": HOUR_MS,
    "within_day": DAY_MS,
    "within_week": 7 * DAY_MS,
}


def filter_complete_updates(events: DataFrame) -> DataFrame:
    """Return the updates that have both a before and an after image."""
    return events.where(op_in(UPDATE) & has_both_images())


def no_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that change no tracked column, flagging those that change a timestamp."""
    times_changed = any_field_differs("before", "after", TIMESTAMP_COLUMNS).alias(
        "times_changed"
    )
    return (
        read_change_feed(spark, data_dir)
        .where(is_noop_update(TRACKED_COLUMNS))
        .select("change_id", "batch_id", "op", "ts_ms", "after.trip_id", times_changed)
        .distinct()
    )


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log with a row for each tracked column an update set, cleared or changed."""

    def build_log_entry(name: str) -> Column:
        old = col(f"before.{name}")
        new = col(f"after.{name}")
        null_value = lit(None)
        numeric_values = (old, new)
        text_values = (null_value, null_value)
        if name not in NUMERIC_COLUMNS:
            numeric_values, text_values = text_values, numeric_values
        change_type = (
            when(old.isNull(), "set").when(new.isNull(), "cleared").otherwise("changed")
        )
        return struct(
            lit(name).alias("column_name"),
            "after.trip_id",
            "ts_ms",
            change_type.alias("kind"),
            numeric_values[0].alias("old_number"),
            numeric_values[1].alias("new_number"),
            text_values[0].alias("old_text"),
            text_values[1].alias("new_text"),
        )

    updates = filter_complete_updates(read_change_feed(spark, data_dir))
    column_changes = _explode_changed_columns(
        updates, {name: build_log_entry(name) for name in TRACKED_COLUMNS}
    )
    return column_changes.select("change_id", "entry.*").distinct()


def zip_correction_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections and affected trips by side (pickup or dropoff) and old and new ZIP code."""
    flows = {
        name: struct(
            lit(name.removesuffix("_zip")).alias("side"),
            col(f"before.{name}").alias("from_zip"),
            col(f"after.{name}").alias("to_zip"),
        )
        for name in ZIP_COLUMNS
    }
    group_keys = ["side", "from_zip", "to_zip"]
    return (
        _explode_changed_columns(
            filter_complete_updates(read_change_feed(spark, data_dir)), flows
        )
        .select("entry.*", "after.trip_id", "change_id")
        .groupBy(*group_keys, "trip_id")
        .agg(count_distinct("change_id").alias("corrections"))
        .groupBy(*group_keys)
        .agg(F.sum("corrections").alias("corrections"), count("trip_id").alias("trips"))
    )


def net_change_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each batch to at most one event per trip, from its first to its last state.

    A trip that is created and deleted, or changed and reverted, within a batch produces no event.
    """

    def build_event_struct(image: str) -> Column:
        return struct(
            "ts_ms", "change_id", "op", col(image).dropFields("trip_id").alias(image)
        )

    # Counting distinct ids in the same aggregate would shuffle the images of every event twice.
    grouped_events = get_valid_events(
        read_change_feed(spark, data_dir), TRIP_SPEC_WITH_DELETES
    ).groupBy("batch_id", "trip_id")
    boundary_events = grouped_events.agg(
        F.min(build_event_struct("before")).alias("first"),
        F.max(build_event_struct("after")).alias("last"),
    )
    event_counts = grouped_events.agg(count_distinct("change_id").alias("event_count"))

    existed_before = col("first.op") != CREATE
    exists_after = col("last.op") != DELETE
    net_changes = (
        boundary_events.join(event_counts, ["batch_id", "trip_id"])
        .where(existed_before | exists_after)
        .withColumns(
            {
                "op": when(~existed_before, CREATE)
                .when(~exists_after, DELETE)
                .otherwise(UPDATE),
                "before": when(existed_before, col("first.before")),
                "after": when(exists_after, col("last.after")),
            }
        )
    )
    return net_changes.where(~is_noop_update(TRACKED_COLUMNS)).select(
        "batch_id",
        "trip_id",
        "op",
        "last.ts_ms",
        "event_count",
        *image_columns("before", TRIP_SPEC.values),
        *image_columns("after", TRIP_SPEC.values),
    )


def before_image_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events inconsistent with their trip's previous event, which suggests a missing event.

    The problem is ``after_delete``, ``created_twice``, or ``mismatch`` if the before image differs
    from the previous after image. Events redelivered under a new id are deduplicated.
    """
    events = get_valid_events(
        read_change_feed(spark, data_dir), TRIP_SPEC_WITH_DELETES
    ).drop("batch_id")
    after_state = struct(
        "change_id", "op", *(f"after.{name}" for name in TRACKED_COLUMNS)
    )
    was_deleted = col("previous.op") == DELETE
    is_create = op_in(CREATE)
    has_mismatch = isnotnull("before") & any_field_differs(
        "before", "previous", TRACKED_COLUMNS
    )
    problem = (
        when(was_deleted & ~is_create, "after_delete")
        .when(is_create & ~was_deleted, "created_twice")
        .when(~is_create & has_mismatch, "mismatch")
    )
    return (
        OrderedRows.without_copies(events, ["trip_id"], ["ts_ms"], serial="change_id")
        .scan(previous=last_preceding(after_state))
        .where(isnotnull("previous") & problem.isNotNull())
        .select(
            "change_id",
            "trip_id",
            col("previous.change_id").alias("previous_change_id"),
            problem.alias("problem"),
        )
    )


def event_fate_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each event did or did not produce a version.

    An event is ``filtered`` by its op, ``rejected`` for a missing key or timestamp, or assigned an
    outcome by :func:`annals.operators.replay.classify_changes`.
    """
    feed = read_change_feed(spark, data_dir)
    classified_changes = classify_changes(
        to_changes(feed, TRIP_SPEC), TRIP_SPEC, "batch_id"
    )
    exclusion_reason = (
        when(is_relevant(TRIP_SPEC), "rejected").otherwise("filtered").alias("fate")
    )
    excluded_events = (
        feed.where(~(is_relevant(TRIP_SPEC) & has_key_and_time(TRIP_SPEC)))
        .select("change_id", "batch_id", "after.trip_id", exclusion_reason)
        .distinct()
    )
    return classified_changes.select(*excluded_events.columns).unionByName(
        excluded_events
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each batch's events lag their trip's latest event time in earlier batches.

    A merge ignores late events. Their count and delay show whether that is acceptable, or whether
    they need a backfill or the full change history.
    """
    trip_batch_keys = ["trip_id", "batch_id"]
    events = get_valid_events(read_change_feed(spark, data_dir), TRIP_SPEC).select(
        *trip_batch_keys, "ts_ms"
    )
    # The window runs after aggregation, so each partition has one row per batch.
    batch_window = Window.partitionBy("trip_id").orderBy("batch_id")
    high_watermark = F.max(F.max("ts_ms")).over(
        batch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    late_trip_batches = (
        events.groupBy(*trip_batch_keys)
        .agg(F.min("ts_ms").alias("oldest"), high_watermark.alias("reached"))
        .where("oldest < reached")
    )
    delay_ms = greatest(col("reached") - col("ts_ms"), lit(0))
    buckets = [
        when(delay_ms <= max_delay_ms, name)
        for name, max_delay_ms in LATENESS_BUCKETS_MS.items()
    ]
    return (
        Lookup(late_trip_batches.drop("oldest"), trip_batch_keys)
        .join_to(events, "left")
        .groupBy("batch_id", coalesce(*buckets, lit("over_week")).alias("lateness"))
        .agg(count("*").alias("event_count"), F.max(delay_ms).alias("longest_delay_ms"))
    )


def _explode_changed_columns(
    updates: DataFrame, entries: Mapping[str, Column]
) -> DataFrame:
    """Return one row per update and changed column in ``entries``, with that column's ``entry``."""
    changed_entries = [
        when(any_field_differs("before", "after", [name]), entry)
        for name, entry in entries.items()
    ]
    return updates.withColumn("entry", explode(array(*changed_entries))).where(
        "entry IS NOT NULL"
    )
