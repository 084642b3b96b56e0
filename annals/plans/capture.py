"""Derive change events from sources without CDC: full tables, back-office adjustments, snapshots.

``annals.plans.intake`` loads any of these events through the warehouse layers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, rint, struct, when
from pyspark.sql.types import StructType

from annals.functions.amounts import add_present
from annals.functions.epoch import to_epoch_ms
from annals.operators import snapshots
from annals.operators.events import (
    UPDATE,
    build_image,
    build_create_events,
    image_columns,
)
from annals.operators.ordered import OrderedRows, sum_preceding
from annals.plans.bronze import (
    ADJUSTMENT,
    BRONZE,
    BRONZE_COLUMNS,
    lineage_columns,
    get_image_schema,
)
from annals.plans.fact import read_distinct_trips
from annals.sources.batches import Batch
from annals.sources.warehouse import Draft, Warehouse
from annals.trips import (
    ROW_IMAGE_SCHEMA,
    TIMESTAMP_COLUMNS,
    TRACKED_COLUMNS,
    TRIP_SPEC,
    TRIP_SNAPSHOT_SPEC,
    ZIP_COLUMNS,
    read_history,
    read_table,
)

REJECTED_ADJUSTMENTS = "rejected_adjustments"
DERIVED_EVENTS = "derived_events"

# Adjustments of this magnitude or more are rejected as data entry errors.
MAX_ADJUSTMENT = 1_000_000


def offset_zip(zip_code: Column, amount: Column) -> Column:
    """Add an integer amount to a ZIP code, dropping leading zeros. Non-numeric codes yield null."""
    numeric_zip = when(zip_code.rlike(r"\A[0-9]{1,9}\z"), zip_code).cast("long")
    return (numeric_zip + amount.cast("long")).cast("string")


def build_adjustment_events(
    adjustments: DataFrame,
    history: DataFrame,
    image_schema: StructType = ROW_IMAGE_SCHEMA,
) -> DataFrame:
    """Return every adjustment with either its rejection ``reason`` or the resulting update event.

    A trip's adjustments apply cumulatively in time order, starting from its current version. Each
    row image is that version plus a running total, which avoids processing them sequentially.
    """
    validated = adjustments.withColumn("reason", _adjustment_rejection_reason())
    is_valid = isnull("reason")
    version = struct(*(name for name in image_schema.names if name != "trip_id"))
    current = (
        history.where("is_current")
        .groupBy("trip_id")
        .agg(count("*").alias("current_rows"), F.max(version).alias("version"))
        .select("trip_id", "current_rows", "version.*")
    )
    # Decimal sums are deterministic regardless of how a hot key's rows are split across tasks.
    amount = col("amount").cast("decimal(24,15)")
    deltas = {name: when(col("field_name") == name, amount) for name in TRACKED_COLUMNS}
    prior_totals = {name: col(f"_earlier_{name}") for name in TRACKED_COLUMNS}
    before = {
        name: _adjusted_value(name, prior_totals[name]) for name in TRACKED_COLUMNS
    }
    after = {
        name: _adjusted_value(name, add_present(prior_totals[name], deltas[name]))
        for name in TRACKED_COLUMNS
    }
    trip_rejection_reason = when(isnull("current_rows"), "no_current_version").when(
        col("current_rows") > 1, "several_current_versions"
    )
    applied = (
        OrderedRows.of(
            validated.where(is_valid), ["trip_id"], ["ts_ms", "adjustment_id"]
        )
        .scan(
            **{
                f"_earlier_{name}": sum_preceding(deltas[name])
                for name in TRACKED_COLUMNS
            }
        )
        .join(current, "left")
        .select(
            *adjustments.columns,
            trip_rejection_reason.alias("reason"),
            lit(UPDATE).alias("op"),
            build_image(image_schema, before).alias("before"),
            build_image(image_schema, after).alias("after"),
        )
    )
    return applied.unionByName(validated.where(~is_valid), allowMissingColumns=True)


def capture_adjustments(
    draft: Draft, adjustments: DataFrame, history: DataFrame, batch_id: int = 1
) -> DataFrame:
    """Append the events for valid adjustments to bronze and quarantine rejected adjustments.

    Returns the events written to bronze.
    """
    target_table = when(isnull("reason"), BRONZE).otherwise(REJECTED_ADJUSTMENTS)
    metadata_columns = lineage_columns(Batch(ADJUSTMENT, batch_id), "adjustment_id") | {
        "output": target_table
    }
    routed = build_adjustment_events(
        adjustments, history, get_image_schema(draft)
    ).withColumns(metadata_columns)
    columns_by_table = {
        BRONZE: BRONZE_COLUMNS,
        REJECTED_ADJUSTMENTS: [*adjustments.columns, "reason"],
    }
    return draft.append_each("adjustments", routed, "output", columns_by_table)[BRONZE]


def fact_create_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a create event per distinct trip, timestamped at trip end, to bootstrap a consumer."""
    end_ts_ms = to_epoch_ms(coalesce("tpep_dropoff_datetime", "tpep_pickup_datetime"))
    events = build_create_events(
        read_distinct_trips(spark, data_dir), ROW_IMAGE_SCHEMA, end_ts_ms
    )
    stored_events = Warehouse.scratch(spark, "creates").save(DERIVED_EVENTS, events)
    return stored_events.select(
        "op", "ts_ms", *image_columns("after", ROW_IMAGE_SCHEMA.names)
    )


def adjustment_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert back-office adjustments to update events and return the stored events."""
    adjustments = read_table(spark, data_dir, "trip_adjustments")
    draft = Warehouse.scratch(spark, "adjustments").draft()
    capture_adjustments(draft, adjustments, read_history(spark, data_dir))
    events = draft.publish().read(BRONZE)
    return events.select(
        col("change_id").alias("adjustment_id"),
        "op",
        "ts_ms",
        *(f"after.{name}" for name in ("trip_id", *TIMESTAMP_COLUMNS)),
        *image_columns("before", TRACKED_COLUMNS),
        *image_columns("after", TRACKED_COLUMNS),
    )


def snapshot_diff_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots into creates, updates and deletes, and return the stored events."""
    events = snapshots.diff_events(
        read_table(spark, data_dir, "trip_snapshots"), TRIP_SNAPSHOT_SPEC
    )
    stored_events = Warehouse.scratch(spark, "extracts").save(DERIVED_EVENTS, events)
    return _flatten_before_after(stored_events, "snapshot_ts")


def history_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the history table back to change events, to backfill a new consumer."""
    events = snapshots.history_events(read_history(spark, data_dir), TRIP_SPEC)
    return _flatten_before_after(
        Warehouse.scratch(spark, "past").save(DERIVED_EVENTS, events), TRIP_SPEC.time
    )


def _flatten_before_after(events: DataFrame, time_column: str) -> DataFrame:
    """Flatten events into rows with a single key column and the before and after values."""
    return events.select(
        time_column,
        coalesce("after.trip_id", "before.trip_id").alias("trip_id"),
        "op",
        "ts_ms",
        *image_columns("before", TRIP_SPEC.values),
        *image_columns("after", TRIP_SPEC.values),
    )


def _adjustment_rejection_reason() -> Column:
    """Return the first row-level validation rule an adjustment fails, or null if it is valid."""
    field = col("field_name")
    amount = col("amount")
    return (
        when(isnull("trip_id"), "no_key")
        .when(field.isNull() | ~field.isin(*TRACKED_COLUMNS), "unknown_field")
        .when(amount.isNull() | (amount == 0), "no_amount")
        .when(F.abs(amount) >= MAX_ADJUSTMENT, "amount_too_large")
        .when(field.isin(*ZIP_COLUMNS) & (amount != rint(amount)), "fraction_for_zip")
    )


def _adjusted_value(name: str, total: Column) -> Column:
    """Add ``total`` to a tracked column. A null total leaves the value as is, without rounding."""
    value = col(name)
    adjusted = (
        offset_zip(value, total)
        if name in ZIP_COLUMNS
        else F.round(value + total.cast("double"), 6)
    )
    return when(total.isNull(), value).otherwise(adjusted)
