"""Schemas, history specs and readers for the trip tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from annals.operators.events import event_schema, to_changes
from annals.operators.spec import HistorySpec
from annals.sources.tables import read_with_schema, schema_of, repartition_small_scan

TIMESTAMP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
NUMERIC_COLUMNS = ("fare_amount", "trip_distance")
ZIP_COLUMNS = ("pickup_zip", "dropoff_zip")
TRACKED_COLUMNS = (*NUMERIC_COLUMNS, *ZIP_COLUMNS)

# Changes to fare, distance or ZIP codes create a new version; pickup and dropoff times do not.
TRIP_SPEC = HistorySpec(
    key=("trip_id",),
    time="changed_at",
    tracked=TRACKED_COLUMNS,
    carried=TIMESTAMP_COLUMNS,
    tie_break=("change_id",),
)
TRIP_SPEC_WITH_DELETES = replace(TRIP_SPEC, delete_flag="is_delete")
TRIP_SNAPSHOT_SPEC = replace(TRIP_SPEC, time="snapshot_ts", tie_break=())

# Trip schema used in change events and the history table. All timestamps are UTC.
ROW_IMAGE_SCHEMA = schema_of(
    trip_id=StringType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    fare_amount=DoubleType(),
    trip_distance=DoubleType(),
    pickup_zip=StringType(),
    dropoff_zip=StringType(),
)
EVENT_SCHEMA = event_schema(ROW_IMAGE_SCHEMA)

# Schema of the raw source trips. The trip key hashes these columns in this order.
SOURCE_SCHEMA = schema_of(
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    trip_distance=DoubleType(),
    fare_amount=DoubleType(),
    pickup_zip=IntegerType(),
    dropoff_zip=IntegerType(),
)

# The fact and silver tables put the key before the source columns.
FLAT_COLUMNS = ("trip_id", *SOURCE_SCHEMA.names)

TABLE_SCHEMAS = {
    "source_trips": SOURCE_SCHEMA,
    "trip_changes": StructType(
        [*schema_of(change_id=LongType(), batch_id=LongType()), *EVENT_SCHEMA]
    ),
    "change_messages": schema_of(
        message_id=LongType(), received_at=TimestampNTZType(), payload=StringType()
    ),
    "trip_history": StructType(
        [
            *ROW_IMAGE_SCHEMA,
            *schema_of(
                valid_from=TimestampNTZType(),
                valid_to=TimestampNTZType(),
                is_current=BooleanType(),
            ),
        ]
    ),
    "trip_snapshots": StructType(
        [*schema_of(snapshot_ts=TimestampNTZType()), *ROW_IMAGE_SCHEMA]
    ),
    "trip_adjustments": schema_of(
        adjustment_id=LongType(),
        trip_id=StringType(),
        field_name=StringType(),
        amount=DoubleType(),
        ts_ms=LongType(),
        note=StringType(),
    ),
    "trip_lookups": schema_of(
        lookup_id=LongType(), trip_id=StringType(), as_of=TimestampNTZType()
    ),
    "correction_rules": schema_of(
        rule_id=LongType(),
        batch_id=LongType(),
        pickup_zip=StringType(),
        pickup_from=TimestampNTZType(),
        pickup_to=TimestampNTZType(),
        field_name=StringType(),
        amount=DoubleType(),
        ts_ms=LongType(),
    ),
    "erasure_requests": schema_of(
        request_id=LongType(), trip_id=StringType(), requested_at=TimestampNTZType()
    ),
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its schema from ``TABLE_SCHEMAS``. Fail if the columns do not match."""
    return read_with_schema(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_changes")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages, repartitioning small inputs for parallel parsing."""
    return repartition_small_scan(read_table(spark, data_dir, "change_messages"))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_history")


def read_changes(
    spark: SparkSession, data_dir: str, spec: HistorySpec = TRIP_SPEC
) -> DataFrame:
    """Read the change feed as flattened changes, dropping events missing a key or timestamp."""
    return to_changes(read_change_feed(spark, data_dir), spec)
