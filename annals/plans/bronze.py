"""The bronze layer: raw change events, and quarantine tables for rejected records.

Events from all sources share one table and one schema. Each event is identified by its ``source``
and its ``change_id`` within that source.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when
from pyspark.sql.types import StructType

from annals.functions.compare import any_of
from annals.functions.keys import is_hashed_key
from annals.operators.events import (
    CREATE,
    DELETE,
    IMAGES,
    SNAPSHOT_READ,
    UPDATE,
    event_schema,
    op_in,
    flatten_images,
)
from annals.operators.messages import OK, drifted_fields, parse_messages
from annals.sources.batches import FEED, FIRST_BATCH, Batch, BatchFeed
from annals.sources.tables import field_names, require_columns
from annals.sources.warehouse import Draft, Release, Warehouse
from annals.trips import (
    EVENT_SCHEMA,
    ROW_IMAGE_SCHEMA,
    ZIP_COLUMNS,
    read_change_feed,
    read_messages,
    read_table,
)

BRONZE = "bronze"
BRONZE_COLUMNS = ["source", "change_id", "batch_id", *EVENT_SCHEMA.names]
REJECTED_EVENTS = "rejected_events"
REJECTED_MESSAGES = "rejected_messages"

MESSAGE, ADJUSTMENT = "message", "adjustment"
# Tie-breaker for a trip's events with the same timestamp: the source listed later wins.
# Unlisted sources sort after these.
SOURCE_PRECEDENCE = (FEED, MESSAGE, ADJUSTMENT)

# The CDC operations that require each row image.
_OPS_REQUIRING_IMAGE = {
    "before": (UPDATE, DELETE),
    "after": (CREATE, UPDATE, SNAPSHOT_READ),
}


def get_image_schema(release: Release) -> StructType:
    """Return the row image schema: the trip columns plus any added by schema evolution."""
    return (
        release.tables[BRONZE].schema["after"].dataType
        if BRONZE in release.tables
        else ROW_IMAGE_SCHEMA
    )


def lineage_columns(batch: Batch, id_column: str = "change_id") -> dict[str, Column]:
    """Return the bronze columns that record an event's source, change ID and batch."""
    return {
        "source": lit(batch.source),
        "change_id": col(id_column).cast("long"),
        "batch_id": lit(batch.batch_id).cast("long"),
    }


def to_bronze(
    events: DataFrame, batch: Batch, image: StructType = ROW_IMAGE_SCHEMA
) -> DataFrame:
    """Conform events to the bronze schema. Only fields added by schema evolution may be missing."""
    for image_name in filter(lambda name: field_names(events.schema, name), IMAGES):
        for field in image:
            if field.name not in (
                *ROW_IMAGE_SCHEMA.names,
                *field_names(events.schema, image_name),
            ):
                typed_null = lit(None).cast(field.dataType)
                events = events.withColumn(
                    image_name, col(image_name).withField(field.name, typed_null)
                )
    require_columns(events.schema, event_schema(image), str(batch))
    return events.withColumns(lineage_columns(batch)).select(*BRONZE_COLUMNS)


def write_bronze(draft: Draft, events: DataFrame, batch: Batch) -> DataFrame:
    """Validate a batch's events against the row image schema and write them to bronze as is."""
    bronze = to_bronze(events, batch, get_image_schema(draft))
    return draft.replace_part(BRONZE, f"{batch.source}-{batch.batch_id}", bronze)


def ingest_batch(warehouse: Warehouse, feed: BatchFeed, batch_id: int) -> None:
    """Ingest one batch into bronze.

    The first batch overwrites the table; re-ingesting any other overwrites only that batch.
    """
    draft = warehouse.draft()
    if feed.is_first(batch_id, draft):
        draft.drop(BRONZE)
        draft.notes[FIRST_BATCH] = batch_id
    with feed.reading(batch_id) as events:
        write_bronze(draft, events, Batch(feed.source, batch_id))
    draft.publish()


def ingest_messages(
    draft: Draft,
    messages: DataFrame,
    batch_id: int = 1,
    image: StructType | None = None,
) -> DataFrame:
    """Parse messages once and route them to bronze or quarantine. Return the stored events."""
    is_valid = col("status") == OK
    routed = parse_messages(
        messages, image or get_image_schema(draft), codes=ZIP_COLUMNS
    ).withColumns(
        {
            **lineage_columns(Batch(MESSAGE, batch_id), "message_id"),
            "payload": when(~is_valid, col("payload")),
            "output": when(is_valid, BRONZE).otherwise(REJECTED_MESSAGES),
        }
    )
    columns_by_table = {
        BRONZE: BRONZE_COLUMNS,
        REJECTED_MESSAGES: [*messages.columns, "status"],
    }
    return draft.append_each("messages", routed, "output", columns_by_table)[BRONZE]


def rejection_reason() -> Column:
    """Return the first validation rule that an event fails, or null if it is valid."""

    def any_required_image(predicate) -> Column:
        return any_of(
            op_in(*ops) & predicate(col(image))
            for image, ops in _OPS_REQUIRING_IMAGE.items()
        )

    return (
        when(~op_in(CREATE, UPDATE, DELETE, SNAPSHOT_READ), "unknown_op")
        .when(isnull("ts_ms"), "no_time")
        .when(any_required_image(isnull), "no_image")
        .when(any_required_image(lambda image: isnull(image["trip_id"])), "no_key")
        .when(
            any_required_image(lambda image: ~is_hashed_key(image["trip_id"])),
            "bad_key",
        )
    )


def validate_and_route_events(
    draft: Draft, events: DataFrame, reason: Column
) -> DataFrame:
    """Route feed events in one pass: valid ones to bronze, the rest to quarantine with a ``reason``.

    Returns the events written to bronze.
    """
    events = events.withColumn("source", lit(FEED))
    target_table = when(isnull("reason"), BRONZE).otherwise(REJECTED_EVENTS)
    routed = events.select(*BRONZE_COLUMNS, reason.alias("reason")).withColumn(
        "output", target_table
    )
    columns_by_table = {
        BRONZE: BRONZE_COLUMNS,
        REJECTED_EVENTS: [*BRONZE_COLUMNS, "reason"],
    }
    return draft.append_each("events", routed, "output", columns_by_table)[BRONZE]


def bronze_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed batch, replaying the last to simulate a retry, and return bronze."""
    feed = BatchFeed(read_change_feed(spark, data_dir))
    warehouse = Warehouse.scratch(spark, "bronze")
    draft = warehouse.draft()
    draft.create(BRONZE, to_bronze(feed.rows, Batch(FEED, 0)).schema)
    draft.publish()
    for batch_id in feed.ids_with_retry():
        ingest_batch(warehouse, feed, batch_id)
    bronze = warehouse.latest().read(BRONZE)
    return flatten_images(bronze, "change_id", "batch_id", "op", "ts_ms", presence=True)


def bronze_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw messages and return each message's parse status and stored event."""
    draft = Warehouse.scratch(spark, "messages").draft()
    events = ingest_messages(draft, read_messages(spark, data_dir))
    rejected = draft.publish().read(REJECTED_MESSAGES)
    events = events.withColumns({"message_id": col("change_id"), "status": lit(OK)})
    all_messages = events.unionByName(rejected, allowMissingColumns=True)
    return flatten_images(all_messages, "message_id", "status", "op", "ts_ms")


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected fields, with message counts and first and last seen times."""
    return (
        drifted_fields(read_table(spark, data_dir, "change_messages"), ROW_IMAGE_SCHEMA)
        .groupBy("place", "field_name", "problem")
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def change_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed and return the quarantined events with their rejection reasons."""
    draft = Warehouse.scratch(spark, "screening").draft()
    validate_and_route_events(
        draft, read_change_feed(spark, data_dir), rejection_reason()
    )
    rejected = draft.publish().read(REJECTED_EVENTS)
    return rejected.select("change_id", "batch_id", "op", "reason").distinct()
