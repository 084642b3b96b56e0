"""The fact layer: raw trips with a hashed surrogate key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnull,
    struct,
    when,
)

from annals.functions.keys import hashed_key
from annals.operators.events import build_image, to_changes, get_invalid_events
from annals.operators.latest import first_per_key
from annals.operators.upsert import LatestTable
from annals.plans.bronze import REJECTED_EVENTS
from annals.session import run_concurrently
from annals.sources.batches import BatchFeed
from annals.sources.warehouse import Warehouse
from annals.trips import (
    ROW_IMAGE_SCHEMA,
    NUMERIC_COLUMNS,
    SOURCE_SCHEMA,
    TRACKED_COLUMNS,
    TRIP_SPEC_WITH_DELETES,
    read_change_feed,
    read_history,
    read_table,
)

FACT = "fact"
LIVE_FACT = LatestTable("live_fact", TRIP_SPEC_WITH_DELETES)


def with_trip_key(source: DataFrame) -> DataFrame:
    """Prepend ``trip_id`` to the source trips. Duplicate rows are kept and share a key."""
    return source.select(
        hashed_key(SOURCE_SCHEMA.names).alias("trip_id"), *SOURCE_SCHEMA.names
    )


def read_keyed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_trip_key(read_table(spark, data_dir, "source_trips"))


def read_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct source trips. Keys are wider than the rows, so they are added after the shuffle."""
    # Grouping normalizes -0.0 to 0.0, which hashes differently, so take numbers from an input row.
    numeric_aliases = {name: f"_{name}" for name in NUMERIC_COLUMNS}
    distinct_trips = (
        read_table(spark, data_dir, "source_trips")
        .groupBy(*SOURCE_SCHEMA.names)
        .agg(*(any_value(name).alias(alias) for name, alias in numeric_aliases.items()))
        .withColumns({name: col(alias) for name, alias in numeric_aliases.items()})
    )
    return with_trip_key(distinct_trips)


def deduplicate_trips(fact: DataFrame) -> DataFrame:
    """Keep the first fact row per key, cast to the types used by events and history."""
    deduplicated_trips = first_per_key(fact, ["trip_id"], SOURCE_SCHEMA.names)
    # Cast each column directly: a struct would hide the key partitioning from downstream joins.
    return deduplicated_trips.select(
        *(col(field.name).cast(field.dataType) for field in ROW_IMAGE_SCHEMA)
    )


def load_fact(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Run a full load: reset every warehouse table and write the fact table."""
    draft = warehouse.empty_draft()
    fact = draft.replace(FACT, with_trip_key(source))
    draft.publish()
    return fact


def upsert_batch(warehouse: Warehouse, feed: BatchFeed, batch_id: int) -> None:
    """Upsert one batch into the live fact table. Batches may arrive out of order or be replayed.

    Events without a key or timestamp are quarantined.
    """
    draft = warehouse.draft()
    with feed.reading(batch_id) as events:
        rejected_events = get_invalid_events(events, LIVE_FACT.spec)
        run_concurrently(
            draft.spark,
            lambda: LIVE_FACT.upsert(draft, to_changes(events, LIVE_FACT.spec)),
            lambda: draft.replace_part(
                REJECTED_EVENTS, f"batch-{batch_id}", rejected_events
            ),
        )
    draft.publish()


def fact_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trips into the fact table, and return it as stored."""
    source = read_table(spark, data_dir, "source_trips")
    return load_fact(Warehouse.scratch(spark, "fact"), source)


def fact_trips_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the fact table batch by batch, without history (SCD Type 1).

    ``updated_at`` is the timestamp of a trip's latest event, or null if it has no events.
    """
    feed = BatchFeed(read_change_feed(spark, data_dir))
    warehouse = Warehouse.scratch(spark, "live-fact")
    draft = warehouse.draft()
    LIVE_FACT.create(draft, to_changes(feed.rows, LIVE_FACT.spec))
    LIVE_FACT.seed(draft, deduplicate_trips(read_keyed_trips(spark, data_dir)))
    draft.publish()
    for batch_id in feed.ids():
        upsert_batch(warehouse, feed, batch_id)
    updated_at = col(LIVE_FACT.spec.time).alias("updated_at")
    return LIVE_FACT.read(warehouse.latest()).select(
        *ROW_IMAGE_SCHEMA.names, updated_at
    )


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate keys as ``repeated`` (identical rows) or ``collision`` (different rows)."""
    cause = when(col("distinct_rows") == 1, "repeated").otherwise("collision")
    # Rows sharing a key have the same values in the same order, and differ only in null positions.
    null_mask = struct(*(isnull(name).alias(name) for name in SOURCE_SCHEMA.names))
    return (
        read_keyed_trips(spark, data_dir)
        .groupBy("trip_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(null_mask).alias("distinct_rows"),
        )
        .where("row_count > 1")
        .withColumn("cause", cause)
    )


def null_safe_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each trip's key to a ``safe_trip_id`` that encodes nulls to prevent key collisions."""
    safe_key = hashed_key(SOURCE_SCHEMA.names, mark_nulls=True).alias("safe_trip_id")
    return read_distinct_trips(spark, data_dir).select(safe_key, "*")


def fact_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each trip's current history version against its fact row.

    The status is ``same``, ``corrected``, ``not_in_history``, ``not_in_fact``, or ``unclear`` when
    the history does not have exactly one current row for the trip.
    """
    # The collected set stays small: rows sharing a key differ only in null positions.
    fact = (
        read_keyed_trips(spark, data_dir)
        .select(build_image(ROW_IMAGE_SCHEMA).alias("image"))
        .select("image.*")
        .groupBy("trip_id")
        .agg(
            count("*").alias("fact_rows"),
            collect_set(struct(*TRACKED_COLUMNS)).alias("reported"),
        )
    )
    history = (
        read_history(spark, data_dir)
        .where("trip_id IS NOT NULL")
        .groupBy("trip_id")
        .agg(
            count_if("is_current").alias("current_rows"),
            F.max(when(col("is_current"), struct(*TRACKED_COLUMNS))).alias("current"),
        )
    )
    status = (
        when(isnull("current_rows"), "not_in_history")
        .when(isnull("fact_rows"), "not_in_fact")
        .when(col("current_rows") != 1, "unclear")
        .when(array_contains("reported", col("current")), "same")
        .otherwise("corrected")
    )
    return (
        fact.join(history, "trip_id", "full")
        .select("trip_id", status.alias("status"), "fact_rows", "current_rows")
        .fillna(0)
    )
