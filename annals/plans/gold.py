"""Gold layer: load, merge into and maintain the stored trip history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.types import DataType, StructField, StructType

from annals.functions.epoch import instant
from annals.operators import integrity, layout, merge, timeline
from annals.operators.events import to_changes, get_invalid_events
from annals.operators.history_table import HistoryTable, archive_closed_versions
from annals.operators.quality import enforce_check
from annals.plans.bronze import REJECTED_EVENTS, ingest_messages
from annals.session import run_concurrently
from annals.sources.keyed import KeyedTable
from annals.sources.warehouse import Draft, Warehouse
from annals.trips import (
    ROW_IMAGE_SCHEMA,
    TRIP_SPEC,
    read_changes,
    read_change_feed,
    read_history,
    read_messages,
)

HISTORY = HistoryTable("history", TRIP_SPEC)
# The same table, including the id of the batch that opened each version.
HISTORY_BY_BATCH = HistoryTable("history", TRIP_SPEC.carrying("batch_id"))

# A history table that is written in full for an external loader. For maintenance of the
# incrementally merged table, see ``annals.plans.upkeep``.
PLAIN_HISTORY = "plain_history"
REJECTED_VERSIONS = "rejected_versions"
ARCHIVED_VERSIONS = "archived_versions"


def merge_events(
    draft: Draft, events: DataFrame, table: HistoryTable = HISTORY
) -> DataFrame:
    """Merge creates and updates into the history, quarantining those missing a key or timestamp.

    Returns the versions that the merge wrote.
    """
    written_versions, _ = run_concurrently(
        draft.spark,
        lambda: table.merge(draft, to_changes(events, table.spec)),
        lambda: draft.append(REJECTED_EVENTS, get_invalid_events(events, table.spec)),
    )
    return written_versions


def first_load(draft: Draft, events: DataFrame) -> None:
    """Reset the history and create each trip's initial version from its latest event."""
    draft.drop(REJECTED_EVENTS)
    HISTORY.drop(draft)
    merge_events(draft, events)


def merge_into_external_history(
    draft: Draft, history: DataFrame, events: DataFrame
) -> None:
    """Merge events into an externally loaded history and store it as the managed history table.

    Trips with multiple current rows are recorded in ``HISTORY.conflicts`` and their events are
    withheld from the merge. Events missing a key or timestamp are quarantined.
    """
    run_concurrently(
        draft.spark,
        lambda: HISTORY.take_over(draft, history, to_changes(events, TRIP_SPEC)),
        lambda: draft.append(REJECTED_EVENTS, get_invalid_events(events, TRIP_SPEC)),
    )


def add_tracked_field(
    draft: Draft, table: HistoryTable, events: DataFrame, name: str
) -> HistoryTable:
    """Add a row image field as a tracked column and return the table to use for later merges.

    Existing versions are not rewritten, so the new column is null for them. From now on, a change
    to that field alone opens a new version.
    """
    evolved_table = HistoryTable(table.name, table.spec.tracking(name))
    evolved_table.add_columns(draft, to_changes(events, evolved_table.spec))
    return evolved_table


def repair_history(draft: Draft, history: DataFrame) -> None:
    """Write the repaired history and quarantine each rejected row with its reason."""
    target_table = when(isnull("reason"), PLAIN_HISTORY).otherwise(REJECTED_VERSIONS)
    routed_versions = integrity.repair(history, TRIP_SPEC).withColumn(
        "output", target_table
    )
    columns_by_table = {
        PLAIN_HISTORY: history.columns,
        REJECTED_VERSIONS: [*history.columns, "reason"],
    }
    outputs = draft.split("repair", routed_versions, "output", columns_by_table)
    draft.append(REJECTED_VERSIONS, outputs[REJECTED_VERSIONS])
    repaired_history = draft.replace(PLAIN_HISTORY, outputs[PLAIN_HISTORY])
    enforce_check(
        "single_current",
        integrity.current_violations(repaired_history, TRIP_SPEC.key).count(),
    )


def archive_versions(draft: Draft, history: DataFrame, cutoff: Column) -> None:
    """Archive the versions closed at or before ``cutoff`` and write the remaining history."""
    archive_closed_versions(draft, history, cutoff, PLAIN_HISTORY, ARCHIVED_VERSIONS)


def compact_plain_history(warehouse: Warehouse) -> DataFrame:
    """Compact ``PLAIN_HISTORY``, cluster it by trip and ``valid_from``, and return it.

    Readers see the old files until the new ones are written and validated.
    """
    draft = warehouse.draft()
    layout.compact(draft, KeyedTable(PLAIN_HISTORY, TRIP_SPEC.key), "valid_from")
    return draft.publish().read(PLAIN_HISTORY)


def gold_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the history from the full feed in one merge and return the stored table."""
    draft = Warehouse.scratch(spark, "first-load").draft()
    first_load(draft, read_change_feed(spark, data_dir))
    return HISTORY.read(draft.publish())


def gold_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each trip's latest event into the existing history and return the stored table."""
    draft = Warehouse.scratch(spark, "merge").draft()
    merge_into_external_history(
        draft, read_history(spark, data_dir), read_change_feed(spark, data_dir)
    )
    return HISTORY.read(draft.publish())


def merge_action_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the feed merge: return each trip's action from the actual merge plan."""
    changes = read_changes(spark, data_dir)
    heads = merge.history_to_heads(read_history(spark, data_dir), changes, TRIP_SPEC)
    plan = merge.plan_merge(heads, changes, TRIP_SPEC)
    return plan.select("trip_id", "action", "change.newest.change_id")


def history_add_column(
    spark: SparkSession, data_dir: str, name: str = "tip_amount", kind: str = "double"
) -> DataFrame:
    """Evolve the history schema to track a field from its first appearance in the messages.

    Earlier messages are merged with the old schema and the rest with the new one. Returns the
    history with the field after the trip columns; it is null in all earlier versions, and wherever
    a message omits it.
    """
    warehouse = Warehouse.scratch(spark, "new-column")
    draft = warehouse.draft()
    image_schema = StructType(
        [*ROW_IMAGE_SCHEMA, StructField(name, DataType.fromDDL(kind))]
    )
    events = ingest_messages(draft, read_messages(spark, data_dir), image=image_schema)

    first_change_id = (
        events.where(isnotnull(f"after.{name}")).agg(F.min("change_id")).first()[0]
    )
    uses_new_schema = (
        lit(False) if first_change_id is None else col("change_id") >= first_change_id
    )
    merge_into_external_history(
        draft, read_history(spark, data_dir), events.where(~uses_new_schema)
    )
    draft.publish()

    draft = warehouse.draft()
    evolved_table = add_tracked_field(draft, HISTORY, events, name)
    merge_events(draft, events.where(uses_new_schema), evolved_table)
    return evolved_table.read(draft.publish())


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each trip a contiguous timeline and one current version; return the stored history."""
    draft = Warehouse.scratch(spark, "repair").draft()
    repair_history(draft, read_history(spark, data_dir))
    return draft.publish().read(PLAIN_HISTORY)


def history_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving events that a merge would ignore and return the stored history."""
    history = read_history(spark, data_dir)
    changes = read_changes(spark, data_dir)
    backfilled_history = timeline.backfill(history, changes, TRIP_SPEC)
    return Warehouse.scratch(spark, "backfill").save(PLAIN_HISTORY, backfilled_history)


def history_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime | str = "2025-02-01"
) -> DataFrame:
    """Archive the versions closed at or before ``cutoff`` and return the remaining history.

    For a valid history, point-in-time queries at or after the cutoff are unaffected.
    """
    draft = Warehouse.scratch(spark, "retention").draft()
    archive_versions(draft, read_history(spark, data_dir), instant(cutoff))
    return draft.publish().read(PLAIN_HISTORY)
