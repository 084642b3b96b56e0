"""Maintenance operations that run on the live history table between batches.

Each step is published atomically and can be rolled back like a batch.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from annals.functions.epoch import instant
from annals.operators.events import IMAGES
from annals.plans.bronze import BRONZE, REJECTED_EVENTS
from annals.plans.ledger import refresh_row_counts
from annals.plans.runs import (
    to_live_changes,
    get_live_history,
    empty_bronze_df,
    run_batch,
)
from annals.plans.silver import SILVER
from annals.sources.batches import BatchFeed, begin_step
from annals.sources.warehouse import Draft, Warehouse
from annals.trips import TRIP_SPEC, read_change_feed


def backfill_history(warehouse: Warehouse) -> None:
    """Backfill a version for each bronze event that predates its trip's current version.

    This restores the late-arriving or superseded events that the merges skipped. The new versions
    are marked ``backfilled``, and the operation is idempotent.
    """
    with _maintenance_step(warehouse) as draft:
        get_live_history(draft).backfill(
            draft, to_live_changes(draft, draft.read(BRONZE))
        )
        refresh_row_counts(draft)


def archive_history(warehouse: Warehouse, cutoff: datetime | str) -> None:
    """Archive the versions that ended at or before ``cutoff``. Later results are unaffected."""
    with _maintenance_step(warehouse) as draft:
        get_live_history(draft).archive(draft, instant(cutoff))
        refresh_row_counts(draft)


def add_tracked_column(warehouse: Warehouse, name: str, data_type: str) -> None:
    """Add a tracked column to all layers without rewriting any files.

    The column is null in all existing rows, and in later events that omit it.
    """
    null_value = lit(None).cast(data_type)
    extended_images = {
        image: col(image).withField(name, null_value) for image in IMAGES
    }
    columns_by_table = {
        BRONZE: extended_images,
        REJECTED_EVENTS: extended_images,
        SILVER: {name: null_value},
    }
    with _maintenance_step(warehouse) as draft:
        for table in columns_by_table.keys() & draft.tables.keys():
            draft.widen(
                table, draft.read(table).withColumns(columns_by_table[table]).schema
            )
        get_live_history(draft).add_columns(
            draft, to_live_changes(draft, empty_bronze_df(draft))
        )


def history_upkeep_run(
    spark: SparkSession, data_dir: str, cutoff: datetime | str = "2025-03-17"
) -> DataFrame:
    """Run all batches, backfilling, archiving and adding a column before the last one.

    The history is compacted after every merge. All versions are returned, with ``backfilled`` and
    ``archived`` flags.
    """
    feed = BatchFeed(read_change_feed(spark, data_dir))
    warehouse = Warehouse.scratch(spark, "upkeep")
    last_batch_id = feed.highest()
    for batch_id in feed.ids():
        if batch_id != last_batch_id:
            run_batch(warehouse, feed, batch_id, compact=True)
    backfill_history(warehouse)
    archive_history(warehouse, cutoff)
    add_tracked_column(warehouse, "tip_amount", "double")
    if last_batch_id is not None:
        run_batch(warehouse, feed, last_batch_id, compact=True)

    release = warehouse.latest()
    history = get_live_history(release)
    unarchived = history.read(release).withColumn("archived", lit(False))
    all_versions = unarchived.unionByName(
        release.read(history.archived).withColumn("archived", lit(True))
    )
    columns = TRIP_SPEC.tracking("tip_amount").history_columns
    return all_versions.select("change_id", *columns, "backfilled", "archived")


@contextmanager
def _maintenance_step(warehouse: Warehouse) -> Iterator[Draft]:
    draft = begin_step(warehouse, "upkeep")
    draft.create(BRONZE, empty_bronze_df(draft).schema)
    get_live_history(draft).create(
        draft, to_live_changes(draft, empty_bronze_df(draft))
    )
    yield draft
    draft.publish()
