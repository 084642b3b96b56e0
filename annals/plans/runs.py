"""Batch pipeline orchestration with quality gates, idempotent retries, resume and rollback.

A batch writes all its tables into one draft, which is published only if the checks pass. All state
is stored in the warehouse, so any scheduler can call :func:`run_batch`.
"""

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, lit, nullif
from pyspark.sql.types import LongType, StringType

from annals.operators.events import flatten, to_changes, get_invalid_events
from annals.operators.history_table import HistoryTable
from annals.operators.layout import compact_if_due
from annals.operators.quality import (
    CHECKS,
    CheckInputs,
    QualityBaseline,
    QualityError,
    Report,
    require_min_rows,
    require_single_current,
    run_checks,
)
from annals.plans.bronze import (
    SOURCE_PRECEDENCE,
    REJECTED_EVENTS,
    to_bronze,
    get_image_schema,
    write_bronze,
)
from annals.plans.fact import FACT, load_fact
from annals.plans.gold import (
    HISTORY,
    HISTORY_BY_BATCH,
    PLAIN_HISTORY,
    merge_events,
    repair_history,
)
from annals.plans.ledger import (
    VALIDATION_COUNT_COLUMNS,
    record_batch,
    ledger,
    refresh_row_counts,
    sizes,
)
from annals.plans.revenue import REVENUE, refresh_revenue
from annals.plans.silver import SILVER
from annals.session import run_concurrently
from annals.sources.batches import (
    FEED,
    Batch,
    BatchFeed,
    BatchOrderError,
    begin_step,
    get_latest_batch,
    progress,
    rollback_last_batch,
)
from annals.sources.tables import empty_table, schema_of, create_local_df
from annals.sources.warehouse import Draft, Release, Warehouse
from annals.trips import (
    FLAT_COLUMNS,
    ROW_IMAGE_SCHEMA,
    TABLE_SCHEMAS,
    TRIP_SPEC,
    read_change_feed,
    read_table,
)

log = logging.getLogger(__name__)

# No-op events do not corrupt the history, so by default they are only reported.
STRUCTURAL_CHECKS = tuple(name for name in CHECKS if name != "real_changes")

# Each version opened by a batch has lineage columns that identify its source event.
_TRIP_WITH_LINEAGE = replace(
    TRIP_SPEC.carrying("source", "change_id", "batch_id", "backfilled"),
    tie_break=("precedence", "change_id"),
)
_IMPORT_STEP = "adoption"
_GATE_RESULTS_SCHEMA = schema_of(
    batch_id=LongType(),
    status=StringType(),
    no_change_rows=LongType(),
    history_rows=LongType(),
)


def get_added_columns(release: Release) -> list[str]:
    """Return the tracked columns added to this warehouse beyond the base trip schema."""
    return [
        name
        for name in get_image_schema(release).names
        if name not in ROW_IMAGE_SCHEMA.names
    ]


def get_live_history(release: Release) -> HistoryTable:
    """Return the history table that batches merge into, including lineage and added columns."""
    return HistoryTable(
        HISTORY.name, _TRIP_WITH_LINEAGE.tracking(*get_added_columns(release))
    )


def to_live_changes(release: Release, bronze: DataFrame) -> DataFrame:
    """Convert bronze events to changes for the table returned by :func:`get_live_history`."""
    source_rank = nullif(
        array_position(lit([*SOURCE_PRECEDENCE]), col("source")), lit(0)
    )
    return to_changes(bronze, get_live_history(release).spec).withColumns(
        {
            "precedence": coalesce(source_rank, lit(len(SOURCE_PRECEDENCE) + 1)),
            "backfilled": lit(False),
        }
    )


def empty_bronze_df(release: Release) -> DataFrame:
    """Return an empty DataFrame with this warehouse's bronze schema."""
    empty_events = empty_table(release.spark, TABLE_SCHEMAS["trip_changes"])
    return to_bronze(empty_events, Batch(FEED, 0), get_image_schema(release))


def run_batch(
    warehouse: Warehouse,
    feed: BatchFeed,
    batch_id: int,
    enforce: Collection[str] = STRUCTURAL_CHECKS,
    compact: bool = False,
) -> Report:
    """Process one batch through bronze, silver, history and the quality checks.

    The feed's first batch resets these tables, and rerunning the latest batch is idempotent.
    Any other batch is rejected until the previous one is complete. If a check in ``enforce``
    fails, a ``QualityError`` is raised and nothing from the batch is published.
    """
    draft = feed.begin(warehouse, batch_id, keep=[FACT])
    with feed.reading(batch_id) as events:
        bronze = write_bronze(draft, events, get_latest_batch(draft))
    return finish_batch(draft, bronze, enforce, compact)


def finish_batch(
    draft: Draft,
    bronze: DataFrame,
    enforce: Collection[str],
    compact: bool = False,
    **validation_counts: int,
) -> Report:
    """Load a draft's new bronze events into silver and history, run the checks, and publish.

    The checks cover exactly the rows that the batch wrote. Small files are compacted periodically;
    ``compact`` also rewrites and clusters the whole history.
    """
    batch = get_latest_batch(draft)
    added_columns = get_added_columns(draft)
    history = get_live_history(draft)
    # The merge reads bronze, since silver lacks the source and position that break ties.
    silver, written_versions, _ = run_concurrently(
        draft.spark,
        lambda: draft.append(SILVER, flatten(bronze, [*FLAT_COLUMNS, *added_columns])),
        lambda: history.merge(draft, to_live_changes(draft, bronze)),
        lambda: draft.append(REJECTED_EVENTS, get_invalid_events(bronze, TRIP_SPEC)),
    )

    is_new = (col("source") == batch.source) & (col("batch_id") == batch.batch_id)
    baseline = QualityBaseline(
        sizes(draft)["history_rows"], sizes(draft)["current_rows"], is_new
    )
    check_inputs = CheckInputs(bronze, silver, written_versions, baseline)
    report = run_checks(
        check_inputs, TRIP_SPEC.tracking(*added_columns), batch.batch_id
    )
    report.enforce(enforce)
    for check, violations in report.violations.items():
        if violations:
            log.warning("%s: check %s has %d violations", batch, check, violations)

    if REVENUE in draft.tables:
        refresh_revenue(draft, written_versions.where(is_new | ~col("is_current")))
    record_batch(draft, report.counts, **validation_counts)
    compact_if_due(draft)
    if compact:
        history.compact(draft)
    draft.publish()
    return report


def run_pending(
    warehouse: Warehouse,
    feed: BatchFeed,
    enforce: Collection[str] = STRUCTURAL_CHECKS,
    compact: bool = False,
) -> None:
    """Run all unprocessed batches, resuming after an interruption or failure."""
    for batch_id in feed.pending(warehouse):
        run_batch(warehouse, feed, batch_id, enforce, compact)


def run_all(
    warehouse: Warehouse,
    source: DataFrame,
    feed: BatchFeed,
    enforce: Collection[str] = STRUCTURAL_CHECKS,
) -> Release:
    """Rebuild all layers from scratch, then compact and cluster the history."""
    require_min_rows(load_fact(warehouse, source))
    create_history(warehouse)
    run_pending(warehouse, feed, enforce)
    return compact_history(warehouse)


def import_history(warehouse: Warehouse, history: DataFrame) -> Release:
    """Import another loader's history as the initial state, repairing it to pass the checks."""
    draft = begin_step(warehouse, _IMPORT_STEP)
    if [*progress(draft)] != [_IMPORT_STEP]:
        raise BatchOrderError("a history can only be adopted before the first batch")
    repair_history(draft, history)
    null_id = lit(None).cast("long")
    lineage = {"source": lit(_IMPORT_STEP), "change_id": null_id, "batch_id": null_id}
    repaired = draft.read(PLAIN_HISTORY).withColumns(
        lineage | {"backfilled": lit(False)}
    )
    draft.drop(PLAIN_HISTORY)
    get_live_history(draft).take_over(
        draft, repaired, to_live_changes(draft, empty_bronze_df(draft))
    )
    refresh_row_counts(draft)
    return draft.publish()


def create_history(warehouse: Warehouse, table: HistoryTable | None = None) -> None:
    """Publish an empty history table if it does not exist. Defaults to :func:`get_live_history`."""
    draft = warehouse.draft()
    table = table or get_live_history(draft)
    if not table.exists(draft):
        table.create(draft, to_live_changes(draft, empty_bronze_df(draft)))
        draft.publish()


def compact_history(warehouse: Warehouse) -> Release:
    draft = warehouse.draft()
    HISTORY.compact(draft)
    return draft.publish()


def stage_merge(
    warehouse: Warehouse, feed: BatchFeed, batch_id: int, table: HistoryTable
) -> Draft:
    """Merge one batch into only the history and its quarantine table, without publishing."""
    draft = feed.begin(warehouse, batch_id)
    with feed.reading(batch_id) as events:
        merge_events(draft, events, table)
    compact_if_due(draft)
    return draft


def merge_pending(
    warehouse: Warehouse, feed: BatchFeed, table: HistoryTable = HISTORY
) -> None:
    """Merge all pending batches into a history-only warehouse, publishing after each batch."""
    for batch_id in feed.pending(warehouse):
        stage_merge(warehouse, feed, batch_id, table).publish()


def full_run_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw trips and change batches; return the validated history."""
    source = read_table(spark, data_dir, "source_trips")
    feed = BatchFeed(read_change_feed(spark, data_dir))
    return HISTORY.read(run_all(Warehouse.scratch(spark, "full-run"), source, feed))


def batch_entry_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each batch separately, repeating the last to simulate a retry; return the ledger.

    The minimum row check is not enforced, since the ledger already reports the history's row count.
    """
    feed = BatchFeed(read_change_feed(spark, data_dir))
    warehouse = Warehouse.scratch(spark, "ledger")
    enforce = [name for name in STRUCTURAL_CHECKS if name != "minimum_rows"]
    for batch_id in feed.ids_with_retry():
        run_batch(warehouse, feed, batch_id, enforce)
    return ledger(warehouse.latest()).drop("source", *VALIDATION_COUNT_COLUMNS)


def gate_stops_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce every check and return each batch's status: ``passed``, ``failed`` or ``skipped``."""
    feed = BatchFeed(read_change_feed(spark, data_dir))
    warehouse = Warehouse.scratch(spark, "gated-run")
    failed = []
    try:
        run_pending(warehouse, feed, enforce=CHECKS)
    except QualityError as error:
        log.error("run stopped: %s", error)
        report = error.report
        failed.append(
            {"batch_id": report.batch_id, "status": "failed", **vars(report.counts)}
        )
    passed = ledger(warehouse.latest()).withColumn("status", lit("passed"))
    results = passed.select(*_GATE_RESULTS_SCHEMA.names).unionByName(
        create_local_df(spark, failed, _GATE_RESULTS_SCHEMA)
    )
    batches = feed.rows.select("batch_id").distinct()
    return batches.join(results, "batch_id", "left").fillna({"status": "skipped"})


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash during the last batch, restart, and return the recovered history.

    The interrupted merge has written its versions but not published its release, so readers still
    see the previous batch. The restart recovers its state from the warehouse path alone.
    """
    table = HISTORY_BY_BATCH
    feed = BatchFeed(read_change_feed(spark, data_dir))
    warehouse = Warehouse.scratch(spark, "restart")
    last_batch_id = feed.highest()
    create_history(warehouse, table)
    for batch_id in feed.ids():
        draft = stage_merge(warehouse, feed, batch_id, table)
        if batch_id != last_batch_id:
            draft.publish()

    reopened_warehouse = Warehouse(spark, warehouse.root.path)
    merge_pending(reopened_warehouse, feed, table)
    history = table.read(reopened_warehouse.latest())
    require_single_current(history, TRIP_SPEC.key)
    return history.select(*TRIP_SPEC.history_columns, "batch_id")


def history_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and publish every batch, roll back the last, and return the restored history."""
    warehouse = Warehouse.scratch(spark, "rollback")
    create_history(warehouse, HISTORY)
    merge_pending(warehouse, BatchFeed(read_change_feed(spark, data_dir)))
    release = warehouse.latest()
    return HISTORY.read(
        rollback_last_batch(warehouse) if get_latest_batch(release) else release
    )
