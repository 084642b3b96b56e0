"""History rewrites and conversions are lossless, and every rejected row is quarantined."""

from itertools import chain
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from annals import settings
from annals.functions.epoch import instant
from annals.operators import integrity, snapshots, timeline
from annals.operators.asof import as_of
from annals.operators.events import to_changes
from annals.operators.layout import file_count
from annals.plans import bronze, capture, gold
from annals.sources.warehouse import Warehouse
from annals.trips import (
    TRIP_SPEC,
    TRIP_SPEC_WITH_DELETES,
    read_changes,
    read_change_feed,
    read_history,
    read_table,
)
from tests.support import (
    assert_same_rows,
    to_multiset,
    configured,
    make_history_df,
    version,
)


@pytest.fixture(scope="module")
def damaged(spark, odd_dir):
    return read_history(spark, odd_dir)


@pytest.fixture(scope="module")
def repair(spark, tmp_path_factory, damaged):
    draft = Warehouse(spark, str(tmp_path_factory.mktemp("repair"))).draft()
    gold.repair_history(draft, damaged)
    return draft.publish()


def test_compaction_enables_file_skipping_by_trip_and_time(
    spark, warehouse, sample_dir
):
    history_df = read_history(spark, sample_dir)
    fragmented_df = warehouse.save(gold.PLAIN_HISTORY, history_df.repartition(60))
    with configured(spark, {settings.FILE_BYTES.name: 16 * 1024}):
        compacted_df = gold.compact_plain_history(warehouse)

    assert 16 < file_count(compacted_df) < file_count(fragmented_df)
    assert (
        to_multiset(compacted_df)
        == to_multiset(history_df)
        == to_multiset(fragmented_df)
    )
    files = [pq.read_table(urlparse(file).path) for file in compacted_df.inputFiles()]
    for column in ("trip_id", "valid_from"):
        values = list(
            filter(None, (file[column].drop_null().to_pylist() for file in files))
        )
        ranges = [(min(file_values), max(file_values)) for file_values in values]
        files_scanned = [
            sum(low <= value <= high for low, high in ranges)
            for value in chain(*values)
        ]
        assert max(files_scanned) < len(files) / 2


def test_repair_keeps_or_quarantines_every_row(damaged, repair):
    repaired_df = repair.read(gold.PLAIN_HISTORY)
    rejected_df = repair.read(gold.REJECTED_VERSIONS)
    columns = [*TRIP_SPEC.columns, "valid_from"]
    combined_df = repaired_df.select(*columns).unionByName(rejected_df.select(*columns))
    assert_same_rows(combined_df, damaged.select(*columns))


def test_repair_passes_integrity_checks_and_is_idempotent(repair):
    repaired_df = repair.read(gold.PLAIN_HISTORY)
    for audit in (
        integrity.current_violations,
        integrity.row_defects,
        integrity.gaps_and_overlaps,
    ):
        assert audit(repaired_df, TRIP_SPEC.key).isEmpty()
    rerun_df = (
        integrity.repair(repaired_df, TRIP_SPEC).where("reason IS NULL").drop("reason")
    )
    assert_same_rows(rerun_df, repaired_df)


def test_backfill_is_idempotent(spark, odd_dir):
    backfilled_df = gold.history_late_backfill(spark, odd_dir)
    assert not backfilled_df.where("backfilled").isEmpty()
    rerun_df = timeline.backfill(
        backfilled_df.drop("backfilled"), read_changes(spark, odd_dir), TRIP_SPEC
    )
    assert_same_rows(rerun_df.drop("backfilled"), backfilled_df.drop("backfilled"))


def test_archiving_preserves_rows_and_state_as_of_cutoff(warehouse, repair):
    history_df = repair.read(gold.PLAIN_HISTORY)
    cutoff = instant("2025-02-15")
    draft = warehouse.draft()
    gold.archive_versions(draft, history_df, cutoff)
    retained_df = draft.read(gold.PLAIN_HISTORY)
    archived_df = draft.read(gold.ARCHIVED_VERSIONS)
    assert not archived_df.isEmpty()
    assert_same_rows(retained_df.unionByName(archived_df), history_df)
    assert_same_rows(
        as_of(retained_df, TRIP_SPEC, cutoff), as_of(history_df, TRIP_SPEC, cutoff)
    )


def test_history_round_trips_through_change_events(spark):
    history_df = make_history_df(
        spark,
        version("changed", 1.0, 10, 20),
        version("changed", None, 20),
        version("returned", 1.0, 10, 20),
        version("returned", 1.0, 30),
        version("deleted", 1.0, -5, 20),
    )
    changes_df = to_changes(
        snapshots.history_events(history_df, TRIP_SPEC), TRIP_SPEC_WITH_DELETES
    )
    changes_df = changes_df.withColumnRenamed("ts_ms", "change_id")
    assert_same_rows(
        timeline.every_change(changes_df, TRIP_SPEC_WITH_DELETES).drop("deleted"),
        history_df,
    )


def test_validation_routes_events_unchanged_to_bronze_or_quarantine(
    spark, warehouse, odd_dir
):
    draft = warehouse.draft()
    events_df = read_change_feed(spark, odd_dir)
    bronze.validate_and_route_events(draft, events_df, bronze.rejection_reason())
    rejected_df = (
        draft.read(bronze.REJECTED_EVENTS).where("reason IS NOT NULL").drop("reason")
    )
    assert_same_rows(
        draft.read(bronze.BRONZE).unionByName(rejected_df).drop("source"), events_df
    )


def test_each_adjustment_becomes_an_event_or_is_quarantined(
    spark, warehouse, odd_dir, damaged
):
    draft = warehouse.draft()
    adjustments_df = read_table(spark, odd_dir, "trip_adjustments")
    capture.capture_adjustments(draft, adjustments_df, damaged)
    accepted_df = draft.read(bronze.BRONZE).selectExpr("change_id AS adjustment_id")
    rejected_df = adjustments_df.join(accepted_df, "adjustment_id", "anti")
    quarantined_df = draft.read(capture.REJECTED_ADJUSTMENTS).where(
        "reason IS NOT NULL"
    )
    assert_same_rows(quarantined_df.drop("reason"), rejected_df)
