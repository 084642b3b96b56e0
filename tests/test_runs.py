"""Tests for batch runs: ordering, quality gates, idempotency, restart and rollback."""

import shutil

import pytest
from pyspark.sql.functions import col, lit

from annals import settings
from annals.operators.quality import CHECKS, QualityError
from annals.plans import runs
from annals.plans.bronze import BRONZE, ingest_batch
from annals.plans.fact import FACT, LIVE_FACT, load_fact, upsert_batch
from annals.plans.gold import HISTORY
from annals.plans.ledger import ledger
from annals.plans.silver import SILVER
from annals.sources import batches
from annals.sources.batches import (
    BatchFeed,
    BatchOrderError,
    last_batch,
    rollback_last_batch,
)
from annals.sources.tables import SchemaError
from annals.sources.warehouse import Draft, Warehouse
from annals.trips import read_table
from tests.support import (
    to_multiset,
    configured,
    event,
    collect_fare_history,
    make_feed_df,
    make_history_df,
    collect_sorted,
    trip,
    version,
)

FINAL_HISTORY = [
    ("a", 10, 20, 1.0, False),
    ("a", 20, None, 2.0, True),
    ("b", 10, 30, 1.0, False),
    ("b", 30, None, 3.0, True),
]


@pytest.fixture(scope="module")
def feed(spark):
    """Return a feed of three batches, the last of which contains a no-op update."""
    events = [
        event(1, 10, trip("a", 1.0), op="c"),
        event(1, 10, trip("b", 1.0), op="c"),
        event(5, 20, trip("a", 2.0), before=trip("a", 1.0)),
        event(9, 30, trip("b", 3.0), before=trip("b", 1.0)),
        event(9, 30, trip("a", 2.0), before=trip("a", 2.0)),
    ]
    return BatchFeed(make_feed_df(spark, *events))


@pytest.fixture(scope="module")
def template(spark, tmp_path_factory, odd_dir, feed):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("template")))
    load_fact(warehouse, read_table(spark, odd_dir, "source_trips"))
    for batch_id in (1, 5):
        runs.run_batch(warehouse, feed, batch_id)
    return warehouse.root.path


@pytest.fixture
def started(warehouse, template):
    """Return a warehouse preloaded with the fact table and the first two batches."""
    shutil.copytree(template, warehouse.root.path)
    return warehouse


def collect_release_rows(release):
    tables = [release.read(BRONZE), release.read(SILVER), HISTORY.read(release)]
    return [to_multiset(table) for table in [*tables, ledger(release)]]


def test_rerunning_latest_batch_is_idempotent(started, feed):
    rows_before = collect_release_rows(started.latest())
    runs.run_batch(started, feed, 5)
    assert collect_release_rows(started.latest()) == rows_before


def test_first_batch_resets_all_tables_except_fact(started, feed):
    fact_files = started.latest().tables[FACT]
    runs.run_batch(started, feed, 1)
    assert collect_release_rows(started.latest()) == collect_release_rows(
        started.release(2)
    )
    assert started.latest().tables[FACT] == fact_files


def test_feed_with_expired_batches_does_not_reset_tables(started, feed):
    runs.run_pending(started, BatchFeed(feed.rows.where("batch_id = 9")))
    assert collect_fare_history(HISTORY.read(started.latest())) == FINAL_HISTORY
    with pytest.raises(BatchOrderError, match="older"):
        runs.run_batch(started, BatchFeed(feed.rows.where("batch_id >= 5")), 5)


def test_feed_paginates_batch_ids(spark, monkeypatch):
    monkeypatch.setattr(batches, "_IDS_PER_QUERY", 3)
    large_feed = BatchFeed(spark.range(0, 1_000_000, 2).toDF("batch_id"))
    assert list(large_feed.ids(after=999_986)) == list(range(999_988, 1_000_000, 2))
    assert [large_feed.previous(batch_id) for batch_id in (0, 500_000)] == [
        None,
        499_998,
    ]


def test_run_compacts_files_and_ledger_at_configured_interval(spark, started, feed):
    with configured(spark, {settings.COMPACTION_INTERVAL.name: 3}):
        runs.run_pending(started, feed)
    release = started.latest()
    assert max(len(files.folders) for files in release.tables.values()) == 1
    assert "ledger" not in release.notes
    assert collect_sorted(ledger(release), "batch_id", "bronze_rows") == [
        (1, 2),
        (5, 3),
        (9, 5),
    ]
    assert collect_fare_history(HISTORY.read(release)) == FINAL_HISTORY


def test_batches_merge_into_imported_history(spark, warehouse, feed):
    conflicting_versions = [version("a", 7.0, 2), version("a", 8.0, 4)]
    runs.import_history(
        warehouse, make_history_df(spark, *conflicting_versions, version(None, 1.0, 4))
    )
    for _ in range(2):
        runs.run_batch(warehouse, feed, 1)
    assert collect_fare_history(HISTORY.read(warehouse.latest())) == [
        ("a", 2, 4, 7.0, False),
        ("a", 4, 10, 8.0, False),
        ("a", 10, None, 1.0, True),
        ("b", 10, None, 1.0, True),
    ]
    assert collect_sorted(ledger(warehouse.latest()), "inserted", "replaced") == [
        (1, 1)
    ]
    with pytest.raises(BatchOrderError):
        runs.import_history(warehouse, make_history_df(spark, *conflicting_versions))


def test_loading_fact_table_resets_all_layers(spark, started, odd_dir):
    load_fact(started, read_table(spark, odd_dir, "source_trips"))
    assert [*started.latest().tables] == [FACT]
    assert last_batch(started.latest()) is None


@pytest.mark.parametrize("batch_id", [5, 9, 7])
def test_out_of_order_batch_is_rejected(warehouse, feed, batch_id):
    with pytest.raises(BatchOrderError):
        runs.run_batch(warehouse, feed, batch_id)
    assert warehouse.latest().number == 0


def test_failed_check_is_reported_and_blocks_publish(started, feed):
    release_number_before = started.latest().number
    with pytest.raises(QualityError, match=r"batch 9: real_changes \(1 violations\)"):
        runs.run_pending(started, feed, enforce=CHECKS)
    assert started.latest().number == release_number_before


def test_restart_reprocesses_only_the_interrupted_batch(
    spark, started, feed, monkeypatch
):
    def fail_publish(_):
        raise ConnectionError("stopped with all tables written")

    release_before = started.latest()
    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(Draft, "publish", fail_publish)
        runs.run_pending(started, feed)

    restarted = Warehouse(spark, started.root.path)
    assert restarted.latest().tables == release_before.tables
    runs.run_pending(restarted, feed)
    assert restarted.latest().number == release_before.number + 1
    assert collect_fare_history(HISTORY.read(restarted.latest())) == FINAL_HISTORY
    assert restarted.latest().read(BRONZE).count() == 5


def test_rolled_back_batches_can_be_reprocessed(started, feed):
    runs.compact_history(started)
    assert collect_release_rows(rollback_last_batch(started)) == collect_release_rows(
        started.release(2)
    )
    assert [*rollback_last_batch(started).tables] == [FACT]
    with pytest.raises(BatchOrderError):
        rollback_last_batch(started)
    runs.run_pending(started, feed)
    assert collect_fare_history(HISTORY.read(started.latest())) == FINAL_HISTORY
    merge_counts = collect_sorted(
        ledger(started.latest()), "batch_id", "inserted", "replaced"
    )
    assert merge_counts == [(1, 2, 0), (5, 0, 1), (9, 0, 1)]


def test_reingest_overwrites_only_that_batch_unless_it_is_the_first(warehouse, feed):
    for batch_id in feed.ids():
        ingest_batch(warehouse, feed, batch_id)
    redelivered_feed = BatchFeed(feed.rows.withColumn("ts_ms", col("ts_ms") + 1))
    ingest_batch(warehouse, redelivered_feed, 5)
    assert collect_sorted(warehouse.latest().read(BRONZE), "ts_ms") == [
        (10,),
        (10,),
        (21,),
        (30,),
        (30,),
    ]
    ingest_batch(warehouse, redelivered_feed, 1)
    assert collect_sorted(warehouse.latest().read(BRONZE), "ts_ms") == [(11,), (11,)]


def test_upserts_are_order_independent_and_idempotent(warehouse, feed):
    for batch_id in (9, 1, 5, 1):
        upsert_batch(warehouse, feed, batch_id)
    latest_df = LIVE_FACT.read(warehouse.latest())
    assert collect_sorted(latest_df, "trip_id", "fare_amount") == [
        ("a", 2.0),
        ("b", 3.0),
    ]


@pytest.mark.parametrize(
    "damage",
    [
        lambda image: image.dropFields("pickup_zip"),
        lambda image: image.withField("tip", lit(1)),
    ],
    ids=["missing_field", "extra_field"],
)
def test_ingest_rejects_before_image_schema_mismatch(warehouse, feed, damage):
    invalid_feed = BatchFeed(feed.rows.withColumn("before", damage(col("before"))))
    with pytest.raises(SchemaError, match="before"):
        ingest_batch(warehouse, invalid_feed, 1)
