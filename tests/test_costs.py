"""Test how many rows jobs scan and shuffle on the large-table code paths."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col

from annals import settings
from annals.operators.bloom import bloom_semi_join
from annals.operators.quality import QualityError
from annals.plans import corrections, gold, histories, runs
from annals.plans.fact import load_fact
from annals.plans.gold import HISTORY
from annals.sources.batches import BatchFeed
from annals.sources.tables import create_local_df
from annals.trips import SOURCE_SCHEMA, TABLE_SCHEMAS
from tests.support import (
    at,
    configured,
    event,
    collect_fare_history,
    make_feed_df,
    collect_sorted,
    trip,
)

NUM_TRIPS = 2000


@contextmanager
def recording(spark):
    """Collect the name, description and metrics of each scan or exchange run within the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    nodes = []
    as_java = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava

    def run_marker_query():
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList().last().executionId()

    first_execution_id = run_marker_query() + 1
    yield nodes
    for execution_id in range(first_execution_id, run_marker_query()):
        values = store.executionMetrics(execution_id).mkString("\0").split("\0")
        values = dict(value.split(" -> ", 1) for value in values if value)
        for node in as_java(store.planGraph(execution_id).allNodes()):
            if node.name().startswith(("Scan", "Exchange")):
                metrics = as_java(node.metrics())
                metric_values = {
                    m.name(): values.get(str(m.accumulatorId())) for m in metrics
                }
                nodes.append((node.name(), node.desc(), metric_values))


def total(nodes, metric_name, pattern=""):
    counts = (
        metrics.get(metric_name)
        for _, desc, metrics in nodes
        if re.search(pattern, desc)
    )
    return sum(int(count.replace(",", "")) for count in counts if count)


@pytest.fixture
def loaded(spark, warehouse):
    """Yield a feed with a large first batch already processed and a single-event batch pending."""
    events = [event(1, 10, trip(str(i))) for i in range(NUM_TRIPS)]
    feed = BatchFeed(make_feed_df(spark, *events, event(2, 20, trip("7", 1.0))))
    with configured(spark, {settings.PATCH_FROM_BYTES.name: 0}):
        runs.run_batch(warehouse, feed, 1)
        yield feed


@pytest.mark.parametrize(
    ("job", "table", "passes"),
    [
        (gold.history_repair, "trip_history", 3),
        (histories.history_every_change, "trip_changes", 3),
        (histories.history_bitemporal, "trip_changes", 3),
        (gold.gold_history_merge, "trip_history", 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_input_scans_stay_bounded_with_hot_keys(spark, sample_dir, job, table, passes):
    row_count = spark.read.parquet(f"{sample_dir}/{table}.parquet").count()
    skew_conf = {
        settings.HOT_KEY_ROWS.name: 2,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with configured(spark, skew_conf), recording(spark) as nodes:
        job(spark, sample_dir).write.format("noop").mode("append").save()
    assert (
        0
        < total(nodes, "number of output rows", f"{table}.parquet")
        <= passes * row_count
    )


def test_single_event_batch_does_not_shuffle_unaffected_trips(spark, warehouse, loaded):
    with recording(spark) as nodes:
        counts = runs.run_batch(warehouse, loaded, 2).counts
    assert 0 < total(nodes, "shuffle records written") < 50
    assert (counts.history_rows, counts.current_rows, counts.closed_rows) == (
        NUM_TRIPS + 1,
        NUM_TRIPS,
        1,
    )


def test_rule_matching_does_not_shuffle_all_trips(spark, warehouse):
    trips = [(at(i), at(i + 5), 1.0, 10.0, 7002, 7003) for i in range(NUM_TRIPS)]
    load_fact(
        warehouse,
        create_local_df(
            spark, [dict(zip(SOURCE_SCHEMA.names, r)) for r in trips], SOURCE_SCHEMA
        ),
    )
    schema = TABLE_SCHEMAS["correction_rules"]
    rule = dict(
        zip(schema.names, (1, 1, None, at(10), at(13), "fare_amount", 0.5, 9000))
    )
    with recording(spark) as nodes:
        corrections.run_pending_rules(warehouse, create_local_df(spark, [rule], schema))
    # Deduplicating the fact table by trip is the only full shuffle.
    assert 0 < total(nodes, "shuffle records written") < NUM_TRIPS + 200
    assert (
        collect_sorted(HISTORY.read(warehouse.latest()), "fare_amount") == [(10.5,)] * 3
    )


@pytest.mark.parametrize("part", [HISTORY.settled, HISTORY.heads.name])
def test_duplicate_current_row_fails_quality_check(warehouse, loaded, part):
    draft = warehouse.draft()
    current_df = runs.get_live_history(draft).read_current(draft)
    source_df = current_df if part == HISTORY.settled else draft.read(part)
    draft.append(part, source_df.where("trip_id = '7'"))
    draft.publish()
    with pytest.raises(QualityError, match="single_current"):
        runs.run_batch(warehouse, loaded, 2)


def test_compaction_merges_patch_into_base_table(warehouse, loaded, capsys):
    runs.run_batch(warehouse, loaded, 2)
    patched = warehouse.latest()
    compacted = runs.compact_history(warehouse)
    assert HISTORY.heads.patch in patched.tables.keys() - compacted.tables.keys()
    assert collect_fare_history(HISTORY.read(compacted)) == collect_fare_history(
        HISTORY.read(patched)
    )
    HISTORY.read(compacted).explain()
    assert "Join" not in capsys.readouterr().out


def test_bloom_filter_keeps_all_matches_without_shuffling_large_table(spark):
    keys_df = spark.range(0, 200_000, 200).select(col("id").cast("string"))
    with recording(spark) as nodes:
        filtered_df = bloom_semi_join(
            spark.range(200_000).select(col("id").cast("string")), keys_df, ["id"]
        )
        matched_ids = {int(row.id) for row in filtered_df.collect()}
    assert matched_ids >= set(range(0, 200_000, 200)) and len(matched_ids) < 1010
    assert total(nodes, "shuffle records written") <= 1000
