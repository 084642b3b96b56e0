"""Hot keys are split across tasks without changing the results."""

import random
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import LongType, StringType

from annals import settings
from annals.operators.lookup import Lookup
from annals.operators.ordered import (
    OrderedRows,
    first_following,
    max_preceding,
    last_preceding,
    sum_preceding,
)
from annals.operators.skew import find_hot_keys
from annals.plans.histories import history_bitemporal
from annals.plans.histories_sql import BITEMPORAL_HISTORY
from annals.sources.tables import schema_of, create_local_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    event,
    assign_change_ids,
    trip,
    write_tables,
)

NUM_ROWS = 60_000
SLICE_ROWS = 1_000


def compute_expected_scan(rows):
    rows = sorted(
        rows, key=lambda row: (row["key"], row["place"] is None, row["place"])
    )
    for _, group in groupby(rows, itemgetter("key")):
        group = list(group)
        for index, row in enumerate(group):
            preceding = [r["value"] for r in group[:index] if r["value"] is not None]
            following = [
                r["value"] for r in group[index + 1 :] if r["value"] is not None
            ]
            yield row | {
                "last": preceding[-1] if preceding else None,
                "next": following[0] if following else None,
                "total": sum(preceding) if preceding else None,
                "highest": max(preceding, default=None),
            }


def max_rows_per_task(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


@pytest.fixture
def many_tasks(spark, as_if_large):
    with configured(
        spark,
        {settings.HOT_KEY_ROWS.name: SLICE_ROWS, "spark.sql.shuffle.partitions": 32},
    ):
        yield


def make_skewed_df(spark, order_expr="id"):
    return spark.range(0, NUM_ROWS, 1, 24).selectExpr(
        "if(id % 3 = 0, 'hot', string(id div 5)) AS key",
        f"if(id % 3 = 0, {order_expr}, id) AS place",
    )


@pytest.mark.parametrize("filled_share", [0.01, 0.9], ids=["sparse", "dense"])
@pytest.mark.usefixtures("as_if_large")
def test_scans_are_correct_across_slices(spark, filled_share):
    rng = random.Random(3)
    rows = [
        {
            "key": rng.choice(["hot"] * 4 + ["warm", "", str(rng.randrange(30))]),
            "place": position,
            "value": rng.randrange(-9, 9) if rng.random() < filled_share else None,
        }
        for position in [None, *rng.sample(range(-500, 500), 700)]
    ]
    schema = schema_of(key=StringType(), place=LongType(), value=LongType())
    value = col("value")
    ordered = OrderedRows.of(create_local_df(spark, rows, schema), ["key"], ["place"])
    assert len(ordered.hot.cuts_per_key) == 3
    scanned = ordered.scan(
        last=last_preceding(value), next=first_following(value)
    ).scan(total=sum_preceding(value), highest=max_preceding(value))
    expected = list(compute_expected_scan(rows))
    assert_same_rows(scanned.select(*expected[0]), expected)


@pytest.mark.parametrize("changing_share", [0.03, 0.6], ids=["steady", "restless"])
@pytest.mark.usefixtures("as_if_large")
def test_bitemporal_history_is_correct_across_slices(spark, tmp_path, changing_share):
    rng, events = random.Random(5), []
    for _ in range(900):
        fare = rng.choice([2.0, None]) if rng.random() < changing_share else 1.0
        key = rng.choice(["hot", "hot", "warm", str(rng.randrange(40))])
        events.append(event(rng.randrange(120), rng.randrange(600), trip(key, fare)))
    data_dir = write_tables(tmp_path, trip_changes=assign_change_ids(events))
    assert_matches_sql(
        history_bitemporal(spark, data_dir), BITEMPORAL_HISTORY, data_dir
    )


@pytest.mark.parametrize("place", ["id", "7"], ids=["own_times", "all_copies"])
@pytest.mark.usefixtures("many_tasks")
def test_hot_key_is_split_across_tasks(spark, place):
    ordered = OrderedRows.of(make_skewed_df(spark, place), ["key"], ["place"])
    numbered_df = ordered.scan(earlier=sum_preceding(lit(1))).select("key", "earlier")
    assert max_rows_per_task(numbered_df) < NUM_ROWS / 8
    row_numbers = (
        numbered_df.where("key = 'hot'").toArrow()["earlier"].fill_null(0).to_pylist()
    )
    assert sorted(row_numbers) == list(range(NUM_ROWS // 3))


@pytest.mark.usefixtures("many_tasks")
def test_large_lookup_join_salts_hot_keys(spark):
    skewed_df = make_skewed_df(spark)
    joined_df = Lookup(skewed_df.groupBy("key").count(), ["key"]).join_to(skewed_df)
    assert max_rows_per_task(joined_df) < NUM_ROWS / 8
    assert joined_df.where(f"count = {NUM_ROWS // 3}").count() == NUM_ROWS // 3
    assert joined_df.count() == NUM_ROWS


@pytest.mark.usefixtures("many_tasks")
def test_uniform_distribution_has_no_hot_keys(spark):
    assert (
        find_hot_keys(spark.range(NUM_ROWS).selectExpr("id div 5 AS key"), ["key"])
        is None
    )


def test_lookup_is_small_only_within_both_broadcast_limits(spark):
    assert Lookup(spark.range(100), ["id"]).stored.is_small
    for limit in (settings.BROADCAST_ROWS, settings.BROADCAST_BYTES):
        with configured(spark, {limit.name: 99}):
            assert not Lookup(spark.range(100), ["id"]).stored.is_small
