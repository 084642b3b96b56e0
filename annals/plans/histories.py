"""History table variants, each fully rebuilt from its input in one pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from annals.functions.epoch import from_epoch_ms, to_epoch_ms, week_start
from annals.operators import snapshots
from annals.operators.quality import require_single_current
from annals.operators.bitemporal import bitemporal
from annals.operators.replay import change_feed, replay
from annals.operators.spec import VALIDITY_COLUMNS, HistorySpec
from annals.operators.timeline import every_change
from annals.plans.fact import deduplicate_trips, read_keyed_trips
from annals.plans.gold import PLAIN_HISTORY
from annals.sources.warehouse import Warehouse
from annals.trips import (
    TRIP_SPEC,
    TRIP_SNAPSHOT_SPEC,
    TRIP_SPEC_WITH_DELETES,
    read_changes,
    read_table,
    table_path,
)

USER_STATE = HistorySpec(
    key=["user_id"],
    time="ts",
    tracked=["event_type"],
    carried=["value", "props"],
    tie_break=["event_id", "event_type", "value", "props"],
)
SUPPLY_TERMS = HistorySpec(
    key=["l_partkey", "l_suppkey"],
    time="l_shipdate",
    tracked=["l_discount", "l_tax"],
    tie_break=["l_orderkey", "l_linenumber", "l_discount", "l_tax"],
)


def history_every_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a version for every tracked change, including late ones, with its ``change_id``."""
    history = every_change(
        read_changes(spark, data_dir), TRIP_SPEC.carrying("change_id")
    )
    return _materialize_history(history.select("change_id", *TRIP_SPEC.history_columns))


def history_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch-wise history where a delete closes a trip and a later event reopens it."""
    spec = TRIP_SPEC_WITH_DELETES.carrying("batch_id")
    history = replay(read_changes(spark, data_dir, spec), spec, "batch_id")
    draft = Warehouse.scratch(spark, "history").draft()
    columns = [*TRIP_SPEC.history_columns, "batch_id", "deleted"]
    require_single_current(
        draft.replace(PLAIN_HISTORY, history.select(*columns)), spec.key
    )
    return draft.publish().read(PLAIN_HISTORY)


def history_seeded_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch-wise history with each trip's original values as its first version.

    A fact row is treated as a change at its pickup time. Its ``batch_id`` and ``change_id`` are
    null, and since nulls sort first, it precedes all batches and loses ties.
    """
    fact_trips = read_keyed_trips(spark, data_dir).where(
        "tpep_pickup_datetime IS NOT NULL"
    )
    pickup_time = from_epoch_ms(to_epoch_ms(col("tpep_pickup_datetime")))
    seed_changes = deduplicate_trips(fact_trips).withColumn(TRIP_SPEC.time, pickup_time)
    changes = read_changes(spark, data_dir).unionByName(
        seed_changes, allowMissingColumns=True
    )
    return _materialize_history(replay(changes, TRIP_SPEC, "batch_id"))


def history_overwrite_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch-wise history with pickup and dropoff times overwritten as SCD Type 1."""
    spec = TRIP_SPEC.carrying("batch_id")
    history = replay(
        read_changes(spark, data_dir), spec, "batch_id", overwrite=TRIP_SPEC.carried
    )
    return _materialize_history(history.select(*TRIP_SPEC.history_columns, "batch_id"))


def history_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from full extracts, closing any trip missing from a later extract."""
    extracts = read_table(spark, data_dir, "trip_snapshots")
    return _materialize_history(
        snapshots.build_history_from_extracts(extracts, TRIP_SNAPSHOT_SPEC)
    )


def history_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that each batch inserted, closed or opened as successors."""
    return change_feed(read_changes(spark, data_dir), TRIP_SPEC, "batch_id")


def history_bitemporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bitemporal history with each version's valid time and system time (a batch range).

    To reproduce a report as of batch ``b``, keep the rows with ``known_from_batch <= b`` whose
    ``known_to_batch`` is null or greater than ``b``.
    """
    history = bitemporal(
        read_changes(spark, data_dir), TRIP_SPEC.carrying("change_id"), "batch_id"
    )
    return history.select("change_id", *history.drop("change_id").columns)


def user_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history from each user's latest event per week, reusing the trip merge logic."""
    events = spark.read.parquet(table_path(data_dir, "events"))
    history = replay(
        events.withColumn("week", week_start(col("ts"))), USER_STATE, "week"
    )
    return history.select(
        *USER_STATE.key, *USER_STATE.tracked, *USER_STATE.carried, *VALIDITY_COLUMNS
    )


def supply_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the discount and tax history on a composite key of part and supplier."""
    return every_change(
        spark.read.parquet(table_path(data_dir, "lineitem")), SUPPLY_TERMS
    )


def _materialize_history(history: DataFrame) -> DataFrame:
    return Warehouse.scratch(history.sparkSession, "history").save(
        PLAIN_HISTORY, history
    )
