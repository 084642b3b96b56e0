"""Revenue per pickup date and zip, updated incrementally from each batch's history changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, to_date, when, zeroifnull

from annals.operators.events import to_changes
from annals.plans.gold import HISTORY, HISTORY_BY_BATCH, merge_events
from annals.sources.batches import BatchFeed, begin_step, get_latest_batch
from annals.sources.warehouse import Draft, Release, Warehouse
from annals.trips import read_change_feed

# Current totals per group, and a log of each group's totals after every batch that affected it.
REVENUE = "revenue"
REVENUE_LOG = "revenue_log"

# A fare of at least this magnitude is treated as invalid: it counts as a trip but not as revenue.
MAX_FARE = 1_000_000


def start_revenue(warehouse: Warehouse) -> Release:
    """Initialize the revenue table from the current versions. Every later batch refreshes it."""
    draft = begin_step(warehouse, REVENUE)
    rebuild_revenue(draft)
    return draft.publish()


def rebuild_revenue(draft: Draft) -> None:
    totals = _totals(_revenue_deltas(HISTORY.read_current(draft))).drop("touched")
    draft.create(
        REVENUE_LOG, _with_batch_columns(draft, draft.replace(REVENUE, totals)).schema
    )


def refresh_revenue(draft: Draft, versions: DataFrame) -> None:
    """Add the versions opened by the draft's batch to the totals, and subtract those it closed.

    The history is not read. Totals are decimals, so they never drift from a full recomputation.
    """
    stored_totals = draft.read(REVENUE)
    totals = _totals(
        stored_totals.unionByName(_revenue_deltas(versions), allowMissingColumns=True)
    )
    target_tables = when(col("touched"), lit([REVENUE, REVENUE_LOG])).otherwise(
        lit([REVENUE])
    )
    routed = _with_batch_columns(draft, totals).withColumn(
        "output", explode(target_tables)
    )
    columns_by_table = {
        name: draft.tables[name].schema.names for name in (REVENUE, REVENUE_LOG)
    }
    written = draft.split(REVENUE, routed, "output", columns_by_table)
    draft.replace(REVENUE, written[REVENUE])
    draft.append(REVENUE_LOG, written[REVENUE_LOG])


def revenue_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and refresh the revenue table; return each group's totals after each batch.

    History and revenue are published in the same release, so a retried batch is not double-counted.
    """
    table = HISTORY_BY_BATCH
    feed = BatchFeed(read_change_feed(spark, data_dir))
    warehouse = Warehouse.scratch(spark, "revenue")
    draft = begin_step(warehouse, REVENUE)
    table.create(draft, to_changes(feed.rows, table.spec))
    rebuild_revenue(draft)
    draft.publish()
    for batch_id in feed.ids():
        draft = feed.begin(warehouse, batch_id)
        with feed.reading(batch_id) as events:
            written_versions = merge_events(draft, events, table)
        is_new = col("batch_id") == batch_id
        refresh_revenue(draft, written_versions.where(is_new | ~col("is_current")))
        draft.publish()
    revenue_log = warehouse.latest().read(REVENUE_LOG).drop("source")
    return revenue_log.withColumn("total_fare", F.round("total_fare", 6).cast("double"))


def _revenue_deltas(versions: DataFrame) -> DataFrame:
    sign = when(col("is_current"), 1).otherwise(-1)
    fare = col("fare_amount")
    return versions.select(
        to_date("tpep_pickup_datetime").alias("pickup_date"),
        "pickup_zip",
        sign.cast("long").alias("trips"),
        when(F.abs(fare) < MAX_FARE, sign * fare)
        .cast("decimal(38,18)")
        .alias("total_fare"),
        lit(True).alias("touched"),
    )


def _totals(df: DataFrame) -> DataFrame:
    return df.groupBy("pickup_date", "pickup_zip").agg(
        F.sum("trips").alias("trips"),
        zeroifnull(F.sum("total_fare")).alias("total_fare"),
        bool_or("touched").alias("touched"),
    )


def _with_batch_columns(draft: Draft, totals: DataFrame) -> DataFrame:
    source, batch_id = get_latest_batch(draft)
    batch_columns = lit(source).alias("source"), lit(batch_id).cast("long").alias(
        "batch_id"
    )
    return totals.select(*batch_columns, "*")
