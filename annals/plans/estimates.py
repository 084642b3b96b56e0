"""Estimates for planning merges. Each is one scan that shuffles sketches instead of rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    to_date,
    xxhash64,
)

from annals.functions.epoch import seconds_between, week_start
from annals.trips import TRIP_SPEC, read_changes, read_change_feed, read_history

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_HLL_BITS = 14

# A trip is a hot key if it has at least 0.5% of a batch's rows. The threshold is halfway between
# that and 0.25%, and the sketch's count error is under 0.1% of a batch, so no hot trip is missed.
_HOT_TRIP_FRACTION = 0.00375
_MAX_HOT_TRIPS = int(1 / 0.0025)
_TRACKED_TRIPS = 3_000
# Top-k sketches are large, so merge them in groups of this many tasks before the per-batch merge.
_TASKS_PER_MERGE = 500

PERCENTILES = (50, 90, 99)
# The relative rank error of each percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000


def approx_changed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts with approximate daily and cumulative distinct trip counts."""
    # Keys are hashed first because the sketch would ignore the empty key.
    daily_sketches = (
        read_changes(spark, data_dir)
        .groupBy(to_date(TRIP_SPEC.time).alias("change_date"))
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg(xxhash64("trip_id"), _HLL_BITS).alias("trips"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_sketch = hll_union_agg("trips").over(Window.orderBy("change_date"))
    return daily_sketches.select(
        "change_date",
        "event_count",
        hll_sketch_estimate("trips").alias("trips_that_day"),
        hll_sketch_estimate(cumulative_sketch).alias("trips_to_date"),
    )


def approx_hot_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that account for at least 0.5% of a batch, with their estimated row counts."""
    sketch = expr(f"approx_top_k_accumulate(trip_id, {_TRACKED_TRIPS})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {_TRACKED_TRIPS})")
    return (
        read_change_feed(spark, data_dir)
        .where("after.trip_id IS NOT NULL")
        .select("batch_id", "after.trip_id")
        .withColumn("tasks", floor(spark_partition_id() / _TASKS_PER_MERGE))
        .groupBy("batch_id", "tasks")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("batch_id")
        .agg(F.sum("rows").alias("batch_rows"), merged_sketch.alias("sketch"))
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {_MAX_HOT_TRIPS}))")
        .where(col("count") >= _HOT_TRIP_FRACTION * col("batch_rows"))
        .selectExpr(
            "batch_id", "item AS trip_id", "batch_rows", "count AS estimated_rows"
        )
    )


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime percentiles of closed versions, in seconds, grouped by start week."""
    lifetime = seconds_between(col("valid_from"), col("valid_to")).cast("double")
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    lifetime_by_percentile = map_from_arrays(lit([*PERCENTILES]), "lifetimes")
    return (
        read_history(spark, data_dir)
        .where("NOT is_current AND valid_to >= valid_from")
        .groupBy(week_start(col("valid_from")).alias("week_start"))
        .agg(
            count("*").alias("versions"),
            percentile_approx(lifetime, probabilities, _RANK_ACCURACY).alias(
                "lifetimes"
            ),
        )
        .select(
            "*", explode(lifetime_by_percentile).alias("percentile", "lifetime_seconds")
        )
        .select("week_start", "percentile", "versions", "lifetime_seconds")
    )
