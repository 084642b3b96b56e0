"""Reports on how corrections changed trips and revenue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from annals.functions import amounts
from annals.functions.compare import any_field_differs, all_not_null, nulls_last, same
from annals.operators.ordered import (
    OrderedRows,
    first_following,
    last_preceding,
    sum_preceding,
)
from annals.operators.spec import HAS_NONEMPTY_VALIDITY
from annals.trips import TRACKED_COLUMNS, TRIP_SPEC, ZIP_COLUMNS, read_history


def merge_contiguous_versions(
    history: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Merge contiguous versions that have equal values in ``columns`` into periods.

    A gap or overlap starts a new period. Each period is derived from its last version using running
    counts, so its rows are never grouped into one task, even if it spans every version of a hot key.
    """
    order_columns = ["valid_from", "valid_to", *columns]
    versions = (
        history.where(all_not_null(*key))
        .where(HAS_NONEMPTY_VALIDITY)
        .select(*key, *order_columns)
    )
    version_end = struct(col("valid_to").alias("time"), *columns)
    version_start = struct(col("valid_from").alias("time"), *columns)
    is_period_start = col("starts")
    version_index = zeroifnull("earlier_versions")
    start_marker = when(
        is_period_start, struct("valid_from", version_index.alias("number"))
    )
    period_start = coalesce(start_marker, "earlier_opening")
    return (
        OrderedRows.distinct(versions, key, order_columns)
        .scan(
            previous=last_preceding(version_end), earlier_versions=sum_preceding(lit(1))
        )
        .with_columns(starts=~version_start.eqNullSafe(col("previous")))
        .scan(
            earlier_periods=sum_preceding(is_period_start.cast("long")),
            earlier_opening=last_preceding(start_marker),
            next_starts=first_following(is_period_start),
        )
        .where(coalesce("next_starts", lit(True)))
        .select(
            *key,
            (zeroifnull("earlier_periods") + is_period_start.cast("long")).alias(
                "period_no"
            ),
            *columns,
            period_start["valid_from"].alias("valid_from"),
            "valid_to",
            (version_index - period_start["number"] + 1).alias("versions"),
        )
    )


def fare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods in which each trip's fare was unchanged."""
    return merge_contiguous_versions(
        read_history(spark, data_dir), TRIP_SPEC.key, ["fare_amount"]
    )


def daily_fares_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of opened, closed and active versions, and the total active fare.

    A version's fare is added on its start date and subtracted on its end date, so the table is
    scanned once and the running totals are computed over one row per day.
    """
    signed_fare = col("fare_amount") * col("sign")
    sign = col("sign")
    overflow = amounts.overflow_part(signed_fare)
    daily_deltas = (
        read_history(spark, data_dir)
        .where(HAS_NONEMPTY_VALIDITY)
        .selectExpr(
            "fare_amount", "stack(2, valid_from, 1, valid_to, -1) AS (time, sign)"
        )
        .where("time IS NOT NULL")
        .groupBy(to_date("time").alias("report_date"))
        .agg(
            count_if(sign > 0).alias("opened"),
            count_if(sign < 0).alias("closed"),
            F.sum(amounts.decimal_part(signed_fare)).alias("exact"),
            F.sum(overflow).alias("oversize"),
            F.sum(when(overflow.isNotNull(), sign)).alias("oversize_versions"),
        )
    )

    def running_total(column: str) -> Column:
        return F.sum(column).over(Window.orderBy("report_date"))

    # Doubles that cancel can leave a rounding error, so drop the sum when no overflowing fare is active.
    active_overflow = when(
        running_total("oversize_versions") > 0, running_total("oversize")
    )
    return daily_deltas.select(
        "report_date",
        "opened",
        "closed",
        (running_total("opened") - running_total("closed")).alias("live_versions"),
        amounts.combine_amount_parts(running_total("exact"), active_overflow).alias(
            "total_fare"
        ),
    )


def fare_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the originally recorded and the current fare revenue per pickup date.

    Trips without exactly one current version are excluded because their current fare is ambiguous.
    """
    current_version = when(
        col("is_current"), struct("tpep_pickup_datetime", "fare_amount")
    )
    first_fare = col("first.fare_amount")
    current_fare = col("current.fare_amount")
    return (
        read_history(spark, data_dir)
        .where("trip_id IS NOT NULL")
        .groupBy("trip_id")
        .agg(
            count_if("is_current").alias("current_rows"),
            F.min(nulls_last(TRIP_SPEC.version_order)).alias("first"),
            F.max(current_version).alias("current"),
        )
        .where("current_rows = 1")
        .groupBy(to_date("current.tpep_pickup_datetime").alias("pickup_date"))
        .agg(
            count("*").alias("trips"),
            count_if(~first_fare.eqNullSafe(current_fare)).alias("restated_trips"),
            amounts.total(first_fare).alias("first_total"),
            amounts.total(current_fare).alias("current_total"),
        )
    )


def trip_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trip's fare, distance and zip changes, and the changes that were reverted."""
    versions = read_history(spark, data_dir).where(
        all_not_null("trip_id", "valid_from")
    )

    def has_changed(columns: Sequence[str]) -> Column:
        return isnotnull("previous") & any_field_differs("state", "previous", columns)

    is_reverted = isnotnull("before_previous") & same(
        "state", "before_previous", TRACKED_COLUMNS
    )
    return (
        OrderedRows.distinct(versions, TRIP_SPEC.key, TRIP_SPEC.version_order)
        .scan(previous=last_preceding(struct(*TRACKED_COLUMNS)))
        .scan(before_previous=last_preceding(col("previous")))
        .with_columns(state=struct(*TRACKED_COLUMNS))
        .rows.groupBy("trip_id")
        .agg(
            count("*").alias("versions"),
            F.min("valid_from").alias("first_from"),
            F.max("valid_from").alias("last_from"),
            count_if(has_changed(["fare_amount"])).alias("fare_changes"),
            count_if(has_changed(["trip_distance"])).alias("distance_changes"),
            count_if(has_changed(ZIP_COLUMNS)).alias("zip_changes"),
            count_if(has_changed(TRACKED_COLUMNS) & is_reverted).alias("reversals"),
        )
    )
