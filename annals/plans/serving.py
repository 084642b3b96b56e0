"""Current and point-in-time trip queries. Timestamps are UTC, as strings or naive datetimes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull

from annals.functions.compare import all_not_null
from annals.functions.epoch import instant
from annals.functions.keys import hashed_key
from annals.operators.asof import as_of, as_of_join, diff_between
from annals.operators.ordered import OrderedRows, sum_preceding
from annals.trips import TRIP_SPEC, read_history, read_table


def current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows flagged as current, with their ``valid_from``. No repairs are applied."""
    return (
        read_history(spark, data_dir)
        .where("is_current")
        .select(*TRIP_SPEC.columns, "valid_from")
    )


def history_as_of(
    spark: SparkSession, data_dir: str, time: datetime | str = "2025-02-15"
) -> DataFrame:
    """Return a snapshot of the trip table as of ``time``."""
    return as_of(read_history(spark, data_dir), TRIP_SPEC, instant(time))


def history_diff_between(
    spark: SparkSession,
    data_dir: str,
    old: datetime | str = "2025-02-01",
    new: datetime | str = "2025-03-01",
) -> DataFrame:
    """Return the net changes between two timestamps, excluding changes reverted in between."""
    return diff_between(
        read_history(spark, data_dir), TRIP_SPEC, instant(old), instant(new)
    )


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup to the trip version that was valid at its ``as_of`` timestamp."""
    lookups = read_table(spark, data_dir, "trip_lookups")
    return as_of_join(
        lookups, read_history(spark, data_dir), TRIP_SPEC, "as_of", "lookup_id"
    )


def history_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history as a dimension table with a surrogate key and version number per row.

    The key hashes the trip ID and ``valid_from``, so it is stable across reloads and backfills, while
    the number may change. As in a lookup, only the last version per trip and ``valid_from`` is kept.
    """
    key_columns = [*TRIP_SPEC.key, "valid_from"]
    versions = read_history(spark, data_dir).where(all_not_null(*key_columns))
    return (
        OrderedRows.distinct(
            versions, TRIP_SPEC.key, ["valid_from"], TRIP_SPEC.last_version_first()
        )
        .scan(earlier=sum_preceding(lit(1)))
        .select(
            hashed_key(key_columns).alias("version_key"),
            (zeroifnull("earlier") + 1).alias("version_no"),
            *TRIP_SPEC.history_columns,
        )
    )
