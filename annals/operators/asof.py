"""Point-in-time queries over a history table.

The history may be inconsistent. For each key, only the latest version starting at or before the
query time is considered, and it is valid unless it has expired. Overlapping or duplicate rows
therefore never produce duplicate keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, greatest, lit, struct, when

from annals.functions.compare import any_field_differs, all_not_null, nulls_last
from annals.operators.events import image_columns
from annals.operators.latest import top_per_key
from annals.operators.ordered import OrderedRows, last_preceding
from annals.operators.spec import HistorySpec


def as_of(history: DataFrame, spec: HistorySpec, timestamp: Column) -> DataFrame:
    """Return the version of each key that is valid at ``timestamp``."""
    candidates = history.where(
        all_not_null(*spec.key) & (col("valid_from") <= timestamp)
    )
    latest_versions = top_per_key(candidates, spec.key, spec.last_version_first())
    is_valid = _not_ended(col("valid_to"), timestamp)
    return latest_versions.where(is_valid).select(
        *spec.columns, "valid_from", "valid_to"
    )


def diff_between(
    history: DataFrame, spec: HistorySpec, old_time: Column, new_time: Column
) -> DataFrame:
    """Find the keys ``added``, ``removed`` or ``changed`` between two timestamps in one pass."""
    valid_from = col("valid_from")

    def version_at(timestamp: Column) -> Column:
        latest_version = F.max(
            when(valid_from <= timestamp, nulls_last(spec.version_order))
        )
        return when(_not_ended(latest_version["valid_to"], timestamp), latest_version)

    change_type = (
        when(col("old").isNull() & col("new").isNotNull(), "added")
        .when(col("old").isNotNull() & col("new").isNull(), "removed")
        .when(any_field_differs("old", "new", spec.tracked), "changed")
    )
    return (
        history.where(
            all_not_null(*spec.key) & (valid_from <= greatest(old_time, new_time))
        )
        .groupBy(*spec.key)
        .agg(version_at(old_time).alias("old"), version_at(new_time).alias("new"))
        .select(
            *spec.key,
            change_type.alias("difference"),
            *image_columns("old", spec.tracked),
            *image_columns("new", spec.tracked),
        )
        .where(col("difference").isNotNull())
    )


def as_of_join(
    requests: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    time_col: str,
    request_id_col: str,
) -> DataFrame:
    """Left-join each request to the version valid at its ``time_col``, adding a ``found`` flag.

    A range join would pair every request for a hot key with every version of that key. Instead,
    requests and versions are unioned and sorted per key, and each request takes the nearest
    preceding version. Values in ``request_id_col`` must be unique and non-null.
    """
    version_fields = [*spec.values, "valid_from", "valid_to"]
    versions = history.where(all_not_null(*spec.key, "valid_from")).select(
        *spec.key,
        col("valid_from").alias(time_col),
        lit(False).alias("_is_request"),
        struct(*version_fields).alias("_version"),
    )
    has_key_and_time = all_not_null(*spec.key, time_col)
    valid_requests = requests.where(has_key_and_time).withColumn(
        "_is_request", lit(True)
    )
    tiebreakers = [
        desc_nulls_first(f"_version.{name}") for name in ["valid_to", *spec.values]
    ]
    timeline = OrderedRows.distinct(
        valid_requests.unionByName(versions, allowMissingColumns=True),
        spec.key,
        [time_col, "_is_request", request_id_col],
        tiebreakers,
    )
    is_valid = _not_ended(col("_started.valid_to"), col(time_col))
    joined_df = (
        timeline.scan(_started=last_preceding(col("_version")))
        .where(col("_is_request"))
        .select(*requests.columns, when(is_valid, col("_started")).alias("_version"))
    )
    return joined_df.unionByName(
        requests.where(~has_key_and_time), allowMissingColumns=True
    ).select(
        *requests.columns, col("_version").isNotNull().alias("found"), "_version.*"
    )


def _not_ended(valid_to: Column, timestamp: Column) -> Column:
    return valid_to.isNull() | (valid_to > timestamp)
