"""SCD Type 2 histories with a version for every state change, ordered by event time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when
from pyspark.sql.types import StructType

from annals.functions.compare import all_not_null
from annals.operators.lookup import Lookup
from annals.operators.ordered import OrderedRows, first_following, last_preceding
from annals.operators.spec import HistorySpec
from annals.sources.scratch import materialize


def every_change(changes: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build the history of all changes in one shuffle, regardless of arrival order.

    Only the latest change per key and timestamp is used, so no validity interval is empty.
    """
    return select_marked_versions(mark_versions(changes, spec), spec).select(
        *spec.history_columns
    )


def mark_versions(changes: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keep the latest change per key and timestamp, and mark the version boundaries.

    ``opens`` flags a change that starts a new state, and ``ends`` describes the next such change.
    """
    valid_df = spec.placed(changes).select(*spec.change_columns)
    deduped = OrderedRows.distinct(valid_df, spec.key, [spec.time], spec.ties())
    return _mark(deduped, spec).select(*spec.change_columns, "opens", "ends")


def marked_schema(changes: DataFrame, spec: HistorySpec) -> StructType:
    """Return the output schema of :func:`mark_versions` without reading any data."""
    marker_cols = lit(True).alias("opens"), _version_end_struct(spec).alias("ends")
    return changes.select(*spec.change_columns, *marker_cols).schema


def select_marked_versions(marked_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Filter to the marked changes that open a version, and add the history columns."""
    return marked_df.where(col("opens") & ~spec.is_delete()).withColumns(
        {
            "valid_from": col(spec.time),
            "valid_to": col("ends.time"),
            "is_current": col("ends").isNull(),
            "deleted": col("ends.is_delete").eqNullSafe(True),
        }
    )


def backfill(history: DataFrame, changes: DataFrame, spec: HistorySpec) -> DataFrame:
    """Insert late-arriving changes into a stored history as closed versions, flagged ``backfilled``.

    A change is late if its key has a version that starts after it, and none that starts at the same
    time. It is valid until the next version starts, and truncates the stored versions that contain
    its timestamp. Stored versions keep any existing ``backfilled`` flag.
    """
    time = col(spec.time)
    is_change = col("_is_change")
    version_starts = history.where(all_not_null(*spec.key, "valid_from")).select(
        *spec.key, col("valid_from").alias(spec.time), lit(False).alias("_is_change")
    )
    # Most changes are newer than the entire history, so filter them out before the shuffle.
    candidates = spec.placed(changes).where(
        time < history.agg(F.max("valid_from")).scalar()
    )
    candidates = candidates.select(*spec.change_columns)
    timeline = candidates.withColumn("_is_change", lit(True)).unionByName(
        version_starts, allowMissingColumns=True
    )
    upserts = materialize(
        OrderedRows.distinct(timeline, spec.key, [spec.time], [is_change, *spec.ties()])
        .scan(
            _next_start=first_following(when(~is_change, time)),
            valid_to=first_following(time),
        )
        .where(isnotnull("_next_start"))
        .scan(_cut=first_following(when(is_change, time)))
        .where(is_change | isnotnull("_cut"))
        .select(
            *spec.columns, time.alias("valid_from"), "valid_to", "_is_change", "_cut"
        ),
        "backfill",
    ).rows

    join_key = [*spec.key, "valid_from"]
    cutoffs = Lookup(upserts.where(~is_change).select(*join_key, "_cut"), join_key)
    is_truncated = expr("_cut IS NOT NULL AND (valid_to IS NULL OR _cut < valid_to)")
    existing_df = cutoffs.join_to(history, "left").withColumns(
        {
            "valid_to": when(is_truncated, col("_cut")).otherwise(col("valid_to")),
            "is_current": when(is_truncated, False).otherwise(col("is_current")),
            "backfilled": (
                col("backfilled") if "backfilled" in history.columns else lit(False)
            ),
        }
    )
    flags = {"is_current": lit(False), "backfilled": lit(True)}
    backfilled_df = upserts.where(is_change).withColumns(flags)
    columns = dict.fromkeys([*history.columns, "backfilled"])
    return existing_df.unionByName(backfilled_df, allowMissingColumns=True).select(
        *columns
    )


def _mark(changes: OrderedRows, spec: HistorySpec) -> OrderedRows:
    state = struct(spec.state().alias("state"))
    return (
        changes.scan(_before=last_preceding(state))
        .with_columns(opens=~state.eqNullSafe(col("_before")))
        .scan(ends=first_following(when(col("opens"), _version_end_struct(spec))))
    )


def _version_end_struct(spec: HistorySpec) -> Column:
    return struct(col(spec.time).alias("time"), spec.is_delete().alias("is_delete"))
