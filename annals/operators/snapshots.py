"""Derive change events from a series of full extracts or from a stored history.

For extracts, ``spec.time`` is the extract timestamp column. Rows with a null key are ignored, and
duplicate keys within an extract are resolved by keeping the first row sorted by its value columns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from annals.functions.compare import any_field_differs, all_not_null
from annals.functions.epoch import to_epoch_ms
from annals.operators.events import CREATE, DELETE, UPDATE
from annals.operators.lookup import Lookup
from annals.operators.ordered import OrderedRows, first_following, last_preceding
from annals.operators.spec import HAS_NONEMPTY_VALIDITY, HistorySpec


def diff_events(extracts: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the change events between consecutive extracts, starting from an empty one."""
    return _diffs_to_events(
        _diff_states(_build_extract_states(extracts, spec), spec), spec
    )


def history_events(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the change events that rebuild a stored history, with a delete where a gap starts.

    Versions with an empty validity interval are ignored. If several share a start, the last is used.
    """
    versions = history.where(all_not_null(*spec.key)).where(HAS_NONEMPTY_VALIDITY)
    intervals = versions.withColumns(
        {spec.time: col("valid_from"), "_until": col("valid_to")}
    )
    states = OrderedRows.distinct(
        intervals, spec.key, [spec.time], spec.last_version_first()
    )
    return _diffs_to_events(_diff_states(states, spec), spec)


def build_history_from_extracts(extracts: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build versions that close on update or delete. A key that reappears opens a new version."""
    return (
        _diff_states(_build_extract_states(extracts, spec), spec)
        .scan(valid_to=first_following(col(spec.time)))
        .where(col("op") != DELETE)
        .select(
            "after.*",
            col(spec.time).alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def _build_extract_states(extracts: DataFrame, spec: HistorySpec) -> OrderedRows:
    """Return one row per key and extract, with the next extract's timestamp as ``_until``."""
    # The unpartitioned window has only one row per extract.
    timestamps = extracts.where(all_not_null(spec.time)).select(spec.time).distinct()
    intervals = timestamps.withColumn(
        "_until", lead(spec.time).over(Window.orderBy(spec.time))
    )
    joined_df = Lookup(intervals, [spec.time]).join_to(
        extracts.where(all_not_null(*spec.key))
    )
    tie_break = [asc_nulls_last(name) for name in spec.values]
    return OrderedRows.distinct(joined_df, spec.key, [spec.time], tie_break)


def _diff_states(states: OrderedRows, spec: HistorySpec) -> OrderedRows:
    """Compare each state with the previous and next states of its key, in one shuffle."""
    start = col(spec.time)
    end = col("_until")
    image = struct(*spec.columns)
    scanned = states.scan(
        _last=last_preceding(struct(end, image.alias("image"))),
        _next_start=first_following(start),
    )

    # A state that ends before the next one starts also emits a delete event.
    emits_delete = expr(
        "_until IS NOT NULL AND (_next_start IS NULL OR _until < _next_start)"
    )
    no_gap_before = isnull("_last._until") | (col("_last._until") >= start)
    is_delete = col("_gone")
    op = (
        when(is_delete, DELETE)
        .when(col("before").isNull(), CREATE)
        .when(any_field_differs("before", "after", spec.tracked), UPDATE)
    )
    delete_flags = when(emits_delete, lit([False, True])).otherwise(lit([False]))
    return (
        scanned.with_columns(_gone=explode(delete_flags))
        .with_columns(
            before=when(is_delete, image).when(no_gap_before, col("_last.image")),
            after=when(~is_delete, image),
            **{spec.time: when(is_delete, end).otherwise(start)},
        )
        .with_columns(op=op)
        .where(col("op").isNotNull())
    )


def _diffs_to_events(diffs: OrderedRows, spec: HistorySpec) -> DataFrame:
    ts_ms = to_epoch_ms(col(spec.time)).alias("ts_ms")
    return diffs.select(spec.time, "op", "before", "after", ts_ms)
