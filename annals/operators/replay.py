"""Compute the result of merging many batches sequentially, in a single pass.

Use this to rebuild a history from a full feed. Each key is reduced to its latest change per batch
before the shuffle, so a window partition never holds more rows than there are batches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from annals.operators.latest import latest_per_key
from annals.operators.ordered import OrderedRows, first_following, max_preceding
from annals.operators.spec import HistorySpec


def replay(
    changes: DataFrame,
    spec: HistorySpec,
    batch_col: str,
    overwrite: tuple[str, ...] = (),
) -> DataFrame:
    """Return the history after merging all batches in ascending order of ``batch_col``.

    Carried columns named in ``overwrite`` are treated as SCD Type 1: all versions of a key show the
    values of its latest change.
    """
    return _build_versions(changes, spec, batch_col, overwrite).select(
        *spec.history_columns
    )


def change_feed(changes: DataFrame, spec: HistorySpec, batch_col: str) -> DataFrame:
    """Return each batch's changes to the history, for consumers that maintain a replica.

    A version is emitted as ``insert``, or as ``succeed`` if it supersedes another, and again as
    ``close`` by the batch that closes it.
    """
    versions = _build_versions(changes, spec, batch_col)
    open_action = when(col("_state_before").isNull(), "insert").otherwise("succeed")
    actions = when(col("is_current"), array(open_action)).otherwise(
        array(open_action, lit("close"))
    )
    is_close = col("action") == "close"
    return versions.withColumn("action", explode(actions)).select(
        when(is_close, col("_closing_batch"))
        .otherwise(col(batch_col))
        .alias(batch_col),
        "action",
        *(name for name in spec.columns if name != batch_col),
        "valid_from",
        when(is_close, col("valid_to")).alias("valid_to"),
    )


def classify_changes(
    changes: DataFrame, spec: HistorySpec, batch_col: str
) -> DataFrame:
    """Label each distinct change with its outcome (``fate``) when batches are merged in order.

    It is ``late`` if an earlier batch has a newer change for its key, and ``overtaken`` if its own
    batch does. Otherwise it is ``inserted``, ``replaced``, ``deleted`` or ``unchanged``.
    """
    sort_key = struct(*spec.order)
    state = spec.state()
    is_superseded = col("_next_batch").eqNullSafe(col(batch_col))
    batch_latest = when(
        ~is_superseded, struct(sort_key.alias("position"), state.alias("state"))
    )
    outcome = (
        when(col("_newest.position") > sort_key, "late")
        .when(is_superseded, "overtaken")
        .when(state.eqNullSafe(col("_newest.state")), "unchanged")
        .when(state.isNull(), "deleted")
        .when(col("_newest.state").isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        OrderedRows.distinct(spec.placed(changes), spec.key, [batch_col, *spec.order])
        .scan(_next_batch=first_following(col(batch_col)))
        .scan(_newest=max_preceding(batch_latest))
        .select(*changes.columns, outcome.alias("fate"))
    )


def _build_versions(
    changes: DataFrame,
    spec: HistorySpec,
    batch_col: str,
    overwrite: tuple[str, ...] = (),
) -> DataFrame:
    window = Window.partitionBy(*spec.key).orderBy(batch_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sort_key = struct(*spec.order)

    in_order_df = (
        latest_per_key(spec.placed(changes), [*spec.key, batch_col], spec.order)
        .withColumn("_newest", F.max(sort_key).over(preceding_window))
        .where(col("_newest").isNull() | (sort_key > col("_newest")))
    )
    latest_values = {name: last(name).over(full_window) for name in overwrite}
    changed_df = in_order_df.withColumns(
        {"_state_before": lag(spec.state()).over(window), **latest_values}
    ).where(~spec.state().eqNullSafe(col("_state_before")))

    validity_cols = {
        "valid_from": col(spec.time),
        "valid_to": lead(spec.time).over(window),
        "_closing_batch": lead(batch_col).over(window),
    }
    if spec.delete_flag:
        validity_cols["deleted"] = lead(spec.is_delete(), default=False).over(window)
    return (
        changed_df.withColumns(validity_cols)
        .withColumn("is_current", col("valid_to").isNull())
        .where(~spec.is_delete())
    )
