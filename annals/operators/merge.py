"""SCD Type 2 merge: a single join that closes changed versions and opens their successors.

Closed versions are immutable, so a merge needs only each key's *head*, a single row containing:

- the current version's values, ``valid_from`` and ``valid_to``;
- ``current_rows``: normally 1, 0 after a delete, or more if an imported history was corrupt;
- ``newest``: the high-water mark of changes seen, including those that opened no version. Changes
  at or below it are stale, so late events and replayed batches are safely ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, struct, when

from annals.functions.compare import any_field_differs, all_not_null
from annals.operators.latest import latest_per_key
from annals.operators.lookup import Lookup
from annals.operators.quality import several_current
from annals.operators.spec import HistorySpec

# Merge output names.
HEADS, CLOSED, HELD = "heads", "closed", "held"


def merge_history(
    history: DataFrame, changes: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Merge the latest change per key into a history DataFrame, independent of storage format.

    The history is not repaired, and changes to keys with multiple current rows are skipped.
    """
    history = history.select(*spec.history_columns)
    merged = apply_merge(
        plan_merge(history_to_heads(history, changes, spec), changes, spec), spec
    )
    is_head = col("output") == HEADS
    versions = merged.where((col("output") != HELD) & (col("current_rows") == 1))
    versions = versions.withColumn("is_current", is_head).select(*spec.history_columns)
    conflicts = Lookup(find_conflicts(history, spec), spec.key)
    return versions.unionByName(get_non_head_rows(history, conflicts, spec))


def find_conflicts(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return keys with multiple current rows, with the count in ``current_rows``."""
    return several_current(history.where(all_not_null(*spec.key)), spec.key)


def get_non_head_rows(
    history: DataFrame, conflicts: Lookup, spec: HistorySpec
) -> DataFrame:
    """Return history rows that are not represented by a head and so are unaffected by merges."""
    is_current = col("is_current").eqNullSafe(True) & all_not_null(*spec.key)
    joined = conflicts.join_to(history, "left")
    return joined.where(~is_current | isnotnull("current_rows")).select(
        *history.columns
    )


def changes_to_heads(changes: DataFrame, spec: HistorySpec) -> DataFrame:
    """Convert the latest change per key to a head row."""
    latest_changes = latest_per_key(spec.placed(changes), spec.key, spec.order)
    return latest_changes.select(
        *spec.columns,
        col(spec.time).alias("valid_from"),
        lit(None).cast(changes.schema[spec.time].dataType).alias("valid_to"),
        (~spec.is_delete()).cast("long").alias("current_rows"),
        struct(*spec.order).alias("newest"),
    )


def history_to_heads(
    history: DataFrame, changes: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Derive head rows from a history DataFrame so that ``changes`` can be merged into it.

    The current version's ``valid_from`` is the only available high-water mark. A change with
    exactly that timestamp is treated as newer.
    """
    version = struct(*spec.values, "valid_from", "valid_to")
    null_tiebreakers = [
        lit(None).cast(changes.schema[c].dataType).alias(c) for c in spec.order[1:]
    ]
    return (
        history.where(col("is_current") & all_not_null(*spec.key))
        .groupBy(*spec.key)
        .agg(F.max(version).alias("version"), count("*").alias("current_rows"))
        .select(*spec.key, "version.*", "current_rows")
        .withColumn(
            "newest", struct(col("valid_from").alias(spec.time), *null_tiebreakers)
        )
    )


def current_versions(heads: DataFrame, spec: HistorySpec) -> DataFrame:
    """Convert heads with exactly one current version to history rows."""
    flags = {"is_current": lit(True), "deleted": lit(False)}
    return heads.where("current_rows = 1").select(
        *(
            flags[name].alias(name) if name in flags else name
            for name in spec.history_columns
        )
    )


def plan_merge(heads: DataFrame, changes: DataFrame, spec: HistorySpec) -> DataFrame:
    """Join each key's ``head`` to its latest ``change`` and determine the merge ``action``.

    Both sides have one row per key before the join, so hot keys cannot skew it.
    """
    head_struct = struct(
        *spec.values, "valid_from", "valid_to", "current_rows", "newest"
    )
    existing = heads.select(*spec.key, head_struct.alias("head"))
    incoming = changes_to_heads(changes, spec).select(
        *spec.key, head_struct.alias("change")
    )
    is_open = col("head.current_rows").eqNullSafe(1)
    is_delete = col("change.current_rows") == 0
    action = (
        when(col("head.current_rows") > 1, "conflict")
        .when(col("change").isNull(), "untouched")
        .when(col("change.newest") <= col("head.newest"), "stale")
        .when(is_delete, when(is_open, "delete").otherwise("unchanged"))
        .when(~is_open, "insert")
        .when(any_field_differs("head", "change", spec.tracked), "replace")
        .otherwise("unchanged")
    )
    return existing.join(incoming, [*spec.key], "full").withColumn("action", action)


def apply_merge(plan: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the rows to write, with head columns, history flags and an ``output`` routing column.

    Every key produces its new head. Some also produce a second row: either the closed version or
    a change that is quarantined because the key has multiple current rows.
    """
    head, change, action, output = map(col, ("head", "change", "action", "output"))
    outputs = (
        when(action.isin("replace", "delete"), lit([HEADS, CLOSED]))
        .when((action == "conflict") & change.isNotNull(), lit([HEADS, HELD]))
        .otherwise(lit([HEADS]))
    )
    output_row = (
        when(output == CLOSED, head.withField("valid_to", change["valid_from"]))
        .when(
            (output == HELD)
            | head.isNull()
            | action.isin("insert", "replace", "delete"),
            change,
        )
        .when(action == "unchanged", head.withField("newest", change["newest"]))
        .otherwise(head)
    )
    delete_flag_cols = (
        [(action == "delete").alias("deleted")] if spec.delete_flag else []
    )
    return (
        plan.withColumn("output", explode(outputs))
        .withColumn("row", output_row)
        .select(
            *spec.key,
            "row.*",
            lit(False).alias("is_current"),
            *delete_flag_cols,
            "output",
        )
    )
