"""Detect and repair history integrity violations caused by reruns and faulty merges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    struct,
    when,
)

from annals.functions.compare import any_of, all_not_null
from annals.operators.ordered import OrderedRows, first_following, last_preceding
from annals.operators.spec import VALIDITY_COLUMNS, HistorySpec


def current_violations(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys with multiple current rows (``several_current``) or none (``no_current``)."""
    problem = when(col("current_rows") > 1, "several_current").otherwise("no_current")
    return (
        history.where(all_not_null(*key))
        .groupBy(*key)
        .agg(
            count_if("is_current").alias("current_rows"), count("*").alias("total_rows")
        )
        .where("current_rows != 1")
        .select(*key, problem.alias("problem"), "current_rows", "total_rows")
    )


def row_defects(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply row-level validation rules and return one row per violation."""
    start, end, is_current = map(col, VALIDITY_COLUMNS)
    rules = {
        "closed_without_end": ~is_current & end.isNull(),
        "current_with_end": is_current & end.isNotNull(),
        "ends_before_start": end < start,
        "null_key": ~all_not_null(*key),
        "null_start": start.isNull(),
        "null_flag": is_current.isNull(),
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    invalid_df = history.where(any_of(rules.values()))
    return invalid_df.select(
        explode(violations).alias("defect"), *key, *VALIDITY_COLUMNS
    )


def gaps_and_overlaps(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return versions that do not end exactly where the key's next version starts."""
    intervals = history.where(all_not_null(*key, "valid_from")).select(
        *key, "valid_from", "valid_to"
    )
    end = col("valid_to")
    next_start = col("next_valid_from")
    problem = when(end < next_start, "gap").otherwise("overlap")
    return (
        OrderedRows.of(intervals, key, ["valid_from", "valid_to"])
        .scan(next_valid_from=first_following(col("valid_from")))
        .where(next_start.isNotNull() & ~end.eqNullSafe(next_start))
        .select(
            *key, problem.alias("problem"), "valid_from", "valid_to", "next_valid_from"
        )
    )


def repair(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Rebuild each key's timeline from ``valid_from``, returning every input row.

    Rows with a null ``reason`` form the repaired history: no gaps, no overlaps, one current row
    per key. Rejected rows are returned unmodified with the reason ``no_key``, ``no_start``,
    ``superseded`` (by a row with the same start) or ``unchanged`` (from the previous version).
    """
    start = col("valid_from")
    state = struct(*spec.tracked)
    is_superseded = start.eqNullSafe(col("_next_start"))
    reason = (
        when(~all_not_null(*spec.key), "no_key")
        .when(start.isNull(), "no_start")
        .when(is_superseded, "superseded")
        .when(state == col("_state_before"), "unchanged")
    )
    is_valid = col("reason").isNull()
    # Pass rows with a null key or start through to save a scan. They do not affect valid rows.
    return (
        OrderedRows.of(
            history.select(*spec.columns, *VALIDITY_COLUMNS),
            spec.key,
            spec.version_order,
        )
        .scan(_next_start=first_following(start))
        .scan(_state_before=last_preceding(when(~is_superseded, state)))
        .with_columns(reason=reason)
        .scan(_end=first_following(when(is_valid, start)))
        .select(
            *spec.columns,
            "valid_from",
            when(is_valid, col("_end")).otherwise(col("valid_to")).alias("valid_to"),
            when(is_valid, col("_end").isNull())
            .otherwise(col("is_current"))
            .alias("is_current"),
            "reason",
        )
    )
