"""Data quality checks on change events, flattened rows and history that can fail a job."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, spark_partition_id

from annals.functions.compare import all_not_null
from annals.operators.events import IMAGES, is_noop_update
from annals.operators.lookup import Lookup
from annals.operators.spec import HistorySpec
from annals.sources.tables import field_names, find_column_mismatches

CHECKS = (
    "single_current",
    "bronze_schema",
    "real_changes",
    "silver_schema",
    "closed_have_end",
    "history_present",
    "minimum_rows",
)

# A fact or history table with fewer rows than this counts as a failed load.
MINIMUM_ROWS = 2


class QualityError(RuntimeError):
    """Raised when quality checks fail. If all checks were run, ``report`` has the details."""

    def __init__(self, failed: Mapping[str, int], report: "Report | None" = None):
        self.failed = dict(failed)
        self.report = report
        batch_suffix = (
            ""
            if report is None or report.batch_id is None
            else f" in batch {report.batch_id}"
        )
        details = ", ".join(
            f"{name} ({count} violations)" for name, count in failed.items()
        )
        super().__init__(f"quality checks failed{batch_suffix}: {details}")


def enforce_check(check_name: str, violations: int) -> None:
    """Raise ``QualityError`` if the check has violations."""
    if violations:
        raise QualityError({check_name: violations})


def require_min_rows(df: DataFrame, min_rows: int = MINIMUM_ROWS) -> None:
    enforce_check("minimum_rows", min_rows - len(df.select(lit(1)).take(min_rows)))


def count_silver_column_mismatches(silver: DataFrame, spec: HistorySpec) -> int:
    """Count the missing and unexpected columns in the silver table."""
    return len(find_column_mismatches(silver.columns, [*spec.columns, "event_ts"]))


def several_current(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys with more than one current row, including null keys."""
    counts_df = (
        history.where("is_current")
        .groupBy(*key)
        .agg(F.count("*").alias("current_rows"))
    )
    return counts_df.where("current_rows > 1")


def require_single_current(history: DataFrame, key: Sequence[str]) -> None:
    enforce_check("single_current", several_current(history, key).count())


def offending_rows(
    silver: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return silver and gold rows for keys with multiple current rows, by layer, key and time."""
    duplicate_keys = Lookup(
        several_current(history.where(all_not_null(*key)), key), key
    )
    combined_df = history.select(lit("gold").alias("layer"), "*").unionByName(
        silver.withColumn("layer", lit("silver")), allowMissingColumns=True
    )
    affected_df = duplicate_keys.join_to(combined_df, "semi").select(
        *combined_df.columns
    )
    # The last sort column lets many identical rows spread over several range partitions.
    return affected_df.orderBy(
        "layer", *key, "valid_from", "event_ts", spark_partition_id()
    )


@dataclass(frozen=True)
class QualityBaseline:
    """History row counts when the checks last passed, and a predicate for versions added since."""

    history_rows: int
    current_rows: int
    is_new: Column


@dataclass(frozen=True)
class CheckInputs:
    """The DataFrames to validate. Bronze and silver may be full tables or a single batch.

    With a ``passed`` baseline, the history only needs the rows written by one merge. The rest was
    already validated, and its counts are carried forward.
    """

    bronze: DataFrame
    silver: DataFrame
    history: DataFrame
    passed: QualityBaseline | None = None


@dataclass(frozen=True)
class QualityCounts:
    bronze_rows: int
    no_change_rows: int
    silver_rows: int
    history_rows: int
    current_rows: int
    closed_rows: int
    closed_without_end: int
    keys_with_several_current: int


@dataclass(frozen=True)
class Report:
    """The violations per check, and the counts they were derived from."""

    violations: dict[str, int]
    counts: QualityCounts
    layers: CheckInputs
    key: Sequence[str]
    batch_id: int | None

    def enforce(self, checks: Collection[str] = CHECKS) -> None:
        """Raise ``QualityError`` if any of ``checks`` has failed."""
        failed = {
            name: self.violations[name] for name in checks if self.violations[name]
        }
        if failed:
            raise QualityError(failed, self)

    def offending_rows(self) -> DataFrame:
        """Return the silver and gold rows for the keys that violate ``single_current``."""
        return offending_rows(self.layers.silver, self.layers.history, self.key)


def run_checks(
    inputs: CheckInputs, spec: HistorySpec, batch_id: int | None = None
) -> Report:
    """Run all checks in one Spark query. The row images must have exactly ``spec.columns``."""
    counts = _count(inputs, spec)
    image_fields = [field_names(inputs.bronze.schema, image) for image in IMAGES]
    has_non_current = counts.history_rows > counts.current_rows
    violations = {
        "single_current": counts.keys_with_several_current,
        "bronze_schema": sum(
            len(find_column_mismatches(fields, spec.columns)) for fields in image_fields
        ),
        "real_changes": counts.no_change_rows,
        "silver_schema": count_silver_column_mismatches(inputs.silver, spec),
        "closed_have_end": counts.closed_without_end,
        "history_present": int(has_non_current and counts.closed_rows == 0),
        "minimum_rows": int(counts.history_rows < MINIMUM_ROWS),
    }
    return Report(violations, counts, inputs, spec.key, batch_id)


def check_versions(history: DataFrame, key: Sequence[str]) -> None:
    """Enforce the history checks that apply regardless of row count."""
    counts = _totals(*_history_check_flags(history, key))
    enforce_check("single_current", counts["keys_with_several_current"])
    enforce_check("closed_have_end", counts["closed_without_end"])
    has_non_current = counts["history_rows"] > counts["current_rows"]
    enforce_check(
        "history_present", int(has_non_current and counts["closed_rows"] == 0)
    )


def _count(inputs: CheckInputs, spec: HistorySpec) -> QualityCounts:
    bronze, baseline = inputs.bronze, inputs.passed
    has_tracked_cols = all(
        {*spec.tracked} <= {*field_names(bronze.schema, i)} for i in IMAGES
    )
    is_noop = is_noop_update(spec.tracked) if has_tracked_cols else lit(False)
    is_new = baseline.is_new if baseline else lit(True)
    counts = _totals(
        bronze.select(lit(True).alias("bronze_rows"), is_noop.alias("no_change_rows")),
        inputs.silver.selectExpr("true AS silver_rows"),
        *_history_check_flags(inputs.history, spec.key, is_new.alias("opened")),
    )
    opened_count = counts.pop("opened")
    if baseline:
        closed_count = counts["history_rows"] - counts["current_rows"]
        counts["history_rows"] = baseline.history_rows + opened_count
        counts["current_rows"] = baseline.current_rows + opened_count - closed_count
        counts["closed_rows"] += baseline.history_rows - baseline.current_rows
    return QualityCounts(**counts)


def _history_check_flags(
    history: DataFrame, key: Sequence[str], *extra_flags: Column
) -> list[DataFrame]:
    is_current = col("is_current")
    flags_df = history.select(
        lit(True).alias("history_rows"),
        is_current.alias("current_rows"),
        (~is_current).alias("closed_rows"),
        (~is_current & isnull("valid_to")).alias("closed_without_end"),
        *extra_flags,
    )
    return [
        flags_df,
        several_current(history, key).selectExpr("true AS keys_with_several_current"),
    ]


def _totals(*flag_dfs: DataFrame) -> dict[str, int]:
    """Count the true values of each flag column across all DataFrames in one aggregation."""
    flags_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flag_dfs
    )
    return (
        flags_df.agg(*(count_if(name).alias(name) for name in flags_df.columns))
        .first()
        .asDict()
    )
