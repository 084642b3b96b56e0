"""Data quality checks and audit samples for the history table."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, isnotnull, row_number
from pyspark.sql.types import BooleanType, LongType, StringType

from annals.functions.keys import hashed_key
from annals.operators import integrity
from annals.operators.events import flatten
from annals.operators.quality import (
    CheckInputs,
    Report,
    offending_rows,
    require_min_rows,
    run_checks,
)
from annals.plans.silver import to_silver
from annals.sources.tables import field_names, schema_of, create_local_df
from annals.sources.warehouse import Warehouse
from annals.trips import (
    FLAT_COLUMNS,
    TRIP_SPEC,
    read_change_feed,
    read_history,
    table_path,
)

log = logging.getLogger(__name__)

OFFENDING_ROWS = "offending_rows"

_RESULTS_SCHEMA = schema_of(
    check_name=StringType(), violations=LongType(), passed=BooleanType()
)


def build_check_results(spark: SparkSession, report: Report) -> DataFrame:
    """Convert a quality report to a DataFrame with one row per check."""
    rows = [
        {"check_name": name, "violations": violations, "passed": violations == 0}
        for name, violations in report.violations.items()
    ]
    return create_local_df(spark, rows, _RESULTS_SCHEMA)


def get_top_n_rows(df: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows ordered by all columns, numbered by ``position``.

    Raises an error if ``df`` has fewer than ``count`` rows.
    """
    require_min_rows(df, count)
    sort_order = [asc_nulls_last(name) for name in df.columns]
    position = row_number().over(Window.orderBy(*sort_order)).alias("position")
    return df.orderBy(*sort_order).limit(count).select(position, "*")


def quality_gate(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Run the seven quality checks on the feed, its silver rows and the history; return the results.

    If trips have multiple current rows, their silver and gold rows are saved for debugging. With
    ``enforce``, any failed check then raises a ``QualityError`` that names the check.
    """
    # Read the feed without schema validation, so a mismatch is reported instead of aborting the job.
    bronze = spark.read.parquet(table_path(data_dir, "trip_changes"))
    after_fields = field_names(bronze.schema, "after")
    silver = flatten(bronze, [name for name in FLAT_COLUMNS if name in after_fields])
    report = run_checks(
        CheckInputs(bronze, silver, read_history(spark, data_dir)), TRIP_SPEC
    )
    if report.violations["single_current"]:
        warehouse = Warehouse.scratch(spark, "gate")
        warehouse.save(OFFENDING_ROWS, report.offending_rows())
        log.warning(
            "single_current failed: see %s in %s", OFFENDING_ROWS, warehouse.root.path
        )
    if enforce:
        report.enforce()
    return build_check_results(spark, report)


def offending_rows_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all silver and history rows, sorted, for trips with multiple current versions."""
    silver = to_silver(read_change_feed(spark, data_dir))
    return offending_rows(silver, read_history(spark, data_dir), TRIP_SPEC.key)


def current_version_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that do not have exactly one current version."""
    return integrity.current_violations(read_history(spark, data_dir), TRIP_SPEC.key)


def history_row_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that fail validation, once per violated rule."""
    return integrity.row_defects(read_history(spark, data_dir), TRIP_SPEC.key)


def history_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps and overlaps between consecutive versions of each trip."""
    return integrity.gaps_and_overlaps(read_history(spark, data_dir), TRIP_SPEC.key)


def lowest_key_trips(spark: SparkSession, data_dir: str, count: int = 2) -> DataFrame:
    """Return the current versions with the lowest keys, as a deterministic spot check."""
    current = read_history(spark, data_dir).where("is_current AND trip_id IS NOT NULL")
    return get_top_n_rows(current.select(*TRIP_SPEC.columns), count)


def history_audit_sample(
    spark: SparkSession, data_dir: str, hash_prefix: str = "0"
) -> DataFrame:
    """Return the full history of a deterministic sample of trips.

    Sampling depends only on the key's hash, so it needs no shuffle and is stable as the table grows.
    Each hexadecimal digit of ``hash_prefix`` divides the sampling rate by 16.
    """
    is_sampled = isnotnull("trip_id") & hashed_key(["trip_id"]).startswith(hash_prefix)
    return read_history(spark, data_dir).where(is_sampled)
