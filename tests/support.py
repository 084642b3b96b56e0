"""Helpers for building small test inputs and comparing results exactly."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from annals import settings
from annals.sources.tables import create_local_df
from annals.trips import ROW_IMAGE_SCHEMA, TABLE_SCHEMAS, table_path

EPOCH = datetime(1970, 1, 1)

# Force small tables through the large-table code paths: slicing, salting and patching.
LARGE_SCALE_CONF = {
    settings.HOT_KEY_ROWS.name: 16,
    settings.BROADCAST_BYTES.name: 0,
    settings.LINKS_PER_TASK.name: 12,
    settings.PATCH_FROM_BYTES.name: 0,
    settings.FILE_BYTES.name: 8192,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# A session time zone whose DST gap overlaps the timestamps in the edge-case tables.
NON_UTC_CONF = {"spark.sql.session.timeZone": "America/New_York"}

# These columns accumulate floating-point error, so they are compared to nine significant digits.
MODEL_FIT_COLUMNS = {"intercept", "per_mile", "per_minute", "rmse"}


def at(epoch_ms):
    """Convert epoch milliseconds to a datetime, preserving None."""
    return None if epoch_ms is None else EPOCH + timedelta(milliseconds=epoch_ms)


def trip(trip_id, fare=10.0, **overrides):
    return dict.fromkeys(ROW_IMAGE_SCHEMA.names) | {
        "trip_id": trip_id,
        "fare_amount": fare,
        **overrides,
    }


def event(batch_id, ts_ms, after, op="u", before=None):
    return {
        "batch_id": batch_id,
        "op": op,
        "before": before,
        "after": after,
        "ts_ms": ts_ms,
    }


def assign_change_ids(events):
    """Return the events with each missing ``change_id`` set to the event's 1-based position."""
    return [{"change_id": change_id, **row} for change_id, row in enumerate(events, 1)]


def make_feed_df(spark, *events):
    return create_local_df(
        spark, assign_change_ids(events), TABLE_SCHEMAS["trip_changes"]
    )


def version(trip_id, fare, start, end=None, **overrides):
    validity = {"valid_from": at(start), "valid_to": at(end), "is_current": end is None}
    return trip(trip_id, fare) | validity | overrides


def make_history_df(spark, *versions):
    return create_local_df(spark, versions, TABLE_SCHEMAS["trip_history"])


def collect_sorted(df, *columns):
    """Collect the given columns as sorted tuples, with timestamps in epoch milliseconds."""

    def normalize(value):
        is_timestamp = isinstance(value, datetime)
        return (value - EPOCH) // timedelta(milliseconds=1) if is_timestamp else value

    rows = df.select(*columns).toArrow().to_pylist()
    tuples = [tuple(map(normalize, row.values())) for row in rows]
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def collect_fare_history(history_df):
    return collect_sorted(
        history_df, "trip_id", "valid_from", "valid_to", "fare_amount", "is_current"
    )


def write_tables(output_dir, **tables):
    """Write lists of rows as Parquet trip tables and return the directory path as a string."""
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, table_path(str(output_dir), name))
    return str(output_dir)


def comparable(value):
    """Convert a value to a hashable form in which NaNs compare equal."""
    if isinstance(value, dict):
        return tuple((name, comparable(item)) for name, item in sorted(value.items()))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def to_multiset(rows):
    """Convert a DataFrame or a list of dicts to a multiset of rows."""
    rows = rows if isinstance(rows, list) else rows.toArrow().to_pylist()
    return Counter(map(comparable, rows))


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:2]}\n"
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )


def run_sql(query, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return pa.table(conn.sql(query))


def assert_matches_sql(result, query, data_dir):
    """Assert that a DataFrame or Arrow table matches a query's columns, types and rows."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(query, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_round_fit_columns(actual), _round_fit_columns(expected))


def _round_fit_columns(table):
    rows = table.to_pylist()
    for name in MODEL_FIT_COLUMNS.intersection(table.column_names):
        for row in rows:
            row[name] = row[name] and f"{row[name]:.9g}"
    return rows


@contextmanager
def configured(spark, settings):
    """Temporarily apply Spark session settings, restoring the previous values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
