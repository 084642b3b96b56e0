"""DuckDB SQL fragments shared by the jobs' reference queries.

The reference queries define each job's expected output, favoring simplicity over scalability.
Each query here can be parenthesized and used as a subquery in place of a table.
"""

TIMESTAMP_COLUMNS = "tpep_pickup_datetime, tpep_dropoff_datetime"
TRACKED_COLUMNS = "fare_amount, trip_distance, pickup_zip, dropoff_zip"
VALUE_COLUMNS = f"{TIMESTAMP_COLUMNS}, {TRACKED_COLUMNS}"
TRIP_COLUMNS = f"trip_id, {VALUE_COLUMNS}"
HISTORY_COLUMNS = f"{TRIP_COLUMNS}, valid_from, valid_to, is_current"
SOURCE_COLUMNS = (
    f"{TIMESTAMP_COLUMNS}, trip_distance, fare_amount, pickup_zip, dropoff_zip"
)
VERSION_ORDER = f"valid_from, valid_to, {VALUE_COLUMNS}, is_current"


def format_columns(columns: str, template: str, separator: str = ", ") -> str:
    """Format ``template`` with each column name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in columns.split(", "))


def null_safe_equals(left: str, right: str, columns: str = TRACKED_COLUMNS) -> str:
    return (
        "("
        + format_columns(
            columns, f"{left}.{{0}} IS NOT DISTINCT FROM {right}.{{0}}", " AND "
        )
        + ")"
    )


def flat(image: str, columns: str = TRIP_COLUMNS) -> str:
    return format_columns(columns, f"{image}.{{0}} AS {image}_{{0}}")


def differs_from_previous(window: str, columns: str = TRACKED_COLUMNS) -> str:
    """Build a predicate for rows that are first in their window or differ from the previous row."""
    differences = format_columns(
        columns, f"{{0}} IS DISTINCT FROM lag({{0}}) OVER {window}", " OR "
    )
    return f"(row_number() OVER {window} = 1 OR {differences})"


def millis(timestamp: str) -> str:
    return f"((epoch_us({timestamp}) - (epoch_us({timestamp}) % 1000 + 1000) % 1000) // 1000)"


IS_NOOP_UPDATE = f"(before IS NOT NULL AND after IS NOT NULL AND {null_safe_equals('before', 'after')})"

# Format a double as Java does: 8.0, or scientific notation (5.0E-4, 1.0E7) when small or large.
_DOUBLE_TO_STRING = r"""
    CASE WHEN isnan({0}) THEN 'NaN'
         WHEN isinf({0}) THEN if({0} > 0, 'Infinity', '-Infinity')
         WHEN {0} = 0 OR (abs({0}) >= 0.001 AND abs({0}) < 1e7) THEN {0}::VARCHAR
         ELSE regexp_replace(
             list_filter(
                 list_transform(range(1, 17), lambda n: printf('%.' || n || 'e', {0})),
                 lambda text: text::DOUBLE = {0})[1],
             'e\+?(-?)0*', 'E\1')
    END"""

SOURCE_AS_STRINGS = f"""[
    {format_columns(TIMESTAMP_COLUMNS, "{0}::VARCHAR")},
    {format_columns("trip_distance, fare_amount", _DOUBLE_TO_STRING)},
    pickup_zip::VARCHAR, dropoff_zip::VARCHAR]"""

KEYED_TRIPS = f"""
SELECT sha256(coalesce(list_aggregate({SOURCE_AS_STRINGS}, 'string_agg', '|'), '')) AS trip_id, {SOURCE_COLUMNS}
FROM source_trips"""

ZIPS_AS_STRINGS = (
    "* REPLACE (pickup_zip::VARCHAR AS pickup_zip, dropoff_zip::VARCHAR AS dropoff_zip)"
)

UPSERTS = """
SELECT after.*, change_id, batch_id, op, ts_ms, make_timestamp(ts_ms * 1000) AS changed_at
FROM trip_changes
WHERE op IN ('c', 'u') AND after.trip_id IS NOT NULL AND ts_ms IS NOT NULL"""

EVENTS_WITH_DELETES = """
SELECT *, if(op = 'd', before.trip_id, after.trip_id) AS trip_id,
       make_timestamp(ts_ms * 1000) AS changed_at
FROM trip_changes
WHERE op IN ('c', 'u', 'd') AND trip_id IS NOT NULL AND ts_ms IS NOT NULL"""

CHANGES_WITH_DELETES = f"""
SELECT * EXCLUDE (before, after), {format_columns(VALUE_COLUMNS, "after.{0}")} FROM ({EVENTS_WITH_DELETES})"""

SNAPSHOT_ROWS = f"""
SELECT * FROM trip_snapshots WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_ts, trip_id ORDER BY {VALUE_COLUMNS}) = 1"""


def newest(changes: str) -> str:
    """Build a query for the latest change per trip."""
    return f"""
    SELECT * FROM ({changes})
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ts_ms DESC, change_id DESC) = 1"""


def latest_as_of_each_batch(changes: str) -> str:
    """Build a query for the latest change per trip as of each batch (``after_batch``)."""
    return f"""
    SELECT c.*, b.batch_id AS after_batch
    FROM ({changes}) c
    JOIN (SELECT DISTINCT batch_id FROM ({changes})) b ON c.batch_id <= b.batch_id
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, b.batch_id ORDER BY ts_ms DESC, change_id DESC NULLS LAST) = 1"""


def batchwise_versions(changes: str = UPSERTS) -> str:
    """Build a query for the SCD Type 2 versions created by merging batches in order."""
    return f"""
    SELECT *, changed_at AS valid_from, lead(changed_at) OVER trip AS valid_to,
           lead(changed_at) OVER trip IS NULL AS is_current
    FROM (
        SELECT * FROM ({latest_as_of_each_batch(changes)})
        WINDOW merges AS (PARTITION BY trip_id ORDER BY after_batch)
        QUALIFY {differs_from_previous("merges")})
    WINDOW trip AS (PARTITION BY trip_id ORDER BY after_batch)"""


def timeline_versions(
    changes: str = UPSERTS, key: str = "trip_id", tracked: str = TRACKED_COLUMNS
) -> str:
    """Build a query with one SCD Type 2 version per change to the tracked columns."""
    return f"""
    SELECT *, changed_at AS valid_from, lead(changed_at) OVER versions AS valid_to,
           lead(changed_at) OVER versions IS NULL AS is_current
    FROM (
        SELECT * FROM (
            SELECT * FROM ({changes})
            QUALIFY row_number() OVER (PARTITION BY {key}, ts_ms ORDER BY change_id DESC) = 1)
        WINDOW instants AS (PARTITION BY {key} ORDER BY ts_ms)
        QUALIFY {differs_from_previous("instants", tracked)})
    WINDOW versions AS (PARTITION BY {key} ORDER BY ts_ms)"""
