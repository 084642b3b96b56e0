"""DuckDB reference queries for the bronze jobs."""

from annals.trips_sql import TRIP_COLUMNS, format_columns, flat

INGESTED_EVENTS = f"""
SELECT change_id, batch_id, op, ts_ms,
       before IS NOT NULL AS has_before, after IS NOT NULL AS has_after,
       {flat("before")}, {flat("after")}
FROM trip_changes"""

REJECTED_EVENTS = """
SELECT DISTINCT change_id, batch_id, op,
    CASE WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'unknown_op'
         WHEN ts_ms IS NULL THEN 'no_time'
         WHEN one IS NULL OR other IS NULL THEN 'no_image'
         WHEN one.trip_id IS NULL OR other.trip_id IS NULL THEN 'no_key'
         WHEN NOT regexp_full_match(one.trip_id, '[0-9a-f]{64}')
           OR NOT regexp_full_match(other.trip_id, '[0-9a-f]{64}') THEN 'bad_key' END AS reason
FROM (
    SELECT *, if(op IN ('u', 'd'), before, after) AS one, if(op = 'd', before, after) AS other
    FROM trip_changes)
WHERE reason IS NOT NULL"""

_OBJECTS = """
SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END
    AS object
FROM change_messages"""

# Templates that extract the JSON field at a path. Each returns null on a type mismatch.
_INTEGER = "json_type(object, '{0}') IN ('BIGINT', 'UBIGINT')"
_TEXT = "json_extract_string(object, '{0}')"
_STRING = f"if(json_type(object, '{{0}}') = 'VARCHAR', {_TEXT}, NULL)"
_LONG = f"if({_INTEGER}, TRY_CAST({_TEXT} AS BIGINT), NULL)"
_NUMBER = (
    f"if({_INTEGER} OR json_type(object, '{{0}}') = 'DOUBLE', {_TEXT}, NULL)::DOUBLE"
)
_CODE = f"if({_INTEGER}, {_TEXT}, {_STRING})"
_TIME = rf"""TRY_CAST(regexp_extract({_TEXT},
    '^(\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{{{1,6}}}})?)Z$', 1) AS TIMESTAMP)"""
_OBJECT = "if(json_type(object, '{0}') = 'OBJECT', true, NULL)"

_IMAGE = dict(
    zip(
        TRIP_COLUMNS.split(", "),
        (_STRING, _TIME, _TIME, _NUMBER, _NUMBER, _CODE, _CODE),
    )
)
_VALUES = {"op": _STRING, "ts_ms": _LONG} | {
    f"{image}.{name}": extractor
    for image in ("before", "after")
    for name, extractor in _IMAGE.items()
}
_MISTYPED = " OR ".join(
    f"(json_type(object, '$.{path}') != 'NULL' AND {extractor.format(f'$.{path}')} IS NULL)"
    for path, extractor in (_VALUES | {"before": _OBJECT, "after": _OBJECT}).items()
)
_PARSED = ", ".join(
    f"if(status = 'ok', {extractor.format(f'$.{path}')}, NULL) AS {path.replace('.', '_')}"
    for path, extractor in _VALUES.items()
)

PARSED_MESSAGES = f"""
SELECT message_id, status, {_PARSED}
FROM (
    SELECT *, CASE WHEN object IS NULL THEN 'not_object' WHEN {_MISTYPED} THEN 'bad_type'
                   ELSE 'ok' END AS status
    FROM ({_OBJECTS}))"""

SCHEMA_DRIFT = f"""
WITH places(place, path, expected) AS (VALUES
    ('top', '$', ['op', 'before', 'after', 'ts_ms']),
    ('before', '$.before', [{format_columns(TRIP_COLUMNS, "'{0}'")}]),
    ('after', '$.after', [{format_columns(TRIP_COLUMNS, "'{0}'")}])),
members AS (
    SELECT received_at, place, expected, json_keys(object, path) AS present
    FROM ({_OBJECTS}) JOIN places ON json_type(object, path) = 'OBJECT'),
names AS (SELECT *, unnest(list_distinct(expected || present)) AS field_name FROM members)
SELECT place, field_name, if(field_name IN expected, 'missing', 'unexpected') AS problem,
       count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM names WHERE (field_name IN expected) != (field_name IN present)
GROUP BY ALL"""
