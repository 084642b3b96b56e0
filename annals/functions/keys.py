"""Hash-based surrogate keys for rows that have no primary key."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StructType, TimestampNTZType

from annals.functions.epoch import MICROSECOND_FORMAT_OPTIONS, to_epoch_seconds

# Key format: the lowercase hex SHA-256 digest of the values joined by this separator.
SEPARATOR = "|"
HASH_BITS = 256
KEY_PATTERN = r"\A[0-9a-f]{64}\z"

# Captures the significant fraction digits and any exponent minus sign in a number like 2.5000e+07.
_EXPONENT_PADDING_PATTERN = "([.][0-9]+?)0*e[+]?(-?)0*"


def hashed_key(columns: Sequence[str], mark_nulls: bool = False) -> Column:
    """Build a surrogate key by hashing the columns' string values.

    By default a null is skipped along with its separator, so rows that differ only in the position
    of a null collide. With ``mark_nulls``, a null becomes an empty string and keeps its position.
    Rows without nulls get the same key either way.
    """
    string_cols = [to_stable_string(name) for name in columns]
    if mark_nulls:
        string_cols = [coalesce(col, lit("")) for col in string_cols]
    return sha2(concat_ws(SEPARATOR, *string_cols), HASH_BITS)


def to_stable_string(column: str) -> Column:
    """Cast a column to string, using the shortest round-trip representation for doubles.

    Before Java 19, some doubles in scientific notation get extra digits: 2.0E23 prints as
    1.9999999999999998E23.
    """
    string_sql = f"string(`{column}`)"
    double_sql = f"try_cast({string_sql} AS double)"
    candidates = [
        f"format_string('%.{digits}e', {double_sql})" for digits in (14, 15, 16)
    ]
    when_clauses = " ".join(
        f"WHEN try_cast({c} AS double) = {double_sql} THEN {c}" for c in candidates
    )
    trimmed_sql = f"regexp_replace(CASE {when_clauses} ELSE {string_sql} END, '{_EXPONENT_PADDING_PATTERN}', '$1E$2')"
    is_scientific = f"typeof(`{column}`) = 'double' AND contains({string_sql}, 'E')"
    return expr(f"if({is_scientific}, {trimmed_sql}, {string_sql})")


def is_hashed_key(key: Column) -> Column:
    """Return whether a string matches the hashed key format."""
    return key.rlike(KEY_PATTERN)


def fingerprint(schema: StructType) -> Column:
    """Compute a binary SHA-256 row hash over the schema's columns for exact row comparison.

    Unlike ``hashed_key``, it preserves all null positions and distinguishes a null struct from a
    struct of nulls.
    """
    row = _canonicalize(struct(*schema.names), schema)
    return unhex(sha2(to_json(row, MICROSECOND_FORMAT_OPTIONS), HASH_BITS))


def _canonicalize(value: Column, data_type: DataType) -> Column:
    """Convert a value to a compact form that is fast to serialize, normalizing -0.0 to 0.0."""
    if isinstance(data_type, StructType):
        fields = [
            _canonicalize(value[f.name], f.dataType).alias(str(i))
            for i, f in enumerate(data_type)
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, TimestampNTZType):
        return to_epoch_seconds(value)
    return value + 0.0 if isinstance(data_type, DoubleType) else value
