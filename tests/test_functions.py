import hashlib
import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from annals.functions import amounts
from annals.functions.epoch import (
    MIN_EPOCH_MS,
    MAX_EPOCH_MS,
    from_epoch_ms,
    to_epoch_ms,
    week_start,
)
from annals.functions.keys import to_stable_string, fingerprint, hashed_key
from annals.sources.tables import (
    SchemaError,
    conform_to_schema,
    schema_of,
    create_local_df,
)
from annals.trips import EVENT_SCHEMA, ROW_IMAGE_SCHEMA, SOURCE_SCHEMA
from tests.support import at, event, make_feed_df, trip

pytestmark = pytest.mark.usefixtures("foreign_zone")

# This local time does not exist in the session time zone because it falls in the DST gap.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


def evaluate(spark, column_fn, data_type, values):
    df = create_local_df(
        spark, [{"value": value} for value in values], schema_of(value=data_type)
    )
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_hashed_key_is_sha256_of_concatenated_values(spark):
    rows = [
        (
            DST_GAP_TIME,
            DST_GAP_TIME.replace(microsecond=250_000),
            8.0,
            -12.35,
            4702,
            10001,
        ),
        (None, None, 0.0005, 1e7, None, 4702),
        (None,) * 6,
    ]
    source_df = create_local_df(
        spark, [dict(zip(SOURCE_SCHEMA.names, row)) for row in rows], SOURCE_SCHEMA
    )
    keys_df = source_df.select(
        hashed_key(SOURCE_SCHEMA.names),
        hashed_key(SOURCE_SCHEMA.names, mark_nulls=True),
    )
    full_row_text = "2025-03-09 02:30:00|2025-03-09 02:30:00.25|8.0|-12.35|4702|10001"
    assert [tuple(row) for row in keys_df.collect()] == [
        (sha256(full_row_text), sha256(full_row_text)),
        (sha256("5.0E-4|1.0E7|4702"), sha256("||5.0E-4|1.0E7||4702")),
        (sha256(""), sha256("|||||")),
    ]


def test_doubles_use_shortest_string_representation(spark):
    texts = [
        "2.0E23",
        "9.5E21",
        "2.82879384806159E17",
        "1.0E23",
        "5.684341886080802E-14",
        "-1.0E7",
    ]
    texts += [
        "1.7976931348623157E308",
        "1.0E-100",
        "1.005E10",
        "0.001",
        "-0.0",
        "-Infinity",
        "NaN",
    ]

    def stringify(_):
        return to_stable_string("value")

    assert evaluate(spark, stringify, DoubleType(), [*map(float, texts), None]) == [
        *texts,
        None,
    ]
    assert evaluate(spark, stringify, StringType(), ["1.50E3"]) == ["1.50E3"]


def test_fingerprints_match_iff_events_are_equal(spark):
    equal_images = [trip("a", 0.0), trip("a", -0.0)]
    distinct_images = [
        None,
        dict.fromkeys(ROW_IMAGE_SCHEMA.names),
        trip("a", None),
        trip("a", math.nan),
        trip("a", 1e-9),
        trip("a", pickup_zip=""),
        trip("a", dropoff_zip=""),
        trip("a", tpep_pickup_datetime=DST_GAP_TIME),
        trip("a", tpep_pickup_datetime=DST_GAP_TIME.replace(hour=3)),
        trip("a", tpep_pickup_datetime=DST_GAP_TIME.replace(microsecond=1)),
    ]
    feed_df = make_feed_df(
        spark, *(event(1, 0, image) for image in equal_images + distinct_images)
    )
    fingerprints = (
        feed_df.select(fingerprint(EVENT_SCHEMA)).toArrow().column(0).to_pylist()
    )
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == len(distinct_images) + 1


def test_epoch_ms_round_trip(spark):
    millis = [MIN_EPOCH_MS, -1, 0, 1741487400500, MAX_EPOCH_MS]
    timestamps = evaluate(spark, from_epoch_ms, LongType(), millis)
    assert timestamps == [at(value) for value in millis]
    assert evaluate(spark, to_epoch_ms, TimestampNTZType(), timestamps) == millis


def test_out_of_range_epoch_ms_returns_null(spark):
    millis = [None, MIN_EPOCH_MS - 1, MAX_EPOCH_MS + 1, 2**63 - 1]
    assert evaluate(spark, from_epoch_ms, LongType(), millis) == [None] * 4


def test_fractional_milliseconds_are_rounded_down(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
        datetime(1970, 1, 1, 0, 0, 0, 1_999),
    ]
    assert evaluate(spark, to_epoch_ms, TimestampNTZType(), timestamps) == [-1, 1]


def test_weeks_start_on_monday(spark):
    timestamps = [DST_GAP_TIME, datetime(2025, 3, 10)]
    week_starts = evaluate(spark, week_start, TimestampNTZType(), timestamps)
    assert week_starts == [date(2025, 3, 3), date(2025, 3, 10)]


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([0.1] * 30 + [None, math.nan, math.inf], 3.0),
        ([1e300, 0.25, -1e300], 0.25),
        ([None], 0.0),
    ],
)
def test_total_skips_non_finite_values_and_preserves_precision(spark, values, total):
    assert evaluate(spark, amounts.total, DoubleType(), values) == [total]


def test_conform_to_schema_casts_types_and_rejects_missing_columns(spark):
    utc_time = DST_GAP_TIME.replace(tzinfo=UTC)
    row = dict(zip(SOURCE_SCHEMA.names, [utc_time, utc_time, 2, "10.5", "4702", 10001]))
    source_df = spark.createDataFrame([row])
    conformed = conform_to_schema(source_df, SOURCE_SCHEMA).toArrow().to_pylist()
    assert [*conformed[0].values()] == [
        DST_GAP_TIME,
        DST_GAP_TIME,
        2.0,
        10.5,
        4702,
        10001,
    ]
    with pytest.raises(SchemaError, match="fare_amount"):
        conform_to_schema(source_df.drop("fare_amount"), SOURCE_SCHEMA)
