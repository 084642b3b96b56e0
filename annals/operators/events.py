"""CDC events: rows with ``op``, ``before`` and ``after`` images, and ``ts_ms``.

Op codes must match exactly, so ``U`` and `` u`` are not updates. No value is trimmed or cleaned.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when
from pyspark.sql.types import LongType, StringType, StructType

from annals.functions.compare import all_of, same
from annals.functions.epoch import from_epoch_ms, is_valid_epoch_ms
from annals.operators.spec import HistorySpec
from annals.sources.tables import field_names, schema_of

# CDC op codes.
CREATE = "c"
UPDATE = "u"
DELETE = "d"
SNAPSHOT_READ = "r"

IMAGES = ("before", "after")


def event_schema(image_schema: StructType) -> StructType:
    return schema_of(
        op=StringType(), before=image_schema, after=image_schema, ts_ms=LongType()
    )


def op_in(*ops: str) -> Column:
    """Check whether the event's op is one of ``ops``. Never evaluates to null."""
    return F.col("op").isNotNull() & F.col("op").isin(*ops)


def has_both_images() -> Column:
    return F.col("before").isNotNull() & F.col("after").isNotNull()


def is_noop_update(tracked_cols: Sequence[str]) -> Column:
    """Check whether both images are present and equal in every tracked column."""
    return has_both_images() & same("before", "after", tracked_cols)


def image_columns(image: str, fields: Sequence[str]) -> list[Column]:
    """Return an image's fields as prefixed top-level columns, e.g. ``after_fare_amount``."""
    return [F.col(f"{image}.{name}").alias(f"{image}_{name}") for name in fields]


def flatten_images(
    events: DataFrame, *leading_cols: str, presence: bool = False
) -> DataFrame:
    """Flatten both images. ``presence`` adds flags to tell a null image from an all-null one."""
    presence_flags = [
        F.col(image).isNotNull().alias(f"has_{image}") for image in IMAGES if presence
    ]
    fields = field_names(events.schema, "after")
    return events.select(
        *leading_cols,
        *presence_flags,
        *image_columns("before", fields),
        *image_columns("after", fields),
    )


def after_columns(fields: Sequence[str]) -> list[Column]:
    """Return the after image's fields without a prefix, plus ``event_ts`` in epoch seconds."""
    return [
        *(F.col(f"after.{name}") for name in fields),
        (F.col("ts_ms") / 1000).alias("event_ts"),
    ]


def flatten(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build the silver layer: one flat row per create or update event."""
    return events.where(op_in(CREATE, UPDATE)).select(*after_columns(fields))


def entity_key_columns(spec: HistorySpec) -> dict[str, Column]:
    """Return the event's entity key columns. Deletes take the key from the before image."""
    after_key = {name: F.col(f"after.{name}") for name in spec.key}
    if not spec.delete_flag:
        return after_key
    return {
        name: when(op_in(DELETE), F.col(f"before.{name}")).otherwise(after_key[name])
        for name in spec.key
    }


def is_relevant(spec: HistorySpec) -> Column:
    """Check whether the op affects the history. Deletes do only if the spec has a delete flag."""
    return op_in(CREATE, UPDATE, DELETE) if spec.delete_flag else op_in(CREATE, UPDATE)


def has_key_and_time(spec: HistorySpec) -> Column:
    return all_of(
        col.isNotNull() for col in entity_key_columns(spec).values()
    ) & is_valid_epoch_ms(F.col("ts_ms"))


def get_valid_events(events: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return relevant events with a key and a valid timestamp, adding top-level key columns."""
    return events.where(is_relevant(spec) & has_key_and_time(spec)).withColumns(
        entity_key_columns(spec)
    )


def get_invalid_events(events: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return relevant events that lack a key or a valid timestamp, adding a ``reason`` column."""
    return events.where(is_invalid_event(spec)).withColumn(
        "reason", invalid_event_reason()
    )


def is_invalid_event(spec: HistorySpec) -> Column:
    return is_relevant(spec) & ~has_key_and_time(spec)


def invalid_event_reason() -> Column:
    return when(is_valid_epoch_ms(F.col("ts_ms")), "no_key").otherwise("no_time")


def to_changes(events: DataFrame, spec: HistorySpec) -> DataFrame:
    """Convert valid events to the flat change records described by ``spec``.

    Columns other than the images, such as a feed offset or a batch number, are preserved.
    """
    return (
        get_valid_events(events, spec)
        .withColumns(change_fields(events, spec))
        .drop(*IMAGES)
    )


def change_fields(events: DataFrame, spec: HistorySpec) -> dict[str, Column]:
    """Return the column expressions that derive a change record from an event."""
    fields = {
        name: F.col(f"after.{name}") for name in field_names(events.schema, "after")
    }
    fields |= {**entity_key_columns(spec), spec.time: from_epoch_ms(F.col("ts_ms"))}
    return fields | ({spec.delete_flag: op_in(DELETE)} if spec.delete_flag else {})


def build_image(
    image_schema: StructType, overrides: Mapping[str, Column] | None = None
) -> Column:
    """Build an image struct from the row's columns and ``overrides``, cast to the schema's types."""
    values = {name: F.col(name) for name in image_schema.names} | dict(overrides or {})
    if len(values) > len(image_schema.names):
        raise ValueError(
            f"the image has no field {sorted(set(values) - set(image_schema.names))}"
        )
    return struct(
        *(values[f.name].cast(f.dataType).alias(f.name) for f in image_schema.fields)
    )


def build_create_events(
    df: DataFrame, image_schema: StructType, ts_ms: Column
) -> DataFrame:
    """Build a create event for each row."""
    return _build_events(
        df, CREATE, lit(None).cast(image_schema), build_image(image_schema), ts_ms
    )


def build_update_events(
    df: DataFrame,
    image_schema: StructType,
    overrides: Mapping[str, Column],
    ts_ms: Column,
) -> DataFrame:
    """Build an update event for each row, applying ``overrides`` to the after image."""
    return _build_events(
        df,
        UPDATE,
        build_image(image_schema),
        build_image(image_schema, overrides),
        ts_ms,
    )


def _build_events(
    df: DataFrame, op: str, before: Column, after: Column, ts_ms: Column
) -> DataFrame:
    return df.select(
        lit(op).alias("op"),
        before.alias("before"),
        after.alias("after"),
        ts_ms.cast("long").alias("ts_ms"),
    )
