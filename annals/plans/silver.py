"""Silver layer: flattened after images of create and update events."""

from pyspark.sql import DataFrame, SparkSession

from annals.operators.events import flatten
from annals.operators.quality import enforce_check, count_silver_column_mismatches
from annals.sources.warehouse import Draft, Warehouse
from annals.trips import FLAT_COLUMNS, TRIP_SPEC, read_change_feed

SILVER = "silver"


def to_silver(events: DataFrame) -> DataFrame:
    return flatten(events, FLAT_COLUMNS)


def rebuild_silver(draft: Draft, events: DataFrame) -> None:
    """Overwrite the silver table with the flattened ``events`` and validate its schema."""
    silver = draft.replace(SILVER, to_silver(events))
    enforce_check("silver_schema", count_silver_column_mismatches(silver, TRIP_SPEC))


def silver_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the whole feed into the silver table and return the published table."""
    draft = Warehouse.scratch(spark, "silver").draft()
    rebuild_silver(draft, read_change_feed(spark, data_dir))
    return draft.publish().read(SILVER)
