"""Identity resolution for trips whose key changes across updates."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from annals.operators.components import connected_components
from annals.operators.events import UPDATE, op_in, to_changes, get_valid_events
from annals.operators.lookup import Lookup
from annals.operators.timeline import every_change
from annals.sources.scratch import materialize
from annals.trips import TRACKED_COLUMNS, TRIP_SPEC, read_change_feed

# All keys of a trip share one history, where a key change is tracked like any other change.
TRIP_GROUP = replace(
    TRIP_SPEC, key=("group_id",), tracked=("trip_id", *TRACKED_COLUMNS)
)


def resolve_identity_groups(events: DataFrame) -> DataFrame:
    """Return each key linked to another by an update, with its group's lowest key and size."""
    edges = (
        events.where(op_in(UPDATE))
        .selectExpr("before.trip_id AS a", "after.trip_id AS b")
        .where("a != '' AND b != ''")
    )
    return connected_components(edges).withColumnRenamed("node", "trip_id")


def trip_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the keys that belong to one trip, handling chains of any length, merges and cycles."""
    return resolve_identity_groups(read_change_feed(spark, data_dir))


def history_across_rekeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one contiguous history per identity group, so no superseded key stays current."""
    feed = read_change_feed(spark, data_dir)
    group_lookup = Lookup(
        resolve_identity_groups(get_valid_events(feed, TRIP_SPEC)).drop("group_size"),
        ["trip_id"],
    )
    changes = group_lookup.join_to(to_changes(feed, TRIP_SPEC), "left")
    changes = changes.withColumn("group_id", coalesce("group_id", "trip_id"))
    if not group_lookup.stored.is_small:
        # A large lookup needs a shuffle join. Materialize it so hot-key passes don't repeat it.
        changes = materialize(
            changes.select(*TRIP_GROUP.change_columns), "grouped"
        ).rows
    return every_change(changes, TRIP_GROUP).select(
        "group_id", *TRIP_SPEC.history_columns
    )
