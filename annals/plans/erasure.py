"""Erase trips from every warehouse table, including rows stored under any of their linked keys."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    sha2,
)

from annals.operators.events import IMAGES, flatten
from annals.operators.lookup import Lookup
from annals.operators.quality import enforce_check
from annals.plans.bronze import BRONZE, BRONZE_COLUMNS, REJECTED_EVENTS
from annals.plans.fact import FACT, read_keyed_trips
from annals.plans.gold import PLAIN_HISTORY
from annals.plans.identity import resolve_identity_groups
from annals.plans.ledger import refresh_row_counts
from annals.plans.revenue import REVENUE, rebuild_revenue
from annals.plans.silver import SILVER, to_silver
from annals.session import run_concurrently
from annals.sources.batches import FEED, begin_step
from annals.sources.warehouse import Draft, Release, Warehouse
from annals.trips import (
    TRIP_SPEC,
    ZIP_COLUMNS,
    read_change_feed,
    read_history,
    read_table,
)

log = logging.getLogger(__name__)

# Matches a trip key in a raw payload, even if the JSON is malformed.
_KEY_IN_PAYLOAD = r'(?i)"trip_id"\s*:\s*"([^"]*)'


def find_linked_keys(release: Release, requests: DataFrame) -> DataFrame:
    """Return each requested ``trip_id`` and all keys linked by stored updates, in either direction."""
    requested_keys = requests.select("trip_id").where("trip_id != ''")
    if BRONZE not in release.tables:
        return requested_keys.distinct()
    events = release.read(BRONZE)
    if REJECTED_EVENTS in release.tables:
        events = events.unionByName(
            release.read(REJECTED_EVENTS), allowMissingColumns=True
        )
    groups = resolve_identity_groups(events)
    requested_groups = (
        groups.join(requested_keys, "trip_id", "semi").select("group_id").distinct()
    )
    linked_keys = Lookup(requested_groups, ["group_id"]).join_to(groups, "semi")
    return linked_keys.select("trip_id").union(requested_keys).distinct()


def erase_trips(warehouse: Warehouse, requests: DataFrame) -> dict[str, int]:
    """Delete every row that references a requested trip, and return deleted row counts by table.

    Quarantine and archive tables are included. All tables change atomically in one release, so an
    interrupted run deletes no rows or key links and is safe to retry. That release withdraws all
    earlier ones, so it cannot be rolled back. Their files are removed if this run wrote them;
    ``Warehouse.left_behind`` lists the others.
    """
    draft = begin_step(warehouse, "erasure")
    keys = Lookup(find_linked_keys(draft, requests).toDF("_key"), ["_key"])
    snapshots = {
        table: df for table in draft.tables if _has_trip_keys(df := draft.read(table))
    }
    # Rebuild silver from bronze: events are also erased by their before-image key, which silver lacks.
    derived_tables = {SILVER} if {BRONZE, SILVER} <= snapshots.keys() else set()
    run_concurrently(
        draft.spark,
        *(
            partial(_erase_keys, draft, name, keys)
            for name in {*snapshots} - derived_tables
        ),
    )
    if derived_tables:
        draft.replace(
            SILVER,
            flatten(draft.read(BRONZE), snapshots[SILVER].drop("event_ts").columns),
        )
    erased_counts = run_concurrently(
        draft.spark,
        *(
            partial(_verify_and_count_erased, draft, *item, keys)
            for item in snapshots.items()
        ),
    )
    refresh_row_counts(draft)
    if REVENUE in draft.tables:
        rebuild_revenue(draft)
    draft.withdraw_before(draft.number)
    draft.publish()
    warehouse.remove_withdrawn()
    return dict(zip(snapshots, erased_counts))


def history_erase_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the requested trips from fact, bronze, silver and history; return the remaining rows."""
    warehouse = Warehouse.scratch(spark, "erasure")
    feed = read_change_feed(spark, data_dir)
    layers = {
        FACT: read_keyed_trips(spark, data_dir),
        BRONZE: feed.withColumn("source", lit(FEED)).select(*BRONZE_COLUMNS),
        SILVER: to_silver(feed),
        PLAIN_HISTORY: read_history(spark, data_dir),
    }
    draft = warehouse.draft()
    run_concurrently(
        spark, *(partial(draft.replace, table, df) for table, df in layers.items())
    )
    draft.publish()

    erased_counts = erase_trips(
        warehouse, read_table(spark, data_dir, "erasure_requests")
    )
    log.warning("rows erased: %s", erased_counts)

    read = warehouse.latest().read
    remaining = read(PLAIN_HISTORY).withColumn("layer", lit("gold"))
    for layer, df in {
        "fact": read(FACT).withColumns(
            {name: col(name).cast("string") for name in ZIP_COLUMNS}
        ),
        "bronze": read(BRONZE).select("change_id", "after.*"),
        "silver": read(SILVER),
    }.items():
        remaining = remaining.unionByName(df.withColumn("layer", lit(layer)), True)
    return remaining.select("layer", "change_id", *TRIP_SPEC.history_columns)


def _has_trip_keys(df: DataFrame) -> bool:
    return "payload" in df.columns or bool(_key_columns(df))


def _key_columns(df: DataFrame) -> list[Column]:
    top_level_keys = [col("trip_id")] if "trip_id" in df.columns else []
    return top_level_keys + [
        col(f"{image}.trip_id") for image in IMAGES if image in df.columns
    ]


def _explode_keys(df: DataFrame) -> Column:
    """Explode a row's trip references into ``_key``. A raw payload may contain any number of them."""
    referenced_keys = array(*_key_columns(df))
    if "payload" in df.columns:
        payload_keys = regexp_extract_all(
            coalesce("payload", lit("")), lit(_KEY_IN_PAYLOAD)
        )
        referenced_keys = concat(referenced_keys, payload_keys)
    return explode(referenced_keys).alias("_key")


def _erase_keys(draft: Draft, table: str, keys: Lookup) -> None:
    remaining = original = draft.read(table)
    for key in _key_columns(original):
        remaining = keys.join_to(remaining.withColumn("_key", key), "anti")
    if "payload" in original.columns:
        remaining = remaining.withColumn("_digest", sha2("payload", 256))
        matched_payloads = keys.join_to(
            remaining.select("_digest", _explode_keys(original)), "semi"
        )
        remaining = Lookup(
            matched_payloads.select("_digest").distinct(), ["_digest"]
        ).join_to(remaining, "anti")
    draft.replace(table, remaining.select(*original.columns))


def _verify_and_count_erased(
    draft: Draft, table: str, before: DataFrame, keys: Lookup
) -> int:
    """Verify that none of the keys remain in the table, and return the number of deleted rows."""
    after = draft.read(table)
    referenced_keys = after.select(_explode_keys(after))
    enforce_check(f"erased_from_{table}", keys.join_to(referenced_keys, "semi").count())
    return before.count() - after.count()
