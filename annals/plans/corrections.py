"""Apply rule-based bulk corrections to trips, such as a missing surcharge, as one validated batch.

Corrections are written to bronze as update events, so they are traced and rolled back like any
other event. They use a separate source, with batch IDs independent of the change feed's.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    ifnull,
    inline,
    isnull,
    lit,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from annals.functions.amounts import add_present
from annals.functions.compare import any_of
from annals.functions.epoch import is_valid_epoch_ms, to_epoch_micros, to_epoch_ms
from annals.operators.events import is_noop_update, build_update_events
from annals.operators.latest import first_per_key
from annals.operators.lookup import Lookup
from annals.operators.ordered import OrderedRows, first_following, sum_preceding
from annals.operators.quality import Report, require_min_rows
from annals.operators.spans import Spans
from annals.plans.bronze import get_image_schema, write_bronze
from annals.plans.capture import MAX_ADJUSTMENT
from annals.plans.fact import FACT, load_fact, deduplicate_trips
from annals.plans.gold import HISTORY
from annals.plans.runs import (
    STRUCTURAL_CHECKS,
    import_history,
    finish_batch,
    get_live_history,
)
from annals.sources.batches import Batch, BatchFeed, begin_batch, get_latest_batch
from annals.sources.scratch import materialize
from annals.sources.tables import empty_table
from annals.sources.warehouse import Draft, Release, Warehouse
from annals.trips import NUMERIC_COLUMNS, read_history, read_table

CORRECTION, RULE = "correction", "rule"
REJECTED_RULES = "rejected_rules"

_ADDED_COLUMNS = [f"added_{name}" for name in NUMERIC_COLUMNS]
# Running totals are partitioned by area and ordered by epoch microseconds.
# Trips without a pickup time get a separate partition in each area.
_TIMELINE_KEY = ["area", "timed"]
_EVER, _NEVER = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Correction:
    """A correction that sets ``changed`` values on trips matching ``where``, effective ``ts_ms``."""

    where: Column
    changed: Mapping[str, Column]
    ts_ms: int


def get_current_trips(release: Release) -> DataFrame:
    """Return each trip's current version, falling back to its fact row if it has no version yet.

    ``seen_ms`` is the timestamp of the trip's latest change.
    """
    image_schema = get_image_schema(release)
    trips = empty_table(release.spark, image_schema).withColumn(
        "seen_ms", lit(None).cast("long")
    )
    if HISTORY.exists(release):
        seen_ms = to_epoch_ms(col(f"newest.{HISTORY.spec.time}")).alias("seen_ms")
        trips = (
            HISTORY.heads.read(release)
            .where("current_rows = 1")
            .select(*image_schema.names, seen_ms)
        )
    if FACT in release.tables:
        fact_only_trips = deduplicate_trips(release.read(FACT)).join(
            trips, "trip_id", "anti"
        )
        trips = trips.unionByName(fact_only_trips, allowMissingColumns=True)
    return trips


def run_corrections(
    warehouse: Warehouse,
    batch_id: int,
    corrections: Sequence[Correction],
    enforce: Collection[str] = STRUCTURAL_CHECKS,
) -> Report:
    """Apply corrections to the current trips, using the first matching correction for each trip.

    If a trip has changed since the correction's timestamp, it is corrected 1 ms after that change.
    Rerunning the latest batch is idempotent because it starts from the state before that batch.
    """
    if not corrections:
        raise ValueError("a batch needs at least one correction")

    def get_first_match(get_value: Callable[[Correction], Column | int]) -> Column:
        case_expr = when(corrections[0].where, get_value(corrections[0]))
        for correction in corrections[1:]:
            case_expr = case_expr.when(correction.where, get_value(correction))
        return case_expr

    def build_corrected_column(name: str) -> Column:
        data_type = get_image_schema(draft)[name].dataType
        return get_first_match(lambda c: c.changed.get(name, col(name)).cast(data_type))

    draft = begin_batch(warehouse, Batch(CORRECTION, batch_id))
    matched_trips = get_current_trips(draft).where(any_of(c.where for c in corrections))
    updates = {
        name: build_corrected_column(name) for c in corrections for name in c.changed
    }
    return _apply_updates(
        draft, matched_trips, updates, get_first_match(lambda c: c.ts_ms), enforce
    )


def run_rules(
    warehouse: Warehouse,
    rules: BatchFeed,
    batch_id: int,
    enforce: Collection[str] = STRUCTURAL_CHECKS,
) -> Report:
    """Apply one batch of rules, each of which adds an amount to trips in an area and time range.

    All rules matching a trip are summed into one update, rounded to six decimals. Updates take
    effect at the batch's latest rule timestamp, but always after the trip's end and last change.
    Invalid rules are quarantined, as are duplicates of a rule with a lower ID.
    """
    draft = rules.begin(warehouse, batch_id)
    batch_rules = rules.rows.where(col("batch_id") == batch_id).withColumn(
        "reason", _rule_rejection_reason()
    )
    dedup_columns = [name for name in batch_rules.columns if name != "rule_id"]
    deduplicated_rules = first_per_key(
        batch_rules.where("reason IS NULL"), dedup_columns, ["rule_id"]
    )
    valid_rules = materialize(deduplicated_rules, "rules").rows
    rejected_rules = batch_rules.join(valid_rules, "rule_id", "anti").fillna(
        {"reason": "repeated"}
    )
    draft.append(REJECTED_RULES, rejected_rules)

    matched_trips = join_rule_totals(get_current_trips(draft), valid_rules)
    updates = {}
    for name in NUMERIC_COLUMNS:
        total = col(f"added_{name}").cast("double")
        updates[name] = when(total != 0, F.round(col(name) + total, 6)).otherwise(
            col(name)
        )
    after_trip_end_ms = (
        to_epoch_ms(greatest("tpep_pickup_datetime", "tpep_dropoff_datetime")) + 1
    )
    effective_ms = greatest(
        lit(valid_rules.agg(F.max("ts_ms")).first()[0]), after_trip_end_ms
    )
    return _apply_updates(draft, matched_trips, updates, effective_ms, enforce)


def run_pending_rules(
    warehouse: Warehouse, rules: DataFrame, enforce: Collection[str] = STRUCTURAL_CHECKS
) -> None:
    """Apply every rule batch that has not yet been applied to the warehouse."""
    feed = BatchFeed(rules, RULE)
    for batch_id in feed.pending(warehouse):
        run_rules(warehouse, feed, batch_id, enforce)


def join_rule_totals(trips: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the trips affected by the rules, with totals as defined by ``compute_rule_totals``.

    The rules are pre-aggregated into time spans with a constant total. If the spans are small
    enough to broadcast, the trips are scanned once and only the matching ones are shuffled.
    """
    spans = Spans(_build_total_spans(rules), _TIMELINE_KEY)
    if not spans.stored.is_small:
        trips = materialize(trips, "trips").rows
        return Lookup(compute_rule_totals(trips, rules), ["trip_id"]).join_to(trips)
    passthrough_columns = (
        any_value(name).alias(name) for name in trips.columns if name != "trip_id"
    )
    return (
        spans.join_to(_map_trips_to_timelines(trips), "place")
        .groupBy("trip_id")
        .agg(
            *passthrough_columns, *(F.sum(name).alias(name) for name in _ADDED_COLUMNS)
        )
    )


def compute_rule_totals(trips: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the total adjustments (``added_fare_amount`` etc.) for each affected trip.

    Running totals avoid a range join between rules and trips. Each rule adds its amount at the
    start of its time range and subtracts it at the end. Each trip then sums the running totals
    for its own zip and for all zips as of its pickup time.
    """
    trip_points = _map_trips_to_timelines(trips).select(
        *_TIMELINE_KEY, "place", lit(True).alias("is_trip"), "trip_id"
    )
    deltas = _build_rule_deltas(rules).withColumn("is_trip", lit(False))
    timeline = deltas.unionByName(trip_points, allowMissingColumns=True)
    return (
        OrderedRows.of(timeline, _TIMELINE_KEY, ["place", "is_trip", "trip_id"])
        .scan(**{name: sum_preceding(col(name)) for name in _ADDED_COLUMNS})
        .rows.where(col("is_trip") & _has_nonzero_total())
        .groupBy("trip_id")
        .agg(*(F.sum(name).alias(name) for name in _ADDED_COLUMNS))
    )


def bulk_corrections_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all batches of correction rules to the stored trips, and return the history.

    Rules apply on top of the repaired history, or the fact rows for trips with no history.
    """
    warehouse = Warehouse.scratch(spark, "corrections")
    require_min_rows(load_fact(warehouse, read_table(spark, data_dir, "source_trips")))
    import_history(warehouse, read_history(spark, data_dir))
    run_pending_rules(warehouse, read_table(spark, data_dir, "correction_rules"))
    return HISTORY.read(warehouse.latest())


def _pickup_zip_area() -> Column:
    return concat(lit("zip "), "pickup_zip")


def _has_nonzero_total() -> Column:
    return any_of(col(name) != 0 for name in _ADDED_COLUMNS)


def _map_trips_to_timelines(trips: DataFrame) -> DataFrame:
    """Explode each trip onto its zip's timeline and the all-zips timeline, at position ``place``."""
    pickup = col("tpep_pickup_datetime")
    position_columns = {
        "timed": pickup.isNotNull(),
        "place": ifnull(to_epoch_micros(pickup), lit(_EVER)),
    }
    wildcard_area = lit("any")
    areas = when(isnull("pickup_zip"), array(wildcard_area))
    areas = areas.otherwise(array(_pickup_zip_area(), wildcard_area))
    return trips.withColumns(position_columns).withColumn("area", explode(areas))


def _build_rule_deltas(rules: DataFrame) -> DataFrame:
    """Build the signed running-total deltas at each rule's start and end position (``place``)."""
    start = col("pickup_from")
    end = col("pickup_to")
    min_position = lit(_EVER)

    def build_boundary(has_time: bool, position: Column, sign: int) -> Column:
        fields = {"timed": lit(has_time), "place": position, "sign": lit(sign)}
        return struct(*(value.alias(name) for name, value in fields.items()))

    boundaries = array(
        build_boundary(True, coalesce(to_epoch_micros(start), min_position), 1),
        build_boundary(True, to_epoch_micros(end), -1),
        # Only unbounded rules apply to trips that have no pickup time.
        build_boundary(False, when(start.isNull() & end.isNull(), min_position), 1),
    )
    delta = (col("amount") * col("sign")).cast("decimal(24,15)")
    delta_columns = [
        when(col("field_name") == name, delta).alias(f"added_{name}")
        for name in NUMERIC_COLUMNS
    ]
    boundary_rows = rules.select("*", inline(boundaries)).where("place IS NOT NULL")
    return boundary_rows.select(
        coalesce(_pickup_zip_area(), lit("any")).alias("area"),
        "timed",
        "place",
        *delta_columns,
    )


def _build_total_spans(rules: DataFrame) -> DataFrame:
    """Compute the totals between consecutive rule boundaries, as inclusive ``[first, last]`` spans."""
    preceding_totals = {
        f"before_{name}": sum_preceding(col(name)) for name in _ADDED_COLUMNS
    }
    totals = {
        name: add_present(col(f"before_{name}"), col(name)) for name in _ADDED_COLUMNS
    }
    span_end = coalesce(try_subtract("next", lit(1)), lit(_NEVER))
    return (
        OrderedRows.of(_build_rule_deltas(rules), _TIMELINE_KEY, ["place"])
        .scan(**preceding_totals, next=first_following(col("place")))
        .with_columns(**totals)
        .where(~col("next").eqNullSafe(col("place")) & _has_nonzero_total())
        .select(
            *_TIMELINE_KEY,
            col("place").alias("first"),
            span_end.alias("last"),
            *_ADDED_COLUMNS,
        )
    )


def _rule_rejection_reason() -> Column:
    field = col("field_name")
    amount = col("amount")
    return (
        when(field.isNull() | ~field.isin(*NUMERIC_COLUMNS), "unknown_field")
        .when(amount.isNull() | (amount == 0), "no_amount")
        .when(F.abs(amount) >= MAX_ADJUSTMENT, "amount_too_large")
        .when(col("pickup_from") >= col("pickup_to"), "empty_period")
        .when(~is_valid_epoch_ms(col("ts_ms")), "no_time")
    )


def _apply_updates(
    draft: Draft,
    trips: DataFrame,
    updates: Mapping[str, Column],
    ts_ms: Column,
    enforce: Collection[str],
) -> Report:
    """Write one update event per trip, skipping no-op updates, and finish the batch."""
    batch = get_latest_batch(draft)
    tracked_columns = get_live_history(draft).spec.tracked
    # The merge would skip an event that is not newer than the trip's latest change.
    effective_ms = greatest(ts_ms, col("seen_ms") + 1)
    events = build_update_events(trips, get_image_schema(draft), updates, effective_ms)
    change_id = xxhash64(
        lit(batch.source), lit(batch.batch_id).cast("long"), "after.trip_id"
    )
    events = events.where(~is_noop_update(tracked_columns)).withColumn(
        "change_id", change_id
    )
    return finish_batch(draft, write_bronze(draft, events, batch), enforce)
