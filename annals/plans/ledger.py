"""Batch ledger: each layer's row count after every batch, plus per-batch metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType

from annals.operators.quality import QualityCounts
from annals.plans.bronze import BRONZE
from annals.plans.gold import HISTORY
from annals.plans.silver import SILVER
from annals.settings import COMPACTION_INTERVAL
from annals.sources.batches import get_latest_batch
from annals.sources.tables import schema_of, create_local_df
from annals.sources.warehouse import Draft, Release

LEDGER = "ledger"

_ROW_COUNT_COLUMNS = ("bronze_rows", "silver_rows", "history_rows", "current_rows")
# Populated only by streaming runs, which validate events before writing them to bronze.
VALIDATION_COUNT_COLUMNS = (
    "received_rows",
    "no_change_rows",
    "filtered_rows",
    "unusable_rows",
    "accepted_rows",
)
_ENTRY_SCHEMA = schema_of(
    source=StringType(),
    batch_id=LongType(),
    **dict.fromkeys([*_ROW_COUNT_COLUMNS, "inserted", "replaced"], LongType()),
    grew=BooleanType(),
    **dict.fromkeys(VALIDATION_COUNT_COLUMNS, LongType()),
)


def ledger(release: Release) -> DataFrame:
    """Return one ledger row for each batch in the release."""
    buffered_entries = create_local_df(
        release.spark, release.notes.get(LEDGER, []), _ENTRY_SCHEMA
    )
    return (
        release.read(LEDGER).unionByName(buffered_entries)
        if LEDGER in release.tables
        else buffered_entries
    )


def sizes(release: Release) -> dict[str, int]:
    """Return each layer's row count from the release metadata, without scanning any data."""
    return dict.fromkeys(_ROW_COUNT_COLUMNS, 0) | release.notes.get("sizes", {})


def record_batch(draft: Draft, counts: QualityCounts, **validation_counts: int) -> None:
    """Record the draft's batch. Entries are buffered in ``notes`` and periodically flushed."""
    previous_counts = sizes(draft)
    draft.notes["sizes"] = {
        "bronze_rows": previous_counts["bronze_rows"] + counts.bronze_rows,
        "silver_rows": previous_counts["silver_rows"] + counts.silver_rows,
        "history_rows": counts.history_rows,
        "current_rows": counts.current_rows,
    }
    new_version_count = counts.history_rows - previous_counts["history_rows"]
    inserted_count = counts.current_rows - previous_counts["current_rows"]
    entry = {
        **get_latest_batch(draft)._asdict(),
        **sizes(draft),
        "inserted": inserted_count,
        "replaced": new_version_count - inserted_count,
        "grew": new_version_count > 0,
        "no_change_rows": counts.no_change_rows,
        **validation_counts,
    }
    draft.notes[LEDGER] = [*draft.notes.get(LEDGER, []), entry]
    if len(draft.notes[LEDGER]) >= COMPACTION_INTERVAL.get(draft.spark):
        draft.append(
            LEDGER,
            create_local_df(
                draft.spark, draft.notes.pop(LEDGER), _ENTRY_SCHEMA
            ).coalesce(1),
        )


def refresh_row_counts(draft: Draft) -> None:
    """Recompute each layer's row count after changes made outside a batch."""
    existing_layers = {BRONZE, SILVER} & draft.tables.keys()
    row_counts = {f"{name}_rows": draft.read(name).count() for name in existing_layers}
    if HISTORY.exists(draft):
        count_exprs = "count(*) AS history_rows", "count_if(is_current) AS current_rows"
        row_counts |= HISTORY.read(draft).selectExpr(*count_exprs).first().asDict()
    draft.notes["sizes"] = row_counts
