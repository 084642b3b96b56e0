"""Exactly-once micro-batch publishing, with release retention to limit storage growth."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct, when
from pyspark.sql.streaming import DataStreamWriter

from annals.operators.events import (
    change_fields,
    is_relevant,
    is_invalid_event,
    invalid_event_reason,
)
from annals.operators.layout import compact_if_due
from annals.operators.spec import HistorySpec
from annals.plans.bronze import REJECTED_EVENTS
from annals.session import run_concurrently
from annals.settings import RETAINED_RELEASES
from annals.sources.batches import release_before_batch
from annals.sources.scratch import cached, cleaning_up
from annals.sources.warehouse import Draft, Warehouse

BatchWriter = Callable[[Draft, DataFrame], object]


def foreach_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer checkpointed in the warehouse. Use one stream per warehouse.

    After each micro-batch, data that the stream wrote for now-expired releases is deleted.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with cleaning_up():
            process_batch(batch_df, batch_id)
        warehouse.remove_withdrawn()

    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.root.child("_stream")
    )
    return writer.foreachBatch(process_and_clean_up)


def expire_old_releases(draft: Draft) -> None:
    """Expire old releases, retaining recent ones and the one needed to rerun the draft's batch."""
    oldest_retained = draft.number + 1 - RETAINED_RELEASES.get(draft.spark)
    draft.withdraw_before(
        min(oldest_retained, release_before_batch(draft) or oldest_retained)
    )


def publish_micro_batches(
    stream: DataFrame, warehouse: Warehouse, write_batch: BatchWriter
) -> DataStreamWriter:
    """Build a writer that writes each micro-batch to a draft via ``write_batch`` and publishes it.

    The batch ID is committed with the data, making retries idempotent. If Spark replays a
    micro-batch after a restart, it is skipped if its release exists and rewritten otherwise.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        draft = warehouse.draft()
        if draft.notes.setdefault("stream", query_id) != query_id:
            raise RuntimeError(
                f"{warehouse.root.path} was filled under another checkpoint"
            )
        if batch_id > draft.notes.get("micro_batch", -1):
            write_batch(draft, batch_df)
            compact_if_due(draft)
            expire_old_releases(draft)
            draft.notes["micro_batch"] = batch_id
            draft.publish()
        else:
            # Stateful operators commit their state only when their rows are consumed.
            batch_df.write.format("noop").mode("append").save()

    return foreach_batch_writer(stream, warehouse, process_batch)


def publish_changes(
    events: DataFrame,
    warehouse: Warehouse,
    spec: HistorySpec,
    write_batch: BatchWriter,
    *columns: str,
) -> DataStreamWriter:
    """Publish changes via ``publish_micro_batches``; quarantine events missing a key or time."""

    def write_changes_and_rejects(draft: Draft, batch_df: DataFrame) -> None:
        with cached(batch_df):
            changes, rejected = unpacked(batch_df)
            run_concurrently(
                draft.spark,
                lambda: write_batch(draft, changes),
                lambda: draft.append(REJECTED_EVENTS, rejected),
            )

    return publish_micro_batches(
        packed(events, spec, *columns), warehouse, write_changes_and_rejects
    )


def packed(events: DataFrame, spec: HistorySpec, *columns: str) -> DataFrame:
    """Project relevant events to change ``columns``, plus a ``rejected`` struct for invalid events.

    Spark cannot prune the columns of a micro-batch later, so they are selected up front.
    """
    rejected = when(
        is_invalid_event(spec),
        struct(*events.columns, invalid_event_reason().alias("reason")),
    )
    flattened = events.where(is_relevant(spec)).withColumns(change_fields(events, spec))
    return flattened.select(
        *(columns or spec.change_columns), rejected.alias("rejected")
    )


def unpacked(packed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``packed`` into valid changes and rejected events."""
    is_valid = isnull("rejected")
    return packed_df.where(is_valid).drop("rejected"), packed_df.where(
        ~is_valid
    ).select("rejected.*")
