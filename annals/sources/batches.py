"""Batch sequencing: ordering checks, base release selection and rollback.

Each change source has its own batch ID sequence, and a release records the progress of each source.
Batches from different sources can therefore interleave in one warehouse, regardless of their IDs.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from annals.session import use_smaller_splits
from annals.sources.warehouse import Draft, Release, Warehouse

# The source whose first batch resets the warehouse.
FEED = "feed"

# Release metadata key for the ID of the first feed batch loaded into the tables.
FIRST_BATCH = "first_batch_id"

_IDS_PER_QUERY = 1000


class BatchOrderError(RuntimeError):
    """Raised when a batch is requested out of order."""


class Batch(NamedTuple):
    source: str
    batch_id: int

    def __str__(self) -> str:
        return f"{self.source} batch {self.batch_id}"


class BatchFeed:
    """A table whose rows arrive in batches with increasing ``batch_id``."""

    def __init__(self, rows: DataFrame, source: str = FEED):
        self.rows = rows
        self.source = source
        self._previous: dict[int, int | None] = {}

    def ids(self, after: int | None = None) -> Iterator[int]:
        """Yield batch IDs in ascending order, paginating to bound driver memory."""
        while True:
            remaining_df = (
                self.rows if after is None else self.rows.where(col("batch_id") > after)
            )
            ids_df = remaining_df.select("batch_id").distinct().orderBy("batch_id")
            page = [row.batch_id for row in ids_df.take(_IDS_PER_QUERY)]
            id_sequence = [None, *page] if after is None else page
            self._previous = dict(zip(id_sequence[1:], id_sequence))
            yield from page
            if len(page) < _IDS_PER_QUERY:
                return
            after = page[-1]

    def ids_with_retry(self) -> Iterator[int]:
        """Yield all batch IDs, then repeat the last one to simulate a retry."""
        batch_id = None
        for batch_id in self.ids():
            yield batch_id
        if batch_id is not None:
            yield batch_id

    def highest(self) -> int | None:
        return self.rows.agg(F.max("batch_id")).first()[0]

    def previous(self, batch_id: int) -> int | None:
        """Return the ID of the preceding batch in the feed, or None if there is none."""
        if batch_id not in self._previous:
            id_col = col("batch_id")
            up_to_batch_df = self.rows.where(id_col <= batch_id)
            earlier_id_col = when(id_col < batch_id, id_col)
            max_id, previous_id = up_to_batch_df.agg(
                F.max(id_col), F.max(earlier_id_col)
            ).first()
            if max_id != batch_id:
                raise BatchOrderError(f"there is no {Batch(self.source, batch_id)}")
            self._previous[batch_id] = previous_id
        return self._previous[batch_id]

    def is_first(self, batch_id: int, release: Release) -> bool:
        """Return whether no batch precedes this one, including any since dropped from the feed."""
        first_stored_id = release.notes.get(FIRST_BATCH, batch_id)
        is_feed_only = {self.source, *progress(release)} == {FEED}
        return (
            self.previous(batch_id) is None
            and batch_id <= first_stored_id
            and is_feed_only
        )

    @contextmanager
    def reading(self, batch_id: int) -> Iterator[DataFrame]:
        """Yield one batch's rows, using smaller input splits in the block to read on all cores."""
        with use_smaller_splits(self.rows.sparkSession):
            yield self.rows.where(col("batch_id") == batch_id)

    def pending(self, warehouse: Warehouse) -> Iterator[int]:
        """Return the batch IDs after the last published batch of this source."""
        return self.ids(after=last_batch(warehouse.latest(), self.source))

    def begin(
        self, warehouse: Warehouse, batch_id: int, keep: Collection[str] = ()
    ) -> Draft:
        """Create the draft that a batch writes to.

        The feed's first batch resets all tables except those in ``keep``, unless they contain data
        from another source. Any other batch must follow its predecessor or rerun the latest batch.
        """
        latest = warehouse.latest()
        batch = Batch(self.source, batch_id)
        if self.is_first(batch_id, latest):
            draft = warehouse.empty_draft()
            draft.tables = {
                name: files for name, files in latest.tables.items() if name in keep
            }
            return _mark(draft, batch, _get_base_release(warehouse, latest, batch))
        previous_id = self.previous(batch_id)
        last_batch_id = last_batch(latest, self.source)
        if previous_id is not None and (
            last_batch_id is None or last_batch_id < previous_id
        ):
            raise BatchOrderError(
                f"{batch} must wait until batch {previous_id} is complete"
            )
        return begin_batch(warehouse, batch)


def progress(release: Release) -> dict[str, int]:
    """Return the highest batch ID in a release for each source."""
    return release.notes.get("progress", {})


def last_batch(release: Release, source: str = FEED) -> int | None:
    return progress(release).get(source)


def get_latest_batch(release: Release) -> Batch | None:
    """Return the most recently applied batch across all sources."""
    source = release.notes.get("newest_source")
    return Batch(source, last_batch(release, source)) if source else None


def release_before_batch(release: Release) -> int | None:
    """Return the number of the release that the latest batch was applied to."""
    return release.notes.get("release_before_batch")


def begin_batch(warehouse: Warehouse, batch: Batch) -> Draft:
    """Create a draft for a new batch, or to rerun the latest batch without its previous output."""
    latest = warehouse.latest()
    last_batch_id = last_batch(latest, batch.source)
    latest_batch = get_latest_batch(latest)
    if (
        last_batch_id is not None
        and batch.batch_id <= last_batch_id
        and batch != latest_batch
    ):
        raise BatchOrderError(
            f"{batch} is older than the last complete one, {latest_batch}"
        )
    start = _get_base_release(warehouse, latest, batch)
    return _mark(warehouse.draft(start), batch, start)


def begin_step(warehouse: Warehouse, kind: str) -> Draft:
    """Create a draft for a step between batches. It supports rollback and survives batch reruns."""
    return begin_batch(
        warehouse, Batch(kind, (last_batch(warehouse.latest(), kind) or 0) + 1)
    )


def rollback_last_batch(warehouse: Warehouse) -> Release:
    """Republish the tables as of before the latest batch. This is a metadata-only operation."""
    base_number = release_before_batch(warehouse.latest())
    if base_number is None:
        raise BatchOrderError("no batch has been published")
    return warehouse.draft(warehouse.release(base_number)).publish()


def _get_base_release(warehouse: Warehouse, latest: Release, batch: Batch) -> Release:
    is_rerun = get_latest_batch(latest) == batch
    return warehouse.release(release_before_batch(latest)) if is_rerun else latest


def _mark(draft: Draft, batch: Batch, start: Release) -> Draft:
    if batch.source == FEED:
        draft.notes.setdefault(FIRST_BATCH, batch.batch_id)
    draft.notes.update(
        progress=progress(draft) | {batch.source: batch.batch_id},
        newest_source=batch.source,
        release_before_batch=start.number,
    )
    return draft
