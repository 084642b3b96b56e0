"""A stored history of every state change, with support for arbitrarily late changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull

from annals.operators.lookup import Lookup
from annals.operators.spec import HistorySpec
from annals.operators.timeline import (
    mark_versions,
    marked_schema,
    select_marked_versions,
)
from annals.sources.keyed import KeyedTable
from annals.sources.scratch import materialize
from annals.sources.warehouse import Draft, Release


class TimelineTable:
    """Stores one change per key and timestamp, marked with its version boundaries.

    A no-op change does not open a version, but is still stored: a late change between it and its
    predecessor could make it open one.
    """

    def __init__(self, name: str, spec: HistorySpec):
        self.spec = spec
        self.table = KeyedTable(name, [*spec.key, spec.time])

    def read(self, release: Release) -> DataFrame:
        versions = select_marked_versions(self.table.read(release), self.spec)
        return versions.select(*self.spec.history_columns)

    def create(self, draft: Draft, changes: DataFrame) -> None:
        """Create an empty history with the column types of ``changes``, unless one exists."""
        draft.create(self.table.name, marked_schema(changes, self.spec))

    def add(self, draft: Draft, changes: DataFrame) -> None:
        """Merge changes into the history. This is idempotent and independent of arrival order.

        Finding the affected rows takes two joins, which is only worthwhile for a few changes to a
        large table. Otherwise all rows are recomputed in one shuffle.
        """
        self.create(draft, changes)
        changes = self.spec.placed(changes).select(*self.spec.change_columns)
        if self.table.worth_patching(draft, changes):
            self._patch(draft, self._affected(draft, changes).unionByName(changes))
        else:
            all_changes = (
                self.table.read(draft).select(*changes.columns).unionByName(changes)
            )
            self.table.rewrite(draft, mark_versions(all_changes, self.spec))

    def _patch(self, draft: Draft, affected_df: DataFrame) -> None:
        affected_df = materialize(affected_df, "affected").rows
        marked_df = materialize(mark_versions(affected_df, self.spec), "marked").rows
        target, existing_df = self.table.check_out(draft, marked_df)
        draft.replace(
            target,
            marked_df.unionByName(existing_df.join(marked_df, self.table.key, "anti")),
        )

    def _affected(self, draft: Draft, changes: DataFrame) -> DataFrame:
        """Return each key's rows from its earliest new change onward, plus the version active then.

        Earlier rows cannot change, so a key with a long history is not recomputed in full.
        """
        spec, since = self.spec, col("_since")
        earliest_df = changes.groupBy(*spec.key).agg(F.min(spec.time).alias("_since"))
        lookup = Lookup(earliest_df, spec.key)
        if lookup.stored.is_small:
            # Applying a large patch requires a shuffle, so filter to these keys first.
            existing_df = self.table.read_touched(
                draft, broadcast(lookup.rows.select(*spec.key))
            )
        else:
            existing_df = self.table.read(draft)
        is_active = col("opens") & (isnull("ends") | (col("ends.time") >= since))
        affected_df = lookup.join_to(existing_df).where(
            (col(spec.time) >= since) | is_active
        )
        return affected_df.select(*spec.change_columns)
