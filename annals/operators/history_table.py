"""An SCD Type 2 history table stored in a warehouse and updated by incremental merges."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from annals.operators import merge, timeline
from annals.operators.layout import compact
from annals.operators.lookup import Lookup
from annals.operators.quality import require_single_current
from annals.operators.spec import HistorySpec
from annals.session import run_concurrently
from annals.sources.keyed import KeyedTable
from annals.sources.tables import SchemaError, find_column_mismatches
from annals.sources.warehouse import Draft, Release


class HistoryTable:
    """A history stored in two tables so that merge cost is independent of history length.

    ``settled`` is append-only and holds the rows that merges no longer modify. ``heads`` holds one
    row per key. Both are updated in the same release, so readers never see a closed version without
    its successor. ``conflicts`` lists the keys that were imported with multiple current rows, and
    ``held`` quarantines changes to them. ``archived`` holds versions moved out of the history.
    """

    def __init__(self, name: str, spec: HistorySpec):
        self.name = name
        self.spec = spec
        self.settled = f"{name}_settled"
        self.heads = KeyedTable(f"{name}_heads", spec.key)
        self.conflicts = f"{name}_conflicts"
        self.held = f"{name}_held"
        self.archived = f"{name}_archived"

    @property
    def parts(self) -> list[str]:
        """Names of the underlying tables that must be managed as a unit."""
        return [self.settled, self.heads.name, self.heads.patch]

    def exists(self, release: Release) -> bool:
        return self.settled in release.tables

    def as_stored(self, release: Release) -> "HistoryTable":
        """Return this table with its spec extended to track any additional stored columns."""
        if not self.exists(release):
            return self
        stored_cols = release.tables[self.settled].schema.names
        added_cols = [
            name for name in stored_cols if name not in self.spec.history_columns
        ]
        return HistoryTable(self.name, self.spec.tracking(*added_cols))

    def read(self, release: Release) -> DataFrame:
        """Read all versions."""
        current = self.read_current(release)
        return current.unionByName(release.read(self.settled).select(*current.columns))

    def read_current(self, release: Release) -> DataFrame:
        """Read the current version of each key that has exactly one. Scans only ``heads``."""
        return merge.current_versions(self.heads.read(release), self.spec)

    def create(self, draft: Draft, changes: DataFrame) -> None:
        """Create an empty history with the column types of ``changes``, if none exists."""
        if not self.exists(draft):
            for table, schema in self._schemas(changes).items():
                draft.create(table, schema)

    def drop(self, draft: Draft) -> None:
        for table in (*self.parts, self.conflicts, self.held, self.archived):
            draft.drop(table)

    def add_columns(self, draft: Draft, changes: DataFrame) -> None:
        """Evolve the stored schemas to include the spec's new columns without rewriting files."""
        schemas = self._schemas(changes)
        schemas[self.heads.patch] = schemas[self.heads.name]
        schemas[self.archived] = schemas[self.settled]
        for table, schema in schemas.items():
            if table in draft.tables:
                draft.widen(table, schema)

    def merge(self, draft: Draft, changes: DataFrame) -> DataFrame:
        """Merge the latest change per key. Replaying the same changes leaves versions unchanged.

        Returns the rows needed for validation: the written versions, which include the head of
        every key in ``changes``, and any settled rows flagged as current.
        """
        self.create(draft, changes)
        if mismatches := find_column_mismatches(
            draft.tables[self.settled].schema.names, self.spec.history_columns
        ):
            raise SchemaError(
                f"{self.name} and its spec differ in the columns {', '.join(mismatches)}"
            )
        target, heads = self.heads.check_out(draft, changes)
        # This filter is pushed down to Parquet statistics, so no rows are read for a valid history.
        settled_current = draft.read(self.settled).where("is_current")
        return self._write_merge(draft, target, heads, changes).unionByName(
            settled_current
        )

    def take_over(self, draft: Draft, history: DataFrame, changes: DataFrame) -> None:
        """Replace the table with a history imported from another loader and merge in ``changes``.

        The history is not repaired. Rows with a null key and rows of keys with multiple current
        versions go to ``settled`` unchanged, and changes to those keys are quarantined from then
        on. The job fails if any other key ends up with multiple current versions.
        """
        self.drop(draft)
        self.create(draft, changes)
        history = history.select(*self.spec.history_columns)
        heads = merge.history_to_heads(history, changes, self.spec)
        written = self._write_merge(draft, self.heads.name, heads, changes)
        run_concurrently(
            draft.spark,
            lambda: self._settle(draft, history),
            lambda: require_single_current(written, self.spec.key),
        )

    def backfill(self, draft: Draft, changes: DataFrame) -> None:
        """Insert late-arriving changes that predate their key's latest version. Heads are unchanged.

        Archived versions are treated as part of the history and stay archived if shortened.
        """
        historical_tables = [
            table for table in (self.settled, self.archived) if table in draft.tables
        ]
        versions = self.read_current(draft).withColumn("output", lit(merge.HEADS))
        for table in historical_tables:
            versions = versions.unionByName(
                draft.read(table).withColumn("output", lit(table))
            )
        backfilled = timeline.backfill(versions, changes, self.spec).fillna(
            {"output": self.settled}
        )
        non_head_df = backfilled.where(col("output") != merge.HEADS).select(
            *versions.columns
        )
        output_cols = dict.fromkeys(historical_tables, self.spec.history_columns)
        for table, files in draft.split(
            self.name, non_head_df, "output", output_cols
        ).items():
            draft.replace(table, files)

    def archive(self, draft: Draft, cutoff: Column) -> None:
        """Move versions closed at or before ``cutoff`` to the archive table."""
        archive_closed_versions(
            draft, draft.read(self.settled), cutoff, self.settled, self.archived
        )

    def compact(self, draft: Draft) -> None:
        """Compact the history's files, clustering by key and start time."""
        tables = [self.heads, KeyedTable(self.settled, self.spec.key)]
        run_concurrently(
            draft.spark,
            *(partial(compact, draft, table, "valid_from") for table in tables),
        )

    def _settle(self, draft: Draft, history: DataFrame) -> None:
        conflicting_heads = self.heads.read(draft).where("current_rows > 1")
        draft.replace(
            self.conflicts, conflicting_heads.select(*self.spec.key, "current_rows")
        )
        conflicts = Lookup(draft.measured(self.conflicts), self.spec.key)
        draft.append(
            self.settled, merge.get_non_head_rows(history, conflicts, self.spec)
        )

    def _schemas(self, changes: DataFrame) -> dict[str, StructType]:
        heads = merge.changes_to_heads(changes, self.spec)
        return {
            self.settled: merge.current_versions(heads, self.spec).schema,
            self.heads.name: heads.schema,
            self.held: heads.schema,
        }

    def _write_merge(
        self, draft: Draft, target: str, heads: DataFrame, changes: DataFrame
    ) -> DataFrame:
        merged = merge.apply_merge(
            merge.plan_merge(heads, changes, self.spec), self.spec
        )
        output_cols = {
            merge.HEADS: heads.columns,
            merge.CLOSED: self.spec.history_columns,
            merge.HELD: heads.columns,
        }
        written = draft.split(self.name, merged, "output", output_cols)
        current = merge.current_versions(
            draft.replace(target, written[merge.HEADS]), self.spec
        )
        draft.append(self.held, written[merge.HELD])
        return current.unionByName(draft.append(self.settled, written[merge.CLOSED]))


def archive_closed_versions(
    draft: Draft,
    history: DataFrame,
    cutoff: Column,
    retained_table: str,
    archive_table: str,
) -> None:
    """Archive versions closed by ``cutoff`` and overwrite ``retained_table`` with the rest."""
    is_expired = ~col("is_current") & (col("valid_to") <= cutoff)
    routed = history.withColumn(
        "output", when(is_expired, archive_table).otherwise(retained_table)
    )
    written = draft.split(
        retained_table,
        routed,
        "output",
        dict.fromkeys([retained_table, archive_table], history.columns),
    )
    draft.append(archive_table, written[archive_table])
    draft.replace(retained_table, written[retained_table])
