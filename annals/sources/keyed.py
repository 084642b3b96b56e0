"""Merge-on-read tables that support upserts by key without a full rewrite for each small batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from annals.settings import PATCH_FROM_BYTES
from annals.sources.scratch import materialize
from annals.sources.warehouse import Draft, Release

# Compact the patch into the base table once it would exceed this fraction of the base row count.
MAX_PATCH_FRACTION = 0.1


@dataclass(frozen=True)
class KeyedTable:
    """A base table with few rows per key, plus a patch table that overrides recently changed keys.

    Keys are never physically removed: to delete one, write a tombstone row.
    """

    name: str
    key: Sequence[str]

    @property
    def patch(self) -> str:
        return f"{self.name}_patch"

    def read(self, release: Release) -> DataFrame:
        return self._patched(release, release.read(self.name))

    def read_touched(self, release: Release, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, plus all patch rows."""
        return self._patched(
            release, release.read(self.name).join(keys_df, keys_df.columns, "semi")
        )

    def check_out(self, draft: Draft, changes_df: DataFrame) -> tuple[str, DataFrame]:
        """Choose whether to rewrite the whole table or only its patch for ``changes_df``.

        Returns the name of the table that the caller must replace, and the existing rows to merge
        into it. These include every existing row for each key in ``changes_df``.
        """
        if self.worth_patching(draft, changes_df):
            keys_df = materialize(
                changes_df.select(*self.key).distinct(), "keys"
            ).broadcast_if_small()
            return self.patch, self.read_touched(draft, keys_df)
        existing_df = self.read(draft)
        draft.drop(self.patch)
        return self.name, existing_df

    def worth_patching(self, release: Release, changes_df: DataFrame) -> bool:
        """Return whether the table is large and the changes and patch are small relative to it."""
        if release.size(self.name) < PATCH_FROM_BYTES.get(release.spark):
            return False
        patch_count = (
            release.read(self.patch).count() if self.patch in release.tables else 0
        )
        return (
            patch_count + changes_df.count()
            <= MAX_PATCH_FRACTION * release.read(self.name).count()
        )

    def rewrite(self, draft: Draft, df: DataFrame) -> None:
        """Overwrite the base table with ``df`` and drop the patch."""
        draft.replace(self.name, df)
        draft.drop(self.patch)

    def _patched(self, release: Release, base_df: DataFrame) -> DataFrame:
        if self.patch not in release.tables:
            return base_df
        patch_df = release.read(self.patch)
        return patch_df.unionByName(
            base_df.join(patch_df.select(*self.key), [*self.key], "anti")
        )
