"""Upserts into a table that holds the latest record per key (SCD Type 1)."""

from pyspark.sql import DataFrame

from annals.operators.latest import latest_per_key
from annals.operators.spec import HistorySpec
from annals.sources.keyed import KeyedTable
from annals.sources.warehouse import Draft, Release


class LatestTable:
    """Stores the latest change per key, so upserts are idempotent and independent of batch order.

    Deletes are kept as tombstones, filtered out on read, so older changes cannot restore the key.
    """

    def __init__(self, name: str, spec: HistorySpec):
        self.spec = spec
        self.table = KeyedTable(name, spec.key)

    def read(self, release: Release) -> DataFrame:
        return self.table.read(release).where(~self.spec.is_delete())

    def create(self, draft: Draft, changes: DataFrame) -> None:
        """Create an empty table with the column types of ``changes`` if it does not exist."""
        draft.create(self.table.name, changes.select(*self.spec.change_columns).schema)

    def seed(self, draft: Draft, df: DataFrame) -> None:
        """Overwrite the existing table with one seed row per key. Any change supersedes a seed."""
        empty_df = draft.read(self.table.name).limit(0)
        seed_df = empty_df.unionByName(
            df.select(*self.spec.columns), allowMissingColumns=True
        )
        self.table.rewrite(draft, seed_df)

    def upsert(self, draft: Draft, changes: DataFrame) -> None:
        self.create(draft, changes)
        changes = self.spec.placed(changes).select(*self.spec.change_columns)
        target, existing_df = self.table.check_out(draft, changes)
        latest_df = latest_per_key(
            existing_df.unionByName(changes), self.spec.key, self.spec.order
        )
        draft.replace(target, latest_df)
