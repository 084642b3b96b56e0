"""Skew-resistant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from annals.operators.skew import SLICE, find_hot_keys
from annals.sources.scratch import MaterializedRows, materialize


class Lookup:
    """A lookup table with one row per key, materialized and sized once for joins to larger tables."""

    def __init__(self, source: DataFrame | MaterializedRows, key: Sequence[str]):
        self.stored = (
            source
            if isinstance(source, MaterializedRows)
            else materialize(source, "lookup")
        )
        self.rows = self.stored.rows
        self.key = [*key]

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Return the equivalent of ``df.join(lookup, key, how)`` for an inner, left, semi or anti join.

        The lookup is broadcast if its measured size is small. Otherwise hot keys are salted, and
        their lookup rows are replicated for every salt value.
        """
        hot_keys = None if self.stored.is_small else find_hot_keys(df, self.key)
        if not hot_keys:
            return df.join(self.stored.broadcast_if_small(), self.key, how)
        replicated = hot_keys.copy_to_slices(self.rows)
        return (
            hot_keys.slice_by_origin(df)
            .join(replicated, [*self.key, SLICE], how)
            .drop(SLICE)
        )
