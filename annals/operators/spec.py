"""Column configuration for SCD Type 2 history tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from annals.functions.compare import all_not_null

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")

# Column names reserved for the internal metadata of stored histories.
_RESERVED_COLUMNS = {"current_rows", "newest", "output", "opens", "ends"}

# Selects the versions whose interval has a start and is neither empty nor inverted.
HAS_NONEMPTY_VALIDITY = (
    "valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)"
)


@dataclass(frozen=True)
class HistorySpec:
    """The roles of the columns in a table of *changes*: flat rows with an entity's new state.

    Attributes:
        key: the entity's business key. Changes with a null key column or time are ignored.
        time: the event time column, which becomes ``valid_from``.
        tracked: columns that open a new version when they change.
        carried: columns that are stored with a version but never open one.
        tie_break: orders changes with the same time; higher is newer and null is lowest.
        delete_flag: a boolean column that marks deletes, if they should close versions.
    """

    key: Sequence[str]
    time: str
    tracked: Sequence[str]
    carried: Sequence[str] = ()
    tie_break: Sequence[str] = ()
    delete_flag: str | None = None

    def __post_init__(self):
        column_lists = (self.key, self.tracked, self.carried, self.tie_break)
        if any(isinstance(names, str) for names in column_lists):
            raise TypeError(
                "key, tracked, carried and tie_break are lists of column names"
            )
        if not self.key or not self.tracked:
            raise ValueError("a history needs a key and at least one tracked column")
        if len({*self.history_columns}) < len(self.history_columns):
            raise ValueError(f"a column has two roles in {self.history_columns}")
        if conflicts := _RESERVED_COLUMNS.intersection(self.change_columns):
            raise ValueError(
                f"rename the columns {sorted(conflicts)}, whose names are reserved"
            )

    @property
    def values(self) -> list[str]:
        return [*self.carried, *self.tracked]

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.values]

    @property
    def change_columns(self) -> list[str]:
        """All columns referenced by this spec."""
        flag_cols = [self.delete_flag] if self.delete_flag else []
        return [*dict.fromkeys([*self.columns, *self.order, *flag_cols])]

    @property
    def history_columns(self) -> list[str]:
        """The history table's columns. ``deleted`` marks versions closed by a delete."""
        return [
            *self.columns,
            *VALIDITY_COLUMNS,
            *(["deleted"] if self.delete_flag else []),
        ]

    @property
    def order(self) -> list[str]:
        """Sort columns for a key's changes, oldest first. The tie-break defaults to ``values``."""
        return [self.time, *(self.tie_break or self.values)]

    @property
    def version_order(self) -> list[str]:
        """Sort columns (nulls last) for a key's versions, even with overlaps or duplicates."""
        return ["valid_from", "valid_to", *self.values, "is_current"]

    def ties(self) -> list[Column]:
        """Return sort expressions for a key's changes with the same time, latest first."""
        return [desc_nulls_last(name) for name in self.order[1:]]

    def last_version_first(self) -> list[Column]:
        """Return sort expressions that reverse ``version_order``."""
        return [desc_nulls_first(name) for name in self.version_order]

    def placed(self, changes: DataFrame) -> DataFrame:
        """Filter to the changes with a non-null key and time."""
        return changes.where(all_not_null(*self.key, self.time))

    def is_delete(self) -> Column:
        return (
            col(self.delete_flag).eqNullSafe(True) if self.delete_flag else lit(False)
        )

    def state(self) -> Column:
        """Return a struct of the tracked values after a change, or null for a delete."""
        return when(~self.is_delete(), struct(*self.tracked))

    def carrying(self, *columns: str) -> "HistorySpec":
        return replace(self, carried=(*self.carried, *columns))

    def tracking(self, *columns: str) -> "HistorySpec":
        return replace(self, tracked=(*self.tracked, *columns))
