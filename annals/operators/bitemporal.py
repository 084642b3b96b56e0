"""Bitemporal history: each version's valid time and the range of batches in which it was known.

Building one timeline per batch would cost O(changes * batches). Instead, each key's changes are
swept once in time order while maintaining a *frontier*: the active version for each batch range.
A change closes only the versions it differs from, so its cost is proportional to what it modifies.
Window functions cannot maintain this state, so the sweep runs in Python over Arrow batches.

Hot keys are swept in slices. Each slice first computes its local frontier, and those few rows are
then combined to derive the actual starting frontier of each slice.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from annals.functions.keys import fingerprint
from annals.operators.ordered import OrderedRows
from annals.operators.skew import SLICE
from annals.operators.spec import HistorySpec
from annals.sources.shipping import ship_package

# Sentinel upper bound for an open-ended batch range.
OPEN_END = 2**63 - 1


class Change(NamedTuple):
    """Sweep state for one row, visible to batches in the range ``[since, until)``.

    Attributes:
        row: index of the first row of this change, which may span several batch ranges.
        instant: index of the first row with the same key and timestamp.
        opens: whether the change is already known to open a version.
        ended_by: the ``instant`` of the change that closes this version, if any.
    """

    row: int
    instant: int
    state: bytes | None
    part: int
    since: int
    until: int
    opens: bool
    ended_by: int | None = None


# Column names for the Change fields ``state`` through ``opens``, in field order.
_FIELDS = ("_state", SLICE, "known_from_batch", "known_to_batch", "_opens")


def bitemporal(changes: DataFrame, spec: HistorySpec, batch_col: str) -> DataFrame:
    """Return every version with each ``valid_to`` it has had and the corresponding batch range.

    ``known_from_batch`` is the first batch whose timeline contains the version with this
    ``valid_to``, and ``known_to_batch`` is the first that no longer does.
    """
    ship_package(changes.sparkSession)
    valid_changes = spec.placed(changes).select(
        *dict.fromkeys([*spec.change_columns, batch_col])
    )
    ordered = OrderedRows.in_slices(
        valid_changes, spec.key, [spec.time], spec.ties(), per=[batch_col]
    )
    field_exprs = (
        when(
            ~spec.is_delete(), fingerprint(valid_changes.select(*spec.tracked).schema)
        ),
        col(SLICE) if ordered.hot else lit(0),
        col(batch_col).cast("long"),
        lit(OPEN_END),
        lit(False),
    )
    df = ordered.select(
        *spec.change_columns,
        *(expr.alias(name) for name, expr in zip(_FIELDS, field_exprs)),
        col(batch_col).alias("_arrived"),
        lit(None).cast(changes.schema[spec.time].dataType).alias("valid_to"),
    )
    if ordered.hot:
        local_frontiers = _apply_sweep(
            df.where(col(SLICE) > 0), spec, [SLICE], _compute_local_frontier
        )
        df = df.unionByName(
            _apply_sweep(local_frontiers, spec, [], _propagate_frontiers)
        )
    return (
        _apply_sweep(df, spec, [SLICE], _build_bitemporal_versions)
        .where(~spec.is_delete())
        .select(
            *spec.columns,
            col(spec.time).alias("valid_from"),
            "valid_to",
            "known_from_batch",
            nullif("known_to_batch", lit(OPEN_END)).alias("known_to_batch"),
        )
    )


class ActiveVersions:
    """The sweep frontier: ``versions[i]`` is active for the batch range starting at ``cuts[i]``."""

    def __init__(self):
        self.cuts: list[int] = [-OPEN_END - 1, OPEN_END]
        self.versions: list[Change | None] = [None, None]

    def __iter__(self) -> Iterator[Change]:
        for version, (since, until) in zip(self.versions, pairwise(self.cuts)):
            if version:
                yield version._replace(since=since, until=until)

    def advance(self, change: Change) -> list[Change]:
        """Apply the next change and return the versions it closes."""
        start = self._cut(change.since)
        end = self._cut(change.until)
        closed = []
        for i in range(start, end):
            if not (version := self.versions[i]):
                self.versions[i] = change
            elif change.opens or change.state != version.state:
                since, until = self.cuts[i : i + 2]
                closed.append(
                    version._replace(since=since, until=until, ended_by=change.instant)
                )
                self.versions[i] = change._replace(opens=True)
        for i in range(end - 1, start, -1):
            if self.versions[i] == self.versions[i - 1]:
                del self.cuts[i], self.versions[i]
        return closed

    def _cut(self, batch_id: int) -> int:
        i = bisect_right(self.cuts, batch_id)
        if self.cuts[i - 1] == batch_id:
            return i - 1
        self.cuts.insert(i, batch_id)
        self.versions.insert(i, self.versions[i - 1])
        return i


def _close_superseded_changes(changes: list[Change]) -> Iterator[Change]:
    """End each change's batch range when a newer change with the same timestamp arrives."""
    for _, tied_changes in groupby(changes, attrgetter("instant")):
        superseded_at = OPEN_END
        for change in tied_changes:
            if change.since < superseded_at:
                yield (
                    change
                    if change.until <= superseded_at
                    else change._replace(until=superseded_at)
                )
            # A propagated version already had its ties resolved and may span several ranges.
            if not change.opens:
                superseded_at = min(superseded_at, change.since)


def _compute_local_frontier(changes: list[Change]) -> Iterable[Change]:
    frontier = ActiveVersions()
    for change in _close_superseded_changes(changes):
        frontier.advance(change)
    return frontier


def _propagate_frontiers(own_fronts: list[Change]) -> Iterator[Change]:
    """Yield each slice's starting frontier, then the versions that never close as slice 0."""
    frontier = ActiveVersions()
    for slice_id, versions in groupby(own_fronts, attrgetter("part")):
        yield from (version._replace(part=slice_id, opens=True) for version in frontier)
        for version in versions:
            frontier.advance(version)
    yield from (version._replace(part=0, opens=True) for version in frontier)


def _build_bitemporal_versions(changes: list[Change]) -> list[Change]:
    frontier = ActiveVersions()
    versions = [
        version
        for change in _close_superseded_changes(changes)
        for version in frontier.advance(change)
    ]
    if changes[0].part == 0:
        versions += frontier
    return [
        version if version.opens else version._replace(opens=True)
        for version in versions
    ]


def _merge_adjacent_ranges(versions: Iterable[Change]) -> list[Change]:
    """Merge adjacent batch ranges in which a version has the same end time."""
    merged = []
    merge_key = attrgetter("row", "part", "opens", "ended_by")
    for version in sorted(versions, key=attrgetter("row", "part", "since")):
        is_adjacent = merged and merged[-1].until == version.since
        if is_adjacent and merge_key(merged[-1]) == merge_key(version):
            merged[-1] = merged[-1]._replace(until=version.until)
        else:
            merged.append(version)
    return merged


def _apply_sweep(
    df: DataFrame,
    spec: HistorySpec,
    slice_cols: Sequence[str],
    sweep: Callable[[list[Change]], Iterable[Change]],
) -> DataFrame:
    """Apply ``sweep`` to the ordered changes of each key, or of each slice of a key."""
    group_cols = [*spec.key, *slice_cols]

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, group_cols):
            row_indices = np.arange(len(batch))
            fields = [
                np.maximum.accumulate(
                    row_indices * _starts(batch, [*group_cols, spec.time, *extra_cols])
                )
                for extra_cols in (["_arrived"], [])
            ]
            fields += [batch[name].to_numpy(zero_copy_only=False) for name in _FIELDS]
            changes = list(map(Change, *(field.tolist() for field in fields)))
            bounds = [*np.flatnonzero(_starts(batch, group_cols)), len(batch)]
            if versions := _merge_adjacent_ranges(
                c for a, b in pairwise(bounds) for c in sweep(changes[a:b])
            ):
                source_indices, _, *fields, end_indices = zip(*versions)
                columns = dict(
                    zip(batch.schema.names, batch.take(list(source_indices)).columns)
                )
                columns |= dict(zip(_FIELDS, map(list, fields)))
                columns["valid_to"] = batch[spec.time].take(
                    pa.array(end_indices, pa.int64())
                )
                yield pa.record_batch(columns, schema=batch.schema)

    sort_cols = [*spec.key, SLICE, spec.time, *spec.ties(), "known_from_batch"]
    return (
        df.repartition(*group_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(sweep_partition, df.schema)
    )


def _starts(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return a mask of group starts: rows that differ from the previous row in ``columns``."""
    differs = [
        np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1])) for name in columns
    ]
    return np.append(True, np.logical_or.reduce(differs))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        if last_group_start := np.flatnonzero(_starts(batch, group_cols))[-1]:
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
