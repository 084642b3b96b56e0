"""Skew-resistant window functions over each key's ordered rows.

``Window.partitionBy(key)`` sends all rows of a key to one task. Here a hot key is split into slices
of consecutive rows, and the window runs per slice. Cross-slice state, such as the previous value or
the running total, comes from one summary row per slice.

Without hot keys the plan is a plain window, and any number of scans share one shuffle and one sort.
Otherwise the hot rows are materialized once, and each ``scan`` call computes its summaries from that
copy. The input is thus read at most three times: for the sample, the hot keys and the other keys.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    rand,
    struct,
    when,
)

from annals.functions.amounts import add_present
from annals.operators.latest import top_per_key
from annals.operators.skew import SLICE, HotKeys, find_hot_keys
from annals.sources.scratch import materialize

_SALT = "_salt"


@dataclass(frozen=True)
class Scan:
    """A window computation over the preceding or following rows of the same key.

    Attributes:
        value: the input expression; nulls are ignored.
        window: applies the window function to a named column of rows or slice summaries.
        combine: merges two partial results, with the one from the nearer rows first.
        looks_ahead: whether the scan reads following rows rather than preceding ones.
    """

    value: Column
    window: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def last_preceding(value: Column) -> Scan:
    """Scan for the previous non-null value. Wrap the value in a struct to include nulls."""
    return Scan(value, _nearest_non_null("lag"), coalesce)


def first_following(value: Column) -> Scan:
    """Scan for the next non-null value."""
    return Scan(value, _nearest_non_null("lead"), coalesce, looks_ahead=True)


def sum_preceding(value: Column) -> Scan:
    """Scan for the sum of all preceding values; null if there are none."""
    return Scan(value, _aggregate_preceding(F.sum), add_present)


def max_preceding(value: Column) -> Scan:
    """Scan for the maximum of all preceding values; null if there are none."""
    return Scan(value, _aggregate_preceding(F.max), greatest)


def _nearest_non_null(func_name: str) -> Callable[[str, WindowSpec], Column]:
    return lambda name, window: expr(f"{func_name}(`{name}`) IGNORE NULLS").over(window)


def _aggregate_preceding(
    agg_func: Callable[[str], Column],
) -> Callable[[str, WindowSpec], Column]:
    frame = Window.unboundedPreceding, -1
    return lambda name, window: agg_func(name).over(window.rowsBetween(*frame))


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by a non-null key and sorted by ``order``, ascending with nulls last."""

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    hot: HotKeys | None

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> "OrderedRows":
        """Order all rows without deduplicating. Ties in ``order`` are broken arbitrarily."""
        hot_keys = find_hot_keys(df, key, order)
        if not (hot_keys and hot_keys.crowded):
            return cls._sliced(df, key, order, hot_keys)
        # Salt the sort order to split ties. Materializing the salt keeps retries consistent.
        salted_df = df.where(hot_keys.is_hot()).withColumn(_SALT, rand())
        return cls._cut_anew(
            df.where(~hot_keys.is_hot()), salted_df, key, [*order, _SALT]
        )

    @classmethod
    def in_slices(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        tie_break: Sequence[Column] = (),
        per: Sequence[str] = (),
    ) -> "OrderedRows":
        """Slice rows ahead of the shuffle, retaining at least those ``distinct`` would keep."""
        hot_keys = find_hot_keys(df, key, order)
        if not (hot_keys and hot_keys.crowded):
            return cls._sliced(df, key, order, hot_keys)
        deduped_hot_df = top_per_key(
            df.where(hot_keys.is_hot()), [*key, *order, *per], tie_break
        )
        return cls._sliced(df, key, order, hot_keys, deduped_hot_df)

    @classmethod
    def distinct(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        tie_break: Sequence[Column] = (),
        per: Sequence[str] = (),
    ) -> "OrderedRows":
        """Deduplicate on ``key`` and ``order``, keeping the first row by ``tie_break``.

        ``per`` adds low-cardinality columns to the deduplication key.
        """
        return cls.in_slices(df, key, order, tie_break, per)._first_of_equals(
            per, tie_break
        )

    @classmethod
    def without_copies(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str], serial: str
    ) -> "OrderedRows":
        """Order by ``order`` and ``serial``, and deduplicate on all columns except ``serial``.

        The first row by ``serial`` is kept.
        """
        value_cols = [name for name in df.columns if name not in (*key, *order, serial)]
        hot_keys = find_hot_keys(df, key, order)
        if hot_keys and hot_keys.crowded:
            cold_df, deduped = (
                top_per_key(
                    df.where(condition), [*key, *order, *value_cols], [col(serial)]
                )
                for condition in (~hot_keys.is_hot(), hot_keys.is_hot())
            )
            return cls._cut_anew(cold_df, deduped, key, [*order, serial])
        deduped = cls._sliced(df, key, order, hot_keys)._first_of_equals(
            value_cols, [col(serial)]
        )
        return replace(deduped, order=[*order, serial])

    @classmethod
    def _sliced(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None,
        hot_df: DataFrame | None = None,
    ) -> "OrderedRows":
        if not hot_keys:
            return cls(df, key, order, None)
        sliced_df = materialize(
            hot_keys.slice_in_order(hot_df or df.where(hot_keys.is_hot())), "hot"
        ).rows
        return cls(
            _union_cold_and_sliced(df.where(~hot_keys.is_hot()), sliced_df),
            key,
            order,
            hot_keys,
        )

    @classmethod
    def _cut_anew(
        cls,
        cold_df: DataFrame,
        hot_df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
    ) -> "OrderedRows":
        stored_df = materialize(hot_df, "hot").rows
        if hot_keys := find_hot_keys(stored_df, key, order):
            return cls(
                _union_cold_and_sliced(cold_df, hot_keys.slice_in_order(stored_df)),
                key,
                order,
                hot_keys,
            )
        return cls(
            cold_df.unionByName(stored_df, allowMissingColumns=True), key, order, None
        )

    @property
    def partition(self) -> list[str]:
        """The shuffle partitioning columns. Grouping by a superset needs no further shuffle."""
        return [*self.key, SLICE] if self.hot else [*self.key]

    def where(self, condition: Column) -> "OrderedRows":
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> "OrderedRows":
        """Add or replace columns. This must not change the row order within a key."""
        return replace(self, rows=self.rows.withColumns(columns))

    def select(self, *columns: Column | str) -> DataFrame:
        return self.rows.select(*columns)

    def within(self, *columns: str) -> "OrderedRows":
        """Extend the key with low-cardinality ``columns`` for subsequent scans."""
        return replace(self, key=[*self.key, *columns])

    def join(self, lookup_df: DataFrame, how: str = "inner") -> "OrderedRows":
        """Join a table with one row per key, sharing the shuffle used by the scans."""
        if self.hot:
            lookup_df = self.hot.copy_to_slices(lookup_df)
        return replace(self, rows=self.rows.join(lookup_df, self.partition, how))

    def scan(self, **scans: Scan) -> "OrderedRows":
        """Add one column per scan."""
        inputs = {f"_{name}": scan.value for name, scan in scans.items()}
        results = {
            name: scan.window(f"_{name}", self._window())
            for name, scan in scans.items()
        }
        df = self.rows.withColumns(inputs).withColumns(results)
        if self.hot:
            cross_slice_df = materialize(
                self._from_other_slices(df, scans), "slices"
            ).broadcast_if_small()
            combined = {
                name: s.combine(col(name), col(f"_{name}")) for name, s in scans.items()
            }
            df = (
                df.drop(*inputs)
                .join(cross_slice_df, self.partition, "left")
                .withColumns(combined)
            )
        return replace(self, rows=df.drop(*inputs))

    def _window(self, *tie_break: Column | str) -> WindowSpec:
        order = [asc_nulls_last(name) for name in self.order]
        return Window.partitionBy(*self.partition).orderBy(*order, *tie_break)

    def _first_of_equals(
        self, per: Sequence[str], tie_break: Sequence[Column]
    ) -> "OrderedRows":
        dedup_key = struct(*self.order, *per)
        is_duplicate = (
            lag(dedup_key).over(self._window(*per, *tie_break)).eqNullSafe(dedup_key)
        )
        deduped_df = (
            self.rows.withColumn("_repeats", is_duplicate)
            .where("NOT _repeats")
            .drop("_repeats")
        )
        return replace(self, rows=deduped_df)

    def _from_other_slices(
        self, scanned_df: DataFrame, scans: Mapping[str, Scan]
    ) -> DataFrame:
        """Run the scans over one summary row per slice of the hot keys.

        The final row in scan direction has a result that covers all other rows in its slice.
        Combining it with that row's own value gives the slice summary. A slice with only null
        inputs still gets a row, since it needs the results from the other slices.
        """
        slice_window = Window.partitionBy(*self.key).orderBy(SLICE)
        edges = {"_is_first": lag(SLICE), "_is_last": lead(SLICE)}
        edges = {
            name: adjacent.over(self._window()).isNull()
            for name, adjacent in edges.items()
        }
        summaries, results = {}, {}
        for name, scan in scans.items():
            is_scan_end = col("_is_first" if scan.looks_ahead else "_is_last")
            summaries[f"_{name}"] = when(
                is_scan_end, scan.combine(col(f"_{name}"), col(name))
            )
            results[f"_{name}"] = scan.window(f"_{name}", slice_window)
        return (
            scanned_df.where(col(SLICE) > 0)
            .withColumns(edges)
            .where("_is_first OR _is_last")
            .groupBy(*self.partition)
            .agg(
                *(
                    any_value(summary, True).alias(name)
                    for name, summary in summaries.items()
                )
            )
            .withColumns(results)
        )


def _union_cold_and_sliced(cold_df: DataFrame, sliced_df: DataFrame) -> DataFrame:
    """Union cold and hot rows. Cold rows get a literal slice, so a filter can prune their read."""
    return cold_df.withColumn(SLICE, lit(0)).unionByName(
        sliced_df, allowMissingColumns=True
    )
