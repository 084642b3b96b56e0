"""A binned point-in-interval range join that avoids a per-key cross join of points and spans.

Values are binned into cells on several grids, each 256 times as coarse as the previous one. A span
is indexed on the finest grid where it covers only a few cells. The spans of one key must not
overlap, so each cell also holds only a few spans, regardless of their length or density.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    shiftright,
    when,
)

from annals.sources.scratch import materialize

# A grid is the number of low bits that its cells ignore. The coarsest has only _MOST_CELLS cells.
_GRIDS, _MOST_CELLS = range(4, 64, 8), 16


class Spans:
    """Per-key intervals from ``first`` to ``last`` (longs), materialized and measured once."""

    def __init__(self, spans: DataFrame, key: Sequence[str]):
        def grid_if_fits(grid: int) -> Column:
            cell_distance = shiftright("last", grid) - shiftright("first", grid)
            return when(cell_distance < _MOST_CELLS, grid)

        with_grid_df = spans.withColumn("_grid", coalesce(*map(grid_if_fits, _GRIDS)))
        cells = sequence(_cell(col("first")), _cell(col("last")))
        self.stored = materialize(
            with_grid_df.withColumn("_cell", explode(cells)), "spans"
        )
        self.key = [*key]

    def join_to(self, df: DataFrame, point_col: str) -> DataFrame:
        """Inner join each row to the span of its key that contains ``point_col``."""
        grids = sorted(self.stored.rows.agg(collect_set("_grid")).first()[0])
        return (
            df.withColumn("_grid", explode(lit(grids).cast("array<int>")))
            .withColumn("_cell", _cell(col(point_col)))
            .join(self.stored.broadcast_if_small(), [*self.key, "_grid", "_cell"])
            .where(col(point_col).between(col("first"), col("last")))
            .drop("_grid", "_cell")
        )


def _cell(point: Column) -> Column:
    return call_function("shiftright", point, col("_grid"))
