"""Detect hot keys that are too large for one task, and split their rows into slices.

The input is sampled once and the results are embedded as literals. They only affect partitioning:
any set of hot keys and boundaries gives the same output, and a retried task assigns the same slices.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType

from annals.functions.compare import nulls_last
from annals.functions.epoch import MICROSECOND_FORMAT_OPTIONS
from annals.settings import HOT_KEY_ROWS
from annals.sources.scratch import cached
from annals.sources.tables import schema_of, create_local_df

# The column that holds a row's slice ID. It is 0 only for keys that are not hot.
SLICE = "_slice"

# Slices grow rather than exceed this count, which limits the sample, boundaries and hot keys.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16
# The most data of one key that a task may get, measured in slices, however few cores there are.
MAX_SLICES_PER_TASK = 40

_SLICE_RANGES = schema_of(_hash=LongType(), _first=IntegerType(), _count=IntegerType())


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table, and the boundaries that split their ordered rows into even slices.

    Attributes:
        cuts: the JSON-encoded sort keys at which slices start, in ascending order.
        cuts_per_key: the number of boundaries for each hot key, by ascending key hash.
    """

    key: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str]
    cuts_per_key: Mapping[int, int]

    @property
    def crowded(self) -> bool:
        """Whether rows tied on one sort key exceed a slice. Boundaries cannot split such ties."""
        return len(set(self.cuts)) < len(self.cuts)

    def is_hot(self) -> Column:
        # Use SQL text, since ``isin`` makes one JVM call per value and there may be thousands.
        key_sql = ", ".join(f"`{name}`" for name in self.key)
        return expr(
            f"xxhash64({key_sql}) IN ({', '.join(map(str, self.cuts_per_key))})"
        )

    def slice_in_order(self, df: DataFrame) -> DataFrame:
        """Add a ``SLICE``, non-decreasing per key: 1 + the number of boundaries up to the row.

        This is a binary search with one projection per step. Unlike a loop in a higher-order
        function, it stays in generated code, which is about eight times as fast.
        """
        sort_key = when(self.is_hot(), _position(self.key, self.order))
        df = df.withColumns({"_position": sort_key, SLICE: lit(0)})
        array_type = ArrayType(df.schema["_position"].dataType)
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = ",".join(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot = get(
                from_json(lit(f"[{pivots}]"), array_type, MICROSECOND_FORMAT_OPTIONS),
                SLICE,
            )
            upper_half = when(col("_position") >= pivot, 1).otherwise(0)
            df = df.withColumn(SLICE, 2 * col(SLICE) + upper_half)
        is_hot = isnotnull("_position").cast("int")
        return df.withColumn(SLICE, col(SLICE) + is_hot).drop("_position")

    def slice_by_origin(self, df: DataFrame) -> DataFrame:
        """Add a ``SLICE`` based on the input partition ID, which also splits identical rows."""
        return self._with_slice(
            df, col("_first") + spark_partition_id() % col("_count")
        )

    def copy_to_slices(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's row to every ``SLICE`` of that key."""
        return self._with_slice(
            lookup_df, expr("explode(sequence(_first, _first + _count - 1))")
        )

    def _with_slice(self, df: DataFrame, slice_id: Column) -> DataFrame:
        # Safe to broadcast: one row per hot key, so at most MAX_SLICES rows.
        ranges_df = broadcast(self._slice_ranges(df.sparkSession))
        return (
            df.join(ranges_df, xxhash64(*self.key) == col("_hash"), "left")
            .fillna({"_first": 0, "_count": 1})
            .select(*df.columns, slice_id.alias(SLICE))
        )

    def _slice_ranges(self, spark: SparkSession) -> DataFrame:
        ranges, first_slice = [], 1
        for key_hash, boundary_count in self.cuts_per_key.items():
            ranges.append(
                {"_hash": key_hash, "_first": first_slice, "_count": boundary_count + 1}
            )
            first_slice += boundary_count
        return create_local_df(spark, ranges, _SLICE_RANGES)


def find_hot_keys(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> HotKeys | None:
    """Find hot keys and their slice boundaries from one sample of the key and order columns.

    Slicing costs extra passes, so return None unless some key would cause a straggler task, by
    exceeding either one core's share of the rows or the per-task limit.
    """
    spark = df.sparkSession
    fraction = min(1.0, SAMPLES_PER_SLICE / HOT_KEY_ROWS.get(spark))
    with cached(df.select(*key, *order).sample(fraction, seed=1)) as sample:
        slice_count = col("count") / SAMPLES_PER_SLICE
        counts_df = sample.groupBy(*key).count()
        total, largest = (
            counts_df.agg(F.sum(slice_count), F.max(slice_count)).fillna(0).first()
        )
        slices_per_core = total / spark.sparkContext.defaultParallelism
        if largest < max(2, min(slices_per_core, MAX_SLICES_PER_TASK)):
            return None
        if not (
            bounds := _compute_slice_boundaries(
                sample.sample(min(1.0, MAX_SLICES / total), seed=2), key, order
            )
        ):
            return None
    return HotKeys(
        key, order, [row.json for row in bounds], Counter(row.hash for row in bounds)
    )


def _compute_slice_boundaries(
    sample: DataFrame, key: Sequence[str], order: Sequence[str]
) -> list[Row]:
    """Return the sort key of every sampled row that completes a slice, in ascending order."""
    row_number = F.row_number().over(Window.partitionBy("cut.hash").orderBy("cut"))
    return sorted(
        sample.select(_position(key, order).alias("cut"))
        .withColumn("number", row_number)
        .where(col("number") % SAMPLES_PER_SLICE == 0)
        .select(
            "cut.hash",
            "number",
            to_json("cut", MICROSECOND_FORMAT_OPTIONS).alias("json"),
        )
        .orderBy("number")
        .take(MAX_SLICES)
    )


def _position(key: Sequence[str], order: Sequence[str]) -> Column:
    return struct(xxhash64(*key).alias("hash"), nulls_last(order).alias("place"))
