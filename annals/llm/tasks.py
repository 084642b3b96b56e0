"""Helpers for running vectorised text processing on executors in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from annals.llm.arrays import lengths_to_offsets, run_start_mask
from annals.settings import MIB
from annals.sources.shipping import ship_package

# Processing this much text at a time keeps the working set in the CPU cache.
BATCH_BYTES = MIB // 2
# Spark's default is 64 MiB, and a task holds several off-heap copies of each batch.
_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", str(4 * MIB)

Columns = Sequence[np.ndarray | pa.Array | list]


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitize_text())


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns not in ``names``, quoted to handle special characters."""
    excluded = {name.lower() for name in names}
    escaped = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [col(f"`{name}`") for name in escaped]


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into slices that exceed ``target_size`` by less than their last row's size."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def batch_texts(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> list[pa.Array]:
    return [
        texts[chunk]
        for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)
    ]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` of ``text``, never splitting a text."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 16)
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch[start:end])
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


class OutputSchema:
    """A task's output schema, in both Spark and Arrow form.

    Creating an instance also configures the session: it ships the package to the executors and
    limits the Arrow batch size, unless the user has already set a limit.
    """

    def __init__(self, spark: SparkSession, schema: str | StructType):
        ship_package(spark)
        spark.conf.set(_ARROW_BATCH_CONF[0], spark.conf.get(*_ARROW_BATCH_CONF))
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        use_large_types = (
            spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
        )
        self._arrow = to_arrow_schema(self.schema, prefers_large_types=use_large_types)

    def batch(self, columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(list(columns), self._arrow)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields columns instead of record batches."""
    output = OutputSchema(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: map(output.batch, func(batches)), output.schema
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Add columns that ``func`` computes from ``input_col``. No other column leaves the JVM."""
    output = OutputSchema(df.sparkSession, schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in func(batch):
                yield output.batch(result).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on its output does not evaluate it again.
    compute_udf = arrow_udf(compute, output.schema).asNondeterministic()
    passthrough = struct(*columns_except(df, output.schema.names))
    return df.select(
        passthrough.alias("old"), compute_udf(input_col).alias("new")
    ).select("old.*", "new.*")


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    target_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add columns that ``func`` computes from batches of about ``target_bytes`` of text."""
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: map(func, batch_texts(texts, target_bytes)),
        schema,
    )
