"""Partition documents into blocks of a few megabytes for multi-pass operators.

Between passes, a block looks up corpus-wide statistics (see ``exchange``). The texts are
shuffled only once: every pass reuses the same shuffle files.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, pmod, shiftright, struct, xxhash64
from pyspark.sql.types import StructType

from annals.llm.exchange import SLICES_SCHEMA, Exchange, group_evenly
from annals.llm.tasks import (
    Columns,
    OutputSchema,
    columns_except,
    total_text_bytes,
    sanitize_text,
)
from annals.settings import MIB, Setting

# Target bytes of text per block. A task needs about twenty times as much memory.
BLOCK_BYTES = Setting("spark.annals.llm.blockBytes", 8 * MIB)

_MIN_BLOCK_BYTES = MIB // 4


def estimate_block_count(docs_df: DataFrame) -> int:
    return block_count_for_size(docs_df.sparkSession, total_text_bytes(docs_df))


def block_count_for_size(spark: SparkSession, total_bytes: int) -> int:
    """Return a block count that bounds block size while preserving parallelism for small tables."""
    parallelism = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        total_bytes // _MIN_BLOCK_BYTES,
    )
    return max(math.ceil(total_bytes / BLOCK_BYTES.get(spark)), parallelism, 1)


class DocumentBlocks:
    """Documents partitioned into blocks. Each block is sorted by ``doc_id``, the text's CRC-32
    and ``text``, so word positions are deterministic across passes and task retries.

    Rows are hash-partitioned by ``doc_id``. If any id repeats, including null, a checksum-based
    salt (the ``further`` column) is added to the block number to avoid skew. Otherwise the salt
    is zero, which adds almost no shuffle overhead.

    Besides the id and text, a block has ``old``, a struct of all other columns not in ``replaced``.
    """

    def __init__(self, docs_df: DataFrame, replaced: Sequence[str]):
        self.count = estimate_block_count(docs_df)
        self._spark = docs_df.sparkSession
        passthrough_cols = columns_except(docs_df, ["doc_id", "text", *replaced])
        passthrough_struct = (
            [struct(*passthrough_cols).alias("old")] if passthrough_cols else []
        )
        df = docs_df.select(
            col("doc_id").cast("long"), sanitize_text(), *passthrough_struct
        )
        self._schema = df.schema
        num_salts = (
            1
            if df.groupBy("doc_id").count().where("count > 1").isEmpty()
            else self.count
        )
        salt = shiftright(col("checksum") * num_salts, 32).cast("int")
        df = df.withColumn("checksum", crc32("text")).withColumn("further", salt)
        self._groups = group_evenly(
            df.withColumn("block", self.number()), "block", self.count
        )

    def number(self) -> Column:
        """Compute a row's block number from its ``doc_id`` and ``further`` (salt) columns."""
        base_block = pmod(xxhash64("doc_id"), lit(self.count))
        return ((base_block + col("further")) % self.count).cast("int")

    def ask(
        self, exchange: Exchange, func: Callable[[pa.RecordBatch], Columns]
    ) -> DataFrame:
        """Apply ``func`` to each block and split its output into exchange slices.

        ``func`` returns the shard of each entry, followed by the entry's fields.
        """
        output = OutputSchema(self._spark, SLICES_SCHEMA)

        def process_block(block: pa.Table) -> pa.Table:
            slices = exchange.sliced(block["block"][0].as_py(), *func(_sorted(block)))
            return pa.table(output.batch(slices))

        return self._groups.applyInArrow(process_block, output.schema)

    def read(
        self,
        messages_df: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup documents with ``messages_df`` on ``block`` and apply ``func`` to each group."""
        output = OutputSchema(self._spark, schema)

        def process_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            return pa.table(output.batch(func(_sorted(block), messages)))

        cogrouped = self._groups.cogroup(group_evenly(messages_df, "block", self.count))
        return cogrouped.applyInArrow(process_block, output.schema)

    def finish(
        self,
        messages_df: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], Columns],
        added_ddl: str,
    ) -> DataFrame:
        """Return the documents with updated text and the columns declared in ``added_ddl``.

        ``func`` returns the new text, followed by the added columns.
        """
        added_schema = StructType.fromDDL(added_ddl)
        passthrough_cols = self._schema.names[2:]

        def process_block(block: pa.RecordBatch, messages: pa.Table) -> Columns:
            text, *results = func(block, messages)
            return [
                block["doc_id"],
                text,
                *(block[name] for name in passthrough_cols),
                *results,
            ]

        result_df = self.read(
            messages_df, process_block, StructType([*self._schema, *added_schema])
        )
        return result_df.select(
            "doc_id",
            "text",
            *(f"{name}.*" for name in passthrough_cols),
            *added_schema.names,
        )


def _sorted(block: pa.Table) -> pa.RecordBatch:
    sort_keys = [(name, "ascending") for name in ("doc_id", "checksum", "text")]
    return pa.concat_batches(block.sort_by(sort_keys).to_batches())
