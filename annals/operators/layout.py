"""Compaction and clustering to enable data skipping for both key and time filters."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
)

from annals.functions.epoch import MICROSECOND_FORMAT_OPTIONS
from annals.operators.quality import enforce_check
from annals.settings import FILE_BYTES, COMPACTION_INTERVAL
from annals.sources.keyed import KeyedTable
from annals.sources.warehouse import Draft, TableFiles


def file_count(df: DataFrame) -> int:
    return len(df.inputFiles())


def cluster(df: DataFrame, key: Sequence[str], time: str, max_files: int) -> DataFrame:
    """Range-partition and sort by time bucket and key into at most ``max_files`` even partitions.

    There are about as many time buckets as files per bucket. A key lookup opens one or two files
    per bucket, and a time filter reads only the matching buckets. Hot keys are split across
    adjacent partitions by time, with the source partition ID as a tiebreaker.
    """
    sort_cols = [_time_bucket(df, time, round(math.sqrt(max_files))), *key, time]
    partitioned = df.repartitionByRange(max_files, *sort_cols, spark_partition_id())
    return partitioned.sortWithinPartitions(*sort_cols)


def compact(draft: Draft, table: KeyedTable, time: str) -> None:
    """Recluster a table, merging in any patch, and check that the file count did not increase."""
    df = table.read(draft)
    if files_before := file_count(df):
        size_bytes = sum(
            draft.size(name) for name in {table.name, table.patch} & draft.tables.keys()
        )
        table.rewrite(
            draft,
            cluster(
                df,
                table.key,
                time,
                min(_target_file_count(draft, size_bytes), files_before),
            ),
        )
        enforce_check(
            "file_count", max(0, file_count(table.read(draft)) - files_before)
        )
    draft.drop(table.patch)


def compact_if_due(draft: Draft) -> None:
    """Increment the batch counter and compact all tables' small folders at the configured interval."""
    pending_batches = draft.notes.get("ungathered", 0) + 1
    draft.notes["ungathered"] = pending_batches % COMPACTION_INTERVAL.get(draft.spark)
    if draft.notes["ungathered"] == 0:
        for table in draft.tables:
            compact_small_folders(draft, table)


def compact_small_folders(draft: Draft, table: str) -> None:
    """Merge folders smaller than the target file size into one, leaving the others unchanged."""
    table_files = draft.tables[table]
    file_bytes = FILE_BYTES.get(draft.spark)
    sizes = {folder: draft.root.size(folder) for folder in table_files.folders}
    small_folders = {
        folder: size for folder, size in sizes.items() if size < file_bytes
    }
    if len(small_folders) > 1:
        df = draft.read_files(TableFiles(table_files.schema, tuple(small_folders)))
        draft.replace(
            table,
            TableFiles(
                table_files.schema, tuple(f for f in sizes if f not in small_folders)
            ),
        )
        draft.append(
            table, df.coalesce(math.ceil(sum(small_folders.values()) / file_bytes))
        )


def _time_bucket(df: DataFrame, time: str, num_buckets: int) -> Column:
    """Assign each row to one of ``num_buckets`` approximate quantile buckets of ``time``."""
    if num_buckets < 2:
        return lit(False)
    quantiles = df.agg(
        percentile_approx(time, [n / num_buckets for n in range(1, num_buckets)]).alias(
            "cuts"
        )
    )
    quantiles_json = lit(
        quantiles.select(to_json("cuts", MICROSECOND_FORMAT_OPTIONS)).first()[0] or "[]"
    )
    boundaries = from_json(
        quantiles_json, quantiles.schema["cuts"].dataType, MICROSECOND_FORMAT_OPTIONS
    )
    return F.size(F.filter(boundaries, lambda boundary: boundary <= col(time)))


def _target_file_count(draft: Draft, size_bytes: int) -> int:
    """Return the file count for the target file size, or down to 1/8 of that size to use idle cores."""
    full_files = size_bytes / FILE_BYTES.get(draft.spark)
    cores = draft.spark.sparkContext.defaultParallelism
    return math.ceil(max(full_files, min(cores, 8 * full_files)))
