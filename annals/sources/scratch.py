"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from annals.settings import BROADCAST_BYTES, BROADCAST_ROWS
from annals.sources.files import TemporaryFolder
from annals.sources.tables import writer

CHECKPOINT_DIR = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


@dataclass(frozen=True)
class MaterializedRows:
    """A materialized DataFrame and its storage size in bytes."""

    rows: DataFrame
    size: int

    @cached_property
    def is_small(self) -> bool:
        """Whether size and row count allow a broadcast. Compressed size alone can be misleading."""
        spark = self.rows.sparkSession
        if self.size > BROADCAST_BYTES.get(spark):
            return False
        return self.rows.coalesce(1).count() <= BROADCAST_ROWS.get(spark)

    def broadcast_if_small(self) -> DataFrame:
        return broadcast(self.rows) if self.is_small else self.rows


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="annals-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a temporary folder that is deleted when the Spark application exits."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark), f"annals-{label}")


def materialize(rows: DataFrame, label: str, **options: object) -> MaterializedRows:
    """Write rows to scratch storage and read them back, to truncate lineage and measure size."""
    folder = create_scratch_folder(rows.sparkSession, label)
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    writer(rows).options(**options).parquet(folder.child("rows"))
    reader = rows.sparkSession.read.schema(rows.schema)
    return MaterializedRows(reader.parquet(folder.child("rows")), folder.size())


@contextmanager
def cleaning_up() -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running streams do not fill the disk."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
