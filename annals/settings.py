"""Tuning settings read from the Spark session config. None of them affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1024 * 1024


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Approximate number of rows per slice when a hot key is split across tasks.
HOT_KEY_ROWS = Setting("spark.annals.hotKeyRows", 50_000)
# Maximum size and row count for broadcasting a stored lookup table.
BROADCAST_BYTES = Setting("spark.annals.broadcastBytes", 16 * MIB)
BROADCAST_ROWS = Setting("spark.annals.broadcastRows", 1_000_000)
# Approximate maximum number of links a task holds in memory while resolving key changes.
LINKS_PER_TASK = Setting("spark.annals.linksPerTask", 250_000)
# Minimum size of a keyed table at which small batches patch it instead of rewriting it.
PATCH_FROM_BYTES = Setting("spark.annals.patchFromBytes", 256 * MIB)
# Number of batches or micro-batches between compactions of the small files they append.
COMPACTION_INTERVAL = Setting("spark.annals.gatherEvery", 50)
# Number of releases a stream retains. Files it wrote that only older releases use are deleted.
RETAINED_RELEASES = Setting("spark.annals.keptReleases", 20)
# Target file size for compaction.
FILE_BYTES = Setting("spark.annals.fileBytes", 128 * MIB)
# Row group size for output files.
ROW_GROUP_BYTES = Setting("spark.annals.rowGroupBytes", 16 * MIB)
