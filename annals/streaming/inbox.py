"""A Parquet file stream source, and helpers for replaying a stored table as a stream."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from annals.session import use_concurrent_writers
from annals.sources.scratch import create_scratch_folder
from annals.sources.tables import writer
from annals.sources.warehouse import Release, Warehouse

StreamingJob = Callable[[DataFrame, Warehouse], DataStreamWriter]

# Default number of micro-batches used to replay a stored table.
DEFAULT_NUM_CHUNKS = 3


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Stream new Parquet files from a folder. ``maxBytesPerTrigger`` limits micro-batch size."""
    return spark.readStream.schema(schema).options(**options).parquet(path)


def drain(stream: DataStreamWriter) -> None:
    """Run a streaming query from its checkpoint until all available data is processed."""
    stream.trigger(availableNow=True).start().awaitTermination()


def replay_as_stream(
    rows: DataFrame,
    order_col: str,
    job: StreamingJob,
    warehouse: Warehouse | None = None,
    parts: int = DEFAULT_NUM_CHUNKS,
) -> Release:
    """Replay a table through a job in order of an integer column, and return the final release.

    The table is read once and range-partitioned into ``parts`` chunks, which are moved to the input
    path one at a time. The job stops after each chunk and resumes from its checkpoint for the next.
    """
    spark = rows.sparkSession
    warehouse = warehouse or Warehouse.scratch(spark, "stream")
    staging = create_scratch_folder(spark, "post")
    lowest, highest = rows.agg(F.min(order_col), F.max(order_col)).first()
    if lowest is None:
        writer(rows).parquet(staging.child("waiting/part=0"))
    else:
        bucketed_df = rows.withColumn(
            "part", _range_bucket(col(order_col), lowest, highest, parts)
        )
        with use_concurrent_writers(spark):
            writer(bucketed_df).partitionBy("part").parquet(staging.child("waiting"))

    stream = job(
        read_file_stream(spark, staging.child("arrived-*"), rows.schema), warehouse
    )
    for part in range(parts):
        if staging.exists(f"waiting/part={part}"):
            staging.rename(f"waiting/part={part}", f"arrived-{part}")
            drain(stream)
    staging.remove()
    return warehouse.latest()


def _range_bucket(value: Column, lowest: int, highest: int, parts: int) -> Column:
    boundaries = (lowest + (highest - lowest) * i // parts for i in range(1, parts))
    return sum(((value > boundary).cast("int") for boundary in boundaries), lit(0))
