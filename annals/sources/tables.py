"""Schema validation and helpers for reading, writing and creating tables."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType, TimestampType

from annals.functions.epoch import to_utc_ntz
from annals.settings import ROW_GROUP_BYTES


class SchemaError(ValueError):
    """Raised when a table's columns do not match its declared schema."""


def schema_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def field_names(schema: StructType, column: str) -> list[str]:
    """Return a struct column's field names, or an empty list if it is missing or not a struct."""
    data_type = schema[column].dataType if column in schema.names else None
    return data_type.names if isinstance(data_type, StructType) else []


def find_column_mismatches(actual: Iterable[str], expected: Iterable[str]) -> list[str]:
    """Return missing or extra column names. The comparison ignores order but is case-sensitive."""
    return sorted(set(actual) ^ set(expected))


def is_superset_type(candidate: DataType, base: DataType) -> bool:
    """Return whether ``candidate`` equals ``base`` apart from added struct fields at any depth."""
    if not (isinstance(candidate, StructType) and isinstance(base, StructType)):
        return candidate == base
    return all(
        f.name in candidate.names
        and is_superset_type(candidate[f.name].dataType, f.dataType)
        for f in base
    )


def require_columns(actual: StructType, expected: StructType, table: str) -> None:
    """Raise ``SchemaError`` if an expected column is missing or its struct fields differ."""
    mismatches = [name for name in expected.names if name not in actual.names]
    for column in expected.names:
        fields = find_column_mismatches(
            field_names(actual, column), field_names(expected, column)
        )
        mismatches += [f"{column}.{name}" for name in fields]
    if mismatches:
        raise SchemaError(
            f"{table} has missing or extra columns: {', '.join(mismatches)}"
        )


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with schema validation, so missing columns are not silently read as nulls."""
    df = spark.read.parquet(path)
    require_columns(df.schema, schema, path)
    return df if df.schema == schema else spark.read.schema(schema).parquet(path)


def writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with the configured row group size, so readers can split or skip groups."""
    return df.write.option("parquet.block.size", ROW_GROUP_BYTES.get(df.sparkSession))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Rebalance a small scan across all cores before work that costs far more than the shuffle.

    An input split reads whole row groups, so a small table may use only one core. A table with
    several splits per core is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if df.rdd.getNumPartitions() < 2 * parallelism else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast flat columns to match ``schema``, converting zoned timestamps to UTC."""
    require_columns(df.schema, schema, "the source")

    def cast_field(field: StructField) -> Column:
        column = col(field.name)
        if isinstance(df.schema[field.name].dataType, TimestampType):
            column = to_utc_ntz(column)
        return column.cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without running a task."""
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)
