"""Deduplicate a DataFrame to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, row_number


def top_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Return the first row per key by ``order_by``, or an arbitrary row if no order is given.

    Spark also applies the rank limit before the shuffle, so each task emits at most one row per
    key regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*(order_by or key)))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by ``order_by`` descending with nulls last."""
    return top_per_key(df, key, [desc_nulls_last(name) for name in order_by])


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorting by ``order_by`` ascending with nulls last."""
    return top_per_key(df, key, [asc_nulls_last(name) for name in order_by])
