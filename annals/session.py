"""Spark session setup and parallelism helpers. The jobs also run in any other session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    _MAX_FILE_WRITERS_KEY: "8",
    # Batch loops run the same plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SPLITS_PER_CORE = 8

_SETTING_LOCK = Lock()
_active_overrides: list[tuple[SparkSession, str]] = []


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. If ``master`` is omitted, ``spark-submit`` sets it."""
    if active := SparkSession.getActiveSession():
        return active
    builder = SparkSession.builder.appName("annals").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before any error is raised, so no write keeps running after its job fails.
    """
    # Each thread gets its own copy of the caller's job group and other local properties.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


@contextmanager
def default_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the user has already set it.

    Spark reads the config both when planning and when executing a write, so if contexts overlap
    across threads, the first value stays in effect until the last context exits.
    """
    with _SETTING_LOCK:
        should_override = (spark, name) in _active_overrides or spark.conf.get(
            name, None
        ) is None
        if should_override:
            spark.conf.set(name, spark.conf.get(name, str(value)))
            _active_overrides.append((spark, name))
    try:
        yield
    finally:
        with _SETTING_LOCK:
            if should_override:
                _active_overrides.remove((spark, name))
                if (spark, name) not in _active_overrides:
                    spark.conf.unset(name)


def use_smaller_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use smaller file splits to read a subset of a table, such as one batch.

    Spark plans one split per core for the whole table. If the matching rows are clustered, most
    splits skip all their row groups and a few cores do all the work.
    """
    num_splits = spark.sparkContext.defaultParallelism * _SPLITS_PER_CORE
    return default_setting(spark, "spark.sql.files.minPartitionNum", num_splits)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task keep one file open per output partition to avoid sorting rows by partition."""
    return default_setting(
        spark, _MAX_FILE_WRITERS_KEY, RECOMMENDED_CONF[_MAX_FILE_WRITERS_KEY]
    )
