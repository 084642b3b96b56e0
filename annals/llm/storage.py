"""File I/O from within tasks, for formats that Spark does not support natively."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from annals.sources.files import Folder


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory for task output and return its fully qualified URI."""
    output_dir = Folder(spark, path)
    if output_dir.exists(""):
        raise FileExistsError(path)
    output_dir.create_text("_STARTED", "")
    return output_dir.uri().rstrip("/")


@contextmanager
def creating(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A retried task overwrites the previous attempt's file."""
    fs, path = _resolve_filesystem(uri)
    parent_dir, _, filename = path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def opened(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_stream(path, compression=None, buffer_size=1 << 20)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri("s3:" + uri[4:] if uri.startswith("s3a:") else uri)
