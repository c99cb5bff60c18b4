"""Executor-side file I/O on a shared filesystem, for formats that Spark has no writer for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from tonewatch.sources.files import Location, resolve_arrow_path


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its fully qualified URI. Raise if it already exists."""
    output_dir = Location(spark, path)
    if output_dir.exists():
        raise FileExistsError(path)
    return output_dir.make_folder().qualified()


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_arrow_path(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed tasks can be retried safely."""
    filesystem, path = resolve_arrow_path(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
