"""File system utilities for any storage accessible to the Spark session."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession

# By default, Spark's file source ignores files more than a week older than the newest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme and authority."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def is_local(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def partition_values(self, column: str) -> list[str]:
        """List the values of ``column=value`` subfolders, or ``[]`` if this folder is missing."""
        if not self.exists():
            return []
        prefix = f"{column}="
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = (status.getPath().getName() for status in statuses)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def file_sizes(self) -> Iterator[int]:
        """Lazily yield the size in bytes of this file, or of each file under this folder."""
        files = self._file_system.listFiles(self._hadoop_path, True)
        while files.hasNext():
            yield files.next().getLen()

    def make_folder(self) -> "Location":
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content).encode())

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this folder recursively. Use only on folders the caller created in this run."""
        self._file_system.delete(self._hadoop_path, True)


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to a PyArrow file system and path for use on Python workers.

    Hadoop does not percent-encode URI paths, so only the scheme and authority are parsed by Arrow.
    """
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    scheme, _, rest = uri.partition("://")
    authority, _, path = rest.partition("/")
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"
