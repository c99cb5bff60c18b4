"""Readers for input tables stored as Parquet files or folders under a common root."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.text import quote_identifier
from tonewatch.schemas import MESSAGE_SCHEMA, MESSAGE_TABLES, TABLE_SCHEMAS
from tonewatch.sources.files import UNLIMITED_FILE_AGE_OPTIONS, Location

# The minimum on-disk input size that justifies a task, and the typical maximum size of a Parquet
# row group.
_MIN_TASK_BYTES = 1 << 19
_ROW_GROUP_BYTES = 1 << 27


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<name>.parquet`` with the table's declared schema.

    A scan cannot split a row group, so a table with few files may use only one core. Set
    ``spread`` to repartition such a table before expensive per-row work, such as parsing or
    inference. Tables that already use all cores are never repartitioned.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str, spread: bool = False) -> DataFrame:
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))
        return self._spread(df, [name]) if spread else df

    def stream(self, name: str, spread: bool = False) -> DataFrame:
        # Streaming requires a literal path to be a folder, but a glob can match a single file.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        df = reader.parquet(pattern)
        return self._spread(df, [name]) if spread else df

    def records(self, name: str, streaming: bool = False) -> DataFrame:
        """Return a feed's requests. ``corrupt_line`` is always null for Parquet input."""
        requests = self.stream(name) if streaming else self.read(name)
        return requests.withColumn("corrupt_line", F.lit(None).cast("string"))

    def parsed(self, name: str) -> DataFrame:
        return self.records(name)

    def messages(
        self, names: Sequence[str] = MESSAGE_TABLES, spread: bool = False
    ) -> DataFrame:
        """Read multiple message tables in a single scan."""
        df = self.spark.read.schema(MESSAGE_SCHEMA).parquet(*map(self._path, names))
        return self._spread(df, names) if spread else df

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _spread(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        return repartition_small_input(df, [self._path(name) for name in names])


def repartition_small_input(df: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Repartition ``df`` for parallelism if its source ``paths`` hold only a few small files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    tables = (Location(df.sparkSession, path) for path in paths)
    sizes = list(
        islice(chain.from_iterable(table.file_sizes() for table in tables), parallelism)
    )
    num_partitions = min(parallelism, sum(sizes) // _MIN_TASK_BYTES)
    if num_partitions <= len(sizes) or sum(sizes) >= parallelism * _ROW_GROUP_BYTES:
        return df
    # The first column of every table is a row number, so it hashes evenly.
    return df.repartition(num_partitions, quote_identifier(df.columns[0]))
