"""Chunked replay of stored rows into a streaming job."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.time import floor_time
from tonewatch.sources.files import Location

DELIVERY_INTERVAL = timedelta(hours=6)

_CHUNK = "instalment"


class Replay:
    """Partitions rows into numbered chunks in one pass and releases them one at a time.

    Micro-batch boundaries determine which messages are late and what state a streaming job holds
    when it stops. A replay reproduces those boundaries on stored data.
    """

    def __init__(self, df: DataFrame, chunk_col: Column, folder: Location):
        self._schema = df.schema
        self._waiting = folder / "waiting"
        self._released = (folder / "released").make_folder()
        chunked_df = df.withColumn(_CHUNK, chunk_col.cast("bigint"))
        chunked_df.write.partitionBy(_CHUNK).parquet(self._waiting.path)

    @classmethod
    def of_deliveries(
        cls,
        messages: DataFrame,
        folder: Location,
        interval: timedelta = DELIVERY_INTERVAL,
    ) -> "Replay":
        """Create a replay with one chunk per ``interval`` in which messages arrived."""
        return cls(messages, F.unix_seconds(floor_time("arrived_at", interval)), folder)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads all chunks as they are released."""
        reader = self._released.spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._released.path)

    def records(self, name: str, streaming: bool = True) -> DataFrame:
        """Return replayed requests as a collector's only feed.

        Stored rows have no corrupt lines, so ``corrupt_line`` is always null.
        """
        return self.stream().withColumn("corrupt_line", F.lit(None).cast("string"))

    def release(self, chunk_id: int) -> None:
        """Move a chunk into the stream's input directory, if it has any rows."""
        chunk_dir = self._waiting / f"{_CHUNK}={chunk_id}"
        if chunk_dir.exists():
            chunk_dir.move_to(self._released / str(chunk_id))

    def feed(self, queries: Sequence[StreamingQuery]) -> None:
        """Release each chunk and wait for the queries to process it, then stop the queries."""
        try:
            for _ in self:
                for query in queries:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()

    def __iter__(self) -> Iterator[int]:
        """Release the chunks in order, yielding each chunk ID."""
        for chunk_id in sorted(map(int, self._waiting.partition_values(_CHUNK))):
            self.release(chunk_id)
            yield chunk_id
