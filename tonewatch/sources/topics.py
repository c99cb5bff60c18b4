"""The message broker interface and a file-based implementation on shared storage."""

import uuid
from collections.abc import Iterable
from functools import reduce
from typing import Literal, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.schemas import MESSAGE_SCHEMA
from tonewatch.sources.files import Location
from tonewatch.sources.store import PART, BatchId, AppendOnlyTable

Start = Literal["earliest", "latest"]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33
_OFFSETS_PER_PART = 1 << 25


class Broker(Protocol):
    """Reads and publishes keyless messages. Reads return the columns of ``MESSAGE_SCHEMA``."""

    def read(self, topics: Iterable[str]) -> DataFrame:
        """Read all messages currently in the topics."""

    def stream(
        self, topics: Iterable[str], checkpoint: Location, start: Start, **options: str
    ) -> DataFrame:
        """Stream messages from the topics. ``start`` applies only when ``checkpoint`` is new.

        ``options`` are passed to the Spark source, for example to limit the micro-batch size.
        """

    def publish(
        self, topic: str, messages: DataFrame, batch: BatchId | None = None
    ) -> bool:
        """Publish messages with ``value``, ``ingest_ts`` and optional ``headers`` columns.

        Return False without evaluating ``messages`` if the batch is known to be published already.
        """


class FolderBroker:
    """A broker with one Parquet folder per topic. Each micro-batch is published exactly once."""

    def __init__(self, root: Location):
        self.root = root
        self._journals: dict[str, AppendOnlyTable] = {}

    def read(self, topics: Iterable[str]) -> DataFrame:
        return reduce(
            DataFrame.union, (self.journal(topic).read() for topic in topics)
        ).drop(PART)

    def stream(
        self,
        topics: Iterable[str],
        checkpoint: Location,
        start: Start = "earliest",
        **options: str,
    ) -> DataFrame:
        tables = {topic: self.journal(topic) for topic in sorted(topics)}
        position_file = checkpoint / "start-position.json"
        if not position_file.exists():
            latest_parts = {topic: table.last_part() for topic, table in tables.items()}
            staging_file = checkpoint / f"_staged-{uuid.uuid4().hex}"
            staging_file.write_json(latest_parts if start == "latest" else {})
            staging_file.move_to(position_file)
        positions = position_file.read_json()
        streams = (
            tables[topic].stream(positions.get(topic, 0), **options) for topic in tables
        )
        return reduce(DataFrame.union, streams)

    def publish(
        self, topic: str, messages: DataFrame, batch: BatchId | None = None
    ) -> bool:
        """Append messages to the topic, with one message partition per Spark task.

        Offsets are derived from the new part number, so they increase but are not contiguous.
        Assigning them requires neither a shuffle nor a scan of earlier messages.
        """
        table = self.journal(topic)
        if table.has(batch):
            return False
        index = F.col("_row")
        overflow = F.raise_error(
            f"a task may publish at most {_OFFSETS_PER_PART} messages at once"
        )
        offset = F.when(
            index < _OFFSETS_PER_PART, index + table.last_part() * _OFFSETS_PER_PART
        )
        indexed = messages.withColumn(
            "_row", F.monotonically_increasing_id() % _ROWS_PER_PARTITION
        )
        headers = F.col("headers") if "headers" in messages.columns else F.lit(None)
        records = indexed.select(
            offset.otherwise(overflow).alias("msg_offset"),
            F.spark_partition_id().alias("msg_partition"),
            F.lit(topic).alias("topic_name"),
            "ingest_ts",
            F.current_timestamp().alias("arrived_at"),
            F.col("value").cast("binary"),
            headers.cast("map<string,string>").alias("headers"),
        )
        table.append(records, batch)
        return True

    def journal(self, topic: str) -> AppendOnlyTable:
        return self._journals.setdefault(
            topic, AppendOnlyTable(self.root / topic, MESSAGE_SCHEMA)
        )
