"""Kafka-backed message broker. Requires ``spark-sql-kafka-0-10`` on the classpath."""

import os
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.sources.files import Location
from tonewatch.sources.store import BatchId
from tonewatch.sources.topics import Start

_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


@dataclass(frozen=True)
class KafkaBroker:
    """A broker with at-least-once delivery, since Spark's Kafka sink is not transactional."""

    spark: SparkSession
    servers: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)

    @classmethod
    def from_environment(cls, spark: SparkSession) -> "KafkaBroker | None":
        """Create a broker from KAFKA_BOOTSTRAP_SERVERS, KAFKA_USERNAME and KAFKA_PASSWORD."""
        servers = os.environ.get("KAFKA_BOOTSTRAP_SERVERS")
        if not servers:
            return None
        return cls(
            spark, servers, os.getenv("KAFKA_USERNAME"), os.getenv("KAFKA_PASSWORD")
        )

    @property
    def security_protocol(self) -> str:
        """``SASL_SSL`` if both user and password are set, otherwise ``PLAINTEXT``."""
        return "SASL_SSL" if self.user and self.password else "PLAINTEXT"

    def connection_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": self.security_protocol,
        }
        if self.security_protocol == "SASL_SSL":
            credentials = (
                f"username={_quote(self.user)} password={_quote(self.password)}"
            )
            options["kafka.sasl.mechanism"] = "PLAIN"
            options["kafka.sasl.jaas.config"] = (
                f"{_LOGIN_MODULE} required {credentials};"
            )
        return options

    def source_options(self, topics: Iterable[str], start: Start) -> dict[str, str]:
        """Build source options that skip offsets deleted by retention instead of failing."""
        return self.connection_options() | {
            "subscribe": ",".join(topics),
            "startingOffsets": start,
            "failOnDataLoss": "false",
            "includeHeaders": "true",
        }

    def read(self, topics: Iterable[str]) -> DataFrame:
        options = self.source_options(topics, "earliest")
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(
        self,
        topics: Iterable[str],
        checkpoint: Location,
        start: Start = "earliest",
        **options: str,
    ) -> DataFrame:
        """Stream messages. The connector stores starting offsets in each query's own checkpoint."""
        options = self.source_options(topics, start) | options
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(
        self, topic: str, messages: DataFrame, batch: BatchId | None = None
    ) -> bool:
        records = to_kafka_records(topic, messages)
        records.write.format("kafka").options(**self.connection_options()).save()
        return True


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using the record timestamp for both time columns."""
    headers = F.reverse("headers")
    last_header_per_key = F.filter(
        headers,
        lambda header, index: F.array_position(headers["key"], header["key"])
        == index + 1,
    )
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("topic").alias("topic_name"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("timestamp").alias("arrived_at"),
        "value",
        F.map_from_entries(last_header_per_key)
        .cast("map<string,string>")
        .alias("headers"),
    )


def to_kafka_records(topic: str, messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. Kafka timestamps each record when it is sent."""
    columns = [F.lit(topic).alias("topic"), F.col("value").cast("binary")]
    if "headers" in messages.columns:
        entries = F.map_entries("headers").cast(
            "array<struct<key:string,value:binary>>"
        )
        columns.append(entries.alias("headers"))
    return messages.select(*columns)


def _quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
