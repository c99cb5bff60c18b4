"""Queries that read, write and monitor the topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.jobs.archive import replay_to_raw_topics
from tonewatch.jobs.dashboard import DASHBOARD_TOPICS
from tonewatch.operators import monitoring
from tonewatch.operators.messages import (
    decode,
    field_profile,
    is_valid_post,
    parse_json_messages,
)
from tonewatch.plans.common import (
    create_scratch_broker,
    read_stored_messages,
    read_stored_posts,
)
from tonewatch.schemas import (
    ENRICHED_FIELDS,
    MESSAGE_KEY,
    MESSAGE_TABLES,
    METRIC_FIELDS,
    POST_FIELDS,
    RAW_TOPICS,
)
from tonewatch.sources.kafka import KafkaBroker
from tonewatch.sources.tables import Tables


def union_raw_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three raw topics into one DataFrame with a common post schema."""
    raw_df = read_stored_messages(spark, data_dir, "raw_messages")
    posts_df = parse_json_messages(
        raw_df.filter(F.col("topic_name").isin(*RAW_TOPICS.values())), POST_FIELDS
    )
    return posts_df.select(*MESSAGE_KEY, "ingest_ts", *POST_FIELDS)


def decode_enriched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every enriched message into its 14 fields and flag whether it is a valid post."""
    posts_df = decode(
        read_stored_messages(spark, data_dir, "enriched_messages"), ENRICHED_FIELDS
    )
    return posts_df.select(
        "msg_partition",
        "msg_offset",
        "ingest_ts",
        is_valid_post().alias("valid"),
        *ENRICHED_FIELDS
    )


def encode_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts to the raw topics and return the published messages."""
    broker = create_scratch_broker(spark)
    replay_to_raw_topics(read_stored_posts(spark, data_dir, spread=True), broker)
    return broker.read(RAW_TOPICS.values()).select(
        F.col("headers")["record_id"].cast("bigint").alias("record_id"),
        "topic_name",
        F.col("value").cast("string"),
    )


def authenticated_topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the dashboard topics, tagging each message with its ``connection`` type.

    Reads from the Kafka cluster configured in the environment, with encrypted authentication if
    a username and password are also set. Falls back to the stored tables if no cluster is set.
    """
    broker = KafkaBroker.from_environment(spark)
    if broker is None:
        messages_df = read_stored_messages(
            spark, data_dir, "enriched_messages", "metric_messages"
        )
        connection_type = "stored tables"
    else:
        messages_df = broker.read(DASHBOARD_TOPICS)
        connection_type = broker.security_protocol
    fields = ENRICHED_FIELDS | METRIC_FIELDS
    return parse_json_messages(messages_df, fields).select(
        *MESSAGE_KEY, "ingest_ts", *fields, F.lit(connection_type).alias("connection")
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and types on each topic, including those the schemas drop."""
    return field_profile(read_stored_messages(spark, data_dir, *MESSAGE_TABLES))


def topic_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each topic of a minimal deployment has received a message."""
    messages_df = Tables(spark, data_dir).messages()
    return monitoring.topic_liveness(messages_df, monitoring.expected_topics())


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages, bytes, malformed values and delivery delay per topic and minute."""
    return monitoring.topic_throughput(
        read_stored_messages(spark, data_dir, *MESSAGE_TABLES)
    )


def lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset gaps in each partition, which streaming jobs skip silently."""
    return monitoring.find_offset_gaps(Tables(spark, data_dir).messages())


def producer_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a collector published nothing for more than two polling intervals."""
    return monitoring.find_producer_idle_periods(
        Tables(spark, data_dir).read("raw_messages")
    )


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published posts still awaiting enrichment at the end of each five-minute window."""
    raw_df = read_stored_messages(spark, data_dir, "raw_messages")
    enriched_df = read_stored_messages(spark, data_dir, "enriched_messages")
    return monitoring.enrichment_backlog(raw_df, enriched_df)


def lateness_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts the window job would drop with watermark delays from zero to six hours."""
    return monitoring.count_late_drops(
        read_stored_messages(spark, data_dir, "enriched_messages")
    )
