"""Streaming measurement of enrichment latency."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.time import (
    HOUR,
    floor_time,
    to_interval_string,
    to_microseconds,
    seconds_between,
)
from tonewatch.operators.messages import valid_posts


def enrichment_lag(
    raw_df: DataFrame,
    enriched_df: DataFrame,
    max_lag: timedelta = HOUR,
    lateness: timedelta = HOUR,
    num_shards: int = 4,
) -> DataFrame:
    """Join raw to enriched messages of the same post within ``max_lag`` and compute the lag.

    The time bound lets Spark evict state for messages that can no longer match. The join key also
    includes a time bucket, with each raw message assigned to its own bucket and the next, so a
    frequently resent post is spread across tasks and compared only with duplicates close in time.
    Within a bucket, raw messages are salted by partition and offset into ``num_shards`` shards,
    and enriched messages are replicated to every shard.
    """
    time_bucket = F.unix_micros(floor_time("ingest_ts", max_lag))
    salted_raw_df = _filter_valid_keys(raw_df).select(
        F.col("topic_name").alias("raw_topic"),
        F.col("msg_partition").alias("raw_partition"),
        F.col("msg_offset").alias("raw_offset"),
        F.col("ingest_ts").alias("raw_ts"),
        "source",
        "id",
        F.explode(F.array(time_bucket, time_bucket + to_microseconds(max_lag))).alias(
            "slot"
        ),
        F.pmod(F.hash("msg_partition", "msg_offset"), F.lit(num_shards)).alias("shard"),
    )
    replicated_enriched_df = _filter_valid_keys(enriched_df).select(
        F.col("msg_partition").alias("enriched_partition"),
        F.col("msg_offset").alias("enriched_offset"),
        F.col("ingest_ts").alias("enriched_ts"),
        F.col("source").alias("enriched_source"),
        F.col("id").alias("enriched_id"),
        time_bucket.alias("enriched_slot"),
        F.explode(F.lit(list(range(num_shards)))).alias("enriched_shard"),
    )
    join_keys = ("id", "source", "slot", "shard")
    key_conditions = [F.col(name) == F.col(f"enriched_{name}") for name in join_keys]
    deadline = F.col("raw_ts") + F.expr(f"INTERVAL {to_interval_string(max_lag)}")
    joined_df = salted_raw_df.withWatermark(
        "raw_ts", to_interval_string(lateness)
    ).join(
        replicated_enriched_df.withWatermark(
            "enriched_ts", to_interval_string(lateness)
        ),
        [*key_conditions, F.col("enriched_ts").between(F.col("raw_ts"), deadline)],
    )
    return joined_df.select(
        "raw_topic",
        "raw_partition",
        "raw_offset",
        "enriched_partition",
        "enriched_offset",
        "source",
        "id",
        seconds_between("raw_ts", "enriched_ts").alias("lag_seconds"),
    )


def _filter_valid_keys(messages: DataFrame) -> DataFrame:
    """Return valid posts with a non-empty id and source, as empty keys cause false matches."""
    return valid_posts(messages).filter((F.col("id") != "") & (F.col("source") != ""))
