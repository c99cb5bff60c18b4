"""Streaming jobs that archive topics to tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.time import to_utc_date
from tonewatch.operators.messages import valid_posts
from tonewatch.schemas import (
    ARCHIVE_SCHEMA,
    ARRIVAL_ORDER,
    ENRICHED_FIELDS,
    POST_FIELDS,
    to_ddl,
)
from tonewatch.sources.files import Location
from tonewatch.sources.store import BatchId, AppendOnlyTable
from tonewatch.streaming.dedup import deduplicate_posts
from tonewatch.streaming.run import Run

_MAX_PARTITIONS = 1 << 16


def start_archiver(
    messages: DataFrame, folder: Location, run: Run
) -> list[StreamingQuery]:
    """Write each valid enriched message exactly once to a table partitioned by date.

    ``record_id`` encodes the message's offset and partition, so IDs are stable across retries.
    """
    partition = F.when(F.col("msg_partition") < _MAX_PARTITIONS, F.col("msg_partition"))
    record_id = F.coalesce(
        F.try_multiply("msg_offset", F.lit(_MAX_PARTITIONS)) + partition,
        F.raise_error("a message's offset and partition do not fit a record_id"),
    )
    posts = valid_posts(
        messages.withColumn("record_id", record_id), ENRICHED_FIELDS
    ).select(
        "record_id",
        *ENRICHED_FIELDS,
        "ingest_ts",
        to_utc_date("ingest_ts").alias("ingest_date"),
    )
    return [run.start_files("archive", posts, folder, ["ingest_date"])]


def read_archived_posts(folder: Location) -> DataFrame:
    """Read the posts written by ``start_archiver``, with the schema the reports expect."""
    return folder.spark.read.schema(f"{ARCHIVE_SCHEMA}, ingest_date date").parquet(
        folder.path
    )


def first_seen_table(folder: Location) -> AppendOnlyTable:
    return AppendOnlyTable(folder, f"{to_ddl(POST_FIELDS)}, ingest_ts timestamp")


def start_first_seen_posts(
    messages: DataFrame, folder: Location, run: Run
) -> list[StreamingQuery]:
    """Append the first occurrence of each post on the raw topics to ``first_seen_table``."""
    table = first_seen_table(folder)

    def append_batch(posts: DataFrame, batch: BatchId) -> None:
        table.append(posts.select(*POST_FIELDS, "ingest_ts"), batch)

    posts = valid_posts(messages, POST_FIELDS).select(
        *POST_FIELDS, "ingest_ts", *ARRIVAL_ORDER
    )
    return [
        run.start(
            "first-seen",
            deduplicate_posts(posts, ARRIVAL_ORDER),
            append_batch,
            "update",
        )
    ]
