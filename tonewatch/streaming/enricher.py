"""Streaming job that enriches messages from the raw topics and writes to the enriched topic."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.text import format_preview
from tonewatch.operators.enrich import Enricher
from tonewatch.schemas import ENRICHED_TOPIC, MESSAGE_KEY
from tonewatch.sources.store import BatchId
from tonewatch.sources.topics import Broker
from tonewatch.streaming.progress import ProgressLogger, Service
from tonewatch.streaming.run import Run

ENRICHER = "enricher"


def start_enricher(
    messages: DataFrame,
    enricher: Enricher,
    broker: Broker,
    run: Run,
    keep_times: bool = False,
    progress: ProgressLogger = ProgressLogger(),
) -> list[StreamingQuery]:
    """Enrich and publish every parseable, non-blank message.

    Each output message identifies its source message in its headers. ``ingest_ts`` is set to the
    processing time, so the window job does not treat posts from slow collectors as late data. Set
    ``keep_times`` to preserve the original timestamps when replaying old messages.
    """
    origin_headers = F.map_from_arrays(
        F.lit([f"origin.{name}" for name in MESSAGE_KEY]),
        F.array(*(F.col(name).cast("string") for name in MESSAGE_KEY)),
    )
    ingest_ts = F.col("ingest_ts") if keep_times else F.current_timestamp()
    preview = F.concat_ws(
        " ", "sentiment", "confidence", format_preview("source", "text")
    )
    service = Service(ENRICHER, ENRICHED_TOPIC, preview)

    def publish_batch(batch_df: DataFrame, batch: BatchId) -> None:
        observation = Observation()
        posts = enricher.enrich_messages(
            batch_df.observe(observation, F.count("*").alias("items"))
        )
        progress.publish(service, posts, observation, broker, batch)

    df = messages.select(
        "value", ingest_ts.alias("ingest_ts"), origin_headers.alias("headers")
    )
    return [run.start("enrich", df, publish_batch)]


def with_source_offsets(enriched_df: DataFrame) -> DataFrame:
    """Replace each message's topic, partition and offset with those of its source message."""
    origin_columns = {
        name: F.try_element_at("headers", F.lit(f"origin.{name}")).cast(
            enriched_df.schema[name].dataType
        )
        for name in MESSAGE_KEY
    }
    return enriched_df.withColumns(origin_columns)
