"""Health checks for topics and the jobs that write to them."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.time import (
    HOUR,
    MINUTE,
    floor_time,
    to_microseconds,
    seconds_between,
)
from tonewatch.operators.enrich import prepare_inputs
from tonewatch.operators.messages import decode, valid_posts
from tonewatch.operators.windows import WINDOW
from tonewatch.schemas import (
    ENRICHED_TOPIC,
    METRICS_TOPIC,
    POLL_INTERVALS,
    POST_KEY,
    RAW_TOPICS,
    STORIES,
)
from tonewatch.sources.scratch import materialize

LATENESS_THRESHOLDS = (0 * MINUTE, 2 * MINUTE, 10 * MINUTE, HOUR, 6 * HOUR)


def topic_liveness(messages: DataFrame, required: Mapping[str, bool]) -> DataFrame:
    """Return each given topic's status: 'pass' if non-empty, else 'fail' if required, or 'warn'."""
    checks = (
        F.struct(
            F.lit(topic).alias("topic_name"),
            F.lit(is_required).alias("required"),
            F.count_if(F.col("topic_name") == topic).alias("messages"),
            F.max(F.when(F.col("topic_name") == topic, F.col("ingest_ts"))).alias(
                "last_ts"
            ),
        )
        for topic, is_required in required.items()
    )
    status = (
        F.when(F.col("messages") > 0, "pass")
        .when(F.col("required"), "fail")
        .otherwise("warn")
    )
    return (
        messages.filter(F.col("topic_name").isin(*required))
        .agg(F.array(*checks).alias("checks"))
        .select(F.inline("checks"))
        .withColumn("status", status)
    )


def expected_topics(require_metrics: bool = False) -> dict[str, bool]:
    """Map each minimal-deployment topic to whether it is required. The window job is optional."""
    return {
        RAW_TOPICS[STORIES]: True,
        ENRICHED_TOPIC: True,
        METRICS_TOPIC: require_metrics,
    }


def topic_throughput(messages: DataFrame) -> DataFrame:
    """Report messages, bytes, unreadable values and max delivery delay per topic and minute."""
    return (
        decode(messages)
        .groupBy("topic_name", floor_time("arrived_at", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("bytes"),
            F.count_if(~F.col("readable")).alias("unreadable"),
            F.max(seconds_between("ingest_ts", "arrived_at")).alias(
                "max_delay_seconds"
            ),
        )
    )


def find_offset_gaps(messages: DataFrame, block_size: int = 1 << 18) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition.

    To avoid sorting a whole partition in one task, gaps are detected within blocks of offsets
    first, then between blocks using only each block's first message and last offset.
    """
    partition_cols = ("topic_name", "msg_partition")
    block_start = F.col("msg_offset") - F.pmod("msg_offset", block_size)
    offsets = messages.select(
        *partition_cols, "msg_offset", "arrived_at", block_start.alias("block")
    )
    block_window = Window.partitionBy(*partition_cols, "block").orderBy("msg_offset")
    adjacent_offsets = offsets.withColumns(
        {
            "before": F.lag("msg_offset").over(block_window),
            "after": F.lead("msg_offset").over(block_window),
        }
    )
    has_gap = F.col("msg_offset") - 1 > F.col("before")
    is_boundary = F.col("before").isNull() | F.col("after").isNull()
    # Group block boundaries by topic partition; gaps within a block stay partitioned by block.
    boundary_window = Window.partitionBy(
        *partition_cols, F.when(~is_boundary, F.col("block"))
    ).orderBy("msg_offset")
    return (
        adjacent_offsets.filter(is_boundary | has_gap)
        .withColumn(
            "before", F.coalesce("before", F.lag("msg_offset").over(boundary_window))
        )
        .filter(has_gap)
        .select(
            *partition_cols,
            (F.col("before") + 1).alias("first_missing"),
            (F.col("msg_offset") - 1).alias("last_missing"),
            (F.col("msg_offset") - F.col("before") - 1).alias("missing"),
            F.col("arrived_at").alias("resumed_at"),
        )
    )


def find_producer_idle_periods(
    messages: DataFrame, idle_thresholds: Mapping[str, timedelta] | None = None
) -> DataFrame:
    """Find idle periods that exceed a topic's threshold (two poll intervals by default).

    An ongoing idle period ends at the latest message across all topics. Messages are bucketed
    into intervals as long as the threshold. A reportable gap cannot fit within one bucket, so
    only each bucket's first and last timestamps are compared, and the cost after the scan is
    independent of message volume.
    """
    if idle_thresholds is None:
        idle_thresholds = {
            RAW_TOPICS[source]: 2 * interval
            for source, interval in POLL_INTERVALS.items()
        }
    threshold_map = F.map_from_arrays(
        F.lit(list(idle_thresholds)),
        F.lit([to_microseconds(t) for t in idle_thresholds.values()]),
    )
    with_thresholds = messages.withColumn(
        "limit", F.try_element_at(threshold_map, "topic_name")
    )
    buckets = (
        with_thresholds.filter(F.col("topic_name").isin(*idle_thresholds))
        .groupBy(
            "topic_name", "limit", F.floor(F.unix_micros("ingest_ts") / F.col("limit"))
        )
        .agg(F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("silent_from"))
    )
    next_ts = F.lead("first").over(Window.partitionBy("topic_name").orderBy("first"))
    latest_ts = messages.agg(F.max("ingest_ts")).scalar()
    return (
        buckets.withColumn("following", next_ts)
        .withColumn("silent_until", F.coalesce("following", latest_ts))
        .filter(
            F.unix_micros("silent_until") - F.unix_micros("silent_from")
            > F.col("limit")
        )
        .select("topic_name", "silent_from", "silent_until")
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
    )


def enrichment_backlog(
    raw: DataFrame, enriched: DataFrame, size: timedelta = WINDOW
) -> DataFrame:
    """Count published, enriched and pending posts per source and window.

    Blank posts are excluded because the enricher drops them.
    """
    ingest_ts = F.col("ingest_ts")
    raw_posts = prepare_inputs(valid_posts(raw, ["text"])).select(
        *POST_KEY, ingest_ts.alias("raw_ts")
    )
    enriched_posts = valid_posts(enriched).select(
        *POST_KEY, ingest_ts.alias("enriched_ts")
    )
    posts = (
        raw_posts.unionByName(enriched_posts, allowMissingColumns=True)
        .groupBy(*POST_KEY)
        .agg(F.min("raw_ts").alias("raw_ts"), F.min("enriched_ts").alias("enriched_ts"))
        .filter(F.col("raw_ts").isNotNull())
    )
    completed_ts = F.when(
        F.col("enriched_ts").isNotNull(), F.greatest("raw_ts", "enriched_ts")
    )
    events = posts.select(
        "source", F.posexplode(F.array("raw_ts", completed_ts)).alias("step", "at")
    )
    cumulative_window = Window.partitionBy("source").orderBy("window_start")
    return (
        events.filter(F.col("at").isNotNull())
        .groupBy("source", floor_time("at", size).alias("window_start"))
        .agg(
            F.count_if(F.col("step") == 0).alias("published"),
            F.count_if(F.col("step") == 1).alias("done"),
        )
        .withColumn(
            "backlog", F.sum(F.col("published") - F.col("done")).over(cumulative_window)
        )
    )


def count_late_drops(
    messages: DataFrame,
    lateness_thresholds: Sequence[timedelta] = LATENESS_THRESHOLDS,
    trigger_interval: timedelta = MINUTE,
    size: timedelta = WINDOW,
) -> DataFrame:
    """Count the posts the window job would drop at each allowed-lateness threshold.

    Assumes the job reads all available messages once per ``trigger_interval``. Posts are
    pre-aggregated by batch and window, so the cost after the scan scales with the time range
    rather than message volume.
    """
    batch = floor_time("arrived_at", trigger_interval).alias("batch")
    window_end = (
        F.unix_micros(floor_time("ingest_ts", size)) + to_microseconds(size)
    ).alias("window_end")
    counts = (
        valid_posts(messages)
        .groupBy(batch, window_end)
        .agg(
            F.count("*").alias("posts"),
            F.max(F.unix_micros("ingest_ts")).alias("newest"),
        )
    )
    counts = materialize(counts, "posts-per-batch")
    preceding_window = Window.orderBy("batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_event_times = counts.groupBy("batch").agg(
        F.max(F.max("newest")).over(preceding_window).alias("clock")
    )
    lateness = F.explode(
        F.lit([to_microseconds(threshold) for threshold in lateness_thresholds])
    ).alias("lateness")
    is_late = F.col("window_end") <= F.col("clock") - F.col("lateness")
    return (
        counts.join(max_event_times, "batch")
        .select("*", lateness)
        .groupBy((F.col("lateness") / 1e6).alias("lateness_seconds"))
        .agg(
            F.sum("posts").alias("posts"),
            F.sum(F.when(is_late, F.col("posts")).otherwise(0)).alias("dropped"),
        )
        .withColumn("dropped_share", F.col("dropped") / F.col("posts"))
    )
