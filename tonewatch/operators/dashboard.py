"""Dashboard metrics over any DataFrame of events, whether a recent buffer or the full archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.json import (
    to_json_object,
    parse_json_scalar,
    explode_json_fields,
)
from tonewatch.functions.measures import coalesce_unknown
from tonewatch.operators.messages import decode, parse_json_messages
from tonewatch.schemas import ENRICHED_FIELDS, METRIC_FIELDS, SENT_ORDER

# Number of recent messages the dashboard aggregates, and how many of those it displays.
BUFFER_SIZE = 200
LATEST_SHOWN = 20

# Over-fetch factor: the initial scan covers this multiple of the buffer size.
_SEARCH_MARGIN = 10


def get_most_recent(
    events: DataFrame,
    order_by: Sequence[Column | str],
    size: int = BUFFER_SIZE,
    display_limit: int = LATEST_SHOWN,
) -> DataFrame:
    """Return the latest ``size`` events, numbered from oldest to newest.

    The last ``display_limit`` events are flagged ``is_latest``. Each task keeps only its latest
    ``size`` rows, so the input to the unpartitioned window is bounded.
    """
    newest_first = [F.desc(column) for column in order_by]
    recency_rank = F.row_number().over(Window.orderBy(*newest_first))
    position = (F.count("*").over(Window.partitionBy()) - recency_rank + 1).cast("int")
    buffer = events.orderBy(*newest_first).limit(size)
    return buffer.withColumns(
        {"position": position, "is_latest": recency_rank <= display_limit}
    )


def recent_messages(
    messages: DataFrame, size: int = BUFFER_SIZE, display_limit: int = LATEST_SHOWN
) -> DataFrame:
    """Fully decode only the latest parseable posts and metric updates into a common schema."""
    buffer = get_most_recent(
        _recent_parseable_messages(messages, size), SENT_ORDER, size, display_limit
    )
    return decode(buffer, ENRICHED_FIELDS | METRIC_FIELDS).drop("headers", "readable")


def event_fields(events: DataFrame) -> DataFrame:
    """Explode each numbered message into one row per top-level key, plus one for its topic.

    Keys outside the declared schemas are included.
    """
    payload = F.col("value").cast("string")
    members = F.regexp_extract(payload, r"(?s)\{(.*)\}", 1)
    comma = F.when(members.contains(":"), ",")
    topic = F.substr(to_json_object("topic_name"), F.lit(2))
    fields = explode_json_fields(
        events, F.concat_ws("", F.lit("{"), members, comma, topic)
    )
    json_type = F.col("json_type")
    json_value = F.col("json_value")
    return fields.select(
        *("position", "msg_partition", "msg_offset", "field", "json_type"),
        F.when(
            json_type.isin("string", "boolean"), parse_json_scalar(json_value)
        ).alias("text_value"),
        F.when(json_type == "number", json_value.cast("double")).alias("number_value"),
        "json_value",
    )


def summary_counts(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row counting events, distinct sources and labels, even for empty input."""
    return events.agg(
        F.count("*").alias("events"),
        *extra_aggs,
        F.count_distinct("source").alias("sources"),
        F.count_distinct("sentiment").alias("labels"),
    )


def archive_summary_counts(posts: DataFrame) -> DataFrame:
    """Return the summary counts along with the number of distinct posts."""
    return summary_counts(posts, F.count_distinct("id", "source").alias("posts"))


def sentiment_distribution(events: DataFrame) -> DataFrame:
    """Return each label's count, share and rank, most frequent first. Nulls count as unknown.

    The unpartitioned windows process one row per label, regardless of the number of events.
    """
    counts = events.groupBy(coalesce_unknown("sentiment")).agg(
        F.count("*").alias("posts")
    )
    return counts.select(
        "*",
        (F.col("posts") / F.sum("posts").over(Window.partitionBy())).alias("share"),
        F.row_number().over(Window.orderBy(F.desc("posts"), "sentiment")).alias("rank"),
    ).orderBy("rank")


def sentiment_by_source(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count ``events`` per source and sentiment label, treating missing values as unknown."""
    grouped = events.groupBy(coalesce_unknown("source"), coalesce_unknown("sentiment"))
    return grouped.agg(F.count("*").alias("events"), *extra_aggs)


def sentiment_by_source_and_topic(posts: DataFrame) -> DataFrame:
    """Return each label's count, share and mean confidence per source and per (source, topic)."""
    pre_aggregated = posts.groupBy(
        "source", "topic", coalesce_unknown("sentiment")
    ).agg(
        F.count("*").alias("posts"),
        F.sum("confidence").alias("confidence_sum"),
        F.count("confidence").alias("confidence_count"),
    )
    rollup = pre_aggregated.groupingSets(
        [["source", "sentiment"], ["source", "topic", "sentiment"]],
        "source",
        "topic",
        "sentiment",
    ).agg(
        F.when(F.grouping("topic") == 1, "source").otherwise("topic").alias("level"),
        F.sum("posts").alias("posts"),
        F.try_divide(F.sum("confidence_sum"), F.sum("confidence_count")).alias(
            "avg_confidence"
        ),
    )
    share = F.col("posts") / F.sum("posts").over(
        Window.partitionBy("level", "source", "topic")
    )
    return rollup.select(
        "level",
        "source",
        "topic",
        "sentiment",
        "posts",
        share.alias("share"),
        "avg_confidence",
    )


def panels(events: DataFrame) -> DataFrame:
    """Union the summary counts and the overall and per-source sentiment counts in long format."""
    summary = summary_counts(events).unpivot(
        [], ["events", "sources", "labels"], "panel", "n"
    )
    by_source = sentiment_by_source(events).withColumnRenamed("events", "n")
    distribution = by_source.groupBy("sentiment").agg(F.sum("n").alias("n"))
    result = summary
    for panel, counts in (("distribution", distribution), ("by_source", by_source)):
        result = result.unionByName(
            counts.withColumn("panel", F.lit(panel)), allowMissingColumns=True
        )
    return result.select("panel", "source", "sentiment", "n")


def _recent_parseable_messages(messages: DataFrame, size: int) -> DataFrame:
    """Return a superset of the latest ``size`` parseable messages.

    A cutoff computed from timestamps alone lets the scan skip older messages without parsing
    them. Falls back to a full scan if too few recent messages are parseable.
    """
    newest = (
        messages.select("ingest_ts")
        .orderBy(F.desc("ingest_ts"))
        .limit(_SEARCH_MARGIN * size)
    )
    (cutoff,) = newest.agg(F.unix_micros(F.min("ingest_ts"))).first()
    is_recent = F.col("ingest_ts") >= F.timestamp_micros(F.lit(cutoff).cast("bigint"))
    candidates = parse_json_messages(messages.filter(is_recent))
    return candidates if candidates.count() >= size else parse_json_messages(messages)
