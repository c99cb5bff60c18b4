"""Post counts and mean confidence per time window, source and sentiment."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.time import (
    DAY,
    HOUR,
    floor_time,
    to_interval_string,
    parse_utc_timestamp,
    to_utc_date,
    format_utc_timestamp,
)
from tonewatch.operators.dedup import last_by
from tonewatch.operators.messages import parse_json_messages
from tonewatch.schemas import METRIC_FIELDS, METRIC_KEY

# Default tumbling window duration.
WINDOW = timedelta(minutes=5)

_GROUP_KEY = ("window", "source", "sentiment")
_TOTAL_COLUMNS = ("post_count", "confidence_sum", "confidence_count")

# The changelog is unordered across partitions, so sort first by post_count, which never decreases.
_UPDATE_ORDER = ("post_count", "ingest_ts", "msg_partition", "msg_offset")


def window_totals(
    posts: DataFrame,
    *extra_aggs: Column,
    time: Column | str = "ingest_ts",
    size: timedelta = WINDOW,
) -> DataFrame:
    """Compute additive totals per epoch-aligned window, source and sentiment.

    Streaming input needs Spark's built-in ``window`` to propagate the watermark. That function
    drops rows with null timestamps; in batch mode they form groups with null bounds instead.
    """
    if posts.isStreaming:
        window = F.window(time, to_interval_string(size))
    else:
        start = floor_time(time, size)
        end = F.timestamp_seconds(F.unix_seconds(start) + int(size.total_seconds()))
        window = F.struct(start.alias("start"), end.alias("end")).alias("window")
    return posts.groupBy(window, "source", "sentiment").agg(
        F.count("*").alias("post_count"),
        F.sum("confidence").alias("confidence_sum"),
        F.count("confidence").alias("confidence_count"),
        *extra_aggs,
    )


def merge_window_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial ``window_totals`` computed from disjoint sets of posts."""
    return totals.groupBy(*_GROUP_KEY).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS), *extra_aggs
    )


def as_metrics(totals: DataFrame) -> DataFrame:
    """Convert ``window_totals`` to the six published fields, followed by any extra aggregates."""
    return totals.select(
        format_utc_timestamp("window.start").alias("window_start"),
        format_utc_timestamp("window.end").alias("window_end"),
        "source",
        "sentiment",
        "post_count",
        F.try_divide("confidence_sum", "confidence_count").alias("avg_confidence"),
        *(
            name
            for name in totals.columns
            if name not in (*_GROUP_KEY, *_TOTAL_COLUMNS)
        ),
    )


def window_metrics(
    posts: DataFrame, time: Column | str = "ingest_ts", size: timedelta = WINDOW
) -> DataFrame:
    """Compute the post count and mean non-null confidence per window, source and sentiment."""
    return as_metrics(window_totals(posts, time=time, size=size))


def with_window_date(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn(
        "window_date", to_utc_date(parse_utc_timestamp(F.col("window_start")))
    )


def metric_updates(messages: DataFrame) -> DataFrame:
    """Parse the metric changelog, keeping updates with a valid window start, source and count."""
    is_valid = (
        F.col("post_count").isNotNull()
        & F.col("source").isNotNull()
        & parse_utc_timestamp(F.col("window_start")).isNotNull()
    )
    updates = parse_json_messages(messages, METRIC_FIELDS).filter(is_valid)
    return updates.select(*dict.fromkeys([*METRIC_FIELDS, *_UPDATE_ORDER]))


def current_metrics(updates: DataFrame) -> DataFrame:
    """Return the latest update per metric key. Updates are running totals, not deltas."""
    return last_by(updates, METRIC_KEY, _UPDATE_ORDER)


def reconcile(
    published: DataFrame, recomputed: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compare published and recomputed window metrics, assigning each group a ``status``.

    A window is flagged ``needs_backfill`` if any of its groups has a mismatch. Totals whose posts
    are no longer available cannot be recomputed and do not count as mismatches.
    """
    metrics_by_side = {"published": published, "recomputed": recomputed}
    metric_struct = F.struct("post_count", "avg_confidence")
    unioned = DataFrame.unionByName(
        *(
            df.select(*METRIC_KEY, metric_struct.alias(side))
            for side, df in metrics_by_side.items()
        ),
        allowMissingColumns=True,
    )
    comparison = unioned.groupBy(*METRIC_KEY).agg(
        *(
            F.max(f"{side}.{field}").alias(f"{side}_{suffix}")
            for side in metrics_by_side
            for field, suffix in (
                ("post_count", "count"),
                ("avg_confidence", "confidence"),
            )
        )
    )
    published_count = F.col("published_count")
    recomputed_count = F.col("recomputed_count")
    published_mean = F.col("published_confidence")
    recomputed_mean = F.col("recomputed_confidence")
    means_match = published_mean.eqNullSafe(recomputed_mean) | (
        F.abs(published_mean - recomputed_mean) <= tolerance
    )
    status = (
        F.when(published_count.isNull(), "unpublished")
        .when(recomputed_count.isNull(), "no_posts")
        .when(published_count < recomputed_count, "undercounted")
        .when(published_count > recomputed_count, "overcounted")
        .when(means_match, "match")
        .otherwise("confidence_differs")
    )
    is_mismatch = ~F.col("status").isin("match", "no_posts")
    needs_backfill = F.bool_or(is_mismatch).over(Window.partitionBy("window_start"))
    return comparison.withColumn("status", status).withColumn(
        "needs_backfill", needs_backfill
    )


def roll_up(metrics: DataFrame) -> DataFrame:
    """Roll up current metrics to hourly and daily grains, weighting the mean by post count."""
    start = parse_utc_timestamp(F.col("window_start"))
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time(start, duration).alias("period_start"),
        )
        for grain, duration in (("hour", HOUR), ("day", DAY))
    )
    weight = F.when(F.col("avg_confidence").isNotNull(), F.col("post_count"))
    weighted_mean = F.try_divide(F.sum(F.col("avg_confidence") * weight), F.sum(weight))
    return (
        metrics.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "source", "sentiment")
        .agg(
            F.count("*").alias("windows"),
            F.sum("post_count").alias("post_count"),
            weighted_mean.alias("avg_confidence"),
        )
    )
