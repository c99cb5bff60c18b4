"""Sentiment trends. Posts are pre-aggregated so window functions run over hourly counts."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tonewatch.functions.measures import (
    NEGATIVE,
    POSITIVE,
    polarity_score,
    net_sentiment,
    ratio_at_least,
    sentiment_counts,
    widen_count,
)
from tonewatch.functions.time import HOUR, floor_time, to_microseconds
from tonewatch.sources.scratch import materialize


def hourly_sentiment_counts(posts: DataFrame) -> DataFrame:
    """Count total, positive and negative posts per source and hour, omitting empty hours."""
    grouped = posts.groupBy("source", floor_time("ingest_ts", HOUR).alias("hour_start"))
    return grouped.agg(F.count("*").alias("posts"), *sentiment_counts())


def sentiment_trend(posts: DataFrame, moving_hours: int = 24) -> DataFrame:
    """Build a gap-filled hourly time series per source with rolling net sentiment."""
    hourly_counts = materialize(hourly_sentiment_counts(posts), "hourly-tone")
    series = (
        _build_hourly_spine(hourly_counts)
        .join(hourly_counts, ["source", "hour_start"], "left")
        .fillna(0)
    )
    rolling_window = _hour_range_window(1 - moving_hours, 0)
    rolling_sentiment = polarity_score(
        F.sum(POSITIVE).over(rolling_window), F.sum(NEGATIVE).over(rolling_window)
    )
    return series.select(
        "*", net_sentiment(), rolling_sentiment.alias("moving_net_sentiment")
    )


def sentiment_shifts(
    posts: DataFrame,
    min_posts: int = 10,
    min_shift: float = 0.2,
    baseline_hours: int = 24,
) -> DataFrame:
    """Find hours where a source's share of negative posts deviates from its trailing baseline."""
    baseline_window = _hour_range_window(-baseline_hours, -1)
    hourly_counts = hourly_sentiment_counts(
        posts.filter(F.col("sentiment").isin(POSITIVE, NEGATIVE))
    ).withColumns(
        {
            "baseline_posts": F.sum("posts").over(baseline_window),
            "baseline_negative": F.sum(NEGATIVE).over(baseline_window),
        }
    )
    count = F.col("posts")
    baseline_count = F.col("baseline_posts")
    negative = F.col(NEGATIVE)
    baseline_negative = F.col("baseline_negative")
    shift_numerator = (
        widen_count(negative) * baseline_count - widen_count(baseline_negative) * count
    )
    meets_min_shift = ratio_at_least(
        F.abs(shift_numerator), widen_count(count) * baseline_count, min_shift
    )
    return hourly_counts.filter(
        (count >= min_posts) & (baseline_count >= min_posts) & meets_min_shift
    ).select(
        "source",
        "hour_start",
        "posts",
        (negative / count).alias("negative_share"),
        "baseline_posts",
        (baseline_negative / baseline_count).alias("baseline_share"),
        F.when(shift_numerator > 0, "worse").otherwise("better").alias("direction"),
    )


def _build_hourly_spine(hourly_counts: DataFrame) -> DataFrame:
    """Generate every (source, hour_start) pair over the combined time range of all sources."""
    hour_micros = F.unix_micros("hour_start")
    bounds = (
        F.lit(bound).cast("bigint")
        for bound in hourly_counts.agg(F.min(hour_micros), F.max(hour_micros)).first()
    )
    spine_micros = F.explode(F.sequence(*bounds, F.lit(to_microseconds(HOUR)))).alias(
        "at"
    )
    spine = hourly_counts.select("source").distinct().select("source", spine_micros)
    return spine.select("source", F.timestamp_micros("at").alias("hour_start"))


def _hour_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Build a per-source range window with inclusive offsets in hours from the current row."""
    source_window = Window.partitionBy("source").orderBy(F.unix_micros("hour_start"))
    return source_window.rangeBetween(
        start_offset * to_microseconds(HOUR), end_offset * to_microseconds(HOUR)
    )
