"""Forecast hourly post volume from daily seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.time import DAY, HOUR, floor_time, to_utc_date
from tonewatch.sources.scratch import materialize

_HOURS_PER_DAY = DAY // HOUR
_SECONDS_PER_HOUR = int(HOUR.total_seconds())


def forecast_last_day(posts: DataFrame, prior_posts: int = 1000) -> DataFrame:
    """Return ``actual`` and ``forecast`` post counts per source for each hour of the last day.

    The forecast uses only earlier days: it multiplies the source's mean daily volume by its
    historical share for each hour. To avoid overfitting low-volume sources, the shares are smoothed
    with ``prior_posts`` pseudo-counts that follow the pooled hourly distribution of all sources.
    """
    hourly = posts.groupBy("source", floor_time("ingest_ts", HOUR).alias("at")).count()
    hourly = materialize(hourly, "hourly-posts")
    day = F.unix_date(to_utc_date("at"))
    day_range = hourly.agg(F.min(day), F.max(day)).first()
    first_day, test_day = (F.lit(epoch_day).cast("bigint") for epoch_day in day_range)

    hour = F.pmod(
        F.floor(F.unix_seconds("at") / _SECONDS_PER_HOUR), _HOURS_PER_DAY
    ).alias("hour")
    counts = hourly.groupBy("source", hour).agg(
        F.sum(F.when(day < test_day, F.col("count"))).alias("past"),
        F.sum(F.when(day == test_day, F.col("count"))).alias("actual"),
    )
    sources = hourly.filter(day < test_day).select("source").distinct()
    all_hours = sources.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)))
    )
    profiles = (
        all_hours.join(counts, ["source", "hour"], "left")
        .fillna(0)
        .withColumn("pooled", F.sum("past").over(Window.partitionBy("hour")))
    )

    source_window = Window.partitionBy("source")
    source_total = F.sum("past").over(source_window)
    pooled_share = F.col("pooled") / F.sum("pooled").over(source_window)
    smoothed_share = (F.col("past") + prior_posts * pooled_share) / (
        source_total + prior_posts
    )
    hour_start = F.timestamp_seconds(
        (test_day * _HOURS_PER_DAY + F.col("hour")) * _SECONDS_PER_HOUR
    )
    return profiles.select(
        "source",
        hour_start.alias("hour_start"),
        "actual",
        (smoothed_share * source_total / (test_day - first_day)).alias("forecast"),
    )
