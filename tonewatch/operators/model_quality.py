"""Sentiment model monitoring and candidate model comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.measures import NEGATIVE, POSITIVE, UNKNOWN
from tonewatch.functions.time import HOUR, floor_time
from tonewatch.operators.enrich import Enricher
from tonewatch.sources.scratch import materialize

_MEDIAN_BINS = 4096


def model_agreement(posts: DataFrame, candidate: Enricher) -> DataFrame:
    """Compute a candidate's agreement with stored labels per source and 0.1-wide confidence bin.

    Use this to choose a confidence threshold above which the candidate can replace the more
    expensive model. Only posts labelled positive or negative are included. Text is truncated to
    the candidate's ``input_limit``, as it would be in production.
    """
    labelled = posts.filter(F.col("sentiment").isin(POSITIVE, NEGATIVE))
    predictions = candidate.enrich(labelled.withColumnRenamed("sentiment", "stored"))
    return (
        predictions.groupBy(
            "source", (F.floor(F.col("confidence") * 10) / 10).alias("confidence_from")
        )
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("sentiment") == F.col("stored")).alias("agreed"),
        )
        .withColumn("agreement", F.col("agreed") / F.col("posts"))
    )


def model_health(posts: DataFrame) -> DataFrame:
    """Summarize failures, missing labels and valid prediction confidence per hour and source."""
    group_cols = ["hour_start", "source"]
    valid_confidence = F.when(F.col("sentiment") != UNKNOWN, F.col("confidence"))
    counts = posts.groupBy(
        floor_time("ingest_ts", HOUR).alias("hour_start"),
        "source",
        valid_confidence.alias("value"),
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("sentiment") == UNKNOWN).alias("failed"),
        F.count_if(F.col("sentiment").isNull()).alias("unlabelled"),
    )
    counts = materialize(counts, "confidence-counts")
    hourly_stats = counts.groupBy(*group_cols).agg(
        F.sum("rows").alias("posts"),
        F.sum("failed").alias("failed"),
        F.sum("unlabelled").alias("unlabelled"),
        (F.sum("failed") / F.sum("rows")).alias("failure_rate"),
        F.min("value").alias("min_confidence"),
    )
    medians = _exact_medians(counts.filter(F.col("value").isNotNull()), group_cols)
    return hourly_stats.join(
        medians.withColumnRenamed("median", "median_confidence"), group_cols, "left"
    )


def _exact_medians(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's exact median of ``value`` (0 to 1), weighted by the ``rows`` count.

    The built-in median holds a group's distinct values in memory. This instead uses a histogram
    to locate the bins containing the middle ranks and sorts only the values in those bins.
    """
    binned = counts.select(
        *group_cols,
        "value",
        "rows",
        F.floor(F.col("value") * _MEDIAN_BINS).alias("bin")
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative = F.col("through")
    total = F.col("total")
    contains_median = (2 * (cumulative - F.col("rows")) <= total) & (
        total <= 2 * cumulative
    )
    median_bins = (
        binned.groupBy(*group_cols, "bin")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("through", F.sum("rows").over(group_window.orderBy("bin")))
        .withColumn("total", F.sum("rows").over(group_window))
        .filter(contains_median)
        .select(
            *group_cols, "bin", "total", (cumulative - F.col("rows")).alias("below")
        )
    )
    bin_window = Window.partitionBy(*group_cols, "bin").orderBy("value")
    return (
        binned.join(median_bins, [*group_cols, "bin"])
        .withColumn("through", F.col("below") + F.sum("rows").over(bin_window))
        .filter(contains_median)
        .groupBy(*group_cols)
        .agg(F.avg("value").alias("median"))
    )
