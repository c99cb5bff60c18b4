"""Sentiment metrics shared by the reports and the streaming jobs."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"
UNKNOWN = "unknown"


def count_sentiment(label: str) -> Column:
    """Count rows whose sentiment equals ``label``, using the label as the column alias."""
    return F.count_if(F.col("sentiment") == label).alias(label)


def sentiment_counts() -> tuple[Column, Column]:
    return count_sentiment(POSITIVE), count_sentiment(NEGATIVE)


def polarity_score(positive_count: Column, negative_count: Column) -> Column:
    """Return a score from -1 (all negative) to 1 (all positive), or null if both counts are zero."""
    return F.try_divide(
        positive_count - negative_count, positive_count + negative_count
    )


def net_sentiment() -> Column:
    """Compute the polarity score from the columns produced by ``sentiment_counts``."""
    return polarity_score(F.col(POSITIVE), F.col(NEGATIVE)).alias("net_sentiment")


def coalesce_unknown(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(UNKNOWN)).alias(col_name)


def ratio_at_least(
    numerator: Column, denominator: Column, threshold: float | Fraction
) -> Column:
    """Check that an integer ratio is at least ``threshold`` using exact arithmetic (0.2 is 1/5)."""
    min_ratio = Fraction(str(threshold))
    return (
        widen_count(numerator) * min_ratio.denominator
        >= widen_count(denominator) * min_ratio.numerator
    )


def widen_count(count: Column) -> Column:
    """Cast a count to a decimal wide enough to multiply two counts without overflow."""
    return count.cast("decimal(38,0)")
