"""Streaming deduplication of posts.

On its own, Spark's streaming ``dropDuplicates`` keeps an arbitrary row within a micro-batch and
shuffles all duplicates of a key to one task. These operators keep the first row in a defined
order and use partial aggregation to reduce duplicates before the shuffle.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.time import to_interval_string, to_microseconds
from tonewatch.operators.dedup import first_by
from tonewatch.schemas import POST_KEY, SENT_ORDER

DEDUP_WINDOW = timedelta(hours=2)
SLOT_KEY = (*POST_KEY, "slot")

# Maximum tolerated backward jump in the clock that timestamps micro-batches.
_CLOCK_SKEW_TOLERANCE = timedelta(minutes=15)


def deduplicate_posts(posts: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Emit only the first occurrence of each post, however late its duplicates arrive.

    Use with update mode. Each micro-batch is first deduplicated using short-lived state. Only the
    remaining keys are checked against, and added to, the state that never expires.
    """
    # In a streaming query, this is the micro-batch timestamp, which is stable across retries.
    df = posts.withColumn("_batch", F.current_timestamp())
    df = df.withWatermark("_batch", to_interval_string(_CLOCK_SKEW_TOLERANCE))
    return (
        first_by(df, [*POST_KEY, "_batch"], order_by)
        .drop("_batch")
        .dropDuplicates(POST_KEY)
    )


def flag_duplicates(
    posts: DataFrame,
    lookback: timedelta = DEDUP_WINDOW,
    watermark_delay: timedelta = DEDUP_WINDOW,
) -> DataFrame:
    """Return the first message per post and time ``slot``, with a ``passes`` flag.

    A message passes if it has no duplicate in the preceding ``lookback``. Slots are ``lookback``
    long, so only the first message in a slot can pass and only the previous slot can suppress it.
    A sliding window over two slots is therefore sufficient. Window state is evicted
    ``watermark_delay`` after the window ends, and messages arriving after that are dropped.

    The result is independent of arrival order. Append mode emits each row once it is final. Update
    mode emits it immediately, and again under the same ``SLOT_KEY`` whenever a duplicate arrives.
    """
    ingest_micros = F.unix_micros("ingest_ts")
    in_current_slot = ingest_micros >= F.unix_micros("window.start") + to_microseconds(
        lookback
    )
    windowed_df = (
        posts.withColumn("_message", F.struct(*posts.columns))
        .withWatermark("ingest_ts", to_interval_string(watermark_delay))
        .select(
            "*",
            F.window(
                "ingest_ts",
                to_interval_string(2 * lookback),
                to_interval_string(lookback),
            ),
        )
        .groupBy(*POST_KEY, "window")
        .agg(
            F.min_by("_message", F.when(in_current_slot, F.struct(*SENT_ORDER))).alias(
                "first"
            ),
            F.max(F.when(~in_current_slot, ingest_micros)).alias("last_before"),
        )
    )
    gap_micros = F.unix_micros("first.ingest_ts") - F.col("last_before")
    return windowed_df.filter(F.isnotnull("first")).select(
        "first.*",
        F.col("window.end").alias("slot"),
        (gap_micros.isNull() | (gap_micros > to_microseconds(lookback))).alias(
            "passes"
        ),
    )
