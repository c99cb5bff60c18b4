"""Post deduplication.

Uses aggregates rather than window functions, so partial aggregation removes duplicates within
each task before the shuffle and heavily duplicated keys do not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.schemas import ARRIVAL_ORDER, POST_KEY, STORED_ORDER


def first_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, with ``extra_aggs`` computed over all rows for that key."""
    return _deduplicate_by(F.min_by, df, keys, order_by, extra_aggs)


def last_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key, with ``extra_aggs`` computed over all rows for that key."""
    return _deduplicate_by(F.max_by, df, keys, order_by, extra_aggs)


def deduplicate_stored_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Return the key, ordering columns and ``columns`` of each stored post's earliest record."""
    return first_by(
        posts.select(*POST_KEY, *STORED_ORDER, *columns), POST_KEY, STORED_ORDER
    )


def compact(posts: DataFrame) -> DataFrame:
    """Keep each stored post's earliest record, with a ``copies`` count and ``last_seen`` time."""
    return first_by(
        posts.drop("copies", "last_seen"),
        POST_KEY,
        STORED_ORDER,
        F.count("*").alias("copies"),
        F.max("ingest_ts").alias("last_seen"),
    )


def drop_seen_posts(posts: DataFrame, history: DataFrame) -> DataFrame:
    """Drop posts whose key exists in ``history``. Expects ``posts`` to be deduplicated."""
    return posts.join(history.select(*POST_KEY).distinct(), list(POST_KEY), "left_anti")


def unseen_posts(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Return the earliest decoded message for each post that is not in ``history``."""
    return drop_seen_posts(first_by(messages, POST_KEY, ARRIVAL_ORDER), history)


def _deduplicate_by(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_chosen")
    aggregated = df.groupBy(*keys).agg(selected_row, *extra_aggs)
    agg_cols = aggregated.columns[len(keys) + 1 :]
    return aggregated.select("*", "_chosen.*").select(*df.columns, *agg_cols)
