"""Jobs that maintain stored posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.time import to_utc_date
from tonewatch.operators.comments import (
    comment_histories,
    current_comments,
    merge_histories,
)
from tonewatch.operators.dedup import last_by
from tonewatch.operators.messages import encode_posts, valid_posts
from tonewatch.schemas import (
    ENRICHED_FIELDS,
    POST_KEY,
    RAW_TOPICS,
    SENT_ORDER,
    STORED_ORDER,
)
from tonewatch.sources.files import Location
from tonewatch.sources.store import OUTDATED, PART, AppendOnlyTable, Table
from tonewatch.sources.topics import Broker


def replay_to_raw_topics(posts_df: DataFrame, broker: Broker) -> None:
    """Republish stored posts in the collectors' format, with ``record_id`` as a message header."""
    headers = F.create_map(F.lit("record_id"), F.col("record_id").cast("string"))
    messages_df = encode_posts(posts_df).withColumn("headers", headers)
    for source, topic in RAW_TOPICS.items():
        broker.publish(topic, messages_df.filter(F.col("source") == source))


class CurrentPosts:
    """A table with the latest version of every post, partitioned by that version's ingest date.

    Each row records the ``load`` that last modified it and the ``action`` applied. Enable
    ``rebalance`` if the posts span many months.
    """

    def __init__(self, folder: Location, rebalance: bool = False):
        self.table = Table(folder, partition_by="ingest_date", rebalance=rebalance)

    def load_archive(self, posts_df: DataFrame) -> None:
        """Overwrite the table with the latest version of each archived post."""
        self.table.replace(
            self._as_next_load(last_by(posts_df, POST_KEY, STORED_ORDER))
        )

    def merge(self, messages_df: DataFrame) -> DataFrame:
        """Upsert enriched messages and return the table with this load's ``action`` for each post.

        Only a strictly newer version replaces a stored one, so the merge is idempotent.
        """
        posts_df = valid_posts(messages_df, ENRICHED_FIELDS).select(
            *ENRICHED_FIELDS, *SENT_ORDER
        )
        changes = self._as_next_load(last_by(posts_df, POST_KEY, SENT_ORDER))
        self.table.upsert(
            changes,
            POST_KEY,
            _filter_new_or_updated,
            compare=_compare_version_timestamps,
        )
        action = F.when(
            F.col("load") == self.table.last_part(), F.col("action")
        ).otherwise("kept")
        return self.table.read().withColumn("action", action)

    def _as_next_load(self, posts_df: DataFrame) -> DataFrame:
        return posts_df.select(
            *ENRICHED_FIELDS,
            "ingest_ts",
            to_utc_date("ingest_ts").alias("ingest_date"),
            F.lit(self.table.last_part() + 1).alias("load"),
            F.lit("inserted").alias("action"),
        )


class CommentLikes:
    """A table with each comment's first and latest snapshot, loaded incrementally from fetches.

    A ledger of applied fetch IDs prevents double counting. A ledger part is committed only once
    the table's metadata (``notes``) references it, so an interrupted load is safe to retry.
    """

    def __init__(self, folder: Location):
        self._table = Table(folder / "comments", partition_by="first_date")
        self._ledger = AppendOnlyTable(folder / "applied_fetches", "fetch_id bigint")

    def read(self) -> DataFrame:
        return current_comments(self._table.read())

    def apply(self, fetches_df: DataFrame) -> None:
        committed_parts = self._table.notes().get("ledger_parts", [])
        applied_df = self._ledger.read().filter(F.col(PART).isin(committed_parts))
        new_fetches_df = fetches_df.dropDuplicates(["fetch_id"]).join(
            applied_df, "fetch_id", "left_anti"
        )
        self._ledger.append(new_fetches_df.select("fetch_id"))
        self._table.upsert(
            _with_first_date(comment_histories(new_fetches_df)),
            ["id"],
            lambda stored, changes: _with_first_date(
                merge_histories(stored.unionByName(changes))
            ),
            notes={"ledger_parts": [*committed_parts, self._ledger.last_part()]},
        )


def _compare_version_timestamps(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each matched post's stored ``ingest_date`` and whether its change is strictly newer."""
    incoming_df = changes.select(*POST_KEY, F.col("ingest_ts").alias("changed_ts"))
    is_outdated = F.nvl(F.col("ingest_ts") < F.col("changed_ts"), F.lit(False)).alias(
        OUTDATED
    )
    return stored.join(incoming_df, list(POST_KEY)).select(
        *POST_KEY, "ingest_date", is_outdated
    )


def _filter_new_or_updated(compared: DataFrame, changes: DataFrame) -> DataFrame:
    """Return new posts and changes that ``_compare_version_timestamps`` found strictly newer."""
    joined_df = changes.join(
        compared.select(*POST_KEY, OUTDATED), list(POST_KEY), "left"
    )
    is_insert = F.isnull(OUTDATED)
    is_update = F.col(OUTDATED)
    action = F.when(is_update, "updated").otherwise(F.col("action"))
    return joined_df.filter(is_insert | is_update).withColumn("action", action)


def _with_first_date(histories_df: DataFrame) -> DataFrame:
    return histories_df.withColumn("first_date", to_utc_date("first.fetched_at"))
