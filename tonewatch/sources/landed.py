"""Readers for feed responses landed as JSON Lines, one folder per feed."""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.json import with_parsed_json
from tonewatch.schemas import FEED_ENTRIES, FEED_PAYLOADS, FEED_SCHEMAS
from tonewatch.sources.files import UNLIMITED_FILE_AGE_OPTIONS, Location
from tonewatch.sources.scratch import materialize


class Feeds(Protocol):
    """Reads landed requests by feed name. Implemented by ``LandedJson`` and ``Tables``."""

    def records(self, name: str, streaming: bool = False) -> DataFrame:
        """Return all landed records. Corrupt records have only ``corrupt_line`` populated."""

    def parsed(self, name: str) -> DataFrame:
        """Return the current ``records`` in a form that is cheap to read repeatedly."""


@dataclass(frozen=True)
class LandedJson:
    """Reads ``<folder>/<feed>/`` with the feed's declared schema.

    A line is corrupt if it is not a JSON object or lacks a request metadata field. A missing
    payload indicates a failed request and does not count as corrupt.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return intact(self.records(name))

    def parsed(self, name: str) -> DataFrame:
        return materialize(self.records(name), name)

    def records(self, name: str, streaming: bool = False) -> DataFrame:
        feed_dir = Location(self.spark, self.folder) / name
        if streaming:
            # A collector may be started before its first response has landed.
            lines = self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS).text(
                feed_dir.make_folder().path
            )
        else:
            lines = self.spark.read.text(feed_dir.path)
        parsed_df = with_parsed_json(
            lines, "request", F.col("value"), FEED_SCHEMAS[name]
        )
        fields = parsed_df.schema["request"].dataType.names
        required = (
            F.col("request")[field] for field in fields if field != FEED_PAYLOADS[name]
        )
        is_corrupt = reduce(or_, (field.isNull() for field in required))
        return parsed_df.select(
            F.when(~is_corrupt, F.col("request")).alias("request"),
            F.when(is_corrupt, F.make_valid_utf8("value")).alias("corrupt_line"),
        ).select("request.*", "corrupt_line")


def summarize_feed(feeds: Feeds, name: str) -> DataFrame:
    """Return one row with a feed's line, corrupt line and entry counts and fetch time range."""
    entry_count = F.when(
        F.col("corrupt_line").isNull(), F.array_size(F.expr(FEED_ENTRIES[name]))
    )
    return feeds.records(name).agg(
        F.lit(name).alias("feed"),
        F.count("*").alias("lines"),
        F.count("corrupt_line").alias("corrupt"),
        F.coalesce(F.sum(entry_count), F.lit(0)).alias("entries"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def intact(records: DataFrame) -> DataFrame:
    """Filter out corrupt records and drop the ``corrupt_line`` column."""
    return records.filter(F.col("corrupt_line").isNull()).drop("corrupt_line")
