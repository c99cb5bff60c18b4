"""Micro-batch publishing with per-batch progress reporting."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tonewatch.operators.messages import decode
from tonewatch.schemas import ENRICHED_FIELDS
from tonewatch.sources.files import Location
from tonewatch.sources.store import BatchId, AppendOnlyTable
from tonewatch.sources.topics import Broker

_COUNTS = ("items_read", "published", "skipped")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Service:
    """A service that publishes posts. ``line`` formats a decoded post for the preview log."""

    name: str
    topic: str
    line: Column


@dataclass(frozen=True)
class ProgressLogger:
    """Logs each batch's read, published and skipped counts, and up to ``preview`` posts.

    The counts are observed during the write, so they need no extra pass over the data. If
    ``folder`` is set, they are also stored there, once per batch.
    """

    folder: Location | None = None
    preview: int = 0

    def publish(
        self,
        service: Service,
        posts: DataFrame,
        input_obs: Observation,
        broker: Broker,
        batch: BatchId,
    ) -> None:
        """Publish encoded posts. ``input_obs`` must report the input row count as ``items``."""
        output_obs = Observation()
        posts = posts.observe(output_obs, F.count("*").alias("items"))
        if self.preview:
            posts.persist()
        try:
            if not broker.publish(service.topic, posts, batch):
                posts.write.format("noop").mode("append").save()
            num_read, num_published = (
                obs.get["items"] or 0 for obs in (input_obs, output_obs)
            )
            self._report(
                service.name, batch, num_read, num_published, num_read - num_published
            )
            if self.preview:
                self._show(service, posts)
        finally:
            posts.unpersist()

    def totals(self, service_name: str) -> DataFrame:
        """Return one row with a service's stored counts summed across batches."""
        sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNTS)
        return (
            self._reports(service_name)
            .read()
            .agg(F.lit(service_name).alias("service"), *sums)
        )

    def _report(self, service_name: str, batch: BatchId, *counts: int) -> None:
        _log.info(
            "%s batch %d: read %d, published %d, skipped %d",
            service_name,
            batch.number,
            *counts,
        )
        if self.folder is not None:
            df = self.folder.spark.range(1, numPartitions=1)
            df = df.select(*(F.lit(count).cast("bigint") for count in counts)).toDF(
                *_COUNTS
            )
            self._reports(service_name).append(df, batch)

    def _show(self, service: Service, posts: DataFrame) -> None:
        preview_df = decode(posts.limit(self.preview), ENRICHED_FIELDS)
        for (line,) in preview_df.select(
            F.regexp_replace(service.line, r"[\v\p{Cc}]", " ")
        ).collect():
            _log.info("%s sent %s", service.name, line)

    def _reports(self, service_name: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.folder / service_name, ", ".join(f"{name} bigint" for name in _COUNTS)
        )
