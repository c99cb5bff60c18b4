"""Starting, resuming and awaiting the queries of a streaming job."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonewatch.functions.time import to_interval_string
from tonewatch.session import configured
from tonewatch.sources.files import Location
from tonewatch.sources.scratch import is_local_mode
from tonewatch.sources.store import BatchId

BatchHandler = Callable[[DataFrame, BatchId], None]

_STATE_DEFAULTS = {
    # RocksDB allows state to exceed executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# To support chained stateful operators, Spark filters late rows with the previous batch's
# watermark. No query here chains them, and the late-message output must match what Spark drops, so
# override the session config to always use the current watermark, computed from all prior batches.
_SINGLE_STATEFUL_OPERATOR_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

# AQE would otherwise prune empty stages and lose their observed metrics.
_KEEP_OBSERVED_COUNTS_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    ),
}

# Without Hadoop's native library, the default manager spawns subprocesses to rename a local file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Outside append mode, no-data batches emit nothing; the next batch evicts closed windows instead.
_SKIP_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming job.

    With ``drain``, the job processes all available input and stops. Otherwise it triggers at the
    ``every`` interval, or as fast as possible by default. Each query resumes from its own
    subdirectory of ``checkpoint``.
    """

    checkpoint: Location
    drain: bool = False
    every: timedelta | None = None

    def by_default_every(self, interval: timedelta) -> "Run":
        return replace(self, every=self.every or interval)

    def start(
        self,
        name: str,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        cache: bool = False,
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. Set ``cache`` if it reads a batch repeatedly."""
        metadata_file = self.checkpoint / name / "metadata"
        may_be_replay = metadata_file.exists()

        def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
            nonlocal may_be_replay
            # Sinks skip batches they already wrote, but state is only saved if the batch is computed.
            must_compute = may_be_replay and output_mode != "append"
            may_be_replay = False
            if cache or must_compute:
                batch_df.persist()
            try:
                if must_compute:
                    batch_df.count()
                handler(
                    batch_df, BatchId(metadata_file.read_json()["id"], batch_number)
                )
            finally:
                batch_df.unpersist()

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
        return self._launch(
            name, writer, {} if output_mode == "append" else _SKIP_EMPTY_BATCHES_CONF
        )

    def start_files(
        self,
        name: str,
        stream: DataFrame,
        output_dir: Location,
        partition_by: Sequence[str] = (),
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Append a stream to a Parquet directory with exactly-once semantics."""
        writer = stream.writeStream.format("parquet").option("path", output_dir.path)
        return self._launch(name, writer.partitionBy(*partition_by), settings or {})

    def wait(self, queries: Sequence[StreamingQuery]) -> None:
        """Wait until all queries have drained, or any has stopped or failed; then stop the rest."""
        try:
            if self.drain:
                for query in queries:
                    query.awaitTermination()
            else:
                while not any(query.awaitTermination(1) for query in queries):
                    pass
        finally:
            for query in queries:
                query.stop()

    def _launch(
        self, name: str, writer: DataStreamWriter, settings: Mapping[str, str]
    ) -> StreamingQuery:
        if self.drain:
            writer = writer.trigger(availableNow=True)
        elif self.every:
            writer = writer.trigger(processingTime=to_interval_string(self.every))
        # A query copies the session config when it starts.
        conf = (
            self._defaults()
            | _SINGLE_STATEFUL_OPERATOR_CONF
            | _KEEP_OBSERVED_COUNTS_CONF
            | dict(settings)
        )
        with configured(self.checkpoint.spark, conf):
            return writer.option(
                "checkpointLocation", (self.checkpoint / name).path
            ).start()

    def _defaults(self) -> dict[str, str]:
        """Return the default state store config, with session settings taking precedence."""
        spark = self.checkpoint.spark
        defaults = _STATE_DEFAULTS | (
            _LOCAL_DISK_DEFAULTS if self.checkpoint.is_local() else {}
        )
        if is_local_mode(spark):
            # AQE never coalesces state partitions, and each one has its own state store.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        return {key: spark.conf.get(key, value) for key, value in defaults.items()}
